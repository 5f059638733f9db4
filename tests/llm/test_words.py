"""Tests that vectorised word operations match regular expressions applied to each text."""

import re

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from cineledger.llm.batches import binary_array, slice_by_bytes
from cineledger.llm.words import WordBatch, collapse_whitespace
from tests.llm.corpora import words_of

PARTS = st.sampled_from(["a", "b", "é", "\x00", " ", "\n", "\t", "abcdefgh", "y" * 31])
BATCHES = st.lists(st.none() | st.lists(PARTS, max_size=12).map("".join), max_size=6)


def make_sliced_array(texts):
    return pa.array(["left out", *texts], pa.string())[1:]


def decode_strings(buffers):
    return [value.decode() for value in binary_array(*buffers).to_pylist()]


@given(BATCHES)
def test_whitespace_is_normalised(texts):
    assert decode_strings(collapse_whitespace(make_sliced_array(texts))) == [
        re.sub(r"[ \t\n]+", " ", text or "") for text in texts
    ]
    expected = ["".join(f"{word} " for word in words_of(text)) for text in texts]
    assert decode_strings(WordBatch(make_sliced_array(texts)).spaced()) == expected


@given(BATCHES, st.integers(1, 3))
def test_window_hashes_match_iff_windows_are_equal(texts, width):
    batch = WordBatch(make_sliced_array(texts))
    windows = [
        tuple(words[i : i + width])
        for words in map(words_of, texts)
        for i in range(len(words) - width + 1)
    ]
    hashes = batch.window_hashes(width)[batch.begins_window(width)].tolist()
    assert (
        len(set(windows))
        == len(set(hashes))
        == len(set(zip(windows, hashes, strict=True)))
    )


@given(BATCHES)
def test_removes_words_and_their_trailing_whitespace(texts):
    removal_mask = np.array(
        [word.startswith("a") for text in texts for word in words_of(text)], bool
    )
    batch = WordBatch(make_sliced_array(texts))
    assert decode_strings(batch.without(removal_mask, True)) == [
        re.sub(r"(?<!\S)a\S*\s*", "", text or "") for text in texts
    ]
    expected = [
        " ".join(word for word in words_of(text) if not word.startswith("a"))
        for text in texts
    ]
    assert decode_strings(batch.without(removal_mask, False)) == expected


def test_slices_cover_each_text_once_without_splitting_it():
    assert slice_by_bytes(pa.array(["abc", None, "x" * 50, "d", "e"]), 4) == [
        slice(0, 3),
        slice(3, 5),
    ]
    assert slice_by_bytes(pa.array([], pa.string())) == []
