"""Tests that token counts and IDs match the tokenizers library."""

import json

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cineledger.llm.token_counts import (
    Encoder,
    load_vocabulary,
    resolve_tokenizer_path,
    with_token_counts,
)
from tests.llm.corpora import EDGE_CASE_TEXTS, make_documents
from tests.support import rows

WORD_FILE = "word_bpe_49k.json"
BYTE_FILE = "byte_bpe_50k.json"
TEXTS = (
    st.text() | st.text(st.characters(max_codepoint=0x320)) | st.text("'stdlm A1.\n")
)


@pytest.fixture(scope="module", params=[WORD_FILE, BYTE_FILE])
def encoders(request):
    path = resolve_tokenizer_path(request.param)
    return Encoder(load_vocabulary(path)), Tokenizer.from_file(path)


def assert_same_ids(encoders, texts):
    encoder, reference_tokenizer = encoders
    expected = [
        reference_tokenizer.encode(text or "", add_special_tokens=False).ids
        for text in texts
    ]
    batch = pa.array(texts, pa.string())
    assert [
        np.frombuffer(ids, "<u4").tolist() for ids in encoder.ids(batch).to_pylist()
    ] == expected
    assert encoder.counts(batch).to_pylist() == list(map(len, expected))


def test_encodes_edge_cases_and_latin_characters(encoders):
    assert_same_ids(
        encoders,
        EDGE_CASE_TEXTS
        + [
            f"a{chr(codepoint)}b {chr(codepoint)}1 .{chr(codepoint)}"
            for codepoint in range(0x370)
        ],
    )


@settings(deadline=None)
@given(texts=st.lists(TEXTS, min_size=1, max_size=5))
def test_encodes_arbitrary_texts(encoders, texts):
    assert_same_ids(encoders, texts)


def test_whole_tokens_exclude_entries_unreachable_by_merges(tmp_path):
    # Synthetic vocabulary: "abc" is present but unreachable because "b" and "c" are merged first.
    vocab = {"a": 0, "b": 1, "c": 2, "bc": 3, "ab": 4, "abc": 5}
    model = {
        "type": "BPE",
        "vocab": vocab,
        "merges": [["b", "c"], ["a", "b"], ["ab", "c"]],
    }
    path = tmp_path / "tokenizer.json"
    path.write_text(
        json.dumps({"model": model, "pre_tokenizer": {"type": "Whitespace"}})
    )
    vocabulary = load_vocabulary(str(path))
    assert vocabulary.whole_tokens.keys() == vocab.keys() - {"abc"}
    assert Encoder(vocabulary).counts(pa.array(["abc ab"])).to_pylist() == [3]


def test_counts_tokens_for_every_row_regardless_of_other_columns(spark):
    vocabulary = load_vocabulary(resolve_tokenizer_path(WORD_FILE))
    docs_df = make_documents(
        spark,
        [
            (1, "a cat"),
            (1, "a cat"),
            (None, "dog"),
            (2, None),
            (3, ""),
            (4, "word " * 300_000),
        ],
    )
    actual = rows(with_token_counts(docs_df, vocabulary), "doc_id", "n_tokens")
    assert actual == [(None, 1), (1, 2), (1, 2), (2, 0), (3, 0), (4, 300_000)]
    assert with_token_counts(make_documents(spark, []), vocabulary).collect() == []


def test_invalid_utf8_bytes_count_as_replacement_characters(spark):
    # Synthetic text with deliberately invalid UTF-8.
    docs_df = spark.range(1).select(
        F.explode(F.array(F.lit(b"a\xff").cast("string"), F.lit("a�"))).alias("text")
    )
    invalid_row, replacement_row = rows(
        with_token_counts(docs_df, load_vocabulary(resolve_tokenizer_path(WORD_FILE))),
        "n_tokens",
    )
    assert invalid_row == replacement_row
