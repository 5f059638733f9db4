"""BPE token counts and ids, with a fast path for pre-tokens that encode to a single token.

A string can be in the vocabulary without being reachable through the merges. Every vocabulary string is therefore
encoded once before the job, and those that produce a single token are stored in a lookup table. Only pre-tokens
missing from that table go through the merges.
"""

import json
import os
from array import array
from collections.abc import Iterable
from dataclasses import dataclass
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cineledger.llm.batches import (
    binary_array,
    flatten_bytes,
    sum_segments,
    slice_by_bytes,
    make_text_udf,
)
from cineledger.llm.byte_merges import BYTE_ALPHABET, ByteMerges
from cineledger.llm.words import SPACE, is_whitespace

ID_BYTES = 4

_SLICE_BYTES = 2**24
_DISTINCT_BYTES_AT_ONCE = 2**18
# Longer words fall back to the tokenizer library, whose merge algorithm is not quadratic.
_LONG_WORD_BYTES = 48
# Below the combining marks, normalization is independent of adjacent characters and of the Unicode version.
_FIRST_COMBINING_MARK = 0x300


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer's JSON definition, and the id of each pre-token verified to encode as a single token.

    If the tokenizer drops whitespace, so that words can be encoded independently, ``word_pattern`` matches their
    pre-tokens and ``merges`` encodes those in bulk.
    """

    definition: str
    whole_tokens: dict[str, int]
    word_pattern: str | None
    merges: ByteMerges | None


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


@lru_cache(maxsize=4)
def load_vocabulary(path: str) -> Vocabulary:
    """Load a ``tokenizers`` BPE tokenizer and find the vocabulary strings that encode as a single token."""
    definition = Path(path).read_text(encoding="utf-8")
    tokenizer = Tokenizer.from_str(definition)
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    if any(
        token.normalized or token.single_word or token.lstrip or token.rstrip
        for token in added_tokens
    ):
        raise ValueError(f"{path} has added tokens that are not matched literally.")
    model, whole_tokens = tokenizer.model, {}
    for entry in tokenizer.get_vocab(with_added_tokens=False):
        pre_token = entry.removesuffix(model.end_of_word_suffix or "")
        tokens = model.tokenize(pre_token)
        if len(tokens) == 1:
            whole_tokens[pre_token] = tokens[0].id
    config = json.loads(tokenizer.to_str())
    pattern = _word_pattern(config)
    return Vocabulary(
        definition,
        whole_tokens,
        pattern,
        pattern and ByteMerges.of_model(config["model"]),
    )


def with_token_counts(
    docs: DataFrame, vocabulary: Vocabulary, text_col: str = "text"
) -> DataFrame:
    """Add ``n_tokens``, the token count of each full text, excluding BOS and EOS tokens.

    Null, empty and blank texts have no tokens, and a special token's string counts as that token. Rows are counted
    independently, so duplicates and nulls in other columns are preserved. An existing ``n_tokens`` column is replaced.
    """
    count_udf = make_text_udf(lambda: Encoder(vocabulary).counts, "long", _SLICE_BYTES)
    return docs.withColumn("n_tokens", count_udf(F.make_valid_utf8(text_col)))


def token_ids(text_col: Column | str, vocabulary: Vocabulary) -> Column:
    """Return each full text's token ids as a binary value of little-endian uint32s; empty for null text."""
    return make_text_udf(lambda: Encoder(vocabulary).ids, "binary", _SLICE_BYTES)(
        F.make_valid_utf8(text_col)
    )


class Encoder:
    """Encodes batches of texts within a task, tokenizing each distinct word only once."""

    def __init__(self, vocabulary: Vocabulary):
        tokenizer = Tokenizer.from_str(vocabulary.definition)
        self._whole_tokens = vocabulary.whole_tokens
        self._merge = tokenizer.model.tokenize
        self._normalize = (
            tokenizer.normalizer.normalize_str if tokenizer.normalizer else str
        )
        self._pre_tokenize = tokenizer.pre_tokenizer.pre_tokenize_str
        self._added = {
            token.content: token_id
            for token_id, token in tokenizer.get_added_tokens_decoder().items()
        }
        added_pattern = (
            "|".join(map(regex.escape, sorted(self._added, key=len, reverse=True)))
            or "(?!)"
        )
        self._around_added = regex.compile(f"({added_pattern})").split
        # Space is the word delimiter, so other whitespace that normalizes to a space is mapped to a tab.
        self._normal_forms = [
            self._normalize(chr(code_point)).replace(" ", "\t")
            for code_point in range(_FIRST_COMBINING_MARK)
        ]
        self._normal_forms[SPACE] = " "
        self._word_pattern = vocabulary.word_pattern
        self._merges = vocabulary.merges
        if self._merges:
            byte_decoder = {ord(char): byte for byte, char in enumerate(BYTE_ALPHABET)}
            self._whole_bytes = pa.array(
                [
                    pre_token.translate(byte_decoder).encode("latin-1")
                    for pre_token in self._whole_tokens
                ]
            )
            ids = np.int32(list(self._whole_tokens.values()))
            self._whole_ids = binary_array(ids, np.arange(len(ids) + 1))

    def counts(self, texts: pa.Array) -> pa.Array:
        """Return the token count of each text."""
        encoded, chunks = self._encode(texts)
        counts = pc.binary_length(encoded).to_numpy() // ID_BYTES
        return pa.array(
            np.concatenate(
                [
                    sum_segments(counts[indices], text_offsets)
                    for indices, text_offsets in chunks
                ]
            )
        )

    def ids(self, texts: pa.Array) -> pa.Array:
        """Return each text's token ids packed into one binary value."""
        encoded, chunks = self._encode(texts)
        flattened = (
            (*flatten_bytes(encoded.take(indices)), text_offsets)
            for indices, text_offsets in chunks
        )
        return pa.concat_arrays(
            [
                binary_array(data, offsets[text_offsets])
                for data, offsets, text_offsets in flattened
            ]
        )

    def _encode(
        self, texts: pa.Array
    ) -> tuple[pa.Array, Iterable[tuple[np.ndarray, np.ndarray]]]:
        """Return the token ids of the batch's distinct segments, plus each chunk's segment indices and text offsets."""
        if self._word_pattern is None:
            encoded = [self._text_ids(text or "") for text in texts.to_pylist()]
            return pa.array(encoded, pa.binary()), [
                (np.arange(len(texts)), np.arange(len(texts) + 1))
            ]
        chunks, text_offsets = zip(
            *(_split_after_whitespace(texts[rows]) for rows in slice_by_bytes(texts))
        )
        chunks = pa.chunked_array(chunks).dictionary_encode().chunks
        words = pc.ascii_rtrim_whitespace(chunks[0].dictionary)
        encoded = pa.concat_arrays(
            [
                self._word_ids(words[rows])
                for rows in slice_by_bytes(words, _DISTINCT_BYTES_AT_ONCE)
            ]
        )
        return encoded, zip(
            (chunk.indices.to_numpy() for chunk in chunks), text_offsets, strict=True
        )

    def _word_ids(self, words: pa.Array) -> pa.Array:
        needs_fallback = pc.match_substring_regex(
            words, rf"[^\x00-{chr(_FIRST_COMBINING_MARK - 1)}]"
        )
        needs_fallback = pc.or_(
            needs_fallback, pc.greater(pc.binary_length(words), _LONG_WORD_BYTES)
        )
        for token in self._added:
            needs_fallback = pc.or_(needs_fallback, pc.match_substring(words, token))
        fallback_ids = pa.array(
            map(self._text_ids, words.filter(needs_fallback).to_pylist()), pa.binary()
        )
        return pc.replace_with_mask(
            self._latin_word_ids(pc.if_else(needs_fallback, "", words)),
            needs_fallback,
            fallback_ids,
        )

    def _text_ids(self, text: str) -> bytes:
        encoded = []
        for part in self._around_added(text):
            if part in self._added:
                encoded.append(self._added[part].to_bytes(ID_BYTES, "little"))
            else:
                encoded += [
                    self._pre_token_ids(pre_token)
                    for pre_token, _ in self._pre_tokenize(self._normalize(part))
                ]
        return b"".join(encoded)

    def _latin_word_ids(self, words: pa.Array) -> pa.Array:
        """Encode words like ``_text_ids``, but normalize and split them in bulk, terminating each with a space."""
        joined = " ".join([*words.to_numpy(zero_copy_only=False), ""])
        pre_tokens = regex.findall(
            f" |{self._word_pattern}",
            joined.translate(self._normal_forms),
            concurrent=False,
        )
        pre_tokens = pa.array(pre_tokens, pa.string())
        space_indices = np.flatnonzero(pc.equal(pre_tokens, " "))
        pre_tokens = (
            pre_tokens.filter(pc.not_equal(pre_tokens, " "))
            .view(pa.binary())
            .dictionary_encode()
        )
        encoded = self._whole_ids.take(
            pc.index_in(pre_tokens.dictionary, self._whole_bytes)
        )
        needs_merge = encoded.is_null()
        encoded = pc.replace_with_mask(
            encoded,
            needs_merge,
            self._merges.encode(pre_tokens.dictionary.filter(needs_merge)),
        )
        data, offsets = flatten_bytes(encoded.take(pre_tokens.indices))
        return binary_array(
            data, offsets[np.append(0, space_indices - np.arange(len(space_indices)))]
        )

    def _pre_token_ids(self, pre_token: str) -> bytes:
        token_id = self._whole_tokens.get(pre_token)
        if token_id is not None:
            return token_id.to_bytes(ID_BYTES, "little")
        return array("I", [token.id for token in self._merge(pre_token)]).tobytes()


def _split_after_whitespace(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts after each whitespace byte. Return the segments, with a trailing empty one, and the text offsets."""
    data, offsets = flatten_bytes(texts)
    is_boundary = np.append(True, is_whitespace(data))
    is_boundary[offsets] = True
    boundaries = np.append(np.flatnonzero(is_boundary), len(data))
    return binary_array(data, boundaries).view(pa.string()), np.searchsorted(
        boundaries, offsets
    )


def _word_pattern(config: dict) -> str | None:
    if config["model"]["continuing_subword_prefix"]:
        return None
    match config["pre_tokenizer"].get("pretokenizers"):
        case [
            {
                "type": "Split",
                "pattern": {"Regex": pattern},
                "behavior": "Removed",
                "invert": True,
            },
            {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
        ] if (
            "".join(regex.findall(pattern, " a 1 . \t\n\v\f\r.\n")) == "a1.."
        ):
            return pattern
    return None
