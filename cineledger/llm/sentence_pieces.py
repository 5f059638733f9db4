"""SentencePiece encoding by suffix-array matching, and decoding. Neither needs a shuffle.

A batch is split at every byte boundary that no piece can span, and its distinct fragments are concatenated and indexed
with a suffix array. Binary search finds each piece's occurrences, which form the edges of a lattice. Edges are sorted
by position and relaxed: each position selects the edge that can follow the piece ending where that edge starts. Under
BPE exactly one edge qualifies, so the ids match the SentencePiece library's, unlike those of the highest-scoring path.
Bytes not covered by any edge fall back to byte pieces.
"""

import re
from functools import cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column
from pyspark.sql import functions as F

from cineledger.llm.batches import (
    binary_array,
    flatten_bytes,
    sizes_to_offsets,
    sum_segments,
    concat_ranges,
    slice_by_bytes,
    make_text_udf,
)
from cineledger.llm.piece_model import SPACE_MARK, PieceModel
from cineledger.llm.words import BASE

_SLICE_BYTES = 2**22
_INDEXED_BYTES = 2**18
_DECODED_IDS = 2**20
# This byte never occurs in valid UTF-8, so no piece matches across it.
_SEPARATOR = 0xFF
# Edges ending within this many bytes of their fragment's start are relaxed in vectorized steps across all fragments.
_SHARED_STEPS = 64
_PAIR_CACHE_BITS = 21
_INVALID_BYTE_PATTERN = re.compile("[\udc80-\udcff]")


def encode(text: Column | str, model: PieceModel) -> Column:
    """Encode each full text as an array of token ids, without BOS or EOS. Null or empty text yields an empty array.

    Score ties go to the leftmost merge. Each row is encoded independently, regardless of length, so other columns
    and duplicate rows are preserved, and empty input yields empty output.
    """
    return make_text_udf(lambda: Encoder(model).encode, "array<int>", _SLICE_BYTES)(
        F.make_valid_utf8(text)
    )


def decode(ids: Column | str, model: PieceModel) -> Column:
    """Decode each array of token ids. A round trip is lossless, except that a literal space marker becomes a space.

    A null or empty array yields an empty string. Control ids are skipped, null and out-of-vocabulary ids are treated
    as the unknown piece, and each byte piece that is not part of a valid character becomes U+FFFD.
    """
    return make_text_udf(lambda: Decoder(model).decode, "string", _DECODED_IDS)(ids)


class Encoder:
    """Encodes batches of texts in one task."""

    def __init__(self, model: PieceModel):
        self._model = model
        self._normalize = sentencepiece.SentencePieceProcessor(
            model_proto=model.serialized
        ).normalize
        self._sizes = np.int32([len(surface) for surface in model.surfaces])
        # Each row holds the next eight bytes of every piece as a uint64, with a matching mask to exclude padding.
        width = -(-int(self._sizes.max()) // 8) * 8
        self._octets = (
            np.array(model.surfaces, f"S{width}")
            .view(">u8")
            .reshape(-1, width // 8)
            .T.astype(np.uint64)
        )
        self._masks = (
            ((np.arange(width) < self._sizes[:, None]) * np.uint8(255))
            .view(">u8")
            .T.astype(np.uint64)
        )
        self._remembered = np.full(2**_PAIR_CACHE_BITS, -1, np.int64)

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return the token ids for each text."""
        normalized = [
            self._normalize(text or "").replace(SPACE_MARK, " ")
            for text in texts.to_pylist()
        ]
        data, offsets = flatten_bytes(pa.array(normalized, pa.string()))
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = ~self._model.adjacent_bytes.take(
            data[:-1].astype(np.uint16) << 8 | data[1:]
        )
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        fragments = binary_array(data, boundaries).dictionary_encode()
        distinct = fragments.dictionary
        encoded = [
            self._encode_fragments(distinct[rows])
            for rows in slice_by_bytes(distinct, _INDEXED_BYTES)
        ]
        ids, id_offsets = flatten_bytes(
            pa.chunked_array(encoded, pa.binary())
            .combine_chunks()
            .take(fragments.indices)
        )
        return pa.ListArray.from_arrays(
            np.int32(id_offsets[np.searchsorted(boundaries, offsets)] // 4),
            ids.view(np.int32),
        )

    def _encode_fragments(self, fragments: pa.Array) -> pa.Array:
        data, offsets = flatten_bytes(fragments)
        text = np.insert(data, offsets[:-1], _SEPARATOR)
        separators = offsets + np.arange(len(offsets))
        depths = np.arange(len(text)) - np.repeat(separators[:-1], np.diff(separators))
        last_piece_ids = self._relax(text, depths, *self._edges(text))
        on_path = np.zeros(len(text), bool)
        positions = separators[1:] - 1
        while len(positions):
            on_path[positions] = True
            positions = positions - self._sizes[last_piece_ids[positions]]
            positions = positions[depths[positions] > 0]
        return binary_array(
            last_piece_ids[on_path], sizes_to_offsets(sum_segments(on_path, separators))
        )

    def _edges(self, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start offset and piece id of every piece occurrence.

        Suffixes are sorted by their first eight bytes. Prefix matches for longer pieces are then verified in full.
        """
        padded = np.append(text, np.full(8 * len(self._octets), _SEPARATOR, np.uint8))
        prefixes = np.ndarray(len(padded) - 7, ">u8", padded, strides=1).astype(
            np.uint64
        )
        suffix_array = np.argsort(prefixes[: len(text)])
        sorted_prefixes = prefixes[suffix_array]
        candidate_ids = self._model.reachable
        lower_bounds = np.searchsorted(sorted_prefixes, self._octets[0, candidate_ids])
        counts = (
            np.searchsorted(
                sorted_prefixes,
                self._octets[0, candidate_ids] | ~self._masks[0, candidate_ids],
                "right",
            )
            - lower_bounds
        )
        starts = suffix_array[concat_ranges(lower_bounds, counts)]
        piece_ids = np.repeat(candidate_ids, counts)
        is_match = np.ones(len(starts), bool)
        long_edges = np.flatnonzero(np.repeat(self._sizes[candidate_ids] > 8, counts))
        for row in range(1, len(self._octets)):
            text_bytes = (
                prefixes[starts[long_edges] + 8 * row]
                & self._masks[row, piece_ids[long_edges]]
            )
            is_match[long_edges] &= (
                text_bytes == self._octets[row, piece_ids[long_edges]]
            )
        return starts[is_match], piece_ids[is_match]

    def _relax(
        self,
        text: np.ndarray,
        depths: np.ndarray,
        starts: np.ndarray,
        piece_ids: np.ndarray,
    ) -> np.ndarray:
        """Return, for each byte, the last piece id in the encoding of the fragment prefix ending at that byte."""
        last_piece_ids = self._model.byte_ids[text]
        ends = starts + self._sizes[piece_ids] - 1
        steps = np.minimum(depths, _SHARED_STEPS + 1).astype(np.uint8)[ends]
        order = np.argsort(steps, kind="stable")
        *edges_by_step, deep_edges = np.split(
            order, np.cumsum(np.bincount(steps, minlength=_SHARED_STEPS + 2))[:-1]
        )
        for edges in filter(len, edges_by_step):
            selected = edges[
                self._may_follow(last_piece_ids[starts[edges] - 1], piece_ids[edges])
            ]
            last_piece_ids[ends[selected]] = piece_ids[selected]
        may_follow = cache(
            lambda left, right: self._may_follow(np.int32([left]), np.int32([right]))[0]
        )
        for edge in deep_edges[np.argsort(ends[deep_edges])]:
            if may_follow(
                last_piece_ids.item(starts.item(edge) - 1), piece_ids.item(edge)
            ):
                last_piece_ids[ends[edge]] = piece_ids[edge]
        return last_piece_ids

    def _may_follow(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Memoize ``stay_apart`` in a fixed-size hash table. Each entry packs a pair key and a one-bit result."""
        pairs = left.astype(np.int64) * len(self._sizes) + right
        slots = (pairs.view(np.uint64) * BASE >> np.uint64(64 - _PAIR_CACHE_BITS)).view(
            np.int64
        )
        entries = self._remembered[slots]
        misses = np.flatnonzero(entries >> 1 != pairs)
        entries[misses] = self._remembered[slots[misses]] = pairs[
            misses
        ] << 1 | self._model.stay_apart(left[misses], right[misses])
        return entries & 1 == 1


class Decoder:
    """Decodes batches of id arrays in one task."""

    def __init__(self, model: PieceModel):
        self._unknown_id = model.unknown_id
        self._pieces = len(model.surfaces)
        self._surfaces = pa.array(
            model.surfaces + model.opening_surfaces, pa.large_binary()
        )
        self._is_visible = np.array(list(map(bool, model.surfaces)))

    def decode(self, id_arrays: pa.Array) -> pa.Array:
        """Return the decoded text for each array of token ids."""
        ids = id_arrays.flatten().fill_null(-1).to_numpy()
        ids = np.where((ids >= 0) & (ids < self._pieces), ids, self._unknown_id).astype(
            np.int32
        )
        is_visible = self._is_visible[ids]
        counts = sum_segments(
            is_visible,
            sizes_to_offsets(id_arrays.value_lengths().fill_null(0).to_numpy()),
        )
        ids = ids[is_visible]
        row_offsets = sizes_to_offsets(counts)
        ids[row_offsets[:-1][counts > 0]] += self._pieces
        data, offsets = flatten_bytes(self._surfaces.take(ids))
        texts = binary_array(data, offsets[row_offsets])
        try:
            return texts.cast(pa.string())
        except pa.ArrowInvalid:
            escaped = (
                text.decode(errors="surrogateescape") for text in texts.to_pylist()
            )
            return pa.array(
                [
                    _INVALID_BYTE_PATTERN.sub("\N{REPLACEMENT CHARACTER}", text)
                    for text in escaped
                ],
                pa.string(),
            )
