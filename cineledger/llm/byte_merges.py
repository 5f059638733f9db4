"""Vectorised byte-level BPE merges for batches of short pre-tokens."""

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa

from cineledger.llm.batches import binary_array, flatten_bytes, sizes_to_offsets

# Byte-level BPE maps these bytes to the same code points and remaps the rest to code points starting at 256.
_PRINTABLE_BYTES = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
_REMAPPED_CODE_POINTS = {
    byte: 256 + index
    for index, byte in enumerate(sorted(set(range(256)) - _PRINTABLE_BYTES))
}
BYTE_ALPHABET = "".join(
    chr(_REMAPPED_CODE_POINTS.get(byte, byte)) for byte in range(256)
)


@dataclass(frozen=True)
class ByteMerges:
    """BPE lookup tables: token ids for non-final and final bytes, and merge pairs and their result ids by rank."""

    inner_ids: np.ndarray
    final_ids: np.ndarray
    pairs: pd.Index
    results: np.ndarray

    @classmethod
    def of_model(cls, model: dict) -> "ByteMerges":
        """Build the lookup tables from the ``model`` section of a tokenizer definition."""
        vocab = model["vocab"]
        suffix = model["end_of_word_suffix"] or ""
        inner_ids, final_ids = (
            np.int32([vocab[char + ending] for char in BYTE_ALPHABET])
            for ending in ("", suffix)
        )
        pairs = pd.Index(
            [vocab[left] << 32 | vocab[right] for left, right in model["merges"]],
            np.int64,
        )
        return cls(
            inner_ids,
            final_ids,
            pairs,
            np.int32([vocab[left + right] for left, right in model["merges"]]),
        )

    def encode(self, pre_tokens: pa.Array) -> pa.Array:
        """Encode each pre-token as a binary value of packed 32-bit token ids.

        Pre-tokens with the same token count are processed as one matrix. Each row applies its lowest-rank merge
        (leftmost on ties) and moves to the matrix that is one column narrower. A row is done when no merge applies.
        """
        data, offsets = flatten_bytes(pre_tokens)
        ids = self.inner_ids[data]
        counts = np.diff(offsets)
        last_positions = offsets[1:][counts > 0] - 1
        ids[last_positions] = self.final_ids[data[last_positions]]
        sizes = counts.copy()
        initial_ranks = self._ranks(ids, np.roll(ids, -1))
        max_len = sizes.max(initial=0)
        rows = np.empty(0, np.int64)
        tokens = np.empty((0, max_len), np.int32)
        ranks = np.empty((0, max_len), np.uint32)
        for width in range(max_len, 0, -1):
            new_rows = np.flatnonzero(sizes == width)
            positions = offsets[new_rows, None] + np.arange(width)
            rows = np.append(rows, new_rows)
            tokens = np.vstack([tokens, ids[positions]])
            ranks = np.vstack([ranks, initial_ranks[positions]])
            ranks[:, -1] = len(self.pairs)
            merge_pos = ranks.argmin(axis=1)
            finished = ranks[np.arange(len(rows)), merge_pos] >= len(self.pairs)
            (
                ids[offsets[rows[finished], None] + np.arange(width)],
                counts[rows[finished]],
            ) = (tokens[finished], width)
            rows, (tokens, ranks) = rows[~finished], self._merge(
                tokens[~finished], ranks[~finished], merge_pos[~finished]
            )
        return binary_array(
            ids[np.arange(len(ids)) < np.repeat(offsets[:-1] + counts, sizes)],
            sizes_to_offsets(counts),
        )

    def _merge(
        self, tokens: np.ndarray, ranks: np.ndarray, merge_pos: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Merge each row's token at ``merge_pos`` with the next one and recompute the ranks of adjacent pairs."""
        rows = np.arange(len(merge_pos))
        last_col = tokens.shape[1] - 2
        merged_ids = self.results[ranks[rows, merge_pos]]
        before_merge = np.arange(last_col + 1) < merge_pos[:, None]
        tokens, ranks = (
            np.where(before_merge, matrix[:, :-1], matrix[:, 1:])
            for matrix in (tokens, ranks)
        )
        tokens[rows, merge_pos] = merged_ids
        # At either end of a row, the update for the missing neighbour goes to the last column, a no-merge sentinel.
        ranks[rows, merge_pos - 1] = self._ranks(
            tokens[rows, merge_pos - 1], merged_ids
        )
        ranks[rows, merge_pos] = self._ranks(
            merged_ids, tokens[rows, np.minimum(merge_pos + 1, last_col)]
        )
        return tokens, ranks

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return each pair's merge rank, or a sentinel greater than all ranks if the pair has no merge."""
        return self.pairs.get_indexer(left.astype(np.int64) << 32 | right).astype(
            np.uint32
        )
