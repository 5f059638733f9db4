"""Word splitting and word windows over a batch of texts. Words are delimited by ASCII whitespace."""

from functools import cached_property

import numpy as np
import pyarrow as pa
import xxhash

from cineledger.llm.batches import flatten_bytes, sizes_to_offsets, sum_segments

SPACE = 0x20
# Odd multipliers for polynomial hashes of word sequences. Different bases give independent hashes.
BASE = np.uint64(0x9E3779B97F4A7C15)
OTHER_BASE = np.uint64(0xC2B2AE3D27D4EB4F)

_LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)
_LONG_WORD_BYTES = 32


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a 64-bit bijection in which every output bit depends on every input bit."""
    values = values ^ (values >> np.uint64(30))
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def is_whitespace(data: np.ndarray) -> np.ndarray:
    """Return a mask of ASCII whitespace bytes: space, and tab through carriage return."""
    return (data == SPACE) | (data - np.uint8(9) < 5)


def collapse_whitespace(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Collapse each run of whitespace to a single space and return the resulting bytes and offsets."""
    data, offsets = flatten_bytes(texts)
    is_space = is_whitespace(data)
    keep_mask = np.ones(len(data), bool)
    keep_mask[1:] = ~(is_space[1:] & is_space[:-1])
    keep_mask[offsets[offsets < len(data)]] = True
    dropped_before = np.searchsorted(np.flatnonzero(~keep_mask), offsets)
    return (
        np.maximum(data, is_space * np.uint8(SPACE))[keep_mask],
        offsets - dropped_before,
    )


class WordBatch:
    """A batch's words as one flat sequence. Text ``i`` spans the word indices ``first[i]:first[i + 1]``."""

    def __init__(self, texts: pa.Array | pa.ChunkedArray):
        self.data, self.offsets = flatten_bytes(texts)
        is_word_byte = ~is_whitespace(self.data)
        # True where a byte belongs to the same word as the previous byte.
        continues_word = np.zeros(len(is_word_byte) + 1, bool)
        continues_word[1:-1] = is_word_byte[1:] & is_word_byte[:-1]
        continues_word[self.offsets] = False
        self.starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
        self.ends = np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1
        self.first = np.searchsorted(self.starts, self.offsets)
        self.counts = np.diff(self.first)

    def __len__(self) -> int:
        return len(self.starts)

    def per_word(self, values: np.ndarray) -> np.ndarray:
        """Repeat each text's value once for each of its words."""
        return np.repeat(values, self.counts)

    def per_text(self, values: np.ndarray, dtype: type = np.int64) -> np.ndarray:
        """Sum the per-word values within each text."""
        return sum_segments(values, self.first, dtype)

    def places(self) -> np.ndarray:
        """Return each word's zero-based position within its text."""
        return np.arange(len(self)) - self.per_word(self.first[:-1])

    def begins_window(self, width: int) -> np.ndarray:
        """Return a mask of the words followed by at least ``width - 1`` more in the same text."""
        is_start = np.ones(len(self), bool)
        for offset in range(1, width):
            is_start[self.first[1:][self.counts >= offset] - offset] = False
        return is_start

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word, computed eight bytes at a time."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        chunks = np.ndarray(len(self.data), "<u8", padded, strides=1)
        sizes = self.ends - self.starts
        hashes = mix64(
            (chunks[self.starts] & _LOW_BYTE_MASKS.take(sizes, mode="clip"))
            + sizes.view(np.uint64) * BASE
        )
        pending = np.flatnonzero(sizes > 8)
        for offset in range(8, _LONG_WORD_BYTES, 8):
            next_chunks = chunks[self.starts[pending] + offset] & _LOW_BYTE_MASKS.take(
                sizes[pending] - offset, mode="clip"
            )
            hashes[pending] = mix64(hashes[pending] + next_chunks)
            pending = pending[sizes[pending] > offset + 8]
        for index in pending:
            hashes[index] = xxhash.xxh3_64_intdigest(
                self.data[self.starts[index] : self.ends[index]]
            )
        return hashes

    def window_hashes(
        self, width: int, starts: np.ndarray | None = None, base: np.uint64 = BASE
    ) -> np.ndarray:
        """Return a 64-bit hash of the ``width``-word window at each of ``starts``, by default at every word.

        The hash is meaningless for a window that extends past the end of its text.
        """
        padded = np.concatenate([self.hashes, np.zeros(width, np.uint64)])
        acc = np.full(len(self if starts is None else starts), width, np.uint64)
        for offset in range(width):
            acc *= base
            acc += (
                padded[offset : offset + len(self)]
                if starts is None
                else padded[offset:][starts]
            )
        return mix64(acc)

    def spaced(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the bytes and offsets of the texts reduced to their words, each followed by a single space."""
        data = np.insert(self.data, self.offsets[1:], SPACE)
        keep_mask = ~is_whitespace(data)
        separator_indices = self.ends + self.per_word(np.arange(len(self.counts)))
        data[separator_indices], keep_mask[separator_indices] = SPACE, True
        return data[keep_mask], sizes_to_offsets(
            self.per_text(self.ends - self.starts + 1)
        )

    def without(
        self, drop_mask: np.ndarray, keep_layout: bool
    ) -> tuple[np.ndarray, np.ndarray]:
        """Remove the masked words and their trailing whitespace, and return the resulting bytes and offsets.

        If ``keep_layout`` is false, the output is just the remaining words joined by single spaces.
        """
        word_to_text = self.per_word(np.arange(len(self.counts)))
        if keep_layout:
            text_indices = word_to_text[drop_mask]
            starts = self.starts[drop_mask]
            stops = np.minimum(
                np.append(self.starts, len(self.data))[1:][drop_mask],
                self.offsets[text_indices + 1],
            )
        else:
            text_indices = word_to_text[~drop_mask]
            starts = self.starts[~drop_mask]
            stops = self.ends[~drop_mask] + (np.diff(text_indices, append=-1) == 0)
        run_lengths = np.diff(
            np.column_stack([starts, stops]).ravel(), prepend=0, append=len(self.data)
        )
        in_span = np.repeat(np.arange(len(run_lengths)) % 2 == 1, run_lengths)
        offsets = sizes_to_offsets(stops - starts)[
            np.searchsorted(text_indices, np.arange(len(self.offsets)))
        ]
        if keep_layout:
            return self.data[~in_span], self.offsets - offsets
        return (
            np.maximum(self.data, is_whitespace(self.data) * np.uint8(SPACE))[in_span],
            offsets,
        )
