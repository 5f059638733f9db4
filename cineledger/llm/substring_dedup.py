"""Substring deduplication: remove spans that occur in an earlier document, using fixed-size blocks as anchors.

Each document is split into non-overlapping blocks of half a window, so every window contains a full block.

1. Blocks are indexed by hash, and every word n-gram of the same length probes the index. Four bytes per probe are
   enough, since a false positive only costs time.
2. Each hit is extended left and right to every full window that contains it. Extensions are compared by fingerprint
   rather than pairwise, so a span shared by a million documents costs a million records.
3. Windows that occur in an earlier document are merged into maximal spans, which are then removed.

Two different windows collide only if they share both a 64-bit fingerprint and a shard, which is chosen by a second
hash. Shard size is fixed, so the collision probability stays near 1e-13 per window regardless of corpus size.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cineledger.llm.batches import binary_array, find_run_boundaries, struct_array
from cineledger.llm.parcels import (
    SHUFFLE_BLOCK_SCHEMA,
    ShufflePlan,
    estimate_corpus_bytes,
    is_in,
    plan_shuffle,
    assign_shards,
    unpack_shuffle_blocks,
)
from cineledger.llm.words import OTHER_BASE, WordBatch

WINDOW_WORDS = 13
GROUP_BYTES = 2**22

_RESULT_SCHEMA = "text string, n_words long, n_removed long, repeats array<struct<start: long, length: long>>"
# A probe's two lowest bits flag whether the n-gram is a block in its group and whether it occurs there more than once.
_IS_BLOCK = np.uint64(1)
_OCCURS_TWICE = np.uint64(2)
_FLAGS = np.uint64(3)
_HALF = np.uint64(32)
_LOWER_HALF = np.uint64(2**32 - 1)


def remove_duplicate_spans(
    docs: DataFrame,
    window: int = WINDOW_WORDS,
    keep_layout: bool = True,
    group_bytes: int = GROUP_BYTES,
) -> DataFrame:
    """Remove every span of ``window`` words that also occurs in a document with a smaller ``doc_id``.

    Returns every row with its remaining ``text``, ``n_words``, ``n_removed`` and the maximal ``repeats`` as word
    positions. Spans are matched against the original input, and repeats within a document are ignored. The remaining
    text keeps its whitespace if ``keep_layout`` is set, and is otherwise joined with single spaces.

    Null text becomes an empty string, and text shorter than the window keeps all its words. A task holds one group of
    about ``group_bytes`` in memory, or one longer text. Rows with the same id are not deduplicated against each other,
    and null ids sort last. Other columns are passed through unless their names conflict with the result columns.
    """
    if window < 1:
        raise ValueError("A window needs at least one word.")
    result_schema = StructType.fromDDL(_RESULT_SCHEMA)
    passthrough = F.struct(
        *(docs[f"`{name}`"] for name in docs.drop(*result_schema.names).columns)
    )
    input_df = docs.select(
        F.col("doc_id").cast("long"), "text", passthrough.alias("carried")
    )
    corpus_bytes, min_id, max_id = input_df.agg(
        estimate_corpus_bytes(), F.min("doc_id"), F.max("doc_id")
    ).first()
    plan = plan_shuffle(docs.sparkSession, corpus_bytes, group_bytes)
    rank_type = np.min_scalar_type(min((max_id or 0) - (min_id or 0) + 1, 2**64 - 1))
    finder = _DuplicateSpanFinder(window, plan, min_id or 0, rank_type, keep_layout)

    # All three steps reuse the same shuffle of the texts.
    grouped = plan.groups_of(input_df)
    probes_df = grouped.applyInArrow(
        lambda group: finder.probe(group), SHUFFLE_BLOCK_SCHEMA
    )
    extensions_df = plan.deliver_to(
        grouped,
        plan.deliver(probes_df, finder.match_blocks),
        finder.extend,
        SHUFFLE_BLOCK_SCHEMA,
    )
    schema = StructType([input_df.schema["carried"], *result_schema])
    result_df = plan.deliver_to(
        grouped,
        plan.deliver(extensions_df, finder.match_extensions),
        finder.cut,
        schema,
    )
    return result_df.select("carried.*", *result_schema.names)


@dataclass(frozen=True)
class _DuplicateSpanFinder:
    """Executor-side steps. A document's rank is its id minus the minimum id, in the narrowest dtype that fits."""

    window: int
    routes: ShufflePlan
    lowest_id: int
    rank_type: np.dtype
    keep_layout: bool

    @property
    def block(self) -> int:
        return (self.window + 1) // 2

    @property
    def extension_type(self) -> np.dtype:
        return np.dtype([("fingerprint", np.uint64), ("rank", self.rank_type)])

    def probe(self, group: pa.Table) -> pa.Table:
        """Send a probe for each distinct block-length n-gram to its index shard."""
        words = WordBatch(group["text"])
        flagged_hashes = words.window_hashes(self.block) & ~_FLAGS | (
            words.places() % self.block == 0
        )
        flagged_hashes = np.sort(
            flagged_hashes[
                words.begins_window(self.block)
                & words.per_word(words.counts >= self.window)
            ]
        )
        boundaries = find_run_boundaries(flagged_hashes | _FLAGS)
        probes = (
            flagged_hashes[boundaries[1:] - 1]
            | (np.diff(boundaries) > 1) * _OCCURS_TWICE
        )
        return self.routes.wrap(
            probes.astype(np.uint32),
            assign_shards(probes, self.routes.parts),
            group["group"][0],
        )

    def match_blocks(self, shard: pa.Table) -> pa.Table:
        """Return the probes whose n-gram is a block at one position and also occurs at another."""
        probes, senders = unpack_shuffle_blocks(shard, np.uint32)
        probes_with_sender = np.sort(
            probes.astype(np.uint64) << _HALF | senders.view(np.uint64)
        )
        probes = probes_with_sender >> _HALF
        boundaries = find_run_boundaries(probes | _FLAGS)
        flags = (
            np.bitwise_or.reduceat(probes, boundaries[:-1])
            | (np.diff(boundaries) > 1) * _OCCURS_TWICE
        )
        is_hit = np.repeat(flags & _FLAGS == _FLAGS, np.diff(boundaries))
        return self.routes.wrap(
            np.uint32(probes[is_hit] | _FLAGS),
            probes_with_sender[is_hit] & _LOWER_HALF,
            shard["receiver"][0],
        )

    def extend(self, group: pa.Table, hits: pa.Table) -> pa.Table:
        """Send each distinct window containing a hit to its shard, with its minimum document rank in the group."""
        words, (probes, shards) = WordBatch(group["text"]), unpack_shuffle_blocks(
            hits, np.uint32
        )
        ngram_hashes = words.window_hashes(self.block)
        probe_keys = (
            assign_shards(ngram_hashes, self.routes.parts).view(np.uint64) << _HALF
            | ngram_hashes & _LOWER_HALF
            | _FLAGS
        )
        is_hit = is_in(probe_keys, shards.view(np.uint64) << _HALF | probes)
        contains_hit = _dilate_mask(is_hit[::-1], self.window - self.block + 1)[::-1]
        starts = np.flatnonzero(contains_hit & words.begins_window(self.window))
        starts, fingerprints, boundaries = _sort_by_fingerprint(
            starts, words.window_hashes(self.window, starts)
        )
        extensions = np.empty(len(boundaries) - 1, self.extension_type)
        extensions["fingerprint"] = fingerprints[boundaries[:-1]]
        extensions["rank"] = np.minimum.reduceat(
            words.per_word(self._ranks(group))[starts], boundaries[:-1]
        )
        receivers = assign_shards(
            words.window_hashes(self.window, starts[boundaries[:-1]], OTHER_BASE),
            self.routes.parts,
        )
        return self.routes.wrap(extensions, receivers, group["group"][0])

    def match_extensions(self, shard: pa.Table) -> pa.Table:
        """Send each group the fingerprints of its windows that occur in an earlier document in another group."""
        extensions, senders = unpack_shuffle_blocks(shard, self.extension_type)
        order, fingerprints, boundaries = _sort_by_fingerprint(
            np.arange(len(senders)), extensions["fingerprint"]
        )
        is_duplicate = _is_later_occurrence(extensions["rank"][order], boundaries)
        return self.routes.wrap(
            fingerprints[is_duplicate],
            senders[order[is_duplicate]],
            shard["receiver"][0],
        )

    def cut(self, group: pa.Table, duplicates: pa.Table) -> pa.Table:
        """Remove windows that occur in an earlier document, whether in this group or another."""
        words = WordBatch(group["text"])
        starts = np.flatnonzero(words.begins_window(self.window))
        fingerprints = words.window_hashes(self.window)[starts]
        is_duplicate = np.zeros(len(words), bool)
        is_duplicate[starts] = is_in(
            fingerprints, unpack_shuffle_blocks(duplicates, np.uint64)[0]
        )
        sorted_hashes = np.sort(fingerprints)
        repeats_in_group = is_in(
            fingerprints, sorted_hashes[1:][sorted_hashes[1:] == sorted_hashes[:-1]]
        )
        starts, _, boundaries = _sort_by_fingerprint(
            starts[repeats_in_group], fingerprints[repeats_in_group]
        )
        is_duplicate[
            starts[
                _is_later_occurrence(
                    words.per_word(self._ranks(group))[starts], boundaries
                )
            ]
        ] = True
        is_removed = _dilate_mask(is_duplicate, self.window)
        return pa.table(
            {
                "carried": group["carried"],
                "text": binary_array(*words.without(is_removed, self.keep_layout)).view(
                    pa.string()
                ),
                "n_words": words.counts,
                "n_removed": words.per_text(is_removed),
                "repeats": _find_removed_spans(words, is_removed),
            }
        )

    def _ranks(self, group: pa.Table) -> np.ndarray:
        ranks = (
            group["doc_id"].fill_null(0).to_numpy() - np.int64(self.lowest_id)
        ).astype(self.rank_type)
        ranks[group["doc_id"].is_null().to_numpy()] = np.iinfo(self.rank_type).max
        return ranks


def _sort_by_fingerprint(
    items: np.ndarray, fingerprints: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return both arrays sorted by fingerprint, plus the boundaries of each run of equal fingerprints."""
    order = np.argsort(fingerprints)
    fingerprints = fingerprints[order]
    return items[order], fingerprints, find_run_boundaries(fingerprints)


def _is_later_occurrence(ranks: np.ndarray, boundaries: np.ndarray) -> np.ndarray:
    return ranks > np.repeat(
        np.minimum.reduceat(ranks, boundaries[:-1]), np.diff(boundaries)
    )


def _dilate_mask(mask: np.ndarray, width: int) -> np.ndarray:
    """Return a copy of ``mask`` with each true value extended over the next ``width - 1`` positions."""
    dilated = mask.copy()
    for shift in range(1, width):
        dilated[shift:] |= mask[:-shift]
    return dilated


def _find_removed_spans(words: WordBatch, is_removed: np.ndarray) -> pa.Array:
    """Return the start position and length of each maximal span of removed words, per text."""
    boundaries = np.union1d(find_run_boundaries(is_removed), words.first)
    is_removed_span = is_removed[boundaries[:-1]]
    starts = boundaries[:-1][is_removed_span]
    lengths = np.diff(boundaries)[is_removed_span]
    offsets = np.searchsorted(starts, words.first)
    spans = struct_array(
        start=starts - np.repeat(words.first[:-1], np.diff(offsets)), length=lengths
    )
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), spans)
