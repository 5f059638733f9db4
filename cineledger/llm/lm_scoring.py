"""Document scoring with a byte-level context-tree language model of the corpus and a word unigram baseline.

Both models grow with the corpus, so they are stored in one sharded key-value table rather than broadcast or pruned.
Each document group looks up its distinct words and n-grams in the shards and scores its texts from the responses.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cineledger.llm import context_tree
from cineledger.llm.batches import (
    map_batches,
    sum_segments,
    find_run_boundaries,
    slice_by_bytes,
)
from cineledger.llm.parcels import (
    SHUFFLE_BLOCK_SCHEMA,
    ShufflePlan,
    estimate_corpus_bytes,
    plan_shuffle,
    assign_shards,
    unpack_shuffle_blocks,
)
from cineledger.llm.words import BASE, WordBatch
from cineledger.workspace import materialize, tidy

CONTEXT_BYTES = 4
SMOOTHING = 0.1
GROUP_BYTES = 2**23

# Words never contain a line feed, so it serves as both the end-of-text marker and the initial context padding.
_END_MARKER_BYTE = 0x0A
_MAX_COMBINER_KEYS = 2**21


@tidy
def score_documents(
    docs: DataFrame,
    held_out: Column,
    depth: int = CONTEXT_BYTES,
    group_bytes: int = GROUP_BYTES,
) -> DataFrame:
    """Train on all documents except those where ``held_out`` is true, then score every document.

    Each text is normalised to its ASCII-lowercased words, each followed by one space, plus an end marker. Returns one
    row per input row with ``doc_id``, ``held_out`` and:

    - ``score``, the text's log10 probability under contexts of up to ``depth`` bytes, and its ``bits_per_byte``;
    - ``n_tokens``, the word count plus the end marker, and ``n_known``, the number of those tokens seen in training;
    - ``train_tokens`` and ``base_score``, the log10 probability under a unigram model with additive smoothing.

    Null or empty text is scored as just the end marker, and texts are never truncated. Duplicate rows are counted
    separately in training, and a null ``held_out`` is treated as false. With no training data, every byte has
    probability 1/256. Words are identified by a 64-bit hash. Other columns are ignored, and empty input produces
    empty output.
    """
    if not context_tree.SUBTREE_DEPTH <= depth <= context_tree.GREATEST_DEPTH:
        raise ValueError(
            f"The depth must be from {context_tree.SUBTREE_DEPTH} to {context_tree.GREATEST_DEPTH} bytes."
        )
    input_docs = docs.select(
        F.col("doc_id").cast("long"),
        "text",
        F.coalesce(held_out, F.lit(False)).alias("held_out"),
    )
    corpus_bytes, num_train_docs = input_docs.agg(
        estimate_corpus_bytes(), F.count_if(~F.col("held_out"))
    ).first()

    counts = map_batches(
        input_docs.drop("doc_id"),
        partial(_count_words_and_ngrams, depth),
        "is_word boolean, item long, count long",
    )
    counts = materialize(
        counts.groupBy("is_word", "item").agg(F.sum("count").alias("count")), "counts"
    )
    is_word, count = F.col("is_word"), F.col("count")
    agg_exprs = (
        F.count_if(~is_word),
        F.count_if(is_word & (count > 0)),
        F.nvl(F.sum(F.when(is_word, count)), F.lit(0)),
    )
    num_ngrams, vocab_size, num_train_words = counts.agg(*agg_exprs).first()
    shuffle_plan = plan_shuffle(docs.sparkSession, corpus_bytes, group_bytes)
    scorer = _Scorer(
        depth,
        shuffle_plan,
        num_train_docs,
        num_train_words + num_train_docs,
        vocab_size + (num_train_docs > 0),
    )

    ngram_counts = counts.filter(~is_word).select(F.col("item").alias("gram"), "count")
    log_probs = context_tree.log10_probabilities(
        ngram_counts, num_ngrams, depth
    ).select(F.lit(False), "gram", "value")
    model = (
        counts.filter(is_word)
        .select("is_word", "item", count.cast("double").alias("value"))
        .union(log_probs)
    )
    shards = shuffle_plan.dealt(
        model.mapInArrow(scorer.address, "shard int, key long, value double"), "shard"
    )

    # The request and scoring stages reuse the same shuffle of the texts.
    grouped = shuffle_plan.groups_of(input_docs)
    requests = grouped.applyInArrow(
        lambda group: scorer.ask(group), SHUFFLE_BLOCK_SCHEMA
    )
    return shuffle_plan.deliver_to(
        grouped,
        shuffle_plan.deliver_to(shards, requests, scorer.answer, SHUFFLE_BLOCK_SCHEMA),
        scorer.score,
        "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, "
        "score double, bits_per_byte double",
    )


@dataclass(frozen=True)
class _Scorer:
    """Executor-side model lookup and scoring.

    Words are keyed by their hash. N-grams are keyed by their value times an odd constant, which is a bijection.
    """

    depth: int
    routes: ShufflePlan
    ends: int
    tokens: int
    vocabulary: int

    def address(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Assign a lookup key and shard to each model entry."""
        for batch in batches:
            items = batch["item"].to_numpy().view(np.uint64)
            keys = np.where(batch["is_word"], items, items * BASE)
            shard_ids = assign_shards(keys, self.routes.parts).astype(np.int32)
            yield pa.record_batch(
                {
                    "shard": shard_ids,
                    "key": keys.view(np.int64),
                    "value": batch["value"],
                }
            )

    def ask(self, group: pa.Table) -> pa.Table:
        """Build per-shard lookup requests for the group's distinct keys."""
        keys = self._distinct_keys(group["text"])
        return self.routes.wrap(
            keys, assign_shards(keys, self.routes.parts), group["group"][0]
        )

    def answer(self, shard: pa.Table, requests: pa.Table) -> pa.Table:
        """Look up the requested keys, returning values in request order to avoid shuffling the keys again."""
        keys, senders = unpack_shuffle_blocks(requests, np.int64)
        values = shard["value"].take(pc.index_in(keys, shard["key"].combine_chunks()))
        return self.routes.wrap(values.to_numpy(), senders, shard["shard"][0])

    def score(self, group: pa.Table, responses: pa.Table) -> pa.Table:
        """Score each text from the lookup responses by summing log probabilities over its words and bytes."""
        keys, (values, _) = pd.Index(
            self._distinct_keys(group["text"])
        ), unpack_shuffle_blocks(responses, np.float64)
        normaliser = self.tokens + SMOOTHING * (self.vocabulary + 1)
        end_score = np.log10((self.ends + SMOOTHING) / normaliser)
        scored_tables = []
        for row_slice in slice_by_bytes(group["text"]):
            words, ngrams, offsets = _extract_words_and_ngrams(
                group["text"][row_slice], self.depth
            )
            counts = values[keys.get_indexer(words.hashes)]
            scores = sum_segments(
                values[keys.get_indexer(ngrams * BASE)], offsets, float
            )
            columns = {
                "doc_id": group["doc_id"][row_slice],
                "held_out": group["held_out"][row_slice],
                "n_tokens": words.counts + 1,
                "n_known": words.per_text(counts > 0) + (self.ends > 0),
                "train_tokens": np.full(len(scores), self.tokens),
                "base_score": words.per_text(
                    np.log10((counts + SMOOTHING) / normaliser), float
                )
                + end_score,
                "score": scores,
                "bits_per_byte": -scores * np.log2(10) / np.diff(offsets),
            }
            scored_tables.append(pa.table(columns))
        return pa.concat_tables(scored_tables)

    def _distinct_keys(self, texts: pa.ChunkedArray) -> np.ndarray:
        key_arrays = []
        for row_slice in slice_by_bytes(texts):
            words, ngrams, _ = _extract_words_and_ngrams(texts[row_slice], self.depth)
            key_arrays += [
                _value_counts(words.hashes)[0],
                _value_counts(ngrams)[0] * BASE,
            ]
        return _value_counts(np.concatenate(key_arrays))[0]


def _extract_words_and_ngrams(
    texts: pa.Array, depth: int
) -> tuple[WordBatch, np.ndarray, np.ndarray]:
    """Return the words, one n-gram per byte and end marker, and the offset of each text's n-grams."""
    words = WordBatch(pc.ascii_lower(texts))
    data, offsets = words.spaced()
    # Left-pad each text with end markers as context. The first marker also terminates the previous text.
    padded = np.append(
        np.insert(data, np.repeat(offsets[:-1], depth), _END_MARKER_BYTE),
        np.full(8, _END_MARKER_BYTE, np.uint8),
    )
    ngrams = np.ndarray(len(padded) - 7 - depth, "<u8", padded, strides=1) & np.uint64(
        2 ** (8 * depth + 8) - 1
    )
    end_indices = offsets[1:-1] + depth * np.arange(len(offsets) - 2)
    return (
        words,
        np.delete(ngrams, (end_indices[:, None] + np.arange(1, depth)).ravel()),
        offsets + np.arange(len(offsets)),
    )


def _value_counts(items: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct items in ascending order and their counts."""
    sorted_items = np.sort(items)
    boundaries = find_run_boundaries(sorted_items)
    return sorted_items[boundaries[:-1]], np.diff(boundaries)


def _count_words_and_ngrams(
    depth: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield partial training counts for the partition's words and n-grams. Items seen only in held-out texts get 0."""
    partial_counts: dict[bool, list] = {True: [], False: []}
    for batch in batches:
        for is_training in (True, False):
            texts = batch["text"].filter(pc.not_equal(batch["held_out"], is_training))
            for row_slice in slice_by_bytes(texts):
                words, ngrams, _ = _extract_words_and_ngrams(texts[row_slice], depth)
                for is_word, (items, counts) in (
                    (True, _value_counts(words.hashes)),
                    (False, _value_counts(ngrams)),
                ):
                    partial_counts[is_word].append((items, counts * is_training))
                    if (
                        sum(len(items) for items, _ in partial_counts[is_word])
                        > _MAX_COMBINER_KEYS
                    ):
                        yield _merge_counts(is_word, partial_counts[is_word])
                        partial_counts[is_word] = []
    yield from (
        _merge_counts(is_word, remaining)
        for is_word, remaining in partial_counts.items()
        if remaining
    )


def _merge_counts(
    is_word: bool, partial_counts: Iterable[tuple[np.ndarray, np.ndarray]]
) -> pa.RecordBatch:
    items, counts = map(np.concatenate, zip(*partial_counts))
    order = np.argsort(items, kind="stable")
    boundaries = find_run_boundaries(items[order])
    items = items[order[boundaries[:-1]]].view(np.int64)
    counts = sum_segments(counts[order], boundaries)
    return pa.record_batch(
        {"is_word": np.full(len(items), is_word), "item": items, "count": counts}
    )
