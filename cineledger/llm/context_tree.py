"""Byte-level context-tree weighting (CTW) from n-gram counts. An n-gram is a byte plus the ``depth`` bytes before it.

See Willems, Shtarkov and Tjalkens, "The Context-Tree Weighting Method: Basic Properties" (1995). Each byte is
decomposed into eight binary decisions, and each of the 255 possible decisions has its own context tree. Every node
averages its Krichevsky-Trofimov (KT) estimate with the product of its children's weighted probabilities. The weights
depend only on counts, not on text order, so the model can be trained with a sum aggregation.

Subtrees rooted at the two most recent context bytes are independent and are distributed across tasks. Only the top
two levels, at most 255 * 257 nodes, are computed on the driver.

An n-gram is packed into an integer with the target byte in the highest position, followed by its context, most recent
byte first. A node key packs the decision followed by the context, so ``key >> 8`` is the parent's key.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cineledger.llm.batches import find_run_boundaries
from cineledger.llm.parcels import compute_num_partitions

SUBTREE_DEPTH, GREATEST_DEPTH = 2, 6

_GRAMS_PER_TASK = 200_000


@dataclass(frozen=True)
class _TreeLevel:
    """Nodes at one tree depth, sorted by key, with their bit counts and weighted log probabilities.

    A node's probability of a 1 bit is ``own + inherited * p``, where ``p`` is that of its child on the context path.
    """

    keys: np.ndarray
    zeros: np.ndarray
    ones: np.ndarray
    weighted: np.ndarray
    own: np.ndarray
    inherited: np.ndarray


def log10_probabilities(counts_df: DataFrame, num_ngrams: int, depth: int) -> DataFrame:
    """Fit CTW on ``num_ngrams`` rows of (``gram``, ``count``) and return each log10 P(byte | context) as ``value``.

    To score an unseen n-gram, include it with a count of 0.
    """
    subtree_key = F.shiftright("gram", 8 * (depth - SUBTREE_DEPTH)).bitwiseAND(
        2 ** (8 * SUBTREE_DEPTH) - 1
    )
    bucketed_df = counts_df.withColumn(
        "forest",
        F.pmod(
            F.xxhash64(subtree_key),
            F.lit(compute_num_partitions(num_ngrams, _GRAMS_PER_TASK)),
        ),
    )

    def aggregate_bucket(bucket: pa.Table) -> pa.Table:
        sums = (
            _aggregate_by_parent(roots)[0]
            for _, _, roots, _ in _evaluate_subtrees(bucket, depth)
        )
        return pa.table(
            list(map(np.concatenate, zip(*sums))), ["key", "zeros", "ones", "children"]
        )

    partials_df = bucketed_df.groupBy("forest").applyInArrow(
        aggregate_bucket, "key long, zeros long, ones long, children double"
    )
    totals = (
        partials_df.groupBy("key")
        .sum("zeros", "ones", "children")
        .toArrow()
        .sort_by("key")
    )
    own, inherited = _collapse_top_levels(
        _build_level(*(column.to_numpy() for column in totals.columns))
    )

    def score_bucket(bucket: pa.Table) -> pa.Table:
        log_probs = np.zeros(len(bucket))
        for bits, probs, roots, root_indices in _evaluate_subtrees(bucket, depth):
            parent_keys = roots.keys[root_indices] >> 8
            probs = own[parent_keys] + inherited[parent_keys] * probs
            log_probs += np.log10(np.where(bits, probs, 1 - probs))
        return pa.table({"gram": bucket["gram"], "value": log_probs})

    return bucketed_df.groupBy("forest").applyInArrow(
        score_bucket, "gram long, value double"
    )


def _evaluate_subtrees(
    bucket: pa.Table, depth: int
) -> Iterator[tuple[np.ndarray, np.ndarray, _TreeLevel, np.ndarray]]:
    """For each bit position, yield the n-grams' bits, their subtree P(1), the roots, and each n-gram's root index."""
    ngrams = bucket["gram"].to_numpy()
    counts = bucket["count"].to_numpy()
    contexts = ngrams & (2 ** (8 * depth) - 1)
    prefixed_bytes = ngrams >> 8 * depth | 256
    for remaining_bits in range(8, 0, -1):
        keys = prefixed_bytes >> remaining_bits << 8 * depth | contexts
        bits = prefixed_bytes >> remaining_bits - 1 & 1
        keys, node_indices = np.unique(keys, return_inverse=True)
        bit_counts = np.zeros(2 * len(keys), np.int64)
        np.add.at(bit_counts, 2 * node_indices + bits, counts)
        level = _build_level(keys, bit_counts[::2], bit_counts[1::2], children=None)
        probs = level.own[node_indices]
        for _ in range(depth - SUBTREE_DEPTH):
            sums, parent_indices = _aggregate_by_parent(level)
            level = _build_level(*sums)
            node_indices = parent_indices[node_indices]
            probs = level.own[node_indices] + level.inherited[node_indices] * probs
        yield bits, probs, level, node_indices


def _collapse_top_levels(first_level: _TreeLevel) -> tuple[np.ndarray, np.ndarray]:
    """Combine depths 0 and 1 into ``own`` and ``inherited`` coefficient arrays indexed by depth-1 key."""
    sums, parent_indices = _aggregate_by_parent(first_level)
    root_level = _build_level(*sums)
    own = np.zeros(2**16)
    inherited = np.zeros(2**16)
    own[first_level.keys] = (
        root_level.own[parent_indices]
        + root_level.inherited[parent_indices] * first_level.own
    )
    inherited[first_level.keys] = (
        root_level.inherited[parent_indices] * first_level.inherited
    )
    return own, inherited


def _aggregate_by_parent(
    level: _TreeLevel,
) -> tuple[tuple[np.ndarray, ...], np.ndarray]:
    """Return the parents' keys, bit counts and summed child log probabilities, plus each node's parent index."""
    offsets = find_run_boundaries(level.keys >> 8)
    sums = (
        np.add.reduceat(values, offsets[:-1])
        for values in (level.zeros, level.ones, level.weighted)
    )
    return (level.keys[offsets[:-1]] >> 8, *sums), np.repeat(
        np.arange(len(offsets) - 1), np.diff(offsets)
    )


def _build_level(
    keys: np.ndarray, zeros: np.ndarray, ones: np.ndarray, children: np.ndarray | None
) -> _TreeLevel:
    log_kt = (
        _log_gamma(zeros + 0.5)
        + _log_gamma(ones + 0.5)
        - _log_gamma(zeros + ones + 1.0)
        - math.log(math.pi)
    )
    probs = (ones + 0.5) / (zeros + ones + 1)
    if children is None:
        return _TreeLevel(keys, zeros, ones, log_kt, probs, np.zeros(len(keys)))
    log_total = np.logaddexp(log_kt, children)
    kt_weight = np.exp(log_kt - log_total)
    return _TreeLevel(
        keys, zeros, ones, log_total - math.log(2), kt_weight * probs, 1 - kt_weight
    )


def _log_gamma(values: np.ndarray) -> np.ndarray:
    encoded = pa.array(values).dictionary_encode()
    return np.array([math.lgamma(value) for value in encoded.dictionary.to_numpy()])[
        encoded.indices.to_numpy()
    ]
