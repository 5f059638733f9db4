"""Near-duplicate document detection using an inverted-index join on MinHash signatures.

The probability that two signatures collide in a coordinate equals the Jaccard similarity of their sets. Documents are
indexed by (coordinate, value), and pairs that share at least a threshold number of posting lists become candidates.

- Prefix filtering: with posting lists sorted by length, a candidate pair must collide outside its ``threshold - 1``
  longest lists. Only the shorter lists are merged, which excludes boilerplate and most documents entirely.
- Skipping: long lists are probed only for documents that have collided, and already connected documents are skipped.

Candidates are grouped into connected components, within which every match is verified on the full shingle sets.
Documents with identical sets are processed as a single node. See Li, Lu and Lu, "Efficient Merging and Filtering
Algorithms for Approximate String Searches" (2008).

Pages that share a template are all candidates of each other, but few actually match. These large groups are split by
their members' rarest shingles before verification, which preserves every match and keeps the cost linear. See Xiao
et al., "Efficient Similarity Joins for Near Duplicate Detection" (2008).
"""

import math
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cineledger.llm import tiles
from cineledger.llm.batches import (
    binary_array,
    flatten_bytes,
    sizes_to_offsets,
    struct_array,
    make_text_udf,
)
from cineledger.llm.words import WordBatch, mix64
from cineledger.operators.rows import first_per_key
from cineledger.operators.skew import salted_join
from cineledger.workspace import materialize_for_join, materialize, tidy

SHINGLE_WORDS = 5
NUM_HASHES = 64
# The collision threshold is chosen so that a pair exactly at the required similarity is missed at most at this rate.
MAX_FALSE_NEGATIVE_RATE = 1e-6
DOCUMENTS_PER_BLOCK = 512

_SHINGLES_PER_DOCUMENT = 1024
_SLICE_BYTES = 2**18
_HASH_MULTIPLIERS = mix64(np.arange(1, NUM_HASHES + 1, dtype=np.uint64)) | np.uint64(1)
_SIGNATURE_SCHEMA = (
    "n_shingles long, fingerprint binary, signature array<long>, sketch binary"
)


@tidy
def near_copies(
    docs: DataFrame,
    percent: int = 80,
    shingle_words: int = SHINGLE_WORDS,
    block_documents: int = DOCUMENTS_PER_BLOCK,
) -> DataFrame:
    """Cluster documents whose ASCII-lowercased word shingles have a Jaccard similarity of at least ``percent / 100``.

    Returns one row per input row: ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in the connected
    component) and ``kept``. The threshold is inclusive. A text shorter than the shingle width forms a single shingle,
    texts are never truncated, and null or blank text has no shingles or matches. Rows with the same id are treated as
    one node. A row with a null id takes the component of an identical set that has an id, and otherwise is kept with
    a null component. Other columns are ignored, and empty input produces empty output.
    """
    min_collisions = compute_collision_threshold(percent / 100)
    if not min_collisions:
        raise ValueError(
            f"{NUM_HASHES} coordinates cannot reliably find a similarity of {percent} percent."
        )
    input_docs = docs.select(F.col("doc_id").cast("long"), "text")
    signature_udf = make_text_udf(
        lambda: partial(_compute_signatures, shingle_words),
        _SIGNATURE_SCHEMA,
        _SLICE_BYTES,
    )
    signatures = materialize(
        input_docs.select("doc_id", signature_udf("text").alias("set")).select(
            "doc_id", "set.*"
        ),
        "signatures",
    )
    distinct_sets = first_per_key(signatures.dropna(), ["fingerprint"], ["doc_id"])
    distinct_sets = materialize(
        distinct_sets.withColumnRenamed("doc_id", "node"), "sets"
    )

    postings = materialize(
        _apply_prefix_filter(distinct_sets, min_collisions), "prefixes"
    ).select(
        F.explode("prefix").alias("group"),
        "node",
        F.lit(1 / block_documents).alias("weight"),
        "payload",
    )
    candidate_groups = tiles.find_connected_components(
        tiles.spanning_links(
            postings,
            partial(_make_collision_predicate, min_collisions),
            _hot_buckets_to_candidates,
        )
    )
    members = _with_shingles(
        candidate_groups, input_docs, shingle_words, block_documents
    )
    edges = tiles.spanning_links(
        members,
        partial(_make_jaccard_predicate, percent),
        partial(_verify_large_groups, percent),
    )
    components = tiles.find_connected_components(edges)

    component_lookup = distinct_sets.join(components, "node", "left").select(
        "fingerprint", F.coalesce("root", "node").alias("root")
    )
    joined = salted_join(
        signatures, component_lookup, ["fingerprint"], spread_by=["doc_id"], how="left"
    )
    result = joined.select(
        "doc_id", "n_shingles", F.coalesce("root", "doc_id").alias("component_id")
    )
    return result.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def compute_collision_threshold(similarity: float) -> int:
    """Return the highest collision threshold that satisfies ``MAX_FALSE_NEGATIVE_RATE`` at the given similarity."""
    probabilities = (
        math.comb(NUM_HASHES, matches)
        * similarity**matches
        * (1 - similarity) ** (NUM_HASHES - matches)
        for matches in range(NUM_HASHES)
    )
    return sum(
        cumulative_prob <= MAX_FALSE_NEGATIVE_RATE
        for cumulative_prob in accumulate(probabilities)
    )


def _apply_prefix_filter(sets: DataFrame, needed: int) -> DataFrame:
    """For each set in at least ``needed`` shared posting lists, return all but the ``needed - 1`` longest lists."""
    postings = sets.select(
        "node", F.posexplode("signature").alias("coordinate", "value")
    )
    postings = postings.select("node", F.xxhash64("coordinate", "value").alias("list"))
    shared_lists = materialize(
        postings.groupBy("list").count().filter(F.col("count") > 1), "lists"
    )
    lists_by_length = F.sort_array(F.collect_list(F.struct("count", "list")))["list"]
    lists_per_node = (
        salted_join(postings, shared_lists, ["list"], spread_by=["node"])
        .groupBy("node")
        .agg(lists_by_length.alias("lists"))
    )
    prefix = F.slice("lists", 1, F.size("lists") - needed + 1)
    prefixes = lists_per_node.filter(F.size("lists") >= needed).select(
        "node", prefix.alias("prefix")
    )
    return prefixes.join(sets.select("node", F.col("sketch").alias("payload")), "node")


def _hot_buckets_to_candidates(crowds: DataFrame) -> DataFrame:
    """Treat each hot bucket as a single candidate group, which is cheaper to verify than to filter further."""
    roots = materialize_for_join(
        crowds.groupBy("group").agg(F.min("node").alias("root")), "firsts"
    )
    return crowds.join(roots, "group")


def _verify_large_groups(percent: int, crowds: DataFrame) -> DataFrame:
    """Split large candidate groups by shared rare shingles and return the verified edges within each subgroup."""
    subgroups = _get_group_members(
        tiles.find_connected_components(_link_by_rare_shingles(percent, crowds))
    )
    members = materialize(crowds.drop("group").join(subgroups, "node"), "members")
    return tiles.spanning_links(members, partial(_make_jaccard_predicate, percent))


def _link_by_rare_shingles(percent: int, members: DataFrame) -> DataFrame:
    """Return candidate edges that connect all matching sets, with at most one edge per shingle of each set.

    Each set's shingles are ranked by descending frequency within its group. In both sets of a pair, the rank of the
    rarest shared shingle is then at least the size of their intersection. If they match at similarity ``t``, that
    size is at least ``t`` of the larger set and ``2t / (1 + t)`` of the smaller one.
    """
    join_keys = ["group", "shingle"]
    postings = members.select(
        "group",
        "node",
        F.xxhash64("payload").alias("set"),
        (F.length("payload") / 8).cast("long").alias("size"),
        make_text_udf(lambda: _to_list_array, "array<long>")("payload").alias(
            "shingle"
        ),
    ).withColumn("shingle", F.explode("shingle"))
    shared_shingles = materialize_for_join(
        postings.groupBy(join_keys).count().filter(F.col("count") > 1),
        "shared-shingles",
    )
    rank = F.dense_rank().over(
        Window.partitionBy("node", "set").orderBy(F.desc("count"), "shingle")
    )
    ranked = salted_join(
        postings, shared_shingles, join_keys, spread_by=["node"]
    ).withColumn("rank", rank.cast("long"))
    probe_prefixes = materialize(
        ranked.filter(100 * F.col("rank") >= percent * F.col("size")), "rare-shingles"
    )
    index_prefixes = probe_prefixes.filter(
        (100 + percent) * F.col("rank") >= 2 * percent * F.col("size")
    )
    roots = index_prefixes.groupBy(join_keys).agg(F.min("node").alias("root"))
    edges = salted_join(probe_prefixes, roots, join_keys, spread_by=["node"]).select(
        "node", "root"
    )
    return edges.filter(F.col("node") != F.col("root")).distinct()


def _get_group_members(components: DataFrame) -> DataFrame:
    """Return every ``node`` in the components, including the roots, with its root as ``group``."""
    return components.select(
        F.explode(F.array("node", "root")).alias("node"), F.col("root").alias("group")
    ).distinct()


def _with_shingles(
    candidate_groups: DataFrame,
    docs: DataFrame,
    shingle_words: int,
    block_documents: int,
) -> DataFrame:
    """Return the members of each candidate group with their full shingle sets."""
    candidate_ids = _get_group_members(candidate_groups).withColumnRenamed(
        "node", "doc_id"
    )
    shingle_udf = make_text_udf(
        lambda: lambda texts: binary_array(*_hash_shingles(texts, shingle_words)),
        "binary",
    )
    members = docs.join(materialize_for_join(candidate_ids, "candidates"), "doc_id")
    members = members.select(
        "group", F.col("doc_id").alias("node"), shingle_udf("text").alias("payload")
    )
    relative_size = F.greatest(
        F.length("payload") / (8 * _SHINGLES_PER_DOCUMENT), F.lit(1)
    )
    return materialize(
        members.withColumn(
            "weight", F.least(relative_size / block_documents, F.lit(0.5))
        ),
        "members",
    )


def _hash_shingles(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of each text's sorted, distinct 64-bit shingle hashes, and the per-text offsets."""
    words = WordBatch(pc.ascii_lower(texts))
    hashes = words.window_hashes(width)
    is_window_start = words.begins_window(width)
    for word_count in range(1, width):
        short_text_starts = words.first[:-1][words.counts == word_count]
        if len(short_text_starts):
            hashes[short_text_starts], is_window_start[short_text_starts] = (
                words.window_hashes(word_count, short_text_starts),
                True,
            )
    hashes = hashes[is_window_start]
    offsets = sizes_to_offsets(words.per_text(is_window_start))
    for start, stop in zip(offsets.tolist(), offsets[1:].tolist()):
        hashes[start:stop].sort()
    is_first_occurrence = np.ones(len(hashes) + 1, bool)
    is_first_occurrence[1:-1] = hashes[1:] != hashes[:-1]
    is_first_occurrence[offsets] = True
    return hashes[is_first_occurrence[:-1]], offsets - np.searchsorted(
        np.flatnonzero(~is_first_occurrence), offsets
    )


def _to_list_array(sets: pa.Array) -> pa.Array:
    data, offsets = flatten_bytes(sets)
    return pa.ListArray.from_arrays(np.int32(offsets // 8), data.view(np.int64))


def _compute_signatures(width: int, texts: pa.Array) -> pa.Array:
    """Compute each shingle set's size, 128-bit fingerprint, MinHash signature and sketch.

    The fingerprint is null for an empty set. The sketch stores one byte of each signature coordinate.
    """
    shingles, offsets = _hash_shingles(texts, width)
    sizes = np.diff(offsets)
    permuted = np.empty_like(shingles)
    non_empty_indices = np.flatnonzero(sizes)
    signatures = np.zeros((len(texts), NUM_HASHES), np.uint64)
    for coordinate, multiplier in enumerate(_HASH_MULTIPLIERS):
        np.multiply(shingles, multiplier, out=permuted)
        signatures[non_empty_indices, coordinate] = np.minimum.reduceat(
            permuted, offsets[non_empty_indices]
        )
    digests = [
        xxhash.xxh3_128_digest(shingle_set) if len(shingle_set) else None
        for shingle_set in np.split(shingles, offsets[1:-1])
    ]
    signature_offsets = np.arange(len(texts) + 1, dtype=np.int32) * NUM_HASHES
    return struct_array(
        n_shingles=sizes,
        fingerprint=pa.array(digests, pa.binary()),
        signature=pa.ListArray.from_arrays(
            signature_offsets, signatures.view(np.int64).ravel()
        ),
        sketch=binary_array(signatures.astype(np.uint8).ravel(), signature_offsets),
    )


def _make_collision_predicate(needed: int, data: np.ndarray, _: np.ndarray):
    """Build a predicate that checks whether sketches collide in at least ``needed`` coordinates.

    Comparing one byte per coordinate can introduce a few false positives but no false negatives.
    """
    sketches = data.reshape(-1, NUM_HASHES)
    return (
        lambda index, other_indices: (sketches[other_indices] == sketches[index]).sum(
            axis=1, dtype=np.uint8
        )
        >= needed
    )


def _make_jaccard_predicate(percent: int, data: np.ndarray, offsets: np.ndarray):
    """Build a predicate that checks whether the exact Jaccard similarity is at least ``percent / 100``.

    Sets are intersected as bitmasks over the shingles that occur more than once in the tile.
    """
    sizes = np.diff(offsets) // 8
    _, shingle_ids, doc_freqs = np.unique(
        data.view(np.uint64), return_inverse=True, return_counts=True
    )
    is_shared = doc_freqs[shingle_ids] > 1
    doc_indices = np.repeat(np.arange(len(sizes)), sizes)[is_shared]
    bit_indices = (np.cumsum(doc_freqs > 1) - 1)[shingle_ids[is_shared]]
    masks = np.zeros((len(sizes), bit_indices.max(initial=0) // 64 + 1), np.uint64)
    np.add.at(
        masks.ravel(),
        doc_indices * masks.shape[1] + bit_indices // 64,
        np.uint64(1) << (bit_indices % 64).astype(np.uint64),
    )

    def is_similar(index: int, other_indices: np.ndarray) -> np.ndarray:
        nonzero_columns = np.flatnonzero(masks[index])
        intersection_sizes = np.bitwise_count(
            masks[:, nonzero_columns][other_indices] & masks[index, nonzero_columns]
        ).sum(axis=1, dtype=np.int64)
        return 100 * intersection_sizes >= percent * (
            sizes[other_indices] + sizes[index] - intersection_sizes
        )

    return is_similar
