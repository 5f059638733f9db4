"""Near-duplicate detection for embeddings: retrieve candidates by binary code, then rerank by exact cosine similarity.

The Hamming tables index only the codes. Full vectors are joined only to buckets where they have a candidate. Each
pair is assigned to the first table it collides in, so a bucket can count its edges and return a spanning forest
without shuffling candidate pairs. Identical vectors are deduplicated first and processed as a single node.

Large near-duplicate clusters are detected from a sample. Vectors within half the threshold angle of a cluster centre
form a clique: the triangle inequality guarantees that all pairs match, so their edges are counted without comparison.
"""

import math
from collections import Counter
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cineledger.llm.batches import binary_array, flatten_bytes, sizes_to_offsets
from cineledger.llm.binary_codes import (
    Quantiser,
    find_dense_centres,
    fit_quantiser,
    rescale_vectors,
    normalise_vectors,
)
from cineledger.llm.sampling import hash_sample
from cineledger.llm.tiles import (
    assign_all_tiles,
    find_connected_components,
    map_tiles,
    find_component_roots,
)
from cineledger.operators.skew import salted_join
from cineledger.schemas import to_ddl
from cineledger.workspace import materialize, tidy

SAMPLE_SIZE = 4096
VECTORS_PER_BLOCK = 512

_FINGERPRINT_COLUMNS = ["fingerprint_1", "fingerprint_2"]
_ENCODED_SCHEMA = (
    "node long, cohort long, copies long, clique long, code binary, keys array<long>"
)


@tidy
def similar_vectors(
    vectors: DataFrame,
    threshold: float,
    recall: float = 0.998,
    sample_vectors: int = SAMPLE_SIZE,
    block_vectors: int = VECTORS_PER_BLOCK,
) -> DataFrame:
    """Cluster rows that share a ``label`` and have an ``embedding`` cosine similarity of at least ``threshold``.

    Returns one row per input row: ``vec_id``, ``n_links``, ``component_id`` (the smallest id in the connected
    component) and ``kept``. Pairs below the threshold never match. Pairs exactly at it are found with approximately
    the given ``recall``, and more similar pairs with higher recall. The quantiser is fitted on ``sample_vectors``
    random vectors, but every row is indexed.

    A row has no matches if its id or label is null, or its vector is null, empty, zero or has a null or non-finite
    component. Vectors of different dimensions are not compared. Duplicate rows match each other. Other columns are
    ignored, and empty input produces empty output.
    """
    if not (0 < threshold < 1 and 0 < recall < 1):
        raise ValueError("The threshold and the recall must lie between 0 and 1.")
    fingerprinted = _with_fingerprints(vectors)
    grouped = fingerprinted.dropna(subset=_FINGERPRINT_COLUMNS).groupBy(
        *_FINGERPRINT_COLUMNS, "cohort"
    )
    grouped = grouped.agg(
        F.min("vec_id").alias("node"),
        F.count("*").alias("copies"),
        F.first("vector").alias("vector"),
    )
    distinct_vectors = materialize(grouped, "vectors")
    sample, max_cohort_size = _sample_vectors(distinct_vectors, sample_vectors)
    quantiser = fit_quantiser(sample, max_cohort_size, threshold, recall)
    clique_cosine = math.cos(math.acos(threshold) / 2) + 1e-9
    encode = partial(
        _encode, quantiser, find_dense_centres(sample, clique_cosine), clique_cosine
    )
    encoded = materialize(
        distinct_vectors.drop(*_FINGERPRINT_COLUMNS).mapInArrow(
            encode, _ENCODED_SCHEMA
        ),
        "codes",
    )

    postings = encoded.select("*", F.posexplode("keys").alias("table", "key"))
    postings = postings.select(
        F.xxhash64("cohort", "table", "key").alias("group"),
        "node",
        "table",
        "clique",
        "code",
    )
    buckets = assign_all_tiles(
        postings.withColumn("weight", F.lit(1 / block_vectors))
    ).drop("weight")
    candidates = map_tiles(
        buckets, partial(_retrieve_candidates, quantiser), to_ddl(dict(buckets.dtypes))
    )
    candidates = candidates.join(
        distinct_vectors.select("node", "copies", "vector"), "node"
    )
    matches = map_tiles(
        candidates,
        partial(_rerank, quantiser, threshold),
        "node long, links long, root long",
    )
    matches = materialize(matches.unionByName(_link_clique_members(encoded)), "linked")

    components = find_connected_components(
        matches.filter(F.col("node") != F.col("root")).select("node", "root")
    )
    degrees = matches.groupBy("node").agg(F.sum("links").alias("links"))
    component_lookup = (
        distinct_vectors.select(*_FINGERPRINT_COLUMNS, "node", "copies")
        .join(degrees, "node", "left")
        .join(components, "node", "left")
    )
    joined = salted_join(
        fingerprinted.select("vec_id", *_FINGERPRINT_COLUMNS),
        component_lookup,
        _FINGERPRINT_COLUMNS,
        spread_by=["vec_id"],
        how="left",
    )
    result = joined.fillna({"links": 0, "copies": 1}).select(
        "vec_id",
        (F.col("links") + F.col("copies") - 1).alias("n_links"),
        F.coalesce("root", "node", "vec_id").alias("component_id"),
    )
    return result.withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def _with_fingerprints(vectors: DataFrame) -> DataFrame:
    """Add a ``cohort`` blocking key (label and dimension) and a 128-bit fingerprint that is null for invalid rows."""
    vector = F.col("embedding")
    is_finite = F.forall(vector, lambda component: F.abs(component) < float("inf"))
    is_valid = (
        F.col("vec_id").isNotNull()
        & F.col("label").isNotNull()
        & is_finite
        & F.exists(vector, lambda x: x != 0)
    )
    return vectors.select(
        F.col("vec_id").cast("long"),
        vector.alias("vector"),
        F.xxhash64("label", F.size(vector)).alias("cohort"),
        *(
            F.when(is_valid, F.xxhash64(F.lit(name), "label", vector)).alias(name)
            for name in _FINGERPRINT_COLUMNS
        ),
    )


def _sample_vectors(
    distinct_vectors: DataFrame, sample_vectors: int
) -> tuple[np.ndarray, int]:
    """Return the sampled vectors with the most common dimension, and the size of the largest cohort."""
    max_cohort_size, total_count = (
        distinct_vectors.groupBy("cohort")
        .count()
        .agg(F.max("count"), F.sum("count"))
        .first()
    )
    sampled_column = hash_sample(
        distinct_vectors.select("node", "vector"),
        "node",
        sample_vectors,
        total_count or 0,
    ).toArrow()["vector"]
    sample = list(sampled_column.to_numpy()) or [np.ones(1)]
    ((dim, _),) = Counter(map(len, sample)).most_common(1)
    return (
        np.array([vector for vector in sample if len(vector) == dim], float),
        max_cohort_size or 0,
    )


def _link_clique_members(encoded: DataFrame) -> DataFrame:
    """Count each member's edges within its cohort and clique, and assign the smallest member id as its root."""
    members = encoded.dropna(subset=["clique"])
    clique_keys = ["cohort", "clique"]
    clique_stats = members.groupBy(clique_keys).agg(
        F.sum("copies").alias("size"), F.min("node").alias("root")
    )
    return salted_join(
        members, clique_stats, clique_keys, spread_by=["node"]
    ).selectExpr("node", "size - copies AS links", "root")


def _encode(
    quantiser: Quantiser,
    centres: np.ndarray,
    clique_cosine: float,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Compute each vector's binary code, bucket keys and clique id.

    Vectors whose dimension differs from the quantiser's all get the same code, so they are compared exhaustively.
    """
    dim = len(quantiser.centre)
    for batch in batches:
        has_expected_dim = batch["vector"].value_lengths().to_numpy() == dim
        row_offsets = np.arange(len(batch) + 1, dtype=np.int32)
        unit_vectors = np.zeros((len(batch), dim))
        unit_vectors[has_expected_dim] = normalise_vectors(
            batch["vector"]
            .filter(has_expected_dim)
            .flatten()
            .to_numpy()
            .astype(float)
            .reshape(-1, dim)
        )
        codes = quantiser.codes(unit_vectors)
        clique_ids = np.column_stack(
            [unit_vectors @ centres.T >= clique_cosine, np.ones(len(batch), bool)]
        ).argmax(axis=1)
        columns = {name: batch[name] for name in ("node", "cohort", "copies")} | {
            "clique": pa.array(clique_ids, mask=clique_ids == len(centres)),
            "code": binary_array(codes.ravel(), row_offsets * codes.shape[1]),
            "keys": pa.ListArray.from_arrays(
                row_offsets * quantiser.tables, quantiser.keys(codes).ravel()
            ),
        }
        yield pa.record_batch(columns)


def _iter_candidate_pairs(
    quantiser: Quantiser, rows: pa.Table, parts: list[slice]
) -> Iterator[tuple[slice, np.ndarray]]:
    """Yield each tile with a symmetric mask of the candidate pairs assigned exclusively to it."""
    codes = flatten_bytes(rows["code"])[0].view(np.uint64).reshape(len(rows), -1)
    keys = quantiser.keys(codes)
    table_ids = rows["table"].to_numpy()
    block_ids = rows["block"].to_numpy()
    is_cross_block = rows["first_block"].to_numpy() != rows["second_block"].to_numpy()
    # Give each vector without a clique a unique clique id, which also excludes self-pairs.
    clique_ids = pc.coalesce(
        rows["clique"], pa.array(-1 - np.arange(len(rows)))
    ).to_numpy()
    for tile in parts:
        if tile.stop - tile.start < 2:
            continue
        distances = sum(
            np.bitwise_count(word[:, None] ^ word).astype(np.int32)
            for word in codes[tile].T
        )
        pair_mask = (distances <= quantiser.radius) & (
            clique_ids[tile, None] != clique_ids[tile]
        )
        if is_cross_block[tile.start]:
            pair_mask &= block_ids[tile, None] != block_ids[tile]
        if pair_mask.any():
            for previous_keys in keys[tile, : table_ids[tile.start]].T:
                pair_mask &= previous_keys[:, None] != previous_keys
            yield tile, pair_mask


def _retrieve_candidates(
    quantiser: Quantiser, rows: pa.Table, parts: list[slice]
) -> pa.Table:
    has_candidate = np.zeros(len(rows), bool)
    for tile, pair_mask in _iter_candidate_pairs(quantiser, rows, parts):
        has_candidate[tile] = pair_mask.any(axis=1)
    return rows.filter(has_candidate)


def _rerank(
    quantiser: Quantiser, threshold: float, rows: pa.Table, parts: list[slice]
) -> pa.Table:
    nodes = rows["node"].to_numpy()
    copy_counts = rows["copies"].to_numpy()
    values = pc.list_flatten(rows["vector"]).to_numpy().astype(float)
    offsets = sizes_to_offsets(pc.list_value_length(rows["vector"]).to_numpy())
    degrees = np.zeros(len(rows), np.int64)
    roots = nodes.copy()
    for tile, pair_mask in _iter_candidate_pairs(quantiser, rows, parts):
        vectors = rescale_vectors(
            values[offsets[tile.start] : offsets[tile.stop]].reshape(len(pair_mask), -1)
        )
        norms = np.linalg.norm(vectors, axis=1)
        pair_mask &= vectors @ vectors.T / np.outer(norms, norms) >= threshold
        degrees[tile] = pair_mask @ copy_counts[tile]
        roots[tile] = nodes[tile][
            find_component_roots(len(pair_mask), *np.nonzero(np.triu(pair_mask)))
        ]
    return pa.table({"node": nodes, "links": degrees, "root": roots}).filter(
        degrees > 0
    )
