"""Cluster films into segments by budget, revenue and rating using k-means.

MLlib initializes k-means from per-partition random numbers, so its result depends on the input partitioning.
This module initializes with k-means|| (Bahmani et al., "Scalable K-Means++", 2012) over all films, deriving each
random draw from a hash of ``tmdb_id``. Lloyd's algorithm then runs over the films until convergence.
"""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cineledger.functions.validity import has_budget_and_revenue
from cineledger.workspace import materialize, materialize_with_metrics, tidy

NUM_SEGMENTS = 6
CONVERGENCE_FRACTION = 0.998
MAX_ITERATIONS = 200

_FEATURE_COLUMNS = ("log_budget", "log_revenue", "rating")
_INIT_PASSES = 4
_SAMPLES_PER_SEGMENT = 10
_INIT_RESTARTS = 10
# Floating-point sums differ in their last digits between runs; rounding keeps the result deterministic.
_ROUNDING_DIGITS = 9


@tidy
def film_segments(
    films: DataFrame, segments: int = NUM_SEGMENTS, seed: int = 0
) -> DataFrame:
    """Assign each rated film with a budget and revenue to a ``segment``, with its ``distance`` to the segment mean."""
    points = materialize(_standardize_features(films), "points")
    weighted_candidates = _sample_weighted_candidates(points, segments, seed)
    if not len(weighted_candidates):
        return points.select(
            "tmdb_id", F.lit(0).alias("segment"), F.lit(0.0).alias("distance")
        )
    centroids, means = _run_kmeans(
        points, _init_centroids(weighted_candidates, segments, seed), segments
    )
    distance = F.sqrt(_squared_distances(means)[F.col("segment")])
    return points.withColumn("segment", _nearest_centroid_index(centroids)).select(
        "tmdb_id", "segment", distance.alias("distance")
    )


def _standardize_features(films: DataFrame) -> DataFrame:
    rated_films = films.filter(
        has_budget_and_revenue() & F.col("vote_average").isNotNull()
    )
    points = rated_films.select(
        "tmdb_id",
        F.log("budget"),
        F.log("revenue"),
        F.col("vote_average").cast("double"),
    )
    points = points.toDF("tmdb_id", *_FEATURE_COLUMNS)
    feature_stats = points.agg(
        *(
            F.array(F.avg(feature), F.stddev_pop(feature))
            for feature in _FEATURE_COLUMNS
        )
    ).first()
    scaled_features = {
        feature: (
            (F.col(feature) - round(mean, _ROUNDING_DIGITS))
            / float(f"{stddev:.{_ROUNDING_DIGITS}e}")
            if stddev
            else F.lit(0.0)
        )
        for feature, (mean, stddev) in zip(_FEATURE_COLUMNS, feature_stats, strict=True)
    }
    return points.withColumns(scaled_features)


def _sample_weighted_candidates(
    points: DataFrame, segments: int, seed: int
) -> np.ndarray:
    """Sample candidate centroids and return the count and mean of the points nearest to each.

    Each pass samples films with probability proportional to their squared distance from the nearest candidate.
    """
    candidates = np.array(
        points.orderBy(F.xxhash64("tmdb_id", F.lit(seed)), "tmdb_id")
        .select(*_FEATURE_COLUMNS)
        .take(1)
    )
    if not len(candidates):
        return candidates
    for pass_no in range(_INIT_PASSES):
        distances_df = points.withColumn(
            "gap", F.array_min(_squared_distances(candidates))
        )
        distances_df, metrics = materialize_with_metrics(
            distances_df, "gaps", F.sum("gap").alias("total")
        )
        uniform_draw = (
            F.xxhash64("tmdb_id", F.lit(seed), F.lit(pass_no)) / 2.0**64 + 0.5
        )
        sampled_df = distances_df.filter(
            uniform_draw * round(metrics["total"], _ROUNDING_DIGITS)
            < _SAMPLES_PER_SEGMENT * segments * F.col("gap")
        )
        candidates = np.unique(
            [*candidates, *sampled_df.select(*_FEATURE_COLUMNS).collect()], axis=0
        )
    candidate_stats = points.groupBy(
        _nearest_centroid_index(candidates).alias("cell")
    ).agg(F.count("*"), *map(F.avg, _FEATURE_COLUMNS))
    return np.array(sorted(candidate_stats.collect()), dtype=float)[:, 1:].round(
        _ROUNDING_DIGITS
    )


def _init_centroids(
    weighted_candidates: np.ndarray, segments: int, seed: int
) -> np.ndarray:
    """Return the lowest-cost centroids from several weighted k-means++ runs on the candidates."""
    weights = weighted_candidates[:, 0]
    coords = weighted_candidates[:, 1:]
    rng = np.random.default_rng(seed)

    def squared_distances_to(centroids: np.ndarray) -> np.ndarray:
        return sum(
            (coords[:, dim] - centroids[:, dim, None]) ** 2
            for dim in range(len(_FEATURE_COLUMNS))
        )

    def run_local_kmeans() -> np.ndarray:
        centroids = coords[[rng.choice(len(coords), p=weights / weights.sum())]]
        while (
            len(centroids) < segments
            and (
                sampling_weights := weights
                * squared_distances_to(centroids).min(axis=0)
            ).any()
        ):
            centroids = np.vstack(
                [
                    centroids,
                    coords[
                        rng.choice(
                            len(coords), p=sampling_weights / sampling_weights.sum()
                        )
                    ],
                ]
            )
        for _ in range(MAX_ITERATIONS):
            member_weights = (
                squared_distances_to(centroids).argmin(axis=0)
                == np.arange(len(centroids))[:, None]
            ) * weights
            member_weights = member_weights[member_weights.any(axis=1)]
            centroids, previous_centroids = (
                member_weights @ coords / member_weights.sum(axis=1, keepdims=True),
                centroids,
            )
            if np.array_equal(centroids, previous_centroids):
                break
        return centroids

    return min(
        (run_local_kmeans() for _ in range(_INIT_RESTARTS)),
        key=lambda centroids: weights @ squared_distances_to(centroids).min(axis=0),
    )


def _run_kmeans(
    points: DataFrame, centroids: np.ndarray, segments: int
) -> tuple[np.ndarray, np.ndarray]:
    """Iterate until almost no film changes segment, then return the assignment centroids and the segment means."""
    previous_centroids = None
    for _ in range(MAX_ITERATIONS):
        is_unchanged = (
            F.lit(False)
            if previous_centroids is None
            else _nearest_centroid_index(previous_centroids) == F.col("segment")
        )
        grouped = points.withColumn(
            "segment", _nearest_centroid_index(centroids)
        ).groupBy("segment")
        segment_stats = np.array(
            sorted(
                grouped.agg(
                    F.count("*"),
                    F.count_if(is_unchanged),
                    *map(F.avg, _FEATURE_COLUMNS),
                ).collect()
            )
        )
        if (
            segment_stats[:, 2].sum()
            >= CONVERGENCE_FRACTION * segment_stats[:, 1].sum()
        ):
            return previous_centroids, centroids
        means = segment_stats[:, 3:].round(_ROUNDING_DIGITS)
        farthest_point = (
            _find_farthest_point(points, means) if len(means) < segments else None
        )
        previous_centroids = (
            centroids
            if farthest_point is None and len(means) == len(centroids)
            else None
        )
        centroids = (
            means if farthest_point is None else np.vstack([means, farthest_point])
        )
    raise ArithmeticError(f"The segments did not settle within {MAX_ITERATIONS} passes")


def _find_farthest_point(points: DataFrame, centroids: np.ndarray) -> np.ndarray | None:
    """Return the farthest point for reseeding an empty segment, or None if every point coincides with a centroid."""
    min_squared_distance = F.array_min(_squared_distances(centroids))
    farthest_point = (
        points.filter(min_squared_distance > 100.0**-_ROUNDING_DIGITS)
        .orderBy(min_squared_distance.desc(), "tmdb_id")
        .select(*_FEATURE_COLUMNS)
        .first()
    )
    return None if farthest_point is None else np.array(farthest_point)


def _squared_distances(centroids: np.ndarray) -> Column:
    centroids_sql = ", ".join(
        f"array({', '.join(f'{value!r}D' for value in centroid)})"
        for centroid in centroids.tolist()
    )
    squared_distance_sql = " + ".join(
        f"pow({feature} - centre[{index}], 2)"
        for index, feature in enumerate(_FEATURE_COLUMNS)
    )
    return F.expr(
        f"transform(array({centroids_sql}), centre -> {squared_distance_sql})"
    )


def _nearest_centroid_index(centroids: np.ndarray) -> Column:
    distances = _squared_distances(centroids)
    return (F.array_position(distances, F.array_min(distances)) - 1).cast("int")
