"""Bootstrap confidence intervals for the per-genre correlation between log revenue and rating.

Resampling the films would multiply the data by the number of replicates. The Poisson bootstrap instead gives each film
a weight per replicate, its resample count, derived from a hash of its id (Chamandy et al., "Estimating Uncertainty for
Massive Data Streams", 2012). Each task pre-aggregates its films' weighted terms, so only partial sums are shuffled.
"""

import math
from collections import defaultdict
from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cineledger.analytics.ratings import filter_rated_films
from cineledger.operators.catalog import Catalog, explode_by_genre
from cineledger.workspace import materialize_for_join, materialize

MIN_FILMS = 30

_FILMS_PER_BATCH = 512
# Inverse CDF of Poisson(1), mapping each 16-bit integer to a weight.
_POISSON_LOOKUP = np.searchsorted(
    np.cumsum([2**16 / math.e / math.factorial(count) for count in range(8)]),
    np.arange(2**16),
)
# The sums of these terms over the films are the sufficient statistics for the correlation of x and y.
_MOMENT_EXPRS = {
    "n": "1",
    "x": "x",
    "y": "y",
    "xx": "x * x",
    "xy": "x * y",
    "yy": "y * y",
}
# The same sums centred on (x0, y0).
_CENTRED_MOMENT_EXPRS = {
    "x": "x - x0 * n",
    "y": "y - y0 * n",
    "xx": "xx - 2 * x0 * x + x0 * x0 * n",
    "xy": "xy - x0 * y - y0 * x + x0 * y0 * n",
    "yy": "yy - 2 * y0 * y + y0 * y0 * n",
}


def bootstrap_correlation_intervals(
    catalog: Catalog, confidence: float = 0.95, replicates: int = 1000, seed: int = 0
) -> DataFrame:
    """Return the correlation and confidence interval for each genre with enough films and variance in both measures."""
    x = F.rint(F.log("revenue") * 1e11).cast("bigint").cast("decimal(13,0)")
    y = (F.col("vote_average") * 100).cast("bigint")
    points = filter_rated_films(catalog.films).select(
        "film_id", x.alias("x"), y.alias("y")
    )
    points = materialize(explode_by_genre(points, catalog), "points")
    genre_stats = materialize_for_join(
        _compute_observed_correlations(points), "observed"
    )
    centred = points.join(genre_stats, "genre_name").select(
        "genre_name",
        F.xxhash64("film_id", F.lit(seed)).alias("lot"),
        *(
            (F.col(axis) - F.col(f"{axis}0")).cast("double").alias(axis)
            for axis in "xy"
        ),
    )
    terms = centred.select(
        "genre_name",
        "lot",
        *(
            F.expr(term).cast("double").alias(name)
            for name, term in _MOMENT_EXPRS.items()
        ),
    )
    partial_sums = terms.mapInPandas(
        partial(_compute_weighted_sums, replicates),
        f"genre_name string, replicate long, {', '.join(f'{name} double' for name in _MOMENT_EXPRS)}",
    )
    replicate_sums = partial_sums.groupBy("genre_name", "replicate").agg(
        *(F.sum(name).alias(name) for name in _MOMENT_EXPRS)
    )
    # Floating-point sums differ in their last digits between runs; rounding keeps the result reproducible.
    quantiles = {"ci_low": (1 - confidence) / 2, "ci_high": (1 + confidence) / 2}
    bounds = (
        F.round(F.percentile(_correlation(), quantile), 6).alias(name)
        for name, quantile in quantiles.items()
    )
    intervals = replicate_sums.groupBy("genre_name").agg(*bounds)
    return intervals.join(genre_stats, "genre_name").select(
        "genre_name", "n_films", "pearson", *quantiles
    )


def _compute_observed_correlations(points: DataFrame) -> DataFrame:
    """Compute each eligible genre's correlation, and an origin near its mean that keeps the sums accurate as doubles.

    The sums are exact integers until they are centred, which makes them deterministic across runs.
    """
    return (
        points.groupBy("genre_name")
        .agg(*(F.sum(F.expr(term)).alias(name) for name, term in _MOMENT_EXPRS.items()))
        .withColumns({f"{axis}0": F.floor(F.col(axis) / F.col("n")) for axis in "xy"})
        .withColumns(
            {
                name: F.expr(expr).cast("double")
                for name, expr in _CENTRED_MOMENT_EXPRS.items()
            }
        )
        .select(
            "genre_name",
            F.col("n").alias("n_films"),
            _correlation().alias("pearson"),
            "x0",
            "y0",
        )
        .filter((F.col("n_films") >= MIN_FILMS) & F.col("pearson").isNotNull())
    )


def _correlation() -> Column:
    """Compute the Pearson correlation from a row of sums, or null where it is undefined."""
    n, x, y, xx, xy, yy = map(F.col, _MOMENT_EXPRS)
    scaled_var_x = n * xx - x * x
    scaled_var_y = n * yy - y * y
    correlation = F.try_divide(n * xy - x * y, F.sqrt(scaled_var_x * scaled_var_y))
    is_defined = (scaled_var_x > 1e-12 * n * xx) & (scaled_var_y > 1e-12 * n * yy)
    return F.when(is_defined, F.greatest(F.least(correlation, F.lit(1.0)), F.lit(-1.0)))


def _compute_weighted_sums(
    replicates: int, batches: Iterator[pd.DataFrame]
) -> Iterator[pd.DataFrame]:
    sums = defaultdict(lambda: np.zeros((replicates, len(_MOMENT_EXPRS))))
    for batch in batches:
        for genre, films in batch.groupby("genre_name"):
            seeds = films["lot"].to_numpy().view(np.uint64)
            terms = films[list(_MOMENT_EXPRS)].to_numpy()
            for start in range(0, len(films), _FILMS_PER_BATCH):
                chunk = slice(start, start + _FILMS_PER_BATCH)
                sums[genre] += np.einsum(
                    "fr,ft->tr",
                    _sample_poisson_weights(seeds[chunk], replicates),
                    terms[chunk],
                ).T
    for genre, totals in sums.items():
        yield pd.DataFrame(totals, columns=list(_MOMENT_EXPRS)).assign(
            genre_name=genre, replicate=range(replicates)
        )


def _sample_poisson_weights(seeds: np.ndarray, replicates: int) -> np.ndarray:
    """Sample one row of weights per film from the SplitMix64 sequence for its seed. Each step yields four weights."""
    states = seeds[:, None] + np.arange(
        math.ceil(replicates / 4), dtype=np.uint64
    ) * np.uint64(0x9E3779B97F4A7C15)
    for shift, multiplier in (
        (30, 0xBF58476D1CE4E5B9),
        (27, 0x94D049BB133111EB),
        (31, 1),
    ):
        states = (states ^ states >> np.uint64(shift)) * np.uint64(multiplier)
    return _POISSON_LOOKUP.astype(float).take(states.view(np.uint16)[:, :replicates])
