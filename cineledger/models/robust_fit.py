"""Per-genre linear regression of rating on log revenue, using the Huber loss to down-weight extreme ratings.

All genres are fitted at once. Each pass over the films aggregates the loss, gradient and Hessian for a few
candidate fits per genre; only those aggregates are collected to the driver. Candidates range from a Newton step,
which is exact near the minimum, to an iteratively reweighted least squares (IRLS) step, which never increases the loss.
"""

from collections.abc import Mapping, Sequence

import numpy as np
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from cineledger.analytics.ratings import filter_rated_films
from cineledger.operators.catalog import Catalog, explode_by_genre
from cineledger.operators.skew import broadcast_if_small
from cineledger.session import create_report_df
from cineledger.workspace import materialize

MIN_FILMS = 30
MAX_ITERATIONS = 200
TOLERANCE = 1e-8

# Weight in the Hessian of films outside the quadratic region of the loss: 0 gives a Newton step, 1 an IRLS step.
_DAMPING_FACTORS = (1e-8, 1e-4, 1e-2, 0.1, 1.0)
_LINE_SCHEMA = {
    "genre_name": "string",
    "intercept": "double",
    "slope": "double",
    "pivot": "double",
}
_RESULT_SCHEMA = {
    "genre_name": "string",
    "n_films": "bigint",
    "intercept": "double",
    "slope": "double",
    "mean_loss": "double",
}


def fit_robust_rating_regression(catalog: Catalog) -> DataFrame:
    """Fit each genre with enough films, giving the ``intercept`` at $10M and ``slope`` per tenfold revenue increase."""
    x = F.log10("revenue") - 7
    y = F.col("vote_average").cast("double")
    films_by_genre = explode_by_genre(filter_rated_films(catalog.films), catalog)
    points = materialize(
        films_by_genre.select("genre_name", "revenue", x.alias("x"), y.alias("y")),
        "points",
    )
    best_fits: dict[str, Row] = {}
    candidates = _fit_least_squares(points)
    for _ in range(MAX_ITERATIONS):
        if not candidates:
            result_rows = (
                (fit.genre_name, fit.n_films, fit.intercept, fit.slope, fit.mean_loss)
                for fit in best_fits.values()
            )
            return create_report_df(points.sparkSession, result_rows, _RESULT_SCHEMA)
        improved_fits = _select_improved_fits(
            _evaluate_candidates(points, candidates), best_fits
        )
        best_fits.update(improved_fits)
        candidates = [
            candidate
            for fit in improved_fits.values()
            for candidate in _propose_candidates(fit)
        ]
    raise ArithmeticError(f"The fit did not settle within {MAX_ITERATIONS} passes")


def _fit_least_squares(points: DataFrame) -> list[Row]:
    slope = F.nvl(F.regr_slope("y", "x"), F.lit(0.0))
    return (
        points.groupBy("genre_name")
        .agg(
            (F.avg("y") - slope * F.avg("x")).alias("intercept"),
            slope.alias("slope"),
            F.avg("x").alias("pivot"),
            ((F.count("*") >= MIN_FILMS) & (F.min("revenue") < F.max("revenue"))).alias(
                "eligible"
            ),
        )
        .filter("eligible")
        .select(*_LINE_SCHEMA)
        .collect()
    )


def _evaluate_candidates(points: DataFrame, candidates: Sequence[tuple]) -> list[Row]:
    """Aggregate each candidate's loss, gradient and Hessian terms, centred on ``pivot`` for numerical stability."""
    residual = F.col("y") - F.col("intercept") - F.col("slope") * F.col("x")
    abs_residual = F.abs(residual)
    centred_x = F.col("x") - F.col("pivot")
    clipped_residual = F.greatest(F.least(residual, F.lit(1.0)), F.lit(-1.0))
    inlier_weight = (abs_residual <= 1).cast("double")
    outlier_weight = F.when(
        abs_residual > 1, F.try_divide(F.lit(1.0), abs_residual)
    ).otherwise(0.0)
    candidates_df = broadcast_if_small(
        create_report_df(points.sparkSession, set(candidates), _LINE_SCHEMA)
    )
    return (
        points.join(candidates_df, "genre_name")
        .groupBy(*_LINE_SCHEMA)
        .agg(
            F.count("*").alias("n_films"),
            F.avg(clipped_residual * (residual - clipped_residual / 2)).alias(
                "mean_loss"
            ),
            F.array(F.sum(clipped_residual), F.sum(clipped_residual * centred_x)).alias(
                "pull"
            ),
            F.array(
                F.sum(inlier_weight),
                F.sum(inlier_weight * centred_x),
                F.sum(inlier_weight * centred_x * centred_x),
            ).alias("inner"),
            F.array(
                F.sum(outlier_weight),
                F.sum(outlier_weight * centred_x),
                F.sum(outlier_weight * centred_x * centred_x),
            ).alias("outer"),
        )
        .collect()
    )


def _select_improved_fits(
    evaluated_fits: Sequence[Row], best_fits: Mapping[str, Row]
) -> dict[str, Row]:
    """Return each genre's lowest-loss candidate if it improves on the best fit so far."""
    best_candidates = {
        fit.genre_name: fit
        for fit in sorted(evaluated_fits, key=lambda fit: -fit.mean_loss)
    }
    return {
        genre: fit
        for genre, fit in best_candidates.items()
        if genre not in best_fits or fit.mean_loss < best_fits[genre].mean_loss
    }


def _propose_candidates(fit: Row) -> list[tuple]:
    """Return the candidates for the next iteration, or an empty list if the largest step is below ``TOLERANCE``."""
    steps = []
    for damping in _DAMPING_FACTORS:
        sum_w, sum_wx, sum_wxx = np.array(fit.inner) + damping * np.array(fit.outer)
        steps.append(
            np.linalg.lstsq([[sum_w, sum_wx], [sum_wx, sum_wxx]], fit.pull)[0].tolist()
        )
    if np.abs(steps).max() < TOLERANCE:
        return []
    return [
        (
            fit.genre_name,
            fit.intercept + offset_delta - slope_delta * fit.pivot,
            fit.slope + slope_delta,
            fit.pivot,
        )
        for offset_delta, slope_delta in steps
    ]
