"""Ridge regression of rating on revenue, controlling for budget, release year and genres.

The normal equations are accumulated in one pass, after pre-aggregating films by distinct genre list. They are
sparse, with entries only for genres that co-occur in a film, and are solved with the conjugate gradient method.
"""

from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from cineledger.functions.validity import has_budget_and_revenue
from cineledger.operators.catalog import Catalog
from cineledger.operators.skew import broadcast_if_small
from cineledger.session import create_report_df

TOLERANCE = 1e-15

# Terms shared by all films, centred on a ten-million-dollar film from 2013. The target is last in _FACTOR_EXPRS.
_COMMON_TERMS = {
    "intercept": "1D",
    "log_budget": "log10(budget) - 7",
    "log_revenue": "log10(revenue) - 7",
    "year": "(release_year - 2013D) / 10",
}
_FACTOR_EXPRS = {**_COMMON_TERMS, "rating": "CAST(vote_average AS DOUBLE)"}
_CROSS_PRODUCTS = {
    f"{left}_by_{right}": (left, right)
    for left, right in combinations_with_replacement(_FACTOR_EXPRS, 2)
}
_RESULT_SCHEMA = {"term": "string", "coefficient": "double", "n_films": "bigint"}


def fit_rating_regression(catalog: Catalog, penalty: float = 1.0) -> DataFrame:
    """Fit the model and return one coefficient per term. The L2 ``penalty`` does not apply to the intercept."""
    spark = catalog.films.sparkSession
    genre_terms = catalog.genres.select(
        "genre_id", F.concat(F.lit("genre_"), "genre_id").alias("term")
    )
    terms = [*_COMMON_TERMS, *sorted(row.term for row in genre_terms.collect())]
    gram_matrix = _build_gram_matrix(
        _sum_cross_products(catalog, broadcast_if_small(genre_terms))
    )
    n_films = round(gram_matrix.get(("intercept", "intercept"), 0))
    if not n_films:
        return create_report_df(spark, [], _RESULT_SCHEMA)
    coefficients = _solve_normal_equations(
        gram_matrix,
        terms,
        np.array([0.0 if term == "intercept" else penalty for term in terms]),
    )
    return create_report_df(
        spark,
        ((*pair, n_films) for pair in zip(terms, coefficients, strict=True)),
        _RESULT_SCHEMA,
    )


def _sum_cross_products(catalog: Catalog, genre_terms: DataFrame) -> list[Row]:
    """For each pair of indicator terms, sum ``_CROSS_PRODUCTS`` over the films that have both.

    The intercept is treated as an indicator that is set for every film.
    """
    training_df = catalog.films.filter(has_budget_and_revenue()).dropna(
        subset=["vote_average", "release_year"]
    )
    matched_links = catalog.film_genres.join(genre_terms, "genre_id")
    film_indicators = matched_links.groupBy("film_id").agg(
        F.sort_array(F.collect_set("term")).alias("indicators")
    )
    partial_sums = (
        training_df.join(film_indicators, "film_id", "left")
        .groupBy(
            F.array_append(F.coalesce("indicators", F.array()), "intercept").alias(
                "indicators"
            )
        )
        .agg(
            *(
                F.sum(F.expr(_FACTOR_EXPRS[a]) * F.expr(_FACTOR_EXPRS[b])).alias(name)
                for name, (a, b) in _CROSS_PRODUCTS.items()
            )
        )
    )
    return (
        partial_sums.withColumn("one", F.explode("indicators"))
        .withColumn("other", F.explode("indicators"))
        .filter(F.col("one") <= F.col("other"))
        .groupBy("one", "other")
        .agg(*(F.sum(name).alias(name) for name in _CROSS_PRODUCTS))
        .collect()
    )


def _build_gram_matrix(cross_product_sums: list[Row]) -> dict[tuple[str, str], float]:
    """Build the sparse symmetric Gram matrix, mapping each pair of terms to their product summed over all films."""
    gram_matrix = {}
    for row in cross_product_sums:
        if row.one == row.other == "intercept":
            gram_matrix |= {pair: row[name] for name, pair in _CROSS_PRODUCTS.items()}
        elif row.other == "intercept":
            gram_matrix |= {
                (row.one, factor): row[f"intercept_by_{factor}"]
                for factor in _FACTOR_EXPRS
            }
        else:
            gram_matrix[row.one, row.other] = row.intercept_by_intercept
    return gram_matrix | {
        (right, left): total for (left, right), total in gram_matrix.items()
    }


def _solve_normal_equations(
    gram_matrix: dict[tuple[str, str], float], terms: list[str], penalties: np.ndarray
) -> list[float]:
    """Solve the normal equations by conjugate gradients with a Jacobi (diagonal) preconditioner."""
    term_index = {term: index for index, term in enumerate(terms)}
    entries = (
        (term_index[a], term_index[b], total)
        for (a, b), total in gram_matrix.items()
        if "rating" not in (a, b)
    )
    rows, columns, values = map(np.array, zip(*entries))
    diagonal = (
        np.array([gram_matrix.get((term, term), 0.0) for term in terms]) + penalties
    )
    preconditioner = 1 / np.where(diagonal > 0, diagonal, 1)
    solution = np.zeros(len(terms))
    residual = np.array([gram_matrix.get((term, "rating"), 0.0) for term in terms])
    direction = preconditioner * residual
    error = initial_error = residual @ direction
    while error > TOLERANCE**2 * initial_error:
        matvec = (
            np.bincount(rows, values * direction[columns], len(terms))
            + penalties * direction
        )
        step_size = error / (direction @ matvec)
        solution = solution + step_size * direction
        residual = residual - step_size * matvec
        error, previous_error = residual @ (preconditioner * residual), error
        direction = preconditioner * residual + error / previous_error * direction
    return solution.tolist()
