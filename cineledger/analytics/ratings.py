"""Analyze the relationship between revenue and rating using deciles, correlations and percentile gaps.

Stored ratings have two decimal places and therefore low cardinality, so windows over rating counts stay
small. Revenue has high cardinality and is always ranked with the distributed operators.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cineledger.functions import metrics, validity
from cineledger.operators.catalog import Catalog, explode_by_genre
from cineledger.operators.distribution import distribution, mid_percentile
from cineledger.operators.ordering import number_rows
from cineledger.operators.skew import salted_join
from cineledger.workspace import materialize_for_join, materialize

ALL_DECADES = "all"


def filter_rated_films(films: DataFrame) -> DataFrame:
    """Return the films that have both revenue and a rating."""
    return films.filter(validity.has_revenue() & F.col("vote_average").isNotNull())


def rating_by_revenue_decile(films: DataFrame) -> DataFrame:
    """Compute the mean and median rating per revenue decile, breaking revenue ties by id."""
    rated_films = filter_rated_films(films).select("revenue", "tmdb_id", "vote_average")
    ranked, row_count = number_rows(rated_films, ["revenue", "tmdb_id"], "place")
    decile = F.expr(f"CAST(10 * place DIV {max(row_count, 1)} AS INT) + 1")
    return ranked.groupBy(decile.alias("decile")).agg(
        F.count("*").alias("n_films"),
        F.min("revenue").alias("min_revenue"),
        F.max("revenue").alias("max_revenue"),
        metrics.mean_rating().alias("avg_rating"),
        F.median("vote_average").alias("median_rating"),
    )


def revenue_rating_correlation(catalog: Catalog) -> DataFrame:
    """Compute Pearson and Spearman correlations of log revenue with rating per genre, by decade and overall.

    Spearman is computed as Pearson on mid-percentiles, which have a mean of 0.5. Rating ranks are
    aggregated per distinct revenue to avoid joining the revenue ranks back to the films.
    """
    group_keys = ["genre_name", "decade"]
    films = filter_rated_films(catalog.films).filter(F.col("release_year").isNotNull())
    films_by_genre = explode_by_genre(films, catalog).select(
        "genre_name", "release_year", "revenue", "vote_average"
    )
    observations = materialize(films_by_genre, "points").withColumn(
        "decade", F.explode(F.array(metrics.decade(), F.lit(ALL_DECADES)))
    )

    x = F.log("revenue")
    y = F.col("vote_average").cast("double")
    has_variance = (F.min("revenue") < F.max("revenue")) & (
        F.min("vote_average") < F.max("vote_average")
    )
    pearson_stats = observations.groupBy(*group_keys).agg(
        F.count("*").alias("n_films"),
        F.when(
            has_variance, _correlation(F.covar_pop(x, y), F.var_pop(x), F.var_pop(y))
        ).alias("pearson"),
    )

    rating_rank = F.col("rating_pct") - 0.5
    revenue_rank = mid_percentile() - 0.5
    revenue_distribution = distribution(
        observations.join(
            _rating_percentiles(observations, group_keys), [*group_keys, "vote_average"]
        ),
        group_keys,
        "revenue",
        F.sum(rating_rank).alias("rank_sum"),
        F.sum(rating_rank * rating_rank).alias("rank_squares"),
    )
    spearman = _correlation(
        F.sum(revenue_rank * F.col("rank_sum")),
        F.sum(revenue_rank * revenue_rank * F.col("n")),
        F.sum("rank_squares"),
    )
    return pearson_stats.join(
        revenue_distribution.groupBy(*group_keys).agg(spearman.alias("spearman")),
        group_keys,
    )


def genre_revenue_rating_gap(catalog: Catalog) -> DataFrame:
    """Compute mean revenue percentile minus mean rating percentile per genre and decade.

    Percentiles are computed within each release year to control for inflation and rating drift.
    """
    films = filter_rated_films(catalog.films).filter(F.col("release_year").isNotNull())
    revenue_percentiles = distribution(films, ["release_year"], "revenue").select(
        "release_year", "revenue", mid_percentile().alias("revenue_pct")
    )
    with_rating_pct = films.join(
        _rating_percentiles(films, ["release_year"]), ["release_year", "vote_average"]
    )
    with_percentiles = salted_join(
        with_rating_pct,
        revenue_percentiles,
        ["release_year", "revenue"],
        spread_by=["film_id"],
    )
    prev_decade_window = (
        Window.partitionBy("genre_name").orderBy("decade_start").rangeBetween(-10, -10)
    )
    return (
        explode_by_genre(with_percentiles, catalog)
        .groupBy(
            "genre_name",
            metrics.decade().alias("decade"),
            metrics.decade_start().alias("decade_start"),
        )
        .agg(
            F.count("*").alias("n_films"),
            F.avg("revenue_pct").alias("revenue_pct"),
            F.avg("rating_pct").alias("rating_pct"),
        )
        .withColumn("gap", F.col("revenue_pct") - F.col("rating_pct"))
        .withColumn(
            "gap_change", F.col("gap") - F.first("gap").over(prev_decade_window)
        )
        .drop("decade_start")
    )


def _rating_percentiles(films: DataFrame, group_keys: Sequence[str]) -> DataFrame:
    window = Window.partitionBy(*group_keys)
    counts = films.groupBy(*group_keys, "vote_average").agg(F.count("*").alias("n"))
    cumulative_counts = counts.withColumns(
        {
            "before": F.sum("n").over(window.orderBy("vote_average")) - F.col("n"),
            "total": F.sum("n").over(window),
        }
    )
    return materialize_for_join(
        cumulative_counts.select(
            *group_keys, "vote_average", mid_percentile().alias("rating_pct")
        ),
        "ratings",
    )


def _correlation(covariance: Column, x_variance: Column, y_variance: Column) -> Column:
    """Return the correlation, clamped to [-1, 1] to absorb rounding error, or null if either variance is 0."""
    coefficient = F.try_divide(covariance, F.sqrt(x_variance * y_variance))
    return F.when(F.abs(coefficient) > 1, F.signum(coefficient)).otherwise(coefficient)
