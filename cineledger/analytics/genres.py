"""Genre revenue and rating analytics: dashboard cube, yearly trends, genre pairs and outlier-robust ROI."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cineledger import rules
from cineledger.functions import metrics, validity
from cineledger.functions.rounding import exact_sum
from cineledger.operators.catalog import (
    Catalog,
    explode_by_genre,
    aggregate_genre_lists,
)
from cineledger.operators.distribution import (
    count_between,
    distribution,
    median,
    weighted_mean,
)
from cineledger.operators.rows import union_by_name
from cineledger.workspace import materialize

TRIM_ONE_IN = 20


def explode_genre_roi(catalog: Catalog) -> DataFrame:
    """Return one row per film and genre, with ``decade`` and unrounded ``roi``.

    Only films with a budget, revenue and release year are included.
    """
    films = catalog.films.filter(
        validity.has_budget_and_revenue() & F.col("release_year").isNotNull()
    )
    return explode_by_genre(films, catalog).withColumns(
        {"decade": metrics.decade(), "roi": metrics.exact_roi()}
    )


def dashboard_cube(
    catalog: Catalog, last_complete_year: int = rules.LAST_YEAR - 1
) -> DataFrame:
    """Aggregate metrics for every combination of genre, decade and budget tier, where null means all.

    Cubing the film-genre rows would count a film once per genre in the totals. Instead, all-genre totals
    come from the unexploded films, and grouping sets are applied only to the small pre-aggregated table.
    """
    films = catalog.films.filter(
        validity.has_budget_and_revenue()
        & (F.col("release_year") <= last_complete_year)
    )
    base_aggregates = (
        union_by_name([films, explode_by_genre(films, catalog)])
        .groupBy(
            "genre_name",
            metrics.decade().alias("decade"),
            metrics.budget_tier().alias("budget_tier"),
        )
        .agg(
            F.count("*").alias("n_films"),
            F.count_if(metrics.performance() == rules.HIT).alias("n_hits"),
            F.sum(metrics.profit()).alias("total_profit"),
            *metrics.rating_partials(),
        )
    )
    grouping_sets = [
        ["genre_name", *dims]
        for dims in ([], ["decade"], ["budget_tier"], ["decade", "budget_tier"])
    ]
    return base_aggregates.groupingSets(
        grouping_sets, "genre_name", "decade", "budget_tier"
    ).agg(
        *(F.sum(name).alias(name) for name in ("n_films", "n_hits", "total_profit")),
        metrics.merged_mean_rating().alias("avg_rating"),
    )


def genre_year_trend(catalog: Catalog) -> DataFrame:
    """Compute revenue, market share and three-year rolling average rating per genre and covered year.

    For market share, a film's revenue is split equally among its genres so that each year's shares sum to 1.
    """
    films = catalog.films.filter(
        F.col("release_year").between(rules.FIRST_YEAR, rules.LAST_YEAR)
    )
    yearly_stats = (
        films.join(
            aggregate_genre_lists(catalog.film_genres, catalog.genres, "film_id"),
            "film_id",
        )
        .select("*", F.posexplode("genre_names").alias("genre_no", "genre_name"))
        .groupBy("genre_name", "release_year")
        .agg(
            F.count("*").alias("n_films"),
            F.sum("revenue").alias("total_revenue"),
            F.sum(F.col("revenue") / F.array_size("genre_names")).alias(
                "split_revenue"
            ),
            # Count each film's revenue under its first genre only, so the yearly total has no rounding error.
            exact_sum(F.when(F.col("genre_no") == 0, F.col("revenue"))).alias(
                "counted_once"
            ),
            *metrics.rating_partials(),
        )
    )
    years = F.sequence(F.lit(rules.FIRST_YEAR), F.lit(rules.LAST_YEAR))
    genre_year_grid = catalog.genres.select(
        F.col("name").alias("genre_name"), F.explode(years).alias("release_year")
    )
    market_revenue = F.sum("counted_once").over(Window.partitionBy("release_year"))
    genre_window = Window.partitionBy("genre_name").orderBy("release_year")
    prev_year_revenue = F.lag("total_revenue").over(genre_window)
    rating_sum, rating_count = (
        F.sum(name).over(genre_window.rowsBetween(-2, 0))
        for name in ("ratings", "rated")
    )
    return (
        genre_year_grid.join(yearly_stats, ["genre_name", "release_year"], "left")
        .fillna(0, ["n_films", "total_revenue", "split_revenue"])
        .select(
            "genre_name",
            "release_year",
            "n_films",
            "total_revenue",
            F.try_divide("split_revenue", market_revenue).alias("revenue_share"),
            F.when(
                prev_year_revenue > 0, F.try_divide("total_revenue", prev_year_revenue)
            ).alias("revenue_ratio"),
            F.try_divide(rating_sum.cast("double"), rating_count).alias("rating_3y"),
            (F.col("release_year") == rules.LAST_YEAR).alias("incomplete"),
        )
    )


def genre_pair_performance(catalog: Catalog) -> DataFrame:
    """Compute lift, median ROI and average rating for each pair of co-occurring genres.

    Films are pre-aggregated by genre list and ROI. The number of pairs per list is bounded by the size
    of the genre lookup table, regardless of the number of films.
    """
    genre_lists = aggregate_genre_lists(catalog.film_genres, catalog.genres, "film_id")
    genre_list_stats = materialize(
        catalog.films.filter(validity.has_budget_and_revenue())
        .join(genre_lists, "film_id")
        .groupBy("genre_names", metrics.exact_roi().alias("roi"))
        .agg(F.count("*").alias("films"), *metrics.rating_partials()),
        "genre-mixes",
    )
    exploded = genre_list_stats.withColumn("genre_a", F.explode("genre_names"))
    roi_distribution = distribution(
        exploded.withColumn("genre_b", F.explode("genre_names")).filter(
            F.col("genre_a") < F.col("genre_b")
        ),
        ["genre_a", "genre_b"],
        "roi",
        F.sum("ratings").alias("ratings"),
        F.sum("rated").alias("rated"),
        weight="films",
    )
    pair_stats = roi_distribution.groupBy("genre_a", "genre_b").agg(
        F.sum("n").alias("n_films"),
        median("roi").alias("median_roi"),
        metrics.merged_mean_rating().alias("avg_rating"),
    )
    genre_counts = exploded.groupBy("genre_a").agg(F.sum("films").cast("double"))
    total_films = genre_list_stats.agg(F.sum("films").cast("double")).scalar()
    lift = F.col("n_films") * total_films / (F.col("size_a") * F.col("size_b"))
    return (
        pair_stats.join(genre_counts.toDF("genre_a", "size_a"), "genre_a")
        .join(genre_counts.toDF("genre_b", "size_b"), "genre_b")
        .select(
            "genre_a",
            "genre_b",
            "n_films",
            lift.alias("lift"),
            "median_roi",
            "avg_rating",
        )
    )


def trimmed_genre_roi(catalog: Catalog, trim_one_in: int = TRIM_ONE_IN) -> DataFrame:
    """Compute the mean, trimmed mean and pooled ROI per genre and decade.

    ``trimmed_roi`` drops ``1 / trim_one_in`` of the films from each tail, and ``pooled_roi`` is total revenue
    divided by total budget. Both are robust to outliers caused by a few mistyped budgets.
    """
    group_keys = ["genre_name", "decade"]
    roi_distribution = distribution(
        explode_genre_roi(catalog),
        group_keys,
        "roi",
        exact_sum("revenue").alias("revenues"),
        exact_sum("budget").alias("budgets"),
    )
    trim_count = F.floor(F.col("total") / trim_one_in)
    retained_roi = F.when(F.col("kept") > 0, F.col("roi"))
    return (
        roi_distribution.withColumn(
            "kept", count_between(trim_count, F.col("total") - trim_count)
        )
        .groupBy(*group_keys)
        .agg(
            F.sum("n").alias("n_films"),
            weighted_mean("roi").alias("mean_roi"),
            weighted_mean("roi", "kept").alias("trimmed_roi"),
            F.min(retained_roi).alias("low_roi"),
            F.max(retained_roi).alias("high_roi"),
            (F.sum("revenues").cast("double") / F.sum("budgets").cast("double")).alias(
                "pooled_roi"
            ),
        )
    )
