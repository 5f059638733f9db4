"""Standard reports on the stored catalog. Results are sorted with tie-breakers for deterministic output."""

from collections.abc import Collection
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cineledger import rules
from cineledger.functions import metrics, validity
from cineledger.functions.rounding import exact_sum, mean_half_up
from cineledger.operators.catalog import Catalog, explode_by_genre, with_link_count
from cineledger.operators.quality import count_orphans
from cineledger.operators.rows import (
    count_rows,
    combine_aggregates,
    top_n,
    top_n_per_key,
)
from cineledger.sources.store import describe_columns

HIGH_RATING_THRESHOLD = Decimal("7.5")
RECENT_YEARS = (rules.LAST_YEAR - 1, rules.LAST_YEAR)


def table_counts(catalog: Catalog) -> DataFrame:
    """Return one row with each catalog table's row count and the average number of genres per film."""
    counts = count_rows(
        dict(zip(("n_films", "n_genres", "n_links"), catalog, strict=True))
    )
    return counts.withColumn(
        "genres_per_film", F.round(F.try_divide("n_links", "n_films"), 2)
    )


def catalog_profile(films: DataFrame) -> DataFrame:
    """Return one row with the year range, financial totals, mean rating and runtime, and language count."""
    avg_rating_hundredths = mean_half_up(
        exact_sum(F.col("vote_average") * 100), F.count("vote_average")
    )
    return films.agg(
        F.min("release_year").alias("y_min"),
        F.max("release_year").alias("y_max"),
        F.sum("budget").alias("sum_budget"),
        F.sum("revenue").alias("sum_revenue"),
        (F.sum("revenue") - F.sum("budget")).alias("sum_profit"),
        (avg_rating_hundredths / 100).cast("decimal(4,2)").alias("avg_rating"),
        mean_half_up(exact_sum("runtime"), F.count("runtime")).alias("avg_runtime"),
        F.count_distinct("original_language").alias("n_languages"),
    )


def film_columns(films: DataFrame) -> DataFrame:
    """Return the column names and types of ``films``."""
    return describe_columns(films).orderBy("column_no")


def genre_coverage(genres: DataFrame, film_genres: DataFrame) -> DataFrame:
    """Rank all genres by film count.

    Report consumers expect ``n_films`` to be 1 for an unused genre; ``n_links`` is the actual count.
    """
    genre_counts = with_link_count(genres, film_genres, "genre_id")
    rank = F.row_number().over(Window.orderBy(F.desc("n_films"), "name"))
    return (
        genre_counts.withColumn("n_films", F.greatest("n_links", F.lit(1)))
        .select(rank.alias("rank_no"), "name", "n_films", "n_links")
        .orderBy("rank_no")
    )


def films_per_year(films: DataFrame) -> DataFrame:
    """Count films per release year, sorted by year with nulls last."""
    counts = films.groupBy("release_year").agg(F.count("*").alias("n"))
    return counts.orderBy(F.asc_nulls_last("release_year"))


def constraint_violations(catalog: Catalog) -> DataFrame:
    """Return one row with counts of films that fail range checks and of orphaned film-genre links."""
    return combine_aggregates(
        catalog.films.agg(
            F.count_if(~validity.meets_minimums()).alias("violating_films"),
            F.count_if(~validity.has_budget()).alias("bad_budget"),
            F.count_if(~validity.has_revenue()).alias("bad_revenue"),
            F.count_if(~validity.has_votes()).alias("bad_vote_count"),
        ),
        count_orphans(
            catalog.film_genres, catalog.films, "film_id", "links_without_film"
        ),
        count_orphans(
            catalog.film_genres, catalog.genres, "genre_id", "links_without_genre"
        ),
    )


def top_grossing(films: DataFrame, limit: int = 5) -> DataFrame:
    """Return the films with the highest revenue."""
    projected = films.select(
        "tmdb_id", "title", "release_year", "revenue", "vote_average"
    )
    return top_n(projected, [F.desc("revenue"), "tmdb_id"], limit)


def top_genres_by_roi(catalog: Catalog, limit: int = 10) -> DataFrame:
    """Return the genres with the highest mean ROI, including outliers."""
    roi = F.try_divide(
        F.col("revenue").cast("decimal(19,0)"), F.col("budget").cast("decimal(19,0)")
    )
    film_roi = catalog.films.filter(validity.has_budget()).select(
        "film_id", roi.alias("roi")
    )
    genre_roi = (
        explode_by_genre(film_roi, catalog)
        .groupBy(F.col("genre_name").alias("genre"))
        .agg(
            F.round(F.sum("roi") / F.count("*"), 2).cast("double").alias("avg_roi"),
            F.count("*").alias("n_films"),
        )
    )
    return top_n(genre_roi, [F.desc("avg_roi"), "genre"], limit)


def loved_but_lost(
    films: DataFrame, min_rating: Decimal = HIGH_RATING_THRESHOLD, limit: int = 5
) -> DataFrame:
    """Return the highest-rated films whose revenue is below their budget."""
    unprofitable = films.filter(
        (F.col("vote_average") >= min_rating) & (F.col("revenue") < F.col("budget"))
    )
    return top_n(
        unprofitable, [F.desc("vote_average"), F.desc("vote_count"), "tmdb_id"], limit
    ).select(
        "rank_no",
        "tmdb_id",
        "title",
        "release_year",
        "vote_average",
        "budget",
        "revenue",
        metrics.profit().alias("profit"),
    )


def top_by_year(
    films: DataFrame, years: Collection[int] = RECENT_YEARS, limit: int = 10
) -> DataFrame:
    """Return the highest-grossing films for each of the given years."""
    films_in_years = films.filter(F.col("release_year").isin(list(years)))
    output_cols = (
        "tmdb_id",
        "title",
        "release_date",
        "budget",
        "revenue",
        "vote_average",
        "vote_count",
    )
    top_films = top_n_per_key(
        films_in_years, ["release_year"], [F.desc("revenue"), "tmdb_id"], limit
    )
    return top_films.select("release_year", "rank_no", *output_cols).orderBy(
        "release_year", "rank_no"
    )


def top_languages(films: DataFrame, limit: int = 8) -> DataFrame:
    """Return the original languages with the most films, treating null as a separate group."""
    counts = films.groupBy("original_language").agg(F.count("*").alias("n"))
    return top_n(counts, [F.desc("n"), F.asc_nulls_last("original_language")], limit)


def release_day_profile(films: DataFrame, year: int = rules.LAST_YEAR) -> DataFrame:
    """Return the film count and revenue range per release date in ``year``, to check data completeness."""
    return (
        films.filter(F.col("release_year") == year)
        .groupBy("release_date")
        .agg(
            F.count("*").alias("n"),
            F.min("revenue").alias("min_revenue"),
            F.max("revenue").alias("max_revenue"),
        )
        .orderBy(F.asc_nulls_last("release_date"))
    )
