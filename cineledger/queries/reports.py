"""Standard reports on the store, with their default parameters."""

from pyspark.sql import DataFrame, SparkSession

from cineledger.analytics import reports
from cineledger.queries.inputs import catalog
from cineledger.sources.tables import read_table, read_tables


def table_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the film, genre and link counts, and the average number of links per film."""
    return reports.table_counts(catalog(spark, data_dir))


def catalog_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the catalog's year range, financial totals, mean rating and runtime, and language count."""
    return reports.catalog_profile(read_table(spark, data_dir, "films"))


def genre_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count films per genre, including genres with no films."""
    return reports.genre_coverage(
        *read_tables(spark, data_dir, "genres", "film_genres")
    )


def films_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count films per release year."""
    return reports.films_per_year(read_table(spark, data_dir, "films"))


def constraint_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count stored films that fail a range check and orphaned links. All counts are zero in a valid store."""
    return reports.constraint_violations(catalog(spark, data_dir))


def top_grossing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five films with the highest revenue."""
    return reports.top_grossing(read_table(spark, data_dir, "films"))


def top_genres_by_roi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten genres with the highest mean ROI."""
    return reports.top_genres_by_roi(catalog(spark, data_dir))


def loved_but_lost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five highest-rated unprofitable films."""
    return reports.loved_but_lost(read_table(spark, data_dir, "films"))


def top_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten highest-grossing films for each of the last two years."""
    return reports.top_by_year(read_table(spark, data_dir, "films"))


def top_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the eight original languages with the most films."""
    return reports.top_languages(read_table(spark, data_dir, "films"))


def release_day_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the film count and revenue range for each release date in the current year."""
    return reports.release_day_profile(read_table(spark, data_dir, "films"))
