"""Analytical queries on the stored catalog and the update feed."""

from pyspark.sql import DataFrame, SparkSession

from cineledger.analytics import (
    comparables,
    duplicates,
    genres,
    history,
    ratings,
    sketches,
)
from cineledger.queries.inputs import catalog
from cineledger.sources.tables import read_table, read_tables
from cineledger.workspace import tidy


@tidy
def revenue_rating_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation between revenue and rating for each genre, by decade and overall."""
    return ratings.revenue_rating_correlation(catalog(spark, data_dir))


@tidy
def genre_revenue_rating_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each genre's revenue performance with its ratings and track the gap across decades."""
    return ratings.genre_revenue_rating_gap(catalog(spark, data_dir))


@tidy
def rating_by_revenue_decile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize film ratings by revenue decile."""
    return ratings.rating_by_revenue_decile(read_table(spark, data_dir, "films"))


def dashboard_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate dashboard metrics by genre, decade and budget tier, without double-counting films in subtotals."""
    return genres.dashboard_cube(catalog(spark, data_dir))


def genre_year_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute yearly revenue, market share and rating trends for each genre."""
    return genres.genre_year_trend(catalog(spark, data_dir))


@tidy
def genre_pair_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize co-occurrence, financial performance and ratings for genre pairs."""
    return genres.genre_pair_performance(catalog(spark, data_dir))


@tidy
def trimmed_genre_roi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ROI per genre and decade, trimming outliers so that a few mistyped budgets cannot distort it."""
    return genres.trimmed_genre_roi(catalog(spark, data_dir))


@tidy
def comparable_films(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each film, find the five earlier films with the same genres and the closest budgets."""
    return comparables.find_comparable_films(
        *read_tables(spark, data_dir, "films", "film_genres")
    )


@tidy
def duplicate_film_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster stored records that represent the same film under different source ids."""
    return duplicates.find_duplicate_clusters(read_table(spark, data_dir, "films"))


@tidy
def film_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each film's budget and revenue history with validity intervals."""
    return history.film_history(read_table(spark, data_dir, "film_updates"))


def catalog_month_ends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build month-end snapshots of totals per release year for refreshed films."""
    return history.catalog_month_ends(read_table(spark, data_dir, "film_updates"))


@tidy
def revenue_maturity_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cumulative share of revenue reached in each week after release."""
    return history.revenue_maturity_curve(read_table(spark, data_dir, "film_updates"))


def approx_roi_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the lower, median and upper ROI quantiles per genre and decade."""
    return sketches.roi_quantiles(catalog(spark, data_dir))


def approx_films_refreshed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct films refreshed per day and over trailing 7- and 30-day windows."""
    return sketches.count_refreshed_films(read_table(spark, data_dir, "film_updates"))


def approx_most_refreshed_films(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the heavy hitters: films that account for a large share of API requests."""
    return sketches.most_refreshed_films(read_table(spark, data_dir, "film_updates"))
