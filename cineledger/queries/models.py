"""Models fitted on the catalog, with their default parameters."""

from pyspark.sql import DataFrame, SparkSession

from cineledger.models import (
    bootstrap,
    forecast,
    genre_tagging,
    hits,
    money_units,
    ridge,
    robust_fit,
    segments,
)
from cineledger.queries.inputs import read_cached_genres, catalog
from cineledger.sources.tables import read_table, read_tables
from cineledger.workspace import tidy


@tidy
def correlation_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each genre's revenue-rating correlation with a 95% bootstrap confidence interval."""
    return bootstrap.bootstrap_correlation_intervals(catalog(spark, data_dir))


@tidy
def robust_rating_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a robust linear regression of rating on revenue per genre, downweighting outlier ratings."""
    return robust_fit.fit_robust_rating_regression(catalog(spark, data_dir))


def film_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster films into six segments by budget, revenue and rating."""
    return segments.film_segments(read_table(spark, data_dir, "films"))


def rating_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress rating on revenue, controlling for budget, release year and genres."""
    return ridge.fit_rating_regression(catalog(spark, data_dir))


@tidy
def hit_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each recent film's probability of earning over twice its budget, using pre-release features."""
    return hits.score_hits(*read_tables(spark, data_dir, "films", "film_genres"))


def revenue_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each refreshed film's revenue two months after the cutoff."""
    return forecast.forecast_revenue(read_table(spark, data_dir, "film_updates"))


@tidy
def missing_genre_tagging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a genre from the plot summary for unlabeled films and a holdout set of recent films."""
    return genre_tagging.suggest_genres(
        read_table(spark, data_dir, "raw_films"), read_cached_genres(spark, data_dir)
    )


def suspect_money_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect budgets and revenues likely entered in the wrong unit and suggest corrections."""
    return money_units.detect_unit_errors(
        *read_tables(spark, data_dir, "films", "film_genres", "film_updates")
    )
