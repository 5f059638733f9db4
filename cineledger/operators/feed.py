"""Validate and deduplicate the update feed of re-fetched films."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cineledger import rules
from cineledger.functions import validity
from cineledger.functions.instants import MICROS_PER_HOUR, micros_between
from cineledger.operators.rows import last_per_key

FETCH_ORDER = ("fetched_at", "update_id")


def to_film_columns(film_updates: DataFrame) -> DataFrame:
    """Map updates to the typed film columns: rename ``id`` to ``tmdb_id`` and add ``release_year``."""
    return film_updates.withColumnRenamed("id", "tmdb_id").withColumn(
        "release_year", F.year("release_date")
    )


def is_valid() -> Column:
    """Check whether a row from ``to_film_columns`` passes the cleaning rules. The result is never null."""
    return (
        validity.is_complete()
        & validity.meets_minimums()
        & validity.rating_allowed()
        & validity.year_allowed()
    )


def is_on_time() -> Column:
    """Check whether an update landed within ``rules.ON_TIME_HOURS`` of being fetched."""
    return (
        micros_between("fetched_at", "landed_at")
        <= rules.ON_TIME_HOURS * MICROS_PER_HOUR
    )


def filter_valid_updates(film_updates: DataFrame) -> DataFrame:
    """Apply ``to_film_columns`` and keep updates that pass the cleaning rules. Supports streaming DataFrames."""
    return to_film_columns(film_updates).filter(is_valid())


def get_latest_updates(updates: DataFrame, *group_cols: str) -> DataFrame:
    """Return the latest update per film, or per film and ``group_cols`` if given."""
    order_by = [name for name in FETCH_ORDER if name not in group_cols]
    return last_per_key(updates, ["tmdb_id", *group_cols], order_by)
