"""Forecast film revenue with the chain-ladder method, applying the growth historically observed at the same age."""

from datetime import UTC, date, datetime
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cineledger.functions.instants import timestamp_literal, utc_date
from cineledger.operators.feed import get_latest_updates, filter_valid_updates
from cineledger.workspace import materialize, tidy

CUTOFF = datetime(2026, 7, 1, tzinfo=UTC)
HORIZON = date(2026, 8, 31)
# Age buckets have equal width in log days since release, so each is about 3% older than the previous one.
AGE_BUCKET_WIDTH = 1 / 32


@tidy
def forecast_revenue(
    film_updates: DataFrame, cutoff: datetime = CUTOFF, horizon: date = HORIZON
) -> DataFrame:
    """Return each film's latest revenue fetched before ``cutoff`` and its ``forecast`` at ``horizon``."""
    observed_updates = filter_valid_updates(film_updates).filter(
        F.col("fetched_at") < timestamp_literal(cutoff)
    )
    reading_pairs = materialize(_pair_daily_readings(observed_updates), "steps")
    curve = _fit_growth_curve(reading_pairs)
    remaining_log_growth = _interpolate_growth(
        curve, F.datediff(F.lit(horizon), "release_date")
    ) - _interpolate_growth(curve, F.col("age"))
    growth_factor = F.when(F.col("age") >= 0, F.exp(remaining_log_growth)).otherwise(
        1.0
    )
    forecasts = reading_pairs.filter(F.col("next_revenue").isNull()).withColumn(
        "forecast", F.col("revenue") * growth_factor
    )
    return forecasts.select(
        "tmdb_id", "release_date", F.col("revenue").alias("revenue_so_far"), "forecast"
    )


def _pair_daily_readings(updates: DataFrame) -> DataFrame:
    """Return the latest reading per film and day, with its age in days and the next reading's age and revenue."""
    daily_readings = get_latest_updates(
        updates.withColumn("fetch_date", utc_date("fetched_at")), "fetch_date"
    )
    # This window runs after deduplication to one row per film and day.
    latest_first_window = Window.partitionBy("tmdb_id").orderBy(F.desc("fetch_date"))
    return (
        daily_readings.withColumn(
            "release_date", F.first("release_date").over(latest_first_window)
        )
        .withColumn("age", F.datediff("fetch_date", "release_date"))
        .select(
            "tmdb_id",
            "release_date",
            "age",
            "revenue",
            F.lag("age").over(latest_first_window).alias("next_age"),
            F.lag("revenue").over(latest_first_window).alias("next_revenue"),
        )
    )


def _fit_growth_curve(reading_pairs: DataFrame) -> list[float]:
    """Estimate log revenue growth from release to the start of each age bucket, up to the oldest observed age.

    Revenue is assumed to follow a power law in days since release between consecutive readings. Each bucket
    uses the median exponent of the pairs that span it, which is robust to corrections and data entry errors.
    Exponents are clipped and rounded to bound the memory used by the median.
    """
    exponent = F.try_divide(
        F.log(F.col("next_revenue") / F.col("revenue")),
        F.log1p("next_age") - F.log1p("age"),
    )
    quantized_exponent = F.round(
        F.greatest(F.least(exponent, F.lit(3.0)), F.lit(0.0)), 3
    )
    buckets = F.sequence(
        F.floor(_age_bucket(F.col("age"))), F.ceil(_age_bucket(F.col("next_age"))) - 1
    )
    median_exponents = dict(
        reading_pairs.filter((F.col("age") >= 0) & F.col("next_age").isNotNull())
        .select(quantized_exponent.alias("exponent"), buckets.alias("bands"))
        .select("exponent", F.explode("bands").alias("band"))
        .groupBy("band")
        .agg(F.median("exponent"))
        .collect()
    )
    log_growth = (
        median_exponents.get(bucket, 0.0) * AGE_BUCKET_WIDTH
        for bucket in range(max(median_exponents, default=0) + 1)
    )
    return list(accumulate(log_growth, initial=0.0))


def _age_bucket(age: Column) -> Column:
    """Return the fractional bucket index for an age in days."""
    return F.log1p(F.greatest(age, F.lit(0))) / AGE_BUCKET_WIDTH


def _interpolate_growth(curve: list[float], age: Column) -> Column:
    """Interpolate the growth curve at ``age``, extrapolating beyond the last bucket with that bucket's slope."""
    curve_array = F.expr(f"array({', '.join(f'{value!r}D' for value in curve)})")
    bucket = F.least(F.floor(_age_bucket(age)), F.lit(len(curve) - 2))
    return curve_array[bucket] + (_age_bucket(age) - bucket) * (
        curve_array[bucket + 1] - curve_array[bucket]
    )
