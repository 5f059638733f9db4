"""Approximate aggregations that use fixed-size, mergeable sketches to avoid the shuffle cost of exact results."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cineledger.analytics.genres import explode_genre_roi
from cineledger.functions.instants import utc_date
from cineledger.operators.catalog import Catalog
from cineledger.operators.skew import find_frequent_values

ROI_QUANTILES = {"roi_p10": 0.1, "roi_p50": 0.5, "roi_p90": 0.9}
TRAILING_DAYS = (1, 7, 30)

# 2**14 HyperLogLog registers give a standard error of 0.8%.
_HLL_PRECISION = 14


def roi_quantiles(catalog: Catalog, rank_error: float = 0.001) -> DataFrame:
    """Estimate ROI quantiles per genre and decade, with a relative rank error of at most ``rank_error``."""
    quantiles = F.percentile_approx(
        "roi", list(ROI_QUANTILES.values()), math.ceil(1 / rank_error)
    )
    return (
        explode_genre_roi(catalog)
        .groupBy("genre_name", "decade")
        .agg(
            F.count("*").alias("n_films"),
            *(quantiles[i].alias(name) for i, name in enumerate(ROI_QUANTILES)),
        )
    )


def count_refreshed_films(film_updates: DataFrame) -> DataFrame:
    """Estimate the number of distinct films fetched per day and over trailing 7- and 30-day windows.

    The feed is scanned once to build daily HyperLogLog sketches, which are merged for the trailing windows.
    """
    daily_sketches = (
        film_updates.filter(F.col("id").isNotNull())
        .groupBy(utc_date("fetched_at").alias("day"))
        .agg(F.hll_sketch_agg("id", _HLL_PRECISION).alias("films"))
    )
    age_days = F.col("age")
    estimates = (
        F.hll_sketch_estimate(
            F.hll_union_agg(F.when(age_days < days, F.col("films")), True)
        ).alias(f"films_{days}d")
        for days in TRAILING_DAYS
    )
    return (
        daily_sketches.withColumn(
            "age", F.explode(F.sequence(F.lit(0), F.lit(max(TRAILING_DAYS) - 1)))
        )
        .groupBy(F.date_add("day", age_days).alias("fetch_date"))
        .agg(F.min(age_days).alias("age"), *estimates)
        .filter(age_days == 0)
        .drop("age")
    )


def most_refreshed_films(
    film_updates: DataFrame, min_share: float = 0.002
) -> DataFrame:
    """Find the most frequently fetched films (heavy hitters) in the update feed.

    The result includes every film with at least ``min_share`` of the rows and none with less than half of that.
    """
    return find_frequent_values(film_updates, F.col("id"), min_share).withColumnRenamed(
        "value", "tmdb_id"
    )
