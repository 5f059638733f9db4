"""Reconstruct film history from the update feed, since the store only keeps the current state."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cineledger.functions.instants import utc_date
from cineledger.operators.distribution import distribution, median, weighted_mean
from cineledger.operators.feed import get_latest_updates, filter_valid_updates
from cineledger.operators.ordering import with_neighbours


def film_history(film_updates: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each film's budget and revenue, with a validity interval per version."""
    key_cols = ["tmdb_id"]
    order_cols = ["fetched_at"]
    tracked_cols = ["budget", "revenue"]
    fetches = get_latest_updates(
        filter_valid_updates(film_updates), "fetched_at"
    ).select(*key_cols, *order_cols, *tracked_cols)
    changes = (
        with_neighbours(fetches, key_cols, order_cols, tracked_cols)
        .filter(~F.struct(*tracked_cols).eqNullSafe(F.col("previous")))
        .select(
            *key_cols,
            *order_cols,
            *tracked_cols,
            F.col("before").alias("fetch_no"),
            F.col("total").alias("fetches"),
        )
    )
    return with_neighbours(
        changes, key_cols, order_cols, ["fetched_at", "fetch_no", "revenue"]
    ).select(
        "tmdb_id",
        (F.col("before") + 1).alias("version_no"),
        *tracked_cols,
        F.col("fetched_at").alias("valid_from"),
        F.col("following.fetched_at").alias("valid_to"),
        (F.coalesce("following.fetch_no", "fetches") - F.col("fetch_no")).alias(
            "n_fetches"
        ),
        (F.col("revenue") - F.col("previous.revenue")).alias("revenue_change"),
    )


def catalog_month_ends(film_updates: DataFrame) -> DataFrame:
    """Build month-end snapshots of totals per release year for the films in the update feed.

    A film's state is forward-filled until the month of its next fetch. Rows with the same validity
    interval are aggregated before being exploded into months.
    """
    updates = filter_valid_updates(film_updates).withColumn(
        "fetch_month", F.trunc(utc_date("fetched_at"), "month")
    )
    # This window runs after deduplicating to one row per film and month.
    next_fetch_month = F.lead("fetch_month").over(
        Window.partitionBy("tmdb_id").orderBy("fetch_month")
    )
    intervals = (
        get_latest_updates(updates, "fetch_month")
        .withColumn("held_until", F.add_months(next_fetch_month, -1))
        .groupBy("release_year", "fetch_month", "held_until")
        .agg(
            F.count("*").alias("n_films"),
            F.count_if(F.col("revenue") > F.col("budget")).alias("n_in_profit"),
            F.sum("revenue").alias("total_revenue"),
        )
    )
    latest_month = updates.agg(F.max("fetch_month")).scalar()
    months = F.sequence("fetch_month", "held_until", F.expr("INTERVAL 1 MONTH"))
    refreshed_count = F.when(
        F.col("month_start") == F.col("fetch_month"), F.col("n_films")
    ).otherwise(0)
    return (
        intervals.withColumn("held_until", F.coalesce("held_until", latest_month))
        .withColumn("month_start", F.explode(months))
        .groupBy("month_start", "release_year")
        .agg(
            F.sum("n_films").alias("n_films"),
            F.sum(refreshed_count).alias("n_refreshed"),
            F.sum("n_in_profit").alias("n_in_profit"),
            F.sum("total_revenue").alias("total_revenue"),
        )
    )


def revenue_maturity_curve(film_updates: DataFrame) -> DataFrame:
    """Compute the mean and median share of latest known revenue reached by each week after release."""
    updates = filter_valid_updates(film_updates).withColumn(
        "fetch_date", utc_date("fetched_at")
    )
    # This window runs after deduplicating to one row per film and day.
    latest_first = Window.partitionBy("tmdb_id").orderBy(F.desc("fetch_date"))
    week_no = F.floor(
        F.datediff("fetch_date", F.first("release_date").over(latest_first)) / 7
    ).cast("int")
    revenue_share = F.col("revenue") / F.first("revenue").over(latest_first)
    weekly_shares = (
        get_latest_updates(updates, "fetch_date")
        .withColumns({"week_no": week_no, "share": revenue_share})
        .withColumn(
            "ends_week",
            ~F.col("week_no").eqNullSafe(F.lag("week_no").over(latest_first)),
        )
        .filter(F.col("ends_week") & (F.col("week_no") >= 0))
    )
    return (
        distribution(weekly_shares, ["week_no"], "share")
        .groupBy("week_no")
        .agg(
            F.sum("n").alias("n_films"),
            weighted_mean("share").alias("mean_share"),
            median("share").alias("median_share"),
        )
    )
