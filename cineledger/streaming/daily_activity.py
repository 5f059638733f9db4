"""Aggregate daily feed activity by event time, deduplicating redelivered updates."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cineledger.functions.instants import utc_date
from cineledger.operators import feed
from cineledger.operators.rows import union_by_name
from cineledger.sources.table_set import Table, Transaction
from cineledger.streaming.job import StreamJob
from cineledger.workspace import materialize

_COUNT_COLUMNS = ("n_updates", "n_invalid", "n_films", "n_late")


class DailyActivity(StreamJob):
    """Count on-time updates, the invalid updates and distinct films among them, and late updates per UTC fetch date.

    A duplicate can arrive arbitrarily late, so no watermark could bound Spark's deduplication state.
    Counted keys are stored in tables instead, and each batch reads only the date range that it covers.
    """

    name = "daily_activity"
    sources = ("film_updates",)
    tables = (
        Table(
            "seen_updates",
            {
                "fetch_date": "date",
                "update_id": "bigint",
                "tmdb_id": "bigint",
                "on_time": "boolean",
                "valid": "boolean",
            },
            clustered_by=("fetch_date",),
        ),
        Table(
            "seen_films",
            {"fetch_date": "date", "tmdb_id": "bigint"},
            clustered_by=("fetch_date",),
        ),
        Table(
            "activity",
            {"fetch_date": "date", **dict.fromkeys(_COUNT_COLUMNS, "bigint")},
        ),
    )

    def prepare(self, film_updates: DataFrame) -> DataFrame:
        return feed.to_film_columns(film_updates).select(
            utc_date("fetched_at").alias("fetch_date"),
            "update_id",
            "tmdb_id",
            feed.is_on_time().alias("on_time"),
            feed.is_valid().alias("valid"),
        )

    def apply(self, batch_df: DataFrame, txn: Transaction) -> None:
        in_date_range = F.col("fetch_date").between(
            *batch_df.agg(F.min("fetch_date"), F.max("fetch_date")).first()
        )

        def insert_unseen_rows(table: str, df: DataFrame, key: str) -> DataFrame:
            seen_df = (
                txn.read(table, near=df)
                .filter(in_date_range)
                .select("fetch_date", key, F.lit(True).alias("seen"))
            )
            # Avoid an anti join: Spark would push it below the distinct, which must run first to reduce hot-key skew.
            unseen_df = (
                df.distinct()
                .join(seen_df, ["fetch_date", key], "left")
                .filter(F.col("seen").isNull())
            )
            unseen_df = materialize(unseen_df, table)
            txn.add(table, unseen_df)
            return unseen_df

        new_updates_df = insert_unseen_rows("seen_updates", batch_df, "update_id")
        on_time_films_df = (
            new_updates_df.filter("on_time").select("fetch_date", "tmdb_id").dropna()
        )
        new_films_df = insert_unseen_rows("seen_films", on_time_films_df, "tmdb_id")
        increments_df = new_updates_df.select(
            "fetch_date",
            F.col("on_time").cast("int").alias("n_updates"),
            (F.col("on_time") & ~F.col("valid")).cast("int").alias("n_invalid"),
            (~F.col("on_time")).cast("int").alias("n_late"),
        )
        counts_df = union_by_name(
            [
                txn.read("activity"),
                increments_df,
                new_films_df.select("fetch_date", F.lit(1).alias("n_films")),
            ]
        )
        txn.replace(
            "activity",
            counts_df.fillna(0)
            .groupBy("fetch_date")
            .agg(*(F.sum(name).alias(name) for name in _COUNT_COLUMNS)),
        )

    def result(self) -> DataFrame:
        return self.output.read("activity")
