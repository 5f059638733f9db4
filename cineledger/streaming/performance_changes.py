"""Emit an event whenever a film's performance category (flop, profitable or hit) changes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cineledger.functions import metrics
from cineledger.operators import feed
from cineledger.operators.ordering import with_neighbours
from cineledger.operators.rows import union_by_name
from cineledger.operators.skew import salted_join
from cineledger.sources.table_set import Table, Transaction
from cineledger.streaming.job import StreamJob
from cineledger.workspace import materialize

_OBSERVATION_FIELDS = {
    "tmdb_id": "bigint",
    "fetched_at": "timestamp",
    "update_id": "bigint",
    "revenue": "bigint",
    "performance": "string",
}
_EVENT_FIELDS = {
    "tmdb_id": "bigint",
    "changed_at": "timestamp",
    "old_performance": "string",
    "new_performance": "string",
    "revenue": "bigint",
}
_EVENT_KEY = ("tmdb_id", "changed_at")


class PerformanceChanges(StreamJob):
    """Detect change events in fetch-time order from valid, on-time updates.

    Updates may arrive out of order, so each batch recomputes the events of every affected film from its earliest
    new observation onward. Only the delta is written: new or corrected events, and a ``withdrawn`` flag on events
    that no longer represent a change. Only the affected films' buckets are read.
    """

    name = "performance_changes"
    sources = ("film_updates",)
    tables = (
        Table("readings", _OBSERVATION_FIELDS),
        Table("events", {**_EVENT_FIELDS, "withdrawn": "boolean"}, _EVENT_KEY),
    )

    def prepare(self, film_updates: DataFrame) -> DataFrame:
        updates_df = feed.filter_valid_updates(film_updates).filter(feed.is_on_time())
        return updates_df.withColumn("performance", metrics.performance()).select(
            *_OBSERVATION_FIELDS
        )

    def apply(self, batch_df: DataFrame, txn: Transaction) -> None:
        incoming_df = materialize(
            feed.get_latest_updates(batch_df, "fetched_at"), "readings"
        )
        txn.add("readings", incoming_df)
        affected_df = materialize(
            incoming_df.groupBy("tmdb_id").agg(F.min("fetched_at").alias("since")),
            "touched",
        )
        # All observations before ``since`` share a null deduplication key, as only the latest is needed as a baseline.
        dedup_key = F.when(F.col("fetched_at") >= F.col("since"), F.col("fetched_at"))
        observations_df = salted_join(
            txn.read("readings", near=affected_df),
            affected_df,
            ["tmdb_id"],
            spread_by=["update_id"],
        )
        recomputed_df = _detect_change_events(
            feed.get_latest_updates(
                observations_df.withColumn("slot", dedup_key), "slot"
            ).select(*_OBSERVATION_FIELDS)
        )
        active_df = (
            salted_join(
                _filter_active_events(txn.read("events", near=affected_df)),
                affected_df,
                ["tmdb_id"],
                spread_by=["changed_at"],
            )
            .filter(F.col("changed_at") >= F.col("since"))
            .select(*_EVENT_FIELDS)
        )
        upserts_df = recomputed_df.join(
            active_df, list(_EVENT_FIELDS), "left_anti"
        ).withColumn("withdrawn", F.lit(False))
        retractions_df = active_df.join(
            recomputed_df, list(_EVENT_KEY), "left_anti"
        ).withColumn("withdrawn", F.lit(True))
        txn.add(
            "events", materialize(union_by_name([upserts_df, retractions_df]), "events")
        )

    def result(self) -> DataFrame:
        return _filter_active_events(self.output.read("events"))


def _detect_change_events(observations_df: DataFrame) -> DataFrame:
    return (
        with_neighbours(observations_df, ["tmdb_id"], ["fetched_at"], ["performance"])
        .filter(F.col("performance") != F.col("previous.performance"))
        .select(
            "tmdb_id", "fetched_at", "previous.performance", "performance", "revenue"
        )
        .toDF(*_EVENT_FIELDS)
    )


def _filter_active_events(events_df: DataFrame) -> DataFrame:
    return events_df.filter(~F.col("withdrawn")).select(*_EVENT_FIELDS)
