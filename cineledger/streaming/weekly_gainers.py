"""Maintain a weekly ranking of the films with the largest revenue gains."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cineledger.functions.instants import utc_date
from cineledger.operators import feed
from cineledger.operators.rows import top_n_per_key
from cineledger.sources.table_set import Table, Transaction
from cineledger.streaming.job import StreamJob
from cineledger.workspace import materialize

TOP_N = 10

_WEEK = timedelta(weeks=1)
_WEEKLY_CLOSE_FIELDS = {
    "week_start": "date",
    "tmdb_id": "bigint",
    "fetched_at": "timestamp",
    "update_id": "bigint",
    "revenue": "bigint",
}
_RANKING_FIELDS = {
    "week_start": "date",
    "rank_no": "int",
    "tmdb_id": "bigint",
    "revenue": "bigint",
    "gain": "bigint",
}


class WeeklyGainers(StreamJob):
    """Rank films by week-over-week gain in closing revenue. Weeks run from Monday to Sunday in UTC.

    Late updates are always included. Each batch recomputes the rankings from its earliest week through
    the week after its latest, and leaves all other weeks unchanged.
    """

    name = "weekly_gainers"
    sources = ("film_updates",)
    tables = (
        Table("closings", _WEEKLY_CLOSE_FIELDS, clustered_by=("week_start",)),
        Table("chart", _RANKING_FIELDS),
    )

    def prepare(self, film_updates: DataFrame) -> DataFrame:
        week_start = F.trunc(utc_date("fetched_at"), "week")
        return (
            feed.filter_valid_updates(film_updates)
            .withColumn("week_start", week_start)
            .select(*_WEEKLY_CLOSE_FIELDS)
        )

    def apply(self, batch_df: DataFrame, txn: Transaction) -> None:
        week = F.col("week_start")
        incoming_df = materialize(
            feed.get_latest_updates(batch_df, "week_start"), "closings"
        )
        min_week, max_week = incoming_df.agg(F.min(week), F.max(week)).first()
        if min_week is None:
            return
        txn.add("closings", incoming_df)
        weekly_closes_df = txn.read("closings").filter(
            week.between(min_week - _WEEK, max_week + _WEEK)
        )
        unchanged_df = txn.read("chart").filter(
            ~week.between(min_week, max_week + _WEEK)
        )
        txn.replace(
            "chart",
            unchanged_df.unionByName(
                _rank_weekly_gainers(
                    feed.get_latest_updates(weekly_closes_df, "week_start")
                )
            ),
        )

    def result(self) -> DataFrame:
        return self.output.read("chart")


def _rank_weekly_gainers(weekly_closes_df: DataFrame) -> DataFrame:
    """Rank the top gainers for every week except the first. Expects one closing row per film and week."""
    window = Window.partitionBy("tmdb_id").orderBy("week_start")
    is_consecutive = (
        F.datediff("week_start", F.lag("week_start").over(window)) == _WEEK.days
    )
    gains_df = weekly_closes_df.withColumn(
        "gain", F.when(is_consecutive, F.col("revenue") - F.lag("revenue").over(window))
    )
    gainers_df = gains_df.filter(F.col("gain") > 0)
    return top_n_per_key(
        gainers_df, ["week_start"], [F.desc("gain"), "tmdb_id"], TOP_N
    ).select(*_RANKING_FIELDS)
