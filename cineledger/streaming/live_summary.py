"""Incrementally maintain the genre and decade summary as film metrics, release dates and genres change."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cineledger.functions import metrics
from cineledger.operators import feed
from cineledger.operators.rows import union_by_name
from cineledger.operators.skew import prefilter_by_keys
from cineledger.schemas import FILM_UPDATES, select_fields
from cineledger.session import run_concurrently
from cineledger.sources.table_set import Table, TableSet, Transaction
from cineledger.streaming.job import StreamJob
from cineledger.workspace import materialize, materialize_with_count

_FILM_STATE_FIELDS = {
    "tmdb_id": "bigint",
    "release_year": "int",
    **select_fields(
        FILM_UPDATES,
        [*feed.FETCH_ORDER, "budget", "revenue", "vote_average", "genre_ids"],
    ),
}
# Use decimal sums, because retracting an extreme outlier from a floating-point sum would leave a rounding error.
_SUM_FIELDS = {
    "film_count": "bigint",
    "rated": "bigint",
    "ratings": "decimal(38,20)",
    "returns": "decimal(38,18)",
    "total_profit": "decimal(38,0)",
}


class LiveSummary(StreamJob):
    """Aggregate each film's latest valid update. A revision retracts the old contribution and adds the new one."""

    name = "live_summary"
    sources = ("film_updates",)
    tables = (
        Table("latest_films", _FILM_STATE_FIELDS, key=("tmdb_id",)),
        Table(
            "summary",
            {
                "genre_id": "bigint",
                "genre_name": "string",
                "decade": "string",
                **_SUM_FIELDS,
            },
        ),
    )

    def __init__(self, output: TableSet, genres: DataFrame):
        """``genres`` is a lookup table with ``genre_id`` and ``name`` columns."""
        super().__init__(output)
        self._genre_names = genres.select("genre_id", F.col("name").alias("genre_name"))

    def prepare(self, film_updates: DataFrame) -> DataFrame:
        return feed.filter_valid_updates(film_updates).select(*_FILM_STATE_FIELDS)

    def apply(self, batch_df: DataFrame, txn: Transaction) -> None:
        latest_df, update_count = materialize_with_count(
            feed.get_latest_updates(batch_df), "latest-updates"
        )
        stored_df = prefilter_by_keys(
            txn.read("latest_films", near=latest_df),
            latest_df.select("tmdb_id"),
            update_count,
        )
        joined_df = latest_df.join(
            stored_df.select("tmdb_id", F.struct(*_FILM_STATE_FIELDS).alias("old")),
            "tmdb_id",
            "left",
        )
        is_newer = F.struct(*feed.FETCH_ORDER) > F.struct(
            *(f"old.{name}" for name in feed.FETCH_ORDER)
        )
        revisions_df = materialize(
            joined_df.filter(F.col("old").isNull() | is_newer), "revisions"
        )
        summary_df = (
            union_by_name(
                [
                    txn.read("summary"),
                    _compute_contributions(revisions_df),
                    _compute_contributions(
                        revisions_df.select("old.*"), taken_back=True
                    ),
                ]
            )
            .groupBy("genre_id", "decade")
            .agg(*(F.sum(name).alias(name) for name in _SUM_FIELDS))
            .filter(F.col("film_count") > 0)
            .join(self._genre_names, "genre_id", "left")
        )
        run_concurrently(
            self.spark,
            lambda: txn.add("latest_films", revisions_df),
            lambda: txn.replace("summary", summary_df),
        )

    def result(self) -> DataFrame:
        summary_df = self.output.read("summary").filter(F.col("genre_name").isNotNull())
        return summary_df.select(
            "genre_name",
            "decade",
            "film_count",
            F.try_divide(F.col("ratings").cast("double"), "rated").alias(
                "avg_vote_average"
            ),
            (F.col("returns").cast("double") / F.col("film_count")).alias("avg_roi"),
            F.col("total_profit").cast("bigint"),
        )


def _compute_contributions(films_df: DataFrame, taken_back: bool = False) -> DataFrame:
    """Return the per-genre contribution of each film with a release year, negated if ``taken_back`` is set."""
    values = {
        "film_count": F.lit(1),
        "rated": F.col("vote_average").isNotNull(),
        "ratings": F.col("vote_average"),
        "returns": metrics.exact_roi(),
        "total_profit": metrics.profit(),
    }
    amounts = {
        name: values[name].cast(data_type) for name, data_type in _SUM_FIELDS.items()
    }
    return films_df.filter(F.col("release_year").isNotNull()).select(
        F.explode(F.array_distinct("genre_ids")).alias("genre_id"),
        metrics.decade().alias("decade"),
        *(
            (-amount if taken_back else amount).alias(name)
            for name, amount in amounts.items()
        ),
    )
