"""Upsert re-fetched films from the update feed into the store."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cineledger.functions import validity
from cineledger.operators import feed, merging
from cineledger.operators.catalog import join_genre_names, with_link_count
from cineledger.operators.cleaning import language_code
from cineledger.operators.skew import prefilter_by_keys
from cineledger.schemas import FILM_UPDATES
from cineledger.sources.store import MAX_FILM_ID_KEY, STORE_TABLES, get_max_film_id
from cineledger.sources.table_set import Table, Transaction
from cineledger.streaming.job import StreamJob
from cineledger.workspace import materialize, materialize_with_count


class StoreUpdates(StreamJob):
    """Upsert each film's latest valid update, unless the stored record is more recent.

    Every valid update adds its genre links. Invalid updates are quarantined in ``rejected_updates``, and
    ``feed_positions`` tracks the last update applied to each film, to break ties between equal fetch timestamps.
    """

    name = "store_updates"
    sources = ("film_updates",)
    tables = (
        *STORE_TABLES,
        Table(
            "feed_positions",
            {"tmdb_id": "bigint", "fetched_at": "timestamp", "update_id": "bigint"},
            ("tmdb_id",),
        ),
        Table("rejected_updates", FILM_UPDATES, key=("update_id",)),
    )

    def prepare(self, film_updates: DataFrame) -> DataFrame:
        return feed.to_film_columns(film_updates).withColumn(
            "is_valid", feed.is_valid() & validity.fits_store("popularity")
        )

    def apply(self, batch_df: DataFrame, txn: Transaction) -> None:
        valid_df = batch_df.filter("is_valid")
        rejected_df = batch_df.filter(~F.col("is_valid"))
        latest_df, update_count = materialize_with_count(
            feed.get_latest_updates(valid_df).drop("genre_ids"), "latest-updates"
        )
        stored_df, positions_df = (
            txn.read(name, near=latest_df) for name in ("films", "feed_positions")
        )
        updates_df = materialize(
            _with_updated_at(latest_df, update_count, stored_df, positions_df),
            "stamped-updates",
        )
        film_rows = merging.build_film_rows(
            stored_df, updates_df, update_count, get_max_film_id(txn), feed.FETCH_ORDER
        )
        film_genres_df = valid_df.select(
            "tmdb_id", F.explode("genre_ids").alias("genre_id")
        ).distinct()
        links_df = join_genre_names(film_genres_df, txn.read("genres"))
        txn.add_all(
            {
                "films": film_rows.rows.dropna(subset=["updated_at"]),
                "film_genres": merging.get_new_link_rows(
                    txn.read("film_genres", near=film_rows.rows), links_df, film_rows
                ),
                "feed_positions": updates_df.dropna(subset=["updated_at"]),
                "rejected_updates": rejected_df.withColumnRenamed(
                    "tmdb_id", "id"
                ).distinct(),
            }
        )
        txn.marks[MAX_FILM_ID_KEY] = film_rows.highest_id

    def result(self) -> DataFrame:
        snapshot = self.output.snapshot()
        return with_link_count(
            self.output.read("films", snapshot),
            self.output.read("film_genres", snapshot),
            "film_id",
        )


def _with_updated_at(
    latest_df: DataFrame,
    update_count: int,
    stored_df: DataFrame,
    positions_df: DataFrame,
) -> DataFrame:
    """Normalize the latest updates for the store and add ``updated_at``, which is null for stale updates."""
    position = F.struct(*feed.FETCH_ORDER)
    keys_df = latest_df.select("tmdb_id")
    stored_at = F.col("updated_at")
    is_stale = stored_at.isNotNull() & (
        (F.col("fetched_at") < stored_at) | (position <= F.col("taken"))
    )
    return (
        latest_df.join(
            prefilter_by_keys(stored_df, keys_df, update_count).select(
                "tmdb_id", "updated_at"
            ),
            "tmdb_id",
            "left",
        )
        .join(
            prefilter_by_keys(positions_df, keys_df, update_count).select(
                "tmdb_id", position.alias("taken")
            ),
            "tmdb_id",
            "left",
        )
        .withColumns(
            {
                "updated_at": F.when(is_stale, None).otherwise(F.col("fetched_at")),
                "runtime": validity.null_if_invalid_runtime(),
                "original_language": language_code(),
            }
        )
        .drop("taken")
    )
