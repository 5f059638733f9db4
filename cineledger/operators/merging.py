"""DataFrame transformations that compute the rows to write when upserting a batch into the stored tables."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cineledger.functions import validity
from cineledger.operators.catalog import with_natural_key
from cineledger.operators.ordering import number_rows
from cineledger.operators.rows import differing_fields, union_by_name
from cineledger.operators.skew import materialize_lookup, prefilter_by_keys
from cineledger.schemas import FILM_ATTRIBUTES, FILM_GENRES, FILMS, FLOAT_MEASURES
from cineledger.workspace import materialize_with_metrics


class FilmRows(NamedTuple):
    """A batch's films in the store schema, their row count, and the highest surrogate id assigned so far."""

    rows: DataFrame
    count: int
    highest_id: int


def merge_genres(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Upsert incoming genres into the lookup and label each row with its ``outcome``. No rows are deleted."""
    tagged_dfs = stored.withColumn("is_incoming", F.lit(False)), incoming.withColumn(
        "is_incoming", F.lit(True)
    )
    genre_window = Window.partitionBy("genre_id")
    is_incoming = F.col("is_incoming")
    old_name = F.max(F.when(~is_incoming, F.col("name"))).over(genre_window)
    outcome = (
        F.when(old_name.isNull(), "inserted")
        .when(F.col("name") != old_name, "renamed")
        .otherwise("unchanged")
    )
    is_current = is_incoming == F.max(is_incoming).over(genre_window)
    combined = materialize_lookup(union_by_name(tagged_dfs)).select(
        "genre_id", "name", outcome.alias("outcome"), is_current.alias("stands")
    )
    return combined.filter("stands").drop("stands")


def cast_to_store_types(films: DataFrame) -> DataFrame:
    """Round rating and popularity to the store's decimal types."""
    return films.withColumns(
        {name: validity.cast_to_stored_type(name) for name in FLOAT_MEASURES}
    )


def build_film_rows(
    stored: DataFrame,
    films: DataFrame,
    film_count: int,
    highest_id: int,
    id_order: Sequence[str],
) -> FilmRows:
    """Assign surrogate keys to ``film_count`` distinct films, each of which must have ``updated_at``.

    Existing films keep their ``film_id`` and ``created_at`` and take all other values from the batch, including
    nulls. New films get sequential ids after ``highest_id`` in ``id_order``. For small batches, the stored table is
    prefiltered so that unmatched rows are never shuffled.
    """
    existing_keys = prefilter_by_keys(
        stored.select("tmdb_id", "film_id", "created_at"),
        films.select("tmdb_id"),
        film_count,
    )
    joined = cast_to_store_types(films).join(existing_keys, "tmdb_id", "left")
    joined, metrics = materialize_with_metrics(
        joined, "matched", F.count("film_id").alias("known"), compact=True
    )
    if metrics["known"] == film_count:
        return FilmRows(joined.select(*FILMS), film_count, highest_id)
    new_films, new_count = number_rows(
        joined.filter(F.col("film_id").isNull()), id_order, "arrival_no"
    )
    new_films = new_films.withColumns(
        {
            "film_id": F.col("arrival_no") + (highest_id + 1),
            "created_at": F.col("updated_at"),
        }
    )
    return FilmRows(
        union_by_name([joined.dropna(subset=["film_id"]), new_films]).select(*FILMS),
        film_count,
        highest_id + new_count,
    )


def build_link_rows(links: DataFrame, films: FilmRows) -> DataFrame:
    """Convert film-genre links to the store schema by resolving ``tmdb_id`` to ``film_id``."""
    return links.join(films.rows, "tmdb_id").select(*FILM_GENRES)


def get_new_link_rows(
    stored_links: DataFrame, links: DataFrame, films: FilmRows
) -> DataFrame:
    """Return the rows from ``build_link_rows`` that are not stored yet."""
    existing_links = prefilter_by_keys(
        stored_links, films.rows.select("film_id"), films.count
    )
    return build_link_rows(links, films).join(
        existing_links, list(FILM_GENRES), "left_anti"
    )


def compute_change_set(
    stored: DataFrame, stored_links: DataFrame, incoming: DataFrame, links: DataFrame
) -> DataFrame:
    """Diff the batch against the store, returning each film's changes and the number of links a load would leave stale."""
    attributes = F.struct(*FILM_ATTRIBUTES)
    old_films = stored.select("tmdb_id", "film_id", attributes.alias("old"))
    new_films = cast_to_store_types(incoming).select("tmdb_id", attributes.alias("new"))
    stale_link_counts = (
        with_natural_key(stored_links, stored)
        .join(links, ["tmdb_id", "genre_id"], "left_anti")
        .groupBy("tmdb_id")
        .agg(F.count("*").alias("unconfirmed"))
    )
    is_matched = F.col("old").isNotNull() & F.col("new").isNotNull()
    change_kind = (
        F.when(F.col("old").isNull(), "insert")
        .when(F.col("new").isNull(), "absent")
        .when(F.col("changed_columns").isNull(), "same")
        .otherwise("update")
    )
    return (
        old_films.join(stale_link_counts, "tmdb_id", "left")
        .join(new_films, "tmdb_id", "full")
        .withColumn(
            "changed_columns",
            F.when(is_matched, differing_fields("old", "new", FILM_ATTRIBUTES)),
        )
        .select(
            "tmdb_id",
            change_kind.alias("change_kind"),
            "changed_columns",
            (F.col("new.revenue") - F.col("old.revenue")).alias("revenue_delta"),
            F.nvl(F.when(is_matched, F.col("unconfirmed")), F.lit(0)).alias(
                "stale_links"
            ),
        )
    )
