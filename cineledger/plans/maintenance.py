"""Delete operations that preserve the store's referential integrity."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cineledger.analytics.duplicates import find_duplicate_clusters
from cineledger.operators.catalog import with_link_count
from cineledger.operators.skew import broadcast_if_small, salted_join
from cineledger.session import run_concurrently
from cineledger.sources.store import CatalogStore, get_max_film_id
from cineledger.workspace import materialize, materialize_with_count


def delete_films(store: CatalogStore, tmdb_ids: DataFrame) -> DataFrame:
    """Delete films and their links, and return the ``tmdb_id`` and ``film_id`` of each deleted film."""
    with store.transaction() as txn:
        requested = txn.read("films", near=tmdb_ids).join(
            tmdb_ids, "tmdb_id", "left_semi"
        )
        to_delete, count = materialize_with_count(
            requested.select("tmdb_id", "film_id"), "doomed"
        )
        if count:
            get_max_film_id(txn)
            films, links = (
                txn.read(name, near=to_delete) for name in ("films", "film_genres")
            )
            links = salted_join(
                links, to_delete, ["film_id"], spread_by=["genre_id"], how="left_anti"
            )
            run_concurrently(
                store.spark,
                lambda: txn.replace(
                    "films",
                    films.join(to_delete, "film_id", "left_anti"),
                    near=to_delete,
                ),
                lambda: txn.replace("film_genres", links, near=to_delete),
            )
    return to_delete


def merge_duplicates(store: CatalogStore) -> int:
    """Deduplicate stored films and return the number of records deleted.

    The first stored duplicate inherits all genres. ``merged_films`` maps the others to the surviving ``tmdb_id``.
    """
    with store.transaction() as txn:
        films, _, links = store.catalog(txn.base)
        clusters = find_duplicate_clusters(films).filter(F.col("cluster_size") > 1)
        members = materialize(
            clusters.join(films, "tmdb_id").select("tmdb_id", "film_id", "cluster_id"),
            "members",
        )
        aggs = F.min("film_id").alias("kept_film_id"), F.min_by(
            "tmdb_id", "film_id"
        ).alias("survivor_id")
        id_map = salted_join(
            members,
            members.groupBy("cluster_id").agg(*aggs),
            ["cluster_id"],
            spread_by=["film_id"],
        )
        merged, count = materialize_with_count(
            id_map.filter(F.col("film_id") != F.col("kept_film_id")), "merged"
        )
        if count:
            get_max_film_id(txn)
            remapped = salted_join(
                links, merged, ["film_id"], spread_by=["genre_id"], how="left"
            )
            remapped = remapped.select(
                F.coalesce("kept_film_id", "film_id").alias("film_id"), "genre_id"
            ).distinct()
            # If an earlier merge's survivor is now deleted, redirect its mappings to the new survivor.
            redirects = merged.select(
                F.col("tmdb_id").alias("survivor_id"),
                F.col("survivor_id").alias("heir"),
            )
            history = salted_join(
                txn.read("merged_films"),
                redirects,
                ["survivor_id"],
                ["film_id"],
                how="left",
            )
            history = history.select(
                "film_id",
                "tmdb_id",
                F.coalesce("heir", "survivor_id").alias("survivor_id"),
            )
            run_concurrently(
                store.spark,
                lambda: txn.replace(
                    "films", films.join(merged, "film_id", "left_anti")
                ),
                lambda: txn.replace("film_genres", remapped),
                lambda: txn.replace(
                    "merged_films", history.unionByName(merged.select(history.columns))
                ),
            )
    return count


def delete_genres(store: CatalogStore, genre_ids: DataFrame) -> DataFrame:
    """Delete the requested genres that no link references, handling each request independently.

    Returns every previously stored genre with its ``n_links`` and an ``outcome`` of ``deleted``, ``refused``
    or ``not_requested``.
    """
    outcome = (
        F.when(F.col("requested").isNull(), "not_requested")
        .when(F.col("n_links") > 0, "refused")
        .otherwise("deleted")
    )
    with store.transaction() as txn:
        stored = store.catalog(txn.base)
        requests = genre_ids.select(
            "genre_id", F.lit(True).alias("requested")
        ).distinct()
        usage = with_link_count(stored.genres, stored.film_genres, "genre_id").join(
            requests, "genre_id", "left"
        )
        results = materialize(
            usage.select("genre_id", "name", outcome.alias("outcome"), "n_links"),
            "decisions",
        )
        txn.replace("genres", results.filter(F.col("outcome") != "deleted"))
    return results


def delete_retired_genres(store: CatalogStore, lookup: DataFrame) -> DataFrame:
    """Delete unreferenced genres that are no longer in the API's current lookup."""
    return delete_genres(
        store, store.catalog().genres.join(lookup, "genre_id", "left_anti")
    )


def prune_links(store: CatalogStore, current_links: DataFrame) -> DataFrame:
    """Delete orphaned and stale links, and return them with a ``reason``.

    The reason is ``no_film`` or ``no_genre`` for an orphaned link, and ``unconfirmed`` if the distinct
    ``(tmdb_id, genre_id)`` pairs in ``current_links`` list only other genres for the film. Films absent from
    ``current_links`` keep their links, since the source may simply have omitted their genres.
    """
    link_keys = ["film_id", "genre_id"]
    present = F.lit(True)
    reason = (
        F.when(F.col("is_stored").isNull(), "no_film")
        .when(F.col("name").isNull(), "no_genre")
        .when(F.col("is_mentioned") & F.col("is_confirmed").isNull(), "unconfirmed")
    )
    with store.transaction() as txn:
        get_max_film_id(txn)
        films, genres, links = store.catalog(txn.base)
        confirmed = materialize(
            current_links.join(films, "tmdb_id").select(*link_keys), "confirmed"
        )
        source_films = confirmed.select(
            "film_id", present.alias("is_mentioned")
        ).distinct()
        film_flags = films.select("film_id", present.alias("is_stored")).join(
            source_films, "film_id", "left"
        )
        flagged_links = (
            salted_join(
                links, film_flags, ["film_id"], spread_by=["genre_id"], how="left"
            )
            .join(broadcast_if_small(genres), "genre_id", "left")
            .join(confirmed.withColumn("is_confirmed", present), link_keys, "left")
        )
        classified_links = materialize(
            flagged_links.select(*link_keys, reason.alias("reason")), "link-verdicts"
        )
        txn.replace("film_genres", classified_links.filter(F.col("reason").isNull()))
    return classified_links.dropna()
