"""Queries that create, load, prune, publish and export the store."""

import logging
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager, nullcontext

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cineledger.analytics.drift import compute_batch_drift
from cineledger.errors import ConstraintViolationError
from cineledger.operators import catalog, cleaning, merging, quality
from cineledger.operators.extraction import get_withdrawn_films
from cineledger.operators.rows import union_by_name
from cineledger.plans import loading, maintenance
from cineledger.plans.publishing import publish_catalog, publish_store
from cineledger.plans.reporting import export_view
from cineledger.queries import inputs
from cineledger.queries.jobs import run_main_job
from cineledger.sources.csv_exports import with_row_numbers
from cineledger.sources.database import Database, embedded_database
from cineledger.sources.store import VIEW_NAME, CatalogStore, describe_columns
from cineledger.sources.tables import read_table, read_tables
from cineledger.workspace import (
    materialize,
    materialize_with_count,
    new_scratch_path,
    scratch_space,
    tidy,
)

log = logging.getLogger(__name__)


def create_catalog_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import the stored tables into a new store, rerun schema creation, and describe its tables and view."""
    store = CatalogStore(
        spark, new_scratch_path(spark, "store"), sql_prefix="imported_"
    )
    loading.import_catalog(store, inputs.catalog(spark, data_dir))
    store.create_schema()
    schema_dfs, count_dfs = [], []
    for name, df in store.sql_objects().items():
        schema_dfs.append(describe_columns(df).withColumn("object_name", F.lit(name)))
        count_dfs.append(
            df.agg(F.lit(name).alias("object_name"), F.count("*").alias("n_rows"))
        )
    return union_by_name(schema_dfs).join(union_by_name(count_dfs), "object_name")


def upsert_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the cached genre lookup into the store and return each stored genre with its merge outcome."""
    store = inputs.create_store_copy(spark, data_dir, "genres")
    genres_before = store.read("genres")
    with _log_refused_write():
        loading.upsert_genres(store, inputs.read_cached_genres(spark, data_dir))
    return merging.merge_genres(genres_before, store.read("genres"))


def upsert_films(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the cleaned films into the store and return all stored films."""
    store = inputs.create_store_copy(spark, data_dir, "films", "film_genres")
    with scratch_space(spark), _log_refused_write():
        films, row_count = materialize_with_count(
            cleaning.clean(read_table(spark, data_dir, "raw_films")), "clean-films"
        )
        loading.upsert_films(store, films, None, inputs.RUN_TIME, size=row_count)
    return store.read("films")


@tidy
def insert_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load genres, films and links, and return every stored film's genre links with an ``is_new`` flag."""
    store = inputs.create_store_copy(spark, data_dir)
    films = _materialize_clean_films(spark, data_dir)
    links = materialize(
        cleaning.get_clean_genre_links(read_table(spark, data_dir, "raw_films"), films),
        "links",
    )
    snapshot = store.snapshot()
    with _log_refused_write():
        loading.upsert_genres(store, inputs.read_cached_genres(spark, data_dir))
        loading.upsert_films(store, films, links, inputs.RUN_TIME)
    existing = store.read("film_genres", snapshot)
    added = store.read_added("film_genres", since=snapshot)
    flagged = union_by_name(
        [
            existing.withColumn("is_new", F.lit(False)),
            added.withColumn("is_new", F.lit(True)),
        ]
    )
    return catalog.with_natural_key(flagged, store.read("films")).select(
        "tmdb_id", "genre_id", "film_id", "is_new"
    )


@tidy
def reconcile_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the cleaned films against the store before and after they are loaded."""
    films = _materialize_clean_films(spark, data_dir)
    store = inputs.create_store_copy(spark, data_dir, "films", "film_genres")
    with _log_refused_write():
        loading.upsert_films(store, films, None, inputs.RUN_TIME)
    films_by_phase = {
        "before": read_table(spark, data_dir, "films"),
        "after": store.read("films"),
    }
    return union_by_name(
        quality.reconcile(films, stored_films).select(F.lit(phase).alias("moment"), "*")
        for phase, stored_films in films_by_phase.items()
    )


def load_change_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview a load: its inserts and updates, and the stale links it would leave in place."""
    raw, stored_films, stored_links = read_tables(
        spark, data_dir, "raw_films", "films", "film_genres"
    )
    return merging.compute_change_set(
        stored_films,
        stored_links,
        cleaning.clean(raw),
        cleaning.get_raw_genre_links(raw),
    )


@tidy
def batch_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report null and distribution drift between the incoming batch and the store, per release year and measure."""
    raw, stored_films = read_tables(spark, data_dir, "raw_films", "films")
    return compute_batch_drift(cleaning.clean(raw), stored_films)


@tidy
def merge_duplicate_films(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge duplicate film records, and return each record's survivor id and resulting link counts."""
    store = inputs.create_store_copy(spark, data_dir, "films", "film_genres")
    snapshot = store.snapshot()
    maintenance.merge_duplicates(store)
    survivors = store.read("films").select(
        "film_id", "tmdb_id", F.col("tmdb_id").alias("survivor_id")
    )
    records = union_by_name(
        [survivors.withColumn("still_stored", F.lit(True)), store.read("merged_films")]
    ).fillna(False)
    added_counts = catalog.with_link_count(
        records, store.read_added("film_genres", since=snapshot), "film_id"
    )
    links = store.read("film_genres").distinct()
    link_counts = catalog.with_link_count(
        added_counts.withColumnRenamed("n_links", "n_gained"), links, "film_id"
    )
    return link_counts.select(
        "tmdb_id", "film_id", "survivor_id", "still_stored", "n_links", "n_gained"
    )


@tidy
def delete_films_cascade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete films withdrawn from the API, cascading to their links, and count the remaining links per film."""
    store = inputs.create_store_copy(spark, data_dir, "films", "film_genres")
    maintenance.delete_films(
        store, get_withdrawn_films(read_table(spark, data_dir, "film_details"))
    )
    films, _, links = store.catalog()
    return catalog.with_link_count(
        films.select("film_id", "tmdb_id"), links, "film_id", how="full"
    )


@tidy
def delete_genres_restrict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete genres retired from the API unless links still reference them, and report each genre's outcome."""
    store = inputs.create_store_copy(spark, data_dir, "genres", "film_genres")
    outcomes = maintenance.delete_retired_genres(
        store, inputs.read_cached_genres(spark, data_dir)
    )
    remaining = store.read("genres").select(
        "genre_id", F.lit(True).alias("still_stored")
    )
    return outcomes.join(remaining, "genre_id", "left").fillna(False, ["still_stored"])


@tidy
def prune_outdated_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete and return stored links that are orphaned, or stale according to the raw cache."""
    raw = read_table(spark, data_dir, "raw_films")
    return maintenance.prune_links(
        inputs.create_store_copy(spark, data_dir),
        cleaning.get_clean_genre_links(raw, cleaning.clean(raw)),
    )


def films_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the analysis view and register it as the temp view ``v_films_enriched``."""
    view = catalog.films_view(inputs.catalog(spark, data_dir))
    view.createOrReplaceTempView(VIEW_NAME)
    return view


@tidy
def export_view_sorted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the analysis view sorted by year and title, and read it back with row numbers."""
    return with_row_numbers(
        export_view(inputs.catalog(spark, data_dir), inputs.create_empty_exports(spark))
    )


@tidy
def database_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the store once before the main job and twice after it, and read the films back from the database."""
    store = inputs.create_store_copy(spark, data_dir)
    with _open_database(spark) as database:
        publish_store(store, database)
        run_main_job(store, data_dir)
        publish_store(store, database)
        publish_store(store, database)
        published = database.download()
    films = catalog.with_link_count(
        catalog.films_view(published, "updated_at"), published.film_genres, "film_id"
    )
    return films.select(
        "tmdb_id",
        "title",
        "release_date",
        "revenue",
        "vote_average",
        "updated_at",
        "n_links",
        "genres",
    )


@tidy
def database_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the catalog to a database and build the analysis view solely from partitioned JDBC reads of it."""
    with _open_database(spark) as database:
        publish_catalog(inputs.catalog(spark, data_dir), database)
        published = database.download()
    return catalog.films_view(published, "created_at", "updated_at")


def _open_database(spark: SparkSession) -> AbstractContextManager[Database]:
    """Open the database configured for the session, falling back to an embedded one."""
    configured = Database.from_settings(spark)
    return nullcontext(configured) if configured else embedded_database(spark)


def _materialize_clean_films(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize(
        cleaning.clean(read_table(spark, data_dir, "raw_films")), "clean-films"
    )


@contextmanager
def _log_refused_write() -> Iterator[None]:
    """Log and suppress a constraint violation, so the query can show the store's state after a rejected write."""
    try:
        yield
    except ConstraintViolationError as error:
        log.warning("%s", error)
