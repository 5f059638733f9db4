"""Build job inputs, such as a catalog, cache or store, from the tables in a data directory."""

from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from cineledger.operators import cleaning
from cineledger.operators.catalog import Batch, Catalog
from cineledger.plans.catalog_etl import clean_batch
from cineledger.plans.extractor import Responses
from cineledger.session import run_concurrently
from cineledger.sources.cache import RawCache
from cineledger.sources.csv_exports import Exports
from cineledger.sources.store import CatalogStore
from cineledger.sources.tables import read_table, read_tables, table_path
from cineledger.workspace import new_scratch_path

# Audit timestamp for loads, fixed to keep results deterministic.
RUN_TIME = datetime(2026, 10, 1, tzinfo=UTC)


def catalog(spark: SparkSession, data_dir: str) -> Catalog:
    """Read the three catalog tables."""
    return Catalog(*read_tables(spark, data_dir, *Catalog._fields))


def responses(spark: SparkSession, data_dir: str) -> Responses:
    """Read the three tables of landed API responses."""
    return Responses(*read_tables(spark, data_dir, *Responses._fields))


def read_cached_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the cached genre lookup with columns ``genre_id`` and ``name``."""
    return read_table(spark, data_dir, "raw_genres").withColumnRenamed("id", "genre_id")


def build_clean_batch(spark: SparkSession, data_dir: str) -> Batch:
    """Build a cleaned batch from the raw cache tables."""
    return clean_batch(
        read_table(spark, data_dir, "raw_films"), read_cached_genres(spark, data_dir)
    )


def build_unpruned_batch(spark: SparkSession, data_dir: str) -> Batch:
    """Like ``build_clean_batch``, but keep dropped films' links so that joining links to films cleans only once."""
    raw = read_table(spark, data_dir, "raw_films")
    return Batch(
        cleaning.clean(raw),
        cleaning.get_raw_genre_links(raw),
        read_cached_genres(spark, data_dir),
    )


def create_empty_cache(spark: SparkSession) -> RawCache:
    """Create an empty cache in a new scratch directory."""
    return RawCache(spark, new_scratch_path(spark, "cache"))


def restore_cache(spark: SparkSession, data_dir: str) -> RawCache:
    """Rebuild the original JSON cache files from the raw tables."""
    cache = create_empty_cache(spark)
    run_concurrently(
        spark,
        partial(cache.write_genres, read_cached_genres(spark, data_dir)),
        partial(cache.write_films, read_table(spark, data_dir, "raw_films")),
    )
    return cache


def create_store_copy(spark: SparkSession, data_dir: str, *tables: str) -> CatalogStore:
    """Create a store in a new scratch directory, seeded with the given catalog tables (all three by default)."""
    store = CatalogStore(spark, new_scratch_path(spark, "store"), sql_prefix="copy_")
    store.create(
        {name: table_path(data_dir, name) for name in tables or Catalog._fields}
    )
    return store


def create_empty_exports(spark: SparkSession) -> Exports:
    """Create a CSV export target in a new scratch directory."""
    return Exports(spark, new_scratch_path(spark, "exports"))
