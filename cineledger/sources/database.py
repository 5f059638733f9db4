"""Read and write the catalog in a relational database over JDBC.

Rows are transferred between the executors and the database. The driver issues only DDL, set-based merges
and metadata statements. The SQL is the standard subset supported by both PostgreSQL 15 and Apache Derby.
"""

import hashlib
import math
import os
import uuid
from collections.abc import Iterator, Mapping
from contextlib import ExitStack, contextmanager, suppress
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession

from cineledger import schemas
from cineledger.errors import DataQualityError
from cineledger.operators.catalog import Catalog
from cineledger.session import run_concurrently
from cineledger.sources.database_view import derby_view, postgresql_view
from cineledger.sources.store import VIEW_NAME
from cineledger.workspace import materialize, materialize_with_count, scratch_space

SETTING_PREFIX = "spark.cineledger.jdbc."
DEFAULT_CONNECTIONS = 8
JDBC_BATCH_SIZE = 5_000
MAX_STAGING_ATTEMPTS = 3

_COLUMN_TYPES = {
    "derby": {"string": "CLOB"},
    "postgresql": {"string": "TEXT", "timestamp": "TIMESTAMP WITH TIME ZONE"},
}


@dataclass(frozen=True)
class _TableSpec:
    fields: schemas.Fields
    primary_key: tuple[str, ...]
    merge_key: tuple[str, ...]


_TABLE_SPECS = {
    "films": _TableSpec(schemas.FILMS, ("film_id",), ("tmdb_id",)),
    "genres": _TableSpec(schemas.GENRES, ("genre_id",), ("genre_id",)),
    "film_genres": _TableSpec(
        schemas.FILM_GENRES, ("film_id", "genre_id"), ("film_id", "genre_id")
    ),
}


class Database:
    """JDBC client for the three catalog tables, using at most ``connections`` tasks per table."""

    def __init__(
        self,
        spark: SparkSession,
        url: str,
        credentials: Mapping[str, str] | None = None,
        connections: int = DEFAULT_CONNECTIONS,
    ):
        dialect = url.removeprefix("jdbc:").partition(":")[0]
        if dialect not in _COLUMN_TYPES:
            raise ValueError(
                f"Unsupported database {dialect!r}; choose from {sorted(_COLUMN_TYPES)}"
            )
        self.spark = spark
        self.url = url
        self.connections = connections
        self._credentials = dict(credentials or {})
        self._dialect = dialect

    @classmethod
    def from_settings(cls, spark: SparkSession) -> "Database | None":
        """The database named by ``spark.cineledger.jdbc.url``, ``.user``, ``.password`` and ``.connections``."""
        url, user, password, connections = (
            spark.conf.get(SETTING_PREFIX + name, None)
            for name in ("url", "user", "password", "connections")
        )
        if not url:
            return None
        credentials = {
            name: value
            for name, value in (("user", user), ("password", password))
            if value
        }
        return cls(spark, url, credentials, int(connections or DEFAULT_CONNECTIONS))

    def create_tables(self) -> None:
        """Create any missing tables. Only primary and unique key constraints are enforced."""
        with self._transaction() as statement:
            existing_tables = _list_table_names(statement.getConnection())
            for name, spec in _TABLE_SPECS.items():
                if name in existing_tables:
                    continue
                constraints = [f"PRIMARY KEY ({', '.join(spec.primary_key)})"]
                if spec.merge_key != spec.primary_key:
                    constraints.append(f"UNIQUE ({', '.join(spec.merge_key)})")
                statement.execute(
                    f"CREATE TABLE {name} ({', '.join([*self._columns(spec), *constraints])})"
                )
            if "publications" not in existing_tables:
                statement.execute(
                    "CREATE TABLE publications (store_key BIGINT NOT NULL PRIMARY KEY, version BIGINT)"
                )

    def define_view(self) -> None:
        """Create or replace the analysis view. Call this after genres change."""
        if self._dialect == "postgresql":
            self._execute(postgresql_view())
            return
        sorted_genres = sorted(
            self.read("genres").collect(), key=lambda genre: genre.name
        )
        with self._transaction() as statement:
            if VIEW_NAME in _list_table_names(statement.getConnection()):
                statement.execute(f"DROP VIEW {VIEW_NAME}")
            statement.execute(derby_view([genre.genre_id for genre in sorted_genres]))

    def read_view(self) -> DataFrame | None:
        """Read the analysis view from the database, or return ``None`` if it does not exist."""
        with self._transaction() as statement:
            view_exists = VIEW_NAME in _list_table_names(statement.getConnection())
        return (
            self._read(VIEW_NAME, self._key_ranges("films", "film_id"))
            if view_exists
            else None
        )

    def table_counts(self) -> tuple[int, ...]:
        """Return the row counts of ``films``, ``genres`` and ``film_genres``."""
        return tuple(map(self.count, Catalog._fields))

    def count(self, name: str) -> int:
        """Return a table's row count, computed in the database."""
        return self._number(f"SELECT COUNT(*) FROM {name}")

    def highest_film_id(self) -> int:
        """Return the maximum surrogate key across ``films`` and ``film_genres``, with a lower bound of 0."""
        return max(
            0,
            *(
                self._number(f"SELECT MAX(film_id) FROM {name}")
                for name in ("films", "film_genres")
            ),
        )

    def published_version(self, store_root: str) -> int | None:
        """Return the store version last published to this database, if any."""
        return self._number(
            f"SELECT version FROM publications WHERE store_key = {_hash_store_root(store_root)}"
        )

    def record_publication(self, store_root: str, version: int) -> None:
        """Record a store version as fully published. If this record is lost, the same rows are merged again."""
        with self._transaction() as statement:
            statement.execute(
                f"DELETE FROM publications WHERE store_key = {_hash_store_root(store_root)}"
            )
            statement.execute(
                f"INSERT INTO publications VALUES ({_hash_store_root(store_root)}, {version})"
            )

    def catalog(self) -> Catalog:
        """Return all three tables as uncached DataFrames. Every action queries the database again."""
        return Catalog(*map(self.read, Catalog._fields))

    def download(self) -> Catalog:
        """Materialize all three tables in the shared working directory to avoid repeated database reads."""
        actions = (
            partial(materialize, self.read(name), name) for name in Catalog._fields
        )
        return Catalog(*run_concurrently(self.spark, *actions))

    def read(self, name: str) -> DataFrame:
        """Read a table in parallel, partitioned into key ranges with roughly equal row counts."""
        spec = _TABLE_SPECS[name]
        return self._read(name, self._key_ranges(name, spec.primary_key[0])).select(
            *spec.fields
        )

    def merge(self, changes: Mapping[str, DataFrame]) -> dict[str, int]:
        """Upsert into several tables in one transaction and return the affected row count for each.

        The executors write one staging table per target in parallel, then the database merges each into its target.
        """
        with scratch_space(self.spark), ExitStack() as cleanup:
            staging_tables = run_concurrently(
                self.spark,
                *(
                    partial(self._stage, name, df, cleanup)
                    for name, df in changes.items()
                ),
            )
            with self._transaction() as statement:
                return {
                    name: (
                        _merge_staged(statement, name, staging_table)
                        if staging_table
                        else 0
                    )
                    for name, staging_table in zip(changes, staging_tables, strict=True)
                }

    def _read(self, name: str, predicates: list[str]) -> DataFrame:
        properties = {**self._credentials, "fetchsize": str(JDBC_BATCH_SIZE)}
        df = self.spark.read.jdbc(
            self.url, name, predicates=predicates, properties=properties
        )
        return df.toDF(*(column.lower() for column in df.columns))

    def _stage(self, name: str, df: DataFrame, cleanup: ExitStack) -> str | None:
        """Write each row exactly once to a new staging table and return its name, or ``None`` if ``df`` is empty."""
        spec = _TABLE_SPECS[name]
        df, row_count = materialize_with_count(df.select(*spec.fields), "publishing")
        if not row_count:
            return None
        partitioned = df.repartition(
            min(self.connections, math.ceil(row_count / JDBC_BATCH_SIZE)),
            *spec.merge_key,
        )
        properties = {**self._credentials, "batchsize": str(JDBC_BATCH_SIZE)}
        # A task that fails just after committing is retried and writes duplicates, so verify the row count.
        for _ in range(MAX_STAGING_ATTEMPTS):
            staging_table = f"staging_{name}_{uuid.uuid4().hex}"
            self._execute(
                f"CREATE TABLE {staging_table} ({', '.join(self._columns(spec))})"
            )
            cleanup.callback(self._execute, f"DROP TABLE {staging_table}")
            partitioned.write.jdbc(
                self.url, staging_table, mode="append", properties=properties
            )
            with self._transaction() as statement:
                if (
                    _query_scalar(statement, f"SELECT COUNT(*) FROM {staging_table}")
                    == row_count
                ):
                    return staging_table
        raise OSError(
            f"Could not stage the rows of {name} in {MAX_STAGING_ATTEMPTS} attempts"
        )

    def _key_ranges(self, name: str, key: str) -> list[str]:
        """Build disjoint partition predicates covering all keys. Bounds come from one scan of the primary key index."""
        bounds: list[int] = []
        with self._transaction() as statement:
            partition_size = math.ceil(
                _query_scalar(statement, f"SELECT COUNT(*) FROM {name}")
                / self.connections
            )
            while partition_size and len(bounds) < self.connections - 1:
                where = f"WHERE {key} > {bounds[-1]}" if bounds else ""
                offset = f"OFFSET {partition_size - 1} ROWS FETCH FIRST 1 ROW ONLY"
                bound = _query_scalar(
                    statement,
                    f"SELECT {key} FROM {name} {where} ORDER BY {key} {offset}",
                )
                if bound is None:
                    break
                bounds.append(bound)
        if not bounds:
            return ["1 = 1"]
        inner_ranges = [
            f"{key} > {low} AND {key} <= {high}" for low, high in pairwise(bounds)
        ]
        return [f"{key} <= {bounds[0]}", *inner_ranges, f"{key} > {bounds[-1]}"]

    def _columns(self, spec: _TableSpec) -> list[str]:
        keys = {*spec.primary_key, *spec.merge_key}
        return [
            f"{column} {_COLUMN_TYPES[self._dialect].get(dtype, dtype.upper())}{' NOT NULL' if column in keys else ''}"
            for column, dtype in spec.fields.items()
        ]

    def _number(self, sql: str) -> int | None:
        with self._transaction() as statement:
            return _query_scalar(statement, sql)

    def _execute(self, sql: str) -> None:
        with self._transaction() as statement:
            statement.execute(sql)

    @contextmanager
    def _transaction(self):
        java = self.spark._jvm.java
        properties = java.util.Properties()
        for name, value in self._credentials.items():
            properties.setProperty(name, value)
        connection = java.sql.DriverManager.getConnection(self.url, properties)
        try:
            connection.setAutoCommit(False)
            yield connection.createStatement()
            connection.commit()
        except BaseException:
            connection.rollback()
            raise
        finally:
            connection.close()


@contextmanager
def embedded_database(spark: SparkSession) -> Iterator[Database]:
    """Yield an empty in-memory Derby database and drop it on exit. Requires Spark local mode (a single JVM)."""
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise ValueError(
            f"Executors cannot reach an embedded database; set {SETTING_PREFIX}url."
        )
    java = spark._jvm.java
    java.lang.System.getProperties().putIfAbsent("derby.stream.error.file", os.devnull)
    url = f"jdbc:derby:memory:catalog_{uuid.uuid4().hex}"
    java.sql.DriverManager.getConnection(f"{url};create=true").close()
    try:
        yield Database(spark, url)
    finally:
        # Derby signals a successful drop by raising an exception.
        with suppress(Py4JJavaError):
            java.sql.DriverManager.getConnection(f"{url};drop=true")


def _hash_store_root(store_root: str) -> int:
    return int.from_bytes(hashlib.sha256(store_root.encode()).digest()[:7])


def _merge_staged(statement, name: str, staging_table: str) -> int:
    """Merge a staging table into its target. For ``films``, verify that the merged and staged row counts match."""
    merged_count = statement.executeUpdate(_build_merge_sql(name, staging_table))
    if name == "films" and merged_count != _query_scalar(
        statement, f"SELECT COUNT(*) FROM {staging_table}"
    ):
        raise DataQualityError(
            f"Only {merged_count} of the rows sent to {name} were stored"
        )
    return merged_count


def _build_merge_sql(name: str, staging_table: str) -> str:
    spec = _TABLE_SPECS[name]
    merge_condition = " AND ".join(
        f"t.{column} = s.{column}" for column in spec.merge_key
    )
    assignments = ", ".join(
        f"{column} = s.{column}"
        for column in spec.fields
        if column not in spec.merge_key
    )
    update = f"WHEN MATCHED THEN UPDATE SET {assignments}" if assignments else ""
    values = ", ".join(f"s.{column}" for column in spec.fields)
    insert = (
        f"WHEN NOT MATCHED THEN INSERT ({', '.join(spec.fields)}) VALUES ({values})"
    )
    return f"MERGE INTO {name} t USING {staging_table} s ON {merge_condition} {update} {insert}"


def _query_scalar(statement, sql: str) -> int | None:
    result = statement.executeQuery(sql)
    return result.getLong(1) if result.next() else None


def _list_table_names(connection) -> set[str]:
    result = connection.getMetaData().getTables(None, connection.getSchema(), "%", None)
    names = set()
    while result.next():
        names.add(result.getString("TABLE_NAME").lower())
    return names
