"""Parquet tables with atomic multi-table commits.

Spark cannot commit two Parquet writes atomically, so every write goes to a new folder. A small versioned JSON manifest,
published with a single rename, lists one folder for each hash bucket of each table. Readers use the latest manifest
and read each table with a single scan. A write rewrites only the affected buckets, and existing files are immutable.
"""

import json
import uuid
from collections.abc import (
    Callable,
    Collection,
    Hashable,
    Iterable,
    Iterator,
    Mapping,
    Sequence,
)
from contextlib import contextmanager, suppress
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cineledger.errors import ConcurrentWriteError
from cineledger.schemas import Fields, to_ddl
from cineledger.session import run_concurrently, create_report_df
from cineledger.sources.files import Folder, storage_errors
from cineledger.workspace import materialize_for_join

# Target bucket size. A table is rebucketed once its average bucket reaches twice this size.
BUCKET_BYTES = 2**30
# Up to this size, joining the full stored rows is cheaper than a separate key-only scan.
PLAIN_MERGE_BYTES = 2**22

# (absolute root, callback) pairs. A callback runs after each commit to its root by any TableSet in this process.
commit_listeners: dict[Hashable, tuple[str, Callable[[], None]]] = {}


@dataclass(frozen=True)
class Table:
    """A table definition. Rows are upserted on ``key`` if set, otherwise appended. ``bucketed_by`` is a SQL expression.

    Rows are sorted by ``clustered_by`` on write, so that filters on those columns skip most of each file.
    """

    name: str
    fields: Fields
    key: tuple[str, ...] = ()
    bucketed_by: str | None = None
    clustered_by: tuple[str, ...] = ()

    def bucket(self, num_buckets: int) -> Column:
        """Return the bucket ID expression. By default, hash the first key column, or the first column if there is no key."""
        return F.pmod(
            F.xxhash64(F.expr(self.bucketed_by or [*self.key, *self.fields][0])),
            F.lit(num_buckets),
        )


@dataclass(frozen=True)
class Snapshot:
    """One version of the table set: each table's folder per bucket (``None`` if empty), plus named counters."""

    version: int
    folders: dict[str, list[str | None]]
    marks: dict[str, int]


class TableSet:
    """A set of tables under one root folder. Supports a single writer at a time and any number of readers."""

    def __init__(self, spark: SparkSession, root: str, tables: Sequence[Table] = ()):
        self.spark = spark
        self.folder = Folder(spark, root)
        self.tables = {table.name: table for table in tables}
        self._newest_seen = 0

    def exists(self) -> bool:
        """Return whether the tables have been created."""
        return self.folder.exists(_commit_path(0))

    def create(self, initial_paths: Mapping[str, str] | None = None) -> None:
        """Create the tables if they do not exist, optionally seeded from existing Parquet data that is never modified."""
        if not self.exists():
            folders = {
                name: [Folder(self.spark, path).absolute_root()]
                for name, path in (initial_paths or {}).items()
            }
            self.publish(Snapshot(0, folders, {}))

    def snapshot(self, version: int | None = None) -> Snapshot:
        """Return the snapshot at ``version``, defaulting to the latest."""
        if version is None:
            version = self._newest_seen or max(
                self.folder.count("_commits/*.json") - 1, 0
            )
            while self.folder.exists(_commit_path(version + 1)):
                version += 1
            self._newest_seen = version
        return Snapshot(
            version, **json.loads(self.folder.read_text(_commit_path(version)))
        )

    def read(self, name: str, snapshot: Snapshot | None = None) -> DataFrame:
        """Read a table as of ``snapshot``, defaulting to the latest. Later commits do not affect the DataFrame."""
        return self.scan(name, (snapshot or self.snapshot()).folders.get(name, []))

    def read_added(
        self, name: str, since: Snapshot, until: Snapshot | None = None
    ) -> DataFrame:
        """Return the distinct rows inserted or updated since an earlier snapshot, scanning only rewritten buckets."""
        old_folders, new_folders = (
            set(snapshot.folders.get(name, []))
            for snapshot in (since, until or self.snapshot())
        )
        return self.scan(name, new_folders - old_folders).subtract(
            self.scan(name, old_folders - new_folders)
        )

    def scan(self, name: str, folders: Iterable[str | None]) -> DataFrame:
        """Read the given folders of a table."""
        fields = self.tables[name].fields
        paths = self._paths(folders)
        return (
            self.spark.read.schema(to_ddl(fields)).parquet(*paths)
            if paths
            else create_report_df(self.spark, [], fields)
        )

    def scan_unreplaced(
        self, name: str, folders: Collection[str | None], updates_df: DataFrame
    ) -> DataFrame:
        """Read the given folders of a table, excluding rows whose key appears in ``updates_df``.

        An anti join would shuffle all stored columns. Instead, only the keys are joined, and the matches are encoded
        as one bitmask per 64 rows of a file. The bitmasks then filter a second scan.
        """
        stored_df = self.scan(name, folders)
        key_columns = list(self.tables[name].key)
        if not key_columns:
            return stored_df
        path_parts = (path.rpartition("/") for path in self._paths(folders))
        if (
            sum(
                Folder(self.spark, parent).size([entry])
                for parent, _, entry in path_parts
            )
            <= PLAIN_MERGE_BYTES
        ):
            return stored_df.join(updates_df, key_columns, "left_anti")
        indexed_df = stored_df.selectExpr(
            "*",
            "xxhash64(_metadata.file_path) AS _file",
            "_metadata.row_index DIV 64 AS _block",
            "shiftleft(1L, int(_metadata.row_index % 64)) AS _bit",
        )
        masks_df = (
            indexed_df.join(updates_df, key_columns, "left_semi")
            .groupBy("_file", "_block")
            .agg(F.bit_or("_bit").alias("_mask"))
        )
        masked_df = indexed_df.join(
            materialize_for_join(masks_df, "replaced"), ["_file", "_block"], "left"
        )
        return masked_df.filter("(nvl(_mask, 0) & _bit) = 0").select(*stored_df.columns)

    @contextmanager
    def transaction(self) -> Iterator["Transaction"]:
        """Stage writes and commit them atomically when the block exits without an error."""
        txn = Transaction(self, self.snapshot())
        yield txn
        txn.commit()

    def unused_folders(self) -> list[str]:
        """List folders not referenced by the latest snapshot. Older snapshots and running jobs may still need them."""
        referenced = {
            path.partition("/bucket=")[0]
            for folders in self.snapshot().folders.values()
            for path in folders
            if path
        }
        existing = (
            folder
            for name in self.tables
            for folder in self.folder.matching(f"{name}/*")
        )
        return [
            self.folder.path(folder) for folder in existing if folder not in referenced
        ]

    def write_folder(
        self, name: str, df: DataFrame, num_buckets: int
    ) -> dict[int, str]:
        """Write ``df`` to a new, uncommitted folder of a table and return the relative path of each written bucket."""
        table = self.tables[name]
        folder = f"{name}/{uuid.uuid4().hex}"
        if num_buckets == 1:
            df = (
                df.sortWithinPartitions(*table.clustered_by)
                if table.clustered_by
                else df
            )
            df.write.parquet(self.folder.path(folder))
            return {0: folder}
        bucketed_df = df.withColumn("bucket", table.bucket(num_buckets)).hint(
            "rebalance", "bucket"
        )
        writer = bucketed_df.sortWithinPartitions("bucket", *table.clustered_by).write
        writer.partitionBy("bucket").parquet(self.folder.path(folder))
        return {
            int(path.rpartition("=")[2]): path
            for path in self.folder.matching(f"{folder}/bucket=*")
        }

    def publish(self, snapshot: Snapshot) -> None:
        """Publish ``snapshot`` as the latest version. Raise ``ConcurrentWriteError`` if that version already exists."""
        manifest = json.dumps({"folders": snapshot.folders, "marks": snapshot.marks})
        try:
            self.folder.create_text(_commit_path(snapshot.version), manifest)
        except FileExistsError as error:
            raise ConcurrentWriteError(
                f"Version {snapshot.version} of {self.folder.root} exists"
            ) from error
        for root, callback in list(commit_listeners.values()):
            # The commit has already succeeded, so a storage error here must not look like a failed commit to the caller.
            with suppress(OSError), storage_errors():
                if root == self.folder.absolute_root():
                    callback()

    def _paths(self, folders: Iterable[str | None]) -> list[str]:
        return [
            folder if ":" in folder else self.folder.path(folder)
            for folder in folders
            if folder
        ]


class Transaction:
    """Writes staged on top of a base snapshot. Different tables may be written from different threads."""

    def __init__(self, tables: TableSet, base: Snapshot):
        self._tables = tables
        self.base = base
        self.folders = dict(base.folders)
        self.marks = dict(base.marks)

    def read(self, name: str, near: DataFrame | None = None) -> DataFrame:
        """Read a table, including staged writes. If ``near`` is given, read only the buckets that its rows hash to."""
        return self._tables.scan(name, self._buckets(name, near).values())

    def add(self, name: str, df: DataFrame) -> None:
        """Upsert ``df``, or append it if the table has no key. It is evaluated up to three times, so it should be cheap to read."""
        df = self._typed(name, df)
        affected_buckets = self._buckets(name, df)
        retained_df = self._tables.scan_unreplaced(name, affected_buckets.values(), df)
        self._rewrite(name, df.unionByName(retained_df), list(affected_buckets))

    def add_all(self, dfs_by_table: Mapping[str, DataFrame]) -> None:
        """Run ``add`` on several tables concurrently."""
        run_concurrently(
            self._tables.spark,
            *(partial(self.add, *change) for change in dfs_by_table.items()),
        )

    def replace(self, name: str, df: DataFrame, near: DataFrame | None = None) -> None:
        """Overwrite a table with ``df``. If ``near`` is given, overwrite only the buckets that its rows hash to."""
        self._rewrite(name, self._typed(name, df), list(self._buckets(name, near)))

    def commit(self) -> None:
        """Publish the staged changes, if any, as a new snapshot."""
        if (self.folders, self.marks) != (self.base.folders, self.base.marks):
            self.base = Snapshot(
                self.base.version + 1, dict(self.folders), dict(self.marks)
            )
            self._tables.publish(self.base)

    def _typed(self, name: str, df: DataFrame) -> DataFrame:
        fields = self._tables.tables[name].fields
        return df.selectExpr(
            *(
                f"CAST({column} AS {data_type}) AS {column}"
                for column, data_type in fields.items()
            )
        )

    def _buckets(self, name: str, near: DataFrame | None) -> dict[int, str | None]:
        folders = self.folders.get(name, [None])
        if near is None or len(folders) == 1:
            return dict(enumerate(folders))
        bucket_rows = (
            near.select(self._tables.tables[name].bucket(len(folders)))
            .distinct()
            .collect()
        )
        return {bucket: folders[bucket] for (bucket,) in bucket_rows}

    def _rewrite(self, name: str, df: DataFrame, bucket_ids: list[int]) -> None:
        folders = self._buckets(name, None)
        get_size = self._tables.folder.size
        new_folders = (
            self._tables.write_folder(name, df, len(folders)) if bucket_ids else {}
        )
        self.folders[name] = list(
            (folders | dict.fromkeys(bucket_ids) | new_folders).values()
        )
        retained_bytes = (
            self.marks[f"{name}.bytes"] - get_size(map(folders.get, bucket_ids))
            if len(bucket_ids) < len(folders)
            else 0
        )
        self.marks[f"{name}.bytes"] = retained_bytes + get_size(new_folders.values())
        growth_factor = self.marks[f"{name}.bytes"] // (BUCKET_BYTES * len(folders))
        if growth_factor > 1:
            new_folders = self._tables.write_folder(
                name, self.read(name), growth_factor * len(folders)
            )
            self.folders[name] = [
                new_folders.get(bucket)
                for bucket in range(growth_factor * len(folders))
            ]


def _commit_path(version: int) -> str:
    return f"_commits/{version:012d}.json"
