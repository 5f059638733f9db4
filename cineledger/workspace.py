"""Working folders on shared storage, for intermediate results that must outlive an executor."""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache, wraps
from pathlib import Path

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from cineledger.sources.files import Folder

WORK_FOLDER_SETTING = "spark.checkpoint.dir"
MAX_BROADCAST_ROWS = 1_000_000
ROWS_PER_BUCKET = 10_000

_COMPACT_CODEC = "zstd"
_NO_SUCCESS_MARKER = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"}
_scratch_folder: ContextVar[str | None] = ContextVar("scratch_folder", default=None)


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """A path that nothing uses yet, inside the shared folder named by ``spark.checkpoint.dir``."""
    return f"{_scratch_folder.get() or _get_shared_folder(spark)}/{label}-{uuid.uuid4().hex}"


@contextmanager
def scratch_space(spark: SparkSession) -> Iterator[None]:
    """Gather the block's working folders in one new folder, and remove that when the block ends.

    Frames that were materialized inside the block cannot be used after it.
    """
    shared = Folder(spark, _get_shared_folder(spark))
    with shared.temporary_subfolder("scratch") as name:
        token = _scratch_folder.set(shared.path(name))
        try:
            yield
        finally:
            _scratch_folder.reset(token)


def is_scratch_error(error: Exception) -> bool:
    """Whether an error is about the current scratch space, rather than about the storage that a job writes to."""
    folder = _scratch_folder.get()
    return (
        folder is not None and folder.rpartition("/")[2] in f"{error} {error.__cause__}"
    )


def materialize(frame: DataFrame, label: str, *, compact: bool = False) -> DataFrame:
    """Compute ``frame`` once into a Parquet table in the shared folder and return that table.

    This cuts the lineage, survives the loss of any executor, and gives later steps column pruning and
    a true size to choose joins by. ``compact`` spends some CPU on smaller files, for tables of whole records.
    """
    spark = frame.sparkSession
    path = new_scratch_path(spark, label)
    frame.write.options(**_NO_SUCCESS_MARKER).parquet(
        path, compression=_COMPACT_CODEC if compact else None
    )
    return spark.read.schema(frame.schema).parquet(path)


def tidy(operator: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Make an operator materialize its result and then remove the working tables that led to it.

    The operator's first argument must be a DataFrame or the session.
    """

    @wraps(operator)
    def run(first: DataFrame | SparkSession, *args, **kwargs) -> DataFrame:
        spark = first if isinstance(first, SparkSession) else first.sparkSession
        path = new_scratch_path(spark, operator.__name__.strip("_"))
        with scratch_space(spark):
            result = operator(first, *args, **kwargs)
            result.write.parquet(path)
        return spark.read.schema(result.schema).parquet(path)

    return run


def materialize_with_metrics(
    frame: DataFrame, label: str, *measures: Column, compact: bool = False
) -> tuple[DataFrame, dict]:
    """Like ``materialize``, and also take the named aggregates while the rows are written."""
    written = Observation()
    return (
        materialize(frame.observe(written, *measures), label, compact=compact),
        written.get,
    )


def materialize_with_count(frame: DataFrame, label: str) -> tuple[DataFrame, int]:
    """Like ``materialize``, and also count the rows while they are written."""
    table, measured = materialize_with_metrics(frame, label, F.count("*").alias("rows"))
    return table, measured["rows"]


def materialize_bucketed(
    frame: DataFrame, label: str, key: str, size: int, *measures: Column
) -> tuple[DataFrame, dict]:
    """Like ``materialize_measured``, but bucketed so that joining or grouping the table by ``key`` does not shuffle it.

    ``frame`` should come out of a shuffle on ``key``. The number of buckets divides that of the shuffle partitions, so
    each partition then yields at most one file. Tables with the same ``size``, a rough row count, get the same buckets.
    """
    spark = frame.sparkSession
    written = Observation()
    name = f"working_{uuid.uuid4().hex}"
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    divisors = (count for count in range(1, partitions) if partitions % count == 0)
    buckets = next(
        (count for count in divisors if count * ROWS_PER_BUCKET >= size), partitions
    )
    writer = frame.observe(written, *measures).write.options(
        **_NO_SUCCESS_MARKER, compression=_COMPACT_CODEC
    )
    writer.bucketBy(buckets, key).saveAsTable(
        name, format="parquet", path=new_scratch_path(spark, label)
    )
    # Spark learns of buckets only through its catalog. The frame keeps them, and its files, without the entry.
    try:
        return spark.table(name), written.get
    finally:
        spark.sql(f"DROP TABLE {name}")


def materialize_for_join(frame: DataFrame, label: str) -> DataFrame:
    """Materialize a narrow frame for joining to much larger ones.

    It is marked for broadcast only if it turns out to have few enough rows. Otherwise the joins shuffle.
    """
    table, rows = materialize_with_count(frame, label)
    return F.broadcast(table) if rows <= MAX_BROADCAST_ROWS else table


def _get_shared_folder(spark: SparkSession) -> str:
    context = spark.sparkContext
    configured = spark.conf.get(WORK_FOLDER_SETTING, None) or context.getCheckpointDir()
    if configured:
        return configured.rstrip("/")
    if not context.master.startswith("local"):
        raise ValueError(
            f"Set {WORK_FOLDER_SETTING} to a folder that every executor can reach."
        )
    return _get_local_folder()


@cache
def _get_local_folder() -> str:
    folder = tempfile.mkdtemp(prefix="cineledger-")
    atexit.register(shutil.rmtree, folder, ignore_errors=True)
    return f"file:{Path(folder).as_posix()}"
