"""SparkSession configuration for the CLI, and helpers that work with any session."""

from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import Any

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from cineledger.schemas import Fields, to_ddl

SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Split skewed join partitions even if that adds a shuffle for the next aggregation.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Decimal sums are CPU-heavy, so keep small shuffles spread across all cores. Large shuffles are not affected.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    # The main job has more distinct stages than the default codegen cache can hold.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


def session_builder() -> SparkSession.Builder:
    """Return a session builder with the recommended settings. Results do not depend on any of them."""
    return SparkSession.builder.appName("cineledger").config(map=SETTINGS)


def create_report_df(
    spark: SparkSession, rows: Iterable[Sequence[Any]], fields: Fields
) -> DataFrame:
    """Create a small report DataFrame from local rows, using Arrow to avoid starting Python workers."""
    rows = list(rows)
    columns = {name: [row[index] for row in rows] for index, name in enumerate(fields)}
    return spark.createDataFrame(pa.table(columns), to_ddl(fields))


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently, wait for all to finish, and return their results in order."""
    with ThreadPoolExecutor(max_workers=max(len(actions), 1)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
    return [future.result() for future in futures]
