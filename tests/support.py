"""Helpers for comparing Spark results with DuckDB results and plain Python values."""

import math
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from cineledger.schemas import TABLES
from cineledger.sources.tables import table_path

# Disable partition coalescing and automatic broadcast joins so small inputs are shuffled like large ones.
MANY_PARTITIONS = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}
ADVERSARIAL_SETTINGS = {
    **MANY_PARTITIONS,
    "spark.sql.shuffle.partitions": "5",
    "spark.sql.session.timeZone": "America/Los_Angeles",
}


def run_sql(data_dir, statement: str) -> pa.Table:
    """Run a DuckDB statement against the tables in a data directory and return the result."""
    with duckdb.connect() as connection:
        for name in TABLES:
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM '{table_path(data_dir, name)}'"
            )
        return pa.table(connection.sql(statement))


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that column names, types and rows match, ignoring row order and floating-point rounding errors."""
    assert _columns(actual) == _columns(expected)
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(
        _sorted_rows(actual), _sorted_rows(expected), strict=True
    ):
        assert all(
            map(_is_close, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as a sorted list of row tuples, with nulls first."""
    return sorted(
        map(tuple, df.select(*columns or df.columns).collect()), key=_sort_key
    )


def collect_as_dict(df: DataFrame, key_col: str, value_col: str) -> dict:
    """Collect two columns into a dict, asserting that the keys are unique."""
    pairs = df.select(key_col, value_col).collect()
    assert len(dict(pairs)) == len(pairs)
    return dict(pairs)


def get_shuffled_columns(df: DataFrame) -> list[set[str]]:
    """Return the column names of each shuffle in the physical plan, before adaptive query execution."""
    plan = df._jdf.queryExecution().executedPlan()
    shuffled_columns = []
    stack = [plan.initialPlan() if plan.nodeName() == "AdaptiveSparkPlan" else plan]
    while stack:
        node = stack.pop()
        if node.nodeName() == "Exchange":
            shuffled_columns.append(set(node.schema().fieldNames()))
        stack += [node.children().apply(i) for i in range(node.children().size())]
    return shuffled_columns


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark session settings, restoring them on exit."""
    original_values = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def _columns(table: pa.Table) -> list[tuple[str, str]]:
    return [
        (
            field.name,
            "instant" if pa.types.is_timestamp(field.type) else str(field.type),
        )
        for field in table.schema
    ]


def _sorted_rows(table: pa.Table) -> list[tuple]:
    columns = (
        (
            column.cast(pa.int64()) if pa.types.is_timestamp(column.type) else column
        ).to_pylist()
        for column in table.columns
    )
    return sorted(zip(*columns, strict=True), key=_sort_key)


def _sort_key(row: tuple) -> tuple:
    return tuple((value is not None, value) for value in row)


def _is_close(one, other) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-11, abs_tol=1e-12)
    return one == other
