"""Helpers to deduplicate, rank, combine and compare rows."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

Order = Iterable[Column | str]


def top_n_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Order, limit: int
) -> DataFrame:
    """Return the first ``limit`` rows per key, with a one-based ``rank_no``.

    Spark applies a rank limit both before and after the shuffle (``WindowGroupLimit``), so a hot
    key shuffles at most ``limit`` rows per input partition.
    """
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("rank_no", rank).filter(F.col("rank_no") <= limit)


def first_per_key(df: DataFrame, keys: Sequence[str], order_by: Order) -> DataFrame:
    """Return the first row per key in the given order. Rows are pruned before the shuffle, as in ``top_n_per_key``."""
    return top_n_per_key(df, keys, order_by, 1).drop("rank_no")


def last_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Iterable[str]
) -> DataFrame:
    """Return the last row per key in the given order. Rows are pruned before the shuffle, as in ``top_n_per_key``."""
    return first_per_key(df, keys, [F.desc(name) for name in order_by])


def top_n(df: DataFrame, order_by: Sequence[Column | str], limit: int) -> DataFrame:
    """Return the first ``limit`` rows, with a one-based ``rank_no``. The limit is applied before ranking."""
    top_rows = df.orderBy(*order_by).limit(limit)
    return top_rows.select(
        F.row_number().over(Window.orderBy(*order_by)).alias("rank_no"), "*"
    )


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def combine_aggregates(*aggregates: DataFrame) -> DataFrame:
    """Combine several single-row aggregates into one row, so that a single action computes them all."""
    combined = union_by_name(aggregates)
    return combined.agg(*(F.max(name).alias(name) for name in combined.columns))


def count_rows(dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row with the row count of each named DataFrame, computed in a single stage."""
    tagged = union_by_name(
        df.select(F.lit(index).alias("place")) for index, df in enumerate(dfs.values())
    )
    return tagged.selectExpr(
        *(f"count_if(place = {index}) AS {name}" for index, name in enumerate(dfs))
    )


def differing_fields(left: str, right: str, field_names: Iterable[str]) -> Column:
    """Return the comma-separated names of fields that differ between two struct columns, or null if none do."""
    diffs = [
        F.when(~F.col(f"{left}.{name}").eqNullSafe(F.col(f"{right}.{name}")), name)
        for name in field_names
    ]
    return F.nullif(F.concat_ws(",", *diffs), F.lit(""))
