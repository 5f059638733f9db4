"""Skew-resistant row numbers, running totals and lag/lead for groups of any size.

A standard window processes each group in a single task. These operators range-partition the rows
instead (``_slice`` holds the partition id), so a large group can span multiple partitions. Results are computed
per partition and then adjusted using a small table with one row per partition of each split group.

Range boundaries are sampled, so the partitioned rows are materialized once and all later steps read
that table. The ordering columns must uniquely identify rows within a group, and group columns must not be null.
"""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F

from cineledger.workspace import materialize, materialize_with_metrics

# The lower 33 bits of ``monotonically_increasing_id`` hold the record number within a partition.
_RECORD_NUMBER_MASK = 2**33 - 1
# Per-partition row counts that can be observed during a write. Exact as long as all partitions fit in the sketch.
_PARTITION_SIZES_EXPR = "approx_top_k(_slice, 1000000, 1000000) AS sizes"


def number_rows(
    df: DataFrame, order_by: Sequence[str], output_col: str
) -> tuple[DataFrame, int]:
    """Add a zero-based global row number in the given order as ``output_col``. Return the DataFrame and its row count."""
    partitioned, metrics = materialize_with_metrics(
        _with_partition_position(df, order_by),
        "numbered",
        F.expr(_PARTITION_SIZES_EXPR),
    )
    partition_sizes = dict(metrics["sizes"] or [])
    offsets = list(
        accumulate(
            (
                partition_sizes.get(partition_id, 0)
                for partition_id in range(max(partition_sizes, default=0) + 1)
            ),
            initial=0,
        )
    )
    partition_offset = F.expr(
        f"array({', '.join(f'{offset}L' for offset in offsets)})"
    )[F.col("_slice")]
    return (
        partitioned.withColumn(output_col, partition_offset + F.col("_place")).drop(
            "_slice", "_place"
        ),
        offsets[-1],
    )


def with_running_total(
    df: DataFrame, group_cols: Sequence[str], order_by: Sequence[str], weight_col: str
) -> DataFrame:
    """Add ``before``, the sum of ``weight_col`` over the preceding rows in the group, and the group's ``total``."""
    return _prefix_scan(df, group_cols, order_by, F.col(weight_col), carried=None)


def running_minimum(
    df: DataFrame, group_cols: Sequence[str], order_by: Sequence[str], value_col: str
) -> DataFrame:
    """Add ``least``, the minimum non-null ``value_col`` over the current and preceding rows in the group."""
    return _prefix_scan(
        df, group_cols, order_by, F.lit(1), carried=None, minimised=value_col
    ).drop("before", "total")


def with_neighbours(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[str],
    value_cols: Sequence[str],
) -> DataFrame:
    """Add the lag and lead of ``value_cols`` within each group as the structs ``previous`` and ``following``.

    The structs are null at group boundaries. ``before`` is the number of preceding rows and ``total``
    is the group's row count.
    """
    return _prefix_scan(
        df, group_cols, order_by, F.lit(1), carried=F.struct(*value_cols)
    )


def _with_partition_position(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Range-partition and sort, adding the zero-based partition id (``_slice``) and row index in it (``_place``)."""
    partitioned = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    row_index = F.monotonically_increasing_id().bitwiseAND(_RECORD_NUMBER_MASK)
    return partitioned.withColumns(
        {"_slice": F.spark_partition_id(), "_place": row_index}
    )


def _prefix_scan(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[str],
    weight: Column,
    carried: Column | None,
    minimised: str | None = None,
) -> DataFrame:
    observation = Observation()
    group_hash = F.xxhash64(*group_cols)
    # A group can only span partitions if it starts a partition other than the first, so there are few such groups.
    boundary_group_hash = F.when(
        (F.col("_slice") > 0) & (F.col("_place") == 0), group_hash
    )
    metric_exprs = F.nvl(F.max("_slice") + 1, F.lit(1)).alias("slices"), F.collect_set(
        boundary_group_hash
    ).alias("cut_groups")
    partitioned = materialize(
        _with_partition_position(df, [*group_cols, *order_by])
        .observe(observation, *metric_exprs)
        .drop("_place"),
        "sliced",
    )
    boundary_state = _get_partition_boundary_state(
        partitioned.filter(group_hash.isin(observation.get["cut_groups"])),
        group_cols,
        order_by,
        weight,
        carried,
        minimised,
    )

    local_window = Window.partitionBy(*group_cols, "_slice").orderBy(*order_by)
    running_window = local_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    unbounded_window = local_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    new_cols = {
        "before": F.sum(weight).over(running_window)
        - weight
        + F.coalesce("_seam.before", F.lit(0)),
        "total": F.coalesce("_seam.total", F.sum(weight).over(unbounded_window)),
    }
    if carried is not None:
        new_cols["previous"] = F.coalesce(
            F.lag(carried).over(local_window), "_seam.previous"
        )
        new_cols["following"] = F.coalesce(
            F.lead(carried).over(local_window), "_seam.following"
        )
    if minimised is not None:
        new_cols["least"] = F.least(
            F.min(minimised).over(running_window), "_seam.least"
        )
    # Use one task per range partition; hash partitioning would combine some. Each has at most two boundary state rows.
    repartitioned = partitioned.repartitionById(observation.get["slices"], "_slice")
    joined = repartitioned.join(
        F.broadcast(boundary_state), [*group_cols, "_slice"], "left"
    )
    return joined.select(
        *df.columns, *(column.alias(name) for name, column in new_cols.items())
    )


def _get_partition_boundary_state(
    partitioned: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[str],
    weight: Column,
    carried: Column | None,
    minimised: str | None,
) -> DataFrame:
    """For each partition of a split group, compute the aggregates and boundary values it needs from the others."""
    group_window = Window.partitionBy(*group_cols).orderBy("_slice")
    unbounded_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    partition_aggs = [F.sum(weight).alias("_weight")]
    state_fields = [
        (F.sum("_weight").over(group_window) - F.col("_weight")).alias("before"),
        F.sum("_weight").over(unbounded_window).alias("total"),
    ]
    if carried is not None:
        sort_key = F.struct(*order_by)
        partition_aggs += [
            F.min_by(carried, sort_key).alias("_head"),
            F.max_by(carried, sort_key).alias("_tail"),
        ]
        state_fields += [
            F.lag("_tail").over(group_window).alias("previous"),
            F.lead("_head").over(group_window).alias("following"),
        ]
    if minimised is not None:
        partition_aggs.append(F.min(minimised).alias("_least"))
        state_fields.append(
            F.min("_least")
            .over(group_window.rowsBetween(Window.unboundedPreceding, -1))
            .alias("least")
        )
    return (
        partitioned.groupBy(*group_cols, "_slice")
        .agg(*partition_aggs)
        .select(*group_cols, "_slice", F.struct(*state_fields).alias("_seam"))
    )
