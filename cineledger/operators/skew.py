"""Join helpers for handling data skew."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cineledger.session import create_report_df
from cineledger.workspace import MAX_BROADCAST_ROWS

MAX_LOOKUP_ROWS = 10_000
# Minimum share of rows for a key to be treated as hot; adaptive query execution handles the remaining skew.
MIN_HOT_KEY_SHARE = 0.001

_PARTITIONS_PER_MERGE = 512


def broadcast_if_small(lookup: DataFrame) -> DataFrame:
    """Add a broadcast hint if the lookup has at most ``MAX_LOOKUP_ROWS`` rows. Larger lookups use a shuffle join."""
    is_small = (
        _is_known_small(lookup)
        or len(lookup.select(F.lit(1)).take(MAX_LOOKUP_ROWS + 1)) <= MAX_LOOKUP_ROWS
    )
    return F.broadcast(lookup) if is_small else lookup


def materialize_lookup(lookup: DataFrame) -> DataFrame:
    """Prepare a lookup for reuse. A small lookup is read once into a single partition to avoid later shuffles."""
    if _is_known_small(lookup):
        return lookup.coalesce(1)
    rows = lookup.coalesce(1).take(MAX_LOOKUP_ROWS + 1)
    if len(rows) > MAX_LOOKUP_ROWS:
        return lookup
    return create_report_df(lookup.sparkSession, rows, dict(lookup.dtypes)).coalesce(1)


def prefilter_by_keys(
    table: DataFrame, keys: DataFrame, max_key_count: int | None = None
) -> DataFrame:
    """Semi join ``table`` to ``keys`` if they are small enough to broadcast; otherwise return it unchanged.

    An outer or anti join from a small batch would shuffle the whole table; prefiltering reduces that to a scan.
    The keys are counted unless the caller supplies an upper bound in ``max_key_count``.
    """
    if (keys.count() if max_key_count is None else max_key_count) > MAX_BROADCAST_ROWS:
        return table
    return table.join(F.broadcast(keys), keys.columns, "left_semi")


def salted_join(
    skewed: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    spread_by: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join ``skewed`` to ``lookup`` on ``keys``, salting hot keys to spread them across shuffle partitions.

    A scan of ``skewed`` finds the keys that would fill at least half an average partition. Their rows get a
    salt from the ``spread_by`` columns, and only their rows in ``lookup`` are replicated for every salt value.
    The join keys must have the same types on both sides, and ``how`` must not keep unmatched rows of ``lookup``.
    """
    num_partitions = int(skewed.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    key_hash = F.xxhash64(*keys)
    hot_key_hashes = [
        row.value
        for row in find_frequent_values(
            skewed, key_hash, max(0.5 / num_partitions, MIN_HOT_KEY_SHARE)
        ).collect()
    ]
    if not hot_key_hashes:
        return skewed.join(lookup, list(keys), how)
    num_salts = F.when(key_hash.isin(hot_key_hashes), num_partitions).otherwise(1)
    salted = skewed.withColumn("_salt", F.pmod(F.hash(*spread_by), num_salts))
    replicated = lookup.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return salted.join(replicated, [*keys, "_salt"], how).drop("_salt")


def find_frequent_values(df: DataFrame, value: Column, min_share: float) -> DataFrame:
    """Return each non-null ``value`` with at least ``min_share`` of the rows, and its estimated count ``est_rows``.

    Less frequent values may be included, but none below half of ``min_share``. Counts come from a frequent-items sketch
    with an error below ``min_share / 8``. Sketches are merged in two levels so that no single task receives them all.
    """
    top_k = math.ceil(2 / min_share)
    max_items_tracked = math.ceil(25 / min_share)
    partial_sketches = (
        df.select(value.alias("value"))
        .dropna()
        .withColumn("merger", F.floor(F.spark_partition_id() / _PARTITIONS_PER_MERGE))
        .groupBy("merger")
        .agg(
            F.count("*").alias("rows"),
            F.expr(f"approx_top_k_accumulate(value, {max_items_tracked})").alias(
                "sketch"
            ),
        )
    )
    # Unlike a global aggregate, grouping by a constant returns no rows for empty input, avoiding an empty sketch.
    return (
        partial_sketches.groupBy(F.lit("all"))
        .agg(
            F.sum("rows").alias("rows"),
            F.expr(f"approx_top_k_combine(sketch, {max_items_tracked})").alias(
                "sketch"
            ),
        )
        .select("rows", F.inline(F.expr(f"approx_top_k_estimate(sketch, {top_k})")))
        .filter(F.col("count") >= 0.75 * min_share * F.col("rows"))
        .select(F.col("item").alias("value"), F.col("count").alias("est_rows"))
    )


def _is_known_small(lookup: DataFrame) -> bool:
    """Return whether the logical plan guarantees at most ``MAX_LOOKUP_ROWS`` rows, without running a Spark job."""
    max_rows = lookup._jdf.queryExecution().analyzed().maxRows()
    return max_rows.isDefined() and max_rows.get() <= MAX_LOOKUP_ROWS
