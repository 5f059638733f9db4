"""Connected components by alternating large-star and small-star contraction.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of edges never
grows, and a chain of any length converges in a logarithmic number of iterations. Each step computes a minimum
per node, which is partially aggregated before the shuffle, and joins it back with salting for high-degree nodes.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cineledger.operators.rows import union_by_name
from cineledger.operators.skew import salted_join
from cineledger.workspace import materialize


def component_roots(edges: DataFrame) -> DataFrame:
    """Map each ``node`` in a two-column edge list to its ``root``, the lowest id in its connected component.

    Root nodes have no row of their own in the result.
    """
    src_col, dst_col = edges.columns
    oriented_edges = edges.select(
        F.greatest(src_col, dst_col).alias("high"),
        F.least(src_col, dst_col).alias("low"),
    )
    edges = materialize(
        oriented_edges.filter(F.col("high") != F.col("low")).distinct(), "edges"
    )
    while not _is_star_forest(edges):
        edges = materialize(
            _small_star(materialize(_large_star(edges), "edges")), "edges"
        )
    return edges.toDF("node", "root")


def _get_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's higher neighbours to the minimum of the node and its neighbours."""
    min_neighbours = _get_min_neighbours(edges).withColumnRenamed("high", "low")
    joined = salted_join(edges, min_neighbours, ["low"], spread_by=["high"], how="left")
    return joined.select("high", F.coalesce("lowest", "low").alias("low")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its lower neighbours to its minimum neighbour."""
    new_high = F.when(F.col("low") == F.col("lowest"), F.col("high")).otherwise(
        F.col("low")
    )
    joined = salted_join(edges, _get_min_neighbours(edges), ["high"], spread_by=["low"])
    return joined.select(
        new_high.alias("high"), F.col("lowest").alias("low")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node is either a root or has exactly one edge, which points to a root."""
    endpoints = union_by_name(
        edges.select(
            F.col(col_name).alias("node"), F.lit(col_name == "high").alias("points")
        )
        for col_name in edges.columns
    )
    degrees = endpoints.groupBy("node").agg(
        F.count("*").alias("degree"), F.max("points").alias("points")
    )
    return degrees.filter(F.col("points") & (F.col("degree") > 1)).isEmpty()
