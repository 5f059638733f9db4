"""Pairwise comparison of group members in bounded-size tasks, without shuffling pairs.

Each member has a ``group``, a ``node`` id and a ``weight``, its size as a fraction of a block. Oversized groups are
hash-partitioned into blocks, and a *tile* holds one or two blocks. Tasks return at most one row per tile member.
"""

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cineledger.llm.batches import flatten_bytes, map_batches, find_run_boundaries
from cineledger.llm.parcels import compute_num_partitions
from cineledger.operators.components import component_roots
from cineledger.operators.rows import union_by_name
from cineledger.workspace import (
    materialize_for_join,
    materialize,
    materialize_with_count,
)

TILE_KEYS = ("group", "first_block", "second_block")
LINKS_PER_TASK = 2**20
# Each block of members not connected to the leader shuffles the whole group again. Groups with more count as large.
LARGE_GROUP_BLOCKS = 4

# Takes a tile's payloads as bytes and offsets, and returns a predicate marking the candidates linked to a given member.
LinkPredicateFactory = Callable[
    [np.ndarray, np.ndarray], Callable[[int, np.ndarray], np.ndarray]
]

_TILE_COMPONENTS_SCHEMA = (
    "group long, node long, weight double, root long, straggles boolean"
)


def assign_all_tiles(members: DataFrame) -> DataFrame:
    """Assign each member a ``block`` and replicate it so every pair in a group shares one tile of just their blocks.

    Members with the same non-null ``clique`` need no comparison, so the blocks of a group's heaviest clique are not
    paired with each other.
    """
    cliques = members.groupBy("group", "clique").agg(F.sum("weight").alias("weight"))
    clique_weight = F.when(F.col("clique").isNotNull(), F.col("weight")).otherwise(0)
    heaviest = F.max(F.struct(clique_weight.alias("weight"), "clique")).alias(
        "heaviest"
    )
    group_sizes = cliques.groupBy("group").agg(F.sum("weight").alias("total"), heaviest)
    oversized_groups = group_sizes.filter("total > 1").selectExpr(
        "group",
        "heaviest.clique AS heaviest_clique",
        "ceil(heaviest.weight) AS settled_blocks",
        "greatest(ceil(total - heaviest.weight), 1) AS straggling_blocks",
    )
    with_counts = members.join(
        materialize_for_join(oversized_groups, "heavy-groups"), "group", "left"
    ).fillna({"straggling_blocks": 1})
    is_unresolved = F.nvl(F.col("clique") != F.col("heaviest_clique"), F.lit(True))
    return _assign_tiles(with_counts, is_unresolved).select(
        *members.columns, "block", *TILE_KEYS[1:]
    )


def map_tiles(
    tiled_members: DataFrame,
    func: Callable[[pa.Table, list[slice]], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to Arrow tables of complete tiles, passing the row slice of each tile."""

    def find_tile_slices(rows: pa.Table) -> list[slice]:
        boundaries = find_run_boundaries(
            *(rows[name].to_numpy() for name in TILE_KEYS)
        ).tolist()
        return [slice(start, stop) for start, stop in zip(boundaries, boundaries[1:])]

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        pending = []
        for batch in batches:
            rows = pa.Table.from_batches([*pending, batch])
            *complete_tiles, last_tile = find_tile_slices(rows)
            pending = rows[last_tile].to_batches()
            if complete_tiles:
                yield from func(rows[: last_tile.start], complete_tiles).to_batches()
        if pending:
            rows = pa.Table.from_batches(pending)
            yield from func(rows, find_tile_slices(rows)).to_batches()

    return map_batches(
        tiled_members.repartition(*TILE_KEYS).sortWithinPartitions(*TILE_KEYS),
        process_partition,
        schema,
    )


def spanning_links(
    members: DataFrame,
    link_test: LinkPredicateFactory,
    link_crowds: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Return (``node``, ``root``) edges with the same connectivity as comparing all ``payload`` pairs in each group.

    Each block is first searched together with one random leader from its group. Members that reach the leader are
    already connected, so only the unresolved ones are compared with the other blocks. A group of near-duplicates
    therefore takes linear time at any size. Many unresolved members would make this quadratic, so such groups are
    passed to ``link_crowds``, if given, which returns their edges. ``members`` is read up to four times.
    """
    find_components = partial(_find_tile_components, link_test)
    is_leader = _member_hash().eqNullSafe(F.col("leader"))
    block_ids = F.when(is_leader, F.sequence(F.lit(0), F.col("blocks") - 1)).otherwise(
        F.array(F.pmod(_member_hash(), "blocks"))
    )
    blocks = _with_block_counts(members).select(
        *members.columns,
        is_leader.alias("leads"),
        F.explode(block_ids).alias(TILE_KEYS[1]),
    )
    components = materialize(
        map_tiles(
            blocks.withColumn(TILE_KEYS[2], F.col(TILE_KEYS[1])),
            find_components,
            _TILE_COMPONENTS_SCHEMA,
        ),
        "blocks",
    )

    unresolved_groups = components.filter(F.col("straggles").isNotNull()).groupBy(
        "group"
    )
    unresolved_groups = unresolved_groups.agg(
        F.ceil(F.sum(F.when(F.col("straggles"), F.col("weight")))).alias(
            "straggling_blocks"
        ),
        F.ceil(F.sum(F.when(~F.col("straggles"), F.col("weight")))).alias(
            "settled_blocks"
        ),
    )
    unresolved_groups = materialize_for_join(
        unresolved_groups.filter(F.col("straggling_blocks") > 0), "unsettled"
    )
    is_large = (F.col("straggling_blocks") > LARGE_GROUP_BLOCKS) & F.lit(
        link_crowds is not None
    )
    large_groups = unresolved_groups.filter(is_large)
    other_groups = unresolved_groups.filter(~is_large)
    links = [components]
    if not other_groups.isEmpty():
        unresolved_members = (
            components.filter("straggles")
            .select("group", "node", "straggles")
            .distinct()
        )
        second_pass = members.join(other_groups, "group").join(
            unresolved_members, ["group", "node"], "left"
        )
        tiled_members = _assign_tiles(second_pass, F.col("straggles")).select(
            *members.columns, *TILE_KEYS[1:], F.lit(False).alias("leads")
        )
        links.append(map_tiles(tiled_members, find_components, _TILE_COMPONENTS_SCHEMA))
    if not large_groups.isEmpty():
        links.append(link_crowds(members.join(large_groups, "group", "left_semi")))
    return union_by_name(pairs.select("node", "root") for pairs in links).filter(
        F.col("node") != F.col("root")
    )


def find_connected_components(
    links: DataFrame, links_per_task: int = LINKS_PER_TASK
) -> DataFrame:
    """Map each node of the (``node``, ``root``) edges to its component's lowest id, which gets no row itself.

    Each partition of edges is first contracted in memory, which saves most of the distributed contraction passes.
    """

    def contract_partition(partition: pa.Table) -> pa.Table:
        nodes, endpoints = np.unique(
            [partition["node"].to_numpy(), partition["root"].to_numpy()],
            return_inverse=True,
        )
        return pa.table(
            {
                "node": nodes,
                "root": nodes[
                    find_component_roots(len(nodes), *endpoints.reshape(2, -1))
                ],
            }
        )

    links, count = materialize_with_count(links, "links")
    partitioned = links.withColumn(
        "share",
        F.pmod(
            F.xxhash64("node"), F.lit(compute_num_partitions(count, links_per_task))
        ),
    )
    return component_roots(
        partitioned.groupBy("share").applyInArrow(
            contract_partition, "node long, root long"
        )
    )


def find_component_roots(
    count: int, source: np.ndarray, other: np.ndarray
) -> np.ndarray:
    """Return the lowest node in each node's component, given the endpoints of each edge. Nodes are numbered from 0."""
    roots = np.arange(count)
    while len(source):
        np.minimum.at(roots, np.maximum(source, other), np.minimum(source, other))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        unmerged = roots[source] != roots[other]
        source = roots[source[unmerged]]
        other = roots[other[unmerged]]
    return roots


def _member_hash() -> Column:
    return F.xxhash64("group", "node")


def _with_block_counts(members: DataFrame) -> DataFrame:
    """Add the number of ``blocks`` in each member's group and, for multi-block groups, the hash of its ``leader``."""
    group_sizes = members.groupBy("group").agg(
        F.ceil(F.sum("weight")).alias("blocks"), F.min(_member_hash()).alias("leader")
    )
    oversized_groups = materialize_for_join(
        group_sizes.filter(F.col("blocks") > 1), "heavy-groups"
    )
    return members.join(oversized_groups, "group", "left").fillna({"blocks": 1})


def _assign_tiles(members: DataFrame, is_unresolved: Column) -> DataFrame:
    """Pair a group's ``straggling_blocks`` with each other and with its ``settled_blocks``, numbered after them."""
    num_unresolved = F.col("straggling_blocks")
    num_resolved = F.col("settled_blocks")
    block = F.when(is_unresolved, F.pmod(_member_hash(), num_unresolved)).otherwise(
        num_unresolved + F.pmod(_member_hash(), num_resolved)
    )
    num_partners = F.when(
        is_unresolved, num_unresolved + F.nvl(num_resolved, F.lit(0))
    ).otherwise(num_unresolved)
    paired = members.withColumn("block", block).withColumn(
        "partner", F.explode(F.sequence(F.lit(0), num_partners - 1))
    )
    tile_columns = {
        TILE_KEYS[1]: F.least("block", "partner"),
        TILE_KEYS[2]: F.greatest("block", "partner"),
    }
    return paired.withColumns(tile_columns).drop("partner")


def _find_tile_components(
    link_test: LinkPredicateFactory, rows: pa.Table, tiles: list[slice]
) -> pa.Table:
    """Find each member's lowest connected node in its tile, and flag members not connected to the leader, if any."""
    nodes, is_leader, (data, offsets) = (
        rows["node"].to_numpy(),
        rows["leads"].to_numpy(),
        flatten_bytes(rows["payload"]),
    )
    roots = nodes.copy()
    has_leader = np.zeros(len(nodes), bool)
    is_unresolved = np.zeros(len(nodes), bool)
    for tile in tiles:
        if tile.stop - tile.start > 1:
            tile_offsets = offsets[tile.start : tile.stop + 1]
            for component in _bfs_components(
                tile.stop - tile.start,
                link_test(
                    data[tile_offsets[0] : tile_offsets[-1]],
                    tile_offsets - tile_offsets[0],
                ),
            ):
                roots[tile][component] = nodes[tile][component].min()
        if is_leader[tile].any():
            has_leader[tile], is_unresolved[tile] = (
                True,
                roots[tile] != roots[tile][is_leader[tile].argmax()],
            )
    with_roots = rows.select(["group", "node", "weight"]).append_column(
        "root", pa.array(roots)
    )
    return with_roots.append_column(
        "straggles", pa.array(is_unresolved, mask=~has_leader)
    ).filter(has_leader | (roots != nodes))


def _bfs_components(
    count: int, is_linked: Callable[[int, np.ndarray], np.ndarray]
) -> Iterator[list[int]]:
    """Yield connected components by breadth-first search. Visited members are skipped in all later comparisons."""
    unvisited = np.arange(count)
    while len(unvisited) > 1:
        component = [int(unvisited[0])]
        unvisited = unvisited[1:]
        for member in component:
            if not len(unvisited):
                break
            is_adjacent = is_linked(member, unvisited)
            component += unvisited[is_adjacent].tolist()
            unvisited = unvisited[~is_adjacent]
        yield component
