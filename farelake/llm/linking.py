"""Find connected components over pairwise links between members of the same group.

Groups can be arbitrarily large, so tasks process tiles: bounded subsets of a group. Instead of
emitting every matching pair, a task returns only the links needed to preserve connectivity.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelake.llm.batches import find_run_boundaries
from farelake.llm.frames import materialize
from farelake.llm.tasks import map_batches
from farelake.operators.graphs import connected_components
from farelake.session import get_shuffle_partitions
from farelake.storage import ScratchSpace

# Takes two arrays of row indices and returns a boolean mask of the linked pairs.
PairPredicate = Callable[[np.ndarray, np.ndarray], np.ndarray]

LINKS_PER_TASK = 250_000

_TILE_KEYS = ("group", "low_block", "high_block")
_LINKS_SCHEMA = "node long, root long"
# The expected number of pivots in a group is its block size divided by this value.
_PIVOT_DIVISOR = 8


def link_groups(
    members_df: DataFrame,
    predicate_factory: Callable[[pa.Table], PairPredicate],
    scratch: ScratchSpace,
    candidate_filter: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Return (`node`, `root`) links with the same connectivity as all matching pairs in each group.

    The first pass compares members within each block, including a few pivots replicated to every
    block of the group. This fully resolves single-block groups and connects the core (largest
    component) of a large group in linear time. The second pass compares members outside the core
    with all other members, block by block.

    Args:
        members_df: Rows with `group`, `node`, the number of `blocks` the group needs, and any
            columns that `predicate_factory` reads. Scanned more than once.
        predicate_factory: Builds the pair predicate for a table of members.
        candidate_filter: Filters out members of large groups that cannot have any link.
    """
    is_pivot = (
        F.pmod(F.xxhash64("node", F.lit("pivot")), F.col("blocks") * _PIVOT_DIVISOR)
        == 0
    )
    all_blocks = F.sequence(F.lit(0), F.col("blocks") - 1)
    assigned_block = F.array(F.pmod(F.xxhash64("node"), "blocks"))
    blocks_df = members_df.withColumn(
        "low_block", F.explode(F.when(is_pivot, all_blocks).otherwise(assigned_block))
    ).withColumns({"high_block": F.col("low_block"), "block": F.col("low_block")})
    links_df = scratch.keep(_link_tiles(blocks_df, predicate_factory))

    large_groups_df = members_df.filter("blocks > 1")
    if large_groups_df.isEmpty():
        return links_df
    contracted_df = (
        candidate_filter(large_groups_df)
        .join(components(links_df, scratch), "node", "left")
        .withColumn("member", F.col("node"))
        .withColumn("node", F.coalesce("root", "node"))
        .drop("root")
    )
    return links_df.union(
        _link_tiles(_build_remaining_tiles(contracted_df, scratch), predicate_factory)
    )


def components(
    links_df: DataFrame, scratch: ScratchSpace, links_per_task: int = LINKS_PER_TASK
) -> DataFrame:
    """Return each linked `node` with the smallest node in its connected component as `root`.

    Each task contracts a bounded partition of the links into star graphs. Only the smaller graph
    of stars that share a node then has to be resolved across partitions.
    """
    links_df, n_links = materialize(scratch, links_df)
    repartitioned_df = links_df.repartition(math.ceil(n_links / links_per_task) or 1)
    stars_df = scratch.keep(
        map_batches(repartitioned_df, _contract_to_stars, _LINKS_SCHEMA)
    )
    roots_df = scratch.keep(
        stars_df.groupBy("node").agg(
            F.min("root").alias("root"), F.count("*").alias("stars")
        )
    )
    shared_nodes_df = roots_df.filter("stars > 1")
    roots_df = roots_df.drop("stars")
    if shared_nodes_df.isEmpty():
        return roots_df
    root_links_df = stars_df.toDF("node", "source").join(
        shared_nodes_df.selectExpr("node", "root AS target"), "node"
    )
    components_df = scratch.keep(
        connected_components(root_links_df.drop("node")).toDF("root", "component")
    )
    min_roots_df = components_df.groupBy("component").agg(
        F.min("root").alias("smallest")
    )
    return roots_df.join(
        components_df.join(scratch.keep(min_roots_df), "component"), "root", "left"
    ).selectExpr("node", "coalesce(smallest, root) AS root")


def _build_remaining_tiles(members_df: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Build a tile for each pair of blocks in a group, unless both are in its largest component."""
    members_df = scratch.keep(members_df)
    layouts_df = scratch.keep(
        members_df.groupBy("group", "blocks", "node")
        .count()
        .groupBy("group", "blocks")
        .agg(
            F.max(F.struct("count", "node")).alias("core"),
            F.sum("count").alias("total"),
        )
        .selectExpr(
            "group",
            "core.node AS core",
            "ceil((total - core.count) / total * blocks) AS outer_blocks",
            "ceil(core.count / total * blocks) AS core_blocks",
        )
        .filter("outer_blocks > 0")
    )
    in_core = F.col("node") == F.col("core")
    member_hash = F.xxhash64("member")
    n_outer_blocks = F.col("outer_blocks")
    n_core_blocks = F.col("core_blocks")
    block = F.when(
        in_core, n_outer_blocks + F.pmod(member_hash, n_core_blocks)
    ).otherwise(F.pmod(member_hash, n_outer_blocks))
    paired_blocks = F.sequence(
        F.lit(0),
        F.when(in_core, n_outer_blocks).otherwise(n_outer_blocks + n_core_blocks) - 1,
    )
    return (
        members_df.join(layouts_df, "group")
        .select(
            *members_df.columns,
            block.alias("block"),
            F.explode(paired_blocks).alias("partner"),
        )
        .withColumn("low_block", F.least("block", "partner"))
        .withColumn("high_block", F.greatest("block", "partner"))
        .drop("member", "partner")
    )


def _link_tiles(
    tiles_df: DataFrame, predicate_factory: Callable[[pa.Table], PairPredicate]
) -> DataFrame:
    def link_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _iter_complete_tiles(batches):
            yield _find_spanning_links(table, predicate_factory(table))

    # Assign a group's tiles to partitions round-robin, since hash partitioning would cause skew.
    n_partitions = get_shuffle_partitions(tiles_df.sparkSession)
    partition_key = F.expr(
        "hash(group) + (high_block - low_block) * (blocks + 1) + low_block"
    )
    repartitioned_df = tiles_df.repartitionById(
        n_partitions, F.pmod(partition_key, F.lit(n_partitions)).cast("int")
    )
    sorted_df = repartitioned_df.sortWithinPartitions(*_TILE_KEYS)
    return map_batches(sorted_df, link_partition, _LINKS_SCHEMA).distinct()


def _find_tile_boundaries(table: pa.Table) -> np.ndarray:
    return find_run_boundaries(*(table[name].to_numpy() for name in _TILE_KEYS))


def _iter_complete_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Yield tables of whole tiles, buffering the last tile of each batch until it is complete."""
    buffered: list[pa.RecordBatch] = []
    for batch in batches:
        table = pa.Table.from_batches([*buffered, batch])
        if last_tile_start := _find_tile_boundaries(table)[-2]:
            yield table[:last_tile_start]
        buffered = table[last_tile_start:].to_batches()
    if buffered:
        yield pa.Table.from_batches(buffered)


def _find_spanning_links(table: pa.Table, is_linked: PairPredicate) -> pa.RecordBatch:
    """Compare pairs in all tiles at once, by increasing row offset, skipping connected pairs."""
    bounds = _find_tile_boundaries(table)
    tile_ends = np.repeat(bounds[1:], np.diff(bounds))
    block = table["block"].to_numpy()
    within_block = table["low_block"].to_numpy() == table["high_block"].to_numpy()
    union_find = _UnionFind(table["node"].to_numpy())
    indices = np.arange(len(table))
    for offset in range(1, np.diff(bounds).max()):
        indices = indices[indices + offset < tile_ends[indices]]
        is_candidate = within_block[indices] | (
            block[indices] != block[indices + offset]
        )
        left = indices[is_candidate & union_find.apart(indices, indices + offset)]
        left = left[is_linked(left, left + offset)]
        union_find.join(left, left + offset)
    stars = union_find.stars()
    return stars.filter(stars["node"].to_numpy() != stars["root"].to_numpy())


def _contract_to_stars(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    if partition_batches := list(batches):
        links = pa.Table.from_batches(partition_batches)
        union_find = _UnionFind(
            np.concatenate([endpoints.to_numpy() for endpoints in links.columns])
        )
        union_find.join(*np.arange(2 * len(links)).reshape(2, -1))
        yield union_find.stars()


class _UnionFind:
    """Vectorized disjoint-set structure over an array of nodes, addressed by array index."""

    def __init__(self, nodes: np.ndarray):
        self._nodes, self._ranks = np.unique(nodes, return_inverse=True)
        self._roots = np.arange(len(self._nodes))

    def apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return self._roots[self._ranks[left]] != self._roots[self._ranks[right]]

    def join(self, left: np.ndarray, right: np.ndarray) -> None:
        while self.apart(left, right).any():
            left_roots = self._roots[self._ranks[left]]
            right_roots = self._roots[self._ranks[right]]
            np.minimum.at(
                self._roots,
                np.maximum(left_roots, right_roots),
                np.minimum(left_roots, right_roots),
            )
            while not np.array_equal(
                grandparents := self._roots[self._roots], self._roots
            ):
                self._roots = grandparents

    def stars(self) -> pa.RecordBatch:
        return pa.record_batch({"node": self._nodes, "root": self._nodes[self._roots]})
