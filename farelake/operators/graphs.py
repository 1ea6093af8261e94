"""Graph algorithms on edge tables with the columns `source` and `target`.

Each pass joins, aggregates and checkpoints its result, which keeps query plans short and limits
recomputation after an executor failure to one pass. Superseded checkpoints are deleted.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping
from typing import Any

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from farelake.session import get_shuffle_partitions
from farelake.storage import ScratchSpace

_EDGES_PER_TASK = 25_000

_PAGERANK_STEP = """
SELECT /*+ SHUFFLE_HASH(scores) */
       target AS node, max(base) + :damping * sum(share * score) AS score, max(base) AS base,
       max(sink) AS sink, sum(if(sink IS NULL, 0, score)) AS previous
FROM {moves} JOIN (SELECT node, score, base FROM (<scores>)) scores USING (node)
GROUP BY target
"""


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` with its `component`, identified by a representative node.

    Nodes that have only self-loops are excluded.

    The graph is contracted until no edges remain: each node merges into the node with the lowest
    hash among itself and its neighbours. With a new hash in each pass, the expected number of
    passes is logarithmic in the graph size, regardless of its diameter (Bögeholz, Brand and Todor,
    "In-database connected component analysis", 2020).
    """
    scratch = ScratchSpace(edges.sparkSession, "components")
    adjacency_sql = (
        "stack(4, source, target, target, source, source, source, target, target)"
    )
    edges = edges.filter("source != target")
    label_history = []
    while True:
        priority = F.xxhash64("neighbour", F.lit(len(label_history)))
        labels_df = scratch.keep(
            edges.selectExpr(f"{adjacency_sql} AS (node, neighbour)")
            .groupBy("node")
            .agg(F.min_by("neighbour", priority).alias("leader"))
        )
        label_history.append(labels_df)
        contracted_df = (
            edges.join(labels_df.toDF("source", "one"), "source")
            .join(labels_df.toDF("target", "other"), "target")
            .filter("one != other")
            .selectExpr("least(one, other) AS source", "greatest(one, other) AS target")
        )
        edges, metrics = _persist_with_metrics(
            scratch.keep_pass, contracted_df.distinct(), "count(*) AS edges"
        )
        if not metrics["edges"]:
            break

    components_df = label_history.pop()
    for labels_df in reversed(label_history):
        final_labels_df = components_df.toDF("leader", "last_leader")
        components_df = labels_df.join(final_labels_df, "leader", "left").selectExpr(
            "node", "coalesce(last_leader, leader) AS leader"
        )
    return components_df.toDF("node", "component")


def pagerank(
    edges: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-10,
    steps_per_pass: int = 8,
) -> DataFrame:
    """Compute the PageRank `score` of each `node`. Edges must be unique, with a positive `weight`.

    Scores sum to 1. Sinks (nodes with no outgoing edges) redistribute their score across all
    nodes. The sink total is computed once per pass instead of once per step, which reaches the
    same fixed point with fewer jobs. Iteration stops when a step's L1 change in scores, plus the
    deviation of their sum from 1, is below `tolerance`.
    """
    spark = edges.sparkSession
    scratch = ScratchSpace(spark, "pagerank")
    endpoints_df = edges.selectExpr(
        "stack(2, source, weight, target, weight * 0) AS (node, weight)"
    )
    nodes_df, metrics = _persist_with_metrics(
        scratch.keep,
        endpoints_df.groupBy("node").agg(F.sum("weight").alias("outflow")),
        "count(*) AS total",
        "count_if(outflow = 0) AS in_sinks",
    )
    node_count = metrics["total"]
    scores_df = nodes_df.select("node", F.lit(1.0).alias("score"))
    if not node_count:
        return scores_df

    # Add a zero-weight self-loop per node to keep it in every result and carry its previous score.
    # Only these self-loops have a non-null `sink`.
    transitions_df = edges.join(
        nodes_df.toDF("source", "outflow"), "source"
    ).selectExpr(
        "source AS node", "target", "weight / outflow AS share", "NULL AS sink"
    )
    self_loops_df = nodes_df.selectExpr(
        "node", "node AS target", "0D AS share", "outflow = 0 AS sink"
    )
    transitions_df, edge_metrics = _persist_with_metrics(
        scratch.keep, transitions_df.union(self_loops_df), "count(*) AS edges"
    )
    pass_sql = "SELECT node, score / :total AS score, :base AS base FROM {scores}"
    for _ in range(steps_per_pass):
        pass_sql = _PAGERANK_STEP.replace("<scores>", pass_sql)
    # All steps are alike, so fix the partition count and disable AQE to avoid replanning each shuffle.
    num_partitions = min(
        math.ceil(edge_metrics["edges"] / _EDGES_PER_TASK),
        get_shuffle_partitions(spark),
    )
    static_plan_settings = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.shuffle.partitions": str(num_partitions),
    }

    while True:
        base_score = (
            1 - damping + damping * metrics["in_sinks"] / metrics["total"]
        ) / node_count
        sql_params = {"damping": damping, "base": base_score, "total": metrics["total"]}
        scores_df, metrics = _persist_with_metrics(
            scratch.keep_pass,
            spark.sql(pass_sql, sql_params, moves=transitions_df, scores=scores_df),
            "sum(score) AS total",
            "sum(if(sink, score, 0)) AS in_sinks",
            "sum(abs(score - previous)) AS moved",
            settings=static_plan_settings,
        )
        if metrics["moved"] + abs(metrics["total"] - 1) < tolerance:
            return scores_df.select(
                "node", (F.col("score") / metrics["total"]).alias("score")
            )


def shortest_paths(edges: DataFrame) -> DataFrame:
    """Compute all-pairs shortest paths by `length`, breaking ties on the fewest `hops`.

    Edges must be unique, have a positive `length` and contain no self-loops. Only reachable pairs
    of distinct nodes are returned; `direct_length` is the length of their direct edge, if any.

    Each pass doubles the hop limit. A shortest path beyond the current limit starts with a
    shortest path of exactly that many hops, so only those frontier paths are extended.
    """
    spark = edges.sparkSession
    scratch = ScratchSpace(spark, "paths")
    paths_df = edges.selectExpr(
        "source", "target", "length", "1 AS hops", "length AS direct_length"
    )
    max_hops = 1
    while True:
        frontier_count_sql = f"count_if(hops = {max_hops}) AS open_ends"
        paths_df, metrics = _persist_with_metrics(
            scratch.keep_pass, paths_df, frontier_count_sql
        )
        if not metrics["open_ends"]:
            return paths_df
        frontier_df = paths_df.filter(F.col("hops") == max_hops)
        # This join fans out, so use all shuffle partitions even if the input looks small to Spark.
        # Partitioning by source lets each task pick the shortest extensions without another shuffle.
        extended_df = (
            frontier_df.selectExpr("source", "target AS via", "length AS so_far")
            .repartition(get_shuffle_partitions(spark), "source")
            .join(paths_df.withColumnRenamed("source", "via"), "via")
            .filter("source != target")
            .groupBy("source", "target", (F.col("hops") + max_hops).alias("hops"))
            .agg(F.expr("min(so_far + length) AS length"))
        )
        paths_df = (
            paths_df.unionByName(extended_df, allowMissingColumns=True)
            .groupBy("source", "target")
            .agg(
                F.min(F.struct("length", "hops")).alias("best"),
                F.min("direct_length").alias("direct_length"),
            )
            .select("source", "target", "best.*", "direct_length")
        )
        max_hops *= 2


def _persist_with_metrics(
    persist_fn: Callable[..., DataFrame],
    df: DataFrame,
    *aggregates: str,
    settings: Mapping[str, str] | None = None,
) -> tuple[DataFrame, dict[str, Any]]:
    """Persist the DataFrame and compute the SQL aggregates in the same job."""
    observation = Observation()
    persisted_df = persist_fn(
        df.observe(observation, *map(F.expr, aggregates)), settings
    )
    return persisted_df, observation.get
