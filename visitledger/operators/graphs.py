"""Connected components and successor chain resolution, in a logarithmic number of staged iterations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, greatest, least

from visitledger.operators.joins import lookup_join
from visitledger.operators.staging import stage, stage_with_metrics, stage_compactly


def _get_min_parents(edges: DataFrame, join_key: str) -> DataFrame:
    return edges.groupBy(col("node").alias(join_key)).agg(
        F.min("parent").alias("least")
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Reattach each node's children to its minimum parent."""
    joined = lookup_join(edges, _get_min_parents(edges, "parent"), ["parent"])
    return joined.selectExpr("node", "coalesce(least, parent) AS parent")


def _small_star(edges: DataFrame) -> DataFrame:
    """Keep only each node's minimum parent and attach its other parents to that one."""
    joined = lookup_join(edges, _get_min_parents(edges, "node"), ["node"], "inner")
    return joined.selectExpr(
        "if(parent = least, node, parent) AS node", "least AS parent"
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a parent has exactly one edge."""
    endpoints = edges.selectExpr(
        "stack(2, node, true, parent, false) AS (node, has_parent)"
    )
    node_flags = endpoints.groupBy("node").agg(
        expr("bool_or(has_parent) AND count(*) > 1").alias("tangled")
    )
    return node_flags.filter("tangled").isEmpty()


def connected_components(
    edges: DataFrame, expected_edges: int | None = None
) -> DataFrame:
    """Label each node of an undirected graph, given as a two-column edge list, with its component's minimum node.

    Returns ``node`` and ``component`` for every node except the minimum of each component. Uses the
    alternating large-star/small-star algorithm from Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014), which never increases the number of edges.

    Args:
        expected_edges: Approximate edge count, if known, used to size the files of the first iteration.
    """
    src, dst = edges.columns
    directed_edges = edges.select(
        greatest(src, dst).alias("node"), least(src, dst).alias("parent")
    )
    distinct_edges = directed_edges.filter("node <> parent").distinct()
    parent_edges = (
        stage(distinct_edges)
        if expected_edges is None
        else stage_compactly(distinct_edges, expected_edges)
    )
    while not _is_star_forest(parent_edges):
        expected_edges = expected_edges or parent_edges.count()
        parent_edges = stage_compactly(
            _small_star(_large_star(parent_edges)), expected_edges
        )
    return parent_edges.withColumnRenamed("parent", "component")


def _double_paths(paths: DataFrame) -> DataFrame:
    """Run one pointer-jumping step, extending each unfinished path with the path that starts at its ``tip``."""
    next_paths = paths.selectExpr(
        "node AS tip", "struct(tip, hops, least, ended) AS next"
    )
    extended = lookup_join(paths, next_paths, ["tip"]).selectExpr(
        "node",
        "coalesce(next.tip, tip) AS tip",
        "hops + coalesce(next.hops, 0) AS hops",
        "least(least, next.least) AS least",
        "next.least AS least_ahead",
        "coalesce(next.ended, true) AS ended",
        "struct(least, least_ahead, ended) AS before",
    )
    has_changed = expr(
        "NOT before.ended AND before <> struct(least, least_ahead, ended)"
    )
    return extended.withColumn("moved", has_changed).drop("before")


def resolve_chains(successors: DataFrame) -> DataFrame:
    """Resolve every chain to its terminal node, given a two-column table of unique nodes and their successors.

    Returns ``node``, ``final``, ``hops`` and ``looped``. A chain ends at a node that has no successor or points
    to itself. If it enters a cycle instead, ``final`` is the cycle's minimum node and ``hops`` is null.

    Each iteration doubles the path length. A cyclic path never ends, but the minimum node of its second half
    converges to the cycle's minimum, and an iteration with no changes proves that all paths have converged.
    """
    paths = successors.toDF("node", "tip").selectExpr(
        "*",
        "CAST(tip <> node AS bigint) AS hops",
        "tip AS least",
        "tip AS least_ahead",
        "tip = node AS ended",
    )
    while True:
        paths, metrics = stage_with_metrics(
            _double_paths(paths),
            moved=count_if("moved"),
            unfinished=expr("count_if(NOT ended)"),
        )
        if not (metrics["moved"] and metrics["unfinished"]):
            return paths.selectExpr(
                "node",
                "if(ended, tip, least_ahead) AS final",
                "if(ended, hops, NULL) AS hops",
                "NOT ended AS looped",
            )
