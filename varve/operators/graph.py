"""Reachability and connected components for graphs of any depth, including cyclic graphs.

Both algorithms need far fewer iterations than the longest path has edges. Each iteration is
checkpointed to shared storage, which keeps query plans small and limits recomputation after an
executor failure to one iteration.
"""

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from varve.operators.rows import union_by_name
from varve.operators.skew import FrequentKeys, grid_join, hot_keys, spread_join
from varve.session import run_concurrently
from varve.sources.scratch import store


def shortest_paths(edges: DataFrame, origins: DataFrame | None = None) -> DataFrame:
    """Return the shortest ``distance`` from each ``source`` to every other reachable ``target``.

    Uses path doubling: each iteration extends the known paths of up to n edges with paths of
    exactly n edges, which doubles n. In a tree, every pair is found only once. Sources without a
    path of n edges are complete and are pruned, so a single deep branch adds little cost.

    Args:
        edges: ``source`` and ``target`` nodes of the same type. Duplicates and self-loops are ignored.
        origins: Restricts the result to these ``source`` nodes. For other sources, only the paths
            needed by the next iteration are kept.
    """
    paths = edges.filter("source != target").selectExpr(
        "source", "target", "1 AS distance"
    )
    if origins is None:
        paths = paths.withColumn("wanted", F.lit(True))
    else:
        origin_flags = origins.select("source", F.lit(True).alias("wanted")).distinct()
        paths = spread_join(paths, origin_flags, ["source"])
    max_distance_expr = "max(if(wanted, distance, 0))"
    checkpoint = store(paths.distinct(), longest=max_distance_expr)
    hops = 1
    results = [checkpoint.rows]

    while checkpoint.figures["longest"] == hops:
        suffixes = checkpoint.rows.filter(F.col("distance") == hops).selectExpr(
            "source AS via", "target"
        )
        active_sources = suffixes.selectExpr("via AS source").distinct()
        hot_sources, hot_targets = _find_hot_nodes(checkpoint.rows)
        active_paths = spread_join(
            checkpoint.rows, active_sources, ["source"], "left_semi", hot=hot_sources
        )
        hot_join_keys = [
            replace(hot, keys=["via"]) for hot in (hot_targets, hot_sources)
        ]
        extended_paths = (
            grid_join(
                active_paths.withColumnRenamed("target", "via"),
                suffixes,
                ["via"],
                *hot_join_keys,
            )
            .filter("source != target")
            .selectExpr("source", "target", f"distance + {hops} AS distance", "wanted")
        )
        min_distances = (
            active_paths.unionByName(extended_paths)
            .groupBy("source", "target", "wanted")
            .agg(F.min("distance").alias("distance"))
            .filter(f"wanted OR distance = {2 * hops}")
        )
        checkpoint = store(min_distances, longest=max_distance_expr)
        results.append(checkpoint.rows.filter(F.col("distance") > hops))
        hops *= 2
    return union_by_name(results).filter("wanted").drop("wanted")


def _find_hot_nodes(paths: DataFrame) -> list[FrequentKeys]:
    """Return the hot keys of the ``source`` and ``target`` columns, in that order."""
    tasks = [partial(hot_keys, paths, [endpoint]) for endpoint in ("source", "target")]
    return run_concurrently(paths.sparkSession, *tasks)


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each non-isolated ``node`` with ``lead``, the minimum node in its component.

    This is the alternating large-star and small-star algorithm of Kiveris et al., "Connected
    Components in MapReduce and Beyond" (2014). The number of edges never grows, and a node's
    neighbours are only ever aggregated to their minimum.
    """
    oriented_edges = edges.filter("source != target").select(
        F.greatest("source", "target").alias("node"),
        F.least("source", "target").alias("lead"),
    )
    checkpoint = store(oriented_edges.distinct(), moved="count(*)")
    while checkpoint.figures["moved"]:
        with checkpoint as oriented_edges:
            updated_edges = _small_star(
                _large_star(oriented_edges), hot_keys(oriented_edges, ["node"])
            )
            checkpoint = store(updated_edges, moved="count_if(moved)")
    roots = checkpoint.rows.select("lead").distinct().selectExpr("lead AS node", "lead")
    return checkpoint.rows.select("node", "lead").unionByName(roots)


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("lead").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with that endpoint's minimum neighbour, if smaller."""
    min_neighbours = _min_neighbours(edges).withColumnRenamed("node", "lead")
    return spread_join(edges, min_neighbours, ["lead"]).selectExpr(
        "node", "coalesce(lowest, lead) AS lead", "lowest IS NOT NULL AS moved"
    )


def _small_star(edges: DataFrame, hot: FrequentKeys) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    updated_edges = spread_join(
        edges, _min_neighbours(edges), ["node"], "inner", hot=hot
    ).selectExpr(
        "if(lead = lowest, node, lead) AS node",
        "lowest AS lead",
        "moved OR lead != lowest AS moved",
    )
    return updated_edges.groupBy("node", "lead").agg(F.max("moved").alias("moved"))


def cluster_by_tokens(records: DataFrame) -> DataFrame:
    """Return the ``connected_components`` of records whose ``node`` shares a token with another.

    ``tokens`` is an array column whose null elements are ignored. Each record is linked only to the
    minimum node for each of its tokens, so a frequent token yields a star instead of all pairs.
    """
    node_tokens = records.select("node", F.explode("tokens").alias("token")).filter(
        "token IS NOT NULL"
    )
    shared_tokens = (
        node_tokens.groupBy("token")
        .agg(F.min("node").alias("target"), F.count("*").alias("holders"))
        .filter("holders > 1")
    )
    edges = spread_join(node_tokens, shared_tokens, ["token"], "inner")
    return connected_components(edges.selectExpr("node AS source", "target"))
