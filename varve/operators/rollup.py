"""Roll up amounts over each node's descendants in a hierarchy that is nearly a forest.

A *junction* is a node with multiple parents, or a node on a cycle with no incoming edges from
outside. Removing the edges into junctions leaves a forest, whose subtree totals can be computed
without a transitive closure. A node reaches its own subtree plus the whole tree of each junction
below it, so only ancestor-junction pairs are enumerated.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from varve.operators.graph import shortest_paths
from varve.operators.rows import union_by_name
from varve.operators.skew import spread_join
from varve.session import run_concurrently
from varve.sources.scratch import store


def roll_up_descendants(edges: DataFrame, amounts: DataFrame) -> DataFrame:
    """Compute ``descendants``, ``own_amount`` and ``total_amount`` for each source ``node``.

    Each descendant is counted once, even if it is reachable by multiple paths.

    Args:
        edges: ``source`` and ``target`` nodes of the same type. Duplicates and loops are allowed.
        amounts: At most one ``amount`` per ``node``. Missing or null amounts are treated as 0.
    """
    edges = store(edges.select("source", "target").distinct()).rows
    non_loop_edges = edges.filter("source != target")
    parents = non_loop_edges.groupBy(F.col("target").alias("node")).agg(
        F.when(F.count("*") == 1, F.first("source")).alias("ancestor")
    )
    parents = store(parents).rows
    cycle_nodes = _find_cycle_nodes(parents.dropna())
    junctions = parents.filter("ancestor IS NULL").select("node").union(cycle_nodes)
    forest = parents.join(cycle_nodes, "node", "left_anti")
    sources = edges.selectExpr("source AS node", "true AS is_source")
    own_amount = F.coalesce(F.max("amount"), F.lit(0))
    nodes = (
        union_by_name([forest, sources, amounts.select("node", "amount")])
        .groupBy("node")
        .agg(
            F.max("ancestor").alias("ancestor"),
            F.lit(1).cast("bigint").alias("members"),
            own_amount.alias("total"),
            F.when(F.max("is_source"), own_amount).alias("own"),
        )
    )
    reversed_edges = non_loop_edges.selectExpr("target AS source", "source AS target")
    subtrees, paths = run_concurrently(
        edges.sparkSession,
        lambda: _aggregate_subtrees(nodes),
        lambda: shortest_paths(reversed_edges, junctions.toDF("source")),
    )

    joined = spread_join(
        paths.selectExpr("source AS node", "target"), subtrees, ["node"], "inner"
    )
    junction_trees = joined.selectExpr("target AS node", "root", "members", "total")
    # If a node reaches the junction at its own root, that whole tree replaces the node's subtree.
    per_tree = (
        union_by_name([subtrees, junction_trees])
        .groupBy("node", "root")
        .agg(
            F.max("members").alias("members"),
            F.max_by("total", "members").alias("total"),
            F.max("own").alias("own"),
        )
    )
    totals = per_tree.groupBy("node").agg(
        (F.sum("members") - 1).alias("descendants"),
        F.max("own").alias("own_amount"),
        F.sum("total").alias("total_amount"),
    )
    return totals.filter("own_amount IS NOT NULL")


def _find_cycle_nodes(parents: DataFrame) -> DataFrame:
    """Find the nodes on cycles by pointer jumping until the set of ancestors converges."""
    state, prev_count = store(parents), None
    while True:
        ancestors = state.rows.selectExpr("ancestor AS node").distinct()
        if not state.count or (count := ancestors.count()) == prev_count:
            return ancestors
        with state as df:
            advanced = spread_join(
                df, df.toDF("ancestor", "further"), ["ancestor"], "inner"
            )
            state, prev_count = (
                store(advanced.selectExpr("node", "further AS ancestor")),
                count,
            )


def _aggregate_subtrees(nodes: DataFrame) -> DataFrame:
    """Compute each forest node's ``root``, subtree size (``members``) and subtree ``total``.

    Uses pointer jumping: after n iterations, a node holds the totals of the top 2^n levels of its
    subtree and points 2^n levels up. The next iteration adds those totals to that ancestor.
    """
    nodes = nodes.withColumn("root", F.col("node"))
    agg_exprs = [F.max(name).alias(name) for name in ("ancestor", "root", "own")]
    agg_exprs += [
        F.sum(n).cast(nodes.schema[n].dataType).alias(n) for n in ("members", "total")
    ]
    state = store(nodes, climbing="count(ancestor)")
    while state.figures["climbing"]:
        with state as df:
            pointers = df.selectExpr(
                "node AS ancestor", "ancestor AS further", "root AS higher"
            )
            advanced = spread_join(df, pointers, ["ancestor"]).withColumns(
                {"ancestor": F.col("further"), "root": F.coalesce("higher", "root")}
            )
            subtotals = df.selectExpr("ancestor AS node", "members", "total").dropna(
                subset="node"
            )
            aggregated = (
                union_by_name([advanced, subtotals]).groupBy("node").agg(*agg_exprs)
            )
            state = store(aggregated, climbing="count(ancestor)")
    return state.rows.drop("ancestor")
