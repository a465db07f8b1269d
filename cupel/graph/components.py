"""Connected components by randomised contraction (Boegeholz, Brand and Todor, 2020)."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, least

from cupel.graph.links import add_reverse_edges, find_hubs, relabel
from cupel.operators.skew import find_hot_keys
from cupel.sources.scratch import keep, scratch_space


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Return each connected `address` with its `group_id` (the component's smallest address) and `group_size`.

    Edges are treated as undirected. Each iteration merges every node into the node with the lowest hash in its
    neighbourhood. This shrinks any graph by a constant factor on average, so even a long chain needs only O(log n)
    iterations, each on a smaller graph.
    """
    with scratch_space(edges.sparkSession) as scratch:
        remaining_edges, contractions = scratch.save(_simplify_edges(edges)), []
        while remaining_edges.count or not contractions:
            leaders, hubs = _select_leaders(
                remaining_edges.rows, draw=len(contractions)
            ), find_hubs(remaining_edges)
            contractions.append((leaders, hubs))
            remaining_edges = scratch.save(
                _simplify_edges(relabel(remaining_edges.rows, leaders, hubs))
            )

        # Only a hub can be the leader of many nodes, so an iteration's hubs are also the hot keys of the leader join.
        roots, _ = contractions.pop()
        for leaders, hubs in reversed(contractions):
            resolved = hubs.join(
                leaders, roots.toDF("leader", "root"), "leader", "left"
            )
            roots = resolved.select("node", coalesce("root", "leader"))
        members = keep(roots.toDF("address", "root"))

    components = members.rows.groupBy("root").agg(
        F.min("address").alias("group_id"), count("*").alias("group_size")
    )
    hot_keys = find_hot_keys(members.rows, "root", at_most=members.count)
    return hot_keys.join(members.rows, components, "root").drop("root")


def _simplify_edges(edges: DataFrame) -> DataFrame:
    """Drop self-loops and deduplicate edges, ignoring direction."""
    non_loops = edges.filter("source != target")
    return non_loops.selectExpr(
        "least(source, target) AS source", "greatest(source, target) AS target"
    ).distinct()


def _select_leaders(edges: DataFrame, draw: int) -> DataFrame:
    """Map each `node` to the `leader` it merges into, which may be itself. `draw` seeds the hash."""

    def sort_key(node_col: str) -> Column:
        return expr(f"struct(xxhash64({draw}, {node_col}) AS lot, {node_col} AS node)")

    min_key = F.min(least(sort_key("source"), sort_key("target")))
    return (
        add_reverse_edges(edges)
        .groupBy(col("source").alias("node"))
        .agg(min_key["node"].alias("leader"))
    )
