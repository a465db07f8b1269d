"""Traversal of the transfer graph from suspicious addresses, with no depth limit."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, count_if, expr, when

from cupel.fraud.signals import is_transfer
from cupel.graph.links import outgoing, build_payment_edges
from cupel.operators.columns import union_all
from cupel.reports.measures import is_high_risk
from cupel.schema import RECEIVER, SENDER, TIME
from cupel.sources.scratch import MaterializedTable, keep, scratch_space

# Compact previous frontiers into one table once this many have accumulated.
_MAX_FRONTIERS = 16


def propagate_minimum(seeds: DataFrame, edges: DataFrame, message: Column) -> DataFrame:
    """Return the minimum `value` that can reach each `node` from `seeds` along `edges`.

    `message` is the value an edge sends to its target, computed from the edge's columns and its source's `value`. Null
    messages are dropped. It must be monotonic: a lower value must never produce a higher message. Only nodes whose
    value just decreased send messages, and the search ends when there are none. Each iteration writes only that
    frontier, and while it is small enough to broadcast, neither the edges nor previously visited nodes are shuffled.
    """

    def min_per_node(df: DataFrame) -> DataFrame:
        return df.groupBy("node").agg(F.min("value").alias("value"))

    def maybe_broadcast(nodes: MaterializedTable) -> DataFrame:
        return broadcast(nodes.rows) if nodes.fits_broadcast() else nodes.rows

    with scratch_space(edges.sparkSession) as scratch, outgoing(
        scratch.save(edges)
    ) as graph:
        frontier = scratch.save(min_per_node(seeds))
        visited = [frontier.rows]
        while frontier.count:
            messages = graph.leaving(maybe_broadcast(frontier)).select(
                col("target").alias("node"), message.alias("value")
            )
            candidates = scratch.save(
                min_per_node(messages.filter("value IS NOT NULL"))
            )
            current = min_per_node(
                union_all(visited).join(maybe_broadcast(candidates), "node", "semi")
            ).withColumnRenamed("value", "held")
            improved = candidates.rows.join(current, "node", "left").filter(
                "held IS NULL OR value < held"
            )
            frontier = scratch.save(improved.drop("held"))
            visited.append(frontier.rows)
            if len(visited) == _MAX_FRONTIERS:
                visited = [scratch.save(min_per_node(union_all(visited))).rows]
        return keep(min_per_node(union_all(visited))).rows


def hops_from_suspects(silver: DataFrame) -> DataFrame:
    """Return the minimum `hops` and the `nearest_suspect` for each address reachable by transfers from a suspect.

    A sender is a suspect if more than half of its rows are high risk. Ties go to the smallest suspect address.
    """
    senders = silver.groupBy(col(SENDER).alias("node"))
    suspects = senders.agg(
        (count_if(is_high_risk()) * 2 > count("*")).alias("suspect")
    ).filter("suspect")
    seeds = suspects.selectExpr(
        "node", "struct(0 AS hops, node AS nearest_suspect) AS value"
    )
    next_hop = expr("struct(value.hops + 1 AS hops, value.nearest_suspect)")
    distances = propagate_minimum(
        seeds, build_payment_edges(silver.filter(is_transfer())).distinct(), next_hop
    )
    return distances.selectExpr("node AS address", "value.*")


def earliest_exposure(silver: DataFrame) -> DataFrame:
    """Return the earliest time funds from a high-risk transfer could have reached each address along time-ordered paths."""
    transfers = silver.filter(is_transfer())
    seeds = (
        transfers.filter(is_high_risk()).select(RECEIVER, TIME).toDF("node", "value")
    )
    sent_after_exposure = when(col(TIME) > col("value"), col(TIME))
    exposed = propagate_minimum(
        seeds, build_payment_edges(transfers, TIME).distinct(), sent_after_exposure
    )
    return exposed.toDF("address", "first_exposed")
