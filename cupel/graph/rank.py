"""Weighted PageRank by residual pushing (McSherry, 2005), with a guaranteed error bound on every rank.

Teleportation and dangling nodes give every address the same base rank. The base only scales the solution, so the state
is stored in units of it: each node has a `rank`, and a `residual` that it has received but not yet propagated. When no
residual exceeds a given fraction of the base, the relative error of every rank is bounded by that fraction.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, expr, lit, when

from cupel.graph.links import ENDPOINT_COLUMNS, OutgoingEdges, number_nodes, outgoing
from cupel.operators.skew import find_hot_keys
from cupel.sources.scratch import MaterializedTable, Scratch, keep, scratch_space

# Number of push steps that run as a single query plan between checkpoints.
_STEPS_PER_PASS = 6


def page_rank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-3
) -> DataFrame:
    """Compute the `flow_rank` of each `address` in `edges` to within the relative `tolerance`. Ranks sum to 1.

    Rank is distributed in proportion to edge `weight`. Self-loops and edges with non-positive weights carry none.
    """
    # The final normalization can double the relative error.
    residual_tolerance = tolerance / (2 + tolerance)
    valid_weight = when(
        (col("weight") > 0) & (col("source") != col("target")),
        col("weight").cast("double"),
    )
    with scratch_space(edges.sparkSession) as scratch:
        weighted_edges = scratch.save(
            edges.groupBy(*ENDPOINT_COLUMNS).agg(F.sum(valid_weight).alias("weight"))
        )
        node_ids, indexed = number_nodes(weighted_edges, scratch)
        transitions = scratch.save(
            _compute_transition_weights(
                scratch.save(indexed.dropna()), node_ids.rows, damping
            )
        )

        incoming = transitions.rows.groupBy(col("target").alias("node"))
        state = _checkpoint_state(
            incoming.agg(lit(1.0).alias("rank"), F.sum("share").alias("residual")),
            scratch,
        )
        # Plain power iteration needs at most this many steps, so needing as many full passes indicates a bug.
        max_passes = math.ceil(
            math.log(residual_tolerance / (2 * state.count + 1), damping)
        )
        with outgoing(transitions) as graph:
            for _ in range(max_passes):
                if not state.count or state.measures["largest"] <= residual_tolerance:
                    break
                state = _checkpoint_state(
                    _push_residuals(
                        graph, _center_residuals(state), residual_tolerance / 2
                    ),
                    scratch,
                )
            else:
                raise RuntimeError(f"the ranks did not settle in {max_passes} passes")

        flow_rank = (col("rank") + col("residual")) / state.measures["total"]
        return keep(
            node_ids.rows.join(state.rows, "node").select(
                "address", flow_rank.alias("flow_rank")
            )
        ).rows


def _compute_transition_weights(
    edges: MaterializedTable, nodes: DataFrame, damping: float
) -> DataFrame:
    """Compute each edge's damped `share` of its source's outflow, and add a zero-share self-loop for every node."""
    outflows = edges.rows.groupBy("source").agg(F.sum("weight").alias("outflow"))
    flows = find_hot_keys(edges.rows, "source", at_most=edges.count).join(
        edges.rows, outflows, "source"
    )
    share = (damping * col("weight") / col("outflow")).alias("share")
    return flows.select(*ENDPOINT_COLUMNS, share).unionByName(
        nodes.selectExpr("node AS source", "node AS target", "0D AS share")
    )


def _checkpoint_state(state: DataFrame, scratch: Scratch) -> MaterializedTable:
    return scratch.save(
        state,
        mean=avg("residual"),
        largest=F.max(F.abs("residual")),
        total=F.sum(col("rank") + col("residual")),
    )


def _center_residuals(state: MaterializedTable) -> DataFrame:
    """Subtract the mean residual from the base and rescale, so that residuals cancel instead of decaying slowly."""
    mean = state.measures["mean"]
    return state.rows.withColumns(
        {
            "rank": col("rank") / (1 - mean),
            "residual": (col("residual") - mean) / (1 - mean),
        }
    )


def _push_residuals(
    graph: OutgoingEdges, state: DataFrame, threshold: float
) -> DataFrame:
    """Run one pass over the nodes whose absolute residual exceeds `threshold`. Few remain after the first passes."""
    is_active = F.abs("residual") > threshold
    # An active node retains its rank through its self-loop. Inactive nodes match no edges and pass through unchanged.
    aggregates = (
        expr(
            "sum(CASE WHEN target IS NULL THEN rank WHEN target = source THEN rank + residual ELSE 0 END) AS rank"
        ),
        expr("sum(residual * coalesce(share, 1)) AS residual"),
    )
    updates = state.filter(is_active)
    for _ in range(_STEPS_PER_PASS):
        updates = (
            graph.leaving_if(updates, is_active)
            .groupBy(coalesce("target", "node").alias("node"))
            .agg(*aggregates)
        )
    return (
        state.filter(~is_active)
        .unionByName(updates)
        .groupBy("node")
        .sum("rank", "residual")
        .toDF(*state.columns)
    )
