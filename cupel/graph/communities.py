"""Modularity-based community detection using the Louvain method (Blondel, Guillaume, Lambiotte and Lefebvre, 2008).

Modularity rewards intra-community edges only beyond what the node degrees would predict by chance. Unlike plain label
propagation, it therefore does not collapse the graph into one community around a hub that every address pays.
"""

import itertools
import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, lit, when

from cupel.graph.blocks import EdgeBlocks, in_blocks
from cupel.graph.links import (
    ENDPOINT_COLUMNS,
    add_reverse_edges,
    number_nodes,
    build_payment_edges,
    relabel_addresses,
)
from cupel.operators.skew import find_hot_keys
from cupel.reports.measures import (
    mean_from_partials,
    row_count,
    score_partial_aggregates,
    total_amount,
)
from cupel.schema import AMOUNT, SCORE
from cupel.sources.scratch import MaterializedTable, Scratch, keep, scratch_space

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class _CommunityAssignment:
    """A mapping from `node` to `community`, with its modularity."""

    members: DataFrame
    node_count: int
    modularity: float


def find_communities(
    edges: MaterializedTable, min_gain: float = 0.005
) -> MaterializedTable:
    """Return the `community` of each `address`. Edges need a positive integer `weight` and are treated as undirected.

    Nodes move between communities while modularity improves by `min_gain` per sweep. Each community is then contracted
    into one node of a smaller graph, and the process repeats until modularity converges.
    """
    with scratch_space(edges.rows.sparkSession) as scratch:
        node_ids, indexed_edges = number_nodes(edges, scratch)
        graph = _aggregate_edge_weights(add_reverse_edges(indexed_edges), scratch)
        levels: list[_CommunityAssignment] = []
        while True:
            previous_modularity = levels[-1].modularity if levels else 0.0
            with in_blocks(graph) as blocks:
                levels.append(
                    _optimize_modularity(
                        blocks, graph.measures["weight"] or 1, scratch, min_gain
                    )
                )
                if levels[-1].modularity - previous_modularity < min_gain:
                    break
                graph = _aggregate_edge_weights(
                    _build_community_edges(blocks, levels[-1].members), scratch
                )

        members = levels.pop().members
        for level in reversed(levels):
            hot_keys = find_hot_keys(
                level.members, "community", at_most=level.node_count
            )
            resolved = hot_keys.join(
                level.members, members.toDF("community", "final"), "community"
            )
            members = resolved.selectExpr("node", "final AS community")
        return keep(node_ids.rows.join(members, "node").drop("node"))


def find_trading_communities(silver: DataFrame) -> DataFrame:
    """Return each address with its community and that community's outgoing payment metrics.

    Edges are weighted by payment count, and a community's ID is its smallest address. `internal_amount` is the part of
    `total_amount` that stays within the community.
    """
    pair_totals = (
        build_payment_edges(silver, AMOUNT, SCORE)
        .groupBy(*ENDPOINT_COLUMNS)
        .agg(row_count(), total_amount(), *score_partial_aggregates())
    )
    edges = keep(pair_totals.withColumnRenamed("row_count", "weight"))
    members = find_communities(edges)

    outgoing_metrics = (
        relabel_addresses(edges, members.rows)
        .groupBy(col("source").alias("community"))
        .agg(
            F.sum("weight").alias("row_count"),
            F.sum("total_amount").alias("total_amount"),
            F.sum(when(col("source") == col("target"), col("total_amount"))).alias(
                "internal_amount"
            ),
            mean_from_partials().alias("average_risk_score"),
        )
    )
    communities = members.rows.groupBy("community").agg(
        F.min("address").alias("community_id"), count("*").alias("community_size")
    )
    zero_filled = {
        name: coalesce(name, lit(0))
        for name in ("row_count", "total_amount", "internal_amount")
    }
    community_metrics = communities.join(
        outgoing_metrics, "community", "left"
    ).withColumns(zero_filled)
    hot_keys = find_hot_keys(members.rows, "community", at_most=members.count)
    return hot_keys.join(members.rows, community_metrics, "community").drop("community")


def _aggregate_edge_weights(edges: DataFrame, scratch: Scratch) -> MaterializedTable:
    return scratch.save(
        edges.groupBy(*ENDPOINT_COLUMNS).agg(F.sum("weight").alias("weight")),
        weight=F.sum("weight"),
    )


def _build_community_edges(edges: EdgeBlocks, members: DataFrame) -> DataFrame:
    community_weights = edges.arriving(
        members, members.toDF("node", "home"), F.sum("weight").alias("weight")
    )
    return community_weights.selectExpr(
        "community AS source", "home AS target", "weight"
    )


def _optimize_modularity(
    edges: EdgeBlocks, total_weight: int, scratch: Scratch, min_gain: float
) -> _CommunityAssignment:
    """Run the local moving phase from singleton communities and return the highest-modularity assignment found."""
    degrees = edges.totals(F.sum("weight").alias("degree"))
    nodes = degrees.selectExpr(
        "*", "node AS community", "degree AS community_degree", "0 AS sweep"
    )
    assignments: list[_CommunityAssignment] = []
    for sweep in itertools.count():
        moves = _evaluate_moves(edges, nodes, total_weight)
        state = scratch.save(
            moves, modularity=F.sum("modularity"), prospect=F.sum("prospect")
        )
        modularity, est_gain = (
            round(state.measures[name] or 0.0, 9) for name in ("modularity", "prospect")
        )
        log.info(
            "%d nodes, sweep %d: modularity %.4f, moves promise %.4f",
            state.count,
            sweep,
            modularity,
            est_gain,
        )
        assignments.append(
            _CommunityAssignment(
                state.rows.select("node", "community"), state.count, modularity
            )
        )
        # Simultaneous moves can cancel out, so measure convergence over two sweeps.
        if est_gain < min_gain or (
            sweep >= 2 and modularity - assignments[-3].modularity < 2 * min_gain
        ):
            break
        reassigned = state.rows.selectExpr(
            "node", "degree", "next_community AS community", "sweep + 1 AS sweep"
        )
        totals = reassigned.groupBy("community").agg(
            F.sum("degree").alias("community_degree")
        )
        nodes = find_hot_keys(reassigned, "community", at_most=state.count).join(
            reassigned, totals, "community"
        )
    return max(assignments, key=lambda assignment: assignment.modularity)


def _evaluate_moves(
    edges: EdgeBlocks, nodes: DataFrame, total_weight: int
) -> DataFrame:
    """Compute each node's current modularity contribution, the gain from its best move, and its next community.

    Each community gets a hash-based priority, and a sweep only allows moves to a higher priority, so two nodes never
    just swap communities. The following sweep reverses the order. Priorities also break ties between equal gains. The
    sweep number is a column rather than a literal so that all sweeps reuse the same generated code.
    """
    is_self_loop = col("source") == col("target")
    node_state = nodes.selectExpr(
        "node",
        "degree",
        "community AS home",
        "community_degree AS home_degree",
        "sweep",
    )
    candidates = edges.arriving(
        nodes.select("node", "community", "community_degree"),
        node_state,
        F.sum(when(~is_self_loop, col("weight"))).alias("ties"),
        F.sum(when(is_self_loop, col("weight"))).alias("loop"),
    )

    def priority_sql(community: str) -> str:
        return f"xxhash64(int(sweep DIV 2), {community}) * IF(sweep % 2 = 0, 1E-27, -1E-27)"

    degree_share = f"degree / {total_weight}"
    gain = f"IF(community = home, NULL, ties - {degree_share} * community_degree)"
    best_moves = (
        candidates.groupBy(*node_state.columns)
        .agg(
            expr("coalesce(sum(IF(community = home, ties, 0)), 0) AS home_ties"),
            expr("coalesce(sum(loop), 0) AS loop"),
            expr(f"max({gain}) AS best_gain"),
            expr(f"max_by(community, {gain} + {priority_sql('community')}) AS best"),
        )
        .withColumn(
            "advantage",
            expr(
                f"greatest(best_gain - home_ties + {degree_share} * (home_degree - degree), 0)"
            ),
        )
    )
    return best_moves.selectExpr(
        "node",
        "degree",
        "sweep",
        "home AS community",
        f"(home_ties + loop - {degree_share} * home_degree) / {total_weight} AS modularity",
        f"2 * advantage / {total_weight} AS prospect",
        f"IF(advantage > 0 AND {priority_sql('best')} > {priority_sql('home')}, best, home) AS next_community",
    )
