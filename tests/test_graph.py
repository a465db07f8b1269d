"""Tests for graph algorithms on difficult topologies, checked against plain Python and linear algebra solutions."""

import itertools
from collections import defaultdict
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql.functions import col

from cupel.graph import queries
from cupel.graph.communities import find_trading_communities
from cupel.graph.components import find_connected_components
from cupel.graph.links import outgoing
from cupel.graph.spread import earliest_exposure, hops_from_suspects
from cupel.schema import AMOUNT, RECEIVER, SCORE, SENDER
from cupel.session import create_small_df
from cupel.sources.scratch import keep
from tests.support import (
    assert_same_rows,
    at,
    rows_of,
    run_sql,
    transaction,
    transactions,
)


def transfer(time, sender, receiver, category="low_risk") -> tuple:
    return transaction(time, sender, receiver, kind="transfer", category=category)


@pytest.mark.usefixtures("as_if_large")
def test_connected_components_of_long_chain_star_and_pair(spark):
    chain = [f"c{n:03}" for n in range(150)]
    leaves = [f"r{n:02}" for n in range(40)]
    edges = [
        *itertools.pairwise(chain),
        *((leaf, "star") for leaf in leaves),
        ("", "x"),
        ("x", ""),
        ("alone", "alone"),
    ]
    expected = [
        (address, min(component), len(component))
        for component in (chain, [*leaves, "star"], ["", "x"])
        for address in component
    ]
    assert_same_rows(
        find_connected_components(
            create_small_df(spark, edges, "source string, target string")
        ),
        expected,
    )


@pytest.mark.usefixtures("as_if_large")
def test_nodes_without_active_edges_appear_once_including_hubs(spark):
    edges = [
        (hub, f"t{n}") for hub in ("active hub", "idle hub") for n in range(11)
    ] + [("idle", "t0")]
    nodes_df = create_small_df(
        spark,
        [("active hub",), ("idle hub",), ("active dead end",), ("idle",)],
        "node string",
    )
    with outgoing(
        keep(create_small_df(spark, edges, "source string, target string"))
    ) as graph:
        assert set(graph.hubs.shards) == {"active hub", "idle hub"}
        result_df = graph.leaving_if(nodes_df, col("node").startswith("active")).select(
            "node", "target"
        )
        assert_same_rows(
            result_df,
            [
                *edges[:11],
                ("idle hub", None),
                ("active dead end", None),
                ("idle", None),
            ],
        )


def test_hops_traverse_full_cycle_and_break_ties_by_smallest_suspect_address(spark):
    cycle = [f"n{n:02}" for n in range(11)]
    rows = [transfer(0, *pair) for pair in itertools.pairwise([*cycle, cycle[0]])]
    rows += [
        transfer(0, suspect, cycle[0], "high_risk") for suspect in ("b", "a", "half")
    ]
    rows += [transfer(0, "half", "x", None)]
    expected = [
        ("a", 0, "a"),
        ("b", 0, "b"),
        *((address, hops, "a") for hops, address in enumerate(cycle, start=1)),
    ]
    assert_same_rows(hops_from_suspects(transactions(spark, rows)), expected)


def test_exposure_propagates_through_longer_but_earlier_path(spark):
    rows = [
        transfer(1, "origin", "a", "high_risk"),
        transfer(50, "origin", "c", "high_risk"),
    ]
    rows += [
        transfer(2, "a", "b"),
        transfer(3, "b", "c"),
        transfer(3, "c", "too early"),
        transfer(4, "c", "d"),
    ]
    expected = [("a", at(1)), ("b", at(2)), ("c", at(3)), ("d", at(4))]
    assert_same_rows(earliest_exposure(transactions(spark, rows)), expected)


def payments(snapshot) -> list[tuple]:
    return rows_of(
        run_sql(
            snapshot,
            f"SELECT {SENDER}, {RECEIVER}, {AMOUNT}, {SCORE} FROM silver_transactions",
        )
    )


def test_pagerank_matches_exact_solution_within_tolerance(spark, snapshot):
    rows = payments(snapshot)
    index = {
        address: n
        for n, address in enumerate({address for row in rows for address in row[:2]})
    }
    weights = np.zeros((len(index), len(index)))
    for sender, receiver, amount, _ in rows:
        if sender != receiver and amount > 0:
            weights[index[receiver], index[sender]] += float(amount)
    weights[:, weights.sum(axis=0) == 0] = 1
    coefficients = np.eye(len(index)) - 0.85 * weights / weights.sum(axis=0)
    exact_ranks = np.linalg.solve(coefficients, np.full(len(index), 0.15 / len(index)))
    ranks = dict(rows_of(queries.address_rank(spark, snapshot)))
    assert ranks == pytest.approx(dict(zip(index, exact_ranks, strict=True)), rel=1e-3)


@pytest.mark.usefixtures("as_if_large")
def test_cliques_sharing_a_hub_form_separate_communities(spark):
    cliques = [[f"{name}{n}" for n in range(6)] for name in "abcd"]
    rows = [
        transaction(0, *pair)
        for clique in cliques
        for pair in itertools.permutations(clique, 2)
    ]
    rows += [transaction(0, member, "hub") for clique in cliques for member in clique]
    rows += [transaction(0, "solo", "solo")]
    community_by_address = dict(
        rows_of(
            find_trading_communities(transactions(spark, rows)),
            "address",
            "community_id",
        )
    )
    assert community_by_address.pop("hub")
    assert community_by_address == {
        member: clique[0] for clique in [*cliques, ["solo"]] for member in clique
    }


def test_communities_cover_all_addresses_with_correct_metrics_and_sufficient_modularity(
    spark, sample_snapshot
):
    rows = payments(sample_snapshot)
    result = rows_of(queries.address_communities(spark, sample_snapshot))
    community_by_address = {
        address: community_id for address, community_id, *_ in result
    }
    assert sorted(address for address, *_ in result) == sorted(
        {address for row in rows for address in row[:2]}
    )

    members = defaultdict(list)
    expected = []
    modularity = 0.0
    for address, community_id in community_by_address.items():
        members[community_id].append(address)
    for community_id, addresses in members.items():
        sent_rows = [
            row for row in rows if community_by_address[row[0]] == community_id
        ]
        internal_rows = [
            row for row in sent_rows if community_by_address[row[1]] == community_id
        ]
        scores = [score for *_, score in sent_rows if score is not None]
        amounts = (
            sum((row[2] for row in subset), Decimal(0))
            for subset in (sent_rows, internal_rows)
        )
        metrics = (
            min(addresses),
            len(addresses),
            len(sent_rows),
            *amounts,
            float(np.mean(scores)) if scores else None,
        )
        expected += [(address, *metrics) for address in addresses]
        total_degree = len(sent_rows) + sum(
            community_by_address[row[1]] == community_id for row in rows
        )
        modularity += (
            len(internal_rows) / len(rows) - (total_degree / 2 / len(rows)) ** 2
        )
    assert_same_rows(result, expected)
    assert modularity > 0.3
