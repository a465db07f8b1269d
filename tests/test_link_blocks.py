"""Tests that graph iterations give exact results without reshuffling edges or shuffling address strings."""

import itertools

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import when, xxhash64

from cupel.graph.blocks import in_blocks
from cupel.graph.links import number_nodes, relabel_addresses
from cupel.session import create_small_df
from cupel.sources.scratch import keep, scratch_space
from tests.support import assert_same_rows, get_physical_plan

pytestmark = pytest.mark.usefixtures("as_if_large")


def test_block_partitioned_edge_sums_are_exact_including_hubs(spark):
    edges = [(n, (n + step) % 30, step + 1) for n in range(30) for step in range(4)] + [
        (n, 30, 1) for n in range(30)
    ]
    expected = {}
    for source, target, weight in edges:
        expected[target, source % 2] = expected.get((target, source % 2), 0) + weight
    nodes_df = spark.range(31).selectExpr("id AS node", "id % 2 AS side", "-id AS own")
    with in_blocks(
        keep(create_small_df(spark, edges, "source long, target long, weight long"))
    ) as blocks:
        assert set(blocks.hubs.shards) == {30}
        result_df = blocks.arriving(
            nodes_df.drop("own"), nodes_df.drop("side"), F.sum("weight").alias("ties")
        )
        assert_same_rows(
            result_df.select("node", "side", "own", "ties"),
            [(*key, -key[0], total_weight) for key, total_weight in expected.items()],
        )
        assert "Exchange hashpartitioning(_block" not in get_physical_plan(result_df)


def test_number_nodes_hashes_addresses_before_shuffling_edges(spark):
    edges_df = keep(
        create_small_df(
            spark, itertools.pairwise("abcd"), "source string, target string"
        )
    )
    with scratch_space(spark) as scratch:
        _, indexed_edges_df = number_nodes(edges_df, scratch)
        assert "xxhash64" in get_physical_plan(indexed_edges_df)
        assert_same_rows(
            indexed_edges_df.select("source", "target"), [(0, 1), (1, 2), (2, 3)]
        )


def test_relabel_addresses_handles_hash_collisions(spark, monkeypatch):
    original_xxhash64 = xxhash64
    monkeypatch.setattr(
        F,
        "xxhash64",
        lambda seed, column: when(seed == 0, 0).otherwise(
            original_xxhash64(seed, column)
        ),
    )
    edges_df = keep(
        create_small_df(
            spark, [("a", "b"), ("b", "b"), ("a", None)], "source string, target string"
        )
    )
    labels_df = create_small_df(
        spark, [("a", 1), ("b", 2), (None, 3)], "address string, label long"
    )
    assert_same_rows(
        relabel_addresses(edges_df, labels_df).select("source", "target"),
        [(1, 2), (2, 2)],
    )
