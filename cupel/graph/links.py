"""Helpers for building edge DataFrames, relabelling their endpoints, and caching them for repeated joins."""

import itertools
import math
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    explode,
    expr,
    lit,
    monotonically_increasing_id,
    when,
    xxhash64,
)

from cupel.operators.skew import HotKeys, find_hot_keys
from cupel.schema import RECEIVER, SENDER
from cupel.sources.scratch import MaterializedTable, Scratch

ENDPOINT_COLUMNS = ("source", "target")

_EDGES_PER_PARTITION = 1_000_000


def build_payment_edges(silver: DataFrame, *columns: Column | str) -> DataFrame:
    """Return one sender-to-receiver edge per silver row, with any additional `columns`."""
    return silver.select(
        col(SENDER).alias("source"), col(RECEIVER).alias("target"), *columns
    )


def add_reverse_edges(edges: DataFrame) -> DataFrame:
    """Return each edge and its reverse in a single scan. Other columns are copied."""
    endpoints = expr(
        "inline(array(struct(source, target), struct(target AS source, source AS target)))"
    )
    return edges.select(
        endpoints, *(name for name in edges.columns if name not in ENDPOINT_COLUMNS)
    )


def find_hubs(edges: MaterializedTable) -> HotKeys:
    """Find nodes with too many edges, in either direction, for a single task."""
    return find_hot_keys(_explode_endpoints(edges.rows), "node", at_most=edges.count)


def relabel(edges: DataFrame, labels: DataFrame, hubs: HotKeys) -> DataFrame:
    """Replace both endpoints of every edge with their labels. `labels` has two columns: the node, then its label."""
    for column in ENDPOINT_COLUMNS:
        edges = (
            hubs.join(edges, labels.toDF(column, "_label"), column)
            .drop(column)
            .withColumnRenamed("_label", column)
        )
    return edges


def relabel_addresses(edges: MaterializedTable, labels: DataFrame) -> DataFrame:
    """Apply `relabel` to edges between long addresses. Every address must have a label.

    The join keys are 64-bit hashes of the addresses, using a seed that is verified to be collision-free.
    """
    address_col, label_col = labels.columns

    def hash_address(column: str, seed: int) -> Column:
        return when(col(column).isNotNull(), xxhash64(lit(seed), column))

    def is_collision_free(seed: int) -> bool:
        return (
            labels.groupBy(hash_address(address_col, seed))
            .count()
            .filter("count > 1")
            .isEmpty()
        )

    seed = next(filter(is_collision_free, itertools.count()))
    hashed = replace(
        edges,
        rows=edges.rows.withColumns(
            {name: hash_address(name, seed) for name in ENDPOINT_COLUMNS}
        ),
    )
    return relabel(
        hashed.rows,
        labels.select(hash_address(address_col, seed), label_col),
        find_hubs(hashed),
    )


def number_nodes(
    edges: MaterializedTable, scratch: Scratch
) -> tuple[MaterializedTable, DataFrame]:
    """Assign each `address` a numeric `node` ID, and return the mapping and the relabelled edges.

    Iterating over numeric IDs shuffles far fewer bytes. The IDs are deterministic for the same edges.
    """
    addresses = _explode_endpoints(edges.rows).distinct().toDF("address")
    partitioned = addresses.repartition(
        math.ceil((edges.count + 1) / _EDGES_PER_PARTITION), "address"
    )
    ids = scratch.save(
        partitioned.sortWithinPartitions("address").withColumn(
            "node", monotonically_increasing_id()
        )
    )
    return ids, relabel_addresses(edges, ids.rows)


@dataclass(frozen=True)
class OutgoingEdges:
    """Edges that are broadcast or pre-partitioned so that repeated joins shuffle only the node state."""

    rows: DataFrame
    hubs: HotKeys

    def leaving(self, nodes: DataFrame) -> DataFrame:
        """Return the outgoing edges of `nodes` with their source's columns. `nodes` must have one row per `node`."""
        return self._join(nodes, lit(True), "inner")

    def leaving_if(self, nodes: DataFrame, is_active: Column) -> DataFrame:
        """Like `leaving`, but match only active nodes. Each unmatched node appears once, with null edge columns."""
        # A hub is joined once per shard and always has edges, so keep an unmatched row only for inactive hubs' shard 0.
        keep_unmatched = (
            ~self.hubs.holds("node") | (~is_active & (col("_shard") == 0))
            if self.hubs
            else lit(True)
        )
        return self._join(nodes, is_active, "right").filter(
            col("source").isNotNull() | keep_unmatched
        )

    def _join(self, nodes: DataFrame, condition: Column, how: str) -> DataFrame:
        edges = self.rows
        join_conditions = [col("node") == col("source"), condition]
        if self.hubs:
            edges = edges.withColumnRenamed("_shard", "_link_shard")
            join_conditions.append(col("_shard") == col("_link_shard"))
        return edges.join(self.hubs.replicate(nodes, "node"), join_conditions, how)


@contextmanager
def outgoing(edges: MaterializedTable) -> Iterator[OutgoingEdges]:
    """Prepare materialized edges for repeated joins within a `with` block.

    A graph that is small by both row count and stored size is broadcast. Otherwise it is partitioned and sorted by
    source, then cached. If an executor is lost, its partitions are recomputed from the materialized table.
    """
    if edges.fits_broadcast():
        yield OutgoingEdges(broadcast(edges.rows), HotKeys())
        return
    hubs = find_hot_keys(edges.rows, "source", at_most=edges.count)
    join_keys = hubs.join_columns("source")
    cached_edges = (
        hubs.split(edges.rows, "source")
        .repartition(*join_keys)
        .sortWithinPartitions(*join_keys)
        .persist()
    )
    try:
        # The planner can only rely on a cache's partitioning once the cache is materialized.
        cached_edges.count()
        yield OutgoingEdges(cached_edges.hint("merge"), hubs)
    finally:
        cached_edges.unpersist()


def _explode_endpoints(edges: DataFrame) -> DataFrame:
    return edges.select(explode(array(*ENDPOINT_COLUMNS)).alias("node"))
