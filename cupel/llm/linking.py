"""Compute link counts and connected components from the per-tile results of a similarity join.

Matching pairs are never shuffled. Each tile emits one row per linked item, with its link count and the minimum id
reachable within the tile, so the output for a group of near-duplicates is linear in the size of the group.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lit

from cupel.llm.frames import get_shuffle_partitions
from cupel.sources.scratch import MaterializedTable, Scratch, keep, scratch_space

TILE_LINKS_SCHEMA = "id long, parent long, n_links long"
_EDGES_PER_TASK = 1_000_000


class TileLinks:
    """Accumulates the links between the rows of one tile. Row i represents `copies[i]` identical items."""

    def __init__(self, ids: np.ndarray, copies: np.ndarray):
        self._ids, self._nodes = np.unique(ids, return_inverse=True)
        self._copies = copies
        self._roots = np.arange(len(self._ids))
        self._counts = np.zeros(len(self._ids), np.int64)

    def add(self, left: np.ndarray, right: np.ndarray) -> None:
        """Link the rows at indices `left` to those at `right`, pairwise. Each link must be added only once."""
        np.add.at(self._counts, self._nodes[left], self._copies[right])
        np.add.at(self._counts, self._nodes[right], self._copies[left])
        self._roots = _union_sets(self._roots, self._nodes[left], self._nodes[right])

    def table(self) -> pa.Table:
        links = pa.table(
            {"id": self._ids, "parent": self._ids[self._roots], "n_links": self._counts}
        )
        return links.filter(self._counts > 0)


def clique_links(members: DataFrame, scratch: Scratch) -> DataFrame:
    """Build tile link rows from (id, copies, clique) rows, where all members of a clique are known to be linked."""
    cliques = scratch.save(
        members.groupBy("clique").agg(
            F.min("id").alias("parent"), F.sum("copies").alias("size")
        )
    )
    return members.join(cliques.rows, "clique").selectExpr(
        "id", "parent", "size - copies AS n_links"
    )


def with_components(
    items: DataFrame, digest_groups: DataFrame, tile_links: MaterializedTable
) -> DataFrame:
    """Replace the `digest` column of `items` with `n_links`, `component_id` and `kept`.

    `digest_groups` has one row per digest of linkable items, with the minimum `id` and the number of `copies`;
    `tile_links` refers to those ids. An item without a group becomes a singleton component. Adaptive query execution
    handles the join skew caused by very large groups.
    """
    link_counts = tile_links.rows.groupBy("id").agg(F.sum("n_links").alias("n_links"))
    roots = find_component_roots(
        tile_links.rows.filter("id != parent").select("id", "parent"), tile_links.count
    )
    components = (
        digest_groups.join(link_counts, "id", "left")
        .join(roots, "id", "left")
        .selectExpr(
            "digest",
            "coalesce(n_links, 0) + copies - 1 AS n_links",
            "coalesce(parent, id) AS component_id",
        )
    )
    return (
        items.join(components, "digest", "left")
        .withColumns(
            {
                "n_links": coalesce("n_links", lit(0)),
                "component_id": coalesce("component_id", "id"),
            }
        )
        .withColumn("kept", col("id") == col("component_id"))
        .drop("digest")
    )


def find_component_roots(edges: DataFrame, max_edges: int) -> DataFrame:
    """Map each id to the minimum id of its component, given up to `max_edges` (id, parent) edges with id > parent.

    Alternates the large-star and small-star steps of Kiveris et al. (2014), so even a chain converges in a few
    iterations. Edges are partitioned by their larger endpoint, which spreads a large component across all tasks.
    """
    with scratch_space(edges.sparkSession) as scratch:
        stars = scratch.save(_to_stars(edges, max_edges))
        while True:
            bounds = stars.rows.groupBy("id").agg(
                F.min("parent").alias("parent"), F.max("parent").alias("other")
            )
            parents = scratch.save(bounds, torn=count_if(col("parent") != col("other")))
            joined = stars.rows.join(
                parents.rows.selectExpr("id AS parent", "parent AS above"),
                "parent",
                "left",
            )
            if (
                not parents.measures["torn"]
                and joined.filter("above IS NOT NULL").isEmpty()
            ):
                return keep(parents.rows.drop("other")).rows
            stars = scratch.save(
                _to_stars(
                    joined.selectExpr("id", "coalesce(above, parent) AS parent"),
                    stars.count,
                )
            )


def _to_stars(edges: DataFrame, max_edges: int) -> DataFrame:
    """Rewrite each partition's edges to point to the minimum id of their partition-local component."""

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        endpoints = [
            np.stack([batch["id"].to_numpy(), batch["parent"].to_numpy()])
            for batch in batches
        ]
        if endpoints:
            ids, nodes = np.unique(np.hstack(endpoints).ravel(), return_inverse=True)
            parents = ids[_union_sets(np.arange(len(ids)), *nodes.reshape(2, -1))]
            yield pa.record_batch({"id": ids, "parent": parents}).filter(ids != parents)

    num_partitions = max_edges // _EDGES_PER_TASK + 1
    exceeds_default = num_partitions > get_shuffle_partitions(edges.sparkSession)
    repartitioned = (
        edges.repartition(num_partitions, "id")
        if exceeds_default
        else edges.repartition("id")
    )
    return repartitioned.mapInArrow(contract_partition, "id long, parent long")


def _union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Union the sets of each (`left`, `right`) pair and return `roots`, the minimum node of each node's set."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots
