"""Block-partitioned edges for message passing that shuffles node state instead of edges.

Edges are partitioned into blocks by target. Each iteration sends a node's state once to every block containing its
outgoing edges, regardless of how many there are. All messages to a target are then aggregated within its block.
"""

import math
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, lit, pmod, xxhash64

from cupel.operators.skew import HotKeys, find_hot_keys
from cupel.sources.scratch import MaterializedTable

# Fewer blocks mean less state replication, so use one block per core within these size limits.
_MIN_BLOCK_EDGES = 10_000
_MAX_BLOCK_EDGES = 2_000_000


@dataclass(frozen=True)
class EdgeBlocks:
    """Edges partitioned by target. `routes` maps sources to blocks; edges into `hubs` are split out to avoid skew."""

    rows: DataFrame
    routes: DataFrame
    block_count: int
    hubs: HotKeys
    hub_rows: DataFrame

    def totals(self, *agg_exprs: Column) -> DataFrame:
        """Aggregate the incoming edges of each `node` with `agg_exprs`."""
        edges_df = self.rows.drop("_block").unionByName(self.hub_rows)
        return edges_df.groupBy(col("target").alias("node")).agg(*agg_exprs)

    def arriving(
        self, sources_df: DataFrame, targets_df: DataFrame, *agg_exprs: Column
    ) -> DataFrame:
        """Aggregate incoming edges by `node` and source state columns, then join the node's state from `targets_df`.

        Both DataFrames must have one row per `node` and no other column in common.
        """
        sources_df = sources_df.withColumnRenamed("node", "source")
        group_cols = [
            col("target").alias("node"),
            *(name for name in sources_df.columns if name != "source"),
        ]
        replicated_sources_df = self._delivered(self.routes.join(sources_df, "source"))
        partitioned_targets_df = self._delivered(
            targets_df.withColumn("_block", _get_block_id("node", self.block_count))
        )
        block_agg_df = (
            self.rows.join(replicated_sources_df, ["_block", "source"])
            .groupBy("_block", *group_cols)
            .agg(*agg_exprs)
        )
        non_hub_df = block_agg_df.join(partitioned_targets_df, ["_block", "node"]).drop(
            "_block"
        )
        if not self.hubs:
            return non_hub_df
        hub_agg_df = (
            self.hub_rows.join(sources_df, "source")
            .groupBy(*group_cols)
            .agg(*agg_exprs)
        )
        return non_hub_df.unionByName(
            hub_agg_df.join(
                broadcast(targets_df.filter(self.hubs.holds("node"))), "node"
            )
        )

    def _delivered(self, state_df: DataFrame) -> DataFrame:
        return state_df.repartitionById(self.block_count, "_block").hint("shuffle_hash")


@contextmanager
def in_blocks(edges: MaterializedTable) -> Iterator[EdgeBlocks]:
    """Partition and cache `edges` until the context exits. Lost blocks are recomputed from the materialized table."""
    num_cores = edges.rows.sparkSession.sparkContext.defaultParallelism
    block_count = max(
        math.ceil(edges.count / _MAX_BLOCK_EDGES),
        min(num_cores, edges.count // _MIN_BLOCK_EDGES),
        2,
    )
    hubs = find_hot_keys(edges.rows, "target", at_most=edges.count)
    non_hub_df = edges.rows.filter(~hubs.holds("target")).withColumn(
        "_block", _get_block_id("target", block_count)
    )
    partitioned_df = non_hub_df.repartitionById(block_count, "_block").persist()
    routes_df = (
        partitioned_df.select("_block", "source")
        .distinct()
        .repartition("source")
        .sortWithinPartitions("source")
    )
    try:
        # Materialize the caches first, as the planner can only rely on their partitioning once they are populated.
        partitioned_df.count()
        routes_df.persist().count()
        yield EdgeBlocks(
            partitioned_df,
            routes_df.hint("merge"),
            block_count,
            hubs,
            edges.rows.filter(hubs.holds("target")),
        )
    finally:
        routes_df.unpersist()
        partitioned_df.unpersist()


def _get_block_id(node_col: str, block_count: int) -> Column:
    return pmod(xxhash64(node_col), lit(block_count)).cast("int")
