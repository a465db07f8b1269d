"""Intermediate tables in the cluster's shared folder, `spark.checkpoint.dir`.

A written table cuts lineage, outlives lost executors and gives the optimiser real sizes for the next step.
"""

import atexit
import itertools
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from cupel.sources.location import Location, TemporaryFolder

# Parquet can compress very well, so file size alone does not show that a table is small enough to broadcast.
_MAX_BROADCAST_ROWS = 250_000


@dataclass(frozen=True)
class MaterializedTable:
    """A materialized intermediate table, with its row count and the metrics observed during the write."""

    rows: DataFrame
    count: int
    measures: dict[str, Any]
    location: Location

    def fits_broadcast(self) -> bool:
        """Return whether the table is within both the row limit and the session's broadcast size threshold."""
        threshold = (
            self.rows.sparkSession._jsparkSession.sessionState()
            .conf()
            .autoBroadcastJoinThreshold()
        )
        return self.count <= _MAX_BROADCAST_ROWS and self.location.size() <= threshold


class Scratch:
    """Holds the intermediate tables of one computation."""

    def __init__(self, folder: Location):
        self._folder = folder
        self._numbers = itertools.count()

    def save(self, rows: DataFrame, **metrics: Column) -> MaterializedTable:
        """Write `rows` to Parquet and read them back, computing the aggregates in `metrics` during the write."""
        target = self._folder / f"table-{next(self._numbers)}"
        observation = Observation()
        metric_columns = (metric.alias(name) for name, metric in metrics.items())
        rows.observe(
            observation, F.count("*").alias("_count"), *metric_columns
        ).write.parquet(target.path)
        metric_values = dict(observation.get)
        materialized_df = target.spark.read.schema(rows.schema).parquet(target.pattern)
        return MaterializedTable(
            materialized_df, metric_values.pop("_count"), metric_values, target
        )


def get_shared_folder(spark: SparkSession) -> Location:
    """Return the checkpoint folder shared by all executors. Only local mode may fall back to a temporary folder."""
    sc = spark.sparkContext
    if (
        checkpoint_dir := spark.conf.get("spark.checkpoint.dir", None)
        or sc.getCheckpointDir()
    ):
        return Location(spark, checkpoint_dir)
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    fallback = tempfile.TemporaryDirectory(prefix="cupel-", ignore_cleanup_errors=True)
    atexit.register(fallback.cleanup)
    sc.setCheckpointDir(fallback.name)
    return Location(spark, sc.getCheckpointDir())


def new_folder(spark: SparkSession, purpose: str) -> Location:
    """Return a unique path in the shared folder, for tables that must outlive the call that writes them."""
    return get_shared_folder(spark) / f"cupel-{purpose}-{uuid.uuid4().hex}"


def keep(rows: DataFrame, **metrics: Column) -> MaterializedTable:
    """Materialize `rows` in a folder that outlives the caller, so that a returned DataFrame can still read them."""
    return Scratch(new_folder(rows.sparkSession, "result")).save(rows, **metrics)


@contextmanager
def scratch_space(spark: SparkSession) -> Iterator[Scratch]:
    """Yield a scratch space whose tables are deleted when the `with` block exits."""
    with TemporaryFolder(get_shared_folder(spark)) as folder:
        yield Scratch(folder)
