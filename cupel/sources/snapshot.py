"""A snapshot is a read-only export of a deployment: one folder with the following Parquet tables.

- `raw_transactions`, `bronze_transactions`, `silver_transactions`: the warehouse layers.
- `landing_files` (file_id, path, updated_at, header) and `landing_lines` (line_id, file_id, line_text): the landing
  folder. Each file consists of its header followed by its lines in order; a null header represents an empty file.
- `quality_rules` and `quality_history`: the user-defined rules and the saved audit reports.

Reports read a snapshot in place. Jobs that write run against a copy restored into the cluster's shared folder.
A warehouse folder can also be used as a snapshot, in which case its layers and saved reports are read in place.
"""

import os
from collections.abc import Iterator, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, unix_micros

from cupel.schema import (
    QUALITY_REPORT_SCHEMA,
    RAW_SCHEMA,
    RAW_BATCH_TIMESTAMP,
    BATCH_TIMESTAMP,
    TRANSACTIONS_SCHEMA,
)
from cupel.session import run_concurrently, create_small_df
from cupel.sources.landing import LandingFolder
from cupel.sources.location import Location
from cupel.sources.scratch import new_folder
from cupel.sources.tables import ExportedLayer, Layer, write_new
from cupel.sources.text_files import write_text_files
from cupel.sources.warehouse import Warehouse

TABLE_SCHEMAS = {
    "raw_transactions": RAW_SCHEMA,
    "bronze_transactions": TRANSACTIONS_SCHEMA,
    "silver_transactions": TRANSACTIONS_SCHEMA,
    "landing_files": "file_id long, path string, updated_at timestamp, header string",
    "landing_lines": "line_id long, file_id long, line_text string",
    "quality_rules": (
        "rule_id long, tabela string, coluna string, regra string, "
        "error_when string, descricao_erro string, critical boolean"
    ),
    "quality_history": QUALITY_REPORT_SCHEMA,
}


class Snapshot:
    """Reads the tables of a snapshot folder and restores working copies of them."""

    def __init__(self, spark: SparkSession, path: str | os.PathLike):
        self.spark = spark
        self.location = Location(spark, path)
        self._live = (
            Warehouse(spark, path)
            if self.location.glob("{raw,bronze,silver}/_schema.json")
            else None
        )
        exported_layers = {
            "raw": ExportedLayer(
                self.location / "raw_transactions.parquet",
                RAW_SCHEMA,
                RAW_BATCH_TIMESTAMP,
            ),
            "bronze": ExportedLayer(
                self.location / "bronze_transactions.parquet",
                TRANSACTIONS_SCHEMA,
                BATCH_TIMESTAMP,
            ),
            "silver": ExportedLayer(
                self.location / "silver_transactions.parquet",
                TRANSACTIONS_SCHEMA,
                BATCH_TIMESTAMP,
            ),
        }
        self.layers: Mapping[str, Layer] = (
            self._live.layers if self._live else exported_layers
        )
        self.raw, self.bronze, self.silver = (
            self.layers[name] for name in exported_layers
        )

    def quality_history(self) -> DataFrame:
        """Return the saved audit reports, or an empty DataFrame if there are none."""
        if self._live:
            return self._live.quality_report.read()
        exists = (self.location / "quality_history.parquet").exists()
        return (
            self.table("quality_history")
            if exists
            else create_small_df(self.spark, [], QUALITY_REPORT_SCHEMA)
        )

    def table(self, name: str) -> DataFrame:
        """Read a table with the columns declared in `TABLE_SCHEMAS`."""
        if self._live and (
            layer := self.layers.get(name.removesuffix("_transactions"))
        ):
            return layer.read().select(*TABLE_SCHEMAS[name].names)
        return self.spark.read.schema(TABLE_SCHEMAS[name]).parquet(
            (self.location / f"{name}.parquet").pattern
        )

    def restore(self, *datasets: str) -> Warehouse:
        """Create a new warehouse containing copies of only the named datasets.

        Valid names are 'raw', 'bronze', 'silver', 'quality_history' and 'landing' (opened with `get_landing_folder`).
        """
        warehouse = Warehouse(self.spark, new_folder(self.spark, "warehouse"))

        def restore_dataset(name: str) -> None:
            if name == "landing":
                self._lay_out(get_landing_folder(warehouse).location)
            elif name == "quality_history":
                warehouse.quality_report.append(self.quality_history(), entry=0)
            elif self.layers[name].location.exists():
                warehouse.layers[name].write(
                    self.layers[name].read(), self.layers[name].batches()
                )

        run_concurrently(self.spark, restore_dataset, datasets)
        return warehouse

    def restore_landing(self, *, headers_only: bool = False) -> LandingFolder:
        """Restore only the landing folder, recreating its files with their original paths and upload times."""
        folder = new_folder(self.spark, "landing")
        self._lay_out(folder, headers_only=headers_only)
        return LandingFolder(self.spark, folder)

    def replay_landing(self, target: LandingFolder, increments: int) -> Iterator[int]:
        """Replay the landing files into `target` in upload order, yielding after each increment."""
        staging_folder = self.restore_landing().location
        files = sorted(
            staging_folder.walk(), key=lambda file: (file.updated_at, file.path)
        )
        target.location.make_folder()
        for index in range(increments):
            for file in files[
                len(files)
                * index
                // increments : len(files)
                * (index + 1)
                // increments
            ]:
                (staging_folder / file.path).move_to(target.location / file.path)
            yield index

    def _lay_out(self, folder: Location, *, headers_only: bool = False) -> None:
        lines_df = self.table("landing_lines")
        write_text_files(
            self.table("landing_files"),
            lines_df.filter("false") if headers_only else lines_df,
            folder,
        )


def get_landing_folder(warehouse: Warehouse) -> LandingFolder:
    """Return the landing folder that `Snapshot.restore` created alongside the warehouse's tables."""
    return LandingFolder(warehouse.spark, warehouse.location / "landing")


def read_silver(spark: SparkSession, path: str | os.PathLike) -> DataFrame:
    """Read the silver table's declared columns from the snapshot at `path`."""
    return Snapshot(spark, path).table("silver_transactions")


def replay(
    layer: Layer, columns: Sequence[str], target: Location, increments: int
) -> Iterator[int]:
    """Replay the given `columns` of `layer` into the `target` folder in upload order, yielding after each increment."""
    batches = layer.batches()
    boundaries = (
        [batches[len(batches) * index // increments] for index in range(1, increments)]
        if batches
        else []
    )
    increment = sum(
        ((unix_micros(layer.stamp) >= boundary).cast("int") for boundary in boundaries),
        lit(0),
    )
    staging_folder = new_folder(target.spark, "replay")
    write_new(
        layer.read().select(*columns, increment.alias("increment")),
        staging_folder,
        ["increment"],
    )
    target.make_folder()
    for index in range(increments):
        if (partition_folder := staging_folder / f"increment={index}").exists():
            partition_folder.move_to(target / f"increment-{index}")
        yield index
