"""Table definitions for one deployment, stored under a single root folder."""

import os

from pyspark.sql import SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from cupel.functions.times import DAY, time_bucket_index
from cupel.schema import (
    FLOAT_TRANSACTIONS_SCHEMA,
    KEY,
    QUALITY_REPORT_SCHEMA,
    RAW_SCHEMA,
    RAW_BATCH_TIMESTAMP,
    BATCH_TIMESTAMP,
    TIME,
    TRANSACTIONS_SCHEMA,
)
from cupel.sources.keyed import KeyedTable
from cupel.sources.location import Location
from cupel.sources.tables import AppendLog, BatchTable, OverwriteTable

WEEK = 7 * DAY

SALE_SCHEMA = (
    "address_receiver string, value decimal(38,9), date_hour_transaction timestamp"
)


class Warehouse:
    """A catalog of all tables and their schemas. Each table is created on first write."""

    def __init__(self, spark: SparkSession, path: str | os.PathLike | Location):
        self.spark = spark
        self.location = root = Location(spark, path)

        self.raw = BatchTable(root / "raw", RAW_SCHEMA, RAW_BATCH_TIMESTAMP)
        self.bronze = BatchTable(root / "bronze", TRANSACTIONS_SCHEMA, BATCH_TIMESTAMP)
        self.silver = BatchTable(root / "silver", TRANSACTIONS_SCHEMA, BATCH_TIMESTAMP)

        # The floating-point loaders use separate layers, so doubles never mix with exact decimal amounts.
        self.float_bronze = BatchTable(
            root / "float_bronze", FLOAT_TRANSACTIONS_SCHEMA, BATCH_TIMESTAMP
        )
        self.float_silver = BatchTable(
            root / "float_silver", FLOAT_TRANSACTIONS_SCHEMA, BATCH_TIMESTAMP
        )

        # These layers use schema evolution: each undeclared column in a landing file is added as a string column.
        self.wide_raw = BatchTable(root / "wide_raw", RAW_SCHEMA, RAW_BATCH_TIMESTAMP)
        self.wide_bronze = BatchTable(
            root / "wide_bronze", FLOAT_TRANSACTIONS_SCHEMA, BATCH_TIMESTAMP
        )
        self.wide_silver = BatchTable(
            root / "wide_silver", FLOAT_TRANSACTIONS_SCHEMA, BATCH_TIMESTAMP
        )

        self.quarantines = {
            name: BatchTable(
                root / f"quarantined_{name}", TRANSACTIONS_SCHEMA, BATCH_TIMESTAMP
            )
            for name in ("bronze", "silver")
        }
        self.rejected_rows = BatchTable(
            root / "rejected_rows",
            _add_field(TRANSACTIONS_SCHEMA, "reason", "string"),
            BATCH_TIMESTAMP,
        )
        self.held_batches = BatchTable(
            root / "held_batches", TRANSACTIONS_SCHEMA, BATCH_TIMESTAMP
        )
        self.batch_verdicts = AppendLog(root / "batch_verdicts")
        self.quality_report = AppendLog(root / "quality_report", QUALITY_REPORT_SCHEMA)
        self.custom_rule_report = AppendLog(
            root / "custom_rule_report",
            _add_field(QUALITY_REPORT_SCHEMA, "rule_id", "long"),
        )

        self.current_transactions = KeyedTable(
            root / "current_transactions",
            TRANSACTIONS_SCHEMA,
            KEY,
            time_bucket_index(col(TIME), WEEK),
        )
        self.latest_sales = KeyedTable(
            root / "latest_sales", SALE_SCHEMA, ["address_receiver"]
        )
        self.region_figures = KeyedTable(
            root / "region_figures",
            f"{BATCH_TIMESTAMP} timestamp, region string, row_count long, scored_rows long, score_sum double, added boolean",
            [BATCH_TIMESTAMP, "region"],
        )
        self.address_sketches = AppendLog(
            root / "address_sketches",
            f"{BATCH_TIMESTAMP} timestamp, row_count long, sketch binary",
        )

        self.region_risk = OverwriteTable(
            root / "region_risk_average", "region string, average_risk_score double"
        )
        self.top_sales = OverwriteTable(
            root / "top_receiving_addresses_sales", SALE_SCHEMA
        )

    @property
    def layers(self) -> dict[str, BatchTable]:
        """The layers, keyed by the table names used in quality rules."""
        return {"raw": self.raw, "bronze": self.bronze, "silver": self.silver}


def _add_field(schema: StructType, name: str, data_type: str) -> StructType:
    return StructType(list(schema)).add(name, data_type)
