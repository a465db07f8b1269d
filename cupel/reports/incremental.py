"""Update gold metrics incrementally, so that cost scales with the new batches rather than the full history."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when

from cupel.layers.silver import to_silver
from cupel.operators.upsert import upsert
from cupel.reports.measures import (
    mean_from_partials,
    row_count,
    score_partial_aggregates,
)
from cupel.reports.sales import latest_sales
from cupel.schema import REGION, BATCH_TIMESTAMP
from cupel.sources.keyed import KeyedTable
from cupel.sources.tables import Layer, list_batches
from cupel.sources.warehouse import Warehouse


def init_region_metrics(silver: DataFrame, warehouse: Warehouse) -> None:
    """Overwrite the metrics with `silver`'s aggregates per batch and region, which also track processed batches."""
    warehouse.region_figures.replace(_aggregate_batch_metrics(silver, added=False))


def update_region_risk(
    bronze: Layer, batches: Iterable[int], warehouse: Warehouse
) -> DataFrame:
    """Clean any unprocessed `batches`, add them to the stored metrics and republish the regional report.

    Returns each region's totals; `new_rows` counts the rows added since `init_region_metrics`.
    """
    metrics_table = warehouse.region_figures
    if pending_batches := set(batches).difference(
        list_batches(metrics_table.read(), BATCH_TIMESTAMP)
    ):
        metrics_table.put(
            _aggregate_batch_metrics(
                to_silver(bronze.read(pending_batches)), added=True
            )
        )
    totals_df = (
        metrics_table.read()
        .groupBy("region")
        .agg(
            F.sum("row_count").alias("row_count"),
            F.sum(when(col("added"), col("row_count")).otherwise(0)).alias("new_rows"),
            F.sum("scored_rows").alias("scored_rows"),
            mean_from_partials().alias("average_risk_score"),
        )
    )
    warehouse.region_risk.replace(totals_df.select("region", "average_risk_score"))
    return totals_df


def merge_latest_sales(table: KeyedTable, silver: DataFrame) -> None:
    """Upsert each receiver's latest sale from `silver`. A late-arriving sale never overwrites a newer one."""

    def recency_key(sale: Column) -> Column:
        return struct(sale["date_hour_transaction"], sale["value"])

    def upsert_if_newer(target_df: DataFrame, source_df: DataFrame) -> DataFrame:
        return upsert(
            target_df,
            source_df,
            ["address_receiver"],
            lambda new, old: recency_key(new) > recency_key(old),
        )

    table.merge(latest_sales(silver), upsert_if_newer)


def _aggregate_batch_metrics(silver: DataFrame, *, added: bool) -> DataFrame:
    partials_df = silver.groupBy(BATCH_TIMESTAMP, col(REGION).alias("region")).agg(
        row_count(), *score_partial_aggregates()
    )
    return partials_df.withColumn("added", lit(added))
