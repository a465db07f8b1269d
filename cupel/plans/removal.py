"""Data removal: quarantine batches that fail their audit and erase the transactions of given addresses."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, lit, unix_micros

from cupel.functions.text import normalized
from cupel.operators.columns import union_all
from cupel.quality.audit import run_audit
from cupel.quality.rules import BUILTIN_RULES, group_rules_by_table, evaluate_rules
from cupel.reports.gold import refresh_gold
from cupel.schema import RECEIVER, SENDER, BATCH_TIMESTAMP
from cupel.session import run_concurrently, create_small_df
from cupel.sources.scratch import keep
from cupel.sources.tables import BatchTable, list_batches
from cupel.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

_ADDRESS_COLUMNS = {
    "raw": ("sending_address", "receiving_address"),
    "bronze": (SENDER, RECEIVER),
    "silver": (SENDER, RECEIVER),
}


class ErasureIncomplete(Exception):
    """Raised when erased rows are no longer visible to readers but may remain in superseded folders of earlier runs."""

    def __init__(self, folders: list[str]):
        super().__init__(
            "delete these superseded folders to finish the erasure: "
            + " ".join(folders)
        )
        self.folders = folders


def withdraw_failed_batches(warehouse: Warehouse) -> DataFrame:
    """Move entire batches that individually fail a critical rule from bronze and silver to quarantine.

    Audits the remaining data, republishes both reports, and returns each batch's validation result and row counts.
    Batches are copied before removal and validated from that copy on later runs, so an interrupted run is safe to retry.
    """
    table_pairs = {
        name: (warehouse.layers[name], quarantine)
        for name, quarantine in warehouse.quarantines.items()
    }
    critical_rules = group_rules_by_table(
        rule for rule in BUILTIN_RULES if rule.critical
    )

    def validate_batches(name: str) -> DataFrame:
        layer, quarantine = table_pairs[name]
        layer.create()
        df = layer.read().union(
            quarantine.read(set(quarantine.batches()).difference(layer.batches()))
        )
        return evaluate_rules(df, critical_rules[name], per=[BATCH_TIMESTAMP])

    failure_count = count_if(col("status") == "FAIL").alias("failed_rules")
    failure_counts_df = (
        union_all([validate_batches(name) for name in table_pairs])
        .groupBy(BATCH_TIMESTAMP)
        .agg(failure_count)
    )
    batch_status_df = keep(
        failure_counts_df.withColumn("withdrawn", col("failed_rules") > 0)
    ).rows
    failed_batches = set(
        list_batches(batch_status_df.filter("withdrawn"), BATCH_TIMESTAMP)
    )

    def quarantine_batches(name: str) -> None:
        layer, quarantine = table_pairs[name]
        batches_to_move = failed_batches.intersection(layer.batches())
        quarantine.write(layer.read(batches_to_move), batches_to_move)
        layer.empty(batches_to_move)

    run_concurrently(warehouse.spark, quarantine_batches, table_pairs)
    run_audit(warehouse.spark, warehouse.layers).save(warehouse.quality_report)
    refresh_gold(warehouse.silver.read(), warehouse)

    tables_by_metric = {
        f"{name}_rows": layer for name, (layer, _) in table_pairs.items()
    }
    tables_by_metric |= {
        f"quarantined_{name}_rows": quarantine
        for name, (_, quarantine) in table_pairs.items()
    }
    combined_df = union_all(
        [
            table.read().select(BATCH_TIMESTAMP, lit(name).alias("table"))
            for name, table in tables_by_metric.items()
        ]
    )
    row_counts_df = combined_df.groupBy(BATCH_TIMESTAMP).agg(
        *(count_if(col("table") == name).alias(name) for name in tables_by_metric)
    )
    return batch_status_df.join(row_counts_df, BATCH_TIMESTAMP)


def erase_addresses(warehouse: Warehouse, addresses_df: DataFrame) -> DataFrame:
    """Delete transactions sent from or to the given addresses in raw, bronze and silver, and republish the reports.

    `addresses_df` has one string column and any number of rows; matching ignores case and surrounding whitespace.
    Only batches with a match are rewritten. Returns each batch's row counts before and after. An interrupted run is
    safe to retry.

    Superseded files are also deleted if this `warehouse` instance wrote them. Those from earlier runs are never deleted
    here: `ErasureIncomplete` lists them once all other work is done. Quarantine and other derived tables are not scanned.
    """
    erasure_df = (
        addresses_df.toDF("address")
        .select(normalized(col("address")).alias("_listed"))
        .dropna()
        .distinct()
    )
    layers = warehouse.layers
    counts_before = run_concurrently(
        warehouse.spark,
        lambda name: _erase_from_layer(layers[name], name, erasure_df),
        layers,
    )
    refresh_gold(warehouse.silver.read(), warehouse)
    tables = [*layers.values(), warehouse.region_risk, warehouse.top_sales]
    if remaining_folders := [
        folder.path for table in tables for folder in table.discard_own_superseded()
    ]:
        raise ErasureIncomplete(remaining_folders)

    before_records = [
        (name, *entry)
        for name, batch_counts in zip(layers, counts_before, strict=True)
        for entry in batch_counts.items()
    ]
    after_dfs = [
        _batch_sizes(layer.read(), layer).withColumn("layer", lit(name))
        for name, layer in layers.items()
    ]
    return (
        create_small_df(
            warehouse.spark,
            before_records,
            "layer string, batch long, rows_before long",
        )
        .join(union_all(after_dfs), ["layer", "batch"], "left")
        .fillna({"count": 0})
        .selectExpr(
            "layer",
            "timestamp_micros(batch) AS batch_stamp",
            "rows_before",
            "rows_before - count AS rows_erased",
            "count AS rows_after",
        )
    )


def _erase_from_layer(
    layer: BatchTable, layer_name: str, erasure_df: DataFrame
) -> dict[int, int]:
    """Rewrite the affected batches without the matching rows and return every batch's original row count."""

    def exclude_addresses(df: DataFrame) -> DataFrame:
        for address_col in _ADDRESS_COLUMNS[layer_name]:
            df = df.join(
                erasure_df, normalized(col(address_col)) == col("_listed"), "anti"
            )
        return df

    layer.create()
    counts_before, counts_after = (
        dict(_batch_sizes(df, layer).collect())
        for df in (layer.read(), exclude_addresses(layer.read()))
    )
    affected_batches = [
        batch
        for batch, row_count in counts_before.items()
        if counts_after.get(batch) != row_count
    ]
    layer.write(exclude_addresses(layer.read(affected_batches)), affected_batches)
    log.info(
        "%s lost %d rows in %d batches",
        layer_name,
        sum(counts_before.values()) - sum(counts_after.values()),
        len(affected_batches),
    )
    return counts_before


def _batch_sizes(df: DataFrame, layer: BatchTable) -> DataFrame:
    return df.groupBy(unix_micros(layer.stamp).alias("batch")).count()
