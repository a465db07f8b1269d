"""Write-audit-publish: each batch is validated independently and published to silver only if it passes."""

import time

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, unix_micros

from cupel.layers.silver import to_silver
from cupel.quality.rules import CRITICAL_TOLERANCE, within_tolerance
from cupel.schema import AMOUNT, SCORE, BATCH_TIMESTAMP, TIME
from cupel.sources.scratch import scratch_space
from cupel.sources.tables import Layer, list_batches
from cupel.sources.warehouse import Warehouse


def batch_verdicts(bronze: DataFrame, cleaned: DataFrame) -> DataFrame:
    """Check each batch against the critical built-in rules that cleaning does not already guarantee."""
    bronze_counts = bronze.groupBy(BATCH_TIMESTAMP).agg(
        count("*").alias("bronze_rows"),
        count_if(col(TIME).isNull()).alias("null_times"),
        count_if(col(AMOUNT).isNull()).alias("null_amounts"),
    )
    cleaned_counts = cleaned.groupBy(BATCH_TIMESTAMP).agg(
        count("*").alias("clean_rows"),
        count_if(col(SCORE).isNull()).alias("null_scores"),
    )
    passes = (
        within_tolerance(col("null_times"), col("bronze_rows"), CRITICAL_TOLERANCE)
        & within_tolerance(col("null_amounts"), col("bronze_rows"), CRITICAL_TOLERANCE)
        & within_tolerance(col("null_scores"), col("clean_rows"), CRITICAL_TOLERANCE)
    )
    counts = bronze_counts.join(cleaned_counts, BATCH_TIMESTAMP, "left").fillna(0)
    return counts.select(
        BATCH_TIMESTAMP,
        "bronze_rows",
        "clean_rows",
        "null_times",
        "null_amounts",
        "null_scores",
        passes.alias("published"),
    )


def publish_audited(bronze: Layer, warehouse: Warehouse) -> DataFrame:
    """Audit the bronze batches not yet in silver, publish those that pass and quarantine failing batches in full.

    A quarantined batch is audited again on the next run and removed from `held_batches` once it is repaired and passes.
    Returns the saved audit results for this run.
    """
    pending_batches = set(bronze.batches()).difference(warehouse.silver.batches())
    pending_df = bronze.read(pending_batches)
    run_at = time.time_ns() // 1000
    with scratch_space(warehouse.spark) as scratch:
        staged_df = scratch.save(to_silver(pending_df)).rows
        warehouse.batch_verdicts.append(
            batch_verdicts(pending_df, staged_df), entry=run_at
        )
        audit_results = warehouse.batch_verdicts.read([run_at])
        passing_batches = list_batches(
            audit_results.filter("published"), BATCH_TIMESTAMP
        )
        warehouse.held_batches.write(
            bronze.read(pending_batches.difference(passing_batches)), pending_batches
        )
        warehouse.silver.write(
            staged_df.filter(unix_micros(BATCH_TIMESTAMP).isin(passing_batches)),
            passing_batches,
        )
    return audit_results
