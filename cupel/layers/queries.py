"""Layer loads that run against a snapshot. Each writes to an isolated warehouse and returns the stored result."""

from pyspark.sql import DataFrame, SparkSession

from cupel.layers import promotion
from cupel.layers.current import merge_transactions
from cupel.layers.recovery import recover_timestamps
from cupel.layers.silver import newest_copies, to_silver
from cupel.sources.snapshot import Snapshot, read_silver


def bronze_load(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cast and rename the latest raw batch into bronze, keeping every row; unparseable values become null."""
    snapshot = Snapshot(spark, sf_dir)
    bronze = snapshot.restore().bronze
    return bronze.read(promotion.load_bronze(snapshot.raw, bronze).batches)


def bronze_load_float(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load the latest raw batch with double measures, preserving fractional timestamps and placeholder regions."""
    snapshot = Snapshot(spark, sf_dir)
    bronze = snapshot.restore().float_bronze
    return bronze.read(promotion.load_float_bronze(snapshot.raw, bronze).batches)


def bronze_catch_up(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load all pending raw batches into bronze and return the new rows."""
    snapshot = Snapshot(spark, sf_dir)
    bronze = snapshot.restore("bronze").bronze
    return bronze.read(promotion.catch_up_bronze(snapshot.raw, bronze).batches)


def silver_load(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load the latest bronze batch into silver with one valid row per transaction and normalized text."""
    snapshot = Snapshot(spark, sf_dir)
    silver = snapshot.restore().silver
    return silver.read(promotion.load_silver(snapshot.bronze, silver).batches)


def silver_load_any_schema(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load the latest bronze batch into silver, allowing extra columns; only a region of exactly '0' becomes null."""
    snapshot = Snapshot(spark, sf_dir)
    silver = snapshot.restore().silver
    return silver.read(
        promotion.load_silver_inferred_schema(snapshot.bronze, silver).batches
    )


def silver_backfill(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Backfill every bronze batch missing from silver, regardless of age, and return the new rows."""
    snapshot = Snapshot(spark, sf_dir)
    silver = snapshot.restore("silver").silver
    return silver.read(promotion.backfill_silver(snapshot.bronze, silver).batches)


def silver_batch_replace(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Reprocess the batches still in bronze into silver, and return before and after metrics for every batch."""
    snapshot = Snapshot(spark, sf_dir)
    return promotion.replace_silver_batches(
        snapshot.bronze, snapshot.restore("silver").silver
    )


def silver_quarantine(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load all of bronze into silver and return the quarantined rows with their rejection reasons."""
    snapshot = Snapshot(spark, sf_dir)
    warehouse = snapshot.restore()
    promotion.clean_with_quarantine(
        snapshot.bronze, warehouse.silver, warehouse.rejected_rows
    )
    return warehouse.rejected_rows.read()


def silver_upsert(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the current transactions from silver, upsert bronze's corrections, and return each row with its outcome."""
    snapshot = Snapshot(spark, sf_dir)
    target = snapshot.restore().current_transactions
    merge_transactions(target, snapshot.silver.read_or_empty())
    merge_transactions(target, to_silver(snapshot.bronze.read_or_empty()))
    return target.read_with_outcome()


def silver_global_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the latest record for each transaction, with its number of copies in silver."""
    return newest_copies(read_silver(spark, sf_dir), count_as="copies")


def silver_time_recovery(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Recover valid transactions dropped only because their timestamp is a date, a fraction or in a sub-second unit."""
    return recover_timestamps(Snapshot(spark, sf_dir).raw.read())


def new_batch_gate(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report to a scheduler whether bronze and silver have pending batches, and the size of each backlog."""
    return promotion.get_backlog(Snapshot(spark, sf_dir).layers)
