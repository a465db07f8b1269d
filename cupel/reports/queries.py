"""Report queries that run against a snapshot."""

from pyspark.sql import DataFrame, SparkSession

from cupel.layers.bronze import to_bronze
from cupel.layers.silver import to_silver
from cupel.reports import estimates, gold, history, incremental, regions, sales
from cupel.sources.snapshot import Snapshot, read_silver


def region_risk_average(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Publish the gold report of mean risk by region and return it, highest mean first."""
    snapshot = Snapshot(spark, sf_dir)
    return gold.publish_region_risk(snapshot.silver.read(), snapshot.restore())


def top_receiving_addresses_sales(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Publish the gold report of the top three receivers by latest sale amount and return it, largest first."""
    snapshot = Snapshot(spark, sf_dir)
    return gold.publish_top_sales(snapshot.silver.read(), snapshot.restore())


def gold_refresh(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run a full refresh of both gold reports and return the published rows."""
    snapshot = Snapshot(spark, sf_dir)
    return gold.refresh_gold(snapshot.silver.read(), snapshot.restore())


def raw_to_region_risk(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute regional risk directly from raw, casting, cleaning and aggregating in a single query plan."""
    return regions.region_risk(to_silver(to_bronze(Snapshot(spark, sf_dir).raw.read())))


def region_risk_incremental(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Initialise regional metrics from silver, add bronze batches after its watermark and republish the report."""
    snapshot = Snapshot(spark, sf_dir)
    warehouse = snapshot.restore()
    incremental.init_region_metrics(snapshot.silver.read_or_empty(), warehouse)
    return incremental.update_region_risk(
        snapshot.bronze,
        snapshot.bronze.batches_after(snapshot.silver.mark()),
        warehouse,
    )


def latest_sale_upsert(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Store silver's latest sales, upsert bronze batches after its watermark and return rows with merge outcomes."""
    snapshot = Snapshot(spark, sf_dir)
    table = snapshot.restore().latest_sales
    incremental.merge_latest_sales(table, snapshot.silver.read_or_empty())
    new_batches = snapshot.bronze.batches_after(snapshot.silver.mark())
    incremental.merge_latest_sales(table, to_silver(snapshot.bronze.read(new_batches)))
    return table.read_with_outcome()


def latest_sale_per_receiver(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each receiver's latest sale, by transaction time rather than upload time."""
    return sales.latest_sales(read_silver(spark, sf_dir))


def top_sales_per_region(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the top sales report for each region."""
    return sales.top_sales_by_region(read_silver(spark, sf_dir))


def region_risk_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Reconstruct the regional report as of each batch, since publishing overwrites earlier versions."""
    return history.region_risk_by_batch(read_silver(spark, sf_dir))


def top_sales_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Reconstruct the top sales report as of each batch, since publishing overwrites earlier versions."""
    return history.top_sales_by_batch(read_silver(spark, sf_dir))


def region_risk_repeat_bias(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measure the bias in each published mean caused by counting every duplicate and corrected transaction."""
    return regions.duplicate_bias(read_silver(spark, sf_dir))


def region_risk_daily(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return daily volume and risk per region, with a seven-day rolling mean to smooth low-volume days."""
    return regions.daily_region_risk(read_silver(spark, sf_dir))


def risk_segment_totals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build a cube of volume and risk over region, transaction type and age band for drill-down analysis."""
    return regions.segment_totals(read_silver(spark, sf_dir))


def approx_distinct_addresses(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate the number of distinct senders and receivers per region and day."""
    return estimates.daily_distinct_addresses(read_silver(spark, sf_dir))


def approx_address_growth(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Store a sketch of each batch's addresses and estimate distinct address growth from the sketches alone."""
    snapshot = Snapshot(spark, sf_dir)
    sketch_table = snapshot.restore().address_sketches
    estimates.sketch_new_batches(snapshot.silver, sketch_table)
    return estimates.address_growth(sketch_table.read())


def approx_region_quantiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate amount and risk score quantiles per region, as a basis for review thresholds."""
    return estimates.region_quantiles(read_silver(spark, sf_dir))


def approx_heavy_receivers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find heavy-hitter receivers (at least 0.5% of rows) without counting every receiver."""
    return estimates.find_heavy_hitter_receivers(read_silver(spark, sf_dir))
