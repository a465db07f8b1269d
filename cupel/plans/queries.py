"""End-to-end pipeline runs against a restored copy of a snapshot."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, array_compact, when

from cupel.operators.columns import column
from cupel.plans.daily import run_daily, run_ungated
from cupel.plans.rebuild import rebuild
from cupel.plans.removal import erase_addresses, withdraw_failed_batches
from cupel.plans.widening import load_with_extra_columns
from cupel.quality.audit import reporting_failure
from cupel.schema import TRANSACTIONS_SCHEMA
from cupel.session import create_small_df
from cupel.sources.snapshot import Snapshot, get_landing_folder

ERASED_ADDRESSES = (
    "0x09b6fb77018ffda7bada3b5903ee0bb1a0a1d29a",
    "0xe812022853feb7f232c1a2091bb4e9fe9fbbfd25",
)


def daily_increment(
    spark: SparkSession, sf_dir: str, *, enforce: bool = False
) -> DataFrame:
    """Run the daily pipeline from upload to audit and return its saved report, which is empty if no batch was new.

    With `enforce`, a failed audit raises `QualityFailure`, as it does in a scheduled run.
    """
    warehouse = Snapshot(spark, sf_dir).restore(
        "landing", "raw", "bronze", "silver", "quality_history"
    )
    reports = warehouse.quality_report
    existing_entries = reports.entries()
    with reporting_failure(reraise=enforce):
        run_daily(get_landing_folder(warehouse), warehouse)
    return reports.read(set(reports.entries()).difference(existing_entries))


def ungated_increment(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the lenient loaders on one upload and return their dedicated silver table, which starts out empty."""
    warehouse = Snapshot(spark, sf_dir).restore("landing", "raw")
    run_ungated(get_landing_folder(warehouse), warehouse)
    return warehouse.float_silver.read_or_empty()


def rebuild_from_landing(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rebuild an empty warehouse from the landing files alone and return the resulting gold reports."""
    warehouse = Snapshot(spark, sf_dir).restore("landing")
    return rebuild(get_landing_folder(warehouse), warehouse)


def landing_extra_columns_load(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load all landing files and return silver, with each row's non-null extra columns as name and value arrays."""
    warehouse = Snapshot(spark, sf_dir).restore("landing")
    extra_cols = load_with_extra_columns(get_landing_folder(warehouse), warehouse)
    names = array(*(when(column(name).isNotNull(), name) for name in extra_cols)).cast(
        "array<string>"
    )
    values = array(*map(column, extra_cols)).cast("array<string>")
    return warehouse.wide_silver.read().select(
        *TRANSACTIONS_SCHEMA.names,
        array_compact(names).alias("extra_names"),
        array_compact(values).alias("extra_values")
    )


def failed_batch_withdrawal(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quarantine individually failing batches to restore a passing audit, and return a summary of every batch."""
    return withdraw_failed_batches(Snapshot(spark, sf_dir).restore("bronze", "silver"))


def address_erasure(
    spark: SparkSession, sf_dir: str, addresses: Iterable[str] = ERASED_ADDRESSES
) -> DataFrame:
    """Apply an erasure request for `addresses` to all three layers and return the deleted row counts per batch."""
    warehouse = Snapshot(spark, sf_dir).restore("raw", "bronze", "silver")
    return erase_addresses(
        warehouse, create_small_df(spark, zip(addresses), "address string")
    )
