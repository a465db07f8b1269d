"""Ingestion jobs that run on a snapshot. Each first restores the snapshot's landing files to a real folder."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from cupel.intake import inspection, loading
from cupel.sources.snapshot import Snapshot, get_landing_folder

WATCHED_FILES = (
    "exports/2025-03-11/transactions.csv",
    "partners/north/DAILY_0311.CSV",
    "partners/north/daily_0311.csv",
)


def raw_load(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load the next pending batch into raw and return its rows. Files with the same upload time form one batch."""
    warehouse = Snapshot(spark, sf_dir).restore("landing", "raw")
    return warehouse.raw.read(
        loading.load_next_batch(get_landing_folder(warehouse), warehouse.raw).batches
    )


def landing_backlog_load(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load all pending batches into raw at once, e.g. after an outage, and return the new rows."""
    warehouse = Snapshot(spark, sf_dir).restore("landing", "raw")
    return warehouse.raw.read(
        loading.load_backlog(get_landing_folder(warehouse), warehouse.raw).batches
    )


def landing_csv_read(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Read all landing CSV rows as strings with their file path and upload time, matching header names exactly."""
    landing = Snapshot(spark, sf_dir).restore_landing()
    return landing.read(landing.csv_files())


def landing_clean_headers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Read all landing CSV rows, normalizing case, whitespace and punctuation in hand-typed header names."""
    landing = Snapshot(spark, sf_dir).restore_landing()
    return landing.read(landing.csv_files(), clean_headers=True)


def landing_queue(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each landing CSV file's load state (empty, pending, loaded or missed) and queue position."""
    snapshot = Snapshot(spark, sf_dir)
    return inspection.get_load_queue(snapshot.restore_landing(), snapshot.raw)


def landing_file_time(
    spark: SparkSession, sf_dir: str, paths: Iterable[str] = WATCHED_FILES
) -> DataFrame:
    """Report whether and when the given files arrived, based on the folder listing."""
    return inspection.get_file_upload_times(
        Snapshot(spark, sf_dir).restore_landing(headers_only=True), paths
    )


def landing_strict_check(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count each landing CSV file's ragged rows, invalid timestamps and missing columns, to report to its provider."""
    return inspection.check_strict_parsing(Snapshot(spark, sf_dir).restore_landing())


def landing_quote_check(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count each landing CSV file's lines with unbalanced quotes, to see which files need the multi-line load."""
    return inspection.check_quotes(Snapshot(spark, sf_dir).restore_landing())


def null_token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count null tokens per column in the landing files, before the raw load converts them all to null."""
    return inspection.count_null_tokens(Snapshot(spark, sf_dir).restore_landing())


def landing_header_drift(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report missing, misspelled and extra columns in each landing file, which the load silently ignores."""
    return inspection.detect_header_drift(Snapshot(spark, sf_dir).restore_landing())
