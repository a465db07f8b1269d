"""Run the streaming jobs by replaying a snapshot.

The data is replayed in upload order, in several increments. After each one the job resumes from its checkpoint,
processes the available data and stops. Each query returns the job's final output.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from cupel.schema import (
    AMOUNT,
    CATEGORY,
    KEY,
    RECEIVER,
    REGION,
    SCORE,
    SENDER,
    TIME,
    TRANSACTIONS_SCHEMA,
    TYPE,
)
from cupel.sources.location import Location
from cupel.sources.scratch import new_folder
from cupel.sources.snapshot import Snapshot, get_landing_folder, replay
from cupel.sources.tables import Layer
from cupel.streaming import reports, senders
from cupel.streaming.dedup import unique_transactions
from cupel.streaming.job import StreamJob, read_transaction_stream
from cupel.streaming.landing import landing_to_silver


def stream_landing_to_silver(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Ingest landing files into empty layers as they arrive, and return the resulting silver table."""
    snapshot = Snapshot(spark, sf_dir)
    warehouse = snapshot.restore()
    landing = get_landing_folder(warehouse)
    for _ in snapshot.replay_landing(landing, increments=2):
        landing_to_silver(landing, warehouse).catch_up()
    return warehouse.silver.read_or_empty()


def stream_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deduplicate the bronze stream across all batches, emitting each valid transaction exactly once."""
    return _replay_as_stream(
        unique_transactions, Snapshot(spark, sf_dir).bronze, TRANSACTIONS_SCHEMA.names
    )


def stream_region_risk(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the regional risk report, with row counts, incrementally from the silver stream."""
    return _replay_as_stream(
        reports.running_region_risk, Snapshot(spark, sf_dir).silver, [REGION, SCORE]
    )


def stream_top_sales(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the top sales report from the silver stream, using event time rather than arrival order."""
    return _replay_as_stream(
        reports.running_top_sales,
        Snapshot(spark, sf_dir).silver,
        [TIME, RECEIVER, AMOUNT, TYPE],
    )


def stream_quality_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Evaluate the built-in silver quality rules incrementally, so their status is available without a full scan."""
    return _replay_as_stream(
        reports.running_audit,
        Snapshot(spark, sf_dir).silver,
        [*KEY, AMOUNT, REGION, SCORE],
    )


def stream_hourly_risk(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Aggregate hourly volume and risk by region. Late rows update the hour of their event time."""
    return _replay_as_stream(
        reports.running_hourly_risk,
        Snapshot(spark, sf_dir).silver,
        [TIME, AMOUNT, REGION, SCORE, CATEGORY],
    )


def stream_sender_sessions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sessionize each sender's transactions. A session ends after more than 30 minutes of inactivity."""
    return _replay_as_stream(
        senders.sender_sessions, Snapshot(spark, sf_dir).silver, [TIME, SENDER, AMOUNT]
    )


def stream_region_switch_alerts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Detect impossible travel: senders that appear in two different regions at most ten minutes apart."""
    return _replay_as_stream(
        senders.region_switch_alerts,
        Snapshot(spark, sf_dir).silver,
        [TIME, SENDER, REGION],
    )


def _replay_as_stream(
    build_job: Callable[[DataFrame, Location], StreamJob],
    layer: Layer,
    columns: Sequence[str],
) -> DataFrame:
    """Run a streaming job over all rows of `layer`, copying only the required `columns` to its source folder."""
    folder = new_folder(layer.location.spark, "stream")
    source = folder / "feed"
    source.make_folder()
    job = build_job(read_transaction_stream(source, columns), folder)
    for _ in replay(layer, columns, source, increments=3):
        job.catch_up()
    return job.result()
