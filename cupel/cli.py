"""The command line: one command per job that a scheduler or an operator would start.

The exit status is 0 on success, 3 if the data failed its audit, and 1 on any other error.
"""

import argparse
import importlib
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from cupel.functions.text import strip
from cupel.intake import inspection, loading
from cupel.layers import promotion
from cupel.plans import daily, rebuild, removal, resumable, widening
from cupel.quality.audit import QualityFailure, reported_failures, run_audit
from cupel.quality.publishing import publish_audited
from cupel.quality.rules import load_custom_rules
from cupel.reports import gold
from cupel.session import build_session
from cupel.sources import catalog
from cupel.sources.landing import LandingFolder
from cupel.sources.location import Location
from cupel.sources.multiline import MultilineLandingFolder
from cupel.sources.warehouse import Warehouse
from cupel.streaming import dedup, reports, senders
from cupel.streaming.job import StreamJob, read_transaction_stream
from cupel.streaming.landing import landing_to_silver

log = logging.getLogger(__name__)

AUDIT_FAILED = 3

_ROWS_SHOWN = 50

_PATH_ARG_HELP = {
    "landing": "the folder that receives the CSV files",
    "warehouse": "the folder that holds the tables",
    "snapshot": "a folder of exported tables, or a warehouse; it is only read",
    "feed": "the folder in which Parquet files of transactions appear",
    "folder": "the folder for the job's checkpoint and results",
}

_QUERY_PACKAGES = (
    "intake",
    "layers",
    "plans",
    "quality",
    "reports",
    "fraud",
    "graph",
    "models",
    "streaming",
)

# Command -> (help text, job that takes a landing folder and a warehouse).
LANDING_JOBS: dict[str, tuple[str, Callable[[LandingFolder, Warehouse], object]]] = {
    "ungated": ("take the next upload through the lenient loaders", daily.run_ungated),
    "increment": (
        "take the next upload and all waiting batches to silver, resumably",
        resumable.run_increment,
    ),
    "resume": (
        "finish an interrupted increment and load nothing further",
        resumable.finish_run,
    ),
    "rebuild": (
        "derive all layers and reports from the landing files again",
        rebuild.rebuild,
    ),
    "load-raw": (
        "append the next upload to raw",
        lambda landing, w: loading.load_next_batch(landing, w.raw),
    ),
    "load-backlog": (
        "append all waiting uploads to raw",
        lambda landing, w: loading.load_backlog(landing, w.raw),
    ),
    "load-multiline": (
        "append all waiting uploads to raw, reading quoted line breaks",
        lambda landing, w: loading.load_backlog(
            MultilineLandingFolder(w.spark, landing.location), w.raw
        ),
    ),
    "load-wide": (
        "take all new uploads to silver with their undeclared columns",
        widening.load_with_extra_columns,
    ),
    "queue": (
        "show each file's place in the load queue",
        lambda landing, w: inspection.get_load_queue(landing, w.raw),
    ),
    "check-files": (
        "count each file's malformed lines",
        lambda landing, _: inspection.check_strict_parsing(landing),
    ),
    "check-quotes": (
        "count each file's unbalanced quotes",
        lambda landing, _: inspection.check_quotes(landing),
    ),
    "check-headers": (
        "show how headers have drifted",
        lambda landing, _: inspection.detect_header_drift(landing),
    ),
}

# Command -> (help text, job that takes a warehouse).
WAREHOUSE_JOBS: dict[str, tuple[str, Callable[[Warehouse], object]]] = {
    "load-bronze": (
        "type the newest raw batch",
        lambda w: promotion.load_bronze(w.raw, w.bronze),
    ),
    "catch-up-bronze": (
        "type all raw batches after bronze's mark",
        lambda w: promotion.catch_up_bronze(w.raw, w.bronze),
    ),
    "load-silver": (
        "clean the newest bronze batch",
        lambda w: promotion.load_silver(w.bronze, w.silver),
    ),
    "backfill-silver": (
        "clean all batches that silver lacks",
        lambda w: promotion.backfill_silver(w.bronze, w.silver),
    ),
    "redo-silver": (
        "clean all of bronze again",
        lambda w: promotion.replace_silver_batches(w.bronze, w.silver),
    ),
    "quarantine": (
        "clean all of bronze again, keeping the removed rows",
        lambda w: promotion.clean_with_quarantine(w.bronze, w.silver, w.rejected_rows),
    ),
    "publish-audited": (
        "add to silver only the batches that pass",
        lambda w: publish_audited(w.bronze, w),
    ),
    "withdraw": (
        "move the batches that fail on their own to quarantine",
        removal.withdraw_failed_batches,
    ),
    "gold": (
        "publish both gold reports",
        lambda w: gold.refresh_gold(w.silver.read(), w),
    ),
    "region-risk": (
        "publish the regional risk report",
        lambda w: gold.publish_region_risk(w.silver.read(), w),
    ),
    "top-sales": (
        "publish the top sales report",
        lambda w: gold.publish_top_sales(w.silver.read(), w),
    ),
}

_STREAMS: dict[str, Callable[[DataFrame, Location], StreamJob]] = {
    "dedup": dedup.unique_transactions,
    "region-risk": reports.running_region_risk,
    "top-sales": reports.running_top_sales,
    "audit": reports.running_audit,
    "hourly-risk": reports.running_hourly_risk,
    "sessions": senders.sender_sessions,
    "region-switches": senders.region_switch_alerts,
}


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions of the `queries` modules, keyed by name."""
    modules = [
        importlib.import_module(f"cupel.{package}.queries")
        for package in _QUERY_PACKAGES
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def main(argv: Sequence[str] | None = None) -> int:
    args = _build_parser().parse_args(argv)
    if args.command == "queries":
        for name, function in discover_queries().items():
            print(f"{name}: {inspect.getdoc(function).splitlines()[0]}")
        return 0

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("cupel").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session(f"cupel {args.command}")
    try:
        with reported_failures() as failures:
            result = args.run(spark, args)
    except QualityFailure as exc:
        log.error("the audit failed: %s", exc)
        return AUDIT_FAILED
    if isinstance(result, DataFrame) and args.output:
        result.write.parquet(args.output)
    elif isinstance(result, DataFrame):
        result.show(_ROWS_SHOWN, truncate=44)
    if failures and args.command == "query":
        return AUDIT_FAILED
    log.info("%s succeeded", args.command)
    return 0


def _landing_job(spark: SparkSession, args: argparse.Namespace) -> object:
    _, job = LANDING_JOBS[args.command]
    return job(LandingFolder(spark, args.landing), Warehouse(spark, args.warehouse))


def _warehouse_job(spark: SparkSession, args: argparse.Namespace) -> object:
    _, job = WAREHOUSE_JOBS[args.command]
    return job(Warehouse(spark, args.warehouse))


def _daily(spark: SparkSession, args: argparse.Namespace) -> DataFrame | None:
    landing = LandingFolder(spark, args.landing)
    warehouse = Warehouse(spark, args.warehouse)
    audit = daily.run_daily(landing, warehouse, args.retry_after)
    return warehouse.quality_report.read([audit.run_at]) if audit else None


def _audit(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    warehouse = Warehouse(spark, args.warehouse)
    if args.rules is None:
        audit = run_audit(spark, warehouse.layers)
        report_table = warehouse.quality_report
    else:
        rules = load_custom_rules(spark.read.parquet(args.rules))
        audit = run_audit(spark, warehouse.layers, rules)
        report_table = warehouse.custom_rule_report
    report_df = audit.save(report_table)
    audit.enforce()
    return report_df


def _erase(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    addresses_df = spark.read.text(args.addresses).filter(strip(col("value")) != "")
    return removal.erase_addresses(Warehouse(spark, args.warehouse), addresses_df)


def _register(spark: SparkSession, args: argparse.Namespace) -> None:
    log.info(
        "registered %s",
        ", ".join(catalog.register(Warehouse(spark, args.warehouse), args.database)),
    )


def _watch(spark: SparkSession, args: argparse.Namespace) -> None:
    job = landing_to_silver(
        LandingFolder(spark, args.landing), Warehouse(spark, args.warehouse)
    )
    _execute_stream_job(job, args.every)


def _stream(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    stream_df = read_transaction_stream(Location(spark, args.feed))
    job = _STREAMS[args.name](stream_df, Location(spark, args.folder))
    _execute_stream_job(job, args.every)
    return job.result()


def _execute_stream_job(job: StreamJob, trigger_interval: str | None) -> None:
    if trigger_interval:
        job.start(processingTime=trigger_interval).awaitTermination()
    else:
        job.catch_up()


def _query(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return discover_queries()[args.name](spark, args.snapshot)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="cupel", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")

    def add_command(
        name: str, summary: str, handler: Callable, *path_args: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(run=handler)
        for path_arg in path_args:
            subparser.add_argument(
                f"--{path_arg}", required=True, help=_PATH_ARG_HELP[path_arg]
            )
        subparser.add_argument(
            "--output",
            help="a new folder for all result rows, if any; otherwise the first are shown",
        )
        return subparser

    daily_parser = add_command(
        "daily",
        "load the next upload, promote it if new, and audit",
        _daily,
        "landing",
        "warehouse",
    )
    daily_parser.add_argument(
        "--retry-after",
        type=float,
        default=300,
        help="seconds before a failed stage is retried",
    )
    for name, (summary, _) in LANDING_JOBS.items():
        add_command(name, summary, _landing_job, "landing", "warehouse")
    for name, (summary, _) in WAREHOUSE_JOBS.items():
        add_command(name, summary, _warehouse_job, "warehouse")
    audit_parser = add_command(
        "audit", "check the layers and save the report", _audit, "warehouse"
    )
    audit_parser.add_argument(
        "--rules", help="a Parquet table of rules to check instead of the standing ones"
    )
    erase_parser = add_command(
        "erase",
        "remove the transactions of some addresses from all layers",
        _erase,
        "warehouse",
    )
    erase_parser.add_argument(
        "--addresses", required=True, help="a text file with one address per line"
    )
    register_parser = add_command(
        "register", "list the tables in the SQL catalog", _register, "warehouse"
    )
    register_parser.add_argument("--database", required=True)

    watch_parser = add_command(
        "watch", "stream new landing files to silver", _watch, "landing", "warehouse"
    )
    stream_parser = add_command(
        "stream",
        "run a streaming job on a feed of transactions",
        _stream,
        "feed",
        "folder",
    )
    stream_parser.add_argument("name", choices=_STREAMS)
    for subparser in (watch_parser, stream_parser):
        subparser.add_argument(
            "--every",
            help="keep looking at this interval, such as '1 minute'; otherwise catch up",
        )

    subparsers.add_parser("queries", help="list the queries that run on a snapshot")
    query_parser = add_command(
        "query", "run one query on a snapshot", _query, "snapshot"
    )
    query_parser.add_argument("name", choices=discover_queries(), metavar="NAME")
    return parser
