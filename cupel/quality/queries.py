"""Data quality checks and profiles that run on a snapshot.

When validation fails, an audit saves its report, logs the failure as an error and still returns its results. With
``enforce=True`` it raises `QualityFailure` instead of returning.
"""

from pyspark.sql import DataFrame, SparkSession

from cupel.operators.columns import union_all
from cupel.quality import accounting, profiles
from cupel.quality.audit import compare_with_history, reporting_failure, run_audit
from cupel.quality.publishing import publish_audited
from cupel.quality.rules import (
    BUILTIN_RULES,
    group_rules_by_table,
    load_custom_rules,
    evaluate_rules,
    find_violations,
)
from cupel.schema import QUALITY_REPORT_SCHEMA, BATCH_TIMESTAMP
from cupel.sources.snapshot import Snapshot, read_silver


def quality_audit(
    spark: SparkSession, sf_dir: str, *, enforce: bool = False
) -> DataFrame:
    """Validate bronze and silver against the built-in rules, append the report to the history and return it."""
    snapshot = Snapshot(spark, sf_dir)
    audit = run_audit(spark, snapshot.layers)
    report = audit.save(snapshot.restore("quality_history").quality_report)
    with reporting_failure(reraise=enforce):
        audit.enforce()
    return report


def custom_rule_audit(
    spark: SparkSession, sf_dir: str, *, enforce: bool = False
) -> DataFrame:
    """Validate the layers against the custom rules in `quality_rules`, save the report and return it."""
    snapshot = Snapshot(spark, sf_dir)
    audit = run_audit(
        spark, snapshot.layers, load_custom_rules(snapshot.table("quality_rules"))
    )
    report = audit.save(snapshot.restore().custom_rule_report)
    with reporting_failure(reraise=enforce):
        audit.enforce()
    return report.select("rule_id", *QUALITY_REPORT_SCHEMA.names).drop("data_execucao")


def quality_gate(
    spark: SparkSession, sf_dir: str, *, enforce: bool = False
) -> DataFrame:
    """Evaluate the custom rules and return one status per table, flagging those that should stop the run."""
    snapshot = Snapshot(spark, sf_dir)
    audit = run_audit(
        spark, snapshot.layers, load_custom_rules(snapshot.table("quality_rules"))
    )
    with reporting_failure(reraise=enforce):
        audit.enforce()
    return audit.verdicts()


def quality_change(
    spark: SparkSession, sf_dir: str, *, enforce: bool = False
) -> DataFrame:
    """Run an audit and compare each rule with its history to distinguish new failures from persistent ones."""
    snapshot = Snapshot(spark, sf_dir)
    audit = run_audit(spark, snapshot.layers)
    # Rule failures are expected in this report, so fail only when an unreadable table leaves it incomplete.
    with reporting_failure(reraise=enforce):
        if audit.unreadable:
            audit.enforce()
    return compare_with_history(audit, snapshot.quality_history())


def quality_by_batch(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Evaluate the built-in rules per batch, since a large table's overall error rate can mask one bad file."""
    layers = Snapshot(spark, sf_dir).layers
    results = [
        evaluate_rules(layers[table].read(), rules, per=[BATCH_TIMESTAMP])
        for table, rules in group_rules_by_table(BUILTIN_RULES).items()
    ]
    return union_all(results).select(
        BATCH_TIMESTAMP,
        "tabela",
        "coluna",
        "regra",
        "critical",
        "qtd_registros",
        "qtd_erros",
        "error_percent",
        "status",
    )


def quality_violation_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the bronze and silver rows that violate a built-in rule, once per violated rule."""
    layers = Snapshot(spark, sf_dir).layers
    return union_all(
        [
            find_violations(layers[table].read(), rules)
            for table, rules in group_rules_by_table(BUILTIN_RULES).items()
        ]
    )


def silver_publish_audited(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Publish the bronze batches that pass validation to an empty silver table and return every batch's result."""
    snapshot = Snapshot(spark, sf_dir)
    return publish_audited(snapshot.bronze, snapshot.restore())


def silver_stage_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the rows that silver cleaning drops from each bronze batch: duplicates, nulls and negative amounts."""
    return accounting.cleaning_counts(Snapshot(spark, sf_dir).bronze.read())


def layer_reconciliation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Reconcile batch row counts across raw, bronze and silver, flagging waiting, skipped or mismatched loads."""
    snapshot = Snapshot(spark, sf_dir)
    return accounting.reconcile(
        *(
            layer.read_or_empty()
            for layer in (snapshot.raw, snapshot.bronze, snapshot.silver)
        )
    )


def loader_differences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report how silver would change if the lenient loaders replaced the standard ones."""
    return accounting.compare_loaders(Snapshot(spark, sf_dir).raw.read())


def duplicate_conflicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return duplicate transactions in silver, distinguishing exact duplicates from those with conflicting values."""
    return accounting.repeated_transactions(read_silver(spark, sf_dir))


def cast_failure_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count each raw batch's timestamps and numbers that fail the bronze cast, with the most frequent failing value."""
    return profiles.cast_failures(Snapshot(spark, sf_dir).raw.read())


def mixed_instants_to_utc(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Parse each distinct raw timestamp to UTC, whether it is epoch seconds, epoch nanoseconds or a date string."""
    return profiles.profile_timestamp_formats(
        Snapshot(spark, sf_dir).raw.read(), "timestamp"
    )


def column_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the null count, distinct count and maximum string length of every bronze column, per batch."""
    return profiles.column_statistics(Snapshot(spark, sf_dir).bronze.read())


def spelling_variants(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the bronze values that differ only in case or padding and normalise to the same value in silver."""
    return profiles.find_spelling_variants(Snapshot(spark, sf_dir).bronze.read())


def late_arrival_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Profile the delay between transaction time and upload time for each silver batch."""
    return profiles.upload_delays(read_silver(spark, sf_dir))


def risk_score_drift(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measure each silver batch's risk score drift from all earlier batches, which can indicate a scoring change."""
    return profiles.score_drift(read_silver(spark, sf_dir))
