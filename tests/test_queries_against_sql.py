"""Compare every query that can be expressed in SQL with its reference SQL, executed in DuckDB."""

import pytest

from cupel.cli import discover_queries
from cupel.fraud import queries as fraud
from cupel.fraud import sql as fraud_sql
from cupel.graph import queries as graph
from cupel.graph import sql as graph_sql
from cupel.intake import queries as intake
from cupel.intake import sql as intake_sql
from cupel.layers import queries as layers
from cupel.layers import sql as layers_sql
from cupel.plans import queries as plans
from cupel.plans import sql as plans_sql
from cupel.quality import queries as quality
from cupel.quality import sql as quality_sql
from cupel.reports import queries as reports
from cupel.reports import sql as reports_sql
from cupel.streaming import queries as streaming
from cupel.streaming import sql as streaming_sql
from tests.support import assert_same_rows, run_sql

STATEMENTS = {
    intake.raw_load: intake_sql.NEXT_UPLOAD,
    intake.landing_backlog_load: intake_sql.PENDING_UPLOADS,
    intake.landing_csv_read: intake_sql.LANDING_ROWS,
    intake.landing_clean_headers: intake_sql.LANDING_ROWS_BY_CLEAN_HEADERS,
    intake.landing_queue: intake_sql.LOAD_QUEUE,
    intake.landing_file_time: intake_sql.FILE_UPLOAD_TIMES,
    intake.landing_strict_check: intake_sql.STRICT_CHECK,
    intake.null_token_counts: intake_sql.NULL_TOKEN_USAGE,
    intake.landing_header_drift: intake_sql.HEADER_DRIFT,
    intake.landing_quote_check: intake_sql.QUOTE_CHECK,
    layers.bronze_load: layers_sql.LATEST_BATCH_TYPED,
    layers.bronze_load_float: layers_sql.LATEST_BATCH_TYPED_AS_FLOATS,
    layers.bronze_catch_up: layers_sql.PENDING_BATCHES_TYPED,
    layers.silver_load: layers_sql.LATEST_BATCH_CLEANED,
    layers.silver_load_any_schema: layers_sql.LATEST_BATCH_CLEANED_LENIENTLY,
    layers.silver_backfill: layers_sql.MISSING_BATCHES_CLEANED,
    layers.silver_batch_replace: layers_sql.REPLACED_BATCHES,
    layers.silver_quarantine: layers_sql.REJECTED_ROWS,
    layers.silver_upsert: layers_sql.CURRENT_TRANSACTIONS,
    layers.silver_global_dedup: layers_sql.LATEST_RECORDS,
    layers.silver_time_recovery: layers_sql.RECOVERED_TRANSACTIONS,
    layers.new_batch_gate: layers_sql.BACKLOG,
    plans.ungated_increment: plans_sql.SILVER_AFTER_UNGATED_RUN,
    plans.rebuild_from_landing: plans_sql.GOLD_FROM_LANDING,
    plans.failed_batch_withdrawal: plans_sql.WITHDRAWN_BATCHES,
    plans.address_erasure: plans_sql.ERASED_ROW_COUNTS,
    quality.quality_change: quality_sql.CHANGE_SINCE_LAST_AUDIT,
    quality.quality_by_batch: quality_sql.RULES_BY_BATCH,
    quality.quality_violation_rows: quality_sql.VIOLATING_ROWS,
    quality.silver_publish_audited: quality_sql.BATCH_VERDICTS,
    quality.silver_stage_counts: quality_sql.CLEANING_COUNTS,
    quality.layer_reconciliation: quality_sql.BATCH_RECONCILIATION,
    quality.loader_differences: quality_sql.LOADER_DIFFERENCES,
    quality.duplicate_conflicts: quality_sql.DUPLICATE_TRANSACTIONS,
    quality.cast_failure_profile: quality_sql.CAST_FAILURES,
    quality.mixed_instants_to_utc: quality_sql.TIMESTAMP_FORMATS,
    quality.column_profile: quality_sql.COLUMN_STATISTICS,
    quality.spelling_variants: quality_sql.SPELLING_VARIANTS,
    quality.late_arrival_profile: quality_sql.UPLOAD_DELAYS,
    quality.risk_score_drift: quality_sql.SCORE_DRIFT,
    reports.region_risk_average: reports_sql.REGION_RISK,
    reports.top_receiving_addresses_sales: reports_sql.TOP_SALES,
    reports.gold_refresh: reports_sql.GOLD_REPORTS,
    reports.raw_to_region_risk: reports_sql.REGION_RISK_FROM_RAW,
    reports.region_risk_incremental: reports_sql.UPDATED_REGION_RISK,
    reports.latest_sale_upsert: reports_sql.UPDATED_LATEST_SALES,
    reports.latest_sale_per_receiver: reports_sql.LATEST_SALES,
    reports.top_sales_per_region: reports_sql.TOP_SALES_BY_REGION,
    reports.region_risk_history: reports_sql.REGION_RISK_BY_BATCH,
    reports.top_sales_history: reports_sql.TOP_SALES_BY_BATCH,
    reports.region_risk_repeat_bias: reports_sql.DUPLICATE_BIAS,
    reports.region_risk_daily: reports_sql.DAILY_REGION_RISK,
    reports.risk_segment_totals: reports_sql.SEGMENT_TOTALS,
    reports.approx_heavy_receivers: reports_sql.HEAVY_HITTER_RECEIVERS,
    fraud.address_profile: fraud_sql.ADDRESS_PROFILES,
    fraud.sender_velocity: fraud_sql.BURSTS,
    fraud.amount_outliers: fraud_sql.AMOUNT_OUTLIERS,
    fraud.pass_through_transfers: fraud_sql.PASS_THROUGHS,
    graph.transfer_triangles: graph_sql.THREE_CYCLES,
    graph.risky_address_groups: graph_sql.HIGH_RISK_GROUPS,
    graph.risk_exposure_hops: graph_sql.HOPS_FROM_SUSPECTS,
    graph.risky_funds_trace: graph_sql.EARLIEST_EXPOSURE,
    streaming.stream_landing_to_silver: plans_sql.SILVER_FROM_LANDING,
    streaming.stream_region_risk: streaming_sql.REGION_METRICS,
    streaming.stream_top_sales: reports_sql.TOP_SALES,
    streaming.stream_quality_audit: streaming_sql.SILVER_RULE_COUNTS,
    streaming.stream_hourly_risk: streaming_sql.HOURLY_RISK,
    streaming.stream_sender_sessions: streaming_sql.SENDER_SESSIONS,
    streaming.stream_region_switch_alerts: streaming_sql.REGION_SWITCHES,
}

# These queries also return the run timestamp and each rule's error message.
AUDITS = {
    quality.quality_audit: quality_sql.AUDIT_METRICS,
    plans.daily_increment: plans_sql.AUDIT_METRICS_AFTER_DAILY_RUN,
}


@pytest.mark.parametrize("query", STATEMENTS)
def test_query_matches_reference_sql(spark, snapshot, query):
    result_df = query(spark, snapshot)
    expected = run_sql(snapshot, STATEMENTS[query])
    assert expected.num_rows > 0
    assert result_df.columns == expected.column_names
    assert_same_rows(result_df, expected)


@pytest.mark.parametrize("query", AUDITS)
def test_audit_metrics_match_reference_sql(spark, snapshot, query):
    report = query(spark, snapshot).toArrow()
    expected = run_sql(snapshot, AUDITS[query])
    assert_same_rows(report.select(expected.column_names), expected)
    assert len(report["data_execucao"].unique()) == 1
    assert report["descricao_erro"].null_count == 0


@pytest.mark.parametrize("query", discover_queries().values())
def test_query_handles_empty_tables(spark, empty_snapshot, query):
    expected = run_sql(empty_snapshot, STATEMENTS[query]) if query in STATEMENTS else []
    assert_same_rows(query(spark, empty_snapshot), expected)
