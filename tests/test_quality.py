"""Tests for quality audits: thresholds, unreadable tables, saving reports before failing, and batch quarantine."""

from dataclasses import replace

import pytest
from pyspark.errors import PySparkException

from cupel import cli
from cupel.layers.silver import to_silver
from cupel.quality import queries
from cupel.quality.audit import QualityFailure, run_audit
from cupel.quality.publishing import publish_audited
from cupel.quality.rules import Rule, load_custom_rules, evaluate_rules
from cupel.schema import SCORE, SENDER
from cupel.sources.snapshot import Snapshot
from tests.support import (
    assert_same_rows,
    batch,
    day,
    rows_of,
    run_sql,
    transaction,
    transactions,
    write_rows,
    write_snapshot,
)


def test_status_is_computed_before_rounding(spark):
    cases = [
        (1000, True, 99.0, "PASS"),
        (1004, True, 99.0, "FAIL"),
        (5000, False, 95.0, "PASS"),
        (5001, False, 95.0, "FAIL"),
    ]
    rules = [
        Rule("numbers", "id", "large", f"id < {errors}", critical=critical)
        for errors, critical, *_ in cases
    ]
    results_df = evaluate_rules(spark.range(100_000), rules)
    assert (
        rows_of(
            results_df, "qtd_erros", "critical", "percentual_conformidade", "status"
        )
        == cases
    )


def test_null_condition_is_not_a_violation(spark):
    results_df = evaluate_rules(
        spark.range(4), [Rule("numbers", "id", "odd", "nullif(id, 1) % 2 = 1")]
    )
    assert rows_of(results_df, "qtd_registros", "qtd_erros") == [(4, 1)]


def test_missing_table_fails_audit_but_other_results_are_saved(spark, warehouse):
    warehouse.silver.write(transactions(spark, [transaction()]), [batch(1)])
    audit = run_audit(spark, warehouse.layers, run_at=batch(5))
    for _ in range(2):
        audit.save(warehouse.quality_report)
    saved_rows = rows_of(
        warehouse.quality_report.read(), "data_execucao", "tabela", "status"
    )
    assert saved_rows == [(day(5), "silver", "PASS")] * 6
    with pytest.raises(QualityFailure, match="bronze could not be audited"):
        audit.enforce()


def test_empty_tables_pass_audit_with_empty_report(spark, warehouse):
    warehouse.bronze.create()
    warehouse.silver.create()
    audit = run_audit(spark, warehouse.layers)
    audit.save(warehouse.quality_report)
    audit.enforce()
    assert (
        warehouse.quality_report.exists() and warehouse.quality_report.entries() == []
    )


def test_report_with_null_in_required_column_is_not_saved(spark, warehouse):
    warehouse.silver.write(transactions(spark, [transaction()]), [batch(1)])
    audit = run_audit(
        spark,
        warehouse.layers,
        [replace(Rule("silver", SCORE, "any", "false"), name=None)],
    )
    with pytest.raises(PySparkException, match="regra must not be null"):
        audit.save(warehouse.quality_report)
    assert warehouse.quality_report.entries() == []


def test_custom_rule_metrics_match_reference_sql(spark, snapshot):
    expected = []
    for rule in run_sql(
        snapshot, "FROM quality_rules WHERE tabela IN ('raw', 'bronze', 'silver')"
    ).to_pylist():
        count_sql = f"""
            SELECT count(*) AS n, count(*) FILTER ({rule['error_when']}) AS e FROM {rule['tabela']}_transactions"""
        ((total, errors),) = rows_of(run_sql(snapshot, count_sql))
        status = (
            "PASS" if 100 * errors <= (1 if rule["critical"] else 5) * total else "FAIL"
        )
        metrics = (
            total,
            errors,
            round(100 * errors / total, 2),
            round(100 - 100 * errors / total, 2),
            status,
        )
        expected.append(
            (
                rule["rule_id"],
                rule["tabela"],
                rule["coluna"],
                rule["regra"],
                *metrics,
                rule["descricao_erro"],
            )
        )
    assert_same_rows(queries.custom_rule_audit(spark, snapshot), expected)


@pytest.mark.parametrize(
    ("condition", "critical", "verdict"),
    [
        ("false", True, (0, 0, "passed", False)),
        ("NULL", True, (0, 0, "passed", False)),
        ("true", False, (0, 1, "warned", False)),
        ("true", True, (1, 0, "failed", True)),
        ("no_such_column > 1", False, (None, None, "unreadable", True)),
        ("1 +", False, (None, None, "unreadable", True)),
        (SCORE, False, (None, None, "unreadable", True)),
        (f"CAST({SENDER} AS int) > 1", False, (None, None, "unreadable", True)),
    ],
)
def test_quality_gate_verdicts(spark, tmp_path, condition, critical, verdict):
    rules = [
        (1, "silver", SCORE, "fine", "false", None, True),
        (2, "silver", SCORE, "under_test", condition, None, critical),
        (3, "bronze", SCORE, "always", "true", None, True),
        (4, "archive", SCORE, "fine", "false", None, False),
    ]
    snapshot = write_snapshot(
        tmp_path, silver_transactions=[transaction()], quality_rules=rules
    )
    assert_same_rows(
        queries.quality_gate(spark, snapshot),
        [
            ("silver", 2, *verdict),
            ("bronze", 1, 0, 0, "empty", False),
            ("archive", 1, None, None, "unreadable", True),
        ],
    )


@pytest.mark.parametrize(
    "query", [queries.quality_audit, queries.custom_rule_audit, queries.quality_gate]
)
def test_enforced_audits_raise_on_failure(spark, odd_snapshot, query):
    with pytest.raises(QualityFailure):
        query(spark, odd_snapshot, enforce=True)


def test_passing_batches_are_published_and_failing_batches_are_fully_quarantined(
    spark, odd_snapshot, warehouse
):
    bronze = Snapshot(spark, odd_snapshot).bronze
    publish_audited(bronze, warehouse)
    assert_same_rows(warehouse.silver.read(), to_silver(bronze.read([batch(6.5)])))
    assert_same_rows(
        warehouse.held_batches.read(), bronze.read(set(bronze.batches()) - {batch(6.5)})
    )
    assert warehouse.batch_verdicts.read().count() == len(bronze.batches())


def test_corrected_batch_is_released_from_quarantine(spark, warehouse):
    for score, published, quarantined in (
        (None, [], [batch(1)]),
        (1.0, [batch(1)], []),
    ):
        warehouse.bronze.write(
            transactions(spark, [transaction(score=score)]), [batch(1)]
        )
        publish_audited(warehouse.bronze, warehouse)
        assert (warehouse.silver.batches(), warehouse.held_batches.batches()) == (
            published,
            quarantined,
        )


def test_large_rule_set_is_fully_loaded_and_audited_in_chunks(
    spark, tmp_path, monkeypatch
):
    rule_rows = [
        (n, "silver", SCORE, "below", f"{SCORE} < {n}", None, True)
        for n in range(10_001)
    ]
    snapshot = Snapshot(
        spark,
        write_snapshot(
            tmp_path, quality_rules=rule_rows, silver_transactions=[transaction()]
        ),
    )
    rules = load_custom_rules(snapshot.table("quality_rules"))
    assert len(rules) == 10_001
    monkeypatch.setattr("cupel.quality.audit._RULES_PER_SCAN", 5)
    results = run_audit(spark, snapshot.layers, rules[:13]).results
    assert [(row.rule_id, row.qtd_erros) for row in results] == [
        (n, n > 10) for n in range(13)
    ]


def test_quality_change_logs_unreadable_table_and_raises_when_enforced(
    spark, tmp_path, caplog
):
    write_rows(tmp_path / "silver_transactions.parquet", [transaction()])
    assert queries.quality_change(spark, str(tmp_path)).count() == 6
    assert "bronze could not be audited" in caplog.text
    with pytest.raises(QualityFailure, match="bronze"):
        queries.quality_change(spark, str(tmp_path), enforce=True)


def test_quality_gate_command_writes_verdicts_before_failing(
    spark, odd_snapshot, tmp_path
):
    output_path = str(tmp_path / "verdicts")
    assert (
        cli.main(
            [
                "query",
                "quality_gate",
                "--snapshot",
                odd_snapshot,
                "--output",
                output_path,
            ]
        )
        == cli.AUDIT_FAILED
    )
    assert spark.read.parquet(output_path).filter("stops_run").count() > 0
