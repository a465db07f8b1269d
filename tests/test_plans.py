"""End-to-end pipeline tests on two small files of synthetic transactions with deliberate data quality errors."""

from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from cupel import cli
from cupel.plans import queries as plan_queries
from cupel.plans.daily import run_daily, run_ungated
from cupel.plans.rebuild import rebuild
from cupel.plans.removal import (
    ErasureIncomplete,
    erase_addresses,
    withdraw_failed_batches,
)
from cupel.plans.resumable import finish_run, run_increment
from cupel.plans.widening import load_with_extra_columns
from cupel.quality.audit import QualityFailure
from cupel.reports.gold import publish_region_risk, publish_top_sales
from cupel.schema import AMOUNT, RECEIVER, REGION, SCORE, SENDER
from cupel.session import create_small_df
from cupel.sources.warehouse import Warehouse
from tests.support import (
    HEADER,
    assert_same_rows,
    batch,
    day,
    rows_of,
    transaction,
    transactions,
    upload,
    write_rows,
    write_snapshot,
)

FIRST_FILE = """
1700000000,s1,r1,900,sale,Europe,10
1700000100,s1,r1,50," SALE "," Europe ",20
1700000200,s2,r2,300,sale,Asia,30
1700000200,s2,r2,-5,sale,Asia,99
1700000300,S3,r3,200,sale,0,40
1700000300,s3,r3,200,sale," 0 ",60
1700000400,s4,r4,0,transfer,Asia,none
1700000500,s5,r5,abc,sale,Asia,70
1700000600,s6,,10,sale,Asia,70
1700000700,s7,r7,-1,sale,Asia,70
"""
SECOND_FILE = """
1700000200,s2,r2,300,sale,Asia,30
1700000800,s8,r8,200,sale,Asia,60
1700000900,s9,r2,5000,transfer,Africa,null
1700001000,s10,r9,200,sale,NA,80
"""
GOOD_LINE = "1700000000,s,r,1,sale,Asia,10"


@pytest.fixture
def two_uploads(inbox):
    upload(inbox, "first.csv", 1, FIRST_FILE)
    upload(inbox, "second.CSV", 2, SECOND_FILE)


def sizes(warehouse) -> list[int]:
    return [layer.read_or_empty().count() for layer in warehouse.layers.values()]


def fail_once(monkeypatch, table, *, after_writing: bool) -> None:
    original_write = table.write

    def failing_write(df, batches):
        monkeypatch.setattr(table, "write", original_write)
        if after_writing:
            original_write(df, batches)
        raise ConnectionError

    monkeypatch.setattr(table, "write", failing_write)


@pytest.mark.usefixtures("two_uploads")
def test_daily_pipeline_runs_from_upload_to_gold(landing, warehouse):
    for expected_counts in ([10, 10, 6], [14, 14, 10]):
        with pytest.raises(QualityFailure):
            run_daily(landing, warehouse)
        assert sizes(warehouse) == expected_counts
    assert run_daily(landing, warehouse) is None

    reports = warehouse.quality_report
    assert reports.read().count() == 18
    assert_same_rows(
        reports.read(reports.entries()[-1:])
        .filter("status = 'FAIL'")
        .select("tabela", "coluna", "percentual_conformidade"),
        [
            ("bronze", AMOUNT, 92.86),
            ("bronze", RECEIVER, 92.86),
            ("silver", REGION, 70.0),
            ("silver", SCORE, 80.0),
        ],
    )
    silver_df = warehouse.silver.read()
    assert rows_of(publish_region_risk(silver_df, warehouse)) == [
        (None, 60),
        ("asia", 40),
        ("europe", 15),
        ("africa", None),
    ]
    top_sales = rows_of(
        publish_top_sales(silver_df, warehouse), "address_receiver", "value"
    )
    assert top_sales == [
        ("r2", Decimal(300)),
        ("r3", Decimal(200)),
        ("r8", Decimal(200)),
    ]


def test_failed_stages_are_retried_without_duplicating_rows(
    inbox, landing, warehouse, monkeypatch
):
    upload(inbox, "a.csv", 1, GOOD_LINE)
    upload(inbox, "b.csv", 2, GOOD_LINE)
    for table in warehouse.layers.values():
        fail_once(monkeypatch, table, after_writing=True)
    assert run_daily(landing, warehouse).problems == []
    assert sizes(warehouse) == [1, 1, 1]


@pytest.mark.usefixtures("two_uploads")
@pytest.mark.parametrize(
    ("layer", "after_writing"),
    [("raw", False), ("raw", True), ("silver", False), ("silver", True)],
)
def test_restart_resumes_run_without_ingesting_next_upload(
    spark, landing, warehouse, monkeypatch, layer, after_writing
):
    fail_once(monkeypatch, warehouse.layers[layer], after_writing=after_writing)
    with pytest.raises(ConnectionError):
        run_increment(landing, warehouse)
    restarted = Warehouse(spark, warehouse.location)
    assert run_increment(landing, restarted) == finish_run(landing, restarted)
    assert sizes(restarted) == [10, 10, 6]


@pytest.mark.usefixtures("two_uploads")
def test_new_run_starts_after_previous_run_completes(landing, warehouse):
    assert finish_run(landing, warehouse) is None
    assert [run_increment(landing, warehouse).silver for _ in range(3)] == [
        [batch(1)],
        [batch(2)],
        [],
    ]
    assert sizes(warehouse) == [14, 14, 10]


def test_ungated_run_reports_row_counts_and_is_idempotent(inbox, landing, warehouse):
    upload(inbox, "first.csv", 1, FIRST_FILE)
    first, second = (run_ungated(landing, warehouse) for _ in range(2))
    assert (first.raw_rows, first.bronze.rows_written) == (10, 10)
    assert (
        first.silver.rows_read,
        first.silver.duplicates_removed,
        first.silver.rows_written,
    ) == (10, 1, 6)
    assert (
        second.raw_rows,
        second.bronze.rows_written,
        second.silver.rows_written,
    ) == (0, 0, 0)
    assert warehouse.float_silver.read().count() == 6


@pytest.mark.usefixtures("two_uploads")
def test_second_rebuild_produces_same_layers(landing, warehouse):
    first_result = rebuild(landing, warehouse).toArrow()
    assert_same_rows(rebuild(landing, warehouse), first_result)
    assert sizes(warehouse) == [14, 14, 10]
    assert len(warehouse.quality_report.entries()) == 2


def test_commands_run_jobs_and_return_error_code_on_failed_audit(inbox, warehouse):
    def run_cli(command: str, *args: str) -> int:
        return cli.main([command, "--warehouse", warehouse.location.path, *args])

    upload(inbox, "good.csv", 1, GOOD_LINE)
    assert run_cli("load-raw", "--landing", str(inbox)) == 0
    assert [
        run_cli(command)
        for command in (
            "load-bronze",
            "load-silver",
            "audit",
            "region-risk",
            "top-sales",
        )
    ] == [0] * 5
    assert (
        rows_of(warehouse.region_risk.read()),
        warehouse.top_sales.read().count(),
    ) == ([("asia", 10)], 1)
    upload(inbox, "bad.csv", 2, FIRST_FILE)
    assert (
        run_cli("daily", "--landing", str(inbox), "--retry-after", "0")
        == cli.AUDIT_FAILED
    )


@pytest.mark.usefixtures("two_uploads")
def test_queries_read_warehouse_without_modifying_it(spark, landing, warehouse):
    rebuild(landing, warehouse)
    files_before = sorted(file.path for file in warehouse.location.walk())
    queries = cli.discover_queries()

    def run_query(name: str):
        return queries[name](spark, warehouse.location.path)

    assert (
        rows_of(run_query("layer_reconciliation"), "bronze_state", "silver_state")
        == [("complete", "complete")] * 2
    )
    assert sorted(
        rows_of(run_query("duplicate_conflicts"), RECEIVER, "conflicting")
    ) == [("r2", False), ("r3", True)]
    assert run_query("quality_change").filter("status = previous_status").count() == 9
    assert rows_of(run_query("silver_batch_replace"), "action") == [("replaced",)] * 2
    assert sorted(file.path for file in warehouse.location.walk()) == files_before


def test_stream_command_processes_available_input(spark, tmp_path):
    write_rows(tmp_path / "feed/rows.parquet", [transaction()])
    path_args = [f"--{name}={tmp_path / name}" for name in ("feed", "folder", "output")]
    assert cli.main(["stream", "region-risk", *path_args]) == 0
    assert rows_of(spark.read.parquet(str(tmp_path / "output"))) == [("asia", 1, 10.0)]


def test_missing_layers_are_treated_as_empty(spark, tmp_path):
    write_rows(
        tmp_path / "landing_files.parquet",
        [(1, "a.csv", day(1), HEADER)],
        "landing_files",
    )
    write_rows(tmp_path / "landing_lines.parquet", [(1, 1, GOOD_LINE)], "landing_lines")
    queries = cli.discover_queries()
    assert (
        rows_of(queries["new_batch_gate"](spark, str(tmp_path)), "has_new_batch")
        == [(False,)] * 2
    )
    assert (
        rows_of(
            queries["daily_increment"](spark, str(tmp_path)), "qtd_registros", "status"
        )
        == [(1, "PASS")] * 9
    )


def test_query_command_writes_full_result(spark, sample_snapshot, tmp_path):
    output_path = str(tmp_path / "result")
    assert (
        cli.main(
            [
                "query",
                "new_batch_gate",
                "--snapshot",
                sample_snapshot,
                "--output",
                output_path,
            ]
        )
        == 0
    )
    assert spark.read.parquet(output_path).count() == 2


@pytest.mark.parametrize("command", [*cli.LANDING_JOBS, "watch", *cli.WAREHOUSE_JOBS])
def test_every_command_succeeds_on_empty_input(inbox, warehouse, command):
    for layer in warehouse.layers.values():
        layer.create()
    landing_args = [] if command in cli.WAREHOUSE_JOBS else ["--landing", str(inbox)]
    assert (
        cli.main([command, "--warehouse", warehouse.location.path, *landing_args]) == 0
    )


def test_rebuild_drops_stale_batch_of_corrected_file(inbox, landing, warehouse):
    for upload_day, score in ((1, "10"), (2, "90")):
        upload(inbox, "a.csv", upload_day, f"1700000000,s,r,1,sale,Asia,{score}")
        rebuild(landing, warehouse)
    assert sizes(warehouse) == [1, 1, 1]
    assert rows_of(warehouse.region_risk.read()) == [("asia", 90)]


def parquet_files(location) -> set[Path]:
    return set(Path(location.path.removeprefix("file:")).rglob("*.parquet"))


def test_schema_evolution_adds_columns_without_rewriting_existing_batches(
    spark, inbox, landing, warehouse
):
    upload(
        inbox,
        "a.csv",
        1,
        f"{GOOD_LINE}, WEB ,second,x,y",
        header=f"{HEADER},Channel,channel,!,des_regiao",
    )
    assert load_with_extra_columns(landing, warehouse) == ["channel"]
    files_before = parquet_files(warehouse.location)

    upload(
        inbox,
        "b.csv",
        2,
        f"{GOOD_LINE},a,NA,c",
        f"{GOOD_LINE},Z,7,c",
        header=f"{HEADER},path,Batch Id,col1",
    )
    reopened = Warehouse(spark, warehouse.location)
    for _ in range(2):
        extra_columns = load_with_extra_columns(landing, reopened)
    assert extra_columns == ["batch_id", "channel", "col1", "path"]
    assert_same_rows(
        reopened.wide_silver.read().select(*extra_columns),
        [(None, "web", None, None), ("7", None, "c", "z")],
    )
    assert reopened.wide_raw.read().count() == reopened.wide_bronze.read().count() == 3
    assert (
        files_before < parquet_files(warehouse.location)
        and reopened.wide_silver.superseded() == []
    )


def test_each_row_lists_its_non_null_extra_columns(spark, tmp_path):
    lines = [
        (1, 1, "0,both,r,1,sale,Asia,10,B,A"),
        (2, 1, "0,neither,r,1,sale,Asia,10,null"),
    ]
    snapshot = write_snapshot(
        tmp_path,
        landing_files=[(1, "a.csv", day(1), f"{HEADER},z,y")],
        landing_lines=lines,
    )
    rows = rows_of(
        plan_queries.landing_extra_columns_load(spark, snapshot),
        SENDER,
        "extra_names",
        "extra_values",
    )
    assert sorted(rows) == [("both", ["y", "z"], ["a", "b"]), ("neither", [], [])]


def test_batch_withdrawal_resumes_after_failure_and_is_idempotent(
    spark, warehouse, monkeypatch
):
    valid = transaction(region="europe")
    suspect = transaction(upload=2)
    warehouse.bronze.write(
        transactions(spark, [valid, suspect, transaction(None, upload=2)]),
        [batch(1), batch(2)],
    )
    warehouse.silver.write(transactions(spark, [valid, suspect]), [batch(1), batch(2)])
    monkeypatch.setattr(warehouse.silver, "empty", lambda _batches: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        withdraw_failed_batches(warehouse)

    restarted = Warehouse(spark, warehouse.location)
    expected = [(day(1), 0, False, 1, 1, 0, 0), (day(2), 1, True, 0, 0, 2, 1)]
    assert_same_rows(withdraw_failed_batches(restarted), expected)
    quarantined = restarted.quarantines["silver"].current()
    assert_same_rows(withdraw_failed_batches(restarted), expected)
    assert restarted.quarantines["silver"].current() == quarantined
    assert rows_of(restarted.region_risk.read()) == [("europe", 10)]
    assert set(rows_of(restarted.quality_report.read(), "status")) == {("PASS",)}


@pytest.fixture
def with_a_secret_address(inbox, landing, warehouse):
    upload(
        inbox,
        "a.csv",
        1,
        GOOD_LINE,
        "1, Secret ,r,1,sale",
        "no time,secret,secret,1",
        "2,,r,1",
    )
    upload(inbox, "b.csv", 2, "3,s,SECRET,900,sale")
    upload(inbox, "c.csv", 3, GOOD_LINE)
    rebuild(landing, warehouse)


@pytest.mark.usefixtures("with_a_secret_address")
def test_erasure_removes_address_from_all_files_and_skips_unaffected_batches(
    spark, warehouse
):
    addresses_df = create_small_df(
        spark, [("secret\t",), ("SECRET",), (None,)], "address string"
    )
    unaffected = warehouse.raw.current([batch(3)])
    report_df = (
        erase_addresses(warehouse, addresses_df).filter("layer = 'raw'").drop("layer")
    )
    assert_same_rows(
        report_df, [(day(1), 4, 2, 2), (day(2), 1, 1, 0), (day(3), 1, 0, 1)]
    )
    assert (
        sizes(warehouse) == [3, 3, 2]
        and warehouse.raw.current([batch(3)]) == unaffected
    )
    rows_on_disk = [
        pq.ParquetFile(file).read().to_pylist()
        for file in parquet_files(warehouse.location)
    ]
    assert "secret" not in str(rows_on_disk).lower()
    assert set(rows_of(erase_addresses(warehouse, addresses_df), "rows_erased")) == {
        (0,)
    }


@pytest.mark.usefixtures("with_a_secret_address")
def test_erasure_reports_directories_from_earlier_runs_without_deleting_them(
    spark, warehouse, tmp_path
):
    (tmp_path / "addresses.txt").write_text("secret\n\n")
    files_before = parquet_files(warehouse.location)
    with pytest.raises(ErasureIncomplete) as exc_info:
        cli.main(
            [
                "erase",
                "--warehouse",
                warehouse.location.path,
                "--addresses",
                str(tmp_path / "addresses.txt"),
            ]
        )
    assert sizes(warehouse) == [3, 3, 2] and files_before < parquet_files(
        warehouse.location
    )
    assert len(exc_info.value.folders) == 3 * 2 + 2
