"""Tests for listing, reading and loading CSV files on disk. All content, including malformed data, is synthetic."""

import csv
import io
import random

import pytest

from cupel.intake import inspection, loading
from cupel.schema import RAW_SCHEMA
from cupel.session import settings, create_small_df
from cupel.sources.location import Location
from cupel.sources.multiline import MultilineLandingFolder
from cupel.sources.snapshot import TABLE_SCHEMAS, Snapshot
from cupel.sources.tables import WriteResult
from cupel.sources.text_files import write_text_files
from tests.support import assert_same_rows, batch, day, rows_of, upload, write_snapshot


def test_list_csv_is_recursive_case_insensitive_and_oldest_first(inbox, landing):
    for upload_day, name in enumerate(
        ["sub/B.CSV", "a.csv", "c.txt", "d.csv.tmp", "e_csv", "_f.csv"]
    ):
        upload(inbox, name, upload_day)
    assert [file.path for file in landing.list_csv()] == [
        "sub/B.CSV",
        "a.csv",
        "_f.csv",
    ]
    assert [file.path for file in landing.list_csv(after=batch(1))] == ["_f.csv"]


def test_updated_at_raises_with_path_of_missing_file(inbox, landing):
    upload(inbox, "sub/a.csv", 1.5)
    assert landing.updated_at("sub/a.csv") == day(1.5)
    with pytest.raises(FileNotFoundError, match=r"sub/A\.csv"):
        landing.updated_at("sub/A.csv")


def test_each_file_is_parsed_with_its_own_header(inbox, landing):
    upload(
        inbox,
        "a.csv",
        1,
        '1,"a, ""b""",surplus',
        "2",
        "",
        "  ",
        "3,NA",
        "4, NA",
        header="amount,anomaly",
    )
    upload(
        inbox,
        "b.csv",
        2,
        "NONE,x,5,6\r",
        header='\ufeff"anomaly",channel,amount,amount\r',
    )
    df = landing.read(landing.csv_files()).select(
        "path", "amount", "anomaly", "timestamp", RAW_SCHEMA.names[-1]
    )
    first_file_rows = [("1", 'a, "b"'), ("2", None), ("3", None), ("4", " NA")]
    assert_same_rows(
        df,
        [
            *(("a.csv", *fields, None, day(1)) for fields in first_file_rows),
            ("b.csv", "5", "NONE", None, day(2)),
        ],
    )


def test_multi_split_read_skips_only_first_line(spark, inbox, landing):
    lines = [str(number) if number % 3 else "amount" for number in range(600)]
    upload(inbox, "long.csv", 1, *lines, header="amount")
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "200"}):
        assert_same_rows(
            landing.read(landing.csv_files()).select("amount"),
            [(line,) for line in lines],
        )


def test_load_next_batch_groups_by_upload_time_and_skips_files_without_rows(
    inbox, landing, warehouse
):
    upload(inbox, "header only.csv", 1, "")
    upload(inbox, "a.csv", 2, "1,a")
    upload(inbox, "b.csv", 2, "2,b")
    upload(inbox, "c.csv", 3, "not a time,c")
    results = [loading.load_next_batch(landing, warehouse.raw) for _ in range(3)]
    assert results == [
        WriteResult((batch(2),), rows=2),
        WriteResult((batch(3),), rows=1),
        WriteResult(),
    ]
    assert sorted(rows_of(warehouse.raw.read(), "timestamp")) == [
        ("1",),
        ("2",),
        ("not a time",),
    ]


def test_load_backlog_is_idempotent_and_skips_files_older_than_watermark(
    inbox, landing, warehouse
):
    upload(inbox, "a.csv", 2, "1,a")
    upload(inbox, "b.csv", 3, "2,b")
    assert loading.load_backlog(landing, warehouse.raw).batches == (batch(2), batch(3))
    upload(inbox, "late.csv", 2.5, "3,c")
    assert loading.load_backlog(landing, warehouse.raw) == WriteResult()


def test_load_backlog_resumes_after_interruption_between_batches(
    inbox, landing, warehouse, monkeypatch
):
    for number in (1, 2, 3):
        upload(inbox, f"{number}.csv", number, f"{number},a")
    original_touch = Location.touch

    def fail_on_second_batch(marker: Location) -> None:
        if str(batch(2)) in marker.path:
            raise InterruptedError
        original_touch(marker)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Location, "touch", fail_on_second_batch)
        loading.load_backlog(landing, warehouse.raw)
    assert loading.load_backlog(landing, warehouse.raw).batches == (batch(2), batch(3))
    assert sorted(rows_of(warehouse.raw.read(), "timestamp")) == [
        ("1",),
        ("2",),
        ("3",),
    ]


def test_restore_landing_writes_header_then_lines_in_order(spark, tmp_path):
    files = [(1, "sub/a.csv", day(1), "h"), (2, "empty.csv", day(2), None)]
    lines = [(30, 1, "third"), (-5, 1, "first"), (7, 1, ""), (8, 2, "ignored")]
    landing = Snapshot(
        spark, write_snapshot(tmp_path, landing_files=files, landing_lines=lines)
    ).restore_landing()
    assert list((landing.location / "sub/a.csv").lines()) == ["h", "first", "", "third"]
    assert list((landing.location / "empty.csv").lines()) == []
    assert_same_rows(
        landing.listing(), [("sub/a.csv", batch(1), 15), ("empty.csv", batch(2), 0)]
    )


def test_restore_landing_rejects_path_traversal(spark, tmp_path):
    snapshot = Snapshot(
        spark,
        write_snapshot(tmp_path, landing_files=[(1, "a/../../b.csv", day(1), "h")]),
    )
    with pytest.raises(ValueError, match="inside the folder"):
        snapshot.restore_landing()


def test_write_text_files_merges_parts_from_multiple_tasks(spark, inbox, landing):
    files_df = create_small_df(
        spark, [(1, "long.csv", day(1), "h")], TABLE_SCHEMAS["landing_files"]
    )
    lines_df = spark.range(1000).selectExpr(
        "-id AS line_id", "1L AS file_id", "'é' || id AS line_text"
    )
    write_text_files(files_df, lines_df, landing.location, lines_per_task=90)
    assert (inbox / "long.csv").read_text("utf-8") == "h\n" + "".join(
        f"é{n}\n" for n in reversed(range(1000))
    )
    assert landing.read(landing.csv_files()).count() == 1000


def test_only_spaces_and_tabs_count_as_blank(inbox, landing):
    upload(inbox, "blank.csv", 1, "\t", " \t ", header="timestamp")
    upload(inbox, "control.csv", 1, "\t", "\f", "\x01", header="timestamp")
    report_df = inspection.check_strict_parsing(landing).select(
        "path", "data_lines", "accepted"
    )
    assert_same_rows(report_df, [("blank.csv", 0, True), ("control.csv", 2, False)])


def test_line_with_thirty_thousand_fields_loads_and_counts_as_long(
    inbox, landing, warehouse
):
    upload(
        inbox,
        "wide.csv",
        1,
        "1" + ",x" * 30_000,
        "2" + ',"y"' * 30_000,
        header="timestamp,amount",
    )
    loading.load_next_batch(landing, warehouse.raw)
    assert_same_rows(
        warehouse.raw.read().select("timestamp", "amount"), [("1", "x"), ("2", "y")]
    )
    assert rows_of(inspection.check_strict_parsing(landing), "long_lines") == [(2,)]


def test_multi_split_read_supports_hidden_files_and_colons_in_paths(
    spark, inbox, landing
):
    names = ["_a.csv", "sub/.b.csv", "tx_10:00.csv", "10:00/c.csv"]
    lines = [f"é{n}" if n % 9 else "amount" for n in range(90)]
    for name in names:
        upload(inbox, name, 1, *lines, header="\ufeffamount")
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "100"}):
        df = landing.read(landing.csv_files()).select("path", "amount")
    assert_same_rows(df, [(name, line) for name in names for line in lines])
    assert landing.updated_at("tx_10:00.csv") == day(1)


def test_restore_landing_supports_colon_in_filename(spark, tmp_path):
    tables = {
        "landing_files": [(1, "tx_10:00.csv", day(1), "amount")],
        "landing_lines": [(1, 1, "5")],
    }
    landing = Snapshot(spark, write_snapshot(tmp_path, **tables)).restore_landing()
    df = landing.read(landing.csv_files())
    assert rows_of(df, "path", "amount", RAW_SCHEMA.names[-1]) == [
        ("tx_10:00.csv", "5", day(1))
    ]


def test_large_folder_listing_and_header_reads_run_on_executors(
    inbox, landing, monkeypatch
):
    for number in range(1200):
        upload(inbox, f"many/{number}.csv", number, str(number), header="amount")
    upload(inbox, "top.csv", 2000, header="anomaly")
    assert landing.location.walk_up_to(1000)[1] == ["many"]
    monkeypatch.delattr(Location, "lines")
    actual = {
        (file.path, file.updated_at, file.header, file.has_rows)
        for file in landing.csv_files(after=batch(999))
    }
    expected = {
        (f"many/{number}.csv", batch(number), ("amount",), True)
        for number in range(1000, 1200)
    }
    assert actual == expected | {("top.csv", batch(2000), ("anomaly",), False)}


def test_unbalanced_quotes_are_counted_line_by_line(inbox, landing):
    upload(inbox, "broken.csv", 1, '1,"two', 'lines"', '2,"a ""b"""', "3", header="a,b")
    upload(inbox, "header.csv", 1, "1", header='"a')
    upload(inbox, "fine.csv", 1, header="a")
    expected = [
        ("broken.csv", 4, 3, 2, False),
        ("header.csv", 1, 0, 0, False),
        ("fine.csv", 0, 0, 0, True),
    ]
    assert_same_rows(inspection.check_quotes(landing), expected)


def test_header_drift_reports_each_schema_mismatch(inbox, landing):
    header = (
        ",".join(RAW_SCHEMA.names[:-1])
        .replace("risk_score", " Risk Score")
        .replace("anomaly", "amount,channel")
    )
    upload(inbox, "a.csv", 1, "1", "2", header=header)
    findings = {
        "risk_score": "misspelled",
        "anomaly": "missing",
        "amount": "repeated",
        "channel": "undeclared",
    }
    assert_same_rows(
        inspection.detect_header_drift(landing),
        [("a.csv", *finding, 2) for finding in findings.items()],
    )


def test_multiline_records_are_preserved_across_splits(spark, inbox, warehouse):
    rng, buffer = random.Random(0), io.StringIO()
    records = [
        (str(n), "é" + "".join(rng.choices('a,"\n ', k=rng.choice([0, 5, 300]))))
        for n in range(200)
    ]
    csv.writer(buffer, lineterminator="\n").writerows(records)
    upload(
        inbox,
        "good.csv",
        1,
        buffer.getvalue(),
        '5" disk,"NA\n"',
        header="amount,anomaly",
    )
    upload(
        inbox,
        "unclosed.csv",
        1,
        "1,fine",
        '2,"never',
        "closed",
        header="amount,anomaly",
    )
    landing = MultilineLandingFolder(spark, inbox)
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "128"}):
        loading.load_backlog(landing, warehouse.raw)
    assert_same_rows(
        warehouse.raw.read().select("amount", "anomaly"),
        [*records, ('5" disk', "NA\n")],
    )
    assert landing.refused == {"unclosed.csv"}
