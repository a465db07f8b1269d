"""Tests for streaming jobs with late data, restarts and replayed micro-batches (epochs)."""

import random
from collections import Counter
from decimal import Decimal
from pathlib import Path

import pytest

from cupel.layers.sql import filter_and_normalize
from cupel.schema import AMOUNT, SCORE, SENDER, BATCH_TIMESTAMP
from cupel.sources import keyed
from cupel.sources.location import Location
from cupel.sources.tables import write_new
from cupel.streaming import queries, reports, senders
from cupel.streaming.dedup import unique_transactions
from cupel.streaming.job import StreamJob, read_transaction_stream
from cupel.streaming.landing import landing_to_silver
from tests.support import (
    assert_same_rows,
    at,
    day,
    get_physical_plan,
    rows_of,
    run_sql,
    transaction,
    upload,
    write_rows,
)


def replay_last_epoch(job: StreamJob) -> None:
    """Restart the job, simulating a crash between the sink write and the checkpoint commit."""
    commits_dir = Path(job.folder.path.removeprefix("file:"), "checkpoint", "commits")
    last_epoch_id = max(
        int(file.name) for file in commits_dir.iterdir() if file.name.isdigit()
    )
    for name in (f"{last_epoch_id}", f".{last_epoch_id}.crc"):
        (commits_dir / name).unlink(missing_ok=True)
    job.catch_up()


@pytest.fixture
def run_stream(spark, tmp_path):
    """Return a runner that restarts a job for each increment of rows, then replays the last epoch."""

    def run(build_job, *increments: list[tuple]):
        for index, rows in enumerate(increments):
            write_rows(tmp_path / f"feed/{index}.parquet", rows)
            job = build_job(
                read_transaction_stream(Location(spark, tmp_path / "feed")),
                Location(spark, tmp_path / "job"),
            )
            job.catch_up()
        replay_last_epoch(job)
        return job.result()

    return run


def test_dedup_emits_one_input_row_per_valid_transaction(spark, snapshot):
    valid_rows = rows_of(
        run_sql(snapshot, f"FROM {filter_and_normalize('bronze_transactions')}")
    )
    emitted_rows = rows_of(queries.stream_dedup(spark, snapshot))
    assert Counter(row[:3] for row in emitted_rows) == Counter(
        {row[:3] for row in valid_rows}
    )
    assert set(map(repr, emitted_rows)) <= set(map(repr, valid_rows))


def test_dedup_drops_arbitrarily_late_duplicates(run_stream):
    initial = [transaction(0, "a"), transaction(10**8, "b")]
    late = [transaction(0, " A "), transaction(0, "c")]
    assert_same_rows(
        run_stream(unique_transactions, initial, late).select(SENDER),
        [("a",), ("b",), ("c",)],
    )


def test_running_region_risk_counts_replayed_epoch_once(run_stream):
    result = run_stream(
        reports.running_region_risk,
        [transaction(score=10.0)],
        [transaction(score=40.0)],
    )
    assert rows_of(result) == [("asia", 2, 25.0)]


def test_running_audit_continues_after_rule_failure(run_stream, tmp_path):
    result = run_stream(
        reports.running_audit, [transaction(score=None)], [transaction()] * 99
    )
    assert rows_of(result.filter(f"coluna = '{SCORE}'")) == [
        (SCORE, "not_null", 100, 1, "PASS")
    ]
    assert len(list(tmp_path.glob("job/reports/entry=*"))) == 2


def test_top_sales_promotes_next_receiver_when_top_amount_decreases(run_stream):
    initial = [
        transaction(10, receiver=receiver, amount=amount)
        for amount, receiver in enumerate("dcba", start=2)
    ]
    updates = [
        transaction(20, receiver="a", amount=1),
        transaction(0, receiver="b", amount=1000),
    ]
    assert rows_of(
        run_stream(reports.running_top_sales, initial, updates), "address_receiver"
    ) == [("b",), ("c",), ("d",)]


def test_late_row_updates_its_hourly_window(run_stream):
    month_seconds = 30 * 86_400
    result = run_stream(
        reports.running_hourly_risk,
        [transaction(5, region=None), transaction(month_seconds)],
        [transaction(9, region=None)],
    )
    assert_same_rows(
        result.select("hour_start", "region", "row_count"),
        [(at(0), None, 2), (at(month_seconds), "asia", 1)],
    )


def test_late_row_merges_sessions_across_week_boundary(run_stream):
    result = run_stream(
        senders.sender_sessions,
        [transaction(time) for time in (-1800, 1800, 3601)],
        [transaction(0)],
    )
    assert_same_rows(
        result,
        [
            ("s", at(-1800), at(1800), 3, Decimal(3)),
            ("s", at(3601), at(3601), 1, Decimal(1)),
        ],
    )


def test_late_event_triggers_one_alert_for_previously_processed_event(run_stream):
    increments = (
        [transaction(300), transaction(901)],
        [transaction(-300, region="europe")],
        [transaction(-1, region="europe")],
    )
    assert rows_of(run_stream(senders.region_switch_alerts, *increments)) == [
        ("s", at(300), "asia")
    ]


def test_epoch_scans_stored_events_and_alerts_once(
    run_stream, as_if_large, monkeypatch
):
    plans = []

    def capture_plan_and_write(df, *args):
        plans.append(get_physical_plan(df))
        write_new(df, *args)

    monkeypatch.setattr(keyed, "write_new", capture_plan_and_write)
    monkeypatch.setattr(keyed, "_MAX_UNSIFTED_ROWS", 0)
    increments = [
        [transaction(time, region=region) for region in ("asia", "europe")]
        for time in range(3)
    ]
    alerts_df = run_stream(senders.region_switch_alerts, *increments)
    assert alerts_df.count() == 6
    # Two scans of the incoming rows, plus one events scan and one alerts scan for each of the two earlier epochs.
    assert plans[-1].count("FileScan") == 6
    assert "Exchange" not in get_physical_plan(alerts_df)


def test_alerts_ignore_duplicates_and_events_missing_sender_time_or_region(run_stream):
    def make_events(region: str) -> list[tuple]:
        return [
            transaction(time, sender, region=region)
            for time, sender in ((0, ""), (0, None), (None, "s"))
        ] * 2

    missing_region_rows = [
        transaction(0, "", region=region) for region in (None, "0", "", "nan")
    ]
    increments = (
        make_events("asia"),
        missing_region_rows,
        make_events("asia") + make_events("europe"),
        make_events("europe"),
    )
    alerts_df = run_stream(senders.region_switch_alerts, *increments)
    assert_same_rows(alerts_df, [("", at(0), "asia"), ("", at(0), "europe")])


def test_alerts_match_brute_force_after_layer_compaction(run_stream, monkeypatch):
    monkeypatch.setattr(keyed, "_MAX_LAYERS", 3)
    choice = random.Random(0).choice
    times = [step + offset for step in range(-3000, 3000, 300) for offset in (0, 1)]
    increments = [
        [(choice("abcd"), choice(times), choice("xy")) for _ in range(size)]
        for size in (70, 10, 10, 10, 10)
    ]
    events = set().union(*increments)
    expected = [
        (sender, at(time), region)
        for sender, time, region in events
        if any(
            prev_sender == sender
            and prev_region != region
            and 0 <= time - prev_time <= 600
            for prev_sender, prev_time, prev_region in events
        )
    ]
    feed = [
        [transaction(time, sender, region=region) for sender, time, region in rows]
        for rows in increments
    ]
    assert_same_rows(run_stream(senders.region_switch_alerts, *feed), expected)


def test_files_with_same_upload_time_form_one_batch_across_epochs(
    inbox, landing, warehouse
):
    job = landing_to_silver(landing, warehouse, files_per_epoch=1)
    upload(inbox, "a.csv", 30, "0,s,r,1", "0,only in a,r,1")
    job.catch_up()
    upload(
        inbox,
        "b.CSV",
        30,
        "2,0,s,r",
        header="amount,timestamp,sending_address,receiving_address",
    )
    upload(inbox, "a month older.csv", 1, "0,s,r,3")
    job.catch_up()
    replay_last_epoch(job)
    assert warehouse.raw.read().count() == warehouse.bronze.read().count() == 4
    assert_same_rows(
        job.result().select(SENDER, AMOUNT, BATCH_TIMESTAMP),
        [
            ("s", Decimal(2), day(30)),
            ("only in a", Decimal(1), day(30)),
            ("s", Decimal(3), day(1)),
        ],
    )


def test_ingests_uploads_skipped_by_spark_file_source(inbox, landing, warehouse):
    job = landing_to_silver(landing, warehouse)
    upload(inbox, "daily.csv", 1, "0,first,r,1")
    job.catch_up()
    upload(inbox, "daily.csv", 2, "0,overwritten in place,r,1")
    upload(inbox, "_hidden.csv", 3, "0,hidden,r,1")
    job.catch_up()
    assert_same_rows(
        job.result().select(SENDER),
        [("first",), ("overwritten in place",), ("hidden",)],
    )


def test_hidden_file_is_added_to_batch_with_same_upload_time(inbox, landing, warehouse):
    job = landing_to_silver(landing, warehouse)
    for name in ("a.csv", "_b.csv"):
        upload(inbox, name, 1, f"0,{name},r,1")
        job.catch_up()
    assert_same_rows(job.result().select(SENDER), [("a.csv",), ("_b.csv",)])


def test_epoch_performs_no_extra_directory_listing(
    inbox, landing, warehouse, monkeypatch
):
    upload(inbox, "sub/a b%.csv", 1, "0,s,r,1")
    monkeypatch.delattr(Location, "walk_up_to")
    landing_to_silver(landing, warehouse).start(availableNow=True).awaitTermination()
    assert warehouse.silver.read().count() == 1


def test_top_sales_are_recomputed_when_reserve_is_exhausted(run_stream):
    initial = [
        transaction(10, receiver=receiver, amount=amount)
        for amount, receiver in enumerate("fedcba", start=2)
    ]
    updates = [transaction(20, receiver=receiver, amount=1) for receiver in "ab"]
    result = run_stream(
        lambda df, folder: reports.running_top_sales(df, folder, reserve=1),
        initial,
        updates,
    )
    assert rows_of(result, "address_receiver") == [("c",), ("d",), ("e",)]
