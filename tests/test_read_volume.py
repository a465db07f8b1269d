"""Tests that keyed tables and their jobs avoid unnecessary reads without changing results."""

import json
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import udf

from cupel.layers.current import merge_transactions
from cupel.operators.upsert import OUTCOME
from cupel.schema import AMOUNT, SENDER
from cupel.session import settings
from cupel.sources import keyed
from cupel.sources.warehouse import WEEK
from tests.support import assert_same_rows, transaction, transactions


@pytest.fixture(autouse=True)
def every_layer_is_large(as_if_large, monkeypatch):
    monkeypatch.setattr(keyed, "_MAX_UNSIFTED_ROWS", 0)


def count_rows_scanned(df: DataFrame) -> int:
    """Return the number of rows read from Parquet files to compute `df`."""
    with settings(df.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
        replanned_df = df.select("*")
        replanned_df.collect()
    leaves = replanned_df._jdf.queryExecution().executedPlan().collectLeaves()
    scans = (
        leaf
        for leaf in map(leaves.apply, range(leaves.size()))
        if leaf.nodeName().startswith("Scan parquet")
    )
    return sum(scan.metrics().apply("numOutputRows").value() for scan in scans)


def test_merge_into_existing_table_evaluates_source_once(spark, warehouse):
    table = warehouse.current_transactions
    udf_calls = spark.sparkContext.accumulator(0)

    @udf("string")
    def count_calls(sender):
        udf_calls.add(1)
        return sender

    merge_transactions(table, transactions(spark, [transaction()]))
    merge_transactions(
        table,
        transactions(spark, map(transaction, range(20))).withColumn(
            SENDER, count_calls(SENDER)
        ),
    )
    assert udf_calls.value == table.read().count() == 20


def test_read_rescans_only_updated_rows_and_their_weekly_partitions(spark, warehouse):
    table = warehouse.current_transactions
    times = [week * WEEK + n for week in range(4) for n in range(10)]
    existing_rows = [transaction(time) for time in times]
    updated_row = transaction(0, amount=9, upload=2)
    new_rows = [transaction(time, "new") for time in times]
    for rows in (existing_rows, [updated_row, *new_rows]):
        merge_transactions(table, transactions(spark, rows))
    assert_same_rows(table.read(), [updated_row, *existing_rows[1:], *new_rows])
    assert count_rows_scanned(table.read()) < 1.5 * len(
        [*existing_rows, updated_row, *new_rows]
    )


def test_merge_handles_null_keys_duplicate_rows_and_empty_sources(spark, warehouse):
    table = warehouse.current_transactions

    def run_merge(rows: list[tuple]) -> DataFrame:
        merge_transactions(table, transactions(spark, rows * 2))
        return table.read_with_outcome().select(SENDER, OUTCOME)

    assert_same_rows(run_merge([transaction()]), [("s", "inserted")])
    assert_same_rows(
        run_merge([transaction(sender=None)]), [("s", "kept"), (None, "inserted")]
    )
    assert_same_rows(
        run_merge([transaction(sender=None, upload=2), transaction()]),
        [("s", "kept"), (None, "updated")],
    )
    assert_same_rows(run_merge([]), [("s", "kept"), (None, "kept")])


def test_deleted_row_stays_deleted_after_key_reinsert_and_compaction(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr(keyed, "_MAX_LAYERS", 3)
    table = warehouse.current_transactions
    rows = list(map(transaction, range(5)))
    reinserted = transaction(amount=9)
    merge_transactions(table, transactions(spark, rows))
    table.replace(transactions(spark, rows[1:]))
    for _ in range(2):
        merge_transactions(table, transactions(spark, [reinserted]))
        assert_same_rows(table.read(), [reinserted, *rows[1:]])


def test_version_without_replacement_metadata_is_read_correctly(spark, warehouse):
    table = warehouse.current_transactions
    for upload_day in (1, 2):
        merge_transactions(
            table,
            transactions(spark, [transaction(amount=upload_day, upload=upload_day)]),
        )
    manifest = table.location / "_versions/1.json"
    layers = [
        {name: layer[name] for name in ("folder", "rows", "parts")}
        for layer in json.loads(manifest.read_text())
    ]
    Path(manifest.path.removeprefix("file:")).unlink()
    manifest.create_text(json.dumps(layers))
    assert_same_rows(table.read().select(AMOUNT), [(Decimal(2),)])
