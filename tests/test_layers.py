"""Tests for layer loads: reported counts, data preservation and idempotency."""

from decimal import Decimal

import pytest
from pyspark.sql.functions import lit, rand

from cupel.layers import promotion
from cupel.layers.bronze import to_bronze, to_float_bronze
from cupel.layers.current import merge_transactions
from cupel.layers.promotion import StageCounts
from cupel.layers.recovery import recover_timestamps
from cupel.layers.silver import to_silver
from cupel.schema import (
    AMOUNT,
    FLOAT_TRANSACTIONS_SCHEMA,
    RAW_SCHEMA,
    REGION,
    SENDER,
    BATCH_TIMESTAMP,
    TIME,
    TRANSACTIONS_SCHEMA,
)
from cupel.session import create_small_df
from cupel.sources.snapshot import Snapshot
from cupel.sources.tables import BatchTable, WriteResult
from tests.support import assert_same_rows, at, batch, day, transaction, transactions


@pytest.fixture
def odd(spark, odd_snapshot) -> Snapshot:
    return Snapshot(spark, odd_snapshot)


def test_decimal_and_float_bronze_preserve_row_count_and_match_schema(odd):
    raw_df = odd.raw.read()
    unnormalized_df = raw_df.toDF(
        *(f" {name.upper().replace('_', ' ')}! " for name in raw_df.columns)
    )
    for bronze_df, schema in (
        (to_bronze(raw_df), TRANSACTIONS_SCHEMA),
        (to_float_bronze(unnormalized_df), FLOAT_TRANSACTIONS_SCHEMA),
    ):
        assert (bronze_df.schema, bronze_df.toArrow().num_rows) == (
            schema,
            raw_df.count(),
        )


def test_cleaning_does_not_depend_on_order_or_partitioning(odd):
    bronze_df = odd.bronze.read()
    assert_same_rows(
        to_silver(bronze_df.repartition(7).sortWithinPartitions(rand(1))),
        to_silver(bronze_df),
    )


@pytest.mark.parametrize(
    ("load", "upstream", "layer"),
    [
        (promotion.load_bronze, "raw", "bronze"),
        (promotion.catch_up_bronze, "raw", "bronze"),
        (promotion.load_silver, "bronze", "silver"),
        (promotion.backfill_silver, "bronze", "silver"),
    ],
)
def test_load_is_idempotent(odd, warehouse, load, upstream, layer):
    first_result, second_result = (
        load(odd.layers[upstream], warehouse.layers[layer]) for _ in range(2)
    )
    assert second_result == WriteResult()
    assert warehouse.layers[layer].read().count() == first_result.rows > 0


@pytest.mark.parametrize(
    ("upstream", "stored", "is_new"),
    [
        ([], [], False),
        ([], [1], False),
        ([1], [], True),
        ([1], [1], False),
        ([2], [1], True),
    ],
)
def test_has_new_batch(spark, warehouse, upstream, stored, is_new):
    for table, upload_days in (
        (warehouse.bronze, upstream),
        (warehouse.silver, stored),
    ):
        for upload_day in upload_days:
            table.write(
                transactions(spark, [transaction(upload=upload_day)]),
                [batch(upload_day)],
            )
    assert promotion.has_new_batch(warehouse.bronze, warehouse.silver) == is_new


def test_inferred_schema_load_cleans_extra_columns_and_reports_counts(
    spark, folder, warehouse
):
    rows = [
        transaction(region="0"),
        transaction(amount=2, region=" 0 "),
        transaction(1, region="0"),
        transaction(None),
    ]
    bronze = BatchTable(folder / "wide", None, BATCH_TIMESTAMP)
    bronze.write(
        transactions(spark, rows).withColumn("sales.channel", lit(" WEB ")), [batch(1)]
    )

    counts = promotion.load_silver_inferred_schema(bronze, warehouse.silver)
    assert counts == StageCounts(
        (batch(1),), rows_read=4, duplicates_removed=1, rows_written=2
    )
    assert_same_rows(
        warehouse.silver.read().select(REGION, "`sales.channel`"),
        [("0", "web"), (None, "web")],
    )
    assert (
        promotion.load_silver_inferred_schema(bronze, warehouse.silver) == StageCounts()
    )


def test_inferred_schema_load_reports_counts_for_batch_without_valid_rows(
    spark, warehouse
):
    warehouse.bronze.write(
        transactions(spark, [transaction(amount=-1)] * 2), [batch(1)]
    )
    counts = promotion.load_silver_inferred_schema(warehouse.bronze, warehouse.silver)
    assert counts == StageCounts((), rows_read=2, duplicates_removed=1, rows_written=0)


def test_replace_silver_batches_is_idempotent(odd):
    silver = odd.restore("silver").silver
    promotion.replace_silver_batches(odd.bronze, silver)
    after_first_run = silver.read().toArrow()
    promotion.replace_silver_batches(odd.bronze, silver)
    assert_same_rows(silver.read(), after_first_run)


def test_quarantine_and_silver_account_for_all_bronze_rows(odd, warehouse):
    promotion.clean_with_quarantine(
        odd.bronze, warehouse.silver, warehouse.rejected_rows
    )
    assert_same_rows(warehouse.silver.read(), to_silver(odd.bronze.read()))
    assert (
        warehouse.silver.read().count() + warehouse.rejected_rows.read().count()
        == odd.bronze.read().count()
    )


def test_merge_updates_transaction_only_from_newer_batch(spark, warehouse):
    current_table = warehouse.current_transactions
    merge_transactions(
        current_table,
        transactions(spark, [transaction(sender=name, upload=2) for name in "abc"]),
    )
    corrections = [
        transaction(sender=name, amount=9, upload=upload_day)
        for upload_day, name in enumerate("abc", start=1)
    ]
    for _ in range(2):
        merge_transactions(current_table, transactions(spark, corrections))
        assert_same_rows(
            current_table.read().select(SENDER, AMOUNT),
            [("a", Decimal(1)), ("b", Decimal(1)), ("c", Decimal(9))],
        )


def test_recover_timestamps_has_no_age_limit_and_skips_duplicates_of_valid_rows(spark):
    cases = [
        ("2022-02-01T00:00:00Z", "old text"),
        ("1706745601000", "milliseconds"),
        ("1706745602.5", "fraction"),
        ("1706745603000", "also in seconds"),
        ("1706745603", " Also in seconds"),
        ("yesterday", "hopeless"),
    ]
    raw_df = create_small_df(
        spark,
        [(time, sender, "r", "1", *[None] * 9, day(1)) for time, sender in cases],
        RAW_SCHEMA,
    )
    expected = [("old text", day(-730)), ("milliseconds", at(1)), ("fraction", at(2))]
    assert_same_rows(recover_timestamps(raw_df).select(SENDER, TIME), expected)
