"""Tests for fraud signal boundary conditions and unbiased stratified sampling."""

from collections import Counter
from decimal import Decimal

from pyspark.sql.functions import rand

from cupel.fraud import queries, signals
from cupel.fraud.sampling import stratified_sample
from cupel.schema import AMOUNT, CATEGORY, REGION, TRANSACTIONS_SCHEMA
from tests.support import (
    assert_same_rows,
    at,
    rows_of,
    run_sql,
    transaction,
    transactions,
)


def test_burst_window_is_inclusive_and_ignores_duplicates(spark):
    rows = [transaction(time) for time in (0, 1, 2, 3, 600, 602.000001)] + [
        transaction(0, amount=5, upload=2)
    ] * 9
    assert rows_of(signals.bursts(transactions(spark, rows))) == [
        ("s", at(600), 5, Decimal(9))
    ]


def test_burst_sum_stays_exact_after_35_digit_amount_leaves_window(spark):
    rows = [
        transaction(0, amount="12345678901234567890123456.123456789"),
        *map(transaction, range(1000, 1005)),
    ]
    assert rows_of(signals.bursts(transactions(spark, rows))) == [
        ("s", at(1004), 5, Decimal(5))
    ]


def test_outlier_must_exceed_ten_times_lower_median(spark):
    amounts = [1] * 5 + [2] * 3 + [10, "10.000000001"]
    rows = [transaction(time, amount=amount) for time, amount in enumerate(amounts)]
    outliers = rows_of(
        signals.find_amount_outliers(transactions(spark, rows)),
        AMOUNT,
        "sender_median",
        "sender_transactions",
    )
    assert outliers == [(Decimal("10.000000001"), Decimal(1), 10)]


def test_pass_through_matches_only_latest_incoming_transfer(spark):
    transfers = [
        (0, "a", "relay", 100),
        (0, "relay", "same instant", 100),
        (1, "relay", "too little", "79.999999999"),
        (3600, "relay", "just in time", 80),
        (3601, "relay", "too late", 100),
        (9000, "a", "relay", 100),
        (9001, "b", "relay", 1),
        (9002, "relay", "not the last", 100),
    ]
    silver_df = transactions(
        spark, [transaction(*transfer, kind="transfer") for transfer in transfers]
    )
    assert rows_of(
        signals.find_pass_throughs(silver_df), "source_address", "target_address"
    ) == [("a", "just in time")]


def test_review_sample_has_up_to_twenty_distinct_source_rows_per_stratum(
    spark, snapshot
):
    def get_stratum(row: tuple) -> tuple:
        return (
            row[TRANSACTIONS_SCHEMA.names.index(REGION)],
            row[TRANSACTIONS_SCHEMA.names.index(CATEGORY)],
        )

    def serialize_row(row: tuple) -> str:
        return repr(row).replace("-0.0,", "0.0,")

    distinct_rows = rows_of(
        run_sql(snapshot, "SELECT DISTINCT * FROM silver_transactions")
    )
    stratum_sizes = Counter(map(get_stratum, distinct_rows))
    sample = rows_of(queries.review_sample(spark, snapshot))
    assert Counter(map(get_stratum, sample)) == {
        stratum: min(size, 20) for stratum, size in stratum_sizes.items()
    }
    assert all(row[-1] == stratum_sizes[get_stratum(row)] for row in sample)
    assert Counter(serialize_row(row[:-1]) for row in sample) <= Counter(
        map(serialize_row, distinct_rows)
    )


def test_stratified_sample_is_uniform_and_deterministic_per_seed(spark):
    df = spark.range(10_000).selectExpr("id div 10 AS stratum", "id % 10 AS member")
    sample = rows_of(stratified_sample(df, ["stratum"], 2, seed=7))
    assert all(
        150 < count < 250
        for count in Counter(member for _, member, _ in sample).values()
    )
    shuffled_duplicates_df = df.union(df).repartition(5).sortWithinPartitions(rand(1))
    assert_same_rows(
        stratified_sample(shuffled_duplicates_df, ["stratum"], 2, seed=7), sample
    )
    assert (
        300
        < len(set(rows_of(stratified_sample(df, ["stratum"], 2, seed=8))) & set(sample))
        < 500
    )
