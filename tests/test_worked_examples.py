"""Tests for reports and data quality profiles on a small snapshot, with hand-calculated expected results."""

from decimal import Decimal

import pytest

from cupel.graph import queries as graph
from cupel.quality import queries as quality
from cupel.reports import queries as reports
from cupel.schema import REGION
from tests.support import assert_same_rows, day, rows_of, transaction, write_snapshot

SILVER = [
    transaction(0, "a", "b", 50, score=10.0),
    transaction(10, "a", "c", 30, score=40.0),
    transaction(0, "a", "b", 50, score=10.0, upload=3),
    transaction(20, "a", "b", 5, score=None, upload=3),
    transaction(30, "b", "c", 4, kind="transfer", region=None, upload=3),
    transaction(31, "b", "c", 4, kind="transfer", region=None, upload=3),
    transaction(40, "c", "a", 9, kind="transfer", region=None, upload=3),
    transaction(300_000, "a", "b", 20, kind="transfer", region=None, upload=3),
]
BRONZE = [transaction(region=region) for region in ("Asia", " asia", "Asia", "europe")]
RAW = [
    ("0", "s", "r", amount, *[None] * 9, day(1))
    for amount in (" 1 ", "1,5", "1,5", "ten", None)
]


@pytest.fixture(scope="module")
def tiny(tmp_path_factory) -> str:
    tables = {
        "silver_transactions": SILVER,
        "bronze_transactions": BRONZE,
        "raw_transactions": RAW,
    }
    return write_snapshot(tmp_path_factory.mktemp("tiny"), **tables)


def test_region_risk_after_each_batch(spark, tiny):
    expected = [
        (day(1), "asia", 2, 25.0),
        (day(3), "asia", 4, 20.0),
        (day(3), None, 4, 10.0),
    ]
    assert_same_rows(reports.region_risk_history(spark, tiny), expected)


def test_top_receiver_drops_in_rank_after_smaller_sale(spark, tiny):
    expected = [
        (day(1), 1, "b", 50),
        (day(1), 2, "c", 30),
        (day(3), 1, "c", 30),
        (day(3), 2, "b", 5),
    ]
    assert_same_rows(
        reports.top_sales_history(spark, tiny).drop("date_hour_transaction"), expected
    )


def test_duplicate_transaction_biases_average_risk_score(spark, tiny):
    asia_df = reports.region_risk_repeat_bias(spark, tiny).filter("region = 'asia'")
    metrics = rows_of(
        asia_df,
        "row_count",
        "transactions",
        "average_risk_score",
        "deduplicated_risk_score",
        "bias",
    )
    assert metrics == [(4, 3, 20.0, 25.0, -5.0)]


def test_triangle_amount_is_minimum_edge_weight(spark, tiny):
    assert rows_of(graph.transfer_triangles(spark, tiny)) == [
        ("a", "b", "c", Decimal(8))
    ]


def test_late_arrival_profile_reports_upload_delays(spark, tiny):
    expected = [
        (day(1), 2, 0, 0, 86_390, 86_400, 86_400),
        (day(3), 6, 1, 5, 259_169, 259_200, 259_200),
    ]
    assert_same_rows(quality.late_arrival_profile(spark, tiny), expected)


def test_spelling_variants_are_grouped_by_normalized_value(spark, tiny):
    assert rows_of(quality.spelling_variants(spark, tiny)) == [
        (REGION, "asia", 2, 3, "Asia")
    ]


def test_cast_failure_profile_reports_unparseable_amounts(spark, tiny):
    profile_df = quality.cast_failure_profile(spark, tiny).filter(
        "column_name = 'amount'"
    )
    assert rows_of(profile_df) == [(day(1), "amount", 5, 1, 3, "1,5")]
