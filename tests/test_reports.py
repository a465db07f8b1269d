"""Tests for report publishing, incremental updates, and error bounds of approximate aggregations."""

from bisect import bisect_left, bisect_right
from decimal import Decimal

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import raise_error

from cupel.functions.sql import utc_date
from cupel.reports import estimates, gold, incremental, queries
from cupel.schema import AMOUNT, RECEIVER, REGION, SCORE, SENDER, BATCH_TIMESTAMP, TIME
from cupel.sources.snapshot import Snapshot
from tests.support import (
    assert_same_rows,
    at,
    batch,
    rows_of,
    run_sql,
    transaction,
    transactions,
)


def test_refresh_overwrites_previous_report(spark, warehouse):
    gold.refresh_gold(
        transactions(spark, [transaction(receiver="old", region="europe")]), warehouse
    )
    gold_df = gold.refresh_gold(
        transactions(spark, [transaction(receiver="new", region="asia")]), warehouse
    )
    assert_same_rows(gold_df.select("subject"), [("asia",), ("new",)])


def test_failed_publish_preserves_previous_report(spark, odd_snapshot, warehouse):
    gold.publish_region_risk(transactions(spark, [transaction()]), warehouse)
    failing_df = (
        Snapshot(spark, odd_snapshot)
        .silver.read()
        .withColumn(SCORE, raise_error("lost").cast("double"))
    )
    with pytest.raises(PySparkException, match="lost"):
        gold.publish_region_risk(failing_df, warehouse)
    assert rows_of(warehouse.region_risk.read()) == [("asia", 10.0)]


def test_batches_are_counted_once_regardless_of_order_and_grouping(spark, warehouse):
    new_rows = [transaction(score=20.0, upload=2), transaction(score=60.0, upload=3)]
    warehouse.bronze.write(transactions(spark, new_rows), [batch(2), batch(3)])
    incremental.init_region_metrics(
        transactions(spark, [transaction(score=10.0)]), warehouse
    )
    for batches in ([batch(3)], [batch(2), batch(3)], [batch(2)]):
        totals_df = incremental.update_region_risk(warehouse.bronze, batches, warehouse)
    assert rows_of(totals_df) == [("asia", 3, 2, 3, 30.0)]
    assert rows_of(warehouse.region_risk.read()) == [("asia", 30.0)]


def test_merge_latest_sales_ignores_late_and_duplicate_sales(spark, warehouse):
    for sale in (
        transaction(10, amount=5),
        transaction(0, amount=900),
        transaction(10, amount=5),
    ):
        incremental.merge_latest_sales(
            warehouse.latest_sales, transactions(spark, [sale])
        )
        assert rows_of(warehouse.latest_sales.read()) == [("r", Decimal(5), at(10))]


def is_close(estimate: int, exact: int) -> bool:
    return abs(estimate - exact) <= max(2, 0.05 * exact)


def test_approx_distinct_addresses_are_within_tolerance(spark, snapshot):
    query = f"""
        SELECT {REGION}, {utc_date(TIME)}, count(*), count(DISTINCT {SENDER}), count(DISTINCT {RECEIVER})
        FROM silver_transactions GROUP BY ALL"""
    exact = {row[:3]: row[3:] for row in rows_of(run_sql(snapshot, query))}
    approx = {
        row[:3]: row[3:]
        for row in rows_of(queries.approx_distinct_addresses(spark, snapshot))
    }
    assert approx.keys() == exact.keys()
    assert all(all(map(is_close, approx[group], exact[group])) for group in exact)


def test_high_cardinality_estimates_are_accurate_and_ignore_duplicates_and_order(spark):
    df = spark.range(50_000, numPartitions=1).selectExpr(
        f"string(id) AS {SENDER}",
        f"'' AS {RECEIVER}",
        f"'asia' AS {REGION}",
        f"timestamp_seconds(0) AS {TIME}",
    )
    baseline, with_duplicates = (
        rows_of(estimates.daily_distinct_addresses(silver_df), "senders", "receivers")
        for silver_df in (df, df.union(df).repartition(5))
    )
    assert baseline == with_duplicates
    assert is_close(baseline[0][0], 50_000) and baseline[0][1] == 1


def test_approx_address_growth_is_within_tolerance(spark, snapshot):
    query = f"""
        SELECT {BATCH_TIMESTAMP}, count(*), list({SENDER}) || list({RECEIVER}) FROM silver_transactions GROUP BY 1 ORDER BY 1"""
    growth = sorted(rows_of(queries.approx_address_growth(spark, snapshot)))
    seen = set()
    for (batch_timestamp, count, addresses), actual in zip(
        rows_of(run_sql(snapshot, query)), growth, strict=True
    ):
        seen.update(addresses)
        assert actual[:2] == (batch_timestamp, count)
        assert is_close(actual[2], len(set(addresses))) and is_close(
            actual[3], len(seen)
        )


def test_sketches_are_built_only_for_new_batches(spark, warehouse):
    for batch_id, sender in ((2, "a"), (1, "b")):
        warehouse.silver.write(
            transactions(spark, [transaction(sender=sender, upload=batch_id)]),
            [batch(batch_id)],
        )
        estimates.sketch_new_batches(warehouse.silver, warehouse.address_sketches)
    growth_df = estimates.address_growth(warehouse.address_sketches.read())
    assert_same_rows(growth_df.drop(BATCH_TIMESTAMP), [(1, 2, 2), (1, 2, 3)])


def test_approx_quantiles_are_input_values_within_rank_error(spark, snapshot):
    query = " UNION ALL ".join(
        f"SELECT {REGION}, '{measure}', list({value} ORDER BY {value}) FROM silver_transactions "
        f"WHERE isfinite({value}) GROUP BY 1"
        for measure, value in (("amount", f"{AMOUNT}::TEXT::DOUBLE"), ("score", SCORE))
    )
    exact = {
        (region, measure): values
        for region, measure, values in rows_of(run_sql(snapshot, query))
    }
    approx = rows_of(queries.approx_region_quantiles(spark, snapshot))
    assert_same_rows(
        [row[:3] for row in approx],
        [(*group, percent) for group in exact for percent in (50, 90, 99)],
    )
    for region, measure, percent, count, estimate in approx:
        values = exact[region, measure]
        assert count == len(values) and estimate in values
        assert bisect_left(values, estimate) <= (percent / 100 + 0.002) * count + 1
        assert bisect_right(values, estimate) >= (percent / 100 - 0.002) * count - 1


def test_finds_heavy_hitter_among_many_rare_receivers(spark):
    receivers_df = spark.range(40_000).selectExpr(
        f"IF(id % 200 = 0, 'heavy', string(id)) AS {RECEIVER}"
    )
    assert rows_of(estimates.find_heavy_hitter_receivers(receivers_df)) == [
        ("heavy", 200, 40_000)
    ]
