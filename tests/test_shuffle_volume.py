"""Tests that merges minimize shuffle volume without changing their results."""

from decimal import Decimal

import pytest

from cupel.layers.current import merge_transactions
from cupel.operators.sieve import split_by_bloom_filter
from cupel.schema import AMOUNT, SENDER
from cupel.session import create_small_df
from cupel.sources import keyed
from cupel.sources.tables import write_new
from tests.support import (
    assert_same_rows,
    get_physical_plan,
    rows_of,
    transaction,
    transactions,
)

pytestmark = pytest.mark.usefixtures("as_if_large")


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    probe_rows = [(None,), *((n,) for n in range(20_000))]
    build_rows = [(None,), *((n,) for n in range(0, 20_000, 10))]
    dfs = (
        create_small_df(spark, rows, "key long") for rows in (probe_rows, build_rows)
    )
    candidates, unmatched = map(
        rows_of, split_by_bloom_filter(*dfs, ["key"], len(build_rows))
    )
    assert_same_rows(candidates + unmatched, probe_rows)
    assert set(build_rows) <= set(candidates)
    assert len(unmatched) > 17_000


def test_initial_merge_shuffles_once(spark, warehouse, monkeypatch):
    plans = []

    def capture_plan_and_write(df, *args):
        plans.append(get_physical_plan(df))
        write_new(df, *args)

    monkeypatch.setattr(keyed, "write_new", capture_plan_and_write)
    merge_transactions(
        warehouse.current_transactions, transactions(spark, map(transaction, range(20)))
    )
    assert [plan.count("Exchange") for plan in plans] == [1]


def test_bloom_filtered_merge_handles_null_and_hot_keys(spark, warehouse, monkeypatch):
    monkeypatch.setattr(keyed, "_MAX_UNSIFTED_ROWS", 0)
    table = warehouse.current_transactions
    target_rows = [
        transaction(sender=name, upload=2)
        for name in ("hot", "stale", "untouched", None)
    ]
    source_rows = [transaction(sender="hot", amount=n, upload=3) for n in range(40)]
    source_rows += [
        transaction(sender=name, amount=9, upload=n)
        for name, n in (("stale", 2), ("new", 1), (None, 3))
    ]
    for rows in (target_rows, source_rows):
        merge_transactions(table, transactions(spark, rows))
    expected = [
        ("hot", Decimal(39), "updated"),
        (None, Decimal(9), "updated"),
        ("new", Decimal(9), "inserted"),
    ]
    expected += [(name, Decimal(1), "kept") for name in ("stale", "untouched")]
    assert_same_rows(
        table.read_with_outcome().select(SENDER, AMOUNT, "outcome"), expected
    )
