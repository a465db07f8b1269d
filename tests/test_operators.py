"""Tests for DataFrame operators against plain Python equivalents, on data with ties, nulls and one hot key."""

import math
import random
from collections import Counter
from decimal import Decimal

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import desc, lit
from pyspark.sql.types import StructType

from cupel.operators import columns, ordered, ranking, temporal
from cupel.operators.skew import find_hot_keys
from cupel.operators.upsert import compute_changes, upsert
from cupel.session import create_small_df
from tests.support import START, assert_same_rows, at, rows_of

pytestmark = pytest.mark.usefixtures("as_if_large")

KEYS = ["hot"] * 10 + list("abcdefghijklmnopqrst")


def test_clean_column_names_keeps_first_column_on_name_collision(spark):
    cleaned_df = columns.clean_column_names(
        spark.sql("SELECT 1 AS ` Risk Score! `, 2 AS risk_score, 3 AS `a.b`")
    )
    assert (cleaned_df.columns, rows_of(cleaned_df)) == (["risk_score", "ab"], [(1, 3)])


def test_conform_to_schema_matches_by_name_and_reads_timestamp_ntz_as_utc(spark):
    df = spark.sql("SELECT TIMESTAMP_NTZ '2024-02-01 00:00:00' AS moment, 1L AS n")
    assert rows_of(
        columns.conform_to_schema(df, StructType.fromDDL("n long, moment timestamp"))
    ) == [(1, START)]


def test_conform_to_schema_rejects_type_mismatches_and_nulls_in_required_columns(spark):
    with pytest.raises(ValueError, match="double"):
        columns.conform_to_schema(
            spark.sql("SELECT 1D AS n"), StructType.fromDDL("n decimal(38,9)")
        )
    with pytest.raises(PySparkException, match="n must not be null"):
        columns.conform_to_schema(
            spark.sql("SELECT CAST(NULL AS long) AS n"),
            StructType.fromDDL("n long not null"),
        ).collect()


def test_deduplication_operators_keep_same_rows(spark):
    rng, integer_part = random.Random(1), "1" * 29
    amounts = [
        None,
        Decimal(-1),
        Decimal(2),
        Decimal(f"{integer_part}.000000001"),
        Decimal(f"{integer_part}.000000002"),
    ]
    rows = [
        (
            rng.choice([*KEYS, None]),
            rng.choice(amounts),
            rng.choice([None, "", "b"]),
            rng.choice([None, 1.0, math.nan]),
        )
        for _ in range(150)
    ]
    df = create_small_df(
        spark, rows, "key string, amount decimal(38,9), label string, score double"
    )

    def sort_key(row):
        _, amount, label, score = row
        return (
            -amounts.index(amount),
            label is None,
            label or "",
            score is None,
            score != 1.0,
        )

    counts = Counter(row[0] for row in rows)
    expected = [
        min((row for row in rows if row[0] == key), key=sort_key) for key in counts
    ]
    assert_same_rows(ranking.deduplicate(df, ["key"], ["amount"]), expected)
    assert_same_rows(
        ranking.deduplicate_with_counts(df, ["key"], ["amount"], "n"),
        [(*row, counts[row[0]]) for row in expected],
    )
    flagged = rows_of(ranking.flag_survivors(df, ["key"], ["amount"], "wins"))
    assert_same_rows([row[:-1] for row in flagged], rows)
    assert_same_rows([row[:-1] for row in flagged if row[-1]], expected)


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salting_hot_key_preserves_join_result(spark, how):
    skewed_df = create_small_df(
        spark,
        [(key, n) for n, key in enumerate([*KEYS, None] * 8)],
        "key string, n long",
    )
    lookup_df = create_small_df(
        spark, [("hot", 1), ("a", 2), ("unused", 3)], "key string, value long"
    )
    hot_keys = find_hot_keys(skewed_df, "key")
    assert list(hot_keys.shards) == ["hot"]
    assert (
        max(
            count
            for *_, count in rows_of(
                hot_keys.split(skewed_df, "key").groupBy("key", "_shard").count()
            )
        )
        <= 10
    )
    assert_same_rows(
        hot_keys.join(skewed_df, lookup_df, "key", how),
        skewed_df.join(lookup_df, "key", how),
    )


def test_exact_percentiles_across_ranges(spark):
    rng = random.Random(2)
    rows = [
        (rng.choice(KEYS), rng.choice([7, None, rng.randrange(-500, 500)]))
        for _ in range(3000)
    ]
    df = create_small_df(spark, rows, "key string, n long")
    expected = []
    for key in set(KEYS):
        values = sorted(n for row_key, n in rows if row_key == key and n is not None)
        expected.append(
            (
                key,
                len(values),
                *(values[(len(values) * p + 99) // 100 - 1] for p in (50, 99)),
            )
        )
    assert_same_rows(
        ordered.exact_percentiles(df, ["key"], "n", {"median": 50, "p99": 99}), expected
    )


def test_running_total_assigns_global_row_numbers(spark):
    numbered_df = ordered.with_running_total(
        spark.range(2000), [], [desc("id")], lit(1)
    )
    assert_same_rows(
        numbered_df.select("id", "running", "total"),
        [(n, 2000 - n, 2000) for n in range(2000)],
    )


@pytest.fixture(scope="module")
def timeline() -> list[tuple]:
    """Return (key, second, value) events, unique by key and second, spanning many five-second lookback buckets."""
    rng = random.Random(3)
    key_time_pairs = {
        (rng.choice(KEYS[7:13]), rng.randrange(-150, 150)) for _ in range(400)
    }
    return [
        (key, second, rng.choice([1, 1, 1, 2]))
        for key, second in sorted(key_time_pairs)
    ]


def make_timeline_df(spark, timeline):
    return create_small_df(
        spark,
        [(key, at(second), n) for key, second, n in timeline],
        "key string, time timestamp, n long",
    )


def events_in_lookback(timeline, key, second) -> list[tuple]:
    return [
        (time, n)
        for event_key, time, n in timeline
        if event_key == key and second - 5 <= time <= second
    ]


def test_trailing_sums(spark, timeline):
    expected = [
        (key, at(second), sum(n for _, n in events_in_lookback(timeline, key, second)))
        for key, second, _ in timeline
    ]
    assert_same_rows(
        temporal.trailing_sums(
            make_timeline_df(spark, timeline), "key", "time", 5, {"total": "n"}
        ),
        expected,
    )


def test_asof_join(spark, timeline):
    events_df = make_timeline_df(spark, timeline)
    matched_df = temporal.asof_join(events_df, events_df, "key", "time", 5)
    matched_df = matched_df.selectExpr(
        "key", "time", "event.time AS earlier", "event.n"
    )
    previous = {
        (key, second): events_in_lookback(timeline, key, second)[-2:-1]
        for key, second, _ in timeline
    }
    assert_same_rows(
        matched_df,
        [
            (key, at(time), at(prev_time), n)
            for (key, time), events in previous.items()
            for prev_time, n in events
        ],
    )


def test_find_recent_value_changes(spark, timeline):
    expected = [
        (key, at(time), n)
        for key, time, n in timeline
        if any(n != value for _, value in events_in_lookback(timeline, key, time))
    ]
    assert_same_rows(
        temporal.find_recent_value_changes(
            make_timeline_df(spark, timeline), "key", "time", "n", 5
        ),
        expected,
    )


def test_merge_intervals_combines_nested_intervals_and_those_within_max_gap(spark):
    intervals = [(0, 100), (0, 1), (10, 20), (105, 110), (116, 116), (116, 117)]
    df = create_small_df(
        spark,
        [("k", at(start), at(end), 1) for start, end in intervals],
        "key string, a timestamp, b timestamp, n long",
    )
    merged_df = temporal.merge_intervals(df, ["key"], "a", "b", 5, ["n"])
    assert_same_rows(merged_df, [("k", at(0), at(110), 4), ("k", at(116), at(117), 2)])


def test_upsert_and_compute_changes_return_only_changed_rows(spark):
    target_df = create_small_df(
        spark,
        [(None, 1), ("same", 1), ("newer", 5), ("alone", 1)],
        "key string, n long",
    )
    source_df = create_small_df(
        spark, [(None, 2), ("same", 1), ("newer", 4), ("new", 0)], "key string, n long"
    )
    assert_same_rows(
        upsert(target_df, source_df, ["key"], lambda new, old: new["n"] > old["n"]),
        [(None, 2, "updated"), ("new", 0, "inserted")],
    )
    assert_same_rows(
        compute_changes(target_df, source_df, ["key"]),
        [
            (None, 2, "updated"),
            ("newer", 4, "updated"),
            ("alone", 1, "deleted"),
            ("new", 0, "inserted"),
        ],
    )
