"""Physical plan checks that core jobs scale: shuffle counts, map-side deduplication, pushdown and pruning."""

import re

import pytest

from cupel.fraud import addresses, signals
from cupel.layers.bronze import to_bronze, to_float_bronze
from cupel.layers.silver import newest_copies, to_silver
from cupel.quality import accounting, profiles
from cupel.quality.rules import (
    BUILTIN_RULES,
    group_rules_by_table,
    evaluate_rules,
    find_violations,
)
from cupel.reports import regions, sales
from cupel.schema import AMOUNT, RAW_BATCH_TIMESTAMP, REGION, SCORE, TYPE
from cupel.session import settings
from cupel.sources.snapshot import Snapshot
from tests.support import get_physical_plan

SILVER_RULES = group_rules_by_table(BUILTIN_RULES)["silver"]


@pytest.fixture(scope="module")
def tables(spark, sample_snapshot) -> Snapshot:
    return Snapshot(spark, sample_snapshot)


@pytest.mark.parametrize(
    ("transform", "layer", "shuffles"),
    [
        (to_bronze, "raw", 0),
        (to_float_bronze, "raw", 0),
        (to_silver, "bronze", 1),
        (lambda df: newest_copies(df, "copies"), "silver", 1),
        (lambda df: evaluate_rules(df, SILVER_RULES), "silver", 1),
        (lambda df: find_violations(df, SILVER_RULES), "silver", 0),
        (regions.region_risk, "silver", 1),
        (regions.segment_totals, "silver", 2),
        (sales.top_sales, "silver", 1),
        (accounting.repeated_transactions, "silver", 1),
        (profiles.cast_failures, "raw", 2),
        (profiles.column_statistics, "bronze", 2),
        (addresses.address_profiles, "silver", 2),
        (signals.bursts, "silver", 3),
    ],
)
def test_plan_has_single_scan_expected_shuffles_and_no_python_udfs(
    tables, transform, layer, shuffles
):
    plan = get_physical_plan(transform(tables.layers[layer].read()))
    assert (plan.count("FileScan"), plan.count("Exchange")) == (1, shuffles)
    assert not re.search("Python|Pandas|Cartesian|NestedLoop", plan)


def test_partial_deduplication_runs_before_shuffle(tables):
    pre_shuffle_plan = get_physical_plan(to_silver(tables.bronze.read())).partition(
        "Exchange"
    )[2]
    assert re.search(r"WindowGroupLimit .* Partial", pre_shuffle_plan)


def test_scans_use_predicate_pushdown_and_column_pruning(spark, tables):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        assert f"EqualTo({TYPE},sale)" in get_physical_plan(
            sales.top_sales(tables.silver.read())
        )
        assert f"GreaterThanOrEqual({AMOUNT}," in get_physical_plan(
            to_silver(tables.bronze.read())
        )
        assert f"EqualTo({RAW_BATCH_TIMESTAMP}," in get_physical_plan(
            tables.raw.read([tables.raw.mark()])
        )
        assert f"struct<{REGION}:string,{SCORE}:double>" in get_physical_plan(
            regions.region_risk(tables.silver.read())
        )


def test_batch_read_prunes_other_partitions(tables):
    raw = tables.restore("raw").raw
    files = raw.read([raw.mark()]).inputFiles()
    assert files and all(f"batch_id={raw.mark()}/" in file for file in files)
