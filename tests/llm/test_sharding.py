"""Test the consistent hash ring: load balancing, limited data movement and clockwise overflow."""

import zlib
from bisect import bisect_right
from collections import Counter

from pyspark.sql.functions import col, xxhash64

from cupel.llm import queries
from cupel.llm.sharding import _position, assign_shards, write_shards
from tests.llm.support import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    documents,
    with_conflicting_columns,
)
from tests.support import rows_of


def assert_balanced_and_contiguous(
    assignments: list[tuple[int, int]], num_shards: int
) -> None:
    loads = Counter(shard for shard, _ in assignments)
    assert sorted(assignments) == [
        (shard, slot) for shard in range(num_shards) for slot in range(loads[shard])
    ]
    assert max(loads.values()) - min(loads[shard] for shard in range(num_shards)) <= 1


def test_clockwise_probing_skips_only_full_shards(spark):
    keys = spark.range(2000).select(
        col("id").alias("doc_id"), xxhash64("id").alias("hash")
    )
    assignments = rows_of(
        assign_shards(keys, 10, virtual_nodes=3, slack=0.25), "hash", "shard"
    )
    loads = Counter(shard for _, shard in assignments)
    assert max(loads.values()) == 250
    ring = sorted(
        (_position(shard, node), shard) for shard in range(10) for node in range(3)
    )
    positions, owners = zip(*ring, strict=True)
    for position, shard in assignments:
        probe_order = (owners * 2)[bisect_right(positions, position) :]
        assert all(
            loads[skipped] == 250 for skipped in probe_order[: probe_order.index(shard)]
        )


def test_adding_shard_reassigns_few_rows_and_repartitioning_reassigns_none(spark):
    keys = spark.range(20_000).toDF("doc_id")
    before, repartitioned = (
        sorted(rows_of(assign_shards(keys.repartition(num_partitions), 20)))
        for num_partitions in (2, 7)
    )
    after = sorted(rows_of(assign_shards(keys, 21)))
    assert before == repartitioned
    assert (
        sum(old[1] != new[1] for old, new in zip(before, after, strict=True))
        < 2.5 * len(before) / 21
    )
    assert_balanced_and_contiguous([row[1:] for row in after], 21)


def test_shards_stay_balanced_with_skewed_keys_null_keys_and_duplicates(
    spark, tmp_path
):
    docs = with_conflicting_columns(
        documents(spark, [*EDGE_CASE_TEXTS, *"abcdefghijklmnop"], ["en", "en", None])
    )
    write_shards(
        assign_shards(docs.union(docs), 7, key_col="lang"),
        str(tmp_path / "shards"),
        rows_per_file=4,
    )
    stored = spark.read.parquet(str(tmp_path / "shards")).toArrow()
    assert len(stored) == 46 and set(rows_of(stored, *CONFLICTING_COLUMNS)) == {
        ("mine",) * len(CONFLICTING_COLUMNS)
    }
    assert_balanced_and_contiguous(rows_of(stored, "shard", "slot"), 7)


def test_fewer_rows_than_shards(spark):
    assert assign_shards(documents(spark, []), 5).collect() == []
    assert_balanced_and_contiguous(
        rows_of(assign_shards(documents(spark, "abc"), 5), "shard", "slot"), 5
    )


def test_sample_corpus_shard_manifest(spark, sample_snapshot):
    texts = rows_of(
        queries.read_table(spark, sample_snapshot, "documents"), "doc_id", "text"
    )
    manifest = queries.bounded_ring_shards(spark, sample_snapshot).toArrow()
    expected = [
        (doc_id, len(text.encode()) + 16, zlib.crc32(text.encode()), "rows", None)
        for doc_id, text in texts
    ]
    assert sorted(
        rows_of(manifest, "doc_id", "size", "text_crc32", "law", "grown_shard")
    ) == sorted(expected)
    assert_balanced_and_contiguous(rows_of(manifest, "shard", "slot"), 40)
