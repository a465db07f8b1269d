"""Tests for table storage under repeated, failed and partial writes."""

from contextlib import ExitStack
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, lit, raise_error

from cupel.operators.upsert import upsert
from cupel.schema import AMOUNT, SENDER, BATCH_TIMESTAMP, TIME, TRANSACTIONS_SCHEMA
from cupel.session import MICROSECOND_TIMESTAMPS, settings, create_small_df
from cupel.sources import catalog
from cupel.sources.keyed import KeyedTable
from cupel.sources.location import Location
from cupel.sources.scratch import keep, scratch_space, get_shared_folder
from cupel.sources.tables import (
    AppendLog,
    BatchTable,
    ExportedLayer,
    OverwriteTable,
    WriteResult,
    write_new,
)
from tests.support import assert_same_rows, batch, rows_of, transaction, transactions

SPARK_ERRORS = (PySparkException, Py4JJavaError)


def local(location) -> Path:
    return Path(location.path.removeprefix("file:"))


def parquet_files(location) -> set[Path]:
    return set(local(location).rglob("*.parquet"))


def make_uploads(spark, **batch_by_sender: int):
    return transactions(
        spark,
        [
            transaction(sender=sender, upload=batch_id)
            for sender, batch_id in batch_by_sender.items()
        ],
    )


def read_senders(table) -> list[str]:
    return sorted(sender for (sender,) in rows_of(table.read(), SENDER))


def test_missing_table_has_no_watermark_and_raises_on_read(warehouse):
    assert warehouse.silver.mark() is None
    assert warehouse.silver.read_or_empty().schema == TRANSACTIONS_SCHEMA
    with pytest.raises(FileNotFoundError):
        warehouse.silver.read()


def test_corrupt_export_raises_instead_of_reading_as_empty(folder):
    export = ExportedLayer(
        folder / "silver.parquet", TRANSACTIONS_SCHEMA, BATCH_TIMESTAMP
    )
    # Simulate corruption with a file that is not valid Parquet.
    export.location.create_text("no Parquet here")
    with pytest.raises(SPARK_ERRORS):
        export.mark()


def test_write_overwrites_only_target_batches(spark, warehouse):
    table = warehouse.silver
    assert (
        table.write(
            make_uploads(spark, a=1, b=2, c=3), [batch(1), batch(2), batch(3)]
        ).rows
        == 3
    )
    files_before = parquet_files(table.folder_of(batch(1)))
    assert table.write(make_uploads(spark, d=2), [batch(2), batch(3)]) == WriteResult(
        (batch(2),), rows=1
    )
    assert read_senders(table) == ["a", "d"]
    assert table.mark() == batch(2)
    assert parquet_files(table.folder_of(batch(1))) == files_before


def test_write_rejects_unexpected_batches_and_schema_mismatch(spark, warehouse):
    table = warehouse.silver
    table.write(make_uploads(spark, a=1), [batch(1)])
    with pytest.raises(SPARK_ERRORS, match="none of the batches"):
        table.write(make_uploads(spark, b=1, c=2), [batch(2)])
    with pytest.raises(ValueError, match=AMOUNT):
        BatchTable(table.location, None, BATCH_TIMESTAMP).write(
            make_uploads(spark, c=2).withColumn(AMOUNT, lit(1.0)), [batch(2)]
        )
    assert read_senders(table) == ["a"]


def test_uncommitted_batch_is_invisible_until_rewritten(spark, warehouse):
    table = warehouse.silver
    table.write(make_uploads(spark, a=1), [batch(1)])
    write_new(make_uploads(spark, b=2), table.folder_of(batch(2)) / "write=1")
    assert (table.mark(), read_senders(table)) == (batch(1), ["a"])
    table.write(make_uploads(spark, b=2, c=2), [batch(2)])
    assert read_senders(table) == ["a", "b", "c"]


def test_writes_timestamps_as_utc_microseconds_and_preserves_session_conf(
    spark, warehouse
):
    conf_before = {key: spark.conf.get(key) for key in MICROSECOND_TIMESTAMPS}
    warehouse.bronze.write(
        make_uploads(spark, a=1).select(*reversed(TRANSACTIONS_SCHEMA.names)),
        [batch(1)],
    )
    parquet_schema = pq.read_schema(*parquet_files(warehouse.bronze.location))
    assert parquet_schema.names == TRANSACTIONS_SCHEMA.names
    assert {
        str(parquet_schema.field(name).type) for name in (TIME, BATCH_TIMESTAMP)
    } == {"timestamp[us, tz=UTC]"}
    assert {key: spark.conf.get(key) for key in MICROSECOND_TIMESTAMPS} == conf_before


def test_append_is_idempotent(spark, folder):
    log = AppendLog(folder)
    for entry in (10, 9, 10):
        log.append(spark.range(entry, entry + 1), entry)
    assert log.entries() == [9, 10]
    assert_same_rows(AppendLog(folder).read(), [(9,), (10,)])


@pytest.mark.parametrize("adaptive", ["true", "false"])
def test_failure_in_final_write_preserves_previous_report(spark, folder, adaptive):
    report = OverwriteTable(folder, "id long")
    report.replace(spark.range(2))
    failing_df = (
        spark.range(100)
        .repartition(4)
        .selectExpr("IF(id = 99, raise_error('lost'), id) AS id")
    )
    with settings(spark, {"spark.sql.adaptive.enabled": adaptive}), pytest.raises(
        SPARK_ERRORS, match="lost"
    ):
        report.replace(failing_df)
    assert_same_rows(OverwriteTable(folder, "id long").read(), [(0,), (1,)])


def test_batch_overwrite_is_atomic(spark, warehouse, monkeypatch):
    table = warehouse.silver
    table.write(make_uploads(spark, old=1), [batch(1)])

    def interrupt_commit(_marker: Location) -> None:
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Location, "touch", interrupt_commit)
        table.write(make_uploads(spark, unfinished=1), [batch(1)])
    assert read_senders(table) == ["old"]
    table.write(make_uploads(spark, new=1), [batch(1)])
    assert read_senders(table) == ["new"] and len(table.superseded()) == 2


def test_table_instance_deletes_only_its_own_superseded_folders(spark, warehouse):
    warehouse.silver.write(make_uploads(spark, first=1), [batch(1)])
    second_writer = BatchTable(warehouse.silver.location, None, BATCH_TIMESTAMP)
    for _ in range(2):
        second_writer.write(make_uploads(spark, second=1), [batch(1)])
    (remaining_folder,) = second_writer.discard_own_superseded()
    assert rows_of(spark.read.parquet(remaining_folder.pattern), SENDER) == [("first",)]
    assert (
        read_senders(second_writer) == ["second"]
        and len(second_writer.superseded()) == 1
    )


@pytest.fixture
def keyed(spark, folder):
    table = KeyedTable(folder, "key long, n long", ["key"], floor(col("key") / 10))
    merge(table, [(-1, 0), (1, 0), (11, 0)])
    return table


def merge(table, rows, version=None):
    source_df = create_small_df(table.location.spark, rows, table.schema)
    table.merge(
        source_df,
        lambda target, updates: upsert(
            target, updates, ["key"], lambda a, b: a["n"] > b["n"]
        ),
        version,
    )


def count_rows_on_disk(table) -> int:
    return sum(
        pq.read_metadata(file).num_rows for file in parquet_files(table.location)
    )


def test_merge_across_all_partitions_writes_only_changed_rows(keyed):
    merge(keyed, [(-1, 0), (1, -5), (11, 1), (12, 1)])
    assert count_rows_on_disk(keyed) == 3 + 2
    expected = [
        (-1, 0, "kept"),
        (1, 0, "kept"),
        (11, 1, "updated"),
        (12, 1, "inserted"),
    ]
    assert_same_rows(keyed.read_with_outcome(), expected)
    merge(keyed, [(11, 1), (12, 1)])
    assert count_rows_on_disk(keyed) == 3 + 2
    assert rows_of(keyed.read_with_outcome(), "outcome") == [("kept",)] * 4


def test_compaction_skips_large_layer_and_preserves_deletes(spark, keyed):
    expected = {key: 0 for key in range(30) if key != 11}
    keyed.replace(create_small_df(spark, expected.items(), keyed.schema))
    for n in range(1, 9):
        assert keyed.superseded() == []
        keyed.put(create_small_df(spark, [(n % 3, n)], keyed.schema))
        expected[n % 3] = n
    assert_same_rows(keyed.read(), list(expected.items()))
    assert (
        sum(spark.read.parquet(layer.pattern).count() for layer in keyed.superseded())
        == 6
    )
    with pytest.raises(ValueError, match="cannot be redone"):
        merge(keyed, [(11, 1)], version=1)


def test_failed_merge_preserves_existing_rows(keyed):
    failing_columns = {
        "n": raise_error("stopped").cast("long"),
        "outcome": lit("updated"),
    }
    with pytest.raises(SPARK_ERRORS, match="stopped"):
        keyed.merge(keyed.read(), lambda target, _: target.withColumns(failing_columns))
    assert_same_rows(keyed.read(), [(-1, 0), (1, 0), (11, 0)])
    merge(keyed, [(1, 5)])
    assert_same_rows(keyed.read(), [(-1, 0), (1, 5), (11, 0)])


def test_replayed_merge_starts_from_previous_version(spark, keyed):
    for _ in range(2):
        source_df = create_small_df(spark, [(1, 0)], keyed.schema)
        keyed.merge(
            source_df,
            lambda target, _: target.selectExpr(
                "key", "n + 7 AS n", "'updated' AS outcome"
            ),
            version=1,
        )
    assert_same_rows(keyed.read(), [(-1, 0), (1, 7), (11, 0)])


def test_scratch_space_uses_shared_folder_and_cleans_up_only_its_own_files(spark):
    shared_dir = local(get_shared_folder(spark))
    assert shared_dir == Path(spark.conf.get("spark.checkpoint.dir"))
    retained = keep(spark.range(3))
    paths_before = set(shared_dir.iterdir())
    with scratch_space(spark) as scratch:
        saved = scratch.save(spark.range(5), top=F.max("id"))
        assert (saved.count, saved.measures) == (5, {"top": 4})
        assert set(shared_dir.iterdir()) > paths_before
    assert set(shared_dir.iterdir()) == paths_before
    assert retained.rows.count() == 3


def test_registered_tables_expose_only_committed_batches_to_sql(spark, warehouse):
    warehouse.silver.write(make_uploads(spark, a=1), [batch(1)])
    write_new(
        make_uploads(spark, half_written=3),
        warehouse.silver.folder_of(batch(3)) / "write=1",
    )
    table_names = catalog.register(warehouse, "refinery")
    assert [spark.table(name).count() for name in table_names] == [0, 0, 1, 0, 0]
    warehouse.silver.write(make_uploads(spark, b=2), [batch(2)])
    catalog.register(warehouse, "refinery")
    assert_same_rows(
        spark.sql(f"SELECT {SENDER} FROM refinery.silver"), [("a",), ("b",)]
    )
    warehouse.silver.write(make_uploads(spark, c=2), [batch(1), batch(2)])
    warehouse.region_risk.replace(
        create_small_df(spark, [("asia", 1.0)], warehouse.region_risk.schema)
    )
    catalog.register(warehouse, "refinery")
    assert rows_of(spark.sql(f"SELECT {SENDER} FROM refinery.silver")) == [("c",)]
    assert rows_of(spark.table("refinery.region_risk_average")) == [("asia", 1.0)]


def test_overlapping_settings_apply_until_last_context_exits(spark):
    ((key, value),) = MICROSECOND_TIMESTAMPS.items()
    first, second = ExitStack(), ExitStack()
    for stack in (first, second):
        stack.enter_context(settings(spark, MICROSECOND_TIMESTAMPS))
    first.close()
    assert spark.conf.get(key) == value
    second.close()
    assert spark.conf.get(key, None) is None
