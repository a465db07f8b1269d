"""Parquet tables with idempotent writes.

Every write goes to a new folder, which becomes visible to readers only once it has a commit marker. Until then they
see the previous version, so a job can safely fail at any point. Superseded folders are left for a retention policy to
expire. Concurrent writers to the same table are not supported.

A batch ID is the batch timestamp in epoch microseconds. Lists of batch IDs grow with the number of uploads, not rows.
"""

import json
import re
import time
from abc import ABC, abstractmethod
from collections.abc import Collection, Iterable, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    expr,
    raise_error,
    unix_micros,
    when,
)
from pyspark.sql.types import StringType, StructField, StructType

from cupel.operators.columns import conform_to_schema, localize_timestamps_to_utc
from cupel.session import MICROSECOND_TIMESTAMPS, settings, create_small_df
from cupel.sources.location import Location, OwnedFolder, TemporaryFolder

_COMPLETE, _EMPTIED = "_COMPLETE", "_EMPTIED"

# Cleaned column names never contain a hyphen, so this name cannot collide with them.
_BATCH = "batch-id"

# Up to this many partitions, every task may write one file per partition. Above it, rows are rebalanced first.
_FEW_PARTITIONS = 16


def list_batches(rows: DataFrame, timestamp_col: str) -> list[int]:
    """Return the distinct batch IDs in `rows`, oldest first."""
    return sorted(
        row[0] for row in rows.select(unix_micros(timestamp_col)).distinct().collect()
    )


class Layer(ABC):
    """A readable table whose rows are grouped into batches."""

    location: Location
    stamp: str

    @abstractmethod
    def batches(self) -> list[int]:
        """List the non-empty batches, oldest first. A missing table has none; any other read error is raised."""

    @abstractmethod
    def read(self, batch_ids: Collection[int] | None = None) -> DataFrame:
        """Read the given batches, or the whole table by default. A full read of a missing table raises an error."""

    def read_or_empty(self) -> DataFrame:
        """Read the whole table, or return an empty DataFrame if it does not exist."""
        return self.read() if self.location.exists() else self.read([])

    def mark(self) -> int | None:
        """Return the high-water mark: the latest batch ID, or None if the table is empty."""
        return max(self.batches(), default=None)

    def batches_after(self, high_water_mark: int | None) -> list[int]:
        """List the batches strictly after `high_water_mark`, or all batches if it is None."""
        return [
            batch_id
            for batch_id in self.batches()
            if high_water_mark is None or batch_id > high_water_mark
        ]


class ExportedLayer(Layer):
    """A read-only layer exported as plain Parquet. Batches are selected using predicate pushdown."""

    def __init__(self, location: Location, schema: StructType, timestamp_col: str):
        self.location = location
        self.stamp = timestamp_col
        self._declared = schema

    @cached_property
    def _rows(self) -> DataFrame:
        return localize_timestamps_to_utc(
            self.location.spark.read.parquet(self.location.pattern)
        )

    @cached_property
    def _batches(self) -> list[int]:
        return list_batches(self._rows, self.stamp) if self.location.exists() else []

    def batches(self) -> list[int]:
        return list(self._batches)

    def read(self, batch_ids: Collection[int] | None = None) -> DataFrame:
        if batch_ids is None:
            return self._rows
        if not batch_ids or not self.location.exists():
            return create_small_df(self.location.spark, [], self._declared)
        timestamps_sql = ", ".join(
            f"timestamp_micros({batch_id})" for batch_id in batch_ids
        )
        return self._rows.filter(f"`{self.stamp}` IN ({timestamps_sql})")


class TypedTable:
    """A folder of Parquet files whose column types are fixed at creation. String columns can be added later.

    If no `schema` is given, it is inferred from the first write.
    """

    def __init__(self, location: Location, schema: StructType | str | None = None):
        self.location = location
        self._declared = (
            StructType.fromDDL(schema) if isinstance(schema, str) else schema
        )
        self._schema_file = location / "_schema.json"
        self._stored: StructType | None = None

    def exists(self) -> bool:
        return self._stored is not None or self._schema_file.exists()

    @property
    def schema(self) -> StructType:
        """The stored schema, or the declared schema if the table does not exist yet."""
        if self._stored is None and self._schema_file.exists():
            schema_texts = (
                (self.location / name).read_text()
                for name in self.location.glob("_schema*.json")
            )
            self._stored = max(
                (StructType.fromJson(json.loads(text)) for text in schema_texts),
                key=len,
            )
        if resolved_schema := self._stored or self._declared:
            return resolved_schema
        raise self._missing()

    def create(self, schema: StructType | None = None) -> None:
        """Create the table if it does not exist, using `schema` or falling back to the declared schema."""
        if not self.exists():
            resolved_schema = schema or self.schema
            self._schema_file.create_text(resolved_schema.json())
            self._stored = resolved_schema

    def widen(self, columns: Iterable[str]) -> None:
        """Evolve the schema by adding any missing `columns` as strings. They are null for existing rows."""
        self.create()
        if new_fields := [
            StructField(name, StringType())
            for name in columns
            if name not in self.schema.names
        ]:
            evolved_schema = StructType([*self.schema, *new_fields])
            (self.location / f"_schema-{len(evolved_schema)}.json").create_text(
                evolved_schema.json()
            )
            self._stored = evolved_schema

    def _missing(self) -> FileNotFoundError:
        return FileNotFoundError(f"there is no table at {self.location}")

    def _accept(self, rows: DataFrame) -> DataFrame:
        self.create(
            self._declared or localize_timestamps_to_utc(rows).schema.toNullable()
        )
        return conform_to_schema(rows, self.schema)

    def _scan(
        self, folders: Iterable[str], schema: StructType | None = None
    ) -> DataFrame:
        spark = self.location.spark
        schema = schema or self.schema
        paths = [(self.location / folder).pattern for folder in folders]
        return (
            spark.read.schema(schema).parquet(*paths)
            if paths
            else create_small_df(spark, [], schema)
        )


def write_new(
    rows: DataFrame, target: Location, partition_by: Sequence[str] = ()
) -> None:
    """Write `rows` as Parquet to a folder that does not exist yet."""
    with settings(rows.sparkSession, MICROSECOND_TIMESTAMPS):
        rows.write.partitionBy(*partition_by).parquet(target.path)


class SlottedTable(TypedTable):
    """A table of numbered partitions (slots), such as batches, each exposing its latest committed write."""

    slot_name: str

    def __init__(self, location: Location, schema: StructType | str | None = None):
        super().__init__(location, schema)
        self._own: dict[str, OwnedFolder] = {}

    def folder_of(self, slot: int) -> Location:
        return self.location / f"{self.slot_name}={slot}"

    def current(self, slots: Iterable[int] | None = None) -> dict[int, str]:
        """Map the non-empty `slots` (all by default) to their current folders' relative paths, in ascending order."""
        latest = {}
        for slot_pattern in ["*"] if slots is None else sorted(set(slots)):
            markers = self.location.glob(
                f"{self.slot_name}={slot_pattern}/write=*/{{{_COMPLETE},{_EMPTIED}}}"
            )
            latest |= {
                _numbers(marker)[0]: marker.rpartition("/")
                for marker in sorted(markers, key=_numbers)
            }
        return {
            slot: folder
            for slot, (folder, _, marker) in latest.items()
            if marker == _COMPLETE
        }

    def superseded(self) -> list[Location]:
        """List the data folders that new readers cannot see: overwritten, truncated and uncommitted writes."""
        written = {
            file.rpartition("/")[0]
            for file in self.location.glob(f"{self.slot_name}=*/write=*/part-*")
        }
        staged = self.location.glob(f"{TemporaryFolder.PREFIX}*")
        return [
            self.location / folder
            for folder in sorted(written.union(staged) - set(self.current().values()))
        ]

    def discard_own_superseded(self) -> list[Location]:
        """Delete the superseded folders written by this instance and return the remaining superseded folders."""
        unowned_folders = []
        for folder in self.superseded():
            if owned_folder := self._own.pop(folder.path, None):
                owned_folder.remove()
            else:
                unowned_folders.append(folder)
        return unowned_folders

    def _fill(self, slot: int, rows: DataFrame) -> None:
        conformed_df = self._accept(rows)
        with TemporaryFolder(self.location) as staging_folder:
            write_new(conformed_df, staging_folder / "rows")
            self._switch(slot, staging_folder / "rows")

    def _switch(self, slot: int, staged_data: Location | None) -> None:
        """Commit the folder `staged_data` as the current version of `slot`, or truncate the slot if it is None."""
        # Using the clock prevents a version number from being reused after its folder has expired.
        last_version = max(
            (_numbers(name)[0] for name in self.folder_of(slot).glob("write=*")),
            default=0,
        )
        folder = (
            self.folder_of(slot)
            / f"write={max(last_version + 1, time.time_ns() // 1000)}"
        )
        self._own[folder.path] = OwnedFolder(folder)
        if staged_data:
            staged_data.move_to(folder)
        (folder / (_COMPLETE if staged_data else _EMPTIED)).touch()


def _numbers(path: str) -> list[int]:
    """Parse the integer values from the ``name=number`` segments of a relative path."""
    return [int(number) for number in re.findall(r"=(-?\d+)", path)]


@dataclass(frozen=True)
class WriteResult:
    """The batch IDs and number of rows written."""

    batches: tuple[int, ...] = ()
    rows: int = 0


class BatchTable(SlottedTable, Layer):
    """A layer partitioned by batch: high-water marks need only a file listing, and loads touch only their batches."""

    slot_name = "batch_id"

    def __init__(
        self, location: Location, schema: StructType | str | None, timestamp_col: str
    ):
        super().__init__(location, schema)
        self.stamp = timestamp_col

    def batches(self) -> list[int]:
        return list(self.current())

    def read(self, batch_ids: Collection[int] | None = None) -> DataFrame:
        if batch_ids is None and not self.exists():
            raise self._missing()
        return self._scan(self.current(batch_ids).values())

    def write(self, rows: DataFrame, batch_ids: Collection[int]) -> WriteResult:
        """Overwrite the given batches with `rows`, truncating any that receive no rows. Other batches are unchanged.

        Batches are committed oldest first, so after a failure the high-water mark is never ahead of an uncommitted new
        batch, and a batch that was being overwritten still returns its old rows.
        """
        batched_df = self._accept(rows).withColumn(_BATCH, unix_micros(self.stamp))
        if not batch_ids:
            return WriteResult()
        if len(batch_ids) > _FEW_PARTITIONS:
            batched_df = batched_df.hint("rebalance", col(_BATCH))
        # Fail on rows from other batches: a single one would otherwise overwrite its entire batch.
        is_expected = expr(f"`{_BATCH}` IN ({', '.join(map(str, batch_ids))})")
        batch_error = raise_error("a row belongs to none of the batches being written")
        validated_df = batched_df.withColumn(
            _BATCH, when(is_expected, col(_BATCH)).otherwise(batch_error)
        )
        metrics = Observation()
        observed_df = validated_df.observe(
            metrics, collect_set(_BATCH).alias("batches"), count("*").alias("rows")
        )

        with TemporaryFolder(self.location) as staging_folder:
            write_new(observed_df, staging_folder / "rows", [_BATCH])
            result = WriteResult(
                tuple(sorted(metrics.get["batches"])), metrics.get["rows"]
            )
            for batch_id in result.batches:
                self._switch(batch_id, staging_folder / f"rows/{_BATCH}={batch_id}")
        self.empty(set(batch_ids).difference(result.batches))
        return result

    def empty(self, batch_ids: Collection[int]) -> None:
        """Logically delete the given batches from the table."""
        for batch_id in self.current(batch_ids):
            self._switch(batch_id, None)


class AppendLog(SlottedTable):
    """An append-only table. Appends are idempotent per entry ID, such as a run time or a streaming epoch ID."""

    slot_name = "entry"

    def entries(self) -> list[int]:
        return list(self.current())

    def read(self, entries: Iterable[int] | None = None) -> DataFrame:
        return self._scan(self.current(entries).values())

    def append(self, rows: DataFrame, entry: int) -> None:
        self._fill(entry, rows)


class OverwriteTable(SlottedTable):
    """A report that is overwritten atomically. Readers see a complete report, old or new, even if a refresh fails."""

    slot_name = "report"

    def read(self) -> DataFrame:
        """Read the current report, or return an empty DataFrame if none has been published."""
        return self._scan(self.current([0]).values())

    def replace(self, rows: DataFrame) -> None:
        self._fill(0, rows)
