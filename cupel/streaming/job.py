"""Shared streaming utilities: a file source, checkpointing, and long-running or available-now execution."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from cupel.schema import TRANSACTIONS_SCHEMA
from cupel.session import MICROSECOND_TIMESTAMPS, settings
from cupel.sources.location import Location

# By default, a file source ignores files that are a week older than the newest one.
ALL_FILES_OPTIONS = {"recursiveFileLookup": "true", "maxFileAge": "36500d"}

# For state that grows with the data: use RocksDB to keep it on disk, not on the heap, with changelog checkpointing.
LARGE_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def read_transaction_stream(
    source: Location, columns: Sequence[str] = tuple(TRANSACTIONS_SCHEMA.names)
) -> DataFrame:
    """Stream bronze or silver rows from the Parquet files that arrive under `source`.

    Files must appear atomically and only once, so a layer whose batches can be overwritten is not a valid source.
    """
    return (
        source.spark.readStream.schema(TRANSACTIONS_SCHEMA)
        .options(**ALL_FILES_OPTIONS)
        .parquet(source.pattern)
        .select(*columns)
    )


@dataclass(frozen=True)
class StreamJob:
    """A streaming query and its sink. `folder` holds the job's checkpoint and tables; `result` reads its output."""

    writer: DataStreamWriter
    folder: Location
    result: Callable[[], DataFrame]
    options: Mapping[str, str] = field(default_factory=dict)
    when_caught_up: Callable[[], None] | None = None

    def start(self, **trigger) -> StreamingQuery:
        """Start or resume the job with a trigger such as ``processingTime="1 minute"``."""
        with settings(self.folder.spark, {**MICROSECOND_TIMESTAMPS, **self.options}):
            return (
                self.writer.trigger(**trigger)
                .option("checkpointLocation", (self.folder / "checkpoint").path)
                .start()
            )

    def catch_up(self) -> None:
        """Process all data that has arrived since the last run, then stop."""
        query = self.start(availableNow=True)
        try:
            query.awaitTermination()
        finally:
            query.stop()
        if self.when_caught_up:
            self.when_caught_up()
