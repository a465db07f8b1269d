"""List and read plain files on executors, for cases that Spark's built-in file sources do not support.

The built-in sources skip empty and hidden files and do not expose line offsets. Tasks use PyArrow file systems
instead, so PyArrow must be able to access the storage from the executors.
"""

import io
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, udtf

from cupel.session import create_small_df
from cupel.sources.location import ListedFile, Location
from cupel.sources.shipping import distribute_library

LISTING_SCHEMA = "path string, updated_at long, size long"

# Listing this many entries sequentially on the driver takes about as long as launching a Spark job.
_MAX_DRIVER_ENTRIES = 1000


def list_files(root: Location) -> tuple[list[ListedFile], DataFrame | None]:
    """List all files under `root` as a bounded driver-side list and a DataFrame of any others, listed on executors."""
    driver_files, pending_dirs = root.walk_up_to(_MAX_DRIVER_ENTRIES)
    if not pending_dirs:
        return driver_files, None
    root_uri = root.path

    def list_partition_files(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        filesystem, root_path = _resolve(root_uri)
        for directory in (
            name for batch in batches for name in batch["folder"].to_pylist()
        ):
            entries = filesystem.get_file_info(
                fs.FileSelector(
                    f"{root_path}/{directory}".removesuffix("/"), recursive=True
                )
            )
            files = [entry for entry in entries if entry.is_file]
            # Truncate to Hadoop's millisecond precision so that driver and executor timestamps match.
            rows = [
                (
                    file.path[len(root_path) + 1 :],
                    file.mtime_ns // 10**6 * 1000,
                    file.size,
                )
                for file in files
            ]
            if rows:
                yield pa.record_batch(
                    list(map(pa.array, zip(*rows, strict=True))),
                    ["path", "updated_at", "size"],
                )

    return driver_files, distribute_file_work(
        root, [(directory,) for directory in pending_dirs], "folder string"
    ).mapInArrow(list_partition_files, LISTING_SCHEMA)


def distribute_file_work(
    root: Location, work_items: Iterable[tuple], schema: str
) -> DataFrame:
    """Create a DataFrame of work items for the files under `root`, repartitioned across the cluster."""
    distribute_library(root.spark)
    rows = list(work_items)
    num_partitions = min(len(rows), 4 * root.spark.sparkContext.defaultParallelism)
    return create_small_df(root.spark, rows, schema).repartition(max(num_partitions, 1))


def compute_splits(
    root: Location, files: Iterable[ListedFile]
) -> list[tuple[str, int, int]]:
    """Split the files into (path, start, end) byte ranges sized by `spark.sql.files.maxPartitionBytes`."""
    split_size = (
        root.spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
    )
    return [
        (file.path, start, start + split_size)
        for file in files
        for start in range(0, file.size, split_size)
    ]


def read_lines(root: Location, files: Iterable[ListedFile]) -> DataFrame:
    """Read the files in splits and return one (path, line) row per line."""
    root_uri = root.path

    @udtf(returnType="line string")
    class LineReader:
        def eval(self, path: str, start: int, end: int) -> Iterator[tuple[str]]:
            yield from zip(read_lines_in_range(f"{root_uri}/{path}", start, end))

    splits_df = distribute_file_work(
        root, compute_splits(root, files), "path string, start long, end long"
    )
    return splits_df.lateralJoin(
        LineReader(*(col(name).outer() for name in splits_df.columns))
    ).select("path", "line")


def read_lines_in_range(uri: str, start: int, end: int) -> Iterator[str]:
    """Yield the lines of a UTF-8 file whose starting byte offset is in [start, end)."""
    filesystem, path = _resolve(uri)
    with io.BufferedReader(filesystem.open_input_file(path), 2**16) as file:
        offset = file.seek(start - 1) + len(file.readline()) if start else 0
        while offset < end and (line_bytes := file.readline()):
            text = line_bytes.decode("utf-8" if offset else "utf-8-sig", "replace")
            yield from text.removesuffix("\n").removesuffix("\r").split("\r")
            offset += len(line_bytes)


def _resolve(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop path, which is not percent-encoded, to a PyArrow file system and path."""
    if uri.startswith("file:"):
        return fs.LocalFileSystem(), uri.removeprefix("file:")
    scheme, _, rest = uri.partition("://")
    authority, _, path = rest.partition("/")
    filesystem, root_path = fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}://{authority}/"
    )
    return filesystem, f"{root_path.rstrip('/')}/{path}".rstrip("/")
