"""List and read the landing folder's CSV files, which each have a header and are ordered by upload time.

Like Spark's own file index, a job holds one small entry per input file. Executors parse the lines into fields per
input split, so one huge file is read with the same parallelism as many small ones.
"""

import os
import re
from collections.abc import Iterable, Iterator, Sequence
from contextlib import closing
from dataclasses import dataclass
from datetime import UTC, datetime, timedelta
from itertools import batched, groupby

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, btrim, col, lit, udf

from cupel.functions.text import NULL_TOKENS, clean_name
from cupel.operators.columns import nullify_placeholders, union_all
from cupel.schema import LANDING_COLUMNS, RAW_BATCH_TIMESTAMP
from cupel.session import run_concurrently, create_small_df
from cupel.sources.files import (
    LISTING_SCHEMA,
    distribute_file_work,
    read_lines_in_range,
    list_files,
    read_lines,
)
from cupel.sources.location import ListedFile, Location

CSV_GLOB = "*.[cC][sS][vV]"

# Lines containing only these characters are treated as blank.
_WHITESPACE = " \t"

# Matches a field and its leading comma. A field is quoted only if its first character is a quote.
_FIELD_PATTERN = r',((?:"(?:[^"]++|"")*+")?[^,]*+)'
_SPLIT_FIELDS = f"""IF(contains(line, '"'), regexp_extract_all(',' || line, r'{_FIELD_PATTERN}', 1), split(line, ','))"""

# Spark reports a percent-encoded URI in which plus signs are literal, so escape them before decoding.
_FILE_PATH = "url_decode(replace(_metadata.file_path, '+', '%2B'))"

# Spark's readers skip hidden files, and Hadoop parses a colon as a URI scheme separator.
_SPARK_UNREADABLE_PATH = re.compile(r"(^|/)[_.][^/]*$|:")

# The position of each selected column in a file. Each scan broadcasts one such row per file.
_LAYOUT_SCHEMA = (
    f"path string, {RAW_BATCH_TIMESTAMP} timestamp, width int, places array<int>"
)
_FILES_PER_SCAN = 10_000

_MAX_DRIVER_HEADERS = 100


@dataclass(frozen=True)
class CsvFile(ListedFile):
    """A listed CSV file, with its first line and whether any data line follows."""

    first_line: str
    has_rows: bool

    @property
    def header(self) -> tuple[str, ...]:
        """The column names parsed from the first line; empty if it is blank."""
        fields = (
            re.findall(_FIELD_PATTERN, f",{self.first_line}")
            if self.first_line.strip(_WHITESPACE)
            else []
        )
        return tuple(
            name[1:-1].replace('""', '"') if re.fullmatch('".*"', name) else name
            for name in fields
        )


class LandingFolder:
    """Lists and reads the files under a folder or bucket prefix.

    Watermarks and batch timestamps are in epoch microseconds.
    """

    def __init__(self, spark: SparkSession, path: str | os.PathLike | Location):
        self.spark = spark
        self.location = Location(spark, path)

    def listing(self) -> DataFrame:
        """Return the `path`, `updated_at` and `size` of every file, regardless of extension."""
        files, remaining_df = list_files(self.location)
        files_df = create_small_df(
            self.spark,
            [(file.path, file.updated_at, file.size) for file in files],
            LISTING_SCHEMA,
        )
        return files_df if remaining_df is None else files_df.union(remaining_df)

    def updated_at(self, path: str) -> datetime:
        """Return a file's upload time, or raise `FileNotFoundError` if it is missing."""
        if file := self.location.find(path):
            return datetime.fromtimestamp(0, UTC) + timedelta(
                microseconds=file.updated_at
            )
        raise FileNotFoundError(f"{path} is not in the landing folder {self.location}")

    def list_csv(self, after: int | None = None) -> list[ListedFile]:
        """List the .csv files (case-insensitive) uploaded strictly later than `after`, oldest first."""
        files, remaining_df = list_files(self.location)
        watermark = -(2**63) if after is None else after
        pending = [
            file
            for file in files
            if file.path.lower().endswith(".csv") and file.updated_at > watermark
        ]
        if remaining_df is not None:
            pending_df = remaining_df.filter(
                col("path").ilike("%.csv") & (col("updated_at") > watermark)
            )
            pending += [ListedFile(*row) for row in pending_df.collect()]
        return sorted(pending, key=lambda file: (file.updated_at, file.path))

    def with_headers(self, files: Iterable[ListedFile]) -> list[CsvFile]:
        """Read each file's header, stopping at its first data line. Runs on executors if there are many files."""
        entries = [(file.path, file.updated_at, file.size) for file in files]
        base_path = self.location.path
        if len(entries) <= _MAX_DRIVER_HEADERS:
            headers = run_concurrently(
                self.spark,
                _peek_header,
                [(self.location / path).lines() for path, *_ in entries],
            )
            return [
                CsvFile(*entry, *header)
                for entry, header in zip(entries, headers, strict=True)
            ]
        header_udf = udf(
            lambda path, size: _peek_header(
                read_lines_in_range(f"{base_path}/{path}", 0, size)
            ),
            "line string, more boolean",
        )
        headers_df = distribute_file_work(
            self.location, entries, LISTING_SCHEMA
        ).withColumn("start", header_udf("path", "size"))
        return [CsvFile(*entry, *header) for *entry, header in headers_df.collect()]

    def csv_files(self, after: int | None = None) -> list[CsvFile]:
        """Return the files from `list_csv` with their headers loaded."""
        return self.with_headers(self.list_csv(after))

    def next_batch(self, watermark: int | None) -> list[CsvFile]:
        """Return the files with the earliest upload time after `watermark`, ignoring files that have no rows."""
        for _, batch in groupby(
            self.list_csv(watermark), key=lambda file: file.updated_at
        ):
            if files := [file for file in self.with_headers(batch) if file.has_rows]:
                return files
        return []

    def read(
        self,
        files: Sequence[CsvFile],
        *,
        clean_headers: bool = False,
        extras: Sequence[str] = (),
    ) -> DataFrame:
        """Return one row per data line, with `path`, the declared string columns and the batch timestamp.

        Null tokens are converted to null. Columns named in `extras` precede the timestamp, as extra_0, extra_1, etc.
        """
        fields_df = self.read_fields(
            files, clean_headers=clean_headers, extras=extras
        ).drop("surplus_fields", "line")
        return nullify_placeholders(fields_df, fields_df.columns[1:-1], NULL_TOKENS)

    def read_fields(
        self,
        files: Sequence[CsvFile],
        *,
        clean_headers: bool = False,
        extras: Sequence[str] = (),
    ) -> DataFrame:
        """Like `read`, but preserve null tokens, so that only missing fields are null.

        Also includes the raw `line` and `surplus_fields`, the line's field count minus the header's.
        """
        column_map = {name: name for name in LANDING_COLUMNS} | {
            f"extra_{i}": name for i, name in enumerate(extras)
        }

        def get_layout(file: CsvFile) -> tuple:
            names = [
                clean_name(name) if clean_headers else name for name in file.header
            ]
            positions = [
                names.index(name) if name in names else None
                for name in column_map.values()
            ]
            return file.path, file.updated_at, max(len(names), 1), positions

        def read_with_layouts(group: Sequence[CsvFile]) -> DataFrame:
            layouts_df = create_small_df(
                self.spark, map(get_layout, group), _LAYOUT_SCHEMA
            )
            return self._data_lines(group).join(broadcast(layouts_df), "path")

        file_groups = list(
            batched((file for file in files if file.has_rows), _FILES_PER_SCAN)
        ) or [()]
        unquote_sql = """IF(`{0}` LIKE '"%"', replace(substr(`{0}`, 2, length(`{0}`) - 2), '""', '"'), `{0}`) AS `{0}`"""
        return (
            union_all([read_with_layouts(group) for group in file_groups])
            .selectExpr("*", f"{_SPLIT_FIELDS} AS fields")
            .selectExpr("*", "size(fields) - width AS surplus_fields")
            .selectExpr(
                "*",
                *(
                    f"get(fields, places[{i}]) AS `{column}`"
                    for i, column in enumerate(column_map)
                ),
            )
            .selectExpr(
                "path",
                *map(unquote_sql.format, column_map),
                RAW_BATCH_TIMESTAMP,
                "surplus_fields",
                "line",
            )
        )

    def _data_lines(self, files: Sequence[CsvFile]) -> DataFrame:
        """Return (path, line) for every non-blank line after the header.

        A text scan does not identify a file's first line. A second scan therefore finds the lines equal to the header,
        and all but one of them are added back.
        """
        lines_df = self._lines(files).filter(is_data_line())
        headers_df = create_small_df(
            self.spark,
            [(file.path, file.first_line) for file in files],
            "path string, line string",
        )
        data_df, header_matches_df = (
            lines_df.join(broadcast(headers_df), ["path", "line"], how)
            for how in ("anti", "semi")
        )
        return data_df.union(header_matches_df.exceptAll(headers_df))

    def _lines(self, files: Sequence[CsvFile]) -> DataFrame:
        fallback_files = [
            file for file in files if _SPARK_UNREADABLE_PATH.search(file.path)
        ]
        readable_paths = [
            (self.location / file.path).pattern
            for file in files
            if not _SPARK_UNREADABLE_PATH.search(file.path)
        ]
        path_expr = (
            f"substr({_FILE_PATH}, {len((self.location / '').path) + 1}) AS path"
        )
        lines_df = self.spark.read.text(readable_paths).selectExpr(
            path_expr, "make_valid_utf8(value) AS line"
        )
        return (
            lines_df.union(read_lines(self.location, fallback_files))
            if fallback_files
            else lines_df
        )


def is_data_line() -> Column:
    return col("line").between("!", "~") | (btrim("line", lit(_WHITESPACE)) != "")


def _peek_header(lines: Iterator[str]) -> tuple[str, bool]:
    """Return a file's first line and whether any data line follows it."""
    with closing(lines):
        return next(lines, "").removeprefix("\ufeff"), any(
            line.strip(_WHITESPACE) for line in lines
        )
