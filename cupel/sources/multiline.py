"""Read CSV files with line breaks inside quoted fields, while still processing splits in parallel.

Whether a split starts inside a quoted field depends on all preceding content. A first pass therefore computes each
split's ending quote state for both possible starting states. Chaining these states across splits tells each task in
the second pass where its first record begins (based on Ge et al., 2019).
"""

import logging
import re
from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, udf, udtf

from cupel.sources.files import (
    distribute_file_work,
    read_lines_in_range,
    compute_splits,
)
from cupel.sources.landing import CsvFile, LandingFolder, is_data_line

log = logging.getLogger(__name__)

_QUOTED_TEXT = r'"(?:[^"]++|"")*+'
_ENDS_INSIDE_QUOTES = re.compile(
    rf'(?:(?:{_QUOTED_TEXT}"|(?!"))[^,]*+,)*+{_QUOTED_TEXT}'
)
_SPLIT_SCHEMA = "path string, start long, end long"
_END_OF_FILE = 2**63


class MultilineLandingFolder(LandingFolder):
    """A landing folder whose records may span multiple lines.

    A file with an unclosed quoted field yields no rows. It is logged, and its path is added to `refused`.
    """

    refused: frozenset[str] = frozenset()

    def _data_lines(self, files: Sequence[CsvFile]) -> DataFrame:
        base_path = self.location.path

        @udf("array<boolean>")
        def get_end_states(path, start, end):
            states = (False, True)
            for line in read_lines_in_range(f"{base_path}/{path}", start, end):
                if '"' in line:
                    states = tuple(
                        _ends_inside_quotes(line, in_quotes) for in_quotes in states
                    )
            return states

        @udtf(returnType="line string")
        class RecordReader:
            def eval(
                self, path: str, start: int, end: int, in_quotes: bool
            ) -> Iterator[tuple[str]]:
                file = f"{base_path}/{path}"
                records = _iter_records(
                    read_lines_in_range(file, start, end),
                    read_lines_in_range(file, end, _END_OF_FILE),
                    in_quotes,
                )
                if not start:
                    next(records, None)
                yield from zip(records)

        splits_df = distribute_file_work(
            self.location, compute_splits(self.location, files), _SPLIT_SCHEMA
        )
        in_quotes_by_path, splits = {}, []
        for path, start, end, end_states in sorted(
            splits_df.withColumn(
                "outcomes", get_end_states(*splits_df.columns)
            ).collect()
        ):
            splits.append((path, start, end, in_quotes_by_path.get(path, False)))
            in_quotes_by_path[path] = end_states[in_quotes_by_path.get(path, False)]

        if malformed_paths := {
            path for path, in_quotes in in_quotes_by_path.items() if in_quotes
        }:
            log.error(
                "refused, since they end inside a quoted field: %s",
                ", ".join(sorted(malformed_paths)),
            )
            self.refused |= malformed_paths
        splits = [split for split in splits if split[0] not in malformed_paths]
        valid_splits_df = distribute_file_work(
            self.location, splits, f"{_SPLIT_SCHEMA}, inside boolean"
        )
        records_df = valid_splits_df.lateralJoin(
            RecordReader(*(col(name).outer() for name in valid_splits_df.columns))
        )
        return records_df.select("path", "line").filter(is_data_line())


def _ends_inside_quotes(line: str, starts_in_quotes: bool) -> bool:
    if '"' not in line:
        return starts_in_quotes
    return bool(_ENDS_INSIDE_QUOTES.fullmatch('"' * starts_in_quotes + line))


def _iter_records(
    split_lines: Iterator[str], following_lines: Iterator[str], in_quotes: bool
) -> Iterator[str]:
    """Yield the records that start in `split_lines`. The last record may continue into `following_lines`."""
    while in_quotes and (line := next(split_lines, None)) is not None:
        in_quotes = _ends_inside_quotes(line, True)
    for first_line in split_lines:
        record_lines = [first_line]
        in_quotes = _ends_inside_quotes(first_line, False)
        for source in (split_lines, following_lines):
            while in_quotes and (line := next(source, None)) is not None:
                record_lines.append(line)
                in_quotes = _ends_inside_quotes(line, True)
        yield "\n".join(record_lines)
