"""Append landing files to the raw table. Values are kept as strings, so malformed data cannot fail a load."""

from collections.abc import Sequence

from cupel.sources.landing import CsvFile, LandingFolder
from cupel.sources.tables import BatchTable, WriteResult


def load_files(
    landing: LandingFolder, files: Sequence[CsvFile], raw: BatchTable
) -> WriteResult:
    """Idempotently write `files` as one batch per upload time. Files sharing an upload time must be passed together.

    If the table schema has an additional `path` column, it is populated with each row's source file.
    """
    if not files:
        return WriteResult()
    df = landing.read(files).select(*raw.schema.names)
    return raw.write(df, {file.updated_at for file in files if file.has_rows})


def load_next_batch(landing: LandingFolder, raw: BatchTable) -> WriteResult:
    """Append the oldest batch uploaded after the raw watermark, if there is one."""
    raw.create()
    return load_files(landing, landing.next_batch(raw.mark()), raw)


def load_backlog(landing: LandingFolder, raw: BatchTable) -> WriteResult:
    """Append every batch uploaded after the raw watermark in a single pass."""
    raw.create()
    return load_files(landing, landing.csv_files(after=raw.mark()), raw)
