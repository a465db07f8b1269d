"""Load status and data quality checks for files in the landing folder."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    dense_rank,
    lit,
    octet_length,
    replace,
    unix_micros,
    when,
)

from cupel.functions.numbers import safe_long
from cupel.functions.text import NULL_TOKENS, clean_name
from cupel.schema import LANDING_COLUMNS
from cupel.session import create_small_df
from cupel.sources.landing import CsvFile, LandingFolder
from cupel.sources.tables import Layer


def get_file_upload_times(landing: LandingFolder, paths: Iterable[str]) -> DataFrame:
    """Return whether each exact path exists in the landing folder, and its upload time."""
    files = {path: landing.location.find(path) for path in paths}
    rows = [
        (path, file is not None, file and file.updated_at)
        for path, file in files.items()
    ]
    return create_small_df(
        landing.spark, rows, "path string, found boolean, updated_at timestamp"
    )


def get_load_queue(landing: LandingFolder, raw: Layer) -> DataFrame:
    """Return each CSV file's data line count, load state and, if it is pending, the run that will load it.

    A 'missed' file has rows, but the raw watermark advanced past its upload time without loading it, so no regular run
    will pick it up.
    """
    files = landing.csv_files()
    loaded_batches = create_small_df(
        landing.spark,
        [(batch, True) for batch in raw.batches()],
        "updated_at timestamp, stored boolean",
    )
    is_new = coalesce(unix_micros("updated_at") > lit(raw.mark()), lit(True))
    state = (
        when(col("data_lines") == 0, "empty")
        .when(is_new, "pending")
        .when(col("stored"), "loaded")
        .otherwise("missed")
    )
    queue_position = (
        dense_rank()
        .over(Window.partitionBy("state").orderBy("updated_at"))
        .cast("long")
    )
    return (
        _build_file_metadata(landing, files)
        .join(_data_lines(landing, files), "path", "left")
        .join(loaded_batches, "updated_at", "left")
        .fillna({"data_lines": 0})
        .select("path", "updated_at", "data_lines", state.alias("state"))
        .withColumn("run_number", when(col("state") == "pending", queue_position))
    )


def check_strict_parsing(landing: LandingFolder) -> DataFrame:
    """Count the parse errors in each CSV file and report whether a strict parser would accept it.

    Strict parsing requires an integer `timestamp` on every line and no line with more fields than the header.
    """
    files = landing.csv_files()
    error_counts = (
        landing.read_fields(files)
        .groupBy("path")
        .agg(
            count("*").alias("data_lines"),
            count_if(col("surplus_fields") < 0).alias("short_lines"),
            count_if(col("surplus_fields") > 0).alias("long_lines"),
            count_if(safe_long(col("timestamp")).isNull()).alias("bad_timestamps"),
        )
    )
    is_accepted = (
        col("has_timestamp") & (col("long_lines") == 0) & (col("bad_timestamps") == 0)
    )
    report = (
        _build_file_metadata(landing, files)
        .join(error_counts, "path", "left")
        .fillna(0)
    )
    return report.select(
        *error_counts.columns, "missing_columns", is_accepted.alias("accepted")
    )


def check_quotes(landing: LandingFolder) -> DataFrame:
    """Count each CSV file's quoted and unbalanced data lines. An odd quote count suggests a multi-line record."""
    files = landing.csv_files()
    quote_count = octet_length("line") - octet_length(replace("line", lit('"')))
    counts = (
        landing.read_fields(files)
        .groupBy("path")
        .agg(
            count("*").alias("data_lines"),
            count_if(quote_count > 0).alias("quoted_lines"),
            count_if(quote_count % 2 == 1).alias("unbalanced_lines"),
        )
    )
    headers = [(file.path, file.first_line.count('"') % 2 == 0) for file in files]
    report = create_small_df(
        landing.spark, headers, "path string, even_header boolean"
    ).join(counts, "path", "left")
    return report.fillna(0).selectExpr(
        *counts.columns, "even_header AND unbalanced_lines = 0 AS balanced"
    )


def count_null_tokens(landing: LandingFolder) -> DataFrame:
    """Count the fields and files that use each null token, per column."""
    fields = landing.read_fields(landing.csv_files()).unpivot(
        "path", list(LANDING_COLUMNS), "column_name", "token"
    )
    return (
        fields.filter(col("token").isin(*NULL_TOKENS))
        .groupBy("column_name", "token")
        .agg(
            count("*").alias("field_count"), count_distinct("path").alias("file_count")
        )
    )


def detect_header_drift(landing: LandingFolder) -> DataFrame:
    """Report schema drift in the headers of non-empty files, with the number of lines each issue affects.

    The `finding` is 'missing' or 'misspelled' for a declared column that loads as null; a misspelled column would match
    after header cleaning. It is 'undeclared' or 'repeated' for a column whose values are dropped on load. Only files
    with findings are scanned.
    """
    findings = {
        file: _find_header_issues(file.header)
        for file in landing.csv_files()
        if file.has_rows
    }
    rows = [
        (file.path, name, finding)
        for file, issues in findings.items()
        for name, finding in issues.items()
    ]
    counts = _data_lines(landing, [file for file, issues in findings.items() if issues])
    return create_small_df(
        landing.spark, rows, "path string, column_name string, finding string"
    ).join(counts, "path")


def _find_header_issues(header: Sequence[str]) -> dict[str, str]:
    missing = set(LANDING_COLUMNS).difference(header)
    cleaned_names = set(map(clean_name, header))
    return {
        **{
            name: "undeclared"
            for name in header
            if name not in LANDING_COLUMNS and clean_name(name) not in missing
        },
        **{name: "repeated" for name in LANDING_COLUMNS if header.count(name) > 1},
        **{
            name: "misspelled" if name in cleaned_names else "missing"
            for name in missing
        },
    }


def _data_lines(landing: LandingFolder, files: Sequence[CsvFile]) -> DataFrame:
    return (
        landing.read_fields(files).groupBy("path").agg(count("*").alias("data_lines"))
    )


def _build_file_metadata(landing: LandingFolder, files: Sequence[CsvFile]) -> DataFrame:
    rows = [
        (
            file.path,
            file.updated_at,
            len(set(LANDING_COLUMNS).difference(file.header)),
            "timestamp" in file.header,
        )
        for file in files
    ]
    return create_small_df(
        landing.spark,
        rows,
        "path string, updated_at timestamp, missing_columns long, has_timestamp boolean",
    )
