"""Bronze layer: cast raw strings and apply curated column names. All rows are kept; unparseable values become null."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from cupel.functions.numbers import safe_decimal, safe_double
from cupel.functions.text import null_if_in
from cupel.functions.times import from_fractional_seconds, from_whole_seconds
from cupel.operators.columns import clean_column_names
from cupel.schema import CURATED_NAMES, REGION

ColumnParsers = Mapping[str, Callable[[Column], Column]]

# Placeholder values that source systems send for an unknown region.
UNKNOWN_REGIONS = ("0", "")

EXACT_PARSERS: ColumnParsers = {
    "timestamp": from_whole_seconds,
    "amount": safe_decimal,
    "login_frequency": safe_decimal,
    "session_duration": safe_decimal,
    "risk_score": safe_double,
}

FLOAT_PARSERS: ColumnParsers = {
    **dict.fromkeys(EXACT_PARSERS, safe_double),
    "timestamp": from_fractional_seconds,
}


def to_bronze(raw: DataFrame) -> DataFrame:
    """Apply the standard casts: whole-second timestamps, exact decimals, and null for unknown regions."""
    typed_df = _cast_and_rename(raw.select(*CURATED_NAMES), EXACT_PARSERS)
    return typed_df.withColumn(
        REGION, null_if_in(col(REGION), UNKNOWN_REGIONS, ignore_padding=True)
    )


def to_float_bronze(raw: DataFrame, *, keep_extras: bool = False) -> DataFrame:
    """Clean column names and cast leniently to fractional timestamps and double measures. Regions are unchanged."""
    renamed_df = clean_column_names(raw)
    return _cast_and_rename(
        renamed_df if keep_extras else renamed_df.select(*CURATED_NAMES), FLOAT_PARSERS
    )


def _cast_and_rename(raw: DataFrame, parsers: ColumnParsers) -> DataFrame:
    parsed_cols = {
        name: parse(col(name).cast("string")) for name, parse in parsers.items()
    }
    return raw.withColumns(parsed_cols).withColumnsRenamed(CURATED_NAMES)
