"""String cleaning: whitespace trimming, case normalization and null token handling."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import btrim, lit, lower, substring, when

# Every character with the Unicode White_Space property. Spark's plain `trim` removes only U+0020.
WHITESPACE = (
    "\t\n\v\f\r \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Whole-field tokens that spreadsheets and DataFrame libraries write to CSV files for missing values.
NULL_TOKENS = (
    "",
    "none",
    "None",
    "NaN",
    "null",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "n/a",
    "nan",
)


def strip(text: Column) -> Column:
    """Trim leading and trailing Unicode whitespace from `text`."""
    # Fast path: nearly all values start and end with visible ASCII, and two byte comparisons cost far less than a trim.
    is_trimmed = text.between("!", "~") & substring(text.cast("binary"), -1, 1).between(
        b"!", b"~"
    )
    return when(is_trimmed, text).otherwise(btrim(text, lit(WHITESPACE)))


def full_match_pattern(pattern: str) -> str:
    """Build an anchored regex that captures `pattern` as group 1 and allows surrounding whitespace."""
    return rf"\A\p{{IsWhite_Space}}*+({pattern})\p{{IsWhite_Space}}*+\z"


def normalized(text: Column) -> Column:
    """Trim and lowercase `text` to the canonical form stored in silver."""
    return lower(strip(text))


def null_if_in(
    text: Column, null_tokens: Iterable[str], *, ignore_padding: bool = False
) -> Column:
    """Replace values in `null_tokens` with null, leaving other values and their whitespace unchanged."""
    match_value = strip(text) if ignore_padding else text
    return when(~match_value.isin(*null_tokens), text)


def clean_name(name: str) -> str:
    """Normalize a column name to snake case: ``" Risk Score! "`` becomes ``risk_score``."""
    normalized_name = name.strip(WHITESPACE).lower().replace(" ", "_")
    return "".join(
        char
        for char in normalized_name
        if char.isalnum() or char == "_" or char in WHITESPACE
    )
