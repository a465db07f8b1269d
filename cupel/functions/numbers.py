"""Parse numbers from strings, returning null for invalid input.

Spark's built-in casts also accept Java formats such as ``1d``, ``0x1p3`` and ``NaN``. These are invalid in a
transaction file, so strings must match a plain numeric pattern before they are cast.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    greatest,
    least,
    lit,
    nullif,
    regexp_extract,
    replace,
    when,
)
from pyspark.sql.types import DataType, DecimalType

from cupel.functions.text import full_match_pattern
from cupel.schema import DECIMAL_TYPE

_INTEGER_PATTERN = full_match_pattern(r"[+-]?[0-9]++")
_NUMBER_PATTERN = full_match_pattern(
    r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"
)


def extract_numeric_string(text: Column) -> Column:
    """Return trimmed `text` if it is a plain decimal number with an optional exponent, otherwise an empty string."""
    return regexp_extract(text, _NUMBER_PATTERN, 1)


def safe_long(text: Column) -> Column:
    """Parse a signed 64-bit integer, returning null for fractions, overflow and invalid input."""
    return regexp_extract(text, _INTEGER_PATTERN, 1).try_cast("long")


def safe_double(text: Column) -> Column:
    """Parse a finite double, returning null for overflow and invalid input."""
    return null_if_out_of_range(
        extract_numeric_string(text).try_cast("double"), -math.inf, math.inf
    )


def safe_decimal(text: Column) -> Column:
    """Parse a decimal(38,9), rounding half away from zero and returning null for overflow and invalid input."""
    # The decimal cast rejects '0e50' and would expand '1e-999999999' digit by digit, so treat both as zero.
    rounds_to_zero = (text.contains("e") | text.contains("E")) & (
        F.abs(extract_numeric_string(text).try_cast("double")) < 1e-10
    )
    return (
        when(rounds_to_zero, "0")
        .otherwise(extract_numeric_string(text))
        .try_cast(DECIMAL_TYPE)
    )


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return when(F.abs(value) < math.inf, value)


def null_if_out_of_range(
    value: Column, lower_bound: float, upper_bound: float
) -> Column:
    """Return `value` if strictly within the bounds, else null. Unlike CASE, this evaluates a costly `value` once."""
    clamped = least(greatest(value, lit(lower_bound)), lit(upper_bound))
    return nullif(nullif(clamped, lit(lower_bound)), lit(upper_bound))


def negate_exact(value: Column, data_type: DataType) -> Column:
    """Negate `value` exactly. Spark's unary minus keeps only 34 digits, so longer decimals are negated as strings."""
    if not isinstance(data_type, DecimalType):
        return -value
    negated_via_string = replace(
        concat(lit("-"), value.cast("string")), lit("--")
    ).cast(data_type)
    return when(
        value.try_cast(DecimalType(33, min(data_type.scale, 33))) == value, -value
    ).otherwise(negated_via_string)


def product_exceeds(
    left: Column, left_factor: int, right: Column, right_factor: int
) -> Column:
    """Check whether ``left * left_factor > right * right_factor``, for decimal(38,9) values and factors below 1000.

    Multiplying a decimal(38,9) reduces its scale to 6. Values below 10**25 are downcast first to preserve scale 9.
    """
    left_multiplier, right_multiplier = (
        lit(factor).cast("decimal(3,0)") for factor in (left_factor, right_factor)
    )
    exact_comparison = (
        left.try_cast("decimal(34,9)") * left_multiplier
        > right.try_cast("decimal(34,9)") * right_multiplier
    )
    return coalesce(exact_comparison, left * left_multiplier > right * right_multiplier)
