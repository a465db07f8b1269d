"""Parse UTC timestamps from epochs and date strings. Conversions are arithmetic and ignore the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    concat,
    create_map,
    date_from_unix_date,
    expr,
    floor,
    lit,
    pmod,
    regexp_extract,
    regexp_replace,
    rpad,
    timestamp_diff,
    timestamp_micros,
    timestamp_seconds,
    try_multiply,
    unix_date,
    unix_micros,
    when,
)

from cupel.functions.numbers import (
    extract_numeric_string,
    safe_long,
    null_if_out_of_range,
)
from cupel.functions.text import full_match_pattern

MICROS_PER_SECOND = 1_000_000
HOUR = 3_600
DAY = 24 * HOUR

# Inclusive bounds of years 1 to 9999, in epoch microseconds.
_MIN_EPOCH_MICROS = -62_135_596_800_000_000
_MAX_EPOCH_MICROS = 253_402_300_799_999_999

# When no unit is given, epochs above this threshold (the year 5138 in seconds) are treated as nanoseconds.
_MAX_EPOCH_SECONDS = 100_000_000_000

# The power of ten that converts each epoch unit to seconds.
EPOCH_UNITS = {"seconds": 0, "milliseconds": -3, "microseconds": -6, "nanoseconds": -9}

# Matches the first 19 significant digits of a number plus the 20th, if that digit or a later one is non-zero.
_LONG_MANTISSA_PATTERN = r"\A(?<head>[+-]?[0.]*+(?:[0-9]\.?){19})(?=[0.]*+[1-9])[0-9]"

_EPOCH_PATTERN = full_match_pattern(r"[+-]?[0-9]++(?:\.[0-9]++)?")
_DATETIME_PATTERN = full_match_pattern(
    r"([0-9]{4}-[0-9]{2}-[0-9]{2})"
    r"(?:[T ]([01][0-9]|2[0-3]):([0-5][0-9]):([0-5][0-9])(?:\.([0-9]++))?"
    r"(?:Z|([+-])([01][0-9]|2[0-3]):([0-5][0-9]))?)?"
)


def time_bucket_index(timestamp: Column, bucket_seconds: int) -> Column:
    """Return the index, counted from the epoch, of the `bucket_seconds`-wide bucket containing `timestamp`."""
    return _floor_divide(unix_micros(timestamp), bucket_seconds * MICROS_PER_SECOND)


def whole_seconds_between(start: Column, end: Column) -> Column:
    """Return the seconds from `start` to `end`, rounded down. The result is negative if `end` is earlier."""
    return _floor_divide(unix_micros(end) - unix_micros(start), MICROS_PER_SECOND)


def utc_date(timestamp: Column) -> Column:
    """Return the UTC calendar date of `timestamp`."""
    return date_from_unix_date(time_bucket_index(timestamp, DAY).cast("int"))


def utc_hour_start(timestamp: Column) -> Column:
    """Truncate `timestamp` to the start of its UTC hour."""
    return timestamp_seconds(time_bucket_index(timestamp, HOUR) * HOUR)


def ntz_to_utc(timestamp_ntz: Column) -> Column:
    """Interpret a TIMESTAMP_NTZ value as UTC."""
    epoch = expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    return timestamp_micros(timestamp_diff("MICROSECOND", epoch, timestamp_ntz))


def from_whole_seconds(text: Column) -> Column:
    """Parse integer epoch seconds as a timestamp, returning null for invalid input or years outside 1 to 9999."""
    return _micros_to_timestamp(try_multiply(safe_long(text), lit(MICROS_PER_SECOND)))


def from_fractional_seconds(text: Column) -> Column:
    """Parse epoch seconds with an optional fraction or exponent as a timestamp, rounded down to microseconds."""
    number = extract_numeric_string(text)
    has_exponent = text.contains("e") | text.contains("E")
    return _micros_to_timestamp(
        _floor_micros(
            when(has_exponent, _sanitize_scientific_notation(number)).otherwise(
                _truncate_fraction(number)
            )
        )
    )


def parse_instant(text: Column, unit: str | Column | None = None) -> Column:
    """Parse an epoch number or ISO date string as a timestamp, rounded down to microseconds, or null if invalid.

    Without a `unit` from `EPOCH_UNITS`, numbers above 10**11 are treated as nanoseconds and all others as seconds, so
    feeds that use milliseconds or microseconds must specify it. Date strings without a time zone are treated as UTC.
    """
    if isinstance(unit, str) and unit not in EPOCH_UNITS:
        raise ValueError(f"unit must be one of {', '.join(EPOCH_UNITS)}, not {unit!r}")
    exponents = create_map(
        *(
            lit(part)
            for name, power in EPOCH_UNITS.items()
            for part in (name, f"e{power}")
        )
    )
    seconds = concat(
        _extract_epoch_number(text),
        exponents[_infer_epoch_unit(text) if unit is None else unit],
    )
    return _micros_to_timestamp(
        when(text.rlike(_EPOCH_PATTERN), _floor_micros(seconds)).otherwise(
            _parse_datetime_micros(text)
        )
    )


def classify_timestamp_format(text: Column, parsed_timestamp: Column) -> Column:
    """Classify how `parse_instant` interpreted `text`: 'seconds', 'nanoseconds', 'text', 'missing' or 'invalid'."""
    return (
        when(text.isNull(), "missing")
        .when(parsed_timestamp.isNull(), "invalid")
        .when(text.rlike(_EPOCH_PATTERN), _infer_epoch_unit(text))
        .otherwise("text")
    )


def _extract_epoch_number(text: Column) -> Column:
    return _truncate_fraction(regexp_extract(text, _EPOCH_PATTERN, 1))


def _infer_epoch_unit(text: Column) -> Column:
    return when(
        _extract_epoch_number(text).try_cast("decimal(38,10)") > _MAX_EPOCH_SECONDS,
        "nanoseconds",
    ).otherwise("seconds")


def _floor_divide(value: Column, divisor: int) -> Column:
    return call_function("div", value - pmod(value, lit(divisor)), lit(divisor))


def _micros_to_timestamp(micros: Column) -> Column:
    return timestamp_micros(
        null_if_out_of_range(micros, _MIN_EPOCH_MICROS - 1, _MAX_EPOCH_MICROS + 1)
    )


def _truncate_fraction(number: Column) -> Column:
    """Replace a non-zero remainder after nine decimal places with a single 1, so casts can't round to the next tick."""
    return regexp_replace(number, r"(?<=\.[0-9]{9})0*+[1-9][0-9]*+\z", "1")


def _sanitize_scientific_notation(number: Column) -> Column:
    """Rewrite a string in scientific notation so it casts safely to decimal and stays within the same microsecond.

    The cast rejects '0e50', expands '1e-999999999' digit by digit, and rounds. The magnitude is therefore checked as a
    double first, and a non-zero remainder after the 19 significant digits is rewritten to start with 1 to stop a carry.
    """
    magnitude = F.abs(number.try_cast("double"))
    near_zero_value = when(number.rlike(r"\A-[0.]*+[1-9]"), "-5e-7").otherwise("0")
    return when(magnitude < 5e-7, near_zero_value).when(
        magnitude < 1e12, regexp_replace(number, _LONG_MANTISSA_PATTERN, "${head}1")
    )


def _floor_micros(seconds_text: Column) -> Column:
    seconds = floor(seconds_text.try_cast("decimal(38,25)"), lit(6))
    return (seconds * lit(MICROS_PER_SECOND).cast("decimal(7,0)")).try_cast("long")


def _parse_datetime_micros(text: Column) -> Column:
    """Parse a datetime string to epoch microseconds, returning null for malformed input or invalid calendar dates."""

    def parse_digits(part: Column, width: int = 2) -> Column:
        return rpad(part, width, "0").cast("long")

    parts = (regexp_extract(text, _DATETIME_PATTERN, group) for group in range(2, 10))
    date, hours, minutes, seconds, fraction, tz_sign, tz_hours, tz_minutes = parts
    epoch_days = unix_date(date.try_cast("date")).cast("long")
    seconds_of_day = (
        parse_digits(hours) * HOUR + parse_digits(minutes) * 60 + parse_digits(seconds)
    )
    utc_offset = when(tz_sign == "-", -1).otherwise(1) * (
        parse_digits(tz_hours) * HOUR + parse_digits(tz_minutes) * 60
    )
    return (
        epoch_days * DAY + seconds_of_day - utc_offset
    ) * MICROS_PER_SECOND + parse_digits(fraction, 6)
