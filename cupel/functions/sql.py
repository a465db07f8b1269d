"""DuckDB SQL equivalents of this package's string, number and time functions, used in reference queries for tests."""

_WHITESPACE_PATTERN = r"[\t-\r \x{85}\p{Z}]"
_NUMBER_PATTERN = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"


def strip(text: str) -> str:
    return f"regexp_replace({text}, '^{_WHITESPACE_PATTERN}+|{_WHITESPACE_PATTERN}+$', '', 'g')"


def normalize_text(text: str) -> str:
    return f"lower({strip(text)})"


def parse_integer(text: str) -> str:
    return f"CASE WHEN regexp_full_match({strip(text)}, '[+-]?[0-9]+') THEN try_cast({strip(text)} AS BIGINT) END"


def number(text: str, sql_type: str) -> str:
    is_valid = f"regexp_full_match({strip(text)}, '{_NUMBER_PATTERN}') AND isfinite(try_cast({strip(text)} AS DOUBLE))"
    return f"CASE WHEN {is_valid} THEN try_cast({strip(text)} AS {sql_type}) END"


def instant(micros: str) -> str:
    in_range = f"({micros}) BETWEEN -62135596800000000 AND 253402300799999999"
    return (
        f"make_timestamptz(CASE WHEN {in_range} THEN try_cast({micros} AS BIGINT) END)"
    )


def floor_divide(value: str, divisor: int) -> str:
    return (
        f"((({value}) - (({value}) % {divisor} + {divisor}) % {divisor}) // {divisor})"
    )


def utc_date(timestamp: str) -> str:
    return f"make_timestamp(epoch_us({timestamp}))::DATE"


def parse_datetime_micros(text: str) -> str:
    tz_pattern = r"(Z|[+-]\d\d:\d\d)"
    datetime_pattern = (
        rf"\d{{4}}-\d\d-\d\d([T ]([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?{tz_pattern}?)?"
    )
    suffix = f"CASE WHEN len({text}) = 10 THEN ' 00:00:00Z' WHEN regexp_matches({text}, '{tz_pattern}$') THEN '' ELSE 'Z' END"
    micros = f"epoch_us(try_cast({text} || {suffix} AS TIMESTAMPTZ))"
    return (
        f"CASE WHEN regexp_full_match({text}, '{datetime_pattern}') THEN {micros} END"
    )


def parse_epoch_number(text: str) -> str:
    return rf"CASE WHEN regexp_full_match({text}, '[+-]?\d+(\.\d+)?') THEN try_cast({text} AS DECIMAL(30,9)) END"
