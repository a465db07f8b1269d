"""Tests for cleaning text and parsing numbers and timestamps. All malformed values are synthetic."""

import re
from datetime import UTC, datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal, localcontext

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from cupel.functions import numbers, text, times
from cupel.session import create_small_df
from tests.support import EPOCH, rows_of


def utc(*parts: int) -> datetime:
    return datetime(*parts, tzinfo=UTC)


def apply_to_values(spark, function, values) -> dict:
    df = create_small_df(
        spark, [(value,) for value in values], "value string"
    ).repartition(1)
    return dict(rows_of(df.select("value", function(col("value")).alias("result"))))


def test_strip_removes_only_unicode_whitespace(spark):
    cases = {f"{space}a b{space}": "a b" for space in text.WHITESPACE}
    cases |= {
        value: value
        for value in ("", "a", "~x", "\u200ba\u200b", "\x1fa\x1f", "à", None)
    }
    cases |= {"a\u2003": "a", " \t\xa0": ""}
    assert apply_to_values(spark, text.strip, cases) == cases


def test_normalized_lowercases_non_ascii_text(spark):
    cases = {" ÁFRICA ": "áfrica", "South  America": "south  america", "I": "i"}
    assert apply_to_values(spark, text.normalized, cases) == cases


@pytest.mark.parametrize(
    ("name", "clean"),
    [
        (" Risk Score! ", "risk_score"),
        ("Região", "região"),
        ("a-b", "ab"),
        ("Amount($)", "amount"),
    ],
)
def test_clean_name(name, clean):
    assert text.clean_name(name) == clean


def test_safe_decimal(spark):
    valid_cases = {
        "\u2003+1.5\t": "1.5",
        ".5": "0.5",
        "5.": "5",
        "1e3": "1000",
        "1.0000000005": "1.000000001",
        "-1.0000000005": "-1.000000001",
        "9" * 29: "9" * 29,
        "0e50": "0",
        "1e-999999999": "0",
    }
    invalid_inputs = [
        "1e29",
        "1e999999999999",
        "1,5",
        "1d",
        "NaN",
        "inf",
        "0x10",
        "1 0",
        "\u0661",
        ".",
        "e1",
        "",
        None,
    ]
    cases = {
        raw: Decimal(expected) for raw, expected in valid_cases.items()
    } | dict.fromkeys(invalid_inputs)
    assert apply_to_values(spark, numbers.safe_decimal, cases) == cases


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(st.lists(st.text("0159.+-e \xa0d", max_size=6), min_size=150, max_size=150))
def test_safe_decimal_matches_python_decimal(spark, texts):
    def parse_with_python(value: str) -> Decimal | None:
        if (
            not re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)(e[+-]?\d+)?", value.strip())
            or abs(Decimal(value)) >= 10**29
        ):
            return None
        with localcontext(prec=38):
            return Decimal(value).quantize(Decimal("1e-9"), ROUND_HALF_UP)

    assert apply_to_values(spark, numbers.safe_decimal, texts) == {
        value: parse_with_python(value) for value in texts
    }


def test_safe_double_rejects_java_literals_and_overflow(spark):
    cases = {" 1e40 ": 1e40, "123456.78": 123456.78}
    cases |= dict.fromkeys(["1e999", "-1e999", "1f", "0x1p3", "NaN", "Infinity", None])
    assert apply_to_values(spark, numbers.safe_double, cases) == cases


def test_safe_long(spark):
    cases = {
        "+07": 7,
        str(-(2**63)): -(2**63),
        str(2**63): None,
        "1.0": None,
        "1e3": None,
    }
    assert apply_to_values(spark, numbers.safe_long, cases) == cases


def test_product_exceeds_is_exact_to_nine_decimal_places(spark):
    pairs = [
        ("10.000000001", "1"),
        ("10", "1"),
        ("0.00000001", "0.000000001"),
        ("9e28", "8e27"),
        ("9e28", "9e27"),
    ]
    df = create_small_df(
        spark,
        [map(Decimal, pair) for pair in pairs],
        "a decimal(38,9), b decimal(38,9)",
    )
    result_df = df.select(numbers.product_exceeds(col("a"), 1, col("b"), 10))
    assert [exceeds for (exceeds,) in rows_of(result_df)] == [
        True,
        False,
        False,
        True,
        False,
    ]


def test_from_whole_seconds_accepts_only_integers_in_timestamp_range(spark):
    cases = {
        "-62135596800": utc(1, 1, 1),
        "253402300799": utc(9999, 12, 31, 23, 59, 59),
    }
    cases |= dict.fromkeys(
        ["-62135596801", "253402300800", "1700000000000000000", "1.5", "x", None]
    )
    assert apply_to_values(spark, times.from_whole_seconds, cases) == cases


def test_fractional_seconds_are_rounded_down(spark):
    cases = {
        "1.7e9": utc(2023, 11, 14, 22, 13, 20),
        "1700000000.000001": utc(2023, 11, 14, 22, 13, 20, 1),
        "0." + "9" * 40: utc(1970, 1, 1, 0, 0, 0, 999_999),
        "-0." + "0" * 40 + "1": utc(1969, 12, 31, 23, 59, 59, 999_999),
        "9999999999999": None,
        "1e40": None,
        "1e999999999": None,
        "1e-999999999": EPOCH,
        "1e-9999999": EPOCH,
        "0e50": EPOCH,
        "-0.0e5": EPOCH,
        "-1e-30": utc(1969, 12, 31, 23, 59, 59, 999_999),
        "-1e-999999999": utc(1969, 12, 31, 23, 59, 59, 999_999),
        "1e-6": utc(1970, 1, 1, 0, 0, 0, 1),
        "9" * 40 + "e-40": utc(1970, 1, 1, 0, 0, 0, 999_999),
        "-1." + "0" * 40 + "1e0": utc(1969, 12, 31, 23, 59, 58, 999_999),
        "-1." + "0" * 40 + "e0": utc(1969, 12, 31, 23, 59, 59),
    }
    assert apply_to_values(spark, times.from_fractional_seconds, cases) == cases


def test_parse_instant_detects_timestamp_format(spark):
    timestamp = utc(2023, 11, 14, 22, 13, 20)
    cases = {
        " 1700000000": ("seconds", timestamp),
        "1700000000000000999": ("nanoseconds", timestamp),
        "1700000000000": ("nanoseconds", utc(1970, 1, 1, 0, 28, 20)),
        "100000000000": ("seconds", utc(5138, 11, 16, 9, 46, 40)),
        "100000000000." + "0" * 30 + "1": ("nanoseconds", utc(1970, 1, 1, 0, 1, 40)),
        "2" + "0" * 20: ("nanoseconds", EPOCH + timedelta(seconds=2 * 10**11)),
        "2023-11-14T19:13:20-03:00": ("text", timestamp),
        "2023-11-14 22:13:20.0000009": ("text", timestamp),
        "2024-02-29": ("text", utc(2024, 2, 29)),
        None: ("missing", None),
    }
    cases |= dict.fromkeys(
        ["2023-02-29", "2023-11-14 22:13:60", "2023-11-14Z", "1e9", "9" * 50, ""],
        ("invalid", None),
    )
    formats = apply_to_values(
        spark,
        lambda value: times.classify_timestamp_format(
            value, times.parse_instant(value)
        ),
        cases,
    )
    instants = apply_to_values(spark, times.parse_instant, cases)
    assert {value: (formats[value], instants[value]) for value in cases} == cases


def test_parse_instant_accepts_explicit_unit(spark):
    cases = {"1700000000123": utc(2023, 11, 14, 22, 13, 20, 123_000)}
    assert (
        apply_to_values(
            spark, lambda value: times.parse_instant(value, "milliseconds"), cases
        )
        == cases
    )
    with pytest.raises(ValueError, match="fortnights"):
        times.parse_instant(lit("1"), "fortnights")
