"""A small synthetic snapshot covering edge cases: ties, boundary values, duplicates and malformed data."""

import math
import random
from datetime import UTC, datetime, timedelta
from decimal import Decimal

from cupel.functions.text import NULL_TOKENS
from cupel.schema import LANDING_COLUMNS, REGION, SCORE
from tests.support import at, day

# The last two addresses sort differently by code point than by UTF-16 code unit.
ADDRESSES = [f"0x{number:02x}" for number in range(26)] + ["", "\uff5a", "\U0001f600"]
REGIONS = [
    "asia",
    "asia",
    "europe",
    "áfrica",
    "polar, remote",
    "0",
    "",
    "nan",
    "<na>",
    None,
]
AMOUNTS = [
    "0",
    "0.000000001",
    "0.000000011",
    "1",
    "8",
    "8",
    "10",
    "10",
    "10",
    "100",
    "100.000000001",
    "7.999999999",
    "1e20",
]

# Covers exact lookback and session boundaries, a week boundary, a DST overlap, and the min and max timestamps.
TIMES = [
    *(
        at(600 * step) + timedelta(microseconds=offset)
        for step in range(-9, 16)
        for offset in (0, 0, 1)
    ),
    *(day(number) for number in range(-9, 0)),
    *(datetime(2023, 11, 5, hour, 30, tzinfo=UTC) for hour in (5, 6)),
    datetime(1969, 12, 31, 23, 59, 59, 500_000, tzinfo=UTC),
    datetime(1970, 1, 1, tzinfo=UTC),
    datetime(1, 1, 1, tzinfo=UTC),
    datetime(9999, 12, 31, 23, 59, 59, tzinfo=UTC),
]

TIME_TEXTS = [
    *(
        "+1706745600 ",
        " 1706745600\t",
        "-1.5",
        "1706745600.1",
        "1e3",
        "1706745600123",
        "1706745600123456789",
    ),
    *(
        "253402300799",
        "253402300800",
        "-62135596800",
        "-62135596801",
        "100000000000",
        "100000000000.5",
    ),
    *("2024-02-01", "2024-02-01 10:00:00Z", "2024-02-01T10:00:00.1234569-03:00"),
    *(
        "2024-02-30",
        "2024-02-01 24:00:00",
        "0001-01-01T00:00:00+01:00",
        "",
        "soon",
        "١٢",
    ),
]
NUMBER_TEXTS = [
    *("-5", ".5", "5.", "1e3", "1E-2", " 7 ", "1.0000000005", "-0.0000000004"),
    *("1e29", "1e40", "1e999", "1,5", "1d", "NAN", "inf", "0x10", " "),
]

RULES = [
    (1, "raw", "amount", "not_null", "amount IS NULL", "No amount", True),
    (2, "raw", "amount", "no_comma", "amount LIKE '%,%'", None, False),
    (3, "bronze", "vlr_valor", "plausible", "vlr_valor > 1e25", "Too large", True),
    (4, "bronze", REGION, "known", f"{REGION} IS NULL", "Unknown", False),
    (5, "silver", SCORE, "in_range", f"{SCORE} < -1000", None, True),
    (6, "Silver", SCORE, "in_range", f"{SCORE} < 0", None, False),
]


def make_edge_case_tables(seed: int = 11) -> dict[str, list[tuple]]:
    rng = random.Random(seed)
    files, lines = _make_landing_files(rng)
    return {
        "raw_transactions": _with_duplicates(
            rng,
            [(*_random_fields(rng), day(rng.choice([2, 6, 7, 8]))) for _ in range(500)],
        ),
        "bronze_transactions": _make_bronze_rows(rng),
        "silver_transactions": _with_duplicates(
            rng, [_random_silver_row(rng) for _ in range(900)]
        ),
        "landing_files": files,
        "landing_lines": lines,
        "quality_rules": RULES,
        "quality_history": _make_audit_history(),
    }


def _random_address(rng: random.Random) -> str:
    return ADDRESSES[0] if rng.random() < 1 / 3 else rng.choice(ADDRESSES)


def _random_silver_row(rng: random.Random) -> tuple:
    sender = _random_address(rng)
    region = rng.choice(REGIONS)
    scores_by_region = {"0": [None], "nan": [math.nan, 5.0], "": [math.inf, -0.0, 0.0]}
    return (
        rng.choice(TIMES),
        sender,
        _random_address(rng),
        Decimal(rng.choice(AMOUNTS)),
        rng.choice(["sale", "sale", "transfer", "transfer", "resale", None]),
        region,
        rng.choice(["10.2", "10.20", None]),
        rng.choice([Decimal(1), Decimal(-1), Decimal(12), None]),
        rng.choice([Decimal(40), Decimal("0.5"), None]),
        rng.choice(["focused", "new", None]),
        rng.choice(["new", "veteran", None]),
        rng.choice(
            scores_by_region.get(
                region, [None, -1.0, 10.0, 29.999999999999996, 55.5, 90.0, 140.0]
            )
        ),
        (
            "high_risk"
            if rng.random() < (0.8 if sender in ADDRESSES[3:5] else 0.02)
            else rng.choice(["low_risk", None])
        ),
        day(rng.choice([0, 1, 1, 3, 4, 5]))
        + timedelta(microseconds=rng.choice([0, 0, 0, 1])),
    )


def _random_spelling_variant(rng: random.Random, text: str | None) -> str | None:
    if text is None or rng.random() < 0.8:
        return text
    return rng.choice(
        [
            text.upper(),
            f" {text} ",
            f"\t{text}",
            f"{text}\u00a0",
            f"\u2003{text}\u0085",
            None,
        ]
    )


def _make_bronze_rows(rng: random.Random) -> list[tuple]:
    def make_row(upload_day: int) -> tuple:
        values = [
            _random_spelling_variant(rng, value) if isinstance(value, str) else value
            for value in _random_silver_row(rng)[:-1]
        ]
        values[0] = rng.choice([values[0]] * 19 + [None])
        values[3] = rng.choice([values[3]] * 18 + [None, Decimal(-5)])
        return (*values, day(upload_day))

    mixed_rows = [make_row(rng.choice([2, 5, 6, 7])) for _ in range(600)]
    invalid_batch = [(None, *make_row(4)[1:]) for _ in range(5)]
    valid_batch = [
        (*_random_silver_row(rng)[:11], 1.0, None, day(6.5)) for _ in range(5)
    ]
    return _with_duplicates(rng, mixed_rows) + invalid_batch + valid_batch


def _with_duplicates(rng: random.Random, rows: list[tuple]) -> list[tuple]:
    """Add exact duplicates, cross-batch duplicates, corrected records and one heavily duplicated key."""
    duplicates = rng.sample(rows, 40)
    redelivered = [(*row[:-1], rng.choice(rows)[-1]) for row in rng.sample(rows, 40)]
    corrected = [
        (*row[:3], *rng.choice(rows)[3:-1], row[-1])
        for row in rng.sample(rows, 60) + rows[:1] * 80
    ]
    all_rows = rows + duplicates + redelivered + corrected
    rng.shuffle(all_rows)
    return all_rows


def _random_fields(rng: random.Random) -> list[str | None]:
    values = [
        _random_spelling_variant(rng, None if value is None else str(value))
        for value in _random_silver_row(rng)[:-1]
    ]
    values[0] = (
        rng.choice(TIME_TEXTS)
        if rng.random() < 0.3
        else str(1706745600 + rng.randrange(9))
    )
    for position in (3, 7, 8, 11):
        if rng.random() < 0.3:
            values[position] = rng.choice(NUMBER_TEXTS)
    return values


def _random_csv_line(rng: random.Random) -> str:
    fields = [
        rng.choice([*NULL_TOKENS, "NONE", " NA", 'a "b"']) if value is None else value
        for value in _random_fields(rng)
    ]
    fields = (fields + ["", "surplus"])[: rng.choice([13] * 8 + [1, 5, 12, 14, 15])]
    needs_quotes = [
        any(char in field for char in '",') or rng.random() < 0.1 for field in fields
    ]
    return ",".join(
        '"' + f.replace('"', '""') + '"' if quote else f
        for f, quote in zip(fields, needs_quotes, strict=True)
    )


def _make_landing_files(rng: random.Random) -> tuple[list[tuple], list[tuple]]:
    default_header = ",".join(LANDING_COLUMNS)
    file_specs = [
        ("old/missed.csv", day(3), default_header, 10),
        ("old/loaded.csv", day(8), default_header, 10),
        ("new/header only.csv", day(8.5), default_header, 0),
        ("new/nothing.csv", day(8.6), None, 3),
        ("new/not.csv.tmp", day(8.7), default_header, 3),
        ("new/a+b 100%.csv", day(9), default_header, 60),
        ("new/k=v/[x]{y}*.CSV", day(9), '"' + '","'.join(LANDING_COLUMNS) + '"', 60),
        ("_drop/_são.Csv", day(9) + timedelta(milliseconds=1), default_header, 20),
        (
            "edited.csv",
            day(10),
            default_header.replace("risk_score", " Risk Score! ").replace(
                "ip_prefix", "IP-Prefix"
            ),
            20,
        ),
        (
            "twice.csv",
            day(11),
            default_header.replace("login_frequency", "amount").replace(
                "timestamp", "Amount($)"
            ),
            20,
        ),
        ("foreign.csv", day(12), "only", 5),
        ("blank header.csv", day(13), "", 5),
        (
            "exports/2025-03-11/transactions.csv",
            day(40),
            f"{default_header},channel",
            20,
        ),
    ]
    files = []
    lines = [(0, 999, "belongs to no file")]
    for file_id, (path, updated_at, header, row_count) in enumerate(file_specs):
        files.append((file_id, path, updated_at, header))
        texts = [
            "",
            "  ",
            " \t",
            *(_random_csv_line(rng) for _ in range(row_count)),
            *([default_header, "\f\x01"] if row_count > 10 else []),
        ]
        lines += [
            (1000 * file_id + number + 1, file_id, text)
            for number, text in enumerate(texts)
        ]
    rng.shuffle(lines)
    return files, lines


def _make_audit_history() -> list[tuple]:
    statuses = {
        ("silver", REGION, "valid_region"): "FAIL PASS FAIL FAIL",
        ("silver", SCORE, "not_null"): "FAIL FAIL",
    }
    runs = [
        (
            day(-20 + number),
            *rule,
            100,
            number,
            float(number),
            100.0 - number,
            status,
            None,
        )
        for rule, history in statuses.items()
        for number, status in enumerate(history.split())
    ]
    return runs + runs[-3:]
