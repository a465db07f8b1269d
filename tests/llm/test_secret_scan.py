"""Test secret spans against reference regexes, plus ownership-based verdicts. All credentials here are fake."""

import hashlib
import random
import re
from collections import Counter

from cupel.llm import queries
from cupel.llm.secret_scan import scan_secrets
from cupel.session import create_small_df
from tests.llm.support import EDGE_CASE_TEXTS, documents, with_conflicting_columns
from tests.support import rows_of

BASE_PATTERNS = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    "access": (r"AKIA[A-Z0-9]+", 0, 20),
    "hex": (r"[0-9a-f]+", 0, 24),
}
SCHEMA = "doc_id long, text string, repository string, owner string"


def base_spans(text: str | None) -> list[str]:
    spans = sorted(
        (match.start(), order, f"{kind}:{match.start()}:{match.end()}")
        for order, (kind, (pattern, group, min_length)) in enumerate(
            BASE_PATTERNS.items()
        )
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    )
    return [span for *_, span in spans]


def test_base_spans_match_reference_regexes(spark, tmp_path):
    fragments = ["token", "API_key", "Passwd", "ſecret", "=", " : ", '"', "😀", "\n"]
    fragments += ["AKIA", "Q7ZP4MX2", "0a1b2c3d4e5f", "abc"]
    rng = random.Random(0)
    texts = ["".join(rng.choices(fragments, k=150)) for _ in range(150)]
    texts += [
        *EDGE_CASE_TEXTS,
        "token=token: abcdefgh",
        "f" * 23,
        "f" * 24,
        "secret=abc123 " * 3000,
    ]
    documents(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    actual = sorted(queries.secret_ownership(spark, str(tmp_path)).collect())
    for row, expected in zip(actual, map(base_spans, texts), strict=True):
        assert (
            row.base_sha256 == hashlib.sha256(",".join(expected).encode()).hexdigest()
        )
        assert [row[f"n_{kind}"] for kind in BASE_PATTERNS] == [
            sum(span.startswith(kind) for span in expected) for kind in BASE_PATTERNS
        ]
        assert [
            span
            for span in row.spans.split(",")
            if span.startswith(tuple(BASE_PATTERNS))
        ] == expected
    assert all(
        sum(row[f"n_{kind}"] for row in actual)
        for kind in (*BASE_PATTERNS, "live", "example")
    )


def test_assignment_span_includes_name_and_credential_span_covers_only_value(
    spark, tmp_path
):
    texts = ['😀 API_KEY = "' + "0a1b2c" * 4 + '"', "password=short"]
    documents(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    assignment, too_short = sorted(
        queries.secret_ownership(spark, str(tmp_path)).collect()
    )
    assert assignment.spans == "assign:2:37,hex:13:37,live:13:37"
    assert (
        assignment.base_sha256 == hashlib.sha256(b"assign:2:37,hex:13:37").hexdigest()
    )
    assert (too_short.n_assign, too_short.spans) == (0, "")


def test_spans_are_computed_per_row_with_null_or_duplicate_ids(
    spark, as_if_large, tmp_path
):
    first = "token=abc123xyz"
    second = "see " + "0a1b2c" * 5
    texts = [
        (1, first),
        (1, first),
        (1, second),
        (1, None),
        (None, first),
        (None, second),
        (None, "clean"),
    ]
    rows = [(doc_id, text, None, None, None) for doc_id, text in texts]
    create_small_df(spark, rows, documents(spark, []).schema).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    actual = rows_of(
        queries.secret_ownership(spark, str(tmp_path)), "doc_id", "base_sha256"
    )
    expected = [
        (doc_id, hashlib.sha256(",".join(base_spans(text)).encode()).hexdigest())
        for doc_id, text in texts
    ]
    assert Counter(actual) == Counter(expected)


def test_ownership_separates_examples_from_live_credentials(spark, as_if_large):
    locations_by_text = {
        "token=tut0rial9Key": [(f"r{n}", f"o{n}") for n in range(5)],
        "token=own3dByOne": [(f"r{n}", "o1") for n in range(5)],
        "token=f0rkedOnce": [("r", "o1"), ("r", "o2"), ("r", "o2")],
        "password=changeme1": [("r", "o1")],
        "see db://app:s3cr3tPw@host": [(None, None)],
        "x Zq8vN2mK5pL7wR3tY6uB x": [("r", "o3")],
    }
    rows = [
        (n, text, *location)
        for n, (text, locations) in enumerate(locations_by_text.items())
        for location in locations
    ]
    findings = scan_secrets(
        with_conflicting_columns(create_small_df(spark, rows, SCHEMA))
    ).toArrow()
    assert len(findings) == len(rows)
    assert set(
        rows_of(
            findings,
            "doc_id",
            "kind",
            "start",
            "end",
            "n_repositories",
            "n_owners",
            "verdict",
        )
    ) == {
        (0, "assign", 6, 18, 5, 5, "example"),
        (1, "assign", 6, 16, 5, 1, "live"),
        (2, "assign", 6, 16, 2, 2, "shared"),
        (3, "assign", 9, 18, 1, 1, "placeholder"),
        (4, "url", 13, 21, 1, 1, "live"),
        (5, "opaque", 2, 22, 1, 1, "live"),
    }


def test_empty_input_returns_no_findings(spark):
    assert scan_secrets(create_small_df(spark, [], SCHEMA)).collect() == []
