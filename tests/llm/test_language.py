"""Test rank-order language profiles against a reference implementation and check held-out accuracy."""

import re
import zlib
from collections import Counter

import pytest

from cupel.llm import queries
from cupel.llm.language import fit_language_profiles, with_language
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    documents,
    prose,
    with_conflicting_columns,
)
from tests.support import get_physical_plan, rows_of

LANGS = sorted(SYLLABLES)
TEXTS = [prose(seed, lang=LANGS[seed % 3]) for seed in range(30)]


def ngram_profile(text: str, size: int) -> list[str]:
    words = [f" {word} " for word in re.findall(r"[^\W\d_]+", text.lower())]
    counts = Counter(
        word[i : i + n]
        for word in words
        for n in (1, 2, 3)
        for i in range(len(word) - n + 1)
    )
    del counts[" "]
    return sorted(counts, key=lambda ngram: (-counts[ngram], len(ngram), ngram))[:size]


def test_distances_match_reference_implementation(spark):
    reference_profiles = {
        lang: ngram_profile(" ".join(TEXTS[i::3]), 120) for i, lang in enumerate(LANGS)
    }

    def identify_language(text: str) -> tuple:
        doc_profile = ngram_profile(text, 50)
        distance, lang = min(
            (
                sum(
                    abs(ranked.index(ngram) - rank) if ngram in ranked else 120
                    for rank, ngram in enumerate(doc_profile)
                ),
                lang,
            )
            for lang, ranked in reference_profiles.items()
        )
        return lang, pytest.approx(1 - distance / (120 * len(doc_profile)))

    unseen = [
        prose(100 + seed, 3 + seed, LANGS[seed % 3]).title() for seed in range(12)
    ]
    profiles = fit_language_profiles(documents(spark, TEXTS, LANGS), size=120)
    predictions = rows_of(
        with_language(documents(spark, unseen), profiles, document_size=50),
        "lang_pred",
        "score",
    )
    assert predictions == list(map(identify_language, unseen))
    assert [lang for lang, _ in predictions] == LANGS * 4


def test_edge_case_rows_are_ignored_in_training_and_still_scored(spark):
    docs = with_conflicting_columns(
        documents(
            spark, [*EDGE_CASE_TEXTS, "漢字"] * 2, [None, "xx", "xx", "xx", *[None] * 4]
        )
    )
    profiles = fit_language_profiles(
        docs.union(with_conflicting_columns(documents(spark, TEXTS, LANGS)))
    )
    assert profiles.languages == LANGS
    scored_df = with_language(docs, profiles)
    predictions = rows_of(scored_df, "lang_pred", "score")
    assert predictions[:4] == [("und", 0.0)] * 4 and predictions[:8] == predictions[8:]
    assert all(lang in LANGS and 0 <= score <= 1 for lang, score in predictions[4:8])
    assert predictions[7] == (LANGS[0], 0.0)
    assert (
        get_physical_plan(scored_df.filter("score > 0.5")).count("ArrowEvalPython") == 1
    )


def test_language_is_undetermined_without_training_data(spark):
    profiles = fit_language_profiles(documents(spark, []))
    assert with_language(documents(spark, []), profiles).count() == 0
    assert rows_of(with_language(documents(spark, ["the"]), profiles), "lang_pred") == [
        ("und",)
    ]


def test_accuracy_on_held_out_documents(spark, sample_snapshot):
    labels = dict(
        rows_of(
            queries.read_table(spark, sample_snapshot, "documents"), "doc_id", "lang"
        )
    )
    predictions = rows_of(
        queries.language_id(spark, sample_snapshot), "doc_id", "held_out", "lang_pred"
    )
    assert {(n, zlib.crc32(str(n).encode()) % 5 == 0) for n in labels} == {
        row[:2] for row in predictions
    }
    is_correct = [
        labels[doc_id] == lang for doc_id, held_out, lang in predictions if held_out
    ]
    assert sum(is_correct) >= 0.97 * len(is_correct)
