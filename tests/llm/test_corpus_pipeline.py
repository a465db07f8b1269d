"""Run the pipeline stages in sequence on a synthetic corpus that exercises each of them."""

from collections import Counter

import pytest

import corpus_pipeline
from cupel.session import create_small_df
from cupel.sources.scratch import keep
from tests.llm.support import (
    CONFLICTING_COLUMNS,
    documents,
    prose,
    with_conflicting_columns,
)
from tests.support import rows_of


def test_each_stage_transforms_previous_stage_output(spark):
    langs = ["en"] * 5 + ["de"]
    texts = [prose(seed, 120, langs[seed % 6]) for seed in range(120)]
    # Synthetic cases: exact and near duplicates, an email address, a very long text, and texts in no known language.
    texts += [
        texts[0],
        texts[0] + " the end",
        prose(900) + " kim@mail.example.org",
        prose(901, 50_000),
    ]
    texts += [None, "", "12", "漢字"]
    docs = with_conflicting_columns(documents(spark, texts, langs * 20 + [None] * 8))
    docs = docs.union(docs.filter("doc_id = 7"))
    results = {}
    input_dtypes = docs.dtypes
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        docs = keep(stage(spark, docs, "unused")).rows
        results[name] = docs.toArrow()
    ids = {name: sorted(table["doc_id"].to_pylist()) for name, table in results.items()}

    assert ids["language_id"] == sorted([*range(124), 7])
    assert dict(rows_of(results["language_id"], "doc_id", "lang"))[122] == "en"
    assert ids["near_duplicates"] == ids["pii"] == [*range(120), 122, 123]
    changed = [
        row
        for row in rows_of(results["pii"], "doc_id", "text", "n_chars")
        if row[1] != texts[row[0]]
    ]
    assert [
        (doc_id, "kim@" in text, len(text) - n_chars)
        for doc_id, text, n_chars in changed
    ] == [(122, False, 0)]
    lang_counts = Counter(results["mixing"]["lang"].to_pylist())
    assert (
        lang_counts["de"] >= 15
        and 0 < lang_counts["en"] <= 50
        and len(set(ids["mixing"])) == lang_counts.total()
    )
    assert set(rows_of(results["mixing"], *CONFLICTING_COLUMNS)) == {
        ("mine",) * len(CONFLICTING_COLUMNS)
    }
    assert set(ids["packing"]) == set(ids["mixing"])


@pytest.mark.parametrize(
    ("name", "expected"),
    [
        ("language_id", [None, 1, 1, 2, 6]),
        ("near_duplicates", [None, 1, 3, 4, 5, 6]),
        ("pii", [None, 1, 1, 2, 3, 4, 5, 6]),
        ("mixing", [None, 1, 1, 2, 3, 4, 5, 6]),
        ("packing", [None, 1, 1, 2, 3, 4, 5, 6]),
    ],
)
def test_each_stage_handles_edge_case_rows_in_isolation(spark, name, expected):
    duplicate = (1, prose(1), "en", "a", 1)
    rows = [
        duplicate,
        duplicate,
        (2, *duplicate[1:]),
        (None, prose(2), "en", "a", 1),
        (6, prose(3, 50_000), "en", "a", 1),
    ]
    rows += [(3, None, None, None, None), (4, "", "en", "a", 0), (5, "", None, "a", 0)]
    docs = with_conflicting_columns(
        create_small_df(spark, rows, documents(spark, []).schema)
    )
    result = dict(corpus_pipeline.STAGES)[name](spark, docs, "unused")
    if name == "packing":
        result = result.filter("start = 0")
    else:
        assert result.dtypes == docs.dtypes
    assert Counter(result.toArrow()["doc_id"].to_pylist()) == Counter(expected)


def test_empty_corpus_returns_no_sequences(spark, tmp_path):
    documents(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
