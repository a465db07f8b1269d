"""Test domain posteriors, fitted sampling rates and the resulting sampled data mix."""

import numpy as np
import pytest

from cupel.llm import queries
from cupel.llm.domains import fit_domain_classifier
from cupel.llm.mixing import sample_mix, fit_mix
from cupel.session import create_small_df
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    prose,
    with_conflicting_columns,
)
from tests.support import get_physical_plan, rows_of

DOMAINS = ("a", "b", "c")
RNG = np.random.default_rng(0)
TOKENS = RNG.integers(0, 500, 3000)
POSTERIORS = RNG.dirichlet([0.8, 0.3, 0.15], 3000)


def make_memberships(spark, tokens=TOKENS, posteriors=POSTERIORS):
    rows = zip(range(len(tokens)), map(int, tokens), map(list, posteriors), strict=True)
    return with_conflicting_columns(
        create_small_df(
            spark, rows, "doc_id long, tokens long, posterior array<double>"
        )
    )


def collect_rates(mix) -> np.ndarray:
    return mix.rates.toArrow().sort_by("doc_id")["rate"].to_numpy()


def test_soft_membership_mix_meets_targets_within_rate_bounds(spark):
    mix = fit_mix(
        make_memberships(spark),
        DOMAINS,
        {"a": 1, "b": 1, "c": 1},
        budget=300_000,
        max_rate=1.5,
    )
    rates = collect_rates(mix)
    assert (rates.min(), rates.max()) == (0, 1.5) and mix.steps > 1
    assert (rates * TOKENS) @ POSTERIORS == pytest.approx([100_000] * 3, abs=30)

    sampled_df = sample_mix(make_memberships(spark), mix.rates)
    assert sampled_df.columns == make_memberships(
        spark
    ).columns and "Python" not in get_physical_plan(sampled_df)
    copies = np.bincount(
        sampled_df.toArrow()["doc_id"].to_numpy(), minlength=len(rates)
    )
    assert np.abs(copies - rates).max() < 1
    assert (copies * TOKENS) @ POSTERIORS == pytest.approx([100_000] * 3, rel=0.08)


def test_infeasible_targets_return_closest_mix(spark, caplog):
    hard_memberships = make_memberships(
        spark, [100, 10], [[1.0, 0.0, 0.0], [0.0, 1.0, 0.0]]
    )
    mix = fit_mix(
        hard_memberships, DOMAINS, {"a": 1, "b": 1, "c": 1}, budget=150, max_rate=2
    )
    assert collect_rates(mix) == pytest.approx([0.5, 2])
    assert (
        mix.expected == pytest.approx({"a": 50, "b": 20, "c": 0})
        and "from a target" in caplog.text
    )
    with pytest.raises(ValueError, match="domains"):
        fit_mix(hard_memberships, DOMAINS, {"z": 1})


def test_posteriors_reflect_words_and_fall_back_to_priors(spark):
    langs = ["de", "en", "en", "en", None]
    train_df = documents(
        spark, [prose(seed, lang=langs[seed % 5] or "ru") for seed in range(200)], langs
    )
    classifier = fit_domain_classifier(
        with_conflicting_columns(train_df), "lang", rows_per_domain=40
    )
    docs = with_conflicting_columns(
        documents(spark, [prose(500, lang="de"), prose(501), *EDGE_CASE_TEXTS], [None])
    )
    _, tokens, posteriors = zip(
        *sorted(rows_of(classifier.posteriors(docs.union(docs.limit(1))))), strict=True
    )
    assert classifier.domains == ("de", "en") and tokens == (
        120,
        60,
        0,
        0,
        0,
        2,
        1,
        3,
        200_000,
    )
    assert posteriors[0][0] > 0.99 < posteriors[1][1] and posteriors[
        2
    ] == pytest.approx([0.25, 0.75])
    assert np.sum(posteriors, axis=1) == pytest.approx(1)


def test_empty_input_returns_empty_mix(spark):
    docs = documents(spark, [])
    classifier = fit_domain_classifier(docs, "lang")
    mix = fit_mix(classifier.posteriors(docs), classifier.domains)
    assert (
        mix.expected == {"unknown": 0} and sample_mix(docs, mix.rates).collect() == []
    )


def test_sample_corpus_meets_token_targets(spark, sample_snapshot):
    rows = queries.soft_membership_mix(spark, sample_snapshot).collect()
    labels = dict(
        rows_of(
            queries.read_table(spark, sample_snapshot, "documents"), "doc_id", "lang"
        )
    )
    assert sum(
        row.domains[np.argmax(row.posterior)] == labels[row.doc_id] for row in rows
    ) >= 0.97 * len(labels)
    for domain, target in enumerate(rows[0].target_tokens):
        assert sum(
            row.rate * row.tokens * row.posterior[domain] for row in rows
        ) == pytest.approx(target, rel=1e-3)
