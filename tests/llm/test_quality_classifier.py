"""Test document statistics, the gradient-boosted trees and their accuracy on held-out labels."""

import math

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import expr, lit

from cupel.llm import queries
from cupel.llm.boosting import fit_forest
from cupel.llm.quality import (
    FEATURE_NAMES,
    fit_quality_model,
    compute_text_statistics,
    with_quality_score,
    with_statistics,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    prose,
    with_conflicting_columns,
)
from tests.support import rows_of


def test_computes_statistics_for_short_text():
    empty, row = compute_text_statistics(pa.array(["", "Go go go.\n\n$5 go go"]))
    actual = dict(zip(FEATURE_NAMES, row.tolist(), strict=True))
    expected = {
        "capitals": 1 / 19,
        "symbols": 1 / 19,
        "digits": 1 / 19,
        "punctuation": 1 / 19,
        "spaces": 6 / 19,
    }
    expected |= {
        "distinct_words": 4 / 6,
        "commonest_word": 3 / 6,
        "doubled_words": 1 / 6,
        "finished_lines": 1 / 2,
    }
    assert {name: actual[name] for name in expected} == pytest.approx(expected)
    assert not empty.any()


def test_forest_learns_feature_interaction_and_matches_recursive_traversal():
    features = np.random.default_rng(0).normal(size=(3000, 4))
    labels = (features[:, 0] > 0.3) ^ (features[:, 2] > -0.4)
    forest = fit_forest(features[:2000], labels[:2000].astype(float))
    assert ((forest.predict(features[2000:]) > 0.5) == labels[2000:]).mean() > 0.97

    def traverse(row: np.ndarray, tree: int, node: int = 0) -> float:
        if node >= forest.features.shape[1]:
            return forest.leaves[tree, node - forest.features.shape[1]]
        goes_right = row[forest.features[tree, node]] > forest.thresholds[tree, node]
        return traverse(row, tree, 2 * node + (2 if goes_right else 1))

    margins = [
        forest.base + sum(traverse(row, tree) for tree in range(len(forest.leaves)))
        for row in features[:20]
    ]
    assert forest.predict(features[:20]) == pytest.approx(
        [1 / (1 + math.exp(-margin)) for margin in margins]
    )


def test_accuracy_on_held_out_documents(spark, sample_snapshot):
    scores = queries.quality_scores(spark, sample_snapshot)
    assert scores.dtypes == [
        ("doc_id", "bigint"),
        ("held_out", "boolean"),
        ("score", "double"),
        ("predicted", "int"),
    ]
    held_out_df = scores.filter("held_out").join(
        queries.read_table(spark, sample_snapshot, "labels"), "doc_id"
    )
    positive_rate_by_label = dict(
        held_out_df.groupBy("quality").avg("predicted").collect()
    )
    assert positive_rate_by_label[1] >= 0.97 and positive_rate_by_label[0] <= 0.2


def test_scoring_handles_edge_case_rows_and_labels(spark):
    texts = [
        *map(prose, range(40)),
        *("buy!!! " * count for count in range(10, 50)),
        *EDGE_CASE_TEXTS,
    ]
    docs = with_conflicting_columns(documents(spark, texts))
    features_df = with_statistics(docs.union(docs))
    label = expr(
        "CASE WHEN doc_id < 40 THEN 1 WHEN doc_id < 80 THEN 0 WHEN doc_id = 80 THEN 7 END"
    )
    model = fit_quality_model(features_df.withColumn("quality", label), max_rows=60)
    rows = rows_of(with_quality_score(features_df, model), "doc_id", "score", "count")
    scores = {doc_id: score for doc_id, score, _ in rows}
    assert len(rows) == 2 * len(set(rows)) == 2 * len(texts) and {
        row[2] for row in rows
    } == {"mine"}
    assert (
        all(0 <= score <= 1 for score in scores.values()) and scores[80] == scores[81]
    )
    assert (
        min(scores[n] for n in range(40)) > 0.5 > max(scores[n] for n in range(40, 80))
    )


def test_score_is_one_half_without_training_data(spark):
    empty_df = with_statistics(documents(spark, []))
    model = fit_quality_model(empty_df.withColumn("quality", lit(1)))
    assert with_quality_score(empty_df, model).count() == 0
    assert rows_of(
        with_quality_score(with_statistics(documents(spark, ["a"])), model), "score"
    ) == [(0.5,)]
