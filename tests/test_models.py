"""Tests for model holdout accuracy, determinism and edge-case inputs."""

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, explode, lit, sequence, when

from cupel.models import queries
from cupel.models.risk import (
    filled_scores,
    high_risk_probabilities,
    hold_out_latest_batches,
)
from cupel.models.segments import segment_senders
from cupel.models.unusual import find_low_risk_anomalies
from cupel.schema import (
    AMOUNT,
    CATEGORY,
    DURATION,
    KEY,
    LOGINS,
    RECEIVER,
    SCORE,
    SENDER,
    BATCH_TIMESTAMP,
)
from cupel.sources.snapshot import read_silver
from tests.support import assert_same_rows, rows_of, run_sql, transaction, transactions


@pytest.fixture(params=["sf0.001", "sf0.01"])
def sample(request, data_dir) -> str:
    return str(data_dir / request.param)


def as_pandas(df) -> pd.DataFrame:
    return df.toArrow().to_pandas()


def test_classifier_meets_minimum_auc_on_holdout_batches(spark, sample):
    predictions = as_pandas(queries.high_risk_classifier(spark, sample))
    timestamps = sorted(set(predictions[BATCH_TIMESTAMP]))
    assert set(predictions[BATCH_TIMESTAMP][predictions.held_out]) == set(
        timestamps[-(len(timestamps) // 5) :]
    )
    holdout = predictions[predictions.held_out & predictions.is_high_risk.notna()]
    positives, negatives = (
        holdout.probability[holdout.is_high_risk == label].to_numpy()
        for label in (True, False)
    )
    assert np.greater.outer(positives, negatives).mean() >= 0.85


def test_predicted_scores_beat_training_mean_baseline(spark, sample):
    predictions = as_pandas(queries.risk_score_fill(spark, sample)).dropna(subset=SCORE)
    holdout = predictions[predictions.held_out]
    baseline = predictions[SCORE][~predictions.held_out].mean()
    assert np.linalg.norm(
        holdout.predicted_score - holdout[SCORE]
    ) <= 0.75 * np.linalg.norm(baseline - holdout[SCORE])


@pytest.mark.parametrize(
    ("predict", "output", "label", "not_a_feature"),
    [
        (high_risk_probabilities, "probability", CATEGORY, SCORE),
        (filled_scores, "predicted_score", SCORE, CATEGORY),
    ],
)
def test_predictions_ignore_holdout_labels_and_partitioning(
    spark, sample_snapshot, predict, output, label, not_a_feature
):
    silver_df = read_silver(spark, sample_snapshot)
    masked_columns = {
        label: when(~col("held_out"), col(label)),
        not_a_feature: when(lit(False), col(not_a_feature)),
    }
    masked_df = (
        hold_out_latest_batches(silver_df)
        .withColumns(masked_columns)
        .drop("held_out")
        .repartition(5)
    )
    assert sorted(rows_of(predict(masked_df), *KEY, output)) == sorted(
        rows_of(predict(silver_df), *KEY, output)
    )


def test_every_edge_case_row_gets_prediction_in_range(spark, odd_snapshot):
    probabilities = rows_of(
        queries.high_risk_classifier(spark, odd_snapshot), "probability"
    )
    scores = rows_of(
        queries.risk_score_fill(spark, odd_snapshot),
        SCORE,
        "predicted_score",
        "filled_score",
    )
    assert len(probabilities) == len(scores) == read_silver(spark, odd_snapshot).count()
    assert all(0 <= probability <= 1 for (probability,) in probabilities)
    for original, predicted, filled in scores:
        assert 0 <= predicted <= 100
        assert filled == (
            original if original is not None and math.isfinite(original) else predicted
        )


@pytest.mark.parametrize(
    ("category", "chance"), [("high_risk", 1.0), ("low_risk", 0.0), (None, 0.5)]
)
def test_probability_is_constant_without_both_classes(spark, category, chance):
    silver_df = transactions(
        spark, [transaction(amount=amount, category=category) for amount in (1, 1000)]
    )
    assert (
        rows_of(high_risk_probabilities(silver_df), "held_out", "probability")
        == [(False, chance)] * 2
    )


def test_models_train_on_two_rows(spark):
    silver_df = transactions(
        spark,
        [transaction(), transaction(amount=1000, score=90.0, category="high_risk")],
    )
    low, high = rows_of(high_risk_probabilities(silver_df), "probability")
    assert (0,) < low < high < (1,)
    low, high = rows_of(filled_scores(silver_df), "predicted_score")
    assert (10,) <= low < high <= (90,)


def test_classifier_fits_perfectly_separable_classes(spark):
    rows = [
        transaction(kind="sale"),
        transaction(kind="chargeback", category="high_risk"),
    ]
    silver_df = transactions(spark, rows).withColumn(
        LOGINS, explode(sequence(lit(1), lit(100_000)))
    )
    max_error_df = high_risk_probabilities(silver_df).selectExpr(
        "max(abs(int(is_high_risk) - probability))"
    )
    assert max_error_df.first()[0] < 0.01


def test_predicted_score_is_null_without_training_labels(spark):
    silver_df = transactions(
        spark, [transaction(score=None), transaction(score=math.nan)]
    )
    assert (
        rows_of(filled_scores(silver_df), "predicted_score", "filled_score")
        == [(None, None)] * 2
    )


def distances_to_centroids(senders: pd.DataFrame) -> tuple[np.ndarray, float]:
    """Return each sender's squared distance to each segment centroid, and the total sum of squares."""
    features = senders.filter(like="mean_").assign(activity=np.log(senders.row_count))
    scaled = ((features - features.mean()) / features.std(ddof=0)).fillna(0)
    centroids = scaled.groupby(senders.segment).mean().to_numpy()
    return ((scaled.to_numpy()[:, None] - centroids) ** 2).sum(axis=2), (
        scaled.to_numpy() ** 2
    ).sum()


def test_segments_are_compact_and_deterministic(spark, sample):
    senders = as_pandas(queries.sender_segments(spark, sample))
    distances, total_sum_of_squares = distances_to_centroids(senders)
    assert set(senders.segment) == set(range(5))
    assert (distances.argmin(axis=1) == senders.segment).mean() >= 0.95
    assert distances[senders.index, senders.segment].sum() <= total_sum_of_squares / 2
    rerun_df = segment_senders(read_silver(spark, sample).repartition(5))
    assert dict(rows_of(rerun_df, SENDER, "segment")) == dict(
        zip(senders[SENDER], senders.segment, strict=True)
    )


def test_sender_features_ignore_non_finite_values(spark, odd_snapshot):
    expected_sql = f"""
        SELECT {SENDER}, count(*), avg(ln(1 + abs({AMOUNT}))), avg({LOGINS}), avg({DURATION}),
            avg({SCORE}) FILTER (isfinite({SCORE}))
        FROM silver_transactions GROUP BY 1"""
    senders = rows_of(queries.sender_segments(spark, odd_snapshot))
    assert_same_rows([row[:-1] for row in senders], run_sql(odd_snapshot, expected_sql))
    assert {row[-1] for row in senders} == set(range(5))


@pytest.mark.parametrize("amounts", [[1], [1, 1, 50], [1] * 200 + [2, 3, 4, 10**20]])
def test_segment_count_is_limited_by_distinct_feature_vectors(spark, amounts):
    silver_df = transactions(
        spark,
        [
            transaction(sender=f"s{n}", amount=amount, score=None)
            for n, amount in enumerate(amounts)
        ],
    )
    assert set(rows_of(segment_senders(silver_df), "segment")) == {
        (segment,) for segment in range(len(set(amounts)))
    }


def test_injected_anomaly_ranks_first_only_if_risk_score_is_low(spark):
    normal = [
        transaction(3600 * n, f"s{n % 10}", amount=20 + n % 7) for n in range(400)
    ]
    outliers = [
        transaction(1, "s1", "missed", 10**6),
        transaction(2, "s2", "already flagged", 10**6, score=95.0),
    ]
    ranked = sorted(
        rows_of(
            find_low_risk_anomalies(transactions(spark, normal + outliers * 2)),
            "place",
            RECEIVER,
            "main_reason",
        )
    )
    assert ranked[0][:2] == (1, "missed") and ranked[0][2].startswith("amount")
    assert {receiver for _, receiver, _ in ranked[1:]} <= {"r"}


def test_anomalies_are_rare_low_risk_and_ranked_without_gaps(spark, snapshot):
    ranked = rows_of(
        queries.unusual_transactions(spark, snapshot),
        "place",
        "unusualness",
        SCORE,
        *KEY,
    )
    ranks, anomaly_scores, risk_scores, *_ = zip(*ranked, strict=True)
    assert list(ranks) == list(range(1, len(ranked) + 1))
    assert (
        list(anomaly_scores) == sorted(anomaly_scores, reverse=True)
        and min(anomaly_scores) > 0
    )
    assert all(score < 40 for score in risk_scores)
    assert (
        len({row[3:] for row in ranked})
        == len(ranked)
        <= 0.06 * read_silver(spark, snapshot).count()
    )


def make_rows_in_500_regions() -> list[tuple]:
    """Build 50 rows for each of 500 regions, using the region as the receiver. Every second region is high risk."""
    risks = [
        {"category": "low_risk", "score": 10.0},
        {"category": "high_risk", "score": 30.0},
    ]
    return [
        transaction(t, receiver=str(n), region=str(n), **risks[n % 2])
        for n in range(500)
        for t in range(50)
    ]


def test_models_fit_all_500_regions(spark):
    silver_df = transactions(spark, make_rows_in_500_regions())
    assert (
        high_risk_probabilities(silver_df)
        .selectExpr("max(abs(int(is_high_risk) - probability))")
        .first()[0]
        < 0.15
    )
    assert (
        filled_scores(silver_df)
        .selectExpr(f"max(abs({SCORE} - predicted_score))")
        .first()[0]
        < 1
    )


def test_rare_region_is_only_anomaly_among_500_regions(spark):
    assert (
        find_low_risk_anomalies(transactions(spark, make_rows_in_500_regions())).count()
        == 0
    )
    silver_df = transactions(
        spark,
        [*make_rows_in_500_regions(), transaction(receiver="odd", region="atlantis")],
    )
    assert rows_of(
        find_low_risk_anomalies(silver_df), "place", RECEIVER, "main_reason"
    ) == [(1, "odd", "region")]
