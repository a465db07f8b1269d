"""Additive scorecard models: each feature level is assigned points, and predictions are derived from their sum."""

import math
from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    coalesce,
    col,
    collect_set,
    count,
    lit,
    pmod,
)

from cupel.models.features import BINNED_FEATURES, discretize_features
from cupel.session import create_small_df
from cupel.sources.scratch import scratch_space

# Hash slots per feature. Feature hashing bounds the scorecard's size without dropping any level.
_SLOTS_PER_FEATURE = 2**20

# L2 regularization strength, which shrinks each level's points towards zero.
_LINEAR_PENALTY = 20
_LOGISTIC_PENALTY = 2

# Summation order across tasks is nondeterministic, so points are rounded well above the floating-point noise.
_POINT_DIGITS = 5


@dataclass(frozen=True)
class Scorecard:
    """A fitted model with `points` per hash slot. Binned features also have a slope, which covers rarely seen bins."""

    intercept: float | None
    points: Mapping[int, float] = field(default_factory=dict)
    slopes: Mapping[str, float] = field(default_factory=dict)

    def with_total(self, transactions: DataFrame, output_col: str) -> DataFrame:
        """Add each row's total score as `output_col`. Unseen levels contribute zero points."""
        levels = discretize_features()
        df = transactions.withColumns(levels)
        points_df = broadcast(
            create_small_df(
                df.sparkSession, self.points.items(), "slot long, points double"
            )
        )
        for feature, slot in _feature_slots(levels).items():
            lookup_df = points_df.toDF(f"{feature}_slot", f"{feature}_points")
            df = df.join(lookup_df, slot == col(f"{feature}_slot"), "left")
        terms = [coalesce(f"{feature}_points", lit(0.0)) for feature in levels]
        terms += [
            coalesce(feature, lit(0)) * slope for feature, slope in self.slopes.items()
        ]
        return df.select(
            *transactions.columns,
            sum(terms, lit(self.intercept).cast("double")).alias(output_col),
        )


def fit_scorecard(
    transactions: DataFrame, label: Column, *, logistic: bool
) -> Scorecard:
    """Fit a scorecard on all rows with a non-null `label`. If `logistic`, labels are 0 or 1 and points are log-odds.

    Rows with identical feature levels are first aggregated into weighted examples. This is lossless and needs only one
    table scan: the solver iterates over a training set whose size levels off as the data grows.
    """
    levels = discretize_features()
    labelled_df = transactions.withColumns(
        {**levels, "target": label.cast("double")}
    ).filter("target IS NOT NULL")
    grouped = (
        labelled_df.groupBy(*levels, "target")
        if logistic
        else labelled_df.groupBy(*levels)
    )
    examples = grouped.agg(count("*").alias("weight"), avg("target").alias("label"))
    with scratch_space(transactions.sparkSession) as scratch:
        slot_aggs = {
            feature: collect_set(slot)
            for feature, slot in _feature_slots(levels).items()
        }
        saved = scratch.save(
            examples,
            weight=F.sum("weight"),
            least=F.min("label"),
            greatest=F.max("label"),
            **slot_aggs,
        )
        min_label = saved.measures["least"]
        max_label = saved.measures["greatest"]
        if min_label == max_label:
            return Scorecard(_log_odds(min_label) if logistic else min_label)

        slots = sorted(slot for feature in levels for slot in saved.measures[feature])
        estimator_cls, penalty = (
            (LogisticRegression, _LOGISTIC_PENALTY)
            if logistic
            else (LinearRegression, _LINEAR_PENALTY)
        )
        estimator = estimator_cls(
            weightCol="weight",
            regParam=penalty / saved.measures["weight"],
            standardization=False,
        )
        model = estimator.fit(_vectorise(saved.rows, list(levels), slots))

    coefficients = [
        round(float(value), _POINT_DIGITS) for value in model.coefficients.toArray()
    ]
    points = dict(zip(slots, coefficients[: len(slots)], strict=True))
    slopes = dict(zip(BINNED_FEATURES, coefficients[len(slots) :], strict=True))
    return Scorecard(round(model.intercept, _POINT_DIGITS), points, slopes)


def _feature_slots(features: Iterable[str]) -> dict[str, Column]:
    """Return a hash slot expression per feature. Each feature has its own slot range, with a dedicated null slot."""
    return {
        feature: index * (_SLOTS_PER_FEATURE + 1)
        + coalesce(pmod(feature, lit(_SLOTS_PER_FEATURE)), lit(_SLOTS_PER_FEATURE))
        for index, feature in enumerate(features)
    }


def _vectorise(examples: DataFrame, features: list[str], slots: list[int]) -> DataFrame:
    """Build sparse feature vectors with a one-hot indicator for each of `slots`, followed by the bin indices."""
    tokens = array(*_feature_slots(features).values()).cast("array<string>")
    vocabulary = list(map(str, slots))
    encoder = CountVectorizerModel.from_vocabulary(
        vocabulary, inputCol="tokens", outputCol="indicators"
    )
    assembler = VectorAssembler(
        inputCols=["indicators", *BINNED_FEATURES], outputCol="features"
    )
    tokens_df = examples.withColumn("tokens", tokens).fillna(0, list(BINNED_FEATURES))
    return assembler.transform(encoder.transform(tokens_df)).select(
        "features", "label", "weight"
    )


def _log_odds(constant_label: float | None) -> float:
    return (
        0.0 if constant_label is None else math.copysign(math.inf, constant_label - 0.5)
    )
