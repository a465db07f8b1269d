"""Estimate risk from a transaction's own fields, for use when the upstream score is missing or unreliable.

The latest batches are held out of training, so accuracy is measured the way the model is used: on later data.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, exp, lit, unix_micros, when

from cupel.functions.numbers import finite_or_null
from cupel.models.scorecard import fit_scorecard
from cupel.reports.measures import is_high_risk
from cupel.schema import KEY, SCORE, BATCH_TIMESTAMP
from cupel.sources.tables import list_batches

_MAX_SCORE = 100.0


def hold_out_latest_batches(silver: DataFrame, holdout_divisor: int = 5) -> DataFrame:
    """Add a `held_out` flag that is true for the latest 1 / `holdout_divisor` of the batches, rounded down."""
    batches = list_batches(silver, BATCH_TIMESTAMP)
    count = len(batches) // holdout_divisor
    return silver.withColumn(
        "held_out",
        unix_micros(BATCH_TIMESTAMP) >= batches[-count] if count else lit(False),
    )


def high_risk_probabilities(silver: DataFrame) -> DataFrame:
    """Return each row's predicted `probability` of being high risk, along with its actual label."""
    df = hold_out_latest_batches(silver).withColumn("is_high_risk", is_high_risk())
    scorecard = fit_scorecard(
        df.filter("NOT held_out"), col("is_high_risk"), logistic=True
    )
    probability = 1 / (1 + exp(-col("log_odds")))
    return scorecard.with_total(df, "log_odds").select(
        *KEY,
        BATCH_TIMESTAMP,
        "held_out",
        "is_high_risk",
        probability.alias("probability")
    )


def filled_scores(silver: DataFrame) -> DataFrame:
    """Return each row's `predicted_score` and `filled_score` (the upstream score if finite, else the prediction)."""

    def clamp_score(score: Column) -> Column:
        return (
            when(score < 0, 0.0).when(score > _MAX_SCORE, _MAX_SCORE).otherwise(score)
        )

    df = hold_out_latest_batches(silver)
    upstream_score = finite_or_null(col(SCORE))
    scorecard = fit_scorecard(
        df.filter("NOT held_out"), clamp_score(upstream_score), logistic=False
    )
    predictions_df = scorecard.with_total(df, "total").withColumn(
        "predicted_score", clamp_score(col("total"))
    )
    filled_score = coalesce(upstream_score, "predicted_score").alias("filled_score")
    return predictions_df.select(
        *KEY, BATCH_TIMESTAMP, SCORE, "held_out", "predicted_score", filled_score
    )
