"""Queries that train and apply models on a snapshot's silver table."""

from pyspark.sql import DataFrame, SparkSession

from cupel.models.risk import filled_scores, high_risk_probabilities
from cupel.models.segments import segment_senders
from cupel.models.unusual import find_low_risk_anomalies
from cupel.sources.snapshot import read_silver


def high_risk_classifier(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each row's probability of being high risk, without using the upstream score or category as features."""
    return high_risk_probabilities(read_silver(spark, sf_dir))


def risk_score_fill(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return a risk score for every row: the upstream score if usable, otherwise one imputed from the other fields."""
    return filled_scores(read_silver(spark, sf_dir))


def sender_segments(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster senders into five segments by activity, typical amount, logins, session duration and risk."""
    return segment_senders(read_silver(spark, sf_dir))


def unusual_transactions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return anomalous low-scored transactions that upstream scoring may have missed, most anomalous first."""
    return find_low_risk_anomalies(read_silver(spark, sf_dir)).orderBy("place")
