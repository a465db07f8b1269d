"""Behavioural segmentation of senders using k-means."""

import math

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    coalesce,
    count,
    lit,
    log,
    stddev_pop,
)

from cupel.functions.numbers import finite_or_null
from cupel.models.features import log_magnitude
from cupel.schema import AMOUNT, DURATION, LOGINS, SCORE, SENDER
from cupel.session import run_concurrently
from cupel.sources.scratch import keep

_SENDERS_PER_PARTITION = 100_000

# Means vary with summation order, so points and centroids are rounded well above the floating-point noise.
_POINT_DIGITS = 6


def sender_behaviour(silver: DataFrame) -> DataFrame:
    """Return each sender's row count and mean log amount, logins, session duration and risk score."""
    means = {"mean_logins": LOGINS, "mean_duration": DURATION, "mean_score": SCORE}
    return silver.groupBy(SENDER).agg(
        count("*").alias("row_count"),
        avg(log_magnitude(AMOUNT)).alias("mean_log_amount"),
        *(
            avg(finite_or_null(F.col(source).cast("double"))).alias(name)
            for name, source in means.items()
        ),
    )


def segment_senders(
    silver: DataFrame, num_segments: int = 5, restarts: int = 4
) -> DataFrame:
    """Return `sender_behaviour` with a zero-based `segment`, assigned by clustering its standardised metrics.

    K-means can converge to a poor local optimum, so the lowest-cost model from several seeded runs is used.
    """
    behaviour_df = sender_behaviour(silver)
    features = {
        "activity": log("row_count"),
        **{
            name: F.col(name)
            for name in behaviour_df.columns
            if name.startswith("mean_")
        },
    }
    senders = keep(
        behaviour_df,
        **{name: array(avg(col), stddev_pop(col)) for name, col in features.items()},
    )
    scaled_cols = {
        f"standard_{name}": _standardise(col, *senders.measures[name])
        for name, col in features.items()
    }
    scaled_df = senders.rows.withColumns(scaled_cols)

    # With no more distinct points than segments, each point is its own centroid.
    centroids = sorted(
        scaled_df.select(*scaled_cols).distinct().take(num_segments + 1)
    ) or [[0.0] * len(scaled_cols)]
    if len(centroids) > num_segments:
        # K-means initialisation samples rows by position, so partitioning and row order must depend only on the data.
        num_partitions = math.ceil(senders.count / _SENDERS_PER_PARTITION)
        sorted_df = scaled_df.repartition(num_partitions, SENDER).sortWithinPartitions(
            SENDER
        )
        centroids = _fit_best_centroids(
            sorted_df.select(*scaled_cols), num_segments, restarts
        )
    distances = array(
        *(
            sum(
                (F.col(name) - x) ** 2
                for name, x in zip(scaled_cols, centroid, strict=True)
            )
            for centroid in centroids
        )
    )
    nearest = array_position("distances", array_min("distances")) - 1
    return scaled_df.withColumn("distances", distances).select(
        *behaviour_df.columns, nearest.cast("int").alias("segment")
    )


def _standardise(col: Column, mean: float | None, stddev: float | None) -> Column:
    """Return the z-score of `col`, or 0 for missing values and constant features."""
    if not stddev or not math.isfinite(stddev) or stddev <= 1e-12 * abs(mean):
        return lit(0.0)
    return coalesce(F.round((col - mean) / stddev, _POINT_DIGITS), lit(0.0))


def _fit_best_centroids(
    features_df: DataFrame, num_segments: int, restarts: int
) -> list[list[float]]:
    assembler = VectorAssembler(inputCols=features_df.columns, outputCol="features")
    vectors = assembler.transform(features_df).select("features").persist()

    def fit(seed: int) -> KMeansModel:
        return KMeans(
            k=num_segments, seed=seed, initSteps=num_segments, maxIter=100, tol=0.01
        ).fit(vectors)

    try:
        models = run_concurrently(features_df.sparkSession, fit, range(restarts))
    finally:
        vectors.unpersist()
    best = min(models, key=lambda model: float(f"{model.summary.trainingCost:.9g}"))
    return sorted(
        [round(float(value), _POINT_DIGITS + 3) for value in centroid]
        for centroid in best.clusterCenters()
    )
