"""Unsupervised transaction anomaly detection using histogram-based outlier scores (Goldstein and Dengel, 2012)."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    count,
    desc,
    expr,
    greatest,
    lit,
    log2,
    rint,
    stddev_pop,
    struct,
    try_divide,
    when,
)

from cupel.models.features import (
    CATEGORICAL_FEATURES,
    log_magnitude,
    discretize_features,
)
from cupel.operators.ordered import with_running_total
from cupel.operators.ranking import deduplicate
from cupel.operators.skew import find_hot_keys
from cupel.schema import (
    AMOUNT,
    DURATION,
    KEY,
    LOGINS,
    SCORE,
    SENDER,
    BATCH_TIMESTAMP,
    TYPE,
)
from cupel.sources.scratch import MaterializedTable, Scratch, scratch_space

_OUTPUT_COLUMNS = (*KEY, AMOUNT, TYPE, SCORE, BATCH_TIMESTAMP)
_SENDER_RELATIVE_FEATURES = {
    "amount_for_sender": AMOUNT,
    "logins_for_sender": LOGINS,
    "duration_for_sender": DURATION,
}
_MISSING_LEVEL = -(2**63)

# Averages are rounded because floating-point sums across tasks vary slightly between runs.
_AVERAGE_DIGITS = 8


def find_low_risk_anomalies(
    silver: DataFrame,
    score_cutoff: float = 40.0,
    min_bits: float = 5.0,
    min_stddevs: float = 2.0,
) -> DataFrame:
    """Return all anomalous transactions with a risk score below `score_cutoff`, ranked by anomaly score.

    The baseline is the frequency of each feature level, both overall and relative to the sender's other transactions.
    `unusualness` is a row's surprisal in excess of the average row's, in bits, and `main_reason` is the feature that
    contributes most. A row is anomalous if its excess is at least `min_bits` and at least `min_stddevs` standard
    deviations; there is no fixed anomaly count. The upstream score is used only as a filter, not as a feature.
    """
    with scratch_space(silver.sparkSession) as scratch:
        features = [*discretize_features(), *_SENDER_RELATIVE_FEATURES]
        surprisal_df = _to_excess_surprisal(
            scratch.save(_with_feature_levels(silver, scratch)), features, scratch
        )
        contributions = (
            struct(F.col(name).alias("bits"), lit(name).alias("name"))
            for name in features
        )
        score_cols = {
            "unusualness": sum(map(F.col, features)),
            "main_reason": greatest(*contributions)["name"],
        }
        scored = scratch.save(
            surprisal_df.withColumns(score_cols).drop(*features),
            spread=stddev_pop("unusualness"),
        )

        threshold = max(min_bits, min_stddevs * (scored.measures["spread"] or 0))
        flagged_df = scored.rows.filter(
            (F.col(SCORE) < score_cutoff) & (F.col("unusualness") >= threshold)
        )
        deduped_df = deduplicate(flagged_df, KEY, ["unusualness", BATCH_TIMESTAMP])
        ranked_df = with_running_total(
            deduped_df, [], [desc("unusualness"), *map(F.col, KEY)], lit(1)
        )
    return ranked_df.select(F.col("running").alias("place"), *deduped_df.columns)


def _with_feature_levels(silver: DataFrame, scratch: Scratch) -> DataFrame:
    """Add the feature levels and each numeric feature's binned deviation from the sender's leave-one-out mean."""
    features = {
        **discretize_features(),
        **{name: log_magnitude(col) for name, col in _SENDER_RELATIVE_FEATURES.items()},
    }
    df = silver.withColumns(features).select(*_OUTPUT_COLUMNS, *features)
    aggs = (
        expr(f"{func}({name}) AS {func}_{name}")
        for name in _SENDER_RELATIVE_FEATURES
        for func in ("sum", "count")
    )
    sender_stats = scratch.save(
        df.groupBy(SENDER).agg(count("*").alias("size"), *aggs), busiest=F.max("size")
    )
    hot_keys = find_hot_keys(
        sender_stats.rows,
        SENDER,
        size=F.max("size"),
        at_most=sender_stats.measures["busiest"] or 0,
    )

    def bin_deviation(name: str) -> Column:
        leave_one_out_mean = try_divide(
            F.col(f"sum_{name}") - F.col(name), F.col(f"count_{name}") - 1
        )
        return coalesce(
            rint(2 * (F.col(name) - leave_one_out_mean)).cast("long"), lit(0)
        )

    joined_df = hot_keys.join(df, sender_stats.rows, SENDER)
    return joined_df.withColumns(
        {name: bin_deviation(name) for name in _SENDER_RELATIVE_FEATURES}
    ).select(*df.columns)


def _to_excess_surprisal(
    feature_table: MaterializedTable, features: list[str], scratch: Scratch
) -> DataFrame:
    """Replace each level with its surprisal minus the feature's entropy. Level counts stay in a DataFrame."""
    df = feature_table.rows.withColumns(
        {name: coalesce(name, lit(_MISSING_LEVEL)) for name in features}
    )
    counts_df = (
        df.unpivot([], features, "feature", "level").groupBy("feature", "level").count()
    )
    frequency = F.col("count") / max(feature_table.count, 1)
    entropies = {
        name: F.sum(when(F.col("feature") == name, -frequency * log2(frequency)))
        for name in features
    }
    histograms = scratch.save(counts_df, **entropies)
    can_broadcast = histograms.fits_broadcast()

    for name in features:
        histogram = histograms.rows.filter(F.col("feature") == name).withColumnRenamed(
            "level", name
        )
        excess_surprisal = -log2(frequency) - round(
            histograms.measures[name] or 0, _AVERAGE_DIGITS
        )
        lookup_df = histogram.select(name, excess_surprisal.alias("bits"))
        # A log-binned double has at most a few thousand bins, so numeric features are always safe to broadcast.
        if can_broadcast or name not in CATEGORICAL_FEATURES:
            df = df.join(broadcast(lookup_df), name)
        else:
            df = find_hot_keys(
                histogram, name, size=F.max("count"), at_most=feature_table.count
            ).join(df, lookup_df, name)
        df = df.withColumn(name, F.col("bits")).drop("bits")
    return df.select(*feature_table.rows.columns)
