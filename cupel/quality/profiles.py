"""Data quality profiles. Each scans its table once and pre-aggregates value counts before the shuffle."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    inline,
    least,
    length,
    lit,
    log,
    posexplode,
    struct,
    unix_micros,
    when,
)
from pyspark.sql.types import DoubleType, StructField, TimestampType

from cupel.functions.numbers import finite_or_null
from cupel.functions.text import normalized
from cupel.functions.times import (
    DAY,
    classify_timestamp_format,
    parse_instant,
    whole_seconds_between,
)
from cupel.layers.bronze import EXACT_PARSERS
from cupel.operators.columns import column, text_columns
from cupel.operators.ordered import percentile_of, value_distribution
from cupel.schema import RAW_BATCH_TIMESTAMP, SCORE, BATCH_TIMESTAMP, TIME

_SCORE_BINS = 10
_SCORE_BIN_WIDTH = 10


def cast_failures(raw: DataFrame) -> DataFrame:
    """Count source nulls and values that fail the bronze cast, per batch and typed column."""
    cast_results = (
        struct(
            lit(name).alias("column_name"),
            col(name).isNull().alias("missing"),
            when(parser(col(name)).isNull(), col(name)).alias("failing_text"),
        )
        for name, parser in EXACT_PARSERS.items()
    )
    values = raw.select(RAW_BATCH_TIMESTAMP, inline(array(*cast_results)))
    cast_failed = col("failing_text").isNotNull()
    return (
        values.groupBy(*values.columns)
        .count()
        .groupBy(RAW_BATCH_TIMESTAMP, "column_name")
        .agg(
            F.sum("count").alias("row_count"),
            _count_where(col("missing")).alias("null_count"),
            _count_where(cast_failed).alias("failed_count"),
            _mode("failing_text").alias("commonest_failure"),
        )
    )


def profile_timestamp_formats(rows: DataFrame, timestamp_col: str) -> DataFrame:
    """Parse each distinct value of `timestamp_col` once and return its format, UTC timestamp and row count."""
    value_counts = rows.groupBy(
        column(timestamp_col).cast("string").alias("time_text")
    ).agg(count("*").alias("row_count"))
    parsed = value_counts.withColumn("instant", parse_instant(col("time_text")))
    timestamp_format = classify_timestamp_format(col("time_text"), col("instant"))
    return parsed.select(
        "time_text", timestamp_format.alias("form"), "instant", "row_count"
    )


def column_statistics(rows: DataFrame) -> DataFrame:
    """Return row, null and exact distinct counts per batch and column, plus the maximum length of string columns."""
    fields = [field for field in rows.schema if field.name != BATCH_TIMESTAMP]
    values = rows.select(BATCH_TIMESTAMP, *map(_comparable_text, fields)).unpivot(
        BATCH_TIMESTAMP, None, "column_name", "value"
    )
    return (
        values.groupBy(*values.columns)
        .count()
        .groupBy(BATCH_TIMESTAMP, "column_name")
        .agg(
            F.sum("count").alias("row_count"),
            _count_where(col("value").isNull()).alias("null_count"),
            count("value").alias("distinct_count"),
            when(
                col("column_name").isin(text_columns(rows)), F.max(length("value"))
            ).alias("max_length"),
        )
    )


def find_spelling_variants(rows: DataFrame) -> DataFrame:
    """Return the normalised values in each string column that have two or more stored spellings."""
    spellings = rows.unpivot([], text_columns(rows), "column_name", "spelling").filter(
        "spelling IS NOT NULL"
    )
    return (
        spellings.groupBy(*spellings.columns)
        .count()
        .groupBy("column_name", normalized(col("spelling")).alias("clean_value"))
        .agg(
            count("*").alias("spellings"),
            F.sum("count").alias("row_count"),
            _mode("spelling").alias("commonest_spelling"),
        )
        .filter("spellings > 1")
    )


def upload_delays(silver: DataFrame, late_after_seconds: int = 2 * DAY) -> DataFrame:
    """Return each batch's future-dated and late row counts, and exact median, p99 and max upload delay in seconds."""
    delays = silver.select(
        BATCH_TIMESTAMP,
        whole_seconds_between(col(TIME), col(BATCH_TIMESTAMP)).alias("delay"),
    )
    return (
        value_distribution(delays, [BATCH_TIMESTAMP], "delay")
        .groupBy(BATCH_TIMESTAMP)
        .agg(
            F.sum("count").alias("row_count"),
            _count_where(col("delay") < 0).alias("future_rows"),
            _count_where(col("delay") > late_after_seconds).alias("late_rows"),
            percentile_of("delay", 50).alias("median_delay"),
            percentile_of("delay", 99).alias("p99_delay"),
            F.max("delay").alias("max_delay"),
        )
    )


def score_drift(silver: DataFrame) -> DataFrame:
    """Compute the population stability index (PSI) of each batch's risk scores against all earlier batches.

    Scores fall into ten bins, with the first and last open-ended. Add-one smoothing ensures that no bin is empty.
    """
    score = finite_or_null(col(SCORE))
    score_bin = sum(
        (score >= _SCORE_BIN_WIDTH * edge).cast("int") for edge in range(1, _SCORE_BINS)
    )
    histogram = array(
        *(count_if(col("bin") == bin_index) for bin_index in range(_SCORE_BINS))
    )
    bins = (
        silver.select(BATCH_TIMESTAMP, score_bin.alias("bin"))
        .groupBy(BATCH_TIMESTAMP)
        .agg(count("bin").alias("scored_rows"), histogram.alias("histogram"))
        .select(
            BATCH_TIMESTAMP,
            "scored_rows",
            posexplode("histogram").alias("bin", "in_bin"),
        )
    )

    def sum_prior_batches(col_name: str) -> Column:
        return F.sum(col_name).over(
            Window.partitionBy("bin").orderBy(BATCH_TIMESTAMP)
        ) - col(col_name)

    share = (col("in_bin") + 1) / (col("scored_rows") + _SCORE_BINS)
    baseline_share = (col("baseline_in_bin") + 1) / (col("baseline_rows") + _SCORE_BINS)
    psi = F.sum((share - baseline_share) * log(share / baseline_share))
    return (
        bins.withColumns(
            {
                "baseline_rows": sum_prior_batches("scored_rows"),
                "baseline_in_bin": sum_prior_batches("in_bin"),
            }
        )
        .groupBy(BATCH_TIMESTAMP, "scored_rows", "baseline_rows")
        .agg(when(least("scored_rows", "baseline_rows") > 0, psi).alias("drift"))
    )


def _count_where(condition: Column) -> Column:
    """Sum the pre-aggregated value counts where `condition` is true."""
    return F.sum(when(condition, col("count")).otherwise(0))


def _mode(col_name: str) -> Column:
    """Return the most frequent non-null value from pre-aggregated value counts, breaking ties by the smallest value."""
    return F.min(when(col(col_name).isNotNull(), struct(-col("count"), col_name)))[
        col_name
    ]


def _comparable_text(field: StructField) -> Column:
    """Cast to string while preserving equality: local times can be ambiguous, and -0.0 and 0.0 format differently."""
    value = column(field.name)
    if isinstance(field.dataType, TimestampType):
        value = unix_micros(value)
    elif isinstance(field.dataType, DoubleType):
        value = value + 0.0
    return value.cast("string").alias(field.name)
