"""Row count reconciliation across cleaning steps, layers and loader variants, plus duplicate detection."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    collect_set,
    count,
    count_if,
    greatest,
    lit,
    size,
    struct,
    when,
)

from cupel.functions.text import normalized
from cupel.layers.bronze import to_bronze, to_float_bronze
from cupel.layers.silver import (
    BATCH_DEDUP_KEY,
    validation_error,
    is_valid,
    to_silver,
    to_silver_any_schema,
)
from cupel.schema import (
    AMOUNT,
    KEY,
    RAW_BATCH_TIMESTAMP,
    RECEIVER,
    REGION,
    SENDER,
    BATCH_TIMESTAMP,
    TIME,
    TYPE,
)


def cleaning_counts(bronze: DataFrame) -> DataFrame:
    """Count, per batch, the rows each silver cleaning step removes and the duplicates left after normalisation."""
    key_counts = bronze.groupBy(*BATCH_DEDUP_KEY).agg(
        count("*").alias("copies"), F.max(AMOUNT).alias(AMOUNT)
    )
    metrics = {
        "bronze_rows": F.sum("copies"),
        "duplicates_removed": F.sum(col("copies") - 1),
        "null_rejects": count_if(validation_error() != "negative_amount"),
        "negative_rejects": count_if(validation_error() == "negative_amount"),
        "silver_rows": count_if(validation_error().isNull()),
    }
    by_clean_key = key_counts.groupBy(
        BATCH_TIMESTAMP, TIME, normalized(col(SENDER)), normalized(col(RECEIVER))
    ).agg(*(metric.alias(name) for name, metric in metrics.items()))
    duplicate_count = F.sum(greatest(col("silver_rows") - 1, lit(0))).alias(
        "repeats_after_cleaning"
    )
    return by_clean_key.groupBy(BATCH_TIMESTAMP).agg(
        *(F.sum(name).alias(name) for name in metrics), duplicate_count
    )


def reconcile(raw: DataFrame, bronze: DataFrame, silver: DataFrame) -> DataFrame:
    """Return each batch's row count per layer and whether bronze and silver match the counts expected from upstream."""
    batch_col = "batch_stamp"
    raw_counts = raw.groupBy(col(RAW_BATCH_TIMESTAMP).alias(batch_col)).agg(
        count("*").alias("raw_rows")
    )
    silver_counts = silver.groupBy(col(BATCH_TIMESTAMP).alias(batch_col)).agg(
        count("*").alias("silver_rows")
    )
    bronze_counts = (
        bronze.groupBy(*BATCH_DEDUP_KEY)
        .agg(count("*").alias("copies"), bool_or(is_valid()).alias("survives"))
        .groupBy(col(BATCH_TIMESTAMP).alias(batch_col))
        .agg(
            F.sum("copies").alias("bronze_rows"),
            count_if("survives").alias("expected_silver_rows"),
        )
    )

    def get_load_status(
        upstream_col: str, expected_col: str, actual_col: str
    ) -> Column:
        # The unpartitioned window is safe because there is only one row per batch.
        watermark = F.max(when(col(actual_col) > 0, col(batch_col))).over(
            Window.partitionBy()
        )
        return (
            when(col(upstream_col) == 0, "no_source")
            .when(col(actual_col) == col(expected_col), "complete")
            .when(col(actual_col) > 0, "mismatch")
            .when(watermark.isNull() | (col(batch_col) > watermark), "waiting")
            .otherwise("skipped")
        )

    counts = (
        raw_counts.join(bronze_counts, batch_col, "full")
        .join(silver_counts, batch_col, "full")
        .fillna(0)
    )
    return counts.withColumns(
        {
            "bronze_state": get_load_status("raw_rows", "raw_rows", "bronze_rows"),
            "silver_state": get_load_status(
                "bronze_rows", "expected_silver_rows", "silver_rows"
            ),
        }
    )


def compare_loaders(raw: DataFrame) -> DataFrame:
    """Return row count mismatches between standard (first) and lenient (second) loaders by batch, key and region."""
    group_cols = [BATCH_TIMESTAMP, *KEY, REGION]
    # Columns after the region only break ties between duplicates with the same region, so skip reading or casting them.
    required_cols = [*KEY, AMOUNT, TYPE, REGION, BATCH_TIMESTAMP]
    standard = to_silver(to_bronze(raw).select(*required_cols)).withColumn(
        "is_first", lit(True)
    )
    lenient = to_silver_any_schema(
        to_float_bronze(raw).select(*required_cols)
    ).withColumn("is_first", lit(False))
    return (
        standard.unionByName(lenient)
        .groupBy(*group_cols)
        .agg(
            count_if("is_first").alias("first_rows"),
            count_if(~col("is_first")).alias("second_rows"),
        )
        .filter("first_rows != second_rows")
    )


def repeated_transactions(silver: DataFrame) -> DataFrame:
    """Return duplicate transactions, the batches they span and whether their non-key values conflict."""
    payload = struct(*(name for name in silver.columns if name not in BATCH_DEDUP_KEY))
    return (
        silver.groupBy(*KEY)
        .agg(
            count("*").alias("copies"),
            # The set's size is bounded by the number of batches, regardless of the duplicate count.
            size(collect_set(BATCH_TIMESTAMP)).cast("long").alias("batches"),
            F.min(BATCH_TIMESTAMP).alias("first_stamp"),
            F.max(BATCH_TIMESTAMP).alias("last_stamp"),
            F.min(AMOUNT).alias("min_amount"),
            F.max(AMOUNT).alias("max_amount"),
            (F.min(payload) != F.max(payload)).alias("conflicting"),
        )
        .filter("copies > 1")
    )
