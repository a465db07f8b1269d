"""Silver layer: one valid, normalized row per transaction and batch.

Cleaning deduplicates, then validates, then normalizes. Keys are therefore compared before normalization, so two
spellings of an address are both kept. Batches are cleaned independently, so any number can be processed in one pass.
"""

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnan, lit, when

from cupel.functions.text import null_if_in
from cupel.layers.bronze import UNKNOWN_REGIONS
from cupel.operators.columns import column, normalize_text
from cupel.operators.ranking import deduplicate_with_counts, flag_survivors, deduplicate
from cupel.schema import (
    AMOUNT,
    KEY,
    RECEIVER,
    REGION,
    SENDER,
    BATCH_TIMESTAMP,
    TIME,
    TRANSACTIONS_SCHEMA,
)

BATCH_DEDUP_KEY = (*KEY, BATCH_TIMESTAMP)


def validation_error() -> Column:
    """Return the reason a bronze row is invalid, or null if it is valid. Zero amounts and blank addresses are valid."""
    return (
        when(col(TIME).isNull(), "null_time")
        .when(col(SENDER).isNull(), "null_sender")
        .when(col(RECEIVER).isNull(), "null_receiver")
        .when(col(AMOUNT).isNull(), "null_amount")
        .when(col(AMOUNT) < 0, "negative_amount")
    )


def is_valid() -> Column:
    """Return true where `validation_error` is null, in a form that supports Parquet predicate pushdown."""
    return (
        col(TIME).isNotNull()
        & col(SENDER).isNotNull()
        & col(RECEIVER).isNotNull()
        & (col(AMOUNT) >= 0)
    )


def normalize(df: DataFrame) -> DataFrame:
    """Trim and lowercase all string columns, and replace unknown regions with null."""
    return normalize_text(df).withColumn(
        REGION, null_if_in(col(REGION), UNKNOWN_REGIONS)
    )


def to_silver(bronze: DataFrame) -> DataFrame:
    """Apply the standard cleaning, keeping the row with the largest amount for each key within a batch."""
    # An invalid duplicate never outranks a valid one, so filtering first gives the same result with a smaller shuffle.
    return normalize(deduplicate(bronze.filter(is_valid()), BATCH_DEDUP_KEY, [AMOUNT]))


def to_silver_any_schema(
    bronze: DataFrame, counts: Observation | None = None
) -> DataFrame:
    """Apply lenient cleaning: keep and normalize extra columns, and treat only an exact '0' as an unknown region.

    `counts` collects `rows_read` and `duplicates_removed` when the result is written, without an extra pass. Ties
    across all declared columns are broken by the extra columns, in column name order.
    """
    # Extra columns can have arbitrary names, so temporarily alias them by position.
    declared_cols = [
        name for name in bronze.columns if name in TRANSACTIONS_SCHEMA.names
    ]
    extra_cols = sorted(set(bronze.columns).difference(declared_cols))
    aliased_df = bronze.select(
        *declared_cols,
        *(column(name).alias(f"further_{i}") for i, name in enumerate(extra_cols)),
    )
    deduped_df = deduplicate_with_counts(
        aliased_df, BATCH_DEDUP_KEY, [AMOUNT], "_copies"
    )
    if counts is not None:
        rows_read = coalesce(F.sum("_copies"), lit(0))
        deduped_df = deduped_df.observe(
            counts,
            rows_read.alias("rows_read"),
            (rows_read - count("*")).alias("duplicates_removed"),
        )
    valid_df = deduped_df.drop("_copies").filter(is_valid() & ~isnan(AMOUNT))
    cleaned_df = normalize_text(
        valid_df.withColumn(REGION, null_if_in(col(REGION), ["0"]))
    )
    return cleaned_df.toDF(*declared_cols, *extra_cols).select(
        *map(column, bronze.columns)
    )


def with_rejection_reason(bronze: DataFrame) -> DataFrame:
    """Add a `reason` column stating why `to_silver` drops each row, or null if the row is kept."""
    flagged_df = flag_survivors(bronze, BATCH_DEDUP_KEY, [AMOUNT], "_wins")
    return flagged_df.withColumn(
        "reason", when(col("_wins"), validation_error()).otherwise("duplicate")
    ).drop("_wins")


def newest_copies(silver: DataFrame, count_as: str | None = None) -> DataFrame:
    """Return the latest record for each transaction across all batches, breaking ties by the largest amount."""
    order_cols = [BATCH_TIMESTAMP, AMOUNT]
    return (
        deduplicate(silver, KEY, order_cols)
        if count_as is None
        else deduplicate_with_counts(silver, KEY, order_cols, count_as)
    )
