"""Risk and volume by region. Regions are not normalised, nulls form their own group, and duplicate rows count.

Each report pre-aggregates silver to a few rows per region, so a skewed region cannot overload a single task.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, grouping, unix_date

from cupel.functions.times import utc_date
from cupel.layers.silver import newest_copies
from cupel.reports.measures import (
    average_risk_score,
    high_risk_rows,
    mean_from_partials,
    row_count,
    score_partial_aggregates,
    total_amount,
)
from cupel.schema import AGE_BAND, REGION, TIME, TYPE


def region_risk(silver: DataFrame) -> DataFrame:
    """Return each region's row count and mean risk score. Also supports streaming DataFrames."""
    return silver.groupBy(col(REGION).alias("region")).agg(
        row_count(), average_risk_score()
    )


def duplicate_bias(silver: DataFrame) -> DataFrame:
    """Compare each region's metrics before and after deduplicating to the latest upload of each transaction."""
    deduplicated_df = region_risk(newest_copies(silver)).toDF(
        "region", "transactions", "deduplicated_risk_score"
    )
    union_df = region_risk(silver).unionByName(
        deduplicated_df, allowMissingColumns=True
    )
    comparison_df = union_df.groupBy("region").agg(
        *(F.max(name).alias(name) for name in union_df.columns[1:])
    )
    return comparison_df.withColumn(
        "bias", col("average_risk_score") - col("deduplicated_risk_score")
    )


def daily_region_risk(silver: DataFrame) -> DataFrame:
    """Return each region's volume and mean risk per UTC day, with a trailing seven-day mean including that day."""
    daily_df = silver.groupBy(
        col(REGION).alias("region"), utc_date(col(TIME)).alias("transaction_date")
    ).agg(
        row_count(), total_amount(), average_risk_score(), *score_partial_aggregates()
    )
    rolling_window = (
        Window.partitionBy("region")
        .orderBy(unix_date("transaction_date"))
        .rangeBetween(-6, 0)
    )
    return daily_df.withColumn(
        "average_risk_7d", mean_from_partials(rolling_window)
    ).drop("scored_rows", "score_sum")


def segment_totals(silver: DataFrame) -> DataFrame:
    """Aggregate volume and risk by region, type and age band, including all subtotals and the grand total."""
    grouping_flags = {REGION: "by_region", TYPE: "by_type", AGE_BAND: "by_age"}
    # A cube replicates its input for each grouping set, so pre-aggregate to the finest grain first.
    partials_df = silver.groupBy(*grouping_flags).agg(
        row_count(), high_risk_rows(), total_amount(), *score_partial_aggregates()
    )
    sum_columns = ("row_count", "high_risk_rows", "total_amount")
    totals_df = partials_df.cube(*grouping_flags).agg(
        *((grouping(name) == 0).alias(flag) for name, flag in grouping_flags.items()),
        *(F.sum(name).alias(name) for name in sum_columns),
        mean_from_partials().alias("average_risk_score"),
    )
    return totals_df.select(
        *grouping_flags.values(), *grouping_flags, *sum_columns, "average_risk_score"
    )
