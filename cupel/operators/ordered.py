"""Running totals and exact percentiles over groups of any size.

A window function sorts each group in a single task. These operators range-partition the rows instead, so a large
group spans many tasks and only one subtotal per group and partition has to be combined.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id, when

from cupel.sources.scratch import keep


def with_running_total(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column], weight: Column
) -> DataFrame:
    """Add `running`, the inclusive cumulative sum of `weight` within each group, and the group's `total`.

    `keys` must not be null, and `order_by` should uniquely order the rows within a group.
    """
    # Range boundaries are sampled, so materialize the rows to give both downstream branches the same partitioning.
    partitioned_df = keep(
        df.repartitionByRange(*keys, *order_by).withColumn(
            "_range", spark_partition_id()
        )
    ).rows
    group_window = Window.partitionBy(*keys)
    offsets_df = (
        partitioned_df.groupBy(*keys, "_range")
        .agg(F.sum(weight).alias("_subtotal"))
        .select(
            *keys,
            "_range",
            (
                F.sum("_subtotal").over(group_window.orderBy("_range"))
                - col("_subtotal")
            ).alias("_before"),
            F.sum("_subtotal").over(group_window).alias("total"),
        )
    )
    running_window = (
        Window.partitionBy(*keys, "_range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        partitioned_df.join(offsets_df, [*keys, "_range"])
        .withColumn("running", col("_before") + F.sum(weight).over(running_window))
        .drop("_range", "_before")
    )


def value_distribution(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Return one row per group and distinct non-null value, with its `count`, `running` count and group `total`."""
    counts_df = df.filter(col(value_col).isNotNull()).groupBy(*keys, value_col).count()
    return with_running_total(counts_df, keys, [col(value_col)], col("count"))


def percentile_of(value_col: str, percent: int) -> Column:
    """Build a nearest-rank percentile aggregate over the output of `value_distribution`.

    The result is the smallest value whose cumulative count is at least `percent` percent of the total.
    """
    return F.min(when(col("running") * 100 >= col("total") * percent, col(value_col)))


def exact_percentiles(
    df: DataFrame, keys: Sequence[str], value_col: str, percentiles: Mapping[str, int]
) -> DataFrame:
    """Return one row per group, with its non-null count in `total` and one column per named percentile."""
    agg_exprs = (
        percentile_of(value_col, percent).alias(name)
        for name, percent in percentiles.items()
    )
    return (
        value_distribution(df, keys, value_col)
        .groupBy(*keys)
        .agg(F.max("total").alias("total"), *agg_exprs)
    )
