"""Deterministic ranking and deduplication within groups, independent of input order.

Deduplication keeps the first row per key when sorted by `priority_cols`, descending with nulls last. Ties are broken
by all remaining columns in schema order, ascending with nulls last, so only identical rows can tie.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    col,
    count,
    floor,
    isnan,
    lit,
    pmod,
    spark_partition_id,
    struct,
    unix_micros,
    when,
)
from pyspark.sql.types import (
    DataType,
    DecimalType,
    FractionalType,
    IntegralType,
    TimestampType,
)

from cupel.operators.columns import column


def top_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column], limit: int
) -> DataFrame:
    """Return the top `limit` rows of each group, with their 1-based row number in `place`.

    For limits up to 1000, Spark applies the limit within each input partition before the shuffle, so even a heavily
    skewed group shuffles only `limit` rows per partition.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(col("place") <= limit)


def deduplicate(
    df: DataFrame, keys: Sequence[str], priority_cols: Sequence[str]
) -> DataFrame:
    """Return the top-ranked row per key, using null-safe key equality. Duplicates are reduced before the shuffle."""
    rank = F.row_number().over(
        Window.partitionBy(*keys).orderBy(*_dedup_order(df, keys, priority_cols))
    )
    return df.withColumn("_rank", rank).filter("_rank = 1").drop("_rank")


def deduplicate_with_counts(
    df: DataFrame, keys: Sequence[str], priority_cols: Sequence[str], count_col: str
) -> DataFrame:
    """Return the same rows as `deduplicate`, with each key's input row count in `count_col`.

    Uses a single aggregation, with a map-side combine before the shuffle.
    """
    sort_fields = []
    for name in priority_cols:
        sort_fields += [
            column(name).isNull(),
            *_descending_sort_keys(column(name), df.schema[name].dataType),
            column(name),
        ]
    for name in _tie_breakers(df, keys, priority_cols):
        sort_fields += [column(name).isNull(), column(name)]
    aggregated_df = df.groupBy(*keys).agg(
        F.min(struct(*sort_fields)).alias("_best"), count("*").alias(count_col)
    )
    return aggregated_df.select(
        *(
            name if name in keys else col("_best")[name].alias(name)
            for name in df.columns
        ),
        count_col,
    )


def flag_survivors(
    df: DataFrame, keys: Sequence[str], priority_cols: Sequence[str], flag_col: str
) -> DataFrame:
    """Return all rows, with `flag_col` true only for the one row per key that `deduplicate` would keep.

    Duplicates cannot be dropped before the shuffle here, so ranking runs in two phases that both spread a key's rows
    across tasks: first within each input partition, then among the top-ranked rows of those partitions.
    """
    order_by = _dedup_order(df, keys, priority_cols)
    is_first = (
        F.row_number().over(Window.partitionBy(*keys, "_heat").orderBy(*order_by)) == 1
    )
    global_group_id = lit(-1)
    return (
        df.withColumn("_heat", spark_partition_id())
        .withColumn("_heat", when(is_first, global_group_id).otherwise(col("_heat")))
        .withColumn(flag_col, is_first & (col("_heat") == global_group_id))
        .drop("_heat")
    )


def _tie_breakers(
    df: DataFrame, keys: Sequence[str], priority_cols: Sequence[str]
) -> list[str]:
    return [
        name for name in df.columns if name not in keys and name not in priority_cols
    ]


def _dedup_order(
    df: DataFrame, keys: Sequence[str], priority_cols: Sequence[str]
) -> list[Column]:
    return [
        *(column(name).desc_nulls_last() for name in priority_cols),
        *(
            column(name).asc_nulls_last()
            for name in _tie_breakers(df, keys, priority_cols)
        ),
    ]


def _descending_sort_keys(value: Column, data_type: DataType) -> list[Column]:
    """Return sort keys whose ascending order matches the descending order of `value`."""
    if isinstance(data_type, TimestampType):
        return [bitwise_not(unix_micros(value))]
    if isinstance(data_type, IntegralType):
        return [bitwise_not(value)]
    if isinstance(data_type, DecimalType):
        # Negation preserves only 34 digits, so longer values are also compared by their integer and fractional parts.
        is_high_precision = value.try_cast(
            DecimalType(max(33, data_type.scale), data_type.scale)
        ).isNull()
        return [
            -value,
            when(
                is_high_precision,
                struct(-floor(value), -pmod(value, lit(1).cast("decimal(1,0)"))),
            ),
        ]
    if isinstance(data_type, FractionalType):
        return [~isnan(value), -value]
    raise TypeError(
        f"cannot prefer the greatest value of a {data_type.simpleString()} column"
    )
