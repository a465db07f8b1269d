"""DataFrame utilities shared by several operators."""

import uuid
from collections.abc import Collection, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, floor, lit

from cupel.llm.expressions import uniform

# Every step is materialised to a table, so its shuffle files can be deleted without waiting for garbage collection.
EAGER_SHUFFLE_CLEANUP = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

_BUCKETS_PER_TASK = 8
_MAX_BUCKET_ROWS = 250_000


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def working_name(prefix: str) -> str:
    """Generate a temporary column name that does not collide with the caller's columns."""
    return f"{prefix}_{uuid.uuid4().hex[:12]}"


def deduplicate_by_id(df: DataFrame) -> DataFrame:
    """Deduplicate an (id, value) DataFrame, dropping null ids and keeping the maximum value for each id.

    The id column is checked for duplicates first, so values are shuffled only if duplicates exist.
    """
    id_col, value_col = df.columns
    non_null = df.filter(col(id_col).isNotNull())
    if non_null.groupBy(id_col).count().filter("count > 1").isEmpty():
        return non_null
    return non_null.groupBy(id_col).agg(F.max(value_col).alias(value_col))


def fetch_sample(df: DataFrame, key_col: str, size: int, total_rows: int) -> pa.Table:
    """Collect up to `size` rows, sampled by a hash of `key_col`. A prefilter keeps most other rows on the executors."""
    sample_key = uniform(lit("sample"), key_col)
    fraction = (1.1 * size + 100) / max(total_rows, 1)
    return (
        df.filter(sample_key < fraction)
        .orderBy(sample_key, *df.columns)
        .limit(size)
        .toArrow()
    )


def with_group_row_number(
    df: DataFrame,
    group: str,
    sizes: Collection[int],
    key_cols: Sequence[str],
    name: str,
) -> DataFrame:
    """Add column `name`, a zero-based row number within each non-null `group`, ordered by a hash of `key_cols`.

    Each group is range-bucketed on that hash and numbered across tasks, so groups can be arbitrarily large. The group
    `sizes` only determine the bucket count. Row numbers are independent of the bucket count, input order and
    partitioning. `df` is scanned twice.
    """
    bucket_rows = min(
        sum(sizes) // (_BUCKETS_PER_TASK * get_shuffle_partitions(df.sparkSession)) + 1,
        _MAX_BUCKET_ROWS,
    )
    num_buckets = max(sizes, default=0) // bucket_rows + 1
    bucket, size, offset = map(working_name, ("lane", "size", "before"))
    sort_key = uniform(lit("order"), *key_cols)
    bucketed = df.withColumn(bucket, floor(sort_key * num_buckets))
    start = F.sum(size).over(Window.partitionBy(group).orderBy(bucket)) - col(size)
    offsets = (
        bucketed.groupBy(group, bucket)
        .agg(count("*").alias(size))
        .select(group, bucket, start.alias(offset))
    )
    row_number = F.row_number().over(
        Window.partitionBy(group, bucket).orderBy(sort_key, *key_cols)
    )
    return (
        bucketed.join(offsets, [group, bucket])
        .withColumn(name, col(offset) + row_number - 1)
        .drop(bucket, offset)
    )
