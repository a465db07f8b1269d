"""Reproducible stratified random sampling."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, lit, struct, xxhash64

from cupel.operators.columns import column
from cupel.operators.ranking import top_per_group


def stratified_sample(
    df: DataFrame, strata_cols: Sequence[str], size: int, seed: int
) -> DataFrame:
    """Sample up to `size` distinct rows per stratum, adding the stratum's distinct row count as `stratum_rows`.

    Rows are ranked by a hash of the seed and their values, and the lowest hashes are selected. The sample is therefore
    uniform over seeds and independent of row order, partitioning and task retries.
    """
    distinct_df = df.distinct()
    # xxhash64 skips nulls, so add null flags to distinguish rows that differ only in which columns are null.
    hash_inputs = [
        expr for name in df.columns for expr in (column(name).isNull(), column(name))
    ]
    sampled_df = top_per_group(
        distinct_df,
        strata_cols,
        [xxhash64(lit(seed).cast("long"), *hash_inputs), *map(column, df.columns)],
        size,
    )
    stratum_key = struct(*strata_cols).alias("_stratum")
    stratum_counts_df = distinct_df.groupBy(stratum_key).agg(
        count("*").alias("stratum_rows")
    )
    return (
        sampled_df.select("*", stratum_key)
        .join(stratum_counts_df, "_stratum")
        .drop("_stratum", "place")
    )
