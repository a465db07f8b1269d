"""Reports built from fixed-size sketches, which are merged across tasks to avoid shuffling the input rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    when,
    xxhash64,
)

from cupel.functions.numbers import finite_or_null
from cupel.functions.times import utc_date
from cupel.reports.measures import row_count
from cupel.schema import AMOUNT, RECEIVER, REGION, SCORE, SENDER, BATCH_TIMESTAMP, TIME
from cupel.sources.tables import AppendLog, Layer, list_batches

# A HyperLogLog sketch has 2**14 registers: at most 16 KiB, with a standard error of 0.8 percent.
_SKETCH_BITS = 14

# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2_000


def daily_distinct_addresses(silver: DataFrame) -> DataFrame:
    """Return the row count and approximate distinct sender and receiver counts per region and UTC day."""
    daily_groups = silver.groupBy(
        col(REGION).alias("region"), utc_date(col(TIME)).alias("transaction_date")
    )
    sketches = daily_groups.agg(
        row_count(),
        _sketch(SENDER).alias("senders"),
        _sketch(RECEIVER).alias("receivers"),
    )
    return sketches.withColumns(
        {name: _estimate(name) for name in ("senders", "receivers")}
    )


def sketch_new_batches(silver: Layer, sketches: AppendLog) -> None:
    """Store a row count and an address sketch for each silver batch that does not have one yet."""
    if new_batches := set(silver.batches()).difference(
        list_batches(sketches.read(), BATCH_TIMESTAMP)
    ):
        address_sketch = hll_union(_sketch(SENDER), _sketch(RECEIVER)).alias("sketch")
        sketches.append(
            silver.read(new_batches)
            .groupBy(BATCH_TIMESTAMP)
            .agg(row_count(), address_sketch),
            entry=max(new_batches),
        )


def address_growth(sketches: DataFrame) -> DataFrame:
    """Estimate per-batch and cumulative distinct address counts, given one stored sketch per batch."""
    cumulative = sketches.withColumn(
        "so_far", hll_union_agg("sketch").over(Window.orderBy(BATCH_TIMESTAMP))
    )
    return cumulative.select(
        BATCH_TIMESTAMP,
        "row_count",
        _estimate("sketch").alias("batch_addresses"),
        _estimate("so_far").alias("addresses_so_far"),
    )


def region_quantiles(
    silver: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Return approximate percentiles of finite amounts and scores per region. Every estimate is an observed value."""
    measures = silver.select(
        col(REGION).alias("region"),
        col(AMOUNT).cast("double").alias("amount"),
        finite_or_null(col(SCORE)).alias("score"),
    )
    estimates = percentile_approx(
        "value", [percentile / 100 for percentile in percentiles], _QUANTILE_ACCURACY
    )
    return (
        measures.unpivot("region", None, "measure", "value")
        .filter("value IS NOT NULL")
        .groupBy("region", "measure")
        .agg(
            count("*").alias("value_count"),
            lit(list(percentiles)).alias("percent"),
            estimates.alias("estimate"),
        )
        .select(
            "region",
            "measure",
            "value_count",
            inline(arrays_zip("percent", "estimate")),
        )
        .select("region", "measure", "percent", "value_count", "estimate")
    )


def find_heavy_hitter_receivers(
    silver: DataFrame, inverse_support: int = 200
) -> DataFrame:
    """Return the receivers in at least 1 / `inverse_support` of the rows, with their row counts and the table total.

    A frequent-items pass yields at most 2 * `inverse_support` candidates with no false negatives. A second scan counts
    those candidates and puts all other receivers in one group, so the returned counts are exact.
    """
    candidates = silver.freqItems([RECEIVER], support=0.5 / inverse_support).first()[0]
    receiver = when(col(RECEIVER).isin(candidates), col(RECEIVER)).alias(
        "address_receiver"
    )
    counts = silver.groupBy(receiver).agg(count("*").alias("estimated_rows"))
    counts_with_total = counts.withColumn(
        "total_rows", F.sum("estimated_rows").over(Window.partitionBy())
    )
    return counts_with_total.filter(
        col("address_receiver").isNotNull()
        & (col("estimated_rows") * inverse_support >= col("total_rows"))
    )


def _sketch(address_col: str) -> Column:
    """Build a HyperLogLog sketch. Values are hashed first because sketches skip empty strings, which are addresses too."""
    return hll_sketch_agg(xxhash64(address_col), _SKETCH_BITS)


def _estimate(sketch_col: str) -> Column:
    """Estimate the distinct count. The self-union removes an unmerged sketch's dependence on input order."""
    return hll_sketch_estimate(hll_union(sketch_col, sketch_col))
