"""Point-in-time gold reports for every batch, computed in one pass over silver rather than one per batch.

Batches are indexed in upload order. Each metric is computed at the batches that change it, then forward-filled.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    col,
    explode,
    floor,
    lead,
    lit,
    sequence,
    struct,
    when,
)

from cupel.operators.ranking import top_per_group
from cupel.reports.measures import (
    mean_from_partials,
    row_count,
    score_partial_aggregates,
)
from cupel.reports.sales import SALE_COLUMNS, sales_sort_order, latest_sales
from cupel.schema import REGION, BATCH_TIMESTAMP
from cupel.session import create_small_df
from cupel.sources.tables import list_batches

# Each batch index row takes 16 bytes. Above this limit, fall back to a shuffle join.
_MAX_BROADCAST_BATCHES = 500_000


def region_risk_by_batch(silver: DataFrame) -> DataFrame:
    """Return the cumulative row count and mean risk score of every region seen up to each `as_of` batch."""
    batch_index_df, num_batches = _index_batches(silver)
    partials_df = silver.groupBy(BATCH_TIMESTAMP, col(REGION).alias("region")).agg(
        row_count(), *score_partial_aggregates()
    )
    cumulative_window = Window.partitionBy("region").orderBy("number")
    metrics_df = partials_df.join(batch_index_df, BATCH_TIMESTAMP).select(
        sequence(
            "number", lead("number", default=num_batches).over(cumulative_window) - 1
        ).alias("holds_for"),
        "region",
        F.sum("row_count").over(cumulative_window).alias("row_count"),
        mean_from_partials(cumulative_window).alias("average_risk_score"),
    )
    filled_df = metrics_df.withColumn("number", explode("holds_for")).join(
        batch_index_df, "number"
    )
    return filled_df.select(
        col(BATCH_TIMESTAMP).alias("as_of"), "region", "row_count", "average_risk_score"
    )


def top_sales_by_batch(silver: DataFrame, count: int = 3) -> DataFrame:
    """Return the top `count` receivers by latest sale amount at each `as_of` batch.

    Cross joining receivers with batches would cause a row explosion. Instead, each latest sale's validity interval
    is split into dyadic intervals, as in a segment tree, and only the top sales per interval are exploded by batch.
    """
    batch_index_df, num_batches = _index_batches(silver)
    # The window's input has at most one row per receiver and batch.
    cumulative_window = Window.partitionBy("address_receiver").orderBy("number")
    intervals_df = (
        latest_sales(silver, per=[BATCH_TIMESTAMP])
        .join(batch_index_df, BATCH_TIMESTAMP)
        .select(
            "address_receiver",
            F.max(struct("date_hour_transaction", "value"))
            .over(cumulative_window)
            .alias("sale"),
            col("number").alias("start"),
            lead("number", default=num_batches).over(cumulative_window).alias("end"),
        )
        .select("address_receiver", "sale.*", "start", "end")
    )
    candidates_df = top_per_group(
        intervals_df, ["start", "end"], sales_sort_order(), count
    )
    interval_top_df = top_per_group(
        _split_dyadic_intervals(candidates_df, num_batches),
        ["start", "end"],
        sales_sort_order(),
        count,
    )
    exploded_df = interval_top_df.select(
        *SALE_COLUMNS, explode(sequence("start", col("end") - 1)).alias("number")
    )
    ranked_df = top_per_group(exploded_df, ["number"], sales_sort_order(), count).join(
        batch_index_df, "number"
    )
    return ranked_df.select(col(BATCH_TIMESTAMP).alias("as_of"), "place", *SALE_COLUMNS)


def _index_batches(silver: DataFrame) -> tuple[DataFrame, int]:
    """Return a DataFrame mapping each batch timestamp to a zero-based `number`, and the batch count."""
    batches = list_batches(silver, BATCH_TIMESTAMP)
    batch_index_df = create_small_df(
        silver.sparkSession,
        enumerate(batches),
        f"number long, {BATCH_TIMESTAMP} timestamp",
    )
    return (
        broadcast(batch_index_df)
        if len(batches) <= _MAX_BROADCAST_BATCHES
        else batch_index_df
    ), len(batches)


def _split_dyadic_intervals(df: DataFrame, max_length: int) -> DataFrame:
    """Split each [start, end) into the fewest intervals whose length is a power of two that divides their start."""
    lengths = lit([2**level for level in range(max(max_length, 1).bit_length())])
    length, block = col("length"), col("block")
    start_block = ceil(col("start") / length)
    end_block = floor(col("end") / length)
    # Emit a fully contained block only if its sibling is not fully contained, which can only happen at either end.
    boundary_blocks = array(
        when(start_block % 2 == 1, start_block), when(end_block % 2 == 1, end_block - 1)
    )
    return (
        df.withColumn("length", explode(lengths))
        .filter(start_block < end_block)
        .withColumn("block", explode(boundary_blocks))
        .filter(block.isNotNull())
        .withColumns({"start": block * length, "end": (block + 1) * length})
        .drop("length", "block")
    )
