"""Rule-based fraud signals: transaction bursts, amount outliers and pass-through transfers."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, floor, row_number, when

from cupel.functions.numbers import product_exceeds
from cupel.operators.ordered import exact_percentiles
from cupel.operators.ranking import deduplicate
from cupel.operators.skew import find_hot_keys
from cupel.operators.temporal import asof_join, trailing_sums
from cupel.schema import AMOUNT, KEY, RECEIVER, SENDER, TIME, TYPE


def is_transfer() -> Column:
    """Return a predicate that matches transfers between two different addresses."""
    return (col(TYPE) == "transfer") & (col(SENDER) != col(RECEIVER))


def deduplicate_transactions(silver: DataFrame) -> DataFrame:
    """Deduplicate transactions by key, keeping the maximum amount, so redelivered files cause no false positives."""
    return silver.groupBy(*KEY).agg(F.max(AMOUNT).alias(AMOUNT))


def bursts(
    silver: DataFrame, seconds: int = 600, min_transactions: int = 5
) -> DataFrame:
    """Return the rolling count and amount wherever a sender has at least `min_transactions` in the last `seconds`."""
    transactions_df = deduplicate_transactions(silver)
    per_timestamp_df = transactions_df.groupBy(SENDER, TIME).agg(
        count("*").alias("count"), F.sum(AMOUNT).alias("sum")
    )
    rolling_df = trailing_sums(
        per_timestamp_df,
        SENDER,
        TIME,
        seconds,
        {"recent_transactions": "count", "recent_amount": "sum"},
    )
    return rolling_df.filter(col("recent_transactions") >= min_transactions)


def find_amount_outliers(
    silver: DataFrame, factor: int = 10, min_transactions: int = 10
) -> DataFrame:
    """Find transactions above `factor` times the exact, positive median of a sender with at least `min_transactions`.

    Each non-skewed sender is processed in one task after a single shuffle. For the few hot senders, medians are
    computed across many tasks and then broadcast-joined back to their rows.
    """
    transactions_df = silver.select(*KEY, AMOUNT)
    hot_senders = find_hot_keys(transactions_df, SENDER)

    sender_window = Window.partitionBy(SENDER)
    is_lower_median = col("position") == floor((col("sender_transactions") + 1) / 2)
    with_median_df = (
        deduplicate_transactions(
            transactions_df.filter(~hot_senders.holds(SENDER)).repartition(SENDER)
        )
        .withColumn("position", row_number().over(sender_window.orderBy(AMOUNT)))
        .withColumn("sender_transactions", count("*").over(sender_window))
        .withColumn(
            "sender_median",
            F.max(when(is_lower_median, col(AMOUNT))).over(sender_window),
        )
        .select(*KEY, AMOUNT, "sender_median", "sender_transactions")
    )
    if hot_senders:
        skewed_df = deduplicate_transactions(
            transactions_df.filter(hot_senders.holds(SENDER))
        )
        medians_df = exact_percentiles(
            skewed_df, [SENDER], AMOUNT, {"sender_median": 50}
        )
        with_median_df = with_median_df.unionByName(
            skewed_df.join(
                broadcast(medians_df.withColumnRenamed("total", "sender_transactions")),
                SENDER,
            )
        )

    median = col("sender_median")
    return with_median_df.filter(
        (col("sender_transactions") >= min_transactions)
        & (median > 0)
        & product_exceeds(col(AMOUNT), 1, median, factor)
    )


def find_pass_throughs(
    silver: DataFrame, seconds: int = 3600, min_percent: int = 80
) -> DataFrame:
    """Find transfers that forward `min_percent` to 100% of the latest incoming transfer in the preceding `seconds`.

    Ties between incoming transfers with the same timestamp are broken by largest amount, then lowest sender address.
    """
    transfers_df = silver.filter(is_transfer())
    sent_df = transfers_df.select(SENDER, TIME, RECEIVER, AMOUNT).distinct()
    outgoing_df = sent_df.toDF("address", "time", "target_address", "out_amount")
    incoming_df = transfers_df.select(RECEIVER, TIME, SENDER, AMOUNT).toDF(
        "address", "time", "source_address", "in_amount"
    )
    latest_incoming_df = asof_join(
        outgoing_df,
        deduplicate(incoming_df, ["address", "time"], ["in_amount"]),
        "address",
        "time",
        seconds,
    )

    in_amount = col("event.in_amount")
    out_amount = col("out_amount")
    is_pass_through = (
        (in_amount > 0)
        & (out_amount <= in_amount)
        & ~product_exceeds(in_amount, min_percent, out_amount, 100)
    )
    matched_df = outgoing_df.join(latest_incoming_df, ["address", "time"]).filter(
        is_pass_through
    )
    return matched_df.select(
        "address",
        "event.source_address",
        col("event.time").alias("in_time"),
        "event.in_amount",
        "target_address",
        col("time").alias("out_time"),
        "out_amount",
    )
