"""Per-address sent and received totals and counterparty counts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    inline,
    least,
    lit,
    struct,
    try_divide,
    when,
)

from cupel.schema import AMOUNT, RECEIVER, SCORE, SENDER, TIME


def address_profiles(silver: DataFrame) -> DataFrame:
    """Return one profile per address. A self-payment counts as both sent and received, but adds no counterparty.

    Rows are pre-aggregated by unordered address pair. This reduces skew by spreading a hot address across its
    counterparties, and turns the distinct counterparty count into a plain count.
    """
    low_address = least(SENDER, RECEIVER)
    high_address = greatest(SENDER, RECEIVER)

    def aggregate_sent_metrics(address: Column) -> Column:
        is_sender = col(SENDER) == address
        score = when(is_sender, col(SCORE))
        return struct(
            count_if(is_sender).alias("rows"),
            coalesce(F.sum(when(is_sender, col(AMOUNT))), lit(0)).alias("amount"),
            count(score).alias("scored_rows"),
            F.sum(score).alias("score_sum"),
        )

    def build_side_struct(side: str, other_side: str) -> Column:
        return struct(
            col(side).alias("address"),
            col(f"from_{side}").alias("sent"),
            col(f"from_{other_side}").alias("received"),
        )

    pairs_df = silver.groupBy(low_address.alias("low"), high_address.alias("high")).agg(
        aggregate_sent_metrics(low_address).alias("from_low"),
        aggregate_sent_metrics(high_address).alias("from_high"),
        F.min(TIME).alias("first_seen"),
        F.max(TIME).alias("last_seen"),
    )
    is_counterparty = col("low") != col("high")
    sides = F.slice(
        array(build_side_struct("low", "high"), build_side_struct("high", "low")),
        1,
        when(is_counterparty, 2).otherwise(1),
    )
    return (
        pairs_df.select(
            inline(sides),
            is_counterparty.alias("is_partner"),
            "first_seen",
            "last_seen",
        )
        .groupBy("address")
        .agg(
            F.sum("sent.rows").alias("sent_rows"),
            F.sum("sent.amount").alias("sent_amount"),
            F.sum("received.rows").alias("received_rows"),
            F.sum("received.amount").alias("received_amount"),
            count_if("is_partner").alias("partners"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
            try_divide(F.sum("sent.score_sum"), F.sum("sent.scored_rows")).alias(
                "average_sent_risk"
            ),
        )
    )
