"""Rank receivers by the amount of their latest sale, rather than their largest sale or total sales."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, desc, struct

from cupel.operators.ranking import top_per_group
from cupel.schema import AMOUNT, RECEIVER, REGION, TIME, TYPE

SALE_COLUMNS = ("address_receiver", "value", "date_hour_transaction")


def sales_sort_order() -> list[Column]:
    """Return the sort order for sales reports: amount descending, with ties broken by receiver."""
    return [desc("value"), asc("address_receiver")]


def latest_sales(silver: DataFrame, per: Sequence[str] = ()) -> DataFrame:
    """Return each receiver's latest sale, overall or per group, breaking timestamp ties by largest amount.

    Using a plain aggregate reduces hot keys before the shuffle and also supports streaming DataFrames.
    """
    sales_df = silver.filter(col(TYPE) == "sale")
    latest_df = sales_df.groupBy(RECEIVER, *per).agg(
        F.max(struct(TIME, AMOUNT)).alias("sale")
    )
    return latest_df.select(*per, RECEIVER, f"sale.{AMOUNT}", f"sale.{TIME}").toDF(
        *per, *SALE_COLUMNS
    )


def top_sales(silver: DataFrame, count: int = 3) -> DataFrame:
    """Return the top `count` receivers by latest sale amount."""
    return latest_sales(silver).orderBy(*sales_sort_order()).limit(count)


def top_sales_by_region(silver: DataFrame, count: int = 3) -> DataFrame:
    """Return the top `count` receivers by latest sale amount within each region, with their rank in `place`."""
    ranked_df = top_per_group(
        latest_sales(silver, per=[REGION]), [REGION], sales_sort_order(), count
    )
    return ranked_df.select(col(REGION).alias("region"), "place", *SALE_COLUMNS)
