"""Aggregate expressions and predicates over silver rows, shared across reports."""

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, try_divide

from cupel.schema import AMOUNT, CATEGORY, SCORE


def is_high_risk() -> Column:
    """Return whether the source-provided category is high risk, or null if the category is null."""
    return col(CATEGORY) == "high_risk"


def row_count() -> Column:
    return count("*").alias("row_count")


def high_risk_rows() -> Column:
    return count_if(is_high_risk()).alias("high_risk_rows")


def total_amount() -> Column:
    return F.sum(AMOUNT).alias("total_amount")


def average_risk_score() -> Column:
    return avg(SCORE).alias("average_risk_score")


def score_partial_aggregates() -> list[Column]:
    """Return the score count and sum as additive partial aggregates for `mean_from_partials`."""
    return [count(SCORE).alias("scored_rows"), F.sum(SCORE).alias("score_sum")]


def mean_from_partials(window: WindowSpec | None = None) -> Column:
    """Compute the mean score from `score_partial_aggregates` over a group or window; null if there are no scores."""
    sums = [F.sum("score_sum"), F.sum("scored_rows")]
    return try_divide(
        *(sums if window is None else (expr.over(window) for expr in sums))
    )
