"""Per-key lookback operators that avoid processing a hot key's entire history in one task.

Windows are partitioned by key and time block. Callers first reduce their input to one row per key and timestamp, so
the block length bounds a task's input size regardless of how many rows the key has.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    explode,
    lag,
    last,
    lit,
    posexplode,
    sequence,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)

from cupel.functions.numbers import negate_exact
from cupel.functions.times import MICROS_PER_SECOND, time_bucket_index

# Block length in lookback periods. About one in this many rows is replicated into the next block.
_LOOKBACKS_PER_BLOCK = 8


def trailing_sums(
    df: DataFrame,
    key: str,
    time_col: str,
    lookback_seconds: int,
    sum_cols: Mapping[str, str],
) -> DataFrame:
    """Compute rolling sums over the last `lookback_seconds` for each key and timestamp, with inclusive bounds.

    `sum_cols` maps output column names to input column names.

    Each row adds its values at its own timestamp and subtracts them when it expires from the window. A running sum
    over these deltas costs the same for dense and sparse keys, whereas a sliding frame would recompute every window.
    """
    micros = unix_micros(time_col)
    ttl_micros = lookback_seconds * MICROS_PER_SECOND + 1
    is_expiry = col("_leaving")
    deltas_df = (
        _assign_time_blocks(df, time_col, lookback_seconds)
        .repartition(key, "_block")
        .withColumn("_leaving", explode(lit([False, True])))
    )
    running_window = Window.partitionBy(key, "_block").orderBy(
        when(is_expiry, micros + ttl_micros).otherwise(micros)
    )

    def to_delta(name: str) -> Column:
        return when(
            is_expiry, negate_exact(col(name), df.schema[name].dataType)
        ).otherwise(col(name))

    totals = {
        output_col: F.sum(to_delta(input_col)).over(running_window)
        for output_col, input_col in sum_cols.items()
    }
    return (
        deltas_df.withColumns(totals)
        .filter("NOT _leaving AND NOT _copy")
        .select(key, time_col, *sum_cols)
    )


def asof_join(
    probe_df: DataFrame,
    events_df: DataFrame,
    key: str,
    time_col: str,
    lookback_seconds: int,
) -> DataFrame:
    """As-of join each distinct key and timestamp in `probe_df` to the key's latest strictly earlier event.

    `events_df` must have one row per key and timestamp. The match is returned in the `event` struct; probe rows with
    no event in the last `lookback_seconds` are dropped. Both sides are unioned into one timeline to avoid generating
    candidate pairs.
    """
    payload = struct(*(name for name in events_df.columns if name != key)).alias(
        "event"
    )
    timeline_df = events_df.select(key, time_col, payload).unionByName(
        probe_df.select(key, time_col).distinct(), allowMissingColumns=True
    )
    is_event = col("event").isNotNull()
    preceding_window = (
        Window.partitionBy(key, "_block")
        .orderBy(time_col, is_event)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    filled_df = _assign_time_blocks(timeline_df, time_col, lookback_seconds).withColumn(
        "_match", last("event", ignorenulls=True).over(preceding_window)
    )
    age_micros = unix_micros(time_col) - unix_micros(col("_match")[time_col])
    matched_df = filled_df.filter(
        ~is_event & ~col("_copy") & (age_micros <= lookback_seconds * MICROS_PER_SECOND)
    )
    return matched_df.select(key, time_col, col("_match").alias("event"))


def find_recent_value_changes(
    df: DataFrame, key: str, time_col: str, value_col: str, lookback_seconds: int
) -> DataFrame:
    """Return distinct (key, time, value) rows whose key had a different value in the lookback window, bounds included.

    A range of a sorted timeline contains multiple values if and only if two adjacent rows differ, so it is enough to
    forward-fill the start time of the latest change. Duplicates are also adjacent and are dropped only after the
    shuffle, so callers should reduce heavily duplicated rows first.
    """
    block_window = Window.partitionBy(key, "_block")
    ordered_window = block_window.orderBy(time_col, value_col)
    change_start = when(
        lag(value_col).over(ordered_window) != col(value_col),
        lag(time_col).over(ordered_window),
    )
    is_duplicate = lag(time_col).over(ordered_window).eqNullSafe(col(time_col))
    is_duplicate &= lag(value_col).over(ordered_window).eqNullSafe(col(value_col))
    changes_df = (
        _assign_time_blocks(
            df.select(key, time_col, value_col), time_col, lookback_seconds
        )
        .withColumns({"_change": change_start, "_repeat": is_duplicate})
        .filter("NOT _repeat")
        .withColumn("_change", F.max("_change").over(block_window.orderBy(time_col)))
    )
    age_micros = unix_micros(time_col) - unix_micros("_change")
    return changes_df.filter(
        ~col("_copy") & (age_micros <= lookback_seconds * MICROS_PER_SECOND)
    ).select(key, time_col, value_col)


def merge_intervals(
    intervals_df: DataFrame,
    keys: Sequence[str],
    start_col: str,
    end_col: str,
    gap_seconds: int,
    sum_cols: Sequence[str],
) -> DataFrame:
    """Merge intervals within each group that overlap or are at most `gap_seconds` apart, summing `sum_cols`.

    Each group is processed by a single task, so its interval count should be bounded by the time span it covers
    rather than by the source row count.
    """
    ordered_window = Window.partitionBy(*keys).orderBy(start_col)
    previous_max_end = F.max(end_col).over(
        ordered_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_interval = (
        unix_micros(start_col) - unix_micros(previous_max_end)
        > gap_seconds * MICROS_PER_SECOND
    )
    return (
        intervals_df.withColumn("_opens", is_new_interval)
        .withColumn("_interval", count_if("_opens").over(ordered_window))
        .groupBy(*keys, "_interval")
        .agg(
            F.min(start_col).alias(start_col),
            F.max(end_col).alias(end_col),
            *(F.sum(name).alias(name) for name in sum_cols)
        )
        .drop("_interval")
    )


def _assign_time_blocks(
    df: DataFrame, time_col: str, lookback_seconds: int
) -> DataFrame:
    """Assign each row a `_block`, replicating it into the next block (flagged `_copy`) if within its lookback range."""
    block_seconds = lookback_seconds * _LOOKBACKS_PER_BLOCK
    expires_at = timestamp_micros(
        unix_micros(time_col) + lookback_seconds * MICROS_PER_SECOND
    )
    blocks = sequence(
        time_bucket_index(col(time_col), block_seconds),
        time_bucket_index(expires_at, block_seconds),
    )
    return df.select("*", posexplode(blocks).alias("_copy", "_block")).withColumn(
        "_copy", col("_copy") > 0
    )
