"""Per-sender sessionization and alerting over out-of-order events.

Spark's session windows and stream-stream joins keep a sender's entire history in one task unless a watermark is allowed
to drop late rows. These jobs keep state in time-partitioned tables instead, and read only what a micro-batch affects.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    explode,
    timestamp_micros,
    unix_micros,
)

from cupel.functions.times import MICROS_PER_SECOND, time_bucket_index
from cupel.operators.sieve import split_by_bloom_filter
from cupel.operators.temporal import merge_intervals, find_recent_value_changes
from cupel.operators.upsert import compute_changes
from cupel.quality.rules import PLACEHOLDER_REGIONS
from cupel.reports.measures import row_count, total_amount
from cupel.schema import AMOUNT, REGION, SENDER, TIME
from cupel.sources.keyed import KeyedTable
from cupel.sources.location import Location
from cupel.sources.scratch import scratch_space
from cupel.sources.warehouse import WEEK
from cupel.streaming.job import StreamJob

_SESSION_SCHEMA = f"{SENDER} string, session_start timestamp, session_end timestamp, row_count long, total_amount decimal(38,9)"
_REGION_EVENT_SCHEMA = f"{SENDER} string, {TIME} timestamp, {REGION} string"


def sender_sessions(
    silver: DataFrame, folder: Location, gap_seconds: int = 1800
) -> StreamJob:
    """Build a job that groups each sender's rows into sessions, with consecutive rows at most `gap_seconds` apart.

    Late rows extend or merge sessions. Sessions are partitioned by week; the few that span weeks are merged on read.
    """
    week = time_bucket_index(col("session_start"), WEEK)
    table = KeyedTable(
        folder / "sessions", _SESSION_SCHEMA, [SENDER, "session_start"], week
    )

    def merge_sessions(df: DataFrame, *keys: str) -> DataFrame:
        return merge_intervals(
            df,
            keys,
            "session_start",
            "session_end",
            gap_seconds,
            ["row_count", "total_amount"],
        )

    def merge_within_weeks(
        stored_df: DataFrame, partial_sessions_df: DataFrame
    ) -> DataFrame:
        new_df = partial_sessions_df.withColumn("week", week)
        affected_df = stored_df.withColumn("week", week).join(
            new_df, [SENDER, "week"], "semi"
        )
        return compute_changes(
            affected_df.drop("week"),
            merge_sessions(affected_df.unionByName(new_df), SENDER, "week"),
            table.keys,
        )

    def upsert_sessions(batch_df: DataFrame, epoch_id: int) -> None:
        # Rows in a gap-sized time bucket always share a session, so even a hot sender yields one row per bucket.
        grouped = batch_df.groupBy(
            SENDER,
            time_bucket_index(col(TIME), gap_seconds),
            time_bucket_index(col(TIME), WEEK),
        )
        partial_sessions_df = grouped.agg(
            F.min(TIME).alias("session_start"),
            F.max(TIME).alias("session_end"),
            row_count(),
            total_amount(),
        )
        table.merge(
            partial_sessions_df.select(*table.schema.names),
            merge_within_weeks,
            version=epoch_id,
        )

    def read_sessions() -> DataFrame:
        gap_micros = gap_seconds * MICROS_PER_SECOND
        padded_bounds = (
            timestamp_micros(unix_micros(bound_col) + offset)
            for bound_col, offset in (
                ("session_start", -gap_micros),
                ("session_end", gap_micros),
            )
        )
        start_week, end_week = (
            time_bucket_index(bound, WEEK) for bound in padded_bounds
        )
        df = table.read()
        return df.filter(start_week == end_week).unionByName(
            merge_sessions(df.filter(start_week != end_week), SENDER)
        )

    return StreamJob(
        silver.select(SENDER, TIME, AMOUNT).writeStream.foreachBatch(upsert_sessions),
        folder,
        read_sessions,
    )


def region_switch_alerts(
    silver: DataFrame, folder: Location, seconds: int = 600
) -> StreamJob:
    """Build a job that appends one alert per event occurring up to `seconds` after its sender was in another region.

    A late event can trigger an alert for one that arrived much earlier, so each micro-batch rechecks the stored events
    close in time to its own. Extra candidates and duplicates are harmless: any alert found among them is still valid.
    """
    event_key = [SENDER, TIME, REGION]
    week = time_bucket_index(col(TIME), WEEK)
    events, alerts = (
        KeyedTable(folder / name, _REGION_EVENT_SCHEMA, event_key, week)
        for name in ("sightings", "alerts")
    )

    def get_bucket(offset: int) -> Column:
        # A bucket is as wide as an event's lookback plus lookahead, so the endpoints identify every overlapping bucket.
        return time_bucket_index(
            timestamp_micros(unix_micros(TIME) + offset * MICROS_PER_SECOND),
            2 * seconds,
        )

    def detect_region_switches(batch_df: DataFrame, epoch_id: int) -> None:
        with scratch_space(folder.spark) as scratch:
            incoming = scratch.save(batch_df.distinct(), weeks=collect_set(week))
            events.put(incoming.rows, epoch_id)
            margin = seconds // WEEK + 1
            weeks = {
                index + offset
                for index in incoming.measures["weeks"]
                for offset in range(-margin, margin + 1)
            }

            keys_df = incoming.rows.select(
                SENDER,
                explode(array(get_bucket(-seconds), get_bucket(seconds))).alias("slot"),
            )
            stored_df = events.read(
                weeks, version=epoch_id - 1, old_copies=True
            ).withColumn("slot", get_bucket(0))
            nearby_df, _ = split_by_bloom_filter(
                stored_df, keys_df, [SENDER, "slot"], 2 * incoming.count
            )
            candidates_df = incoming.rows.unionByName(nearby_df.drop("slot")).filter(
                col(SENDER).isNotNull()
            )
            switches_df = find_recent_value_changes(
                candidates_df, SENDER, TIME, REGION, seconds
            )
            alerts.put(
                switches_df.join(
                    alerts.read(weeks, version=epoch_id - 1), event_key, "anti"
                ),
                epoch_id,
                all_new=True,
            )

    known_region_df = silver.filter(~col(REGION).isin(*PLACEHOLDER_REGIONS)).select(
        *event_key
    )
    return StreamJob(
        known_region_df.writeStream.foreachBatch(detect_region_switches),
        folder,
        alerts.read,
    )
