"""Reports updated incrementally from the silver stream, using the same aggregations as their batch counterparts."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from cupel.functions.times import time_bucket_index, utc_hour_start
from cupel.quality.rules import BUILTIN_RULES, group_rules_by_table, evaluate_rules
from cupel.reports.measures import (
    average_risk_score,
    high_risk_rows,
    row_count,
    total_amount,
)
from cupel.reports.regions import region_risk
from cupel.reports.sales import sales_sort_order, latest_sales
from cupel.schema import REGION, TIME
from cupel.sources.keyed import KeyedTable
from cupel.sources.location import Location
from cupel.sources.scratch import scratch_space
from cupel.sources.tables import AppendLog, OverwriteTable
from cupel.sources.warehouse import SALE_SCHEMA, WEEK
from cupel.streaming.job import LARGE_STATE_CONF, StreamJob


def running_region_risk(silver: DataFrame, folder: Location) -> StreamJob:
    """Build a job that overwrites the regional risk report after each micro-batch. The state is one row per region."""
    metrics_df = region_risk(silver)
    report = OverwriteTable(folder / "report", metrics_df.schema.toNullable())

    def publish_report(batch_df: DataFrame, _epoch_id: int) -> None:
        # Clean up before writing, so readers of the previous report have one more micro-batch to finish.
        report.discard_own_superseded()
        report.replace(batch_df)

    return StreamJob(
        metrics_df.writeStream.outputMode("complete").foreachBatch(publish_report),
        folder,
        report.read,
    )


def running_top_sales(
    silver: DataFrame, folder: Location, count: int = 3, reserve: int = 1000
) -> StreamJob:
    """Build a job that stores the top `count` latest sales, plus up to `reserve` runners-up, after each micro-batch.

    A micro-batch contains only the receivers with new sales. If a top receiver's next sale is small, a runner-up is
    promoted. The stored ranking always includes every latest sale that ranks above its last row, so a full scan of the
    latest sales is needed only when fewer than `count` candidates remain.
    """
    latest_sales_table = KeyedTable(
        folder / "latest_sales", SALE_SCHEMA, ["address_receiver"]
    )
    rankings = AppendLog(folder / "report", SALE_SCHEMA)
    value = col("value")
    receiver = col("address_receiver")

    def get_candidates(ranking_df: DataFrame, updates_df: DataFrame) -> DataFrame:
        if (
            cutoff := ranking_df.orderBy(value.asc(), receiver.desc())
            .select(value, receiver)
            .first()
        ):
            meets_cutoff = (value > cutoff.value) | (
                (value == cutoff.value) & (receiver <= cutoff.address_receiver)
            )
            merged_df = ranking_df.join(updates_df, "address_receiver", "anti").union(
                updates_df.filter(meets_cutoff)
            )
            if merged_df.count() >= count:
                return merged_df
        return latest_sales_table.read()

    def update_ranking(batch_df: DataFrame, epoch_id: int) -> None:
        with scratch_space(folder.spark) as scratch:
            updates_df = scratch.save(batch_df).rows
            latest_sales_table.put(updates_df, epoch_id)
            ranked_df = get_candidates(
                rankings.read([epoch_id - 1]), updates_df
            ).orderBy(*sales_sort_order())
            rankings.append(ranked_df.limit(count + reserve), epoch_id)

    def read_report() -> DataFrame:
        return (
            rankings.read(rankings.entries()[-1:])
            .orderBy(*sales_sort_order())
            .limit(count)
        )

    writer = (
        latest_sales(silver)
        .writeStream.outputMode("update")
        .foreachBatch(update_ranking)
    )
    return StreamJob(writer, folder, read_report, LARGE_STATE_CONF)


def running_audit(silver: DataFrame, folder: Location) -> StreamJob:
    """Build a job that appends cumulative built-in silver rule results per micro-batch. Failed rules do not stop it."""
    rules = group_rules_by_table(BUILTIN_RULES)["silver"]
    results_df = evaluate_rules(silver, rules).select(
        "coluna", "regra", "qtd_registros", "qtd_erros", "status"
    )
    reports = AppendLog(folder / "reports", results_df.schema.toNullable())
    writer = results_df.writeStream.outputMode("complete").foreachBatch(reports.append)
    return StreamJob(writer, folder, lambda: reports.read(reports.entries()[-1:]))


def running_hourly_risk(silver: DataFrame, folder: Location) -> StreamJob:
    """Build a job that aggregates volume and risk by UTC hour and region, upserting only the hours that changed."""
    grouped = silver.groupBy(
        utc_hour_start(col(TIME)).alias("hour_start"), col(REGION).alias("region")
    )
    hourly_df = grouped.agg(
        row_count(), high_risk_rows(), total_amount(), average_risk_score()
    )
    week = time_bucket_index(col("hour_start"), WEEK)
    table = KeyedTable(
        folder / "hours", hourly_df.schema.toNullable(), ["hour_start", "region"], week
    )
    return StreamJob(
        hourly_df.writeStream.outputMode("update").foreachBatch(table.put),
        folder,
        table.read,
        LARGE_STATE_CONF,
    )
