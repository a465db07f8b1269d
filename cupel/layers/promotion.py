"""Jobs that promote batches to the next layer. They differ in which batches they select; all are idempotent."""

import logging
from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, timestamp_micros, when

from cupel.layers.bronze import to_bronze, to_float_bronze
from cupel.layers.silver import (
    normalize,
    to_silver,
    to_silver_any_schema,
    with_rejection_reason,
)
from cupel.operators.columns import union_all
from cupel.schema import AMOUNT, BATCH_TIMESTAMP
from cupel.session import run_concurrently, create_small_df
from cupel.sources.scratch import keep, scratch_space
from cupel.sources.tables import BatchTable, Layer, WriteResult

log = logging.getLogger(__name__)

UPSTREAM = {"bronze": "raw", "silver": "bronze"}


@dataclass(frozen=True)
class StageCounts:
    """The batches and row counts of a single load."""

    batches: tuple[int, ...] = ()
    rows_read: int = 0
    duplicates_removed: int = 0
    rows_written: int = 0


def promote(
    upstream: Layer,
    target: BatchTable,
    transform: Callable[[DataFrame], DataFrame],
    batches: Iterable[int],
) -> WriteResult:
    """Transform and write the `batches` that are missing from `target`, creating the table if needed."""
    missing_batches = sorted(set(batches).difference(target.batches()))
    result = target.write(transform(upstream.read(missing_batches)), missing_batches)
    log.info(
        "%s gained %d rows in %d batches",
        target.location,
        result.rows,
        len(result.batches),
    )
    return result


def has_new_batch(upstream: Layer, target: Layer) -> bool:
    """Return whether `upstream` has a batch strictly later than the watermark of `target`."""
    return bool(upstream.batches_after(target.mark()))


def load_bronze(raw: Layer, bronze: BatchTable) -> WriteResult:
    """Load the latest raw batch into bronze."""
    return promote(raw, bronze, to_bronze, raw.batches()[-1:])


def catch_up_bronze(raw: Layer, bronze: BatchTable) -> WriteResult:
    """Load every raw batch after the bronze watermark into bronze."""
    return promote(raw, bronze, to_bronze, raw.batches_after(bronze.mark()))


def load_silver(bronze: Layer, silver: BatchTable) -> WriteResult:
    """Load the latest bronze batch into silver."""
    return promote(bronze, silver, to_silver, bronze.batches()[-1:])


def backfill_silver(bronze: Layer, silver: BatchTable) -> WriteResult:
    """Load every bronze batch missing from silver, including those before the silver watermark."""
    return promote(bronze, silver, to_silver, bronze.batches())


def load_float_bronze(raw: Layer, bronze: BatchTable) -> StageCounts:
    """Load the latest raw batch with lenient casts. Casting drops no rows, so the read and write counts are equal."""
    result = promote(raw, bronze, to_float_bronze, raw.batches()[-1:])
    return _log_counts(
        "bronze",
        StageCounts(result.batches, rows_read=result.rows, rows_written=result.rows),
    )


def load_silver_inferred_schema(bronze: Layer, silver: BatchTable) -> StageCounts:
    """Load the latest bronze batch with lenient cleaning, creating silver with all bronze columns if needed."""
    latest_batches = bronze.batches()[-1:]
    silver.create(bronze.read(latest_batches).schema.toNullable())
    if set(latest_batches) <= set(silver.batches()):
        return StageCounts()
    observation = Observation()
    result = promote(
        bronze, silver, lambda df: to_silver_any_schema(df, observation), latest_batches
    )
    return _log_counts(
        "silver",
        StageCounts(result.batches, rows_written=result.rows, **observation.get),
    )


def replace_silver_batches(bronze: Layer, silver: BatchTable) -> DataFrame:
    """Reprocess all bronze batches, e.g. after a rule change, and overwrite only those batches in silver.

    Returns one row per batch with the action taken, the row counts before and after, and the total amount after.
    """
    batches = bronze.batches()
    before_df = keep(
        silver.read_or_empty()
        .groupBy(BATCH_TIMESTAMP)
        .agg(count("*").alias("rows_before"))
    ).rows
    silver.write(to_silver(bronze.read(batches)), batches)
    after_df = (
        silver.read()
        .groupBy(BATCH_TIMESTAMP)
        .agg(count("*").alias("rows_after"), F.sum(AMOUNT).alias("amount_after"))
    )

    reprocessed_df = create_small_df(
        before_df.sparkSession,
        [(batch, True) for batch in batches],
        f"{BATCH_TIMESTAMP} timestamp, redone boolean",
    )
    action = (
        when(col("redone").isNull(), "kept")
        .when(col("rows_before").isNull(), "added")
        .otherwise("replaced")
    )
    metric_cols = (
        coalesce(name, lit(0)).alias(name)
        for name in ("rows_before", "rows_after", "amount_after")
    )
    return (
        before_df.join(reprocessed_df, BATCH_TIMESTAMP, "full")
        .join(after_df, BATCH_TIMESTAMP, "left")
        .select(BATCH_TIMESTAMP, action.alias("action"), *metric_cols)
    )


def clean_with_quarantine(
    bronze: Layer, silver: BatchTable, quarantine: BatchTable
) -> None:
    """Load every bronze batch into `silver`, and write rejected rows to `quarantine` with their rejection reason."""
    batches = bronze.batches()
    with scratch_space(silver.location.spark) as scratch:
        flagged_df = scratch.save(with_rejection_reason(bronze.read(batches))).rows
        quarantine.write(flagged_df.filter("reason IS NOT NULL"), batches)
        silver.write(
            normalize(flagged_df.filter("reason IS NULL").drop("reason")), batches
        )


def get_backlog(layers: Mapping[str, Layer]) -> DataFrame:
    """Return the layer and upstream watermarks, and the pending batch and row counts, for bronze and silver."""
    spark = layers["raw"].location.spark
    watermarks = dict(
        zip(
            layers,
            run_concurrently(spark, lambda layer: layer.mark(), layers.values()),
            strict=True,
        )
    )

    def get_layer_backlog(name: str) -> DataFrame:
        upstream = layers[UPSTREAM[name]]
        watermark = watermarks[name]
        pending_batches = upstream.batches_after(watermark)
        return upstream.read(pending_batches).agg(
            lit(name).alias("layer"),
            timestamp_micros(lit(watermarks[UPSTREAM[name]]).cast("long")).alias(
                "upstream_mark"
            ),
            timestamp_micros(lit(watermark).cast("long")).alias("layer_mark"),
            lit(bool(pending_batches)).alias("has_new_batch"),
            lit(len(pending_batches)).cast("long").alias("waiting_batches"),
            count("*").alias("waiting_rows"),
        )

    return union_all([get_layer_backlog(name) for name in UPSTREAM])


def _log_counts(layer: str, counts: StageCounts) -> StageCounts:
    log.info(
        "%s: read %d rows, removed %d duplicates, wrote %d rows",
        layer,
        counts.rows_read,
        counts.duplicates_removed,
        counts.rows_written,
    )
    return counts
