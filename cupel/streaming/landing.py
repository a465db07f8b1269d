"""Streaming ingestion of landing files into the silver layer."""

import time

from pyspark.sql import DataFrame
from pyspark.sql.functions import unix_micros

from cupel.plans.rebuild import rebuild_batches
from cupel.session import create_small_df
from cupel.sources.landing import CSV_GLOB, LandingFolder
from cupel.sources.tables import BatchTable
from cupel.sources.warehouse import Warehouse
from cupel.streaming.job import ALL_FILES_OPTIONS, StreamJob

_FILE_SCHEMA = "path string, modificationTime timestamp, length long, content binary"


def landing_to_silver(
    landing: LandingFolder,
    warehouse: Warehouse,
    files_per_epoch: int = 1000,
    reconcile_interval_seconds: float = 3600,
) -> StreamJob:
    """Build a job that loads new CSV files, oldest first, into raw, bronze and silver.

    A CSV stream would apply one header to every file, so the stream only discovers files, without reading their
    content, and each micro-batch parses them using their own headers. A manifest records each ingested path by upload
    time. A micro-batch fully rewrites the upload batches its files belong to, so replays are idempotent. A file added
    to an existing batch is deduplicated against that batch's other files, which must therefore stay in the folder.

    Spark does not discover hidden files or files overwritten in place. These are found by reconciling the folder with
    the manifest, both when the job has caught up and in a micro-batch once `reconcile_interval_seconds` have elapsed.
    """
    folder = warehouse.location / "landing_stream"
    manifest = BatchTable(
        folder / "manifest", "path string, updated_at timestamp", "updated_at"
    )
    upload_cols = ["path", unix_micros("updated_at").alias("updated_at")]
    last_reconciled_at = time.monotonic()

    def ingest(uploads: set[tuple[str, int]]) -> None:
        batch_ids = {batch_id for _, batch_id in uploads}
        existing_batch_ids = [
            batch_id for batch_id in batch_ids if manifest.folder_of(batch_id).exists()
        ]
        ingested = set(
            manifest.read(existing_batch_ids).select(upload_cols).collect()
            if existing_batch_ids
            else ()
        )
        if uploads <= ingested:
            return
        candidate_files = (
            landing.location.find(path)
            for path in sorted({path for path, _ in uploads | ingested})
        )
        files = [
            file for file in candidate_files if file and file.updated_at in batch_ids
        ]
        rebuild_batches(landing, landing.with_headers(files), warehouse)
        manifest.write(
            create_small_df(
                landing.spark, uploads | ingested, manifest.schema
            ).coalesce(1),
            batch_ids,
        )

    def reconcile() -> None:
        nonlocal last_reconciled_at
        last_reconciled_at = time.monotonic()
        files_df = (
            landing.listing().filter("path ILIKE '%.csv' AND size > 0").drop("size")
        )
        ingest(
            set(
                files_df.join(
                    manifest.read_or_empty().select(upload_cols),
                    files_df.columns,
                    "anti",
                ).collect()
            )
        )

    def process_batch(batch_df: DataFrame, _epoch_id: int) -> None:
        ingest(set(batch_df.collect()))
        if time.monotonic() - last_reconciled_at > reconcile_interval_seconds:
            reconcile()

    new_files_df = (
        landing.spark.readStream.format("binaryFile")
        .schema(_FILE_SCHEMA)
        .options(
            **ALL_FILES_OPTIONS,
            pathGlobFilter=CSV_GLOB,
            maxFilesPerTrigger=files_per_epoch,
        )
        .load(landing.location.pattern)
        .selectExpr(
            f"substr(path, {len((landing.location / '').path) + 1})",
            "unix_micros(modificationTime)",
        )
    )
    writer = new_files_df.writeStream.foreachBatch(process_batch)
    return StreamJob(
        writer, folder, warehouse.silver.read_or_empty, when_caught_up=reconcile
    )
