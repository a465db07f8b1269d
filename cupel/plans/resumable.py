"""An incremental pipeline that can resume after an interruption at any point.

Before writing any data, a run saves a manifest of the batches to add to each layer. Resuming writes only the
incomplete batches, so a restart never skips a batch, duplicates one or picks up another upload.
"""

import json
from dataclasses import asdict, dataclass

from cupel.intake.loading import load_files
from cupel.layers.bronze import to_bronze
from cupel.layers.promotion import promote
from cupel.layers.silver import to_silver
from cupel.sources.landing import LandingFolder
from cupel.sources.location import Location
from cupel.sources.warehouse import Warehouse


@dataclass(frozen=True)
class Run:
    """Manifest of the batches that one run adds to each layer."""

    number: int
    raw: list[int]
    bronze: list[int]
    silver: list[int]


def last_run(warehouse: Warehouse) -> Run | None:
    """Return the most recently started run, whether or not it finished."""
    run_numbers = [
        int(path.partition("/")[0])
        for path in (warehouse.location / "runs").glob("*/batches.json")
    ]
    if not run_numbers:
        return None
    return Run(
        **json.loads(
            (_folder(warehouse, max(run_numbers)) / "batches.json").read_text()
        )
    )


def start_run(landing: LandingFolder, warehouse: Warehouse) -> Run:
    """Save a new run manifest: the next upload for raw, and every batch past each downstream layer's watermark."""

    def filter_after_watermark(watermark: int | None, batches: list[int]) -> list[int]:
        return sorted(
            {batch for batch in batches if watermark is None or batch > watermark}
        )

    raw_batches = sorted(
        {file.updated_at for file in landing.next_batch(warehouse.raw.mark())}
    )
    bronze_batches = filter_after_watermark(
        warehouse.bronze.mark(), warehouse.raw.batches() + raw_batches
    )
    silver_batches = filter_after_watermark(
        warehouse.silver.mark(), warehouse.bronze.batches() + bronze_batches
    )
    previous_run = last_run(warehouse)
    run = Run(
        previous_run.number + 1 if previous_run else 1,
        raw_batches,
        bronze_batches,
        silver_batches,
    )
    (_folder(warehouse, run.number) / "batches.json").create_text(
        json.dumps(asdict(run))
    )
    return run


def finish_run(landing: LandingFolder, warehouse: Warehouse) -> Run | None:
    """Complete the last run from persisted state alone, overwriting partial batches. No-op if it already finished."""
    run = last_run(warehouse)
    if run is None or _is_finished(warehouse, run):
        return run
    if pending_batches := set(run.raw).difference(warehouse.raw.batches()):
        files = landing.with_headers(
            file for file in landing.list_csv() if file.updated_at in pending_batches
        )
        load_files(landing, files, warehouse.raw)
    promote(warehouse.raw, warehouse.bronze, to_bronze, run.bronze)
    promote(warehouse.bronze, warehouse.silver, to_silver, run.silver)
    (_folder(warehouse, run.number) / "_FINISHED").touch()
    return run


def run_increment(landing: LandingFolder, warehouse: Warehouse) -> Run:
    """Resume the last run if it was interrupted; otherwise start and complete a new one."""
    run = last_run(warehouse)
    if run is None or _is_finished(warehouse, run):
        run = start_run(landing, warehouse)
    finish_run(landing, warehouse)
    return run


def _folder(warehouse: Warehouse, run_number: int) -> Location:
    return warehouse.location / f"runs/{run_number}"


def _is_finished(warehouse: Warehouse, run: Run) -> bool:
    return (_folder(warehouse, run.number) / "_FINISHED").exists()
