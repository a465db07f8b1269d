"""The two scheduled pipelines, each of which loads one upload from the landing folder through to silver."""

import logging
import time
from collections.abc import Callable
from dataclasses import dataclass
from typing import TypeVar

from cupel.intake.loading import load_files, load_next_batch
from cupel.layers import promotion
from cupel.layers.promotion import StageCounts
from cupel.quality.audit import Audit, run_audit
from cupel.sources.landing import LandingFolder
from cupel.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

Result = TypeVar("Result")


@dataclass(frozen=True)
class RunCounts:
    """The row counts of an ungated run."""

    raw_rows: int
    bronze: StageCounts
    silver: StageCounts


def run_daily(
    landing: LandingFolder, warehouse: Warehouse, retry_after_seconds: float = 0
) -> Audit | None:
    """Load the next upload, promote the latest batch, then audit all of bronze and silver and save the report.

    Returns None, and skips everything after the load, if raw has nothing newer than bronze. Raises `QualityFailure`
    after saving a failed audit. A failed stage is retried once; every stage is idempotent.
    """

    def run_with_retry(stage: str, stage_fn: Callable[[], Result]) -> Result:
        try:
            return stage_fn()
        except Exception:
            log.exception("the %s stage failed and will be tried once more", stage)
            time.sleep(retry_after_seconds)
            return stage_fn()

    raw = warehouse.raw
    bronze = warehouse.bronze
    silver = warehouse.silver
    raw.create()
    # List the files in a separate stage so that retrying the load cannot advance to the next upload.
    files = run_with_retry("listing", lambda: landing.next_batch(raw.mark()))
    run_with_retry("raw", lambda: load_files(landing, files, raw))
    if not run_with_retry("gate", lambda: promotion.has_new_batch(raw, bronze)):
        log.info("raw has no new batch; nothing to promote")
        return None
    run_with_retry("bronze", lambda: promotion.load_bronze(raw, bronze))
    run_with_retry("silver", lambda: promotion.load_silver(bronze, silver))

    audit = run_audit(warehouse.spark, warehouse.layers)
    if audit.unreadable:
        time.sleep(retry_after_seconds)
        audit = run_audit(warehouse.spark, warehouse.layers)
    run_with_retry("report", lambda: audit.save(warehouse.quality_report))
    audit.enforce()
    return audit


def run_ungated(landing: LandingFolder, warehouse: Warehouse) -> RunCounts:
    """Load the next upload and promote the latest raw batch leniently, skipping the new-batch check and the audit."""
    counts = RunCounts(
        raw_rows=load_next_batch(landing, warehouse.raw).rows,
        bronze=promotion.load_float_bronze(warehouse.raw, warehouse.float_bronze),
        silver=promotion.load_silver_inferred_schema(
            warehouse.float_bronze, warehouse.float_silver
        ),
    )
    log.info("the ungated run succeeded: %s", counts)
    return counts
