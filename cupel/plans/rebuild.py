"""Full rebuild from the landing files, used after data loss or a rule change."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from cupel.intake.loading import load_files
from cupel.layers.bronze import to_bronze
from cupel.layers.silver import to_silver
from cupel.quality.audit import reporting_failure, run_audit
from cupel.reports.gold import refresh_gold
from cupel.sources.landing import CsvFile, LandingFolder
from cupel.sources.warehouse import Warehouse


def rebuild_batches(
    landing: LandingFolder, files: Sequence[CsvFile], warehouse: Warehouse
) -> tuple[int, ...]:
    """Load `files` into raw, bronze and silver, overwriting the corresponding batches, and return the batch IDs."""
    warehouse.raw.create()
    batches = load_files(landing, files, warehouse.raw).batches
    warehouse.bronze.write(to_bronze(warehouse.raw.read(batches)), batches)
    warehouse.silver.write(to_silver(warehouse.bronze.read(batches)), batches)
    return batches


def rebuild(landing: LandingFolder, warehouse: Warehouse) -> DataFrame:
    """Reload every landing file, save an audit, then publish and return both gold reports even if the audit fails.

    The result matches a load into empty layers: batches that no longer have a landing file are removed.
    """
    rebuilt_batches = rebuild_batches(landing, landing.csv_files(), warehouse)
    for layer in warehouse.layers.values():
        layer.empty(set(layer.batches()).difference(rebuilt_batches))
    audit = run_audit(warehouse.spark, warehouse.layers)
    audit.save(warehouse.quality_report)
    with reporting_failure(reraise=False):
        audit.enforce()
    return refresh_gold(warehouse.silver.read(), warehouse)
