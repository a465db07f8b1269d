"""Distribute this library to the executors, for the few jobs that run Python code on them."""

import io
import zipfile
from pathlib import Path

from pyspark.sql import SparkSession

import cupel
from cupel.sources.scratch import new_folder

_ARCHIVE = "cupel-library.zip"


def distribute_library(spark: SparkSession) -> None:
    """Zip this library into the shared folder and make it importable on the executors, once per application."""
    package_dir = Path(cupel.__file__).parent
    if not package_dir.is_dir() or any(
        name.endswith(_ARCHIVE) for name in spark.sparkContext.listFiles
    ):
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", strict_timestamps=False) as archive:
        for source in sorted(package_dir.rglob("*.py")):
            archive.write(source, source.relative_to(package_dir.parent))
    target = new_folder(spark, "code") / _ARCHIVE
    target.create_bytes(buffer.getvalue())
    spark.sparkContext.addPyFile(target.path)
