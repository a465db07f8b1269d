"""Write text files with given paths and modification times. Used to restore a snapshot's landing folder."""

import math

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import col, unix_micros

from cupel.session import run_concurrently
from cupel.sources.location import Location, TemporaryFolder
from cupel.sources.scratch import get_shared_folder


def write_text_files(
    files_df: DataFrame,
    lines_df: DataFrame,
    folder: Location,
    lines_per_task: int = 250_000,
) -> None:
    """Write each file in `files_df` (file_id, path, updated_at, header) from `lines_df` (file_id, line_id, line_text).

    Large files are written in parallel as part files and then concatenated. `folder` must be on the same file system
    as the shared folder, and it must support setting modification times, as HDFS and mounted file systems do.
    """
    spark = folder.spark
    files = files_df.select(
        "file_id", "path", unix_micros("updated_at").alias("updated_at"), "header"
    ).collect()
    if unsafe_paths := [file.path for file in files if ".." in file.path.split("/")]:
        raise ValueError(f"paths must stay inside the folder: {unsafe_paths}")

    # Headers have a null line_id, so they sort first.
    df = files_df.selectExpr("file_id", "header AS line_text").unionByName(
        lines_df, allowMissingColumns=True
    )
    df = df.filter(
        col("file_id").isin([file.file_id for file in files if file.header is not None])
    )
    num_tasks = math.ceil(lines_df.count() / lines_per_task)
    output_df = (
        df.repartitionByRange(num_tasks, "file_id", "line_id")
        if num_tasks > 1
        else df.repartition("file_id")
    )
    writer = (
        output_df.sortWithinPartitions("file_id", "line_id")
        .drop("line_id")
        .write.partitionBy("file_id")
    )

    with TemporaryFolder(get_shared_folder(spark)) as staging_folder:
        parts_folder = staging_folder / "pieces"
        writer.options(maxRecordsPerFile=0, compression="none").text(parts_folder.path)

        def assemble_file(file: Row) -> None:
            target = folder / file.path
            part_paths = sorted(
                parts_folder.glob(f"file_id={file.file_id}/part-*"), key=_task_number
            )
            target.assemble([parts_folder / part_path for part_path in part_paths])
            target.set_updated_at(file.updated_at)

        folder.make_folder()
        run_concurrently(spark, assemble_file, files)


def _task_number(part_path: str) -> int:
    return int(part_path.partition("/part-")[2].partition("-")[0])
