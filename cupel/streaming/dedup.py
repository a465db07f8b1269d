"""Passing each transaction on exactly once."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp, first, struct

from cupel.layers.silver import is_valid, normalize
from cupel.schema import KEY
from cupel.sources.location import Location
from cupel.sources.tables import AppendLog
from cupel.streaming.job import LARGE_STATE_CONF, StreamJob


def unique_transactions(bronze: DataFrame, folder: Location) -> StreamJob:
    """Append the first valid copy of every transaction, normalised, to a table; later copies are dropped for good.

    Unlike streaming deduplication, an aggregate combines a flood of copies before its one shuffle. It notes the time
    of every epoch that brings a key, which a replay keeps, and a key is new while there has been only one.
    """
    details = struct(*(name for name in bronze.columns if name not in KEY))
    seen = (
        normalize(bronze.filter(is_valid()))
        .withColumn("epoch_time", current_timestamp())
        .groupBy(*KEY)
        .agg(
            first(details).alias("details"),
            (F.min("epoch_time") == F.max("epoch_time")).alias("is_new"),
        )
    )
    table = AppendLog(folder / "transactions", bronze.schema.toNullable())
    unique = seen.filter("is_new").select(*KEY, "details.*")
    writer = unique.writeStream.outputMode("update").foreachBatch(table.append)
    return StreamJob(writer, folder, table.read, LARGE_STATE_CONF)
