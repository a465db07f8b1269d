"""Recover transactions that the standard loaders drop only because of their timestamp format."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    col,
    explode,
    lit,
    struct,
    transform,
    unix_seconds,
    when,
)

from cupel.functions.times import (
    EPOCH_UNITS,
    from_whole_seconds,
    parse_instant,
    whole_seconds_between,
)
from cupel.layers.bronze import to_bronze
from cupel.layers.silver import is_valid, normalize, to_silver
from cupel.schema import KEY, RAW_BATCH_TIMESTAMP


def recover_timestamps(raw: DataFrame) -> DataFrame:
    """Return silver rows for the raw rows whose timestamp is not whole epoch seconds but parses in another format.

    Date strings are accepted regardless of age. Numbers are parsed in every epoch unit, and the candidate closest to
    the batch timestamp is used. Timestamps are truncated to whole seconds, as elsewhere in silver. Transactions that
    the standard loaders already produce from any row of `raw` are excluded.
    """
    raw_ts = col("timestamp")

    def with_distance(candidate: Column) -> Column:
        distance = F.abs(whole_seconds_between(candidate, col(RAW_BATCH_TIMESTAMP)))
        return when(
            candidate.isNotNull(),
            struct(
                distance.alias("distance"), unix_seconds(candidate).alias("seconds")
            ),
        )

    unparsed_df = raw.filter(raw_ts.isNotNull() & from_whole_seconds(raw_ts).isNull())
    candidates = transform(
        lit(list(EPOCH_UNITS)), lambda unit: parse_instant(raw_ts, unit)
    )
    nearest_df = unparsed_df.withColumn(
        "_reading", explode(array(array_min(transform(candidates, with_distance))))
    )
    recovered_df = to_silver(
        to_bronze(
            nearest_df.withColumn("timestamp", col("_reading.seconds").cast("string"))
        )
    )
    return recovered_df.join(
        normalize(to_bronze(raw).filter(is_valid())).select(*KEY).distinct(),
        list(KEY),
        "anti",
    )
