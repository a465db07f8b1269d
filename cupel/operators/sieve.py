"""Bloom filtering to separate out rows that cannot match in a join, without shuffling them."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitmap_bit_position,
    bitmap_bucket_number,
    bitmap_construct_agg,
    broadcast,
    col,
    conv,
    getbit,
    lit,
    pmod,
    shiftright,
    substring,
    xxhash64,
)

_BITS_PER_KEY = 32
# Cap the broadcast bitmap at 32 MB.
_MAX_BITS = 2**28


def split_by_bloom_filter(
    probe_df: DataFrame, build_df: DataFrame, keys: Sequence[str], build_count: int
) -> tuple[DataFrame, DataFrame]:
    """Split `probe_df` into rows whose key may be in `build_df` and rows whose key definitely is not.

    The keys of `build_df` are hashed into a bitmap; `build_count` is used only to size it. The false positive rate is
    about 1 in 32 and rises beyond eight million build rows, so an exact join must follow. Key matching is null-safe.
    The key columns must have the same types on both sides.
    """
    bit_index = (
        pmod(xxhash64(*keys), lit(min(_BITS_PER_KEY * (build_count + 1), _MAX_BITS)))
        + 1
    )
    bucket = bitmap_bucket_number(bit_index)
    position = bitmap_bit_position(bit_index)
    index_cols = bucket.alias("_bucket"), position.cast("int").alias("_position")
    bitmaps_df = (
        build_df.select(*index_cols)
        .groupBy("_bucket")
        .agg(bitmap_construct_agg("_position").alias("_bitmap"))
    )
    byte = conv(
        F.hex(substring("_bitmap", shiftright("_position", 3) + 1, 1)), 16, 10
    ).cast("int")
    is_set = getbit(byte, col("_position") % 8).eqNullSafe(1)
    joined_df = probe_df.select("*", *index_cols).join(
        broadcast(bitmaps_df), "_bucket", "left"
    )
    return joined_df.filter(is_set).select(*probe_df.columns), joined_df.filter(
        ~is_set
    ).select(*probe_df.columns)
