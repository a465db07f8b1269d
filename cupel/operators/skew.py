"""Hot key detection and salted joins for skewed data."""

import math
from collections import defaultdict
from collections.abc import Callable, Hashable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)
from pyspark.sql.types import AtomicType

# Session config for the skew threshold: keys with at most this many rows are never split across tasks.
HOT_KEY_ROWS = "spark.cupel.hotKeyRows"
_DEFAULT_HOT_KEY_ROWS = 100_000
_MIN_TRACKED_KEYS = 1_000

# Several salt buckets can hash to one partition, so make them smaller than a task's capacity by this factor.
_SALT_BUCKETS_PER_TASK = 4

# Count high-cardinality keys in this many hash buckets so that map-side aggregation stays effective.
_COUNTED_SLOTS = 2**14


@dataclass(frozen=True)
class HotKeys:
    """The number of salt buckets (shards) for each hot key value. Salting never changes a join's result."""

    shards: Mapping[Hashable, int] = field(default_factory=dict)

    def __bool__(self) -> bool:
        return bool(self.shards)

    def holds(self, key: str) -> Column:
        return col(key).isin(*self.shards) if self else lit(False)

    def join_columns(self, key: str) -> list[str]:
        return [key, "_shard"] if self else [key]

    def split(self, skewed_df: DataFrame, key: str) -> DataFrame:
        """Salt hot key rows with a hash of their content, so a retried task assigns the same buckets."""
        if not self:
            return skewed_df
        hash_cols = (
            column.name
            for column in skewed_df.schema
            if isinstance(column.dataType, AtomicType)
        )
        return skewed_df.withColumn(
            "_shard", pmod(xxhash64(*hash_cols), self._shard_count(key)).cast("int")
        )

    def replicate(self, lookup_df: DataFrame, key: str) -> DataFrame:
        """Replicate hot key rows to each of their salt buckets, so they can join with rows salted by `split`."""
        return (
            lookup_df.withColumn(
                "_shard", explode(sequence(lit(0), self._shard_count(key) - 1))
            )
            if self
            else lookup_df
        )

    def join(
        self, skewed_df: DataFrame, lookup_df: DataFrame, key: str, how: str = "inner"
    ) -> DataFrame:
        """Perform a salted inner or left join. `lookup_df` must have at most one row per key."""
        joined_df = self.split(skewed_df, key).join(
            self.replicate(lookup_df, key), self.join_columns(key), how
        )
        return joined_df.drop("_shard") if self else joined_df

    def _shard_count(self, key: str) -> Column:
        keys_by_count = defaultdict(list)
        for value, count in self.shards.items():
            keys_by_count[count].append(value)
        return coalesce(
            *(
                when(col(key).isin(keys), count)
                for count, keys in keys_by_count.items()
            ),
            lit(1),
        )


def find_hot_keys(
    df: DataFrame, key: str, *, size: Column | None = None, at_most: int | None = None
) -> HotKeys:
    """Detect the skewed values of `key` in `df`.

    `size` is the aggregate used to measure each key (row count by default). `at_most` is a known upper bound on key
    size; the scan is skipped if it is within the threshold. The number of keys collected is capped at the shuffle
    partition count (or `_MIN_TRACKED_KEYS`, if larger), since any further key has fewer rows than an average
    partition. The number of salt buckets is similarly bounded.
    """
    conf = df.sparkSession.conf
    threshold = int(conf.get(HOT_KEY_ROWS, str(_DEFAULT_HOT_KEY_ROWS)))
    if at_most is not None and at_most <= threshold:
        return HotKeys()
    max_keys = max(int(conf.get("spark.sql.shuffle.partitions")), _MIN_TRACKED_KEYS)
    sizes_df = (
        df.filter(col(key).isNotNull())
        .groupBy(key)
        .agg((F.count("*") if size is None else size).alias("_size"))
    )
    top_key_sizes = dict(
        sizes_df.filter(col("_size") > threshold).orderBy(desc("_size")).take(max_keys)
    )

    rows_per_task = max(threshold, sum(top_key_sizes.values()) / max_keys)
    tasks_by_key = {
        value: count / rows_per_task
        for value, count in top_key_sizes.items()
        if count > rows_per_task
    }
    return HotKeys(
        {
            value: 2 ** math.ceil(math.log2(_SALT_BUCKETS_PER_TASK * tasks))
            for value, tasks in tasks_by_key.items()
        }
    )


def reduce_by_key_range(
    df: DataFrame, keys: Sequence[str], dedup_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Compute ``dedup_fn(df)`` with a single shuffle that also range-partitions the result by `keys`.

    Hot keys are pre-reduced with an extra `dedup_fn` pass, so it must select one of each key's rows and reduce
    duplicates before its own shuffle, as `deduplicate` does. `df` is scanned several times.
    """
    bucketed_df = df.withColumn("_slot", pmod(xxhash64(*keys), lit(_COUNTED_SLOTS)))
    if hot_buckets := find_hot_keys(bucketed_df, "_slot"):
        reduced_df = dedup_fn(
            bucketed_df.filter(hot_buckets.holds("_slot")).drop("_slot")
        )
        df = (
            bucketed_df.filter(~hot_buckets.holds("_slot"))
            .drop("_slot")
            .unionByName(reduced_df)
        )
    return dedup_fn(df.repartitionByRange(*keys))
