"""Sharding by consistent hashing with bounded loads (Mirrokni, Thorup and Zadimoghaddam, 2018).

Each shard owns many virtual nodes on a hash ring. A key is assigned to the first node clockwise from its hash whose
shard has spare capacity. All keys in the arc between two nodes share a probe sequence, so overflow is computed from one
count per arc, and rows are then mapped to shards by their row number within the arc.
"""

import hashlib
import math
from collections.abc import Iterator, Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, expr, xxhash64

from cupel.llm.expressions import bisect_right
from cupel.llm.frames import with_group_row_number, working_name
from cupel.session import create_small_df


def assign_shards(
    df: DataFrame,
    num_shards: int,
    *,
    key_col: str = "doc_id",
    id_col: str = "doc_id",
    virtual_nodes: int = 128,
    slack: float = 0.0,
) -> DataFrame:
    """Add each row's `shard` and its `slot`, a contiguous zero-based index within the shard.

    No shard gets more than (1 + `slack`) times the average load, rounded up; with no slack, shard sizes differ by at
    most one. Adding a shard moves the rows needed to fill it and few others; slack further reduces that extra movement.

    Null is treated as a regular key. Rows with the same key start at the same node and overflow individually, in an
    order derived from `id_col`, so even a hot key or duplicate rows cannot overload a shard. Other columns pass
    through, and empty input stays empty. `df` is scanned three times, twice for only the key and id columns, and must
    be deterministic.
    """
    if num_shards < 1 or virtual_nodes < 1 or slack < 0:
        raise ValueError(
            "shards and virtual nodes must be positive, and the slack not negative"
        )
    ring = sorted(
        (_position(shard, node), shard)
        for shard in range(num_shards)
        for node in range(virtual_nodes)
    )
    positions, owners = zip(*ring, strict=True)
    arc, row_number, low, high, shard, offset = map(
        working_name, ("arc", "number", "low", "high", "shard", "shift")
    )
    hashed_df = df.withColumn(
        arc, bisect_right(xxhash64(key_col), positions) % len(ring)
    )
    counts = dict(hashed_df.groupBy(arc).count().collect())

    # A range ends when its arc is exhausted or its shard is full, so there are at most nodes + shards ranges.
    ranges = _allocate_ring_arcs(counts, owners, num_shards, slack)
    ranges_df = create_small_df(
        df.sparkSession,
        ranges,
        f"{arc} int, {low} long, {high} long, {shard} int, {offset} long",
    )
    return (
        with_group_row_number(
            hashed_df, arc, counts.values(), [id_col, key_col], row_number
        )
        .join(broadcast(ranges_df), arc)
        .filter(f"{row_number} >= {low} AND {row_number} < {high}")
        .withColumns({"shard": col(shard), "slot": col(row_number) + col(offset)})
        .drop(arc, row_number, low, high, shard, offset)
    )


def write_shards(
    sharded_df: DataFrame, path: str, *, rows_per_file: int = 100_000
) -> None:
    """Write Parquet to the new directory `path`, partitioned by shard and then into parts of consecutive slots."""
    parts_df = sharded_df.withColumn("part", expr(f"slot DIV {rows_per_file:d}"))
    sorted_df = parts_df.repartition("shard", "part").sortWithinPartitions(
        "shard", "part", "slot"
    )
    sorted_df.write.partitionBy("shard", "part").parquet(path)


def _position(shard: int, node: int) -> int:
    return int.from_bytes(
        hashlib.sha256(f"{shard}/{node}".encode()).digest()[:8], signed=True
    )


def _allocate_ring_arcs(
    counts: Mapping[int, int], owners: tuple[int, ...], num_shards: int, slack: float
) -> Iterator[tuple[int, int, int, int, int]]:
    """Yield row ranges as (arc, start, exclusive end, shard, offset), where slot = row number + offset.

    All arcs advance one node per round, so a shard takes its own keys before accepting overflow from others.
    """
    base_capacity, remainder = divmod(
        math.ceil(sum(counts.values()) * (1 + slack)), num_shards
    )
    loads = [0] * num_shards
    assigned, steps = dict.fromkeys(sorted(counts), 0), 0
    while assigned:
        for arc, start in assigned.items():
            shard = owners[(arc + steps) % len(owners)]
            if size := min(
                counts[arc] - start, base_capacity + (shard < remainder) - loads[shard]
            ):
                yield arc, start, start + size, shard, loads[shard] - start
                loads[shard] += size
                assigned[arc] += size
        assigned, steps = {
            arc: start for arc, start in assigned.items() if start < counts[arc]
        }, steps + 1
