"""Shuffle large numbers of small integer entries as compressed batches.

Storing each entry as a Spark row would multiply its size. Batching only helps if the batches are large, though, and a
task writing to a million blocks would put a single entry in each. Each task's fan-out is therefore bounded, and entries
reach their target block over several shuffles, one digit of the block number at a time.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, GroupedData

from cupel.llm.batches import run_starts

PACKED_ENTRIES_SCHEMA = "block long, entries binary"


@dataclass(frozen=True)
class Routing:
    """Routes entries to `fan_out` ** `hops` blocks. Intermediate blocks stay as balanced as the source blocks."""

    fan_out: int
    hops: int

    @classmethod
    def reaching(cls, min_blocks: int, max_fan_out: int) -> "Routing":
        """Return the routing to at least `min_blocks` blocks with the fewest hops, then the smallest fan-out."""
        hops = next(hops for hops in range(1, 64) if max_fan_out**hops >= min_blocks)
        return cls(
            next(
                fan_out
                for fan_out in range(1, max_fan_out + 1)
                if fan_out**hops >= min_blocks
            ),
            hops,
        )

    @property
    def blocks(self) -> int:
        return self.fan_out**self.hops

    def send(
        self, source_block: int, targets: np.ndarray, *fields: np.ndarray, hop: int = 1
    ) -> pa.RecordBatch:
        """Pack entries for a shuffle hop. `targets` must be below `blocks`; equal targets end up in the same block."""
        remaining_digits, digits = np.divmod(targets, self.fan_out)
        payload = fields if hop == self.hops else (remaining_digits, *fields)
        order = np.argsort(
            digits.astype(np.min_scalar_type(self.fan_out)), kind="stable"
        )
        starts = run_starts(digits[order])
        # Group bytes by significance to improve compression, since the high-order bytes rarely vary.
        byte_planes = (
            np.stack([field[order] for field in payload], axis=1).view(np.uint8).T
        )
        compressor = zstandard.ZstdCompressor(level=1)
        packed = [
            compressor.compress(part.tobytes())
            for part in np.split(byte_planes, starts, axis=1)[1:]
        ]
        next_blocks = (
            source_block * self.fan_out + digits[order[starts]]
        ) % self.blocks
        return pa.record_batch(
            {"block": next_blocks, "entries": pa.array(packed, pa.binary())}
        )

    def deliver(self, packed: DataFrame, fields: int) -> GroupedData:
        """Run the remaining hops on the output of `send` and group by target. `fields` is the field count per entry."""
        for hop in range(2, self.hops + 1):
            packed = packed.groupBy("block").applyInArrow(
                self._relay(fields, hop), PACKED_ENTRIES_SCHEMA
            )
        return packed.groupBy("block")

    def _relay(self, fields: int, hop: int) -> Callable[[pa.Table], pa.Table]:
        def forward_entries(packed: pa.Table) -> pa.Table:
            return pa.table(
                self.send(get_block_id(packed), *unpack(packed, fields + 1), hop=hop)
            )

        return forward_entries


def get_block_id(packed: pa.Table) -> int:
    return packed["block"][0].as_py()


def unpack(packed: pa.Table, fields: int) -> np.ndarray:
    """Decompress all of a group's entries into an int64 array with one row per field."""
    buffers = map(
        zstandard.ZstdDecompressor().decompress, packed["entries"].to_pylist()
    )
    records = np.concatenate(
        [
            np.frombuffer(buffer, np.uint8).reshape(8 * fields, -1).T
            for buffer in buffers
        ]
    )
    return np.ascontiguousarray(records).view(np.int64).T.copy()
