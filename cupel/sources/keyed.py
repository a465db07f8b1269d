"""A merge-on-read table with one row per key, where a merge writes only the changed rows.

The table is stored as a stack of layers, and the latest layer containing a key takes precedence. Each version is a
small manifest listing its layers. Stored files are immutable, so an interrupted merge loses no data.
"""

import json
import uuid
from collections.abc import Callable, Collection, Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    lit,
    max_by,
    sort_array,
    struct,
    when,
)
from pyspark.sql.types import StructType

from cupel.operators.columns import conform_to_schema, union_all
from cupel.operators.sieve import split_by_bloom_filter
from cupel.operators.upsert import DELETED, OUTCOME, compute_changes
from cupel.sources.location import Location
from cupel.sources.scratch import scratch_space
from cupel.sources.tables import TypedTable, write_new

_MAX_LAYERS = 8

# Up to this size, joining a whole layer is cheaper than applying a Bloom filter first.
_MAX_UNSIFTED_ROWS = 250_000


@dataclass(frozen=True)
class _Layer:
    """Manifest entry for one layer.

    `replacing_rows` and `replacing_parts` are the count and partitions of the rows that supersede an older row, or
    None if unknown.
    """

    folder: str
    rows: int
    parts: list[int]
    replacing_rows: int | None = None
    replacing_parts: list[int] | None = None


class KeyedTable(TypedTable):
    """A versioned table with one row per key. Keys are compared with null-safe equality.

    `partition` maps a row's key to an integer, typically its week. A merge reads only the affected partitions.

    Versions are numbered consecutively from 0. A stream passes its epoch as `version` to make writes idempotent: a
    replayed epoch starts from the previous version and is committed only once.
    """

    def __init__(
        self,
        location: Location,
        schema: StructType | str,
        keys: Sequence[str],
        partition: Column | None = None,
    ):
        super().__init__(location, schema)
        self.keys = list(keys)
        self._partition = partition

    def version(self) -> int:
        """Return the latest version, or -1 if there is none. Binary search avoids listing an ever-growing history."""
        latest_version, step = -1, 1
        while self._manifest(latest_version + step).exists():
            step *= 2
        while step := step // 2:
            latest_version += step * self._manifest(latest_version + step).exists()
        return latest_version

    def read(
        self,
        parts: Collection[int] | None = None,
        version: int | None = None,
        *,
        old_copies: bool = False,
    ) -> DataFrame:
        """Read the given partitions (default: all) as of `version` (default: latest).

        With `old_copies`, the result may include superseded or deleted rows, but needs only one scan and no shuffle.
        """
        layers = self._layers(self.version() if version is None else version)
        return self._resolve(layers, parts, old_copies=old_copies).drop(OUTCOME)

    def read_with_outcome(self) -> DataFrame:
        """Read the table with each row's `outcome` from the last merge: 'inserted', 'updated' or 'kept'."""
        return self._resolve(self._layers(self.version()))

    def superseded(self) -> list[Location]:
        """List the folders a retention policy may expire: those unused by new readers or a replay of the last merge."""
        latest = self.version()
        active_folders = {
            layer.folder
            for version in (latest - 1, latest)
            for layer in self._layers(version)
        }
        return [
            self.location / folder
            for folder in self.location.glob("layer-*")
            if folder not in active_folders
        ]

    def merge(
        self,
        source_df: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
        version: int | None = None,
    ) -> None:
        """Apply the changes from ``merge_fn(target_df, source_df)``, pruning the target to the source's partitions."""
        version = self._checked(version)
        layers = self._layers(version - 1)
        if self._partition is None or not layers:
            self.apply(
                merge_fn(self._resolve(layers).drop(OUTCOME), source_df), version
            )
            return
        with scratch_space(self.location.spark) as scratch:
            staged = scratch.save(source_df, parts=collect_set(self._partition))
            self.apply(
                merge_fn(
                    self._resolve(layers, staged.measures["parts"]).drop(OUTCOME),
                    staged.rows,
                ),
                version,
            )

    def merge_by_key(
        self,
        source_df: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
        deduplicate: Callable[[DataFrame], DataFrame] = lambda rows: rows,
    ) -> None:
        """Merge ``deduplicate(source_df)`` when `merge_fn` compares each row only to the target row with the same key.

        `merge_fn` may mark a row 'inserted' only if there is no such target row. Only rows that may have a match are
        joined. The rest are written without a further shuffle, so each output task of `deduplicate` should cover few
        table partitions. Unless the table is new, `deduplicate` reads a materialized copy of `source_df`.
        """
        version = self._checked(None)
        layers = self._layers(version - 1)
        empty_df = self._scan([])
        if not layers:
            self._commit(
                self._with_part(merge_fn(empty_df, deduplicate(source_df))), version
            )
            return
        with scratch_space(self.location.spark) as scratch:
            staged = scratch.save(source_df, parts=collect_set(self._part))
            target_df = self._resolve(layers, staged.measures["parts"]).drop(OUTCOME)
            matches = scratch.save(
                split_by_bloom_filter(target_df, staged.rows, self.keys, staged.count)[
                    0
                ]
            )
            candidates_df, new_df = split_by_bloom_filter(
                deduplicate(staged.rows), matches.rows, self.keys, matches.count
            )
            changes_df = self._gathered(merge_fn(matches.rows, candidates_df))
            self._commit(
                changes_df.union(self._with_part(merge_fn(empty_df, new_df))),
                version,
                inserts_are_new=True,
            )

    def replace(self, rows: DataFrame) -> None:
        """Replace the table's contents with `rows`."""
        self.apply(compute_changes(self.read(), rows, self.keys))

    def put(
        self, rows: DataFrame, version: int | None = None, *, all_new: bool = False
    ) -> None:
        """Upsert `rows` without reading the table. Set `all_new` only if none of their keys already exist."""
        outcome = lit("inserted" if all_new else "updated")
        self.apply(rows.withColumn(OUTCOME, outcome), version, inserts_are_new=all_new)

    def apply(
        self,
        changes_df: DataFrame,
        version: int | None = None,
        *,
        inserts_are_new: bool = False,
    ) -> None:
        """Commit changes (one row per key, with an `outcome`) as a new version. The outcome 'deleted' removes the key.

        Set `inserts_are_new` only if no 'inserted' row has an existing key, as readers then skip that check.
        """
        self._commit(
            self._gathered(changes_df), version, inserts_are_new=inserts_are_new
        )

    def _commit(
        self,
        partitioned_df: DataFrame,
        version: int | None,
        *,
        inserts_are_new: bool = False,
    ) -> None:
        self.create()
        version = self._checked(version)
        # Compute replayed epochs too, since streaming state advances only when the rows are consumed.
        new_layer = self._write(partitioned_df, inserts_are_new=inserts_are_new)
        if not self._manifest(version).exists():
            layers = [*self._compacted(self._layers(version - 1)), new_layer]
            self._manifest(version).create_text(
                json.dumps([asdict(layer) for layer in layers])
            )

    @property
    def _layer_schema(self) -> StructType:
        return StructType(list(self.schema)).add(OUTCOME, "string")

    @property
    def _part(self) -> Column:
        return lit(0) if self._partition is None else self._partition

    def _manifest(self, version: int) -> Location:
        return self.location / f"_versions/{version}.json"

    def _layers(self, version: int) -> list[_Layer]:
        return (
            [
                _Layer(**layer)
                for layer in json.loads(self._manifest(version).read_text())
            ]
            if version >= 0
            else []
        )

    def _checked(self, version: int | None) -> int:
        latest = self.version()
        if version is not None and not latest <= version <= latest + 1:
            raise ValueError(
                f"version {version} cannot be redone or reached, since {self.location} is at {latest}"
            )
        return latest + 1 if version is None else version

    def _with_part(self, changes_df: DataFrame) -> DataFrame:
        return conform_to_schema(changes_df, self._layer_schema).withColumn(
            "part", self._part
        )

    def _gathered(self, changes_df: DataFrame) -> DataFrame:
        """Add the `part` column and rebalance on it to limit the number of files per partition."""
        df = self._with_part(changes_df)
        return df if self._partition is None else df.hint("rebalance", "part")

    def _write(
        self, partitioned_df: DataFrame, *, inserts_are_new: bool = False
    ) -> _Layer:
        folder = f"layer-{uuid.uuid4().hex}"
        observation = Observation()
        metrics = {"rows": count("*"), "parts": sort_array(collect_set("part"))}
        if inserts_are_new:
            is_replacement = col(OUTCOME) != "inserted"
            metrics["replacing_rows"] = count(when(is_replacement, 1))
            metrics["replacing_parts"] = sort_array(
                collect_set(when(is_replacement, col("part")))
            )
        observed_df = partitioned_df.observe(
            observation, *(metric.alias(name) for name, metric in metrics.items())
        )
        write_new(observed_df, self.location / folder, ["part"])
        return _Layer(folder, **observation.get)

    def _compacted(self, layers: list[_Layer]) -> list[_Layer]:
        """Compact the latest layers into one once there are `_MAX_LAYERS` non-empty layers.

        Compaction stops at the first layer with more rows than all newer layers combined, so a large layer is
        rewritten only after about as many rows have changed as it holds.
        """
        layers = [layer for layer in layers if layer.rows]
        if len(layers) < _MAX_LAYERS:
            return layers
        start = len(layers) - 2
        while start and layers[start - 1].rows <= sum(
            layer.rows for layer in layers[start:]
        ):
            start -= 1
        latest_df = self._newest_changes(layers[start:]).drop("_height")
        compacted_df = latest_df if start else latest_df.filter(col(OUTCOME) != DELETED)
        all_new = all(layer.replacing_rows == 0 for layer in layers[start:])
        return [
            *layers[:start],
            self._write(self._gathered(compacted_df), inserts_are_new=all_new),
        ]

    def _rows_of(self, layer: _Layer, parts: Collection[int] | None) -> DataFrame:
        selected_parts = (
            part for part in layer.parts if parts is None or part in parts
        )
        return self._scan(
            (f"{layer.folder}/part={part}" for part in selected_parts),
            self._layer_schema,
        )

    def _newest_changes(
        self, layers: Sequence[_Layer], parts: Collection[int] | None = None
    ) -> DataFrame:
        """Return the latest row for each key across `layers`, with its layer's 1-based index as `_height`."""
        layer_dfs = [
            self._rows_of(layer, parts).withColumn("_height", lit(i))
            for i, layer in enumerate(layers, 1)
        ]
        if len(layer_dfs) == 1:
            return layer_dfs[0]
        latest_row = max_by(struct("*"), "_height").alias("_row")
        return union_all(layer_dfs).groupBy(*self.keys).agg(latest_row).select("_row.*")

    def _resolve(
        self,
        layers: Sequence[_Layer],
        parts: Collection[int] | None = None,
        *,
        old_copies: bool = False,
    ) -> DataFrame:
        """Merge `layers` into the current rows. The large base layer is anti-joined on newer keys, never aggregated."""
        if len(layers) < 2:
            df = (
                self._rows_of(layers[0], parts)
                if layers
                else self._scan([], self._layer_schema)
            )
            return df.filter(col(OUTCOME) != DELETED)
        kept_outcome = lit("kept")
        if old_copies or all(layer.replacing_rows == 0 for layer in layers[1:]):
            *older_dfs, latest_df = (self._resolve([layer], parts) for layer in layers)
            return (
                union_all(older_dfs).withColumn(OUTCOME, kept_outcome).union(latest_df)
            )
        changes_df = self._newest_changes(layers[1:], parts)
        outcome = when(col("_height") == len(layers) - 1, col(OUTCOME)).otherwise(
            kept_outcome
        )
        upserts_df = (
            changes_df.filter(col(OUTCOME) != DELETED)
            .withColumn(OUTCOME, outcome)
            .drop("_height")
        )
        return (
            self._unchanged(layers, parts)
            .withColumn(OUTCOME, kept_outcome)
            .union(upserts_df)
        )

    def _replacing_keys(
        self, layer: _Layer, parts: Collection[int] | None
    ) -> tuple[DataFrame, int, list[int]]:
        """Return the keys in `layer` that may supersede older rows, their maximum count, and their partitions."""
        if layer.replacing_rows is None:
            return (
                self._rows_of(layer, parts).select(*self.keys),
                layer.rows,
                layer.parts,
            )
        selected_parts = [
            part for part in layer.replacing_parts if parts is None or part in parts
        ]
        replacements_df = self._rows_of(layer, selected_parts).filter(
            col(OUTCOME) != "inserted"
        )
        return replacements_df.select(*self.keys), layer.replacing_rows, selected_parts

    def _unchanged(
        self, layers: Sequence[_Layer], parts: Collection[int] | None
    ) -> DataFrame:
        """Return the base layer's rows whose key is in no newer layer. A large base layer is Bloom-filtered first."""
        base_layer, *deltas = layers
        key_dfs, key_counts, key_parts = zip(
            *(self._replacing_keys(layer, parts) for layer in deltas), strict=True
        )
        keys_df = union_all(key_dfs)
        key_count = sum(key_counts)

        def anti_join(left_df: DataFrame, right_df: DataFrame) -> DataFrame:
            join_condition = [
                col(key).eqNullSafe(col("_key")[key]) for key in self.keys
            ]
            return left_df.join(
                right_df.select(struct(*self.keys).alias("_key")),
                join_condition,
                "anti",
            )

        if base_layer.rows <= _MAX_UNSIFTED_ROWS:
            return anti_join(self._rows_of(base_layer, parts), keys_df)
        selected = set(base_layer.parts if parts is None else parts)
        affected = set().union(*key_parts)
        candidates_df, unmatched_df = split_by_bloom_filter(
            self._rows_of(base_layer, selected & affected),
            keys_df,
            self.keys,
            key_count,
        )
        # Keys upserted without reading the table may be mostly new, so filtering them out is worth an extra scan.
        if any(layer.replacing_rows is None for layer in deltas):
            keys_df = split_by_bloom_filter(
                keys_df, candidates_df, self.keys, key_count
            )[0]
        return union_all(
            [
                self._rows_of(base_layer, selected - affected),
                unmatched_df,
                anti_join(candidates_df, keys_df),
            ]
        )
