"""Exact cosine similarity self-join of embeddings, implemented as a metric range join over Voronoi cells.

Unit vectors have a cosine similarity of at least c when their distance is at most r = sqrt(2 - 2c). Each vector is
assigned to the cell of its nearest pivot. The segment between two matching vectors in different cells crosses the
hyperplane bisecting the two pivots, so by the triangle inequality their distances to it sum to at most r, and one of
them is within r / 2 of it. A vector is therefore replicated only to cells whose boundary is within r / 2, and each cell
is joined independently. Vectors within r / 2 of a pivot (its core) all match by the same inequality, so they are never
compared with each other.

Pruning efficiency depends on the data. Clustered vectors are replicated to few cells. Vectors spread uniformly over
many dimensions are replicated to many, and the cost approaches an all-pairs comparison, though tiles stay bounded.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, ceil, col, count_if, expr, when

from cupel.llm.batches import lengths_to_offsets
from cupel.llm.frames import EAGER_SHUFFLE_CLEANUP, fetch_sample, deduplicate_by_id
from cupel.llm.linking import (
    TILE_LINKS_SCHEMA,
    TileLinks,
    clique_links,
    with_components,
)
from cupel.session import settings
from cupel.sources.scratch import Scratch, keep, scratch_space
from cupel.sources.shipping import distribute_library

_MAX_PIVOTS = 2048
_CHUNK_CELLS = 2**19
# Tolerance on every cell boundary, well above floating-point rounding error.
_MARGIN = 1e-6


def cosine_range_join(
    embeddings: DataFrame,
    *,
    threshold: float = 0.95,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    pivots: int | None = None,
    strip_rows: int = 8192,
) -> DataFrame:
    """Link all pairs of vectors whose cosine similarity, in double precision, is at least `threshold`.

    Returns one row per id: `n_links` (number of direct matches), `component_id` (minimum id in the connected component)
    and `kept` (whether the row has that id). `pivots` is the number of cells, by default one eighth of the square root
    of the distinct vector count. Each task joins about `strip_rows` of a cell's vectors with as many others, so a
    skewed cell is split across many tasks. Neither setting affects the result. Duplicate vectors are joined as one row.

    Vectors that are null, empty or zero, or contain a null or non-finite component, match nothing. Vectors of different
    lengths never match each other. Rows with a null id are dropped, and duplicate ids keep their greatest vector.
    Other columns are ignored, and empty input returns no rows.
    """
    if not -1 <= threshold <= 1:
        raise ValueError("the threshold must be a cosine")
    spark = embeddings.sparkSession
    distribute_library(spark)
    vectors = deduplicate_by_id(
        embeddings.select(
            col(id_col).cast("long").alias("id"), col(vector_col).alias("vector")
        )
    )
    is_valid = expr(
        "forall(vector, x -> (abs(x) < double('inf')) IS TRUE) AND exists(vector, x -> x != 0)"
    )
    digest = expr("unhex(sha2(string(transform(vector, x -> x + 0D)), 256))")

    with settings(spark, EAGER_SHUFFLE_CLEANUP), scratch_space(spark) as scratch:
        hashed_df = keep(vectors.withColumn("digest", when(is_valid, digest))).rows
        grouped = hashed_df.filter("digest IS NOT NULL").groupBy("digest", "vector")
        vector_groups = keep(
            grouped.agg(F.min("id").alias("id"), F.count("*").alias("copies"))
        )
        distinct_df = vector_groups.rows.drop("digest")
        num_pivots = min(
            pivots or math.isqrt(vector_groups.count) // 8 + 1, _MAX_PIVOTS
        )
        sample = fetch_sample(distinct_df, "id", num_pivots, vector_groups.count)[
            "vector"
        ].combine_chunks()
        centres = _normalize_vectors(sample)
        # Matching pivots would split a cluster of near-duplicates into cells that all replicate to each other.
        is_separated = ~np.tril(centres @ centres.T >= threshold, -1).any(axis=1)
        assigned_df = scratch.save(
            _assign_cells(
                distinct_df, centres[is_separated], math.sqrt(2 - 2 * threshold)
            )
        ).rows
        core_links = clique_links(
            assigned_df.filter("core").selectExpr("id", "copies", "home AS clique"),
            scratch,
        )
        links = keep(
            _join_cells(
                _assign_tiles(assigned_df, strip_rows, scratch), threshold
            ).union(core_links)
        )
    return with_components(
        hashed_df.drop("vector"), vector_groups.rows, links
    ).withColumnRenamed("id", id_col)


def _normalize_vectors(vectors: pa.ListArray, width: int | None = None) -> np.ndarray:
    """L2-normalize the vectors, then truncate or zero-pad them to `width`, which never increases a pair's distance."""
    lengths = pc.list_value_length(vectors).to_numpy()
    if width is None:
        width = int(np.median(lengths)) if len(lengths) else 0
    unit_vectors = np.zeros((len(vectors), width))
    for length in np.unique(lengths):
        rows = (
            vectors.filter(lengths == length)
            .flatten()
            .to_numpy()
            .astype(np.float64)
            .reshape(-1, length)
        )
        # Scaling by a power of two is exact, and keeps the squares from overflowing or underflowing.
        rows = np.ldexp(rows, -np.frexp(np.abs(rows).max(axis=1, keepdims=True))[1])
        unit_vectors[lengths == length, :length] = (
            rows / np.linalg.norm(rows, axis=1, keepdims=True)
        )[:, :width]
    return unit_vectors


def _assign_cells(vectors: DataFrame, pivots: np.ndarray, radius: float) -> DataFrame:
    """Add each vector's `home` cell, whether it is in that cell's `core`, and the cells to replicate to (`visits`)."""
    broadcast_pivots = vectors.sparkSession.sparkContext.broadcast(pivots)

    @arrow_udf("home long, core boolean, visits array<long>")
    def find_cells(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        centres = broadcast_pivots.value
        sq_norms = (centres**2).sum(axis=1)
        # The similarity gap equals the distance to the bisecting hyperplane times the distance between the two pivots.
        max_gap = (
            np.sqrt(
                np.maximum(
                    np.add.outer(sq_norms, sq_norms) - 2 * centres @ centres.T, 0
                )
            )
            * radius
            / 2
            + _MARGIN
        )

        def assign_chunk(chunk: pa.Array) -> pa.Array:
            unit_vectors = _normalize_vectors(chunk, centres.shape[1])
            similarity = unit_vectors @ centres.T
            home = similarity.argmax(axis=1)
            dims_match = pc.list_value_length(chunk).to_numpy() == centres.shape[1]
            is_core = dims_match & (
                np.linalg.norm(unit_vectors - centres[home], axis=1)
                <= radius / 2 - _MARGIN
            )
            is_near = (
                similarity.max(axis=1, keepdims=True) - similarity <= max_gap[home]
            )
            is_near[np.arange(len(home)), home] = False
            replica_cells = pa.ListArray.from_arrays(
                lengths_to_offsets(is_near.sum(axis=1)), np.nonzero(is_near)[1]
            )
            return pa.StructArray.from_arrays(
                [home, is_core, replica_cells], ["home", "core", "visits"]
            )

        for batch in batches:
            step = _CHUNK_CELLS // len(centres)
            yield pa.concat_arrays(
                [
                    assign_chunk(batch[start : start + step])
                    for start in range(0, len(batch), step)
                ]
            )

    return vectors.withColumn("cells", find_cells("vector")).select(
        "id", "copies", "vector", "cells.*"
    )


def _assign_tiles(
    assigned_df: DataFrame, strip_rows: int, scratch: Scratch
) -> DataFrame:
    """Split each cell into tiles: blocks of its home vectors (`row`) by blocks of home and replica vectors (`column`).

    The cell's core vectors appear only on the home (`resident`) side, so they are never compared with each other.
    """
    in_core = "core AND home = cell"
    members_df = assigned_df.selectExpr(
        "*", "size(vector) AS length", "explode(array_append(visits, home)) AS cell"
    )
    grid_sizes = members_df.groupBy("length", "cell").agg(
        ceil(count_if(col("home") == col("cell")) / strip_rows).alias("rows"),
        ceil(count_if(~expr(in_core)) / strip_rows).alias("columns"),
    )

    def make_tile_keys_sql(is_resident: bool, row: str, column: str, count: str) -> str:
        tile_key = (
            f"named_struct('resident', {is_resident}, 'row', {row}, 'column', {column})"
        )
        return f"transform(sequence(0L, {count} - 1), strip -> {tile_key})"

    build_keys = make_tile_keys_sql(
        True, "pmod(xxhash64(id), rows)", "strip", "columns"
    )
    probe_keys = make_tile_keys_sql(
        False, "strip", "pmod(xxhash64(id), columns)", "rows"
    )
    return (
        members_df.join(
            scratch.save(grid_sizes.filter("rows > 0 AND columns > 0")).rows,
            ["length", "cell"],
        )
        .selectExpr(
            "*",
            f"inline(if({in_core}, array(), {probe_keys}) || if(home = cell, {build_keys}, array()))",
        )
        .withColumn("visits", expr("if(resident, visits, array())"))
        .drop("rows", "columns")
    )


def _join_cells(tiles: DataFrame, threshold: float) -> DataFrame:
    """Find the links in each tile. Two vectors replicated to each other's cells count in the higher-numbered cell."""

    def join_tile(tile: pa.Table) -> pa.Table:
        ids = tile["id"].to_numpy()
        home_cells = tile["home"].to_numpy()
        cell = tile["cell"][0].as_py()
        is_resident = tile["resident"].to_numpy()
        is_core = tile["core"].to_numpy()
        build_rows = np.flatnonzero(is_resident)
        probe_rows = np.flatnonzero(~is_resident)
        replica_cells = tile["visits"].combine_chunks()
        has_replica = np.zeros((len(ids), _MAX_PIVOTS), bool)
        has_replica[
            pc.list_parent_indices(replica_cells).to_numpy(),
            replica_cells.flatten().to_numpy(),
        ] = True

        unit_vectors = _normalize_vectors(tile["vector"].combine_chunks())
        build_vectors = unit_vectors[build_rows].T
        links = TileLinks(ids, tile["copies"].to_numpy())
        step = _CHUNK_CELLS // (len(build_rows) + 1) + 1
        for start in range(0, len(probe_rows), step):
            chunk = probe_rows[start : start + step]
            rows, columns = np.divmod(
                np.flatnonzero(unit_vectors[chunk] @ build_vectors >= threshold),
                len(build_rows),
            )
            probe_idx = chunk[rows]
            build_idx = build_rows[columns]
            probe_home = home_cells[probe_idx]
            is_canonical = is_core[build_idx] | (ids[probe_idx] > ids[build_idx])
            mask = np.where(
                probe_home == cell,
                is_canonical,
                (probe_home < cell) | ~has_replica[build_idx, probe_home],
            )
            links.add(probe_idx[mask], build_idx[mask])
        return links.table()

    return tiles.groupBy("length", "cell", "row", "column").applyInArrow(
        join_tile, TILE_LINKS_SCHEMA
    )
