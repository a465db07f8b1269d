"""Exact Jaccard self-join on word n-grams, as a blocked sparse product of the document by n-gram incidence matrix.

Multiplying the matrix by its transpose gives the overlap of every document pair. Set sizes determine which blocks of
the product must be computed. Each block multiplies the full rows of its members, in tiles of bounded size. Pairs below
the minimum overlap for their set sizes are discarded, and the remaining pairs become links.
"""

from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    count,
    explode,
    expr,
    greatest,
    least,
    max_by,
    min_by,
    size,
    struct,
    when,
)

from cupel.llm.batches import iter_chunks
from cupel.llm.blocking import BlockingConfig, assign_blocks
from cupel.llm.expressions import sanitize_text
from cupel.llm.frames import EAGER_SHUFFLE_CLEANUP, deduplicate_by_id
from cupel.llm.incidence import Incidence
from cupel.llm.linking import (
    TILE_LINKS_SCHEMA,
    TileLinks,
    clique_links,
    with_components,
)
from cupel.session import settings
from cupel.sources.scratch import Scratch, keep, scratch_space
from cupel.sources.shipping import distribute_library

_CHUNK_BYTES = 2**20


def jaccard_join(
    docs: DataFrame,
    *,
    words: int = 5,
    threshold: float = 0.8,
    id_col: str = "doc_id",
    text_col: str = "text",
    blocking: BlockingConfig = BlockingConfig(),
) -> DataFrame:
    """Link documents whose sets of `words`-word shingles have a Jaccard similarity of at least `threshold`.

    Returns one row per id: `n_shingles`, `n_links` (directly linked documents), `component_id` (the minimum id in the
    connected component) and `kept` (whether the row has that id). The comparison uses integer arithmetic, so pairs
    exactly at the threshold are linked.

    Text is tokenised on ASCII whitespace, with A to Z lower-cased. A text shorter than `words` words is one shingle.
    Null, empty and blank texts have no shingles or links. Null ids are dropped, and duplicate ids keep their maximum
    text. Other columns are ignored, and empty input returns no rows.

    Shingles are compared by 64-bit hash. Exact duplicates are multiplied as one row, and cliques of very similar
    near-duplicates are linked without multiplication. A looser cluster of g texts needs g * g overlap counts,
    distributed across tiles.
    """
    if words < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "words must be positive, and the threshold above 0 and at most 1"
        )
    spark = docs.sparkSession
    min_jaccard = Fraction(threshold).limit_denominator(10**6)
    distribute_library(spark)
    texts = deduplicate_by_id(
        docs.select(
            col(id_col).cast("long").alias("id"), sanitize_text(text_col).alias("text")
        )
    )

    with settings(spark, EAGER_SHUFFLE_CLEANUP), scratch_space(spark) as scratch:
        hashed = texts.selectExpr(
            "id", "unhex(sha2(text, 256)) AS digest", "octet_length(text) AS bytes"
        )
        digests = scratch.save(hashed, bytes=F.sum("bytes"))
        assignments = assign_blocks(
            texts,
            digests.count,
            digests.measures["bytes"] or 0,
            words,
            min_jaccard,
            blocking,
        )
        stats = keep(
            digests.rows.drop("bytes")
            .join(assignments, "id", "left")
            .fillna({"n_shingles": 0})
        ).rows
        by_digest = stats.filter("size(blocks) > 0").groupBy(
            "digest", "n_shingles", "n_private", "blocks"
        )
        deduped = keep(
            by_digest.agg(F.min("id").alias("id"), count("*").alias("copies"))
        ).rows

        memberships = _build_block_memberships(deduped, scratch)
        anchor = max_by(
            "anchor",
            when(col("members") > blocking.strip_rows, struct("members", "block")),
        )
        candidate_ids = memberships.groupBy("id").agg(
            F.max("copies").alias("copies"), anchor.alias("anchor")
        )
        candidates = scratch.save(
            texts.join(candidate_ids.hint("shuffle_hash"), "id")
        ).rows
        cliques = scratch.save(_find_cliques(candidates, words, min_jaccard)).rows

        tiles = _assign_tiles(
            memberships.join(cliques.drop("copies"), "id", "left"),
            candidates,
            blocking,
            scratch,
        )
        links = keep(
            _multiply(tiles, words, min_jaccard).union(clique_links(cliques, scratch))
        )
    return with_components(
        stats.select("id", "n_shingles", "digest"), deduped, links
    ).withColumnRenamed("id", id_col)


def _build_block_memberships(deduped: DataFrame, scratch: Scratch) -> DataFrame:
    """Return one row per (text, block) with the text's `earlier` blocks, excluding single-member blocks.

    A block's `anchor` is its most representative member. Block statistics are materialised separately so that adaptive
    query execution can split the skewed join for a very large block.
    """
    memberships = deduped.withColumn("block", explode("blocks"))
    anchor = min_by("id", struct("n_private", size("blocks"), "id"))
    block_stats = memberships.groupBy("block").agg(
        count("*").alias("members"), anchor.alias("anchor")
    )
    shared = memberships.join(
        scratch.save(block_stats.filter("members > 1")).rows, "block"
    )
    earlier = "filter(blocks, other -> other < block) AS earlier"
    return scratch.save(
        shared.selectExpr(
            "id", "copies", "n_shingles", "block", "members", "anchor", earlier
        )
    ).rows


def _find_cliques(
    candidates: DataFrame, words: int, min_jaccard: Fraction
) -> DataFrame:
    """Return texts within half the maximum Jaccard distance of their anchor, with the anchor id as `clique`.

    Jaccard distance satisfies the triangle inequality, so every pair within a clique is linked.
    """

    @arrow_udf("boolean")
    def is_near_anchor(texts: pa.Array, anchor_texts: pa.Array) -> pa.Array:
        def compare_chunk(chunk: slice) -> np.ndarray:
            left, right = (
                Incidence.of_ngrams(side[chunk], words)
                for side in (texts, anchor_texts)
            )
            return _meets_threshold(
                (1 + min_jaccard) / 2,
                left.paired_overlaps(right),
                left.sizes + right.sizes,
            )

        combined = pc.binary_join_element_wise(texts, anchor_texts, "")
        return pa.array(
            np.concatenate(
                [compare_chunk(chunk) for chunk in iter_chunks(combined, _CHUNK_BYTES)]
            )
        )

    pairs = candidates.join(
        candidates.selectExpr("id AS anchor", "text AS model"), "anchor"
    )
    return pairs.filter(is_near_anchor("text", "model")).selectExpr(
        "id", "copies", "anchor AS clique"
    )


def _assign_tiles(
    memberships: DataFrame,
    candidates: DataFrame,
    blocking: BlockingConfig,
    scratch: Scratch,
) -> DataFrame:
    """Partition each block into strips and replicate each text to every tile (`low`, `high`) involving its `strip`.

    The block's largest clique (`core`) gets its own strips, numbered after the `loose` ones and paired only with those.
    """
    load = greatest(
        count("*") / blocking.strip_rows, F.sum("n_shingles") / blocking.strip_entries
    )
    loads = memberships.groupBy("block", "clique").agg(
        least(load, count("*")).alias("load")
    )
    largest_clique = expr(
        "max(IF(clique IS NOT NULL AND load > 1, struct(load, clique), NULL)) AS core"
    )
    layouts = (
        loads.groupBy("block")
        .agg(largest_clique, F.sum("load").alias("load"))
        .selectExpr(
            "*", "ceil(load - nvl(core.load, 0)) AS loose", "ceil(core.load) AS tight"
        )
        .selectExpr("block", "core.clique AS core", "loose", "tight")
    )
    strip_expr = "IF(clique = core, loose + pmod(xxhash64(id), tight), pmod(xxhash64(id), loose)) AS strip"
    tile_count_expr = "IF(clique = core, loose, loose + nvl(tight, 0)) AS faced"
    return (
        memberships.join(scratch.save(layouts).rows, "block")
        .selectExpr(
            "id", "copies", "clique", "block", "earlier", strip_expr, tile_count_expr
        )
        .filter("faced > 0")
        .join(candidates.select("id", "text"), "id")
        .withColumn("facing", explode(expr("sequence(0, faced - 1)")))
        .withColumns(
            {"low": least("strip", "facing"), "high": greatest("strip", "facing")}
        )
        .drop("faced", "facing")
    )


def _multiply(tiles: DataFrame, words: int, min_jaccard: Fraction) -> DataFrame:
    """Compute each tile's links, excluding intra-clique pairs. A pair is counted only in its first shared block."""

    def build_matrices(strip: pa.Table) -> tuple[Incidence, Incidence]:
        ngrams = Incidence.of_ngrams(strip["text"].combine_chunks(), words)
        return ngrams, Incidence.of_lists(strip["earlier"].combine_chunks())

    def multiply_tile(tile: pa.Table) -> pa.Table:
        low, high = (
            np.flatnonzero(tile["strip"].to_numpy() == tile[side].to_numpy())
            for side in ("low", "high")
        )
        links = TileLinks(tile["id"].to_numpy(), tile["copies"].to_numpy())
        if len(low) and len(high):
            is_diagonal = low[0] == high[0]
            left, left_blocks = build_matrices(tile.take(low))
            right, right_blocks = (
                (left, left_blocks) if is_diagonal else build_matrices(tile.take(high))
            )
            is_linked = _meets_threshold(
                min_jaccard, left.overlaps(right), np.add.outer(left.sizes, right.sizes)
            )
            if len(left_blocks.columns):
                is_linked &= left_blocks.overlaps(right_blocks) == 0
            rows, columns = np.nonzero(
                np.triu(is_linked, 1) if is_diagonal else is_linked
            )
            is_cross_clique = pc.not_equal(
                tile["clique"].take(low[rows]), tile["clique"].take(high[columns])
            )
            mask = is_cross_clique.fill_null(True).to_numpy()
            links.add(low[rows[mask]], high[columns[mask]])
        return links.table()

    return tiles.groupBy("block", "low", "high").applyInArrow(
        multiply_tile, TILE_LINKS_SCHEMA
    )


def _meets_threshold(
    min_jaccard: Fraction, overlaps: np.ndarray, summed_sizes: np.ndarray
) -> np.ndarray:
    """Check overlap / (summed size - overlap) >= `min_jaccard`, rearranged to avoid division."""
    return (
        overlaps * (min_jaccard.numerator + min_jaccard.denominator)
        >= summed_sizes * min_jaccard.numerator
    )
