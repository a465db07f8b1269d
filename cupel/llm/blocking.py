"""Assign documents to candidate blocks for a Jaccard join, using prefix filtering on their rarest n-grams.

A set of n n-grams must share ceil(threshold * n) of them with any match, so the two have an incidence matrix column
in common among the n - ceil(threshold * n) + 1 rarest of each (Bayardo, Ma and Srikant, 2007).

The matrix is first partitioned by column to compute each column's document frequency and minimum document id. It is
then repartitioned by row, and each document is assigned to the blocks keyed by the minimum document ids of its rarest
shared columns. A document with enough n-grams unique to it is assigned to no block, which is the common case.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import array_distinct, col, desc

from cupel.llm.batches import iter_chunks, lengths_to_offsets, run_starts
from cupel.llm.expressions import uniform
from cupel.llm.frames import get_shuffle_partitions
from cupel.llm.incidence import Incidence
from cupel.llm.parcels import PACKED_ENTRIES_SCHEMA, Routing, get_block_id, unpack

_CHUNK_BYTES = 3 * 2**20
_HOT_COLUMN_SAMPLE_HITS = 32
_MAX_HOT_COLUMNS = 2**20


@dataclass(frozen=True)
class BlockingConfig:
    """Limits on how much data a task holds at a time. None of them affects the result.

    A matrix block covers about `block_bytes` of text, and a task writes to at most `fan_out` blocks. A column that
    occurs in more than about `hot_column_rows` documents is spread across all blocks. A tile consists of two strips,
    each limited to about `strip_rows` rows and `strip_entries` nonzero entries.
    """

    block_bytes: int = 4 * 2**20
    fan_out: int = 2048
    hot_column_rows: int = 250_000
    strip_rows: int = 512
    strip_entries: int = 250_000


def assign_blocks(
    texts_df: DataFrame,
    num_docs: int,
    text_bytes: int,
    ngram_size: int,
    threshold: Fraction,
    config: BlockingConfig,
) -> DataFrame:
    """Return `n_shingles`, `n_private` (shingles in no other document) and `blocks` for each (id, text) with shingles.

    Any two documents with a similarity of at least `threshold` share a block.
    """
    num_blocks = max(
        get_shuffle_partitions(texts_df.sparkSession), text_bytes // config.block_bytes
    )
    hot_columns = _find_hot_columns(
        texts_df, ngram_size, num_docs, config.hot_column_rows
    )
    return _choose_blocks(
        _count_columns(
            texts_df,
            ngram_size,
            hot_columns,
            Routing.reaching(num_blocks, config.fan_out),
        ),
        threshold,
    )


def _find_hot_columns(
    texts_df: DataFrame, ngram_size: int, num_docs: int, min_doc_freq: int
) -> np.ndarray:
    """Return the sorted n-grams estimated to be in `min_doc_freq` or more documents. Any choice gives the same pairs."""
    if num_docs < 2 * min_doc_freq:
        return np.empty(0, np.int64)

    def extract_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in iter_chunks(batch["text"], _CHUNK_BYTES):
                yield pa.record_batch(
                    {
                        "gram": Incidence.of_ngrams(
                            batch["text"][chunk], ngram_size
                        ).columns
                    }
                )

    sampled_df = texts_df.filter(
        uniform("id") < _HOT_COLUMN_SAMPLE_HITS / min_doc_freq
    ).mapInArrow(extract_ngrams, "gram long")
    frequent_df = (
        sampled_df.groupBy("gram")
        .count()
        .filter(col("count") >= min(_HOT_COLUMN_SAMPLE_HITS, min_doc_freq))
    )
    return np.sort(
        frequent_df.orderBy(desc("count"), "gram")
        .limit(_MAX_HOT_COLUMNS)
        .toArrow()["gram"]
        .to_numpy()
    )


def _count_columns(
    texts_df: DataFrame, ngram_size: int, hot_columns: np.ndarray, routing: Routing
) -> GroupedData:
    """Return packed (document id, document frequency, minimum document id) per nonzero entry, grouped by row block.

    Within a block, a column is identified by a 32-bit key. Colliding columns are counted as one, which can only assign
    a document to an unnecessary block.
    """
    hot_broadcast = texts_df.sparkSession.sparkContext.broadcast(hot_columns)
    num_blocks = routing.blocks

    def partition_by_column(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in iter_chunks(batch["text"], _CHUNK_BYTES):
                matrix = Incidence.of_ngrams(batch["text"][chunk], ngram_size)
                doc_ids = np.repeat(batch["id"][chunk].to_numpy(), matrix.sizes)
                target_blocks = (matrix.columns >> 32) % num_blocks
                column_keys = matrix.columns & 0xFFFFFFFF
                is_hot = pc.is_in(
                    matrix.columns, pa.array(hot_broadcast.value)
                ).to_numpy(zero_copy_only=False)
                target_blocks[is_hot], column_keys[is_hot] = (
                    _row_block(doc_ids[is_hot], num_blocks),
                    ~column_keys[is_hot],
                )
                yield routing.send(
                    TaskContext.get().partitionId(), target_blocks, doc_ids, column_keys
                )

    def count_and_partition_by_row(packed_entries: pa.Table) -> pa.Table:
        doc_ids, column_keys = unpack(packed_entries, fields=2)
        order = np.argsort(column_keys)
        starts = run_starts(column_keys[order])
        lengths = np.diff(starts, append=len(order))
        doc_freqs = np.empty_like(doc_ids)
        block_keys = np.empty_like(doc_ids)
        doc_freqs[order] = np.repeat(lengths, lengths)
        block_keys[order] = np.repeat(
            np.minimum.reduceat(doc_ids[order], starts), lengths
        )
        # No task sees an entire hot column, so every task ranks it last and assigns it a dedicated block.
        is_hot = column_keys < 0
        doc_freqs[is_hot], block_keys[is_hot] = (
            np.iinfo(np.int64).max,
            column_keys[is_hot],
        )
        block_keys[doc_freqs == 1] = 0
        return pa.table(
            routing.send(
                get_block_id(packed_entries),
                _row_block(doc_ids, num_blocks),
                doc_ids,
                doc_freqs,
                block_keys,
            )
        )

    column_blocks = routing.deliver(
        texts_df.mapInArrow(partition_by_column, PACKED_ENTRIES_SCHEMA), fields=2
    )
    return routing.deliver(
        column_blocks.applyInArrow(count_and_partition_by_row, PACKED_ENTRIES_SCHEMA),
        fields=3,
    )


def _choose_blocks(row_blocks: GroupedData, threshold: Fraction) -> DataFrame:
    """Return the shingle counts and candidate `blocks` of each document that has shingles."""

    def apply_prefix_filter(packed_entries: pa.Table) -> pa.Table:
        doc_ids, doc_freqs, block_keys = unpack(packed_entries, fields=3)
        encoded_ids = pa.array(doc_ids).dictionary_encode()
        rows = encoded_ids.indices.to_numpy()
        shingle_counts = np.bincount(rows)
        max_unmatched = (
            shingle_counts
            * (threshold.denominator - threshold.numerator)
            // threshold.denominator
        )
        private_counts = np.bincount(
            rows[doc_freqs == 1], minlength=len(shingle_counts)
        )
        shared_prefix_sizes = max_unmatched + 1 - private_counts

        shared_idx = np.flatnonzero((doc_freqs > 1) & (shared_prefix_sizes[rows] > 0))
        shared_idx = shared_idx[
            np.lexsort(
                (block_keys[shared_idx], doc_freqs[shared_idx], rows[shared_idx])
            )
        ]
        prefix_idx = shared_idx[
            np.arange(len(shared_idx))
            - np.searchsorted(rows[shared_idx], rows[shared_idx])
            < shared_prefix_sizes[rows[shared_idx]]
        ]
        blocks = pa.ListArray.from_arrays(
            lengths_to_offsets(np.maximum(shared_prefix_sizes, 0)),
            block_keys[prefix_idx],
        )
        return pa.table(
            {
                "id": encoded_ids.dictionary,
                "n_shingles": shingle_counts,
                "n_private": private_counts,
                "blocks": blocks,
            }
        )

    assignments_df = row_blocks.applyInArrow(
        apply_prefix_filter,
        "id long, n_shingles long, n_private long, blocks array<long>",
    )
    return assignments_df.withColumn("blocks", array_distinct("blocks"))


def _row_block(doc_ids: np.ndarray, num_blocks: int) -> np.ndarray:
    """Map ids to row blocks with a multiplicative hash, so ids with a common stride do not cause skew."""
    return ((doc_ids * 0x2545F4914F6CDD1D) >> 32) % num_blocks
