"""Sequence packing by power-of-two decomposition (Pouransari et al., 2024).

Each document is split into segments according to the binary decomposition of its length. Each segment is a separate
training sequence, and sequences of equal length form a bucket. Batches drawn from one bucket need no padding, and no
sequence crosses a document boundary.
"""

from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from cupel.llm.batches import iter_chunks, lengths_to_offsets
from cupel.llm.expressions import collection_literal, sanitize_text
from cupel.llm.frames import with_group_row_number
from cupel.llm.tokens import ID_TYPE, Vocabulary
from cupel.sources.scratch import keep
from cupel.sources.shipping import distribute_library

_CHUNK_BYTES = 2 * 2**20


def tokenize_and_split(
    docs: DataFrame,
    vocabulary: Vocabulary,
    *,
    max_length: int = 4096,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokenize each full text and split it into segments of `max_length` tokens, then of decreasing powers of two.

    Returns one row per segment: `doc_id`, `start` (token offset in the document), `length`, `doc_tokens` and `ids`
    (little-endian unsigned 32-bit integers). A null or empty text yields only the end token. Each row is treated as a
    separate document, including duplicates and rows with a null id. Other columns are ignored, and empty input returns
    no segments.
    """
    if max_length < 1 or max_length.bit_count() != 1:
        raise ValueError("max_length must be a power of two")
    distribute_library(docs.sparkSession)
    broadcast_vocabulary = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in iter_chunks(batch["text"], _CHUNK_BYTES):
                token_ids, doc_offsets = broadcast_vocabulary.value.encode(
                    batch["text"][chunk]
                )
                doc_lengths = np.diff(doc_offsets)
                doc_indices, segment_lengths = _decompose(doc_lengths, max_length)
                segment_offsets = lengths_to_offsets(segment_lengths)
                buffers = [
                    None,
                    pa.py_buffer(segment_offsets * ID_TYPE.itemsize),
                    pa.py_buffer(token_ids),
                ]
                columns = {
                    "doc_id": batch["doc_id"][chunk].take(doc_indices),
                    "start": segment_offsets[:-1] - doc_offsets[doc_indices],
                    "length": segment_lengths,
                    "doc_tokens": doc_lengths[doc_indices],
                    "ids": pa.Array.from_buffers(
                        pa.large_binary(), len(doc_indices), buffers
                    ).cast(pa.binary()),
                }
                yield pa.record_batch(columns)

    texts = docs.select(
        col(id_col).cast("long").alias("doc_id"), sanitize_text(text_col).alias("text")
    )
    return texts.mapInArrow(
        tokenize_partition,
        "doc_id long, start long, length long, doc_tokens long, ids binary",
    )


def bucket_by_length(segments: DataFrame) -> DataFrame:
    """Make each segment a sequence by adding `slot` (shuffled index in its length bucket), `sequence_id` and `offset`.

    Sequence ids are contiguous from 0, ordered by descending bucket length. A segment's offset in its sequence is
    always 0. Other columns pass through, so drop `ids` first if only the layout is needed.
    """
    materialized = keep(segments).rows
    counts = dict(materialized.groupBy("length").count().collect())
    lengths = sorted(counts, reverse=True)
    first_ids = dict(
        zip(
            lengths,
            accumulate((counts[length] for length in lengths), initial=0),
            strict=False,
        )
    )
    first_id = collection_literal(first_ids, "map<string, long>")[
        col("length").cast("string")
    ]
    numbered = with_group_row_number(
        materialized,
        "length",
        counts.values(),
        ["doc_id", "start", "doc_tokens"],
        "slot",
    )
    return numbered.withColumns(
        {"sequence_id": first_id + col("slot"), "offset": lit(0).cast("long")}
    )


def write_buckets(
    sequences: DataFrame, path: str, *, tokens_per_file: int = 2**26
) -> None:
    """Write Parquet to the new directory `path`, partitioned by `length` and `part` (a range of consecutive slots)."""
    parts = sequences.withColumn("part", expr(f"slot * length DIV {tokens_per_file:d}"))
    ordered = parts.repartition("length", "part").sortWithinPartitions(
        "length", "part", "slot"
    )
    ordered.write.partitionBy("length", "part").parquet(path)


def _decompose(sizes: np.ndarray, max_length: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the document index and length of each segment, in order."""
    powers = max_length >> np.arange(max_length.bit_length())
    counts = sizes[:, None] // powers
    counts[:, 1:] %= 2
    return np.repeat(np.arange(len(sizes)), counts.sum(axis=1)), np.repeat(
        np.tile(powers, len(sizes)), counts.ravel()
    )
