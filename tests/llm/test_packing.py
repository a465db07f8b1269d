"""Test that packed chunks concatenate back to the tokenizer's exact token IDs."""

import os
import zlib
from collections import defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from cupel.llm import queries
from cupel.llm.packing import bucket_by_length, tokenize_and_split, write_buckets
from cupel.llm.stages import load_training_vocabulary
from cupel.llm.tokens import ID_TYPE, Vocabulary
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    prose,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, rows_of


@pytest.fixture(scope="module")
def vocabulary() -> Vocabulary:
    return load_training_vocabulary()


@pytest.fixture(scope="module")
def ids_of(vocabulary):
    tokenizer = Tokenizer.from_str(vocabulary.definition)
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]


EDGE_CASE_FRAGMENTS = [
    " ",
    "\n",
    "\v",
    "\x1c",
    "\x85",
    "\xa0",
    "\u0301",
    "Σ",
    "İ",
    "'s",
    "'",
    "<|endoftext|>",
    *"eÉßµª1!.,",
]


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=3)).map(
            "".join
        ),
        min_size=1,
        max_size=4,
    )
)
def test_per_word_encoding_matches_tokenizer(vocabulary, ids_of, texts):
    ids, offsets = vocabulary.encode(pa.array(texts))
    assert [token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])] == list(
        map(ids_of, texts)
    )


def test_chunks_follow_binary_decomposition_of_document_length(
    spark, vocabulary, ids_of, tmp_path
):
    texts = [*EDGE_CASE_TEXTS, *(prose(seed, 7 * seed) for seed in range(30))]
    docs = with_conflicting_columns(documents(spark, texts))
    sequences = bucket_by_length(tokenize_and_split(docs, vocabulary, max_length=128))
    write_buckets(sequences, str(tmp_path / "buckets"))
    stored = spark.read.parquet(str(tmp_path / "buckets")).toArrow()

    chunks_by_doc = defaultdict(list)
    for doc_id, start, length, ids in sorted(
        rows_of(stored, "doc_id", "start", "length", "ids")
    ):
        chunks_by_doc[doc_id].append((start, length, ids))
    for doc_id, expected in enumerate(map(ids_of, texts)):
        starts, lengths, contents = zip(*chunks_by_doc[doc_id], strict=True)
        full_chunks, remainder = divmod(len(expected), 128)
        assert list(lengths) == [128] * full_chunks + [
            2**bit for bit in reversed(range(7)) if remainder >> bit & 1
        ]
        assert list(starts) == [0, *np.cumsum(lengths[:-1])]
        assert np.frombuffer(b"".join(contents), ID_TYPE).tolist() == expected

    layout = sorted(rows_of(stored, "sequence_id", "length", "slot", "offset"))
    sequence_ids, lengths, slots, offsets = zip(*layout, strict=True)
    assert sequence_ids == tuple(range(len(sequence_ids))) and set(offsets) == {0}
    assert list(lengths) == sorted(lengths, reverse=True)
    assert list(slots) == [
        sequence_id - lengths.index(length)
        for sequence_id, length in enumerate(lengths)
    ]


def test_layout_is_independent_of_partitioning_and_keeps_duplicates(spark, vocabulary):
    docs = documents(spark, map(prose, range(10)))
    first, second = (
        bucket_by_length(
            tokenize_and_split(docs.union(docs).repartition(n), vocabulary)
        )
        for n in (1, 5)
    )
    assert_same_rows(first, second)
    assert (
        first.select("sequence_id").distinct().count()
        == 2 * tokenize_and_split(docs, vocabulary).count()
    )


def test_whitespace_preserving_tokenizer_encodes_whole_texts():
    path = Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    ids, offsets = Vocabulary.from_file(path, end_id=50256).encode(
        pa.array(["a  b\n", ""])
    )
    assert Tokenizer.from_file(str(path)).decode(ids.tolist()) == "a  b\n"
    assert ids[offsets[1:] - 1].tolist() == [50256, 50256]


def test_empty_input_returns_no_sequences_and_max_length_must_be_power_of_two(
    spark, vocabulary
):
    assert (
        bucket_by_length(tokenize_and_split(documents(spark, []), vocabulary)).collect()
        == []
    )
    with pytest.raises(ValueError, match="power of two"):
        tokenize_and_split(documents(spark, []), vocabulary, max_length=1000)


def test_sample_corpus_checksums_match_tokenizer_output(spark, data_dir, ids_of):
    corpus_dir = str(data_dir / "sf0.001")
    texts = rows_of(
        queries.read_table(spark, corpus_dir, "documents"), "doc_id", "text"
    )
    expected = {doc_id: np.array(ids_of(text), ID_TYPE) for doc_id, text in texts}
    chunks = queries.power_of_two_packing(spark, corpus_dir).collect()
    assert sum(chunk.length for chunk in chunks) == sum(map(len, expected.values()))
    for chunk in chunks:
        ids = expected[chunk.doc_id]
        assert (chunk.ids_crc32, chunk.doc_tokens) == (
            zlib.crc32(ids[chunk.start :][: chunk.length]),
            len(ids),
        )
