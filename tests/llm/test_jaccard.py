"""Test the Jaccard similarity join against a brute-force comparison of all pairs."""

import random
import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cupel.llm import jaccard, queries
from cupel.llm.blocking import BlockingConfig
from cupel.llm.incidence import Incidence
from cupel.llm.jaccard import jaccard_join
from cupel.llm.linking import find_component_roots
from cupel.session import create_small_df
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    brute_force_components,
    documents,
    prose,
    with_conflicting_columns,
)
from tests.support import rows_of

SMALL_BLOCK_CONFIG = BlockingConfig(
    block_bytes=50_000, fan_out=5, hot_column_rows=20, strip_rows=16, strip_entries=900
)


def shingles(text: str | None, width: int) -> set[tuple]:
    words = re.findall(rb"[^ \t-\r]+", (text or "").encode().lower())
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    }


def assert_matches_brute_force(result, texts: list, width: int, percent: int) -> None:
    shingle_sets = [shingles(text, width) for text in texts]

    def is_linked(a: int, b: int) -> bool:
        min_size, max_size = sorted((len(shingle_sets[a]), len(shingle_sets[b])))
        if not min_size or 100 * min_size < percent * max_size:
            return False
        overlap = len(shingle_sets[a] & shingle_sets[b])
        return 100 * overlap >= percent * (min_size + max_size - overlap)

    table = result.toArrow().sort_by("doc_id")
    assert table["n_shingles"].to_pylist() == list(map(len, shingle_sets))
    assert rows_of(
        table, "doc_id", "n_links", "component_id", "kept"
    ) == brute_force_components(len(shingle_sets), is_linked)


def make_near_duplicates(seed: int, num_variants: int) -> list[str]:
    """Generate texts that each differ from an earlier one by at most one word, so similarities straddle any threshold."""
    rng = random.Random(seed)
    variants = [prose(seed, 70).split()]
    for _ in range(num_variants):
        words = rng.choice(variants).copy()
        words[rng.randrange(len(words))] = rng.choice(
            ["", "the", words[0], f"new{rng.random()}"]
        )
        variants.append(words)
    return [" ".join(words) for words in variants]


@pytest.mark.parametrize(
    ("width", "percent", "blocking"),
    [(3, 90, BlockingConfig()), (5, 80, SMALL_BLOCK_CONFIG)],
)
def test_join_matches_brute_force(spark, as_if_large, width, percent, blocking):
    shared_passage = [prose(seed, seed % 9) + " " + prose(99, 50) for seed in range(30)]
    normalization_cases = [
        "One two",
        "one\tTWO ",
        "one two three",
        "É a b",
        "é a b",
        "a\xa0b",
        "a b",
    ]
    texts = [
        *make_near_duplicates(1, 90),
        *make_near_duplicates(2, 5) * 3,
        *shared_passage,
        *map(prose, range(40)),
        *normalization_cases,
        *EDGE_CASE_TEXTS * 2,
    ]
    texts += [prose(7, 200) + " " + prose(seed, seed % 40) for seed in range(80)] * 2
    random.Random(0).shuffle(texts)
    docs = with_conflicting_columns(documents(spark, texts))
    assert_matches_brute_force(
        jaccard_join(docs, words=width, threshold=percent / 100, blocking=blocking),
        texts,
        width,
        percent,
    )


def test_dense_near_duplicate_cluster_is_linked_without_tiles(spark, monkeypatch):
    original_multiply = jaccard._multiply
    tile_row_counts = []

    def multiply_spy(tiles, *args):
        tile_row_counts.append(tiles.count())
        return original_multiply(tiles, *args)

    monkeypatch.setattr(jaccard, "_multiply", multiply_spy)
    result = jaccard_join(
        documents(spark, [f"{prose(1, 100)} copy{n}" for n in range(2000)])
    )
    assert set(rows_of(result, "n_links", "component_id")) == {
        (1999, 0)
    } and tile_row_counts == [0]


def test_sample_corpus_join_matches_brute_force(spark, sample_snapshot):
    texts = (
        queries.read_table(spark, sample_snapshot, "documents")
        .toArrow()
        .sort_by("doc_id")["text"]
        .to_pylist()
    )
    assert_matches_brute_force(
        queries.ngram_jaccard_join(spark, sample_snapshot), texts, 3, 90
    )


def test_threshold_is_inclusive_and_ids_are_deduplicated(spark):
    ten_words = "a b c d e f g h i j"
    min_id = -(2**63)
    max_id = 2**63 - 1
    rows = [
        (max_id, ten_words),
        (max_id, ten_words),
        (min_id, ten_words[:-2]),
        (min_id, None),
        (None, ten_words),
        (0, ten_words[4:]),
    ]
    result = jaccard_join(
        create_small_df(spark, rows, "doc_id long, text string"), words=1, threshold=0.9
    )
    assert sorted(rows_of(result)) == [
        (min_id, 9, 1, min_id, True),
        (0, 8, 0, 0, True),
        (max_id, 10, 1, min_id, False),
    ]


def test_empty_input_returns_no_rows(spark):
    assert jaccard_join(documents(spark, [])).count() == 0


@settings(deadline=None)
@given(
    st.lists(st.text("aAb \n\x1c", max_size=30), min_size=1, max_size=6),
    st.integers(1, 4),
)
def test_incidence_matrix_product_counts_shared_shingles(texts, width):
    matrix = Incidence.of_ngrams(pa.array(texts), width)
    shingle_sets = [shingles(text, width) for text in texts]
    assert matrix.overlaps(matrix).tolist() == [
        [len(a & b) for b in shingle_sets] for a in shingle_sets
    ]


def test_overlaps_sum_over_sparse_and_dense_columns():
    mask = np.random.default_rng(0).random((300, 400)) < np.geomspace(0.002, 0.9, 400)
    left, right = (
        Incidence(np.nonzero(part)[1], part.sum(axis=1))
        for part in (mask[:170], mask[170:])
    )
    assert np.array_equal(left.overlaps(right), mask[:170].astype(int) @ mask[170:].T)


def test_long_shuffled_chain_forms_one_connected_component(spark, as_if_large):
    order = random.Random(0).sample(range(3000), 3000)
    edges = create_small_df(
        spark,
        [(max(pair), min(pair)) for pair in zip(order, order[1:])],
        "id long, parent long",
    )
    assert sorted(rows_of(find_component_roots(edges, 3000))) == [
        (node, 0) for node in range(1, 3000)
    ]
