"""Test the cosine range join against a brute-force comparison of all pairs."""

import math

import numpy as np
import pytest

from cupel.llm import queries
from cupel.llm.range_join import cosine_range_join
from cupel.session import create_small_df
from tests.llm.support import brute_force_components, with_conflicting_columns
from tests.support import rows_of

SCHEMA = "vec_id long, embedding array<double>"


@pytest.mark.parametrize(
    ("dimensions", "layout"),
    [(4, {"pivots": 40}), (32, {"pivots": 3, "strip_rows": 60})],
)
def test_join_matches_brute_force(spark, as_if_large, dimensions, layout):
    rng = np.random.default_rng(dimensions)
    scattered = rng.normal(size=(300, dimensions))
    loose_cluster = scattered[0] + 0.22 * rng.normal(size=(150, dimensions))
    tight_cluster = scattered[0] + 0.09 * rng.normal(size=(400, dimensions))
    vectors = rng.permutation(
        np.concatenate(
            [
                scattered,
                loose_cluster,
                tight_cluster,
                loose_cluster[:20],
                tight_cluster[:5],
                3 * scattered[:10],
            ]
        )
    )
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = unit_vectors @ unit_vectors.T >= 0.95
    df = with_conflicting_columns(
        create_small_df(spark, enumerate(vectors.tolist()), SCHEMA)
    )
    assert sorted(rows_of(cosine_range_join(df, **layout))) == brute_force_components(
        len(adjacency), lambda a, b: adjacency[a, b]
    )


def test_invalid_vectors_have_no_links_and_ids_are_deduplicated(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
    ] * 2
    valid_vector_rows = [
        (20, [1e300, 0.0]),
        (20, [1e300, 0.0]),
        (21, [1e-300, 0.0]),
        (22, [1.0, 0.0, 0.0]),
        (None, [1.0, 0.0]),
    ]
    result = cosine_range_join(
        create_small_df(
            spark, [*enumerate(invalid_vectors), *valid_vector_rows], SCHEMA
        ),
        pivots=3,
    )
    singletons = [(vec_id, 0, vec_id, True) for vec_id in range(len(invalid_vectors))]
    assert sorted(rows_of(result)) == [
        *singletons,
        (20, 1, 20, True),
        (21, 1, 20, False),
        (22, 0, 22, True),
    ]


def test_empty_input_returns_no_rows(spark):
    assert cosine_range_join(create_small_df(spark, [], SCHEMA)).count() == 0


def test_sample_embeddings_join_matches_brute_force(spark, sample_snapshot):
    table = (
        queries.read_table(spark, sample_snapshot, "embeddings")
        .toArrow()
        .sort_by("vec_id")
    )
    vectors = np.array(table["embedding"].to_pylist())
    norms = np.linalg.norm(vectors, axis=1)
    adjacency = vectors @ vectors.T >= 0.95 * np.outer(norms, norms)
    result = queries.embedding_range_join(spark, sample_snapshot)
    assert result.columns == ["vec_id", "n_links", "component_id", "kept"]
    assert sorted(rows_of(result)) == brute_force_components(
        len(adjacency), lambda a, b: adjacency[a, b]
    )
