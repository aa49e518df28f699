"""Test embedding deduplication against brute-force pairwise comparison."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest

from flatbed.llm.embedding_dedup import group_similar_vectors
from flatbed.llm.stable_hashing import PStableLSH
from flatbed.session import create_local_dataframe
from tests.llm.support import with_conflicting_columns
from tests.support.compare import assert_same_rows
from tests.support.model import find_connected_components

SCHEMA = "vec_id bigint, embedding array<double>"


def unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def rotate_vectors(vectors: np.ndarray, cosine, rng: np.random.Generator) -> np.ndarray:
    """Return random unit vectors with the given cosine similarity to the input unit vectors."""
    noise = rng.normal(size=vectors.shape)
    orthogonal = unit(noise - vectors * (noise * vectors).sum(axis=-1, keepdims=True))
    return cosine * vectors + np.sqrt(1 - cosine**2) * orthogonal


@pytest.mark.parametrize("block_rows", [1024, 24])
def test_neighbor_counts_and_components_match_brute_force(spark, block_rows):
    rng = np.random.default_rng(0)
    base_vectors = unit(rng.normal(size=(150, 32)))
    chain = [base_vectors[0]]
    for _ in range(30):
        chain.append(rotate_vectors(chain[-1], rng.choice([0.949, 0.951, 0.97]), rng))
    cluster = rotate_vectors(
        np.tile(base_vectors[1], (150, 1)), 1 - 0.06 * rng.random((150, 1)) ** 3, rng
    )
    vectors = np.vstack(
        [
            base_vectors,
            chain,
            cluster,
            np.tile(cluster[:2], (20, 1)),
            7 * base_vectors[2:5],
        ]
    )

    adjacency = unit(vectors) @ unit(vectors).T >= 0.95
    expected = [
        (member, int(adjacency[member].sum()) - 1, min(group), member == min(group))
        for group in find_connected_components(np.argwhere(adjacency).tolist())
        for member in group
    ]
    df = create_local_dataframe(spark, list(enumerate(vectors.tolist())), SCHEMA)
    result = group_similar_vectors(df, recall=1 - 1e-7, block_rows=block_rows)
    assert_same_rows(result, expected)


@pytest.mark.parametrize("corpus_size", [100, 100_000, 10**10])
def test_lsh_recall_at_threshold_holds_across_corpus_sizes(corpus_size):
    rng = np.random.default_rng(1)
    vectors = unit(rng.normal(size=(4000, 64)))
    lsh = PStableLSH.tuned(corpus_size, 0.95, 0.995, seed=0)

    def compute_buckets(matrix: np.ndarray) -> np.ndarray:
        return np.array(lsh.buckets(pa.array(matrix.tolist()))[0].to_pylist())

    buckets = compute_buckets(vectors)
    neighbor_buckets = compute_buckets(rotate_vectors(vectors, 0.95, rng))

    assert (buckets == neighbor_buckets).any(axis=1).mean() > 0.98
    assert (buckets == np.roll(buckets, 1, axis=0)).mean() < 512 / corpus_size + 1e-5


def test_groups_edge_case_vectors_and_isolates_invalid_ones(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("-inf"), 1.0],
    ] * 2
    rows = [(20 + i, vector) for i, vector in enumerate(invalid_vectors)]
    singletons = [(vec_id, 0, vec_id, True) for vec_id, _ in rows]
    rows += [
        (1, [1e300, 1e300]),
        (2, [1e-320, 1e-320]),
        (2, [1e-320, 1e-320]),
        (None, [2.0, 2.0]),
    ]
    rows += [(3, [1.0, 1.0, 0.0]), (4, [-1.0, -1.0])]
    df = with_conflicting_columns(
        create_local_dataframe(spark, rows, SCHEMA), "vector", "digest", "kept"
    )

    duplicates = [
        (1, 3, 1, True),
        (2, 3, 1, False),
        (2, 3, 1, False),
        (None, 3, 1, False),
    ]
    expected = [*singletons, *duplicates, (3, 0, 3, True), (4, 0, 4, True)]
    assert_same_rows(group_similar_vectors(df), expected)
