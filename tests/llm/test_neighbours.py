"""Tests for the nearest-neighbour block join, checked against brute-force search."""

import math

import numpy as np
import pytest

from tests.comparing import to_row_multiset
from varve.llm.neighbours import Codes, find_nearest_neighbours

VECTOR_SCHEMA = "vec_id long, embedding array<float>"


def brute_force_neighbours(
    vectors: np.ndarray, query_ids: range, k: int
) -> list[tuple]:
    vectors = vectors.astype(np.float64)
    norms = np.linalg.norm(vectors, axis=1)
    neighbours = []
    for query_id in query_ids:
        scores = (vectors * vectors[query_id]).sum(axis=1) / (norms * norms[query_id])
        nearest_ids = [
            vec_id
            for vec_id in np.argsort(-scores, kind="stable")[: k + 1]
            if vec_id != query_id
        ]
        for rank, vec_id in enumerate(nearest_ids[:k], 1):
            neighbours.append(
                (query_id, rank, vec_id, pytest.approx(scores[vec_id], abs=1e-14))
            )
    return neighbours


@pytest.mark.parametrize(
    "count, stride, block_values", [(2_000, 5, 3_000), (200_000, 9_001, 1e9)]
)
def test_full_recall_with_duplicates_and_tight_clusters(
    frame, count, stride, block_values
):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(count, 16)).astype(np.float32)
    vectors[::3] = vectors[0]
    # These vectors differ by less than the quantization step.
    vectors[1::7] = vectors[1] + 1e-3 * rng.normal(size=vectors[1::7].shape)
    corpus = frame(VECTOR_SCHEMA, *enumerate(vectors))
    result = find_nearest_neighbours(
        corpus.filter(f"vec_id % {stride} = 0"), corpus, 5, block_values
    )
    expected = brute_force_neighbours(vectors, range(0, count, stride), 5)
    assert sorted(map(tuple, result.collect())) == expected


def test_ignores_invalid_vectors(frame):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ]
    rows = [
        (10, [3e38, 0.0]),
        (10, [3e38, 0.0]),
        (11, [-1e-40, 0.0]),
        (12, [1.0, 0.0, 0.0]),
    ]
    corpus = frame(
        VECTOR_SCHEMA, *enumerate(invalid_vectors), *rows, (None, [1.0, 1.0])
    )
    corpus = corpus.selectExpr("*", "1 AS score", "2 AS key")
    result = find_nearest_neighbours(corpus, corpus, 5)
    assert to_row_multiset(result) == {(10, 1, 11, -1): 1, (11, 1, 10, -1): 1}
    assert find_nearest_neighbours(corpus, frame(VECTOR_SCHEMA), 5).isEmpty()
    assert find_nearest_neighbours(frame(VECTOR_SCHEMA), corpus, 5).isEmpty()


@pytest.mark.parametrize("length", [1, 3, 64, 2_000])
def test_cosine_bounds_are_valid_and_tight(length):
    vectors = np.random.default_rng(length).normal(size=(300, length))
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    codes = Codes.of(vectors)
    lower, upper = codes.cosine_bounds(codes)
    assert codes.values.dtype == np.int8 and (upper - lower).max() < 0.06
    assert (
        (lower <= unit_vectors @ unit_vectors.T)
        & (unit_vectors @ unit_vectors.T <= upper)
    ).all()
