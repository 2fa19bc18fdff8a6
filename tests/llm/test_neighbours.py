"""Tests for nearest neighbour search against brute-force results."""

from __future__ import annotations

import math
from itertools import islice

import numpy as np
import pyarrow as pa
import pytest

from lendscope.llm.forest import ProjectionForest
from lendscope.llm.neighbours import NeighbourIndex


def make_embeddings(spark, vectors, ids=None):
    ids = pa.array(range(len(vectors)) if ids is None else ids, pa.int64())
    columns = {
        "vec_id": ids,
        "embedding": pa.array(list(vectors), pa.list_(pa.float32())),
        "leaves": ids,
        "score": ids,
    }
    return spark.createDataFrame(pa.table(columns)).coalesce(3)


def check_and_compute_recall(neighbours_df, vectors, query_stride, k):
    """Return recall@k after asserting that each query has k neighbours, in order and with exact scores."""
    matrix, hits = vectors.astype(float), 0
    rows = sorted(neighbours_df.collect())
    assert [row[:2] for row in rows] == [
        (query_id, rank + 1)
        for query_id in range(0, len(matrix), query_stride)
        for rank in range(k)
    ]
    for start in range(0, len(rows), k):
        top_k = rows[start : start + k]
        scores = (matrix * matrix[top_k[0].query_id]).sum(axis=1)
        scores[top_k[0].query_id] = -np.inf
        assert [row.score for row in top_k] == pytest.approx(
            [scores[row.vec_id] for row in top_k], rel=1e-12
        )
        assert top_k == sorted(top_k, key=lambda row: (-row.score, row.vec_id))
        hits += len(
            {row.vec_id for row in top_k} & set(np.argsort(-scores, kind="stable")[:k])
        )
    return hits / len(rows)


def test_traversal_starts_with_query_leaves_and_visits_each_leaf_once():
    sample = np.random.default_rng(0).standard_normal((500, 8))
    sample /= np.linalg.norm(sample, axis=1, keepdims=True)
    forest = ProjectionForest.grow(sample, 1.0, trees=3, depth=4, seed=0)
    leaf_order = list(forest.nearest_leaves(sample[7]))
    assert (leaf_order[:3], sorted(leaf_order)) == (
        forest.leaves(sample)[7].tolist(),
        list(range(48)),
    )
    assert np.bincount(forest.leaves(sample).ravel()).max() < 40


@pytest.mark.parametrize(
    ("spread", "most_leaves"), [(0.15, 0.1), (30, 0.5)], ids=["clusters", "noise"]
)
def test_recall_with_varying_vector_norms(spark, spread, most_leaves):
    rng = np.random.default_rng(1)
    vectors = rng.standard_normal((40, 24))[
        rng.integers(40, size=4000)
    ] + spread * rng.normal(size=(4000, 24))
    vectors = (vectors * rng.uniform(0.7, 1.3, (4000, 1))).astype(np.float32)
    embeddings_df = make_embeddings(spark, vectors)
    index = NeighbourIndex(embeddings_df, leaf_size=64, sample_rows=1000)
    queries_df = embeddings_df.filter("vec_id % 10 = 0")
    calibration = index.calibrate(queries_df, 10, 0.96, sample_queries=100)
    assert calibration.recall >= 0.96 and calibration.leaves < most_leaves * 8 * 64
    assert (
        check_and_compute_recall(
            index.search(queries_df, 10, leaves=calibration.leaves), vectors, 10, 10
        )
        > 0.92
    )


def test_split_leaves_and_skewed_vectors_do_not_affect_results(spark, monkeypatch):
    monkeypatch.setattr("lendscope.llm.neighbours.CELL_VECTORS", 70)
    monkeypatch.setattr("lendscope.llm.neighbours.CELL_QUERIES", 16)
    vectors = np.random.default_rng(2).standard_normal((600, 33)).astype(np.float32)
    vectors[::3] = vectors[0]
    embeddings_df = make_embeddings(spark, vectors)
    neighbours_df = NeighbourIndex(embeddings_df, trees=2, leaf_size=100).search(
        embeddings_df.filter("vec_id % 20 = 0"), 20, leaves=16
    )
    assert check_and_compute_recall(neighbours_df, vectors, 20, 20) == 1


def test_per_tree_search_returns_top_k_across_probed_leaves_with_ties(spark):
    # Small integer components produce many ties between distinct vectors, including at a query's score threshold.
    vectors = np.unique(
        np.random.default_rng(3).integers(1, 4, (500, 7)), axis=0
    ).astype(np.float32)
    embeddings_df = make_embeddings(spark, vectors)
    index = NeighbourIndex(embeddings_df, trees=3, leaf_size=32)
    forest, expected = index._forest.value, []
    for query_id in range(0, len(vectors), 9):
        probed_leaves = list(
            islice(forest.nearest_leaves(vectors[query_id].astype(float)), 7)
        )
        candidate_ids = set(
            np.flatnonzero(
                np.isin(forest.leaves(vectors.astype(float)), probed_leaves).any(axis=1)
            )
        ) - {query_id}
        top_k = sorted(
            (-float(vectors[query_id] @ vectors[vec_id]), vec_id)
            for vec_id in candidate_ids
        )[:5]
        expected += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(top_k, 1)
        ]
    assert (
        sorted(
            index.search(embeddings_df.filter("vec_id % 9 = 0"), 5, leaves=7).collect()
        )
        == expected
    )


def test_ignores_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    invalid_vectors = [None, [], [0, 0], [1, None], [math.nan, 1], [1, -math.inf]]
    ids = [0, 1, 2, 2, 2, None, *range(3, 9)]
    embeddings_df = make_embeddings(
        spark, [[1, 2], [3], [-1, 1], [-1, 1], [-9, 0], [5, 5], *invalid_vectors], ids
    )
    assert sorted(NeighbourIndex(embeddings_df).search(embeddings_df, 5).collect()) == [
        *((0, 1, 1, 3), (0, 2, 2, 1)),
        *((1, 1, 0, 3), (1, 2, 2, -3)),
        *((2, 1, 0, 1), (2, 2, 1, -3)),
    ]


@pytest.mark.parametrize("vectors", [[], [[1.0]]], ids=["none", "one"])
def test_returns_no_rows_without_candidates(spark, vectors):
    assert (
        NeighbourIndex(make_embeddings(spark, vectors))
        .search(make_embeddings(spark, [[1.0]]), 3)
        .collect()
        == []
    )
