"""Tests for multi-index nearest-neighbour search against a brute-force reference."""

import math

import numpy as np
import pytest

from tallyforge.llm import multi_index
from tallyforge.llm.multi_index import Codebooks, MultiIndex
from tallyforge.llm.queries import nearest_vectors
from tallyforge.sources.local import create_local_df
from tests.llm.corpora import table, with_clashing_columns
from tests.support import collect_sorted_rows

VECTOR_SCHEMA = "vec_id long, embedding array<double>"


def recall_at_k(results, vectors, k):
    """Return recall@k against brute force, asserting that scores are exact and correctly ranked."""
    ids = np.array([*vectors])
    matrix = np.array([*vectors.values()])
    hits = []
    for query_id in ids[ids % 20 == 0]:
        scores = dict(zip(ids, (matrix * vectors[query_id]).sum(axis=1)))
        nearest_ids = sorted(
            set(ids) - {query_id}, key=lambda vec_id: (-scores[vec_id], vec_id)
        )[:k]
        query_results = sorted(row for row in results if row.query_id == query_id)
        assert [row.rank for row in query_results] == list(range(1, k + 1))
        assert query_results == sorted(
            query_results, key=lambda row: (-row.score, row.vec_id)
        )
        assert [row.score for row in query_results] == pytest.approx(
            [scores[row.vec_id] for row in query_results]
        )
        hits += [row.vec_id in nearest_ids for row in query_results]
    return np.mean(hits)


def test_walk_visits_every_cell_by_descending_inner_product():
    rng = np.random.default_rng(0)
    front_centroids = rng.normal(size=(7, 3))
    back_centroids = rng.normal(size=(7, 2))
    query = rng.normal(size=5)
    cell_scores = np.add.outer(front_centroids @ query[:3], back_centroids @ query[3:])
    assert (
        list(Codebooks(front_centroids, back_centroids).walk(query))
        == np.argsort(-cell_scores, axis=None).tolist()
    )


def test_recall_on_sample_vectors(spark, medium_dir):
    vectors = {
        row["vec_id"]: row["embedding"] for row in table(medium_dir, "embeddings")
    }
    assert recall_at_k(nearest_vectors(spark, medium_dir).collect(), vectors, 20) >= 0.9


def test_clustered_vectors_need_few_probes_and_hot_cell_is_split(
    spark, monkeypatch, reported
):
    monkeypatch.setattr(multi_index, "SHARD_VALUES", 16 * 150)
    rng = np.random.default_rng(1)
    points = rng.normal(size=(60, 16))[rng.integers(60, size=3000)]
    points += 0.1 * rng.normal(size=points.shape)
    points[1::5] = points[20]
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    vectors = dict(enumerate(points.tolist()))
    vectors_df = create_local_df(spark, vectors.items(), VECTOR_SCHEMA)
    index = MultiIndex.build(vectors_df, sample_size=1000)
    results = index.search(
        vectors_df.filter("vec_id % 20 = 0"), k=5, probes=75
    ).collect()
    assert index.sizes.sum() == 3000 and recall_at_k(results, vectors, 5) >= 0.9
    assert [row.vec_id for row in sorted(results) if row.query_id == 20] == [
        1,
        6,
        11,
        16,
        21,
    ]
    assert reported.records[-1].args[1] < 600


def test_handles_edge_case_rows_and_empty_input(spark):
    valid_rows = [
        (0, [1.0, 0, 0]),
        (3, [2.0, 1, 0]),
        (2, [2.0, 0, 1]),
        (9, [-1.0, 0, 0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, 0, 0],
        [1.0, None, 0],
        [math.nan, 1, 1],
        [-math.inf, 1, 1],
        [1.0],
    ]
    rows = [
        *valid_rows,
        valid_rows[1],
        (3, [5.0, 0, 0]),
        (None, [9.0, 0, 0]),
        *enumerate(invalid_vectors, 20),
    ]
    vectors_df = with_clashing_columns(create_local_df(spark, rows, VECTOR_SCHEMA))
    queries_df = vectors_df.filter("vec_id = 0 OR vec_id >= 20")
    results_df = MultiIndex.build(vectors_df).search(queries_df, k=20)
    assert collect_sorted_rows(results_df) == [
        (0, 1, 2, 2.0),
        (0, 2, 3, 2.0),
        (0, 3, 9, -1.0),
    ]
    assert (
        MultiIndex.build(vectors_df.limit(0)).search(queries_df, k=20).collect() == []
    )
