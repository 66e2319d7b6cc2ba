"""Test nearest neighbour search against a brute-force reference."""

import math

import numpy as np
import pytest

from railcast.llm import queries
from railcast.llm.neighbours import (
    IndexSettings,
    find_nearest_neighbours,
    compute_recall,
)
from railcast.llm.projected_search import PointIndex, Projection, chi_squared_quantile
from tests.comparison import collect_sorted
from tests.llm.corpus import read_stored_rows, with_conflicting_columns


def make_embeddings_df(spark, rows):
    return with_conflicting_columns(
        spark.createDataFrame(list(rows), "vec_id long, embedding array<float>")
    )


def brute_force_knn(rows: list[tuple], k: int, stride: int) -> list[tuple]:
    ids = np.array([row[0] for row in rows])
    vectors = np.array([row[1] for row in rows], np.float32).astype(float)
    expected = []
    for query_id, query in zip(ids[ids % stride == 0], vectors[ids % stride == 0]):
        scores = (vectors * query).sum(axis=1)
        nearest = [row for row in np.lexsort((ids, -scores)) if ids[row] != query_id][
            :k
        ]
        expected += [
            (query_id, rank, ids[row], scores[row])
            for rank, row in enumerate(nearest, start=1)
        ]
    return sorted(expected)


def make_clustered_vectors(n_rows: int, dimensions: int) -> np.ndarray:
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(40, dimensions))[rng.integers(0, 40, n_rows)]
    vectors += 0.1 * rng.normal(size=vectors.shape)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def test_job_reaches_90_percent_recall_with_exact_scores(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    actual = collect_sorted(queries.similar_embeddings(spark, data_dir))
    expected = brute_force_knn(
        read_stored_rows(data_dir, "embeddings", "vec_id", "embedding"), 20, stride=20
    )
    assert [row[:2] for row in actual] == [row[:2] for row in expected]
    exact_matches = {
        (query_id, vec_id, score) for query_id, _, vec_id, score in expected
    }
    assert sum(
        (query_id, vec_id, score) in exact_matches
        for query_id, _, vec_id, score in actual
    ) >= 0.9 * len(expected)


def test_multi_cell_search_handles_skew_and_varying_norms(spark):
    vectors = make_clustered_vectors(900, 16) * np.random.default_rng(1).uniform(
        0.5, 2, (900, 1)
    )
    vectors[::3] = 2 * vectors[0] / np.linalg.norm(vectors[0])
    rows = list(enumerate(vectors.tolist()))
    embeddings_df = make_embeddings_df(spark, rows)

    def search(confidence: float):
        settings = IndexSettings(
            confidence=confidence, block_values=16 * 40, sample_rows=200
        )
        return find_nearest_neighbours(
            embeddings_df, embeddings_df.filter("vec_id % 4 = 0"), 5, settings
        )

    exact_df = search(1)
    assert collect_sorted(exact_df) == brute_force_knn(rows, 5, stride=4)
    assert compute_recall(search(0.95), exact_df) >= 0.9


def test_early_stopping_prunes_most_candidates_in_clustered_data():
    vectors = make_clustered_vectors(20_000, 32)
    ids = np.arange(20_000)
    index = PointIndex(
        Projection.draw(32, 8, 1.0, confidence=0.95, seed=0), ids, vectors
    )
    result = index.search(ids[:100], vectors[:100], np.full(100, -np.inf), 10)
    nearest = np.argsort(-vectors[:100] @ vectors.T, axis=1)[:, 1:11]
    assert (
        np.mean(
            [
                vec_id in nearest[query]
                for query, vec_id in zip(result.query, result.vec_id)
            ]
        )
        >= 0.95
    )
    assert index.n_verified < 0.2 * 100 * 20_000


def test_skips_invalid_rows_and_returns_all_candidates_when_fewer_than_k(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
    ]
    rows = [
        (0, [1.0, 2.0]),
        (0, [1.0, 2.0]),
        (1, [-3.0]),
        (2, [1.0, 0.0, 5.0]),
        (3, [1.0]),
        (None, [9.0, 9.0]),
    ]
    embeddings_df = make_embeddings_df(
        spark, [*rows, *enumerate(invalid_vectors, start=10)]
    )
    query_df = embeddings_df.filter("vec_id = 0 OR vec_id >= 10").union(
        make_embeddings_df(spark, [(7, [0.0, 0.0, 0.0, 1.0])])
    )
    assert collect_sorted(find_nearest_neighbours(embeddings_df, query_df, 20)) == [
        (0, 1, 2, 1.0),
        (0, 2, 3, 1.0),
        (0, 3, 1, -3.0),
        *[(7, vec_id + 1, vec_id, 0.0) for vec_id in range(4)],
    ]


def test_empty_tables(spark):
    embeddings_df = make_embeddings_df(spark, [(0, [1.0])])
    assert find_nearest_neighbours(embeddings_df.limit(0), embeddings_df, 3).isEmpty()
    assert find_nearest_neighbours(embeddings_df, embeddings_df.limit(0), 3).isEmpty()


@pytest.mark.parametrize(
    ("freedom", "quantile"), [(1, 3.841), (2, 5.991), (7, 14.067), (8, 15.507)]
)
def test_chi_squared_quantiles(freedom, quantile):
    assert chi_squared_quantile(0.95, freedom) == pytest.approx(quantile, abs=1e-3)
