from __future__ import annotations

import os

import numpy as np
import pytest

from tests.comparing import rows, run_sql
from tests.llm.corpora import (
    make_embeddings_df,
    invalid_vectors,
    with_conflicting_columns,
)
from wedgework.llm import jobs, multi_index
from wedgework.llm.multi_index import MultiIndex


def brute_force_knn(matrix, query_ids, k):
    neighbors = []
    for query_id in query_ids:
        scores = (matrix.astype(float) * matrix[query_id].astype(float)).sum(axis=1)
        ranked_ids = sorted(
            set(range(len(matrix))) - {query_id}, key=lambda i: (-scores[i], i)
        )
        neighbors += [
            (query_id, rank, i, pytest.approx(scores[i], 1e-12))
            for rank, i in enumerate(ranked_ids[:k], 1)
        ]
    return neighbors


def recall(actual, expected):
    return len(
        {(row[0], row[2]) for row in actual} & {(row[0], row[2]) for row in expected}
    ) / len(expected)


def test_recall_and_scores_on_sample_embeddings(spark):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    matrix = np.array(
        run_sql("FROM embeddings ORDER BY vec_id", data_dir)["embedding"].to_pylist()
    )
    result_df = jobs.nearest_neighbors(spark, data_dir)
    actual = rows(result_df)
    expected = brute_force_knn(matrix, range(0, len(matrix), 20), 20)

    assert result_df.dtypes == [
        ("query_id", "bigint"),
        ("rank", "int"),
        ("vec_id", "bigint"),
        ("score", "double"),
    ]
    assert [row[:2] for row in actual] == [row[:2] for row in expected]
    assert actual == sorted(actual, key=lambda row: (row[0], -row[3], row[2]))
    assert all(
        score == pytest.approx(matrix[query_id] @ matrix[vec_id], 1e-12)
        for query_id, _, vec_id, score in actual
    )
    assert recall(actual, expected) >= 0.9


def test_clustered_vectors_with_varying_norms_need_low_search_depth(spark, caplog):
    rng = np.random.default_rng(0)
    centers = rng.normal(size=(40, 16))[rng.integers(40, size=6000)]
    matrix = (
        (centers + rng.normal(0, 0.2, (6000, 16))) * rng.uniform(0.7, 1.3, (6000, 1))
    ).astype("f4")
    df = make_embeddings_df(spark, matrix.tolist())

    with caplog.at_level("INFO", multi_index.__name__):
        actual = rows(
            MultiIndex(df, max_shard_size=500).search(
                df.filter("vec_id % 15 = 0"), 10, n_trials=100
            )
        )

    assert recall(actual, brute_force_knn(matrix, range(0, 6000, 15), 10)) >= 0.9
    (depth,) = [
        record.args[0]
        for record in caplog.records
        if record.name == multi_index.__name__
    ]
    assert depth < 6000 / 4


def test_handles_skewed_cell_ties_and_invalid_rows(salting_spark, monkeypatch):
    monkeypatch.setattr(multi_index, "_QUERIES_PER_TILE", 16)
    matrix = np.random.default_rng(1).normal(size=(300, 7)).astype("f4")
    matrix[::3] = 3 * matrix[0]
    df = make_embeddings_df(
        salting_spark, [*matrix.tolist(), *invalid_vectors(7), [1.0] * 6]
    )
    null_id_df = df.limit(1).selectExpr("null", "embedding")
    df = with_conflicting_columns(
        df.union(df.limit(5)).union(null_id_df), "vector", "cell"
    )
    index = MultiIndex(df, max_shard_size=32)
    queries_df = df.filter("vec_id % 4 = 0 OR vec_id >= 300")

    expected = brute_force_knn(matrix, range(0, 300, 4), 5)
    assert rows(index.exact_search(queries_df, 5)) == expected
    assert rows(index.search(queries_df, 5, recall=1)) == expected


def test_queries_return_neighbors_of_same_dimension(spark):
    rng = np.random.default_rng(2)
    vectors_4d, vectors_3d = (
        rng.normal(size=shape).astype("f4") for shape in [(6, 4), (4, 3)]
    )
    df = make_embeddings_df(spark, [*vectors_4d.tolist(), *vectors_3d.tolist()])
    index = MultiIndex(df)

    expected = brute_force_knn(vectors_4d, range(6), 2)
    expected += [
        (query_id + 6, rank, vec_id + 6, score)
        for query_id, rank, vec_id, score in brute_force_knn(vectors_3d, range(4), 2)
    ]
    assert rows(index.exact_search(df, 2)) == expected
    assert rows(index.search(df, 2)) == expected


@pytest.mark.parametrize("n", [0, 1, 3])
def test_handles_index_with_fewer_than_k_vectors(spark, n):
    matrix = np.array([[1.0], [-2.0], [0.5]])[:n]
    df = make_embeddings_df(spark, matrix.tolist())
    assert rows(MultiIndex(df).search(df, 20)) == brute_force_knn(matrix, range(n), 20)
