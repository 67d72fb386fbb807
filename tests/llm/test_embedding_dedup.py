from __future__ import annotations

import numpy as np
import pytest

from tests.comparing import rows, run_sql
from tests.llm.corpora import (
    make_embeddings_df,
    reference_component_ids,
    invalid_vectors,
    with_conflicting_columns,
)
from wedgework.llm import jobs
from wedgework.llm.embedding_dedup import embedding_groups


def brute_force_groups(matrix, n_unusable=0):
    normalized = matrix / np.linalg.norm(matrix.astype(float), axis=1, keepdims=True)
    adjacency = np.pad(
        (normalized @ normalized.T >= 0.9) & ~np.eye(len(normalized), dtype=bool),
        (0, n_unusable),
    )
    component_ids = reference_component_ids(
        len(adjacency), zip(*np.nonzero(adjacency), strict=True)
    )
    return [
        (i, adjacency[i].sum(), component_id, component_id == i)
        for i, component_id in enumerate(component_ids)
    ]


def rotate_vectors(rng, vectors, cosine):
    """Rotate each unit vector in a random direction so its cosine similarity to the original is ``cosine``."""
    orthogonal = rng.normal(size=vectors.shape)
    orthogonal -= (orthogonal * vectors).sum(axis=-1, keepdims=True) * vectors
    return cosine * vectors + (1 - cosine**2) ** 0.5 * orthogonal / np.linalg.norm(
        orthogonal, axis=-1, keepdims=True
    )


def random_unit_vectors(rng, n):
    vectors = rng.normal(size=(n, 48))
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def test_handles_clusters_duplicates_chains_and_invalid_rows(either_spark):
    rng = np.random.default_rng(0)
    base_vectors = random_unit_vectors(rng, 100)
    chain = [base_vectors[0]]
    for _ in range(12):
        chain.append(rotate_vectors(rng, chain[-1], 0.93))
    # The cluster's outer vectors meet the similarity threshold with only some of the other members.
    cluster = rotate_vectors(
        rng,
        np.tile(base_vectors[1], (100, 1)),
        np.repeat([[0.99], [0.97], [0.94]], [60, 35, 5], 0),
    )
    matrix = np.vstack(
        [
            base_vectors,
            chain,
            cluster,
            [cluster[0]] * 40,
            [base_vectors[2]] * 3,
            5 * base_vectors[3:4],
            -base_vectors[4:5],
        ]
    )
    matrix = rng.permutation(matrix).astype("f4")
    df = make_embeddings_df(
        either_spark, [*matrix.tolist(), *invalid_vectors(48) * 2, *[[1.0] * 47] * 2]
    )
    null_id_df = df.limit(1).selectExpr("null", "embedding")
    df = with_conflicting_columns(
        df.union(df.limit(5)).union(null_id_df), "vector", "kept"
    )

    expected = brute_force_groups(matrix, n_unusable=14)
    short_vec_id = len(expected)
    expected += [
        (short_vec_id, 1, short_vec_id, True),
        (short_vec_id + 1, 1, short_vec_id, False),
    ]
    assert rows(embedding_groups(df, recall=0.99999, block_size=30)) == expected


def test_groups_only_vectors_of_same_dimension(spark):
    vectors_3d = [[1.0, 0.0, 0.0], [1.0, 0.01, 0.0], [0.0, 1.0, 0.0], [0.0, 0.0, 1.0]]
    vectors_2d = [[1.0, 0.0], [1.0, 0.0], [1.0, 0.01]]

    groups = rows(embedding_groups(make_embeddings_df(spark, vectors_3d + vectors_2d)))

    assert groups[:4] == [
        (0, 1, 0, True),
        (1, 1, 0, False),
        (2, 0, 2, True),
        (3, 0, 3, True),
    ]
    assert groups[4:] == [(4, 2, 4, True), (5, 2, 4, False), (6, 2, 4, False)]


def test_matches_pairs_just_above_threshold_and_none_below(spark):
    rng = np.random.default_rng(1)
    base_vectors = random_unit_vectors(rng, 2000)
    matrix = np.vstack(
        [
            base_vectors,
            rotate_vectors(rng, base_vectors[:1000], 0.900001),
            rotate_vectors(rng, base_vectors[1000:], 0.899999),
        ]
    )

    n_links = [
        row[1]
        for row in rows(
            embedding_groups(
                make_embeddings_df(spark, (matrix * 1e200).tolist(), "double")
            )
        )
    ]

    assert sum(n_links[:1000]) >= 995 and sum(n_links[1000:2000]) == 0


def test_large_cluster_avoids_pairwise_comparison(spark):
    n = 60_000
    noise = "transform(sequence(1, 8), i -> 1 + hash(id, i) / 5e10)"
    groups_df = embedding_groups(
        spark.range(n).selectExpr("id AS vec_id", f"{noise} AS embedding")
    )
    assert rows(groups_df.groupBy("n_links", "component_id").count()) == [(n - 1, 0, n)]


def test_matches_brute_force_on_sample_embeddings(spark, sample_tables):
    matrix = np.array(
        run_sql("FROM embeddings ORDER BY vec_id", sample_tables)[
            "embedding"
        ].to_pylist()
    )
    result_df = jobs.embedding_duplicates(spark, sample_tables)

    assert [dtype for _, dtype in result_df.dtypes] == [
        "bigint",
        "bigint",
        "bigint",
        "boolean",
    ]
    assert rows(result_df) == brute_force_groups(matrix)


@pytest.mark.parametrize("vectors", [[], [None]], ids=["empty", "nothing usable"])
def test_handles_input_without_valid_vectors(spark, vectors):
    assert rows(embedding_groups(make_embeddings_df(spark, vectors))) == [
        (0, 0, 0, True)
    ] * len(vectors)
