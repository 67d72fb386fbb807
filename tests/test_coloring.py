from __future__ import annotations

import pytest

from tests.building import HIGHEST, LOWEST, clique, make_graph, table
from tests.comparing import rows
from wedgework.functions.hashing import MAX_PRIME, HashPair, hash_pairs
from wedgework.operators import coloring, estimators
from wedgework.operators.coloring import Coloring
from wedgework.operators.graph import Graph
from wedgework.operators.triangles import count_edges_and_triangles

FAN = [(0, 1), (0, 2), (1, 2), (1, 3), (1, 4), (2, 3), (3, 4)]
STRIP = [(0, 1), (0, 2), (1, 2), (1, 3), (2, 3), (2, 4), (3, 4)]

# Assigns colors 0, 1, 1, 1, 2 to vertices 0 to 4.
STRIP_COLORING = Coloring(3, HashPair(4780, 2043))


def edges(spark, pairs):
    return table(spark, pairs, "u long, v long")


def test_color_estimate_matches_hand_computed_values(spark):
    fan_df = edges(spark, FAN)
    four_coloring = Coloring(4)

    assert rows(coloring.color_vertices(fan_df, four_coloring)) == list(
        enumerate([1, 1, 1, 2, 2])
    )
    assert rows(coloring.triangles_by_color(fan_df, four_coloring)) == [
        (1, 3, 1),
        (2, 1, 0),
    ]
    assert rows(estimators.color_estimate(fan_df, four_coloring)) == [(16,)]


def test_buckets_do_not_depend_on_partitioning(spark):
    bucketed_df = coloring.bucket_edges(edges(spark, FAN).repartition(5), 2).orderBy(
        "u", "v"
    )
    assert [row.bucket for row in bucketed_df.collect()] == [0, 1, 1, 0, 1, 1, 0]


def test_triangles_are_counted_once_across_overlapping_color_triples(spark):
    strip_df = edges(spark, STRIP)
    subgraphs = Graph.of(
        coloring.color_triple_edges(strip_df, STRIP_COLORING),
        coloring.COLOR_TRIPLE_COLUMNS,
    )

    assert rows(
        coloring.triangles_by_color_triple(Graph.of(strip_df), STRIP_COLORING)
    ) == [
        (0, 0, 1, 2, 0),
        (0, 1, 1, 5, 1),
        (0, 1, 2, 4, 0),
        (1, 1, 1, 3, 1),
        (1, 1, 2, 5, 1),
        (1, 2, 2, 2, 0),
    ]
    assert [row[-1] for row in rows(count_edges_and_triangles(subgraphs))] == [
        0,
        2,
        0,
        1,
        2,
        0,
    ]


@pytest.mark.parametrize("prime", [8191, MAX_PRIME])
def test_coloring_does_not_overflow_on_extreme_ids(spark, prime):
    ids = [LOWEST, -1, 0, 2**53 + 1, HIGHEST]
    vertex_coloring = Coloring(1000, HashPair(prime - 1, prime - 2, prime))
    assert rows(
        coloring.color_vertices(edges(spark, clique(ids)), vertex_coloring)
    ) == [(x, ((prime - 1) * x + prime - 2) % prime % 1000) for x in ids]


def test_median_and_partition_estimates_are_exact_with_one_color(spark):
    fan_df = edges(spark, FAN)
    assert rows(estimators.median_color_estimate(fan_df, 1, hash_pairs(4))) == [(3.0,)]
    assert rows(estimators.partition_estimate(fan_df, 1)) == [(3,)]


def test_median_includes_empty_samples_and_averages_middle_values(spark):
    same_color_hash = HashPair(4, 0)
    distinct_color_hash = HashPair(1, 0)
    triangle_df = edges(spark, clique(range(3)))

    def get_median_estimate(pairs):
        return estimators.median_color_estimate(triangle_df, 4, pairs).first().estimate

    assert (
        get_median_estimate([same_color_hash, distinct_color_hash, distinct_color_hash])
        == 0
    )
    assert get_median_estimate([same_color_hash, distinct_color_hash]) == 8


def test_adaptive_estimate_stops_on_convergence(spark):
    # With the identity hash, one triangle is monochromatic with 8 colors and all four are with 4 colors.
    triangles = [(0, 8, 16), (1, 5, 9), (2, 6, 10), (3, 7, 11)]
    edges_df = edges(
        spark, [edge for triangle in triangles for edge in clique(triangle)]
    )
    steps_df = estimators.adaptive_color_estimate(edges_df, [HashPair(1, 0)], colors=32)
    assert rows(steps_df) == [
        (4, 64, True),
        (8, 64, False),
        (16, 0, False),
        (32, 0, False),
    ]


def test_hash_pairs_are_deterministic_and_prefix_stable():
    assert hash_pairs(9)[:7] == hash_pairs(7)
    assert hash_pairs(3, seed=1) == hash_pairs(3, seed=1) != hash_pairs(3, seed=2)


def test_rejects_non_positive_parameters(spark):
    fan_df = edges(spark, FAN)
    with pytest.raises(ValueError, match="colors"):
        Coloring(0)
    with pytest.raises(ValueError, match="buckets"):
        coloring.bucket_edges(fan_df, 0)
    with pytest.raises(ValueError, match="repetitions"):
        estimators.median_color_estimate(fan_df, 2, [])


def test_color_estimate_runs_supports_many_hash_pairs(spark):
    pairs_df = spark.range(12_000).selectExpr(
        "-id AS j", "id + 1 AS a", "id * 8191000000 AS b"
    )
    runs_df = estimators.color_estimate_runs(
        make_graph(spark, [(0, 1), (1, 2), (0, 2)]), 2, pairs_df
    )
    assert rows(runs_df.select("j", "estimate")) == [
        (1 - a, 4 * (a % 8191 % 2 == 2 * a % 8191 % 2 == 0))
        for a in range(12_000, 0, -1)
    ]
