from __future__ import annotations

from collections import Counter
from math import comb

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import size

from tests import brute_force
from tests.building import (
    path_graph,
    clique,
    make_graph,
    messy_graph,
    cycle_graph,
    disjoint_cliques,
    star_graph,
    table,
)
from tests.comparing import rows
from tests.traffic import measure_io_bytes
from wedgework.operators import triangles
from wedgework.operators.clustering import score_triangle_outliers
from wedgework.operators.graph import Graph, adjacency_blocks
from wedgework.operators.increments import find_new_triangles
from wedgework.plans.scratch import SizedTable


@pytest.mark.parametrize(
    ("edges", "expected"),
    [
        pytest.param(
            [(0, 1), (1, 0), (0, 1), (1, 2), (0, 2), (2, 2)], 1, id="repeats and a loop"
        ),
        pytest.param(
            path_graph(range(9)) + star_graph(20, range(21, 30)), 0, id="forest"
        ),
        pytest.param(
            [(u, v) for u in range(4) for v in range(4, 9)], 0, id="bipartite"
        ),
        pytest.param(clique(range(-6, 6)), comb(12, 3), id="clique"),
        pytest.param(
            cycle_graph(range(1, 30_001)) + star_graph(0, range(1, 30_001)),
            30_000,
            id="wheel",
        ),
    ],
)
def test_triangle_count_on_known_graphs(spark, edges, expected):
    assert rows(triangles.triangle_count(make_graph(spark, edges))) == [(expected,)]


def test_triangle_listing_and_local_counts_match_brute_force(either_spark):
    edges = messy_graph(5)
    graph = make_graph(either_spark, edges)
    expected = brute_force.triangles(edges)
    counts_by_vertex = Counter(vertex for triangle in expected for vertex in triangle)

    assert rows(triangles.list_triangles(graph)) == sorted(expected)
    assert {
        (u, v): n for u, v, n in rows(triangles.edge_support(graph))
    } == brute_force.support(edges)
    assert rows(triangles.vertex_triangles(graph)) == sorted(
        (vertex, len(neighbors), counts_by_vertex[vertex])
        for vertex, neighbors in brute_force.neighbor_sets(edges).items()
    )


def test_triangle_listing_on_large_dense_graph(salting_spark):
    edges = [(u, v) for u, v in clique(range(60)) if (u * v + u) % 5] + star_graph(
        -1, range(0, 60, 7)
    )
    graph = make_graph(salting_spark, edges)
    assert graph.size >= 16 * graph.degrees.size
    assert rows(triangles.list_triangles(graph)) == sorted(brute_force.triangles(edges))


@pytest.mark.parametrize("n_colors", [2, 8, 11])
def test_tiling_finds_each_triangle_once_per_group(spark, monkeypatch, n_colors):
    monkeypatch.setattr(triangles, "_tile_colors", lambda graph: n_colors)
    graphs = {"a": messy_graph(1), "b": clique(range(-15, 15))}
    edge_rows = [(name, *edge) for name, edges in graphs.items() for edge in edges]
    graph = Graph.from_edge_list(
        table(spark, edge_rows, "g string, src long, dst long"), ["g"]
    )
    assert rows(triangles.list_triangles(graph)) == sorted(
        (name, *triangle)
        for name, edges in graphs.items()
        for triangle in brute_force.triangles(edges)
    )


def test_hub_forward_adjacency_list_is_bounded_when_only_high_degrees_are_broadcast(
    shuffling_spark,
):
    graph = make_graph(
        shuffling_spark, cycle_graph(range(1, 2001)) + star_graph(0, range(1, 2001))
    )
    assert (
        triangles.forward_adjacency_lists(graph).agg(F.max(size("heads"))).first()[0]
        == 3
    )
    assert rows(triangles.triangle_count(graph)) == [(2000,)]


def test_groups_are_separate_graphs(either_spark):
    graphs = {
        "a": messy_graph(1),
        "b": messy_graph(2),
        "open": [(1, 2), (2, 3)],
        "rest": [(1, 3)],
    }
    edge_rows = [(name, *edge) for name, edges in graphs.items() for edge in edges]
    graph = Graph.from_edge_list(
        table(either_spark, edge_rows, "g string, src long, dst long"), ["g"]
    )

    assert rows(triangles.count_edges_and_triangles(graph)) == [
        (name, len(brute_force.simple_edges(edges)), len(brute_force.triangles(edges)))
        for name, edges in graphs.items()
    ]


def test_hub_forward_adjacency_list_is_bounded(spark):
    graph = make_graph(
        spark, cycle_graph(range(1, 2001)) + star_graph(0, range(1, 2001))
    )
    assert (
        triangles.forward_adjacency_lists(graph).agg(F.max(size("heads"))).first()[0]
        == 3
    )


def test_adjacency_blocks_split_hub_without_losing_neighbors(salting_spark):
    edges = star_graph(0, range(1, 101)) + [(1, 2)]
    blocks = adjacency_blocks(make_graph(salting_spark, edges)).collect()

    assert max(len(block.neighbors) for block in blocks) <= 12
    for vertex, expected_neighbors in brute_force.neighbor_sets(edges).items():
        actual_neighbors = [
            n for block in blocks if block.vertex == vertex for n in block.neighbors
        ]
        assert sorted(actual_neighbors) == sorted(expected_neighbors)


def test_new_triangles_are_found_once_with_latest_edge_arrival_time(either_spark):
    edges = sorted(brute_force.simple_edges(messy_graph(7)))
    arrival_times = {edge: n % 3 for n, edge in enumerate(edges[::4])}
    existing_edges = table(
        either_spark, [e for e in edges if e not in arrival_times], "u long, v long"
    )
    new_edges = table(
        either_spark,
        [(*e, t) for e, t in arrival_times.items()],
        "u long, v long, t long",
    )

    triangles_df = find_new_triangles(
        existing_edges, SizedTable(new_edges, len(arrival_times)), arrival="t"
    )

    closed_at = {
        triangle: max(arrival_times.get(edge, -1) for edge in clique(triangle))
        for triangle in brute_force.triangles(edges)
    }
    assert sorted(
        (tuple(sorted(row[:3])), row.closed_at) for row in triangles_df.collect()
    ) == sorted((triangle, time) for triangle, time in closed_at.items() if time >= 0)


def test_find_new_triangles_avoids_full_search_of_existing_graph(
    shuffling_spark, tmp_path
):
    edges = disjoint_cliques(600, 10)
    stride = comb(10, 2)
    existing_edges = table(
        shuffling_spark,
        [edge for n, edge in enumerate(edges) if n % stride],
        "u long, v long",
    )
    new_edges = SizedTable(
        table(shuffling_spark, edges[::stride], "u long, v long"), 600
    )

    result, n_bytes = measure_io_bytes(
        shuffling_spark,
        tmp_path,
        lambda: rows(find_new_triangles(existing_edges, new_edges)),
    )

    assert len(result) == len({frozenset(row[:3]) for row in result}) == 600 * 8
    assert n_bytes / len(edges) < 35


def test_outlier_fit_is_constant_when_all_degrees_are_equal(spark):
    scores = score_triangle_outliers(
        make_graph(spark, cycle_graph([1, 2, 3]) + cycle_graph(range(4, 10)))
    ).collect()
    assert [row.fitted for row in scores] == pytest.approx([2 ** (1 / 3)] * 9)
