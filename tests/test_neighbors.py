from __future__ import annotations

import random

import pytest

from tests import brute_force
from tests.building import (
    HIGHEST,
    LOWEST,
    make_graph,
    messy_graph,
    cycle_graph,
    disjoint_cliques,
    star_graph,
    table,
)
from tests.comparing import rows
from tests.traffic import measure_rows_read
from wedgework.operators.graph import Graph
from wedgework.operators.neighbors import (
    common_neighbors_for_requests,
    triangle_closing_pairs,
)


def make_overlapping_hubs(seed):
    """Build hubs of varying degree with shared neighbors, so pairs fall on both sides of any threshold."""
    rng = random.Random(seed)
    neighbor_pool = range(20_000, 20_040)
    degrees = [3, 4, 5, 7, 8, 9, 15, 16, 17, 24, 31, 33, 40]
    return [
        edge
        for hub, degree in enumerate(degrees * 2, start=30_000)
        for edge in star_graph(
            hub, rng.sample(neighbor_pool[: degree + degree // 3], degree)
        )
    ]


def test_common_neighbors_match_brute_force(either_spark):
    edges = messy_graph(8)
    neighbors = brute_force.neighbor_sets(edges)
    vertices = [
        *sorted(neighbors, key=lambda vertex: -len(neighbors[vertex]))[:12],
        9003,
        555_555,
        None,
    ]
    pairs = [(src, dst) for src in vertices for dst in vertices] + [
        (vertices[0], vertices[1])
    ] * 100
    requests_df = table(
        either_spark,
        [(n, *p) for n, p in enumerate(pairs)],
        "n int, src long, dst long",
    )

    result_df = common_neighbors_for_requests(
        make_graph(either_spark, edges), requests_df
    )

    assert rows(result_df.select("n", "common_neighbors", "is_edge")) == [
        (
            n,
            len(neighbors.get(src, set()) & neighbors.get(dst, set())),
            dst in neighbors.get(src, ()),
        )
        for n, (src, dst) in enumerate(pairs)
        if None not in (src, dst) and src != dst
    ]


@pytest.mark.parametrize(("min_common", "min_share"), [(3, 0.5), (1, 0.3)])
def test_closing_pairs_match_brute_force(either_spark, min_common, min_share):
    edges = messy_graph(9) + make_overlapping_hubs(min_common)
    expected = brute_force.closure_candidates(edges, min_common, min_share)

    assert len(expected) > 100
    assert (
        rows(
            triangle_closing_pairs(
                make_graph(either_spark, edges), min_common, min_share
            )
        )
        == expected
    )


def test_closing_pairs_do_not_enumerate_hub_neighbor_pairs(spark):
    # Enumerating all neighbor pairs would generate 800 million candidates and hang this test.
    neighbors = range(10, 40_010)
    edges = (
        star_graph(0, neighbors)
        + star_graph(1, neighbors)
        + [(n, -n) for n in neighbors]
    )
    assert rows(triangle_closing_pairs(make_graph(spark, edges))) == [
        (0, 1, 40_000, 40_000)
    ]


@pytest.mark.parametrize("session", ["spark", "shuffling_spark"])
def test_small_candidate_set_is_counted_in_one_edge_scan(request, tmp_path, session):
    spark = request.getfixturevalue(session)
    graph = make_graph(
        spark,
        cycle_graph(range(100, 5_100))
        + star_graph(0, [2, 3, 4])
        + star_graph(1, [2, 3, 4]),
    )

    actual, n_rows = measure_rows_read(
        spark, tmp_path, lambda: rows(triangle_closing_pairs(graph))
    )

    assert actual == [(0, 1, 3, 3)]
    # The cycle's edges are scanned to compute degrees, to rank neighbors, and then only once more.
    assert n_rows / graph.size < 3.5


def test_existing_edges_are_filtered_from_candidates_only_once(
    shuffling_spark, tmp_path
):
    missing_edge, *edges = disjoint_cliques(300, 6)
    graph = make_graph(shuffling_spark, edges)

    actual, n_rows = measure_rows_read(
        shuffling_spark, tmp_path, lambda: rows(triangle_closing_pairs(graph))
    )

    assert actual == [(*missing_edge, 4, 4)]
    # Rows read per edge: 4 edge, 3 candidate, 2.4 prefix and 0.8 degree rows. A rescan would exceed the limit.
    assert n_rows / graph.size < 11


def test_localized_closing_pairs_are_exact_per_graph_with_edge_case_rows(either_spark):
    shared_neighbor_edges = star_graph(LOWEST, range(-9, -4)) + star_graph(
        HIGHEST, range(-9, -5)
    )
    subgraphs = {
        "a": messy_graph(9) + make_overlapping_hubs(3),
        "b": make_overlapping_hubs(4)
        + shared_neighbor_edges * 2
        + [(LOWEST, None), (-9, -9), (-9, LOWEST)],
    }
    filler_edges = cycle_graph(range(50_000, 51_000))
    edge_rows = [
        (name, *edge)
        for name, subgraph in subgraphs.items()
        for edge in subgraph + filler_edges
    ]
    graph = Graph.from_edge_list(
        table(either_spark, edge_rows, "name string, src long, dst long"), ["name"]
    )

    assert rows(triangle_closing_pairs(graph)) == [
        (name, *pair)
        for name in subgraphs
        for pair in brute_force.closure_candidates(subgraphs[name], 3, 0.5)
    ]


@pytest.mark.parametrize(
    "edges", [[], [(1, 1), (1, None), (None, None)], cycle_graph(range(9))]
)
def test_graph_without_candidates_has_no_closing_pairs(spark, edges):
    assert rows(triangle_closing_pairs(make_graph(spark, edges))) == []
