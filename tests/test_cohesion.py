from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests import brute_force
from tests.building import (
    path_graph,
    clique,
    make_graph,
    messy_graph,
    cycle_graph,
    read_sample_edges,
    disjoint_cliques,
    star_graph,
    table,
)
from tests.comparing import rows
from tests.traffic import measure_io_bytes
from wedgework.jobs import cohesion
from wedgework.operators import peeling, truss
from wedgework.operators.components import connected_components, triangle_communities
from wedgework.operators.cores import two_core
from wedgework.operators.graph import Graph
from wedgework.operators.truss import k_truss, truss_decomposition


def collect_by_edge(df):
    return {(u, v): value for u, v, value in rows(df)}


def reference_communities(edges):
    triangle_edges = [
        edge for edge, count in brute_force.support(edges).items() if count
    ]
    components = brute_force.components(triangle_edges)
    return sorted(
        (vertex, min(component), len(component))
        for component in components
        for vertex in component
    )


def triangulated_cylinder(length, first):
    """Build a cylinder of 5-vertex rings joined by triangles. Peeling proceeds ring by ring from both ends."""

    def get_vertex_id(ring, position):
        return first + 5 * ring + position % 5

    offsets = [(0, 1), (1, 0), (1, 1)]
    return [
        (
            get_vertex_id(ring, position),
            get_vertex_id(ring + ring_offset, position + position_offset),
        )
        for ring in range(length)
        for position in range(5)
        for ring_offset, position_offset in offsets
    ]


def test_jobs_match_brute_force_on_sample_graph(spark, sample_tables):
    edges = read_sample_edges(sample_tables)

    assert rows(cohesion.two_core_pruning(spark, sample_tables)) == sorted(
        brute_force.two_core(edges)
    )
    assert collect_by_edge(
        cohesion.k_truss(spark, sample_tables)
    ) == brute_force.k_truss(edges, 4)
    assert collect_by_edge(
        cohesion.truss_decomposition(spark, sample_tables)
    ) == brute_force.trussness(edges)
    assert rows(
        cohesion.triangle_communities(spark, sample_tables)
    ) == reference_communities(edges)


def test_two_core_prunes_long_paths_but_keeps_bridges_between_cycles(spark):
    core_edges = (
        cycle_graph([0, 1, 2])
        + path_graph([2, *range(100, 400), 3])
        + cycle_graph([3, 4, 5])
        + cycle_graph(range(10, 60))
    )
    dangling_tree = path_graph([200, *range(1000, 3000)]) + path_graph(
        [1500, *range(3000, 3500)]
    )
    non_core_edges = (
        dangling_tree
        + path_graph(range(5000, 5300))
        + [(7000, 7001)]
        + star_graph(8000, range(8001, 8050))
    )

    assert rows(two_core(make_graph(spark, core_edges + non_core_edges))) == sorted(
        brute_force.simple_edges(core_edges)
    )


def test_two_core_matches_brute_force_with_salting(salting_spark):
    edges = messy_graph(3) + path_graph(range(9003, 9015))
    assert rows(two_core(make_graph(salting_spark, edges))) == sorted(
        brute_force.two_core(edges)
    )


def test_connected_components_match_brute_force_on_long_paths(spark):
    edges = path_graph(range(3000)) + path_graph(range(-2000, -1)) + [(9000, 9001)]
    components_pdf = connected_components(make_graph(spark, edges)).rows.toPandas()
    assert set(
        components_pdf.groupby("component").vertex.agg(frozenset)
    ) == brute_force.components(edges)


def test_communities_are_not_merged_by_non_triangle_edges(salting_spark):
    edges = (
        messy_graph(4)
        + cycle_graph([9003, -7, -8])
        + cycle_graph([-8, -20, -21])
        + cycle_graph(range(-40, -30))
    )
    assert rows(
        triangle_communities(make_graph(salting_spark, edges))
    ) == reference_communities(edges)


def test_truss_decomposition_matches_brute_force_with_salting(salting_spark):
    book_graph = (
        [(-5, -6)] + star_graph(-5, range(-40, -10)) + star_graph(-6, range(-40, -10))
    )
    edges = messy_graph(6, n=30) + clique(range(10_000, 10_011)) + book_graph
    assert collect_by_edge(
        truss_decomposition(make_graph(salting_spark, edges))
    ) == brute_force.trussness(edges)


def test_truss_decomposition_shuffles_triangles_once(shuffling_spark, tmp_path):
    edges = disjoint_cliques(300, 10)
    graph = make_graph(shuffling_spark, edges)
    trussness, n_bytes = measure_io_bytes(
        shuffling_spark, tmp_path, lambda: collect_by_edge(truss_decomposition(graph))
    )
    assert trussness == dict.fromkeys(edges, 10)
    assert n_bytes / len(edges) < 200


def test_k_truss_stays_within_io_budget_on_many_small_cliques(
    shuffling_spark, tmp_path
):
    truss_edges = disjoint_cliques(900, 4)
    graph = make_graph(shuffling_spark, truss_edges + cycle_graph([1, 2, 3]))
    support, n_bytes = measure_io_bytes(
        shuffling_spark, tmp_path, lambda: collect_by_edge(k_truss(graph, 4))
    )
    assert support == dict.fromkeys(truss_edges, 2)
    assert n_bytes / len(truss_edges) < 245


def test_k_truss_handles_cascading_edge_removal_per_group(spark, monkeypatch):
    original_peel, peel_outputs = truss._peel, []
    monkeypatch.setattr(
        truss,
        "_peel",
        lambda *args: peel_outputs.append(original_peel(*args)) or peel_outputs[-1],
    )
    # Disable partition coalescing so the cylinder spans several tasks, as it would in a large graph.
    spark = spark.newSession()
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    graphs = {
        "tube": triangulated_cylinder(1000, first=0) + clique(range(-4, 0)),
        "clique": clique(range(5)),
    }
    edge_rows = [(name, *edge) for name, edges in graphs.items() for edge in edges]
    graph = Graph.from_edge_list(
        table(spark, edge_rows, "g string, src long, dst long"), ["g"]
    )

    assert rows(k_truss(graph, 4)) == [
        *[("clique", *edge, 3) for edge in clique(range(5))],
        *[("tube", *edge, 2) for edge in clique(range(-4, 0))],
    ]
    # Later passes rewrite only the affected `place` groups, so together they write less than two full passes.
    first_pass_size, *later_pass_sizes = (triangles.size for triangles in peel_outputs)
    assert len(later_pass_sizes) > 2 and sum(later_pass_sizes) < 2 * first_pass_size


def test_k_truss_keeps_all_edges_for_k_2_and_rejects_lower_k(spark):
    graph = make_graph(spark, cycle_graph([1, 2, 3]) + [(3, 4)])
    assert collect_by_edge(k_truss(graph, 2)) == {
        (1, 2): 1,
        (1, 3): 1,
        (2, 3): 1,
        (3, 4): 0,
    }
    with pytest.raises(ValueError, match="at least 2"):
        k_truss(graph, 1)


@settings(deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.tuples(st.integers(0, 11), st.integers(0, 11)), min_size=25, max_size=90
    )
)
def test_peeling_full_graph_returns_exact_levels(edges):
    edges += cycle_graph([0, 1, 2])
    trussness = brute_force.trussness(edges)
    edge_ids = {edge: edge_id for edge_id, edge in enumerate(trussness)}
    triangles = [clique(triangle) for triangle in brute_force.triangles(edges)]
    triangle_edge_ids = np.array(
        [[edge_ids[edge] for edge in triangle] for triangle in triangles]
    )

    levels = peeling.peel(
        triangle_edge_ids,
        np.bincount(triangle_edge_ids.ravel()),
        np.full(len(triangle_edge_ids), 99),
    )

    assert list(levels) == [
        min(trussness[edge] for edge in triangle) - 2 for triangle in triangles
    ]


def test_peel_blocks_keeps_each_place_group_in_one_block():
    triangle_rows = [
        (*triangle, group_id, 0, 0, 0, 99)
        for group_id in range(6)
        for triangle in brute_force.triangles(
            clique(range(5 * group_id, 5 * group_id + 5))
        )
    ]
    columns = [*"uvw", "place", *[f"{side}_support" for side in peeling.SIDES], "level"]
    batches = [
        pd.DataFrame(triangle_rows[n : n + 7], columns=columns)
        for n in range(0, len(triangle_rows), 7)
    ]

    blocks = list(peeling.peel_blocks(batches, by=(), block_rows=12))

    assert len(blocks) > 2
    assert list(pd.concat(blocks).level) == [3] * 60
