from __future__ import annotations

import random
from itertools import permutations
from math import comb

from tests import brute_force
from tests.building import (
    HIGHEST,
    LOWEST,
    clique,
    make_graph,
    disjoint_cliques,
    star_graph,
)
from tests.comparing import rows
from tests.traffic import measure_io_bytes
from wedgework.cli import main
from wedgework.operators.motifs import count_four_vertex_motifs

# Edge lists of the star, path, tailed triangle, 4-cycle, diamond and clique motifs on vertices 0 to 3.
MOTIF_PATTERNS = [
    "01 02 03",
    "01 12 23",
    "01 02 12 23",
    "01 12 23 03",
    "01 02 12 13 23",
    "01 02 03 12 13 23",
]


def brute_force_motif_counts(edges):
    edges, counts = brute_force.simple_edges(edges), []
    for pattern in MOTIF_PATTERNS:
        candidate_subgraphs = {
            frozenset(
                tuple(sorted(vertices[int(endpoint)] for endpoint in edge))
                for edge in pattern.split()
            )
            for vertices in permutations(brute_force.neighbor_sets(edges), 4)
        }
        counts.append(sum(subgraph <= edges for subgraph in candidate_subgraphs))
    return tuple(counts)


def test_motif_counts_match_brute_force(either_spark):
    edges = random.Random(4).sample(clique([LOWEST, HIGHEST, *range(-2, 6)]), 30) + [
        (0, 77),
        (3, 3),
        (None, 1),
    ]
    assert rows(count_four_vertex_motifs(make_graph(either_spark, edges))) == [
        brute_force_motif_counts(edges)
    ]


def test_motif_counts_do_not_enumerate_hub_neighbor_pairs(spark):
    n = 100_000
    book_graph_edges = [(-1, -2), *star_graph(-1, range(n)), *star_graph(-2, range(n))]
    expected = (
        2 * comb(n + 1, 3),
        3 * n * (n - 1),
        2 * n * (n - 1),
        comb(n, 2),
        comb(n, 2),
        0,
    )
    assert rows(count_four_vertex_motifs(make_graph(spark, book_graph_edges))) == [
        expected
    ]


def test_motif_counts_on_large_dense_graph(shuffling_spark):
    expected = tuple(comb(100, 4) * n for n in (4, 12, 12, 3, 6, 1))
    assert rows(
        count_four_vertex_motifs(make_graph(shuffling_spark, clique(range(100))))
    ) == [expected]


def test_motif_counts_enumerate_triangles_only_once(shuffling_spark, tmp_path):
    edges = disjoint_cliques(600, 10)
    graph = make_graph(shuffling_spark, edges)
    counts, n_bytes = measure_io_bytes(
        shuffling_spark, tmp_path, lambda: rows(count_four_vertex_motifs(graph))
    )
    assert counts == [tuple(600 * comb(10, 4) * n for n in (4, 12, 12, 3, 6, 1))]
    assert n_bytes / len(edges) < 250


def test_motifs_command_writes_counts_for_edge_file(spark, tmp_path, path):
    (tmp_path / "four").write_text("".join(f"{u},{v}\n" for u, v in clique(range(4))))
    assert main(["motifs", str(tmp_path / "four"), "--output", path]) == 0
    assert rows(spark.read.parquet(path)) == [("four", 4, 12, 12, 3, 6, 1)]
