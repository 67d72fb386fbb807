"""Compute the 2-core of a graph by pruning dangling trees and paths."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, col, count, count_if, when

from wedgework.operators.components import connected_components
from wedgework.operators.graph import Graph, arcs
from wedgework.plans.joins import lookup, sized
from wedgework.plans.scratch import (
    MaterializedTable,
    ScratchScope,
    SizedTable,
    materialize,
)

# Leaf layers pruned per pass. Dangling trees in social and web graphs are rarely deeper.
_LAYERS_PER_PASS = 8


def two_core(graph: Graph) -> DataFrame:
    """Return the edges of the largest subgraph in which every vertex has at least two neighbors.

    The 2-core contains every triangle. Each pass prunes a few layers of leaves and, if leaves
    remain, removes every dangling path regardless of its length. This at least halves the number of
    leaves, so the number of passes is logarithmic.
    """
    by = graph.by
    with ScratchScope() as scratch:
        while True:
            remaining = _prune_leaves(graph)
            if not remaining.metrics["n_leaves"]:
                return graph.join_both_ends(remaining, "semi").select(*by, "u", "v")
            edges = materialize(
                graph.join_both_ends(_remove_dangling_paths(graph, remaining), "semi")
            )
            scratch.sweep(edges)
            graph = Graph(edges, by)


def _prune_leaves(graph: Graph) -> MaterializedTable:
    """Prune several layers of leaves and return ``vertex, degree`` for the remaining vertices.

    Each vertex tracks the XOR of its neighbors' ids, which for a leaf is its only neighbor. A leaf
    can therefore emit an update that removes it from that neighbor without rescanning the edges.
    """
    keys = [*graph.by, "vertex"]
    vertices = (
        arcs(graph.edges, graph.by)
        .groupBy(keys)
        .agg(count("*").alias("degree"), bit_xor("neighbor").alias("neighbors"))
    )
    is_leaf = col("degree") == 1
    leaf_updates = {
        "vertex": when(is_leaf, col("neighbors")).otherwise(col("vertex")),
        "degree": when(is_leaf, -1).otherwise(col("degree")),
        "neighbors": when(is_leaf, col("vertex")).otherwise(col("neighbors")),
    }
    agg_exprs = [
        F.sum("degree").alias("degree"),
        bit_xor("neighbors").alias("neighbors"),
    ]
    for _ in range(_LAYERS_PER_PASS):
        vertices = (
            vertices.withColumns(leaf_updates)
            .groupBy(keys)
            .agg(*agg_exprs)
            .filter("degree > 0")
        )
    return materialize(vertices.drop("neighbors"), n_leaves=count_if(is_leaf))


def _remove_dangling_paths(
    graph: Graph, vertices: MaterializedTable
) -> MaterializedTable:
    """Return ``vertices`` without the leaves and the paths of degree-2 vertices that end in a leaf."""
    by = graph.by
    keys = [*by, "vertex"]
    path_vertices = SizedTable(vertices.rows.filter("degree <= 2"), vertices.size)
    paths = connected_components(
        Graph.of(graph.join_both_ends(path_vertices, "semi"), by)
    )
    paths = materialize(paths.rows)
    leaves = vertices.rows.filter("degree = 1")
    dangling_paths = paths.rows.join(leaves, keys, "semi").select(*by, "component")
    dangling_paths = sized(dangling_paths, at_most=vertices.metrics["n_leaves"])
    dangling_vertices = lookup(paths.rows, dangling_paths, [*by, "component"], "semi")
    return materialize(
        vertices.rows.filter("degree > 1").join(dangling_vertices, keys, "anti")
    )
