"""Group linked near duplicates into connected components."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from wedgework.operators.components import connected_components
from wedgework.operators.graph import Graph
from wedgework.plans.joins import with_join_hint, lookup, sized
from wedgework.plans.scratch import MaterializedTable, ScratchScope, materialize


def union_components(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Run union-find in place, so that ``roots`` maps each index to the smallest index in its component.

    This lets a task emit one root per member instead of every link; dense groups have far more links.
    """
    while (roots_differ := roots[left] != roots[right]).any():
        left = roots[left[roots_differ]]
        right = roots[right[roots_differ]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents


def duplicate_groups(vertices: DataFrame, links: DataFrame) -> MaterializedTable:
    """Return ``vertex, component_id`` for each vertex that has exact duplicates or a link.

    ``vertices`` has one ``vertex, first_id, n_rows`` row per set of identical rows, and ``links`` is a
    ``src, dst`` edge list. ``component_id`` is the smallest id in the component. Singletons are omitted.
    """
    with ScratchScope() as scratch:
        graph = Graph.from_edge_list(links)
        if graph.size:
            joined = vertices.join(
                with_join_hint(connected_components(graph)), "vertex", "left"
            )
            members = materialize(
                joined.filter("n_rows > 1 OR component IS NOT NULL")
            ).rows
            linked = members.filter("component IS NOT NULL")
            isolated = members.filter("component IS NULL")
            component_ids = linked.groupBy("component").agg(
                F.min("first_id").alias("component_id")
            )
            labeled = lookup(
                linked, sized(component_ids, graph.size), ["component"]
            ).select("vertex", "component_id")
            groups = materialize(labeled.union(isolated.select("vertex", "first_id")))
        else:
            exact_duplicates = vertices.filter("n_rows > 1")
            groups = materialize(
                exact_duplicates.select("vertex", col("first_id").alias("component_id"))
            )
        scratch.sweep(groups)
    return groups
