"""Connected components and triangle-based community detection."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    inline,
    min_by,
    struct,
    when,
)

from wedgework.functions.hashing import mixed_hash
from wedgework.operators.graph import Graph, arcs, lookup_vertices, ordered_endpoints
from wedgework.operators.triangles import enumerate_triangles
from wedgework.plans.joins import lookup, sized, drop_null_keys
from wedgework.plans.scratch import MaterializedTable, SizedTable, materialize

# Each round of pointer jumping doubles the number of hops a vertex follows along its parent chain.
_POINTER_DOUBLINGS = 2


def connected_components(graph: Graph) -> SizedTable:
    """Return ``vertex, component``, where the component id is one of its vertices.

    Uses randomized contraction: each pass merges vertices into groups and continues on the
    contracted graph. A new random order per pass removes a constant fraction of the vertices in
    expectation (Bögeholz, Brand and Todor 2020), so even a long path needs only a logarithmic
    number of passes, each on a smaller graph.
    """
    merges = [_merge_neighbors(graph, 0)]
    while (graph := _contract(graph, merges[-1])).size:
        merges.append(_merge_neighbors(graph, len(merges)))
    return _compose_merges(merges, graph.by)


def find_local_clusters(graph: Graph, weight: str, max_passes: int = 3) -> SizedTable:
    """Return ``vertex, component`` for tightly connected clusters within the components.

    Runs up to ``max_passes`` passes of :func:`connected_components`, merging along the edges with
    the highest ``weight``.
    """
    merges = [_merge_neighbors(graph, 0, weight)]
    while (
        len(merges) < max_passes
        and (graph := _contract(graph, merges[-1], weight)).size
    ):
        merges.append(_merge_neighbors(graph, len(merges), weight))
    return _compose_merges(merges, graph.by)


def _merge_neighbors(
    graph: Graph, seed: int, weight: str | None = None
) -> MaterializedTable:
    """Map each vertex to a nearby representative, which is its ``component`` for this pass.

    Each vertex points to its lowest-ranked neighbor in a random order, then picks the lowest-ranked
    vertex reachable within a few pointer hops. A star collapses to one vertex in a single pass.
    """
    by = graph.by

    def random_rank(vertex: str) -> Column:
        return mixed_hash(seed, vertex)

    # Scale the random rank below 1 so that it only breaks ties between integer weights.
    sort_key = (
        random_rank("neighbor") / 2.0**65 - col(weight)
        if weight
        else random_rank("neighbor")
    )
    parent = min_by("neighbor", sort_key)
    keys = [*by, "vertex"]
    by_vertex = drop_null_keys(
        arcs(graph.edges, [*by, weight] if weight else by), keys
    ).groupBy(keys)
    parents = graph.per_vertex(by_vertex.agg(parent.alias("far")))
    pointers = _double_pointers(
        SizedTable(parents.rows.withColumn("best", col("far")), parents.size),
        by,
        random_rank,
    )
    for _ in range(_POINTER_DOUBLINGS - 1):
        pointers = _double_pointers(graph.per_vertex(pointers), by, random_rank)
    return materialize(pointers.select(*by, "vertex", col("best").alias("component")))


def _double_pointers(
    pointers: SizedTable, by: Sequence[str], rank_fn: Callable[[str], Column]
) -> DataFrame:
    """Run one pointer-jumping step on ``far``, tracking the lowest-ranked vertex visited in ``best``."""
    best = when(rank_fn("best") < rank_fn("far_best"), col("best")).otherwise(
        col("far_best")
    )
    joined = lookup_vertices(pointers.rows, ["far"], pointers, by)
    return joined.select(*by, "vertex", col("far_far").alias("far"), best.alias("best"))


def _contract(graph: Graph, mapping: SizedTable, weight: str | None = None) -> Graph:
    """Contract each group to one vertex, merging parallel edges and summing their weights."""
    cross_edges = graph.join_both_ends(mapping).filter("u_component <> v_component")
    edge_keys = [*graph.by, *ordered_endpoints("u_component", "v_component")]
    if weight:
        return Graph.of(
            cross_edges.groupBy(*edge_keys).agg(F.sum(weight).alias(weight)), graph.by
        )
    return Graph.of(cross_edges.select(*edge_keys).distinct(), graph.by)


def _compose_merges(merges: Sequence[SizedTable], by: Sequence[str]) -> SizedTable:
    """Resolve each vertex's final component, joining the later, smaller mappings first."""
    *earlier_merges, labels = merges
    for mapping in reversed(earlier_merges):
        joined = lookup_vertices(mapping.rows, ["component"], labels, by)
        component = coalesce("component_component", "component").alias("component")
        labels = sized(joined.select(*by, "vertex", component), at_most=mapping.size)
    return labels


def triangle_communities(graph: Graph) -> DataFrame:
    """Return ``vertex, community, n_vertices`` for each vertex that belongs to a triangle.

    A community is a connected component of the subgraph of triangle edges, identified by its
    smallest vertex.
    """
    by = graph.by
    # Two edges per triangle are enough to connect all three vertices.
    edge_structs = array(
        struct(*ordered_endpoints("a", "c")), struct(*ordered_endpoints("b", "c"))
    )
    triangle_edges = (
        enumerate_triangles(graph).select(*by, inline(edge_structs)).distinct()
    )
    members = materialize(connected_components(Graph.of(triangle_edges, by)).rows)
    communities = members.rows.groupBy(*by, "component").agg(
        F.min("vertex").alias("community"), count("*").alias("n_vertices")
    )
    labeled = lookup(
        members.rows, sized(communities, members.size // 3), [*by, "component"]
    )
    return labeled.select(*by, "vertex", "community", "n_vertices")
