"""Incrementally maintained per-vertex triangle counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from wedgework.functions.numeric import total
from wedgework.operators.graph import Graph, explode_endpoints, undirected_edges
from wedgework.operators.increments import find_new_triangles
from wedgework.operators.triangles import explode_triangle_vertices, vertex_triangles
from wedgework.plans.joins import anti_join_stored, semi_join_stored
from wedgework.plans.scratch import ScratchScope, materialize
from wedgework.plans.shapes import union_by_name
from wedgework.sources.store import Store, Table

EDGES = Table("edges", "u long, v long")
COUNTS = Table(
    "vertex_triangles",
    "vertex long, triangles_before long, triangles_after long",
    key=("vertex",),
)


class VertexTriangleTable:
    """Stores each vertex's initial (``triangles_before``) and current (``triangles_after``) count.

    Edges are persisted alongside the counts. An update only searches for triangles that contain a
    new edge, so its cost scales with the new edges and re-adding an existing edge is a no-op.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.store = Store(spark, path, {"table": COUNTS.name})

    def initialize(self, edge_list: DataFrame) -> None:
        """Compute the initial counts from ``src, dst`` rows. No-op if already initialized."""
        if self.store.n_commits:
            return
        with self.store.commit() as commit:
            counts = vertex_triangles(
                Graph(commit.write(EDGES, undirected_edges(edge_list)))
            )
            count_cols = dict.fromkeys(
                ["triangles_before", "triangles_after"], col("triangles")
            )
            commit.write(COUNTS, counts.withColumns(count_cols))

    def add_edges(self, edge_list: DataFrame) -> None:
        """Add ``src, dst`` edges and upsert the counts of the affected vertices."""
        existing_edges = self.store.read(EDGES)
        with ScratchScope() as scratch, self.store.commit() as commit:
            incoming_edges = materialize(undirected_edges(edge_list))
            new_edges = commit.write(
                EDGES, anti_join_stored(incoming_edges, existing_edges, ["u", "v"])
            )
            if new_edges.size:
                increments = explode_triangle_vertices(
                    find_new_triangles(existing_edges, new_edges), lit(1).alias("gain")
                )
                deltas = union_by_name(
                    [increments, explode_endpoints(new_edges.rows)]
                ).groupBy("vertex")
                deltas = materialize(deltas.agg(total("gain").alias("triangles_after")))
                combined = union_by_name(
                    [semi_join_stored(self.read(), deltas, ["vertex"]), deltas.rows]
                )
                sum_exprs = [
                    total(name).alias(name)
                    for name in ("triangles_before", "triangles_after")
                ]
                commit.write(COUNTS, combined.groupBy("vertex").agg(*sum_exprs))
            scratch.sweep()

    def read(self) -> DataFrame:
        return self.store.read(COUNTS)
