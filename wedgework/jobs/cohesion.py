"""Jobs that find cohesive subgraphs in ``graph_edges``. They are iterative, so have no SQL equivalent."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wedgework.jobs.inputs import read_graph
from wedgework.operators import components, cores, truss
from wedgework.plans.scratch import sweeping


@sweeping
def two_core_pruning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the edges of the 2-core by iteratively removing leaf vertices.

    Pruning preserves all triangles, so it safely reduces the input to downstream jobs.
    """
    return cores.two_core(read_graph(spark, data_dir))


@sweeping
def k_truss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prune low-support edges and return the 4-truss, with each edge's support within it."""
    return truss.k_truss(read_graph(spark, data_dir), k=4)


@sweeping
def truss_decomposition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ``u, v, trussness`` for every edge. Filter on ``trussness`` to get any k-truss."""
    return truss.truss_decomposition(read_graph(spark, data_dir))


@sweeping
def triangle_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vertex's community label and size, using only edges that belong to a triangle."""
    return components.triangle_communities(read_graph(spark, data_dir))
