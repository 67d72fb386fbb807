"""Simple undirected graphs: edge list normalization, degrees and adjacency lists."""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    greatest,
    least,
    lit,
    pmod,
    size,
    sort_array,
    stack,
    when,
)

from wedgework.functions.hashing import mixed_hash
from wedgework.functions.numeric import floor_divide, total
from wedgework.plans.joins import (
    fits_broadcast,
    find_hot_keys,
    lookup,
    lookup_each,
    shard_count,
    sized,
    sized_lists,
)
from wedgework.plans.scratch import SizedTable, materialize
from wedgework.plans.shapes import combine_summaries

# Degrees up to this multiple of the mean degree may be treated as equal.
_ORDINARY_DEGREES = 4


def ordered_endpoints(
    src: Column | str = "src", dst: Column | str = "dst"
) -> tuple[Column, Column]:
    """Return an edge's smaller endpoint as ``u`` and its larger one as ``v``. Neither may be null."""
    return least(src, dst).alias("u"), greatest(src, dst).alias("v")


def endpoints_if(condition: Column) -> tuple[Column, Column]:
    """Return ``src, dst`` as ordered endpoints ``u, v`` where ``condition`` holds, and nulls otherwise."""
    u, v = ordered_endpoints()
    return when(condition, u).alias("u"), when(condition, v).alias("v")


def normalize_edges(edge_list: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Convert ``src, dst`` to ``u < v``, dropping self-loops and rows with a null endpoint. Keeps duplicates."""
    return edge_list.filter(col("src") != col("dst")).select(
        *extra_cols, *ordered_endpoints()
    )


def undirected_edges(edge_list: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Normalize ``src, dst`` rows to edges ``u < v`` and deduplicate them."""
    return normalize_edges(edge_list, *by).distinct()


def explode_endpoints(edges: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Explode each edge into one ``vertex`` row per endpoint."""
    return edges.select(*by, explode(array("u", "v")).alias("vertex"))


def arcs(edges: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return each edge in both directions, as ``vertex, neighbor``."""
    return edges.select(
        *by, stack(lit(2), "u", "v", "v", "u").alias("vertex", "neighbor")
    )


def degrees(edges: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute ``vertex, degree`` from distinct edges ``u, v``."""
    return (
        explode_endpoints(edges, by)
        .groupBy(*by, "vertex")
        .agg(count("*").alias("degree"))
    )


class Graph:
    """Distinct edges ``u < v``, with the size and degree statistics needed to plan joins on vertices.

    With ``by``, the table holds one separate graph per value of those columns, which must not be
    null. Operators include ``by`` alongside the vertex in every join and grouping key, so a single
    large graph is distributed across the cluster just like many small ones.
    """

    def __init__(self, edges: SizedTable, by: Sequence[str] = ()):
        self.spark = edges.rows.sparkSession
        self.edges = edges.rows
        self.size = edges.size
        self.by = tuple(by)
        self.degrees = sized(degrees(self.edges, by), at_most=2 * self.size)
        self.is_small = fits_broadcast(self.spark, self.neighbor_lists(self.edges).size)
        self._hubs = (
            None if self.is_small else find_hot_keys(self.degrees.rows, "degree")
        )

    @classmethod
    def of(cls, edges: DataFrame, by: Sequence[str] = ()) -> Graph:
        """Build a graph from edges that are already distinct and ordered ``u < v``."""
        return cls(materialize(edges), by)

    @classmethod
    def from_edge_list(cls, edge_list: DataFrame, by: Sequence[str] = ()) -> Graph:
        """Build a graph from ``src, dst`` rows, ignoring direction, duplicates, self-loops and null endpoints."""
        return cls.of(undirected_edges(edge_list, by), by)

    def join_vertices(
        self,
        edges: DataFrame,
        endpoint: str,
        vertex_table: SizedTable,
        how: str = "inner",
    ) -> DataFrame:
        """Join a subset of this graph's edges on ``endpoint`` to a table keyed by ``vertex``.

        The table's non-key columns are prefixed with ``<endpoint>_``. Hub edges are salted to avoid skew.
        """
        hubs = self._hubs and SizedTable(
            self._hubs.rows.withColumnRenamed("vertex", endpoint), self._hubs.size
        )
        return lookup(
            edges,
            rename_for_endpoint(vertex_table, endpoint, self.by),
            [*self.by, endpoint],
            how,
            hubs,
        )

    def join_both_ends(self, vertex_table: SizedTable, how: str = "inner") -> DataFrame:
        """Join the edges to a table keyed by ``vertex``, first on ``u`` and then on ``v``."""
        return self.join_vertices(
            self.join_vertices(self.edges, "u", vertex_table, how),
            "v",
            vertex_table,
            how,
        )

    def with_rough_degrees(
        self, edges: DataFrame, endpoints: Sequence[str]
    ) -> DataFrame:
        """Add an approximate ``<endpoint>_degree`` to a subset of the edges, to identify high-degree vertices.

        If there are too many vertices to broadcast, only those of highest degree are broadcast and the rest
        default to the maximum remaining degree. This avoids one shuffle of ``edges`` per endpoint.
        """
        cutoff, top_degrees = self._leading_degrees
        for endpoint in endpoints:
            edges = self.join_vertices(
                edges, endpoint, top_degrees, "left" if cutoff else "inner"
            )
        return (
            edges.fillna(cutoff, [f"{endpoint}_degree" for endpoint in endpoints])
            if cutoff
            else edges
        )

    @cached_property
    def _leading_degrees(self) -> tuple[int, SizedTable]:
        """The lowest degree cutoff above which the vertices fit in a broadcast, and those vertices.

        Falls back to 0 and all vertices if the cutoff exceeds ``_ORDINARY_DEGREES`` times the mean degree.
        """
        if fits_broadcast(self.spark, self.degrees.size):
            return 0, self.degrees
        # Safe to collect: a graph with m edges has fewer than 2 * sqrt(m) distinct degrees.
        histogram = sorted(self.degrees.rows.groupBy("degree").count().collect())
        n_above_cutoff = 0
        while fits_broadcast(self.spark, n_above_cutoff + histogram[-1]["count"]):
            n_above_cutoff += histogram.pop()["count"]
        cutoff = histogram[-1]["degree"]
        if cutoff * self.degrees.size > _ORDINARY_DEGREES * 2 * self.size:
            return 0, self.degrees
        return cutoff, SizedTable(
            self.degrees.rows.filter(col("degree") > cutoff), n_above_cutoff
        )

    def per_vertex(self, df: DataFrame) -> SizedTable:
        """Attach a size estimate to a DataFrame with at most one row per vertex of this graph."""
        return sized(df, at_most=self.degrees.size)

    def neighbor_lists(self, df: DataFrame) -> SizedTable:
        """Attach a size estimate to a DataFrame with one row per vertex and one array element per edge."""
        return sized_lists(df, self.degrees.size, self.size)


def rename_for_endpoint(
    vertex_table: SizedTable, endpoint: str, by: Sequence[str] = ()
) -> SizedTable:
    """Rename a per-vertex table's ``vertex`` to ``endpoint`` and its non-key columns to ``<endpoint>_<name>``."""
    key_mapping = {"vertex": endpoint} | {name: name for name in by}
    new_names = [
        key_mapping.get(name, f"{endpoint}_{name}")
        for name in vertex_table.rows.columns
    ]
    return SizedTable(vertex_table.rows.toDF(*new_names), vertex_table.size)


def lookup_vertices(
    df: DataFrame,
    endpoints: Sequence[str],
    vertex_table: SizedTable,
    by: Sequence[str] = (),
) -> DataFrame:
    """Left-join any DataFrame to a per-vertex table on each of ``endpoints``; see :func:`rename_for_endpoint`."""
    return lookup_each(
        df,
        {
            (*by, name): rename_for_endpoint(vertex_table, name, by)
            for name in endpoints
        },
        "left",
    )


def edge_count(edge_list: DataFrame) -> DataFrame:
    """Return one row ``n_edges`` counting the rows with both endpoints, including duplicates and self-loops."""
    return edge_list.dropna(subset=["src", "dst"]).agg(count("*").alias("n_edges"))


def edge_list_profile(edge_list: DataFrame) -> DataFrame:
    """Return a one-row summary comparing a raw edge list with the simple graph derived from it."""
    is_incomplete = col("src").isNull() | col("dst").isNull()
    raw_stats = edge_list.agg(
        count_if(~is_incomplete).alias("n_edges"),
        count_if(is_incomplete).alias("n_incomplete"),
        count_if(col("src") == col("dst")).alias("n_loops"),
    )
    graph_stats = degrees(undirected_edges(edge_list)).agg(
        floor_divide(total("degree"), 2).alias("n_distinct_edges"),
        count("*").alias("n_vertices"),
        coalesce(F.max("degree"), lit(0)).alias("max_degree"),
    )
    return combine_summaries(raw_stats, graph_stats)


def adjacency_sets(edges: DataFrame) -> DataFrame:
    """Build ``vertex, degree, neighbors`` from distinct edges, with one sorted neighbor array per vertex.

    Row size grows with the vertex's degree, so no other operator depends on this one. Use
    :func:`adjacency_blocks` when a hub's neighbors may not fit in a single row.
    """
    adjacency = (
        arcs(edges).groupBy("vertex").agg(collect_list("neighbor").alias("neighbors"))
    )
    return adjacency.select(
        "vertex",
        size("neighbors").cast("long").alias("degree"),
        sort_array("neighbors").alias("neighbors"),
    )


def adjacency_blocks(
    graph: Graph, vertex_subset: SizedTable | None = None
) -> DataFrame:
    """Build adjacency lists as bounded-size rows ``vertex, block, degree, neighbors``.

    A hub's neighbors are hash-partitioned into blocks of about one shard each, numbered from 0.
    Every other vertex has only block 0. ``vertex_subset``, a subset of the graph's
    ``vertex, degree`` rows, restricts the result to those vertices.
    """
    by = graph.by
    directed_edges = arcs(graph.edges, by).withColumnRenamed("vertex", "tail")
    directed_edges = graph.join_vertices(
        directed_edges, "tail", vertex_subset or graph.degrees
    )
    block_id = pmod(
        mixed_hash("block", "neighbor"), shard_count(graph.spark, "tail_degree")
    )
    block_keys = [*by, "vertex", "block"]
    partitioned = directed_edges.withColumns(
        {"vertex": col("tail"), "block": block_id}
    ).repartition(*block_keys)
    return partitioned.groupBy(block_keys).agg(
        F.max("tail_degree").alias("degree"),
        sort_array(collect_list("neighbor")).alias("neighbors"),
    )
