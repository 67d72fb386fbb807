"""Incremental triangle enumeration on a persisted graph, with a cost that scales with the new edges.

Edges are stored in both directions, sorted by the source vertex's hash bucket, alongside vertex degrees.
An update reads only the buckets containing its vertices, and enumerates neighbors only for the lower-degree
endpoint of each new edge. If the new edges can be broadcast, unrelated rows are filtered out during the scan.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, least, lit, when

from wedgework.functions.numeric import total
from wedgework.operators.graph import (
    arcs,
    degrees,
    explode_endpoints,
    lookup_vertices,
    ordered_endpoints,
)
from wedgework.operators.increments import precedes_new_edge
from wedgework.plans.joins import (
    with_join_hint,
    fits_broadcast,
    lookup,
    anti_join_stored,
    sized,
    semi_join_stored,
)
from wedgework.plans.pruning import hash_bucket, in_buckets
from wedgework.plans.scratch import MaterializedTable, SizedTable, materialize
from wedgework.plans.shapes import union_by_name
from wedgework.sources.store import Commit, Store, Table

_BUCKET_COLUMNS = ("graph_bucket", "bucket")


class IncrementalGraph:
    """A graph backed by two tables in ``store``, or one graph per group given ``groups`` (column name to type)."""

    def __init__(self, store: Store, groups: Mapping[str, str] | None = None):
        self._store, self._by = store, list(groups or ())
        group_fields = [
            f"{name} {data_type}" for name, data_type in (groups or {}).items()
        ]
        base_schema = ", ".join(
            [*group_fields, "graph_bucket int, bucket int, vertex long"]
        )
        self._arcs = Table(
            "arcs", f"{base_schema}, neighbor long, at long", sort_by=_BUCKET_COLUMNS
        )
        self._degree_gains = Table(
            "degree_gains", f"{base_schema}, degree long", sort_by=_BUCKET_COLUMNS
        )

    def edges(self) -> DataFrame:
        """Return the edges ``u < v``, each with the ``at`` value from when it was first added."""
        return self._named(
            self._store.read(self._arcs).filter("vertex < neighbor"), "u", "v", "at"
        )

    def add(self, edges: DataFrame, commit: Commit) -> tuple[DataFrame, DataFrame]:
        """Insert the edges that are not yet stored, and return them along with the triangles they close.

        ``edges`` must contain distinct edges ``u, v, at`` with ``u < v``.
        Each new triangle ``a, b, c`` is returned once, with the maximum ``at`` of its new edges.
        """
        by, spark = self._by, edges.sparkSession
        incoming = materialize(
            edges,
            graphs=collect_set(hash_bucket(*by)),
            u=collect_set(hash_bucket("u")),
            v=collect_set(hash_bucket("v")),
        )
        graph_filter = in_buckets("graph_bucket", incoming.metrics["graphs"])
        bucket_filter = graph_filter & in_buckets(
            "bucket", {*incoming.metrics["u"], *incoming.metrics["v"]}
        )
        oriented = self._from_lower_degree(
            incoming, self._store.read(self._degree_gains).filter(bucket_filter)
        )
        stored_arcs = self._store.read(self._arcs).filter(graph_filter).drop("at")
        arcs_from_a, arcs_from_b = (
            stored_arcs.filter(in_buckets("bucket", oriented.metrics[endpoint]))
            for endpoint in "ab"
        )

        inserts = materialize(
            anti_join_stored(
                oriented, self._named(arcs_from_a, "a", "b"), [*by, "a", "b"]
            )
        )
        new_edges = inserts.rows.select(*by, *ordered_endpoints("a", "b"), "at")
        new_arcs = arcs(new_edges, [*by, "at"])
        bucket_columns = {
            "graph_bucket": hash_bucket(*by),
            "bucket": hash_bucket("vertex"),
        }
        commit.write_all(
            {
                self._arcs: new_arcs.withColumns(bucket_columns),
                self._degree_gains: degrees(new_edges, by).withColumns(bucket_columns),
            }
        )

        adjacent_arcs = self._named(
            union_by_name([arcs_from_a, new_arcs]), "a", "c", "at AS ac"
        )
        wedges = SizedTable(
            lookup(adjacent_arcs, inserts, [*by, "a"]).filter("b <> c"),
            oriented.metrics["n_wedges"],
        )
        closing_arcs = self._named(
            union_by_name([arcs_from_b, new_arcs]), "b", "c", "at AS bc"
        )
        if fits_broadcast(spark, inserts.size) and not fits_broadcast(
            spark, wedges.size
        ):
            closing_arcs = semi_join_stored(closing_arcs, inserts, [*by, "b"])
        triangles = closing_arcs.join(with_join_hint(wedges), [*by, "b", "c"])
        return new_edges, triangles.filter(
            precedes_new_edge("ac") & precedes_new_edge("bc")
        ).select(*by, *"abc", "at")

    def _from_lower_degree(
        self, incoming: MaterializedTable, degree_deltas: DataFrame
    ) -> MaterializedTable:
        """Orient edges as ``a, b`` from lower to higher post-update degree. Duplicate edges may inflate degrees."""
        vertex_key = [*self._by, "vertex"]
        endpoints = SizedTable(
            explode_endpoints(incoming.rows, self._by).withColumn("degree", lit(1)),
            2 * incoming.size,
        )
        stored_deltas = semi_join_stored(
            degree_deltas,
            SizedTable(endpoints.rows.distinct(), endpoints.size),
            vertex_key,
        )
        totals = (
            union_by_name([stored_deltas, endpoints.rows])
            .groupBy(vertex_key)
            .agg(F.sum("degree").alias("degree"))
        )
        degree_bounds = sized(totals, endpoints.size)
        u_first = col("u_degree") <= col("v_degree")
        u = col("u")
        v = col("v")
        oriented = lookup_vertices(incoming.rows, "uv", degree_bounds, self._by).select(
            *self._by,
            when(u_first, u).otherwise(v).alias("a"),
            when(u_first, v).otherwise(u).alias("b"),
            "at",
            least("u_degree", "v_degree").alias("degree"),
        )
        bucket_metrics = {
            endpoint: collect_set(hash_bucket(endpoint)) for endpoint in "ab"
        }
        return materialize(oriented, n_wedges=total("degree"), **bucket_metrics)

    def _named(
        self,
        arcs_df: DataFrame,
        vertex_alias: str,
        neighbor_alias: str,
        *extra_exprs: str,
    ) -> DataFrame:
        return arcs_df.selectExpr(
            *self._by,
            f"vertex AS {vertex_alias}",
            f"neighbor AS {neighbor_alias}",
            *extra_exprs,
        )
