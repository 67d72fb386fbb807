"""Edge files for tools that require vertices numbered 0 to ``n - 1``, with a mapping to the original IDs.

::

    <path>/edges/      text, one line ``u,v`` per edge, the smaller number first
    <path>/mapping/    Parquet, ``number, id``
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import concat_ws, lit

from wedgework.operators.graph import Graph, lookup_vertices, ordered_endpoints
from wedgework.plans.scratch import SizedTable, save
from wedgework.plans.shapes import running_totals


def write_numbered_edges(graph: Graph, path: str) -> None:
    """Write one graph to the new directory ``path``, numbering its vertices by ascending degree, then ID.

    A triangle counter that orients edges by vertex number then gets degree ordering at no extra cost.
    """
    ranked = running_totals(graph.degrees.rows, ["degree", "vertex"], place=lit(1))
    mapping = save(
        ranked.selectExpr("place - 1 AS number", "vertex AS id"), f"{path}/mapping"
    )
    edges = graph.join_both_ends(
        SizedTable(mapping.rows.withColumnRenamed("id", "vertex"), mapping.size)
    )
    edges.select(concat_ws(",", *ordered_endpoints("u_number", "v_number"))).write.text(
        f"{path}/edges"
    )


def read_numbered_edges(spark: SparkSession, path: str) -> DataFrame:
    """Read the edges written by :func:`write_numbered_edges` as ``u, v, u_id, v_id``."""
    edges = spark.read.csv(f"{path}/edges", "u long, v long", mode="FAILFAST")
    mapping = spark.read.parquet(f"{path}/mapping").withColumnRenamed(
        "number", "vertex"
    )
    return lookup_vertices(edges, "uv", SizedTable(mapping, mapping.count())).select(
        "u", "v", "u_id", "v_id"
    )
