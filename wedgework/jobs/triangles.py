"""Jobs that compute exact triangle counts: global, per vertex and per edge."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wedgework.functions.numeric import total
from wedgework.jobs import sql_parts as sql
from wedgework.jobs.graphs import COLOR_TRIPLE_EDGES_SQL
from wedgework.jobs.inputs import read_graph
from wedgework.jobs.settings import TRIPLE_COLORING
from wedgework.maintenance.vertex_triangles import VertexTriangleTable
from wedgework.operators import clustering, coloring, triangles
from wedgework.operators.baskets import cooccurrence_triangles
from wedgework.plans.scratch import sweeping
from wedgework.sources.tables import output_path, read_table, write_result


def triangle_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of triangles in ``graph_edges`` as a single row."""
    return triangles.triangle_count(read_graph(spark, data_dir))


TRIANGLE_COUNT_SQL = (
    f"WITH {sql.GRAPH_CTES} SELECT count(*) AS triangles FROM triangles"
)


@sweeping
def list_triangles(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write a table with one row ``u < v < w`` per triangle, for downstream joins."""
    return write_result(
        triangles.list_triangles(read_graph(spark, data_dir)), output, "triangles"
    )


LIST_TRIANGLES_SQL = f"WITH {sql.GRAPH_CTES} SELECT u, v, w FROM triangles"


def triangles_by_color_triple(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the edges and triangles assigned to each color triple, to show partition skew."""
    return coloring.triangles_by_color_triple(
        read_graph(spark, data_dir), TRIPLE_COLORING
    )


TRIANGLES_BY_COLOR_TRIPLE_SQL = f"""
WITH {sql.GRAPH_CTES},
colored AS (
    SELECT list_sort([{sql.vertex_color_sql("u", 3)}, {sql.vertex_color_sql("v", 3)}, {sql.vertex_color_sql("w", 3)}]) AS colors
    FROM triangles)
SELECT *, (SELECT count(*) FROM colored WHERE colors = [c1, c2, c3]) AS triangles
FROM (SELECT c1, c2, c3, count(*) AS n_edges FROM ({COLOR_TRIPLE_EDGES_SQL}) GROUP BY ALL)"""


def exact_triangles_color_triples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact triangle count by summing the counts of all color triples."""
    return triangles_by_color_triple(spark, data_dir).agg(
        total("triangles").alias("triangles")
    )


EXACT_TRIANGLES_COLOR_TRIPLES_SQL = TRIANGLE_COUNT_SQL


def edge_triangle_support(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the common neighbors of each edge as ``u, v, support``; 0 indicates a weak tie."""
    return triangles.edge_support(read_graph(spark, data_dir))


EDGE_TRIANGLE_SUPPORT_SQL = f"""
WITH {sql.GRAPH_CTES},
sides(u, v, apex) AS (
    SELECT u, v, w FROM triangles
    UNION ALL SELECT u, w, v FROM triangles
    UNION ALL SELECT v, w, u FROM triangles)
SELECT u, v, count(apex) AS support FROM edges LEFT JOIN sides USING (u, v) GROUP BY u, v"""


def vertex_clustering(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each vertex's degree, triangle count and local clustering coefficient."""
    return clustering.vertex_clustering(read_graph(spark, data_dir))


VERTEX_CLUSTERING_SQL = f"""
WITH {sql.GRAPH_CTES} SELECT vertex, degree, triangles, clustering FROM vertices"""


def clustering_by_degree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the vertex count and average clustering coefficient for each degree."""
    return clustering.clustering_by_degree(read_graph(spark, data_dir))


CLUSTERING_BY_DEGREE_SQL = f"""
WITH {sql.GRAPH_CTES}
SELECT degree, count(*) AS n_vertices, count(*) FILTER (triangles = 0) AS n_without_triangle,
       avg(clustering) AS avg_clustering
FROM vertices GROUP BY degree"""


@sweeping
def triangle_outlier_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each vertex's triangle count with the expected count for its degree.

    A ``ratio`` far below 1 suggests indiscriminate linking; far above 1 suggests a closed ring of
    accounts.
    """
    return clustering.score_triangle_outliers(read_graph(spark, data_dir))


TRIANGLE_OUTLIER_MODEL_SQL = f"""
WITH {sql.GRAPH_CTES},
points AS (SELECT *, ln(degree) AS x, ln(1 + triangles) AS y FROM vertices WHERE degree > 1),
fit AS (
    SELECT if(min(x) < max(x), regr_slope(y, x), 0) AS slope, avg(y) - slope * avg(x) AS intercept
    FROM points)
SELECT vertex, degree, triangles, exp(intercept + slope * x) AS fitted,
       (1 + triangles) / fitted AS ratio
FROM points, fit"""


@sweeping
def vertex_triangle_upsert(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert stored per-vertex triangle counts for ``edge_arrivals`` and return old and new counts.

    The update searches only the neighborhoods of new edges and rewrites only the affected vertices.
    """
    table = VertexTriangleTable(spark, output_path(spark, output, "vertex-triangles"))
    table.initialize(read_table(spark, data_dir, "graph_edges"))
    table.add_edges(read_table(spark, data_dir, "edge_arrivals"))
    return table.read()


_ALL_EDGES = "(FROM graph_edges UNION ALL SELECT src, dst FROM edge_arrivals)"
VERTEX_TRIANGLE_UPSERT_SQL = f"""
SELECT vertex, coalesce(earlier.triangles, 0) AS triangles_before, later.triangles AS triangles_after
FROM (WITH {sql.graph_ctes(_ALL_EDGES)} FROM vertices) later
LEFT JOIN (WITH {sql.GRAPH_CTES} FROM vertices) earlier USING (vertex)"""


@sweeping
def copurchase_triangle_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count edges and triangles in the graph of ``lineitem`` products that share an order."""
    purchases = read_table(spark, data_dir, "lineitem").select(
        "l_orderkey", "l_partkey"
    )
    counts = cooccurrence_triangles(purchases.toDF("basket", "item"))
    return counts.withColumnRenamed("n_edges", "n_distinct_edges")


_COPURCHASES = """(
    SELECT x.l_partkey AS src, y.l_partkey AS dst FROM lineitem x JOIN lineitem y USING (l_orderkey))"""
COPURCHASE_TRIANGLE_COUNT_SQL = f"""
WITH {sql.graph_ctes(_COPURCHASES)}
SELECT (SELECT count(*) FROM edges) AS n_distinct_edges, count(*) AS triangles FROM triangles"""
