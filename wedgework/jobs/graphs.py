"""Jobs that clean, profile and partition the edge list ``graph_edges``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wedgework.jobs import sql_parts as sql
from wedgework.jobs.inputs import read_edges, read_graph
from wedgework.jobs.settings import COLORING, NUM_COLORS, NUM_LOADS, TRIPLE_COLORING
from wedgework.maintenance.merged_tables import EdgeTable
from wedgework.operators import coloring, graph
from wedgework.operators.batches import split_by_batch
from wedgework.plans.scratch import sweeping
from wedgework.sources.numbered_edges import read_numbered_edges, write_numbered_edges
from wedgework.sources.tables import output_path, read_table


def edge_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw edges, including duplicates and self-loops."""
    return graph.edge_count(read_table(spark, data_dir, "graph_edges"))


EDGE_COUNT_SQL = """
SELECT count(*) AS n_edges FROM graph_edges WHERE src IS NOT NULL AND dst IS NOT NULL"""


def edge_list_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row with the edge list's data quality metrics and the size of the cleaned graph.

    Check ``max_degree`` for high-degree vertices before running more expensive jobs.
    """
    return graph.edge_list_profile(read_table(spark, data_dir, "graph_edges"))


EDGE_LIST_PROFILE_SQL = f"""
WITH {sql.GRAPH_CTES}
SELECT count(*) FILTER (src IS NOT NULL AND dst IS NOT NULL) AS n_edges,
       count(*) FILTER (src IS NULL OR dst IS NULL) AS n_incomplete,
       count(*) FILTER (src = dst) AS n_loops,
       (SELECT count(*) FROM edges) AS n_distinct_edges,
       (SELECT count(*) FROM vertices) AS n_vertices,
       (SELECT coalesce(max(degree), 0) FROM vertices) AS max_degree
FROM graph_edges"""


def undirected_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deduplicated edges with ``u < v``, the cleaned input to all other graph jobs."""
    return read_edges(spark, data_dir)


UNDIRECTED_EDGES_SQL = f"WITH {sql.GRAPH_CTES} SELECT u, v FROM edges"


def adjacency_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a sorted array of neighbors per vertex, for tools that expect adjacency lists."""
    return graph.adjacency_sets(read_edges(spark, data_dir))


ADJACENCY_SETS_SQL = f"""
WITH {sql.GRAPH_CTES}
SELECT vertex, count(*) AS degree, list(neighbor ORDER BY neighbor) AS neighbors
FROM arcs GROUP BY vertex"""


def adjacency_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split adjacency lists into bounded-size blocks, for graphs with hubs too large for one row."""
    return graph.adjacency_blocks(read_graph(spark, data_dir))


@sweeping
def export_renumbered_graph(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export cleaned edge files for external triangle counters, numbering vertices from 0 by degree.

    Returns each exported edge with its original endpoint IDs, looked up in the stored mapping.
    """
    path = output_path(spark, output, "numbered-graph")
    write_numbered_edges(read_graph(spark, data_dir), path)
    return read_numbered_edges(spark, path)


EXPORT_RENUMBERED_GRAPH_SQL = f"""
WITH {sql.GRAPH_CTES},
numbers AS (SELECT vertex AS id, row_number() OVER (ORDER BY degree, vertex) - 1 AS number FROM vertices)
SELECT x.number AS u, y.number AS v, x.id AS u_id, y.id AS v_id
FROM arcs JOIN numbers x ON x.id = vertex JOIN numbers y ON y.id = neighbor WHERE x.number < y.number"""


def edge_table_merge(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Initialize an edge table from ``graph_edges`` and upsert ``edge_arrivals`` into it.

    The table tracks each edge's occurrence count, whether it is new, and its latest batch ID.
    """
    table = EdgeTable(spark, output_path(spark, output, "edge-table"))
    table.initialize(read_table(spark, data_dir, "graph_edges"))
    for increment_df in split_by_batch(
        read_table(spark, data_dir, "edge_arrivals"), NUM_LOADS
    ):
        table.merge(increment_df)
    return table.read()


EDGE_TABLE_MERGE_SQL = """
SELECT least(src, dst) AS u, greatest(src, dst) AS v, count(*) AS n_rows,
       count(batch_id) = count(*) AS is_new, max(batch_id) AS last_batch_id
FROM (FROM graph_edges UNION ALL BY NAME FROM edge_arrivals)
WHERE src <> dst GROUP BY ALL"""


def color_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ``vertex, color`` for the first default coloring, to check how balanced it is."""
    edges_df = graph.normalize_edges(read_table(spark, data_dir, "graph_edges"))
    return coloring.color_vertices(edges_df, COLORING)


COLOR_VERTICES_SQL = f"""
WITH {sql.GRAPH_CTES} SELECT DISTINCT vertex, {sql.vertex_color_sql("vertex")} AS color FROM arcs"""


def monochromatic_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the coloring estimator's sample: edges whose endpoints share a color (about a quarter)."""
    return coloring.monochromatic_edges(read_edges(spark, data_dir), COLORING)


MONOCHROMATIC_EDGES_SQL = f"""
WITH {sql.GRAPH_CTES} SELECT {sql.vertex_color_sql("u")} AS color, u, v FROM edges WHERE color = {sql.vertex_color_sql("v")}"""


def bucket_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each edge to the hash bucket (0 to 3) used by the partition estimator."""
    return coloring.bucket_edges(read_edges(spark, data_dir), NUM_COLORS)


BUCKET_EDGES_SQL = f"WITH {sql.GRAPH_CTES} SELECT {sql.edge_bucket_sql('u', 'v')} AS bucket, u, v FROM edges"


def color_triple_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replicate each edge three times, keyed by the color triples whose triangles could contain it.

    Each key can be processed independently by tools that cannot fit the whole graph in memory.
    """
    return coloring.color_triple_edges(read_edges(spark, data_dir), TRIPLE_COLORING)


COLOR_TRIPLE_EDGES_SQL = f"""
WITH {sql.GRAPH_CTES}
SELECT c[1] AS c1, c[2] AS c2, c[3] AS c3, u, v
FROM (
    SELECT list_sort([{sql.vertex_color_sql("u", 3)}, {sql.vertex_color_sql("v", 3)}, third::INT]) AS c, u, v
    FROM edges, range(3) thirds(third))"""
