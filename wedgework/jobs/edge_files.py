"""Jobs that process ``edge_lines``, the raw text lines of multiple edge files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wedgework import reports
from wedgework.jobs import sql_parts as sql
from wedgework.jobs.settings import NUM_COLORS, NUM_REPETITIONS, TRIPLE_COLORING
from wedgework.maintenance.edge_ingest import EdgeIngest
from wedgework.operators.clustering import transitivity
from wedgework.operators.graph import Graph
from wedgework.plans.scratch import scoped_scratch_path, sweeping
from wedgework.sources import edge_files
from wedgework.sources.tables import output_path, read_table, write_result


def _write_text_files(spark: SparkSession, data_dir: str) -> str:
    path = scoped_scratch_path(spark, "edge-files")
    edge_files.write_edge_files(read_table(spark, data_dir, "edge_lines"), path)
    return path


_DATASETS = f"""{sql.PARSED_EDGE_LINES}, {sql.graph_ctes("parsed", "dataset")}, {sql.HASH_PAIRS},
datasets AS (
    SELECT dataset, if(bool_or(is_bad), NULL, 1) AS sound, count(*) FILTER (is_edge) AS n_lines
    FROM parsed GROUP BY dataset),
figures AS (
    SELECT dataset, sound * n_lines AS n_edges,
           sound * (SELECT count(*) FROM triangles WHERE g = dataset) AS exact,
           sound * 16 * (SELECT count(*) FROM triangles WHERE g = dataset AND {sql.same_bucket_sql()})
               AS by_bucket,
           sound * 16 * (
               SELECT count(*) FROM triangles WHERE g = dataset AND {sql.same_color_sql("uvw")}
           ) AS by_color
    FROM datasets, pairs)"""


@sweeping
def triangle_comparison_report(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write a report comparing the coloring and partition triangle estimates for each edge file.

    Agreement between two independent methods gives confidence without the cost of an exact count.
    Results are null for any file with a malformed line.
    """
    report_df = reports.comparison_report(
        spark, _write_text_files(spark, data_dir), NUM_COLORS, NUM_REPETITIONS
    )
    return write_result(report_df, output, "triangle-comparison")


TRIANGLE_COMPARISON_REPORT_SQL = f"""
WITH {_DATASETS}
SELECT dataset, n_edges, 4 AS colors, 5 AS repetitions, median(by_color) AS color_estimate,
       by_bucket AS partition_estimate
FROM figures GROUP BY ALL"""


@sweeping
def triangle_report_approx(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write a report with the approximate triangle count of each edge file.

    Uses the median over five colorings, each with four colors, to reduce the effect of outliers.
    """
    path = _write_text_files(spark, data_dir)
    report_df = reports.triangle_report(
        spark, path, NUM_COLORS, NUM_REPETITIONS, exact=0
    )
    return write_result(report_df, output, "triangle-report")


TRIANGLE_REPORT_APPROX_SQL = f"""
WITH {_DATASETS}
SELECT dataset, n_edges, 4 AS colors, 5 AS repetitions, 'approx' AS method,
       median(by_color) AS triangles
FROM figures GROUP BY ALL"""


@sweeping
def triangle_report_exact(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write a report with the exact triangle count of each edge file."""
    path = _write_text_files(spark, data_dir)
    report_df = reports.triangle_report(
        spark, path, TRIPLE_COLORING.colors, repetitions=1, exact=1
    )
    return write_result(report_df, output, "triangle-report")


TRIANGLE_REPORT_EXACT_SQL = f"""
WITH {_DATASETS}
SELECT DISTINCT dataset, n_edges, 3 AS colors, 1 AS repetitions, 'exact' AS method,
       exact AS triangles
FROM figures"""


@sweeping
def four_vertex_motif_report(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write a report of four-vertex motif counts for each edge file.

    Counts stars, paths, tailed triangles, 4-cycles, diamonds and 4-cliques. Diamonds and cliques
    show how triangles overlap, while 4-cycles measure cohesion in triangle-free regions.
    """
    return write_result(
        reports.motif_report(spark, _write_text_files(spark, data_dir)),
        output,
        "motif-report",
    )


FOUR_VERTEX_MOTIF_REPORT_SQL = f"""
WITH {_DATASETS},
wedges AS (
    SELECT g, x.neighbor AS u, y.neighbor AS v, count(*) AS n
    FROM arcs x JOIN arcs y USING (g, vertex) WHERE x.neighbor < y.neighbor GROUP BY ALL),
counts AS (
    SELECT g, degree * (degree - 1) * (degree - 2) // 6 AS stars, -triangles AS paths,
           triangles * (degree - 2) AS tailed_triangles
    FROM vertices
    UNION ALL BY NAME
    SELECT e.g, (x.degree - 1) * (y.degree - 1) AS paths
    FROM edges e JOIN vertices x ON x.g = e.g AND x.vertex = u JOIN vertices y ON y.g = e.g AND y.vertex = v
    UNION ALL BY NAME SELECT g, n * (n - 1) // 2 AS diagonals FROM wedges
    UNION ALL BY NAME SELECT g, n * (n - 1) // 2 AS diamonds FROM wedges JOIN edges USING (g, u, v)
    UNION ALL BY NAME
    SELECT x.g, 1 AS four_cliques
    FROM triangles x JOIN triangles y USING (g, u, v) JOIN edges e ON e.g = x.g AND e.u = x.w AND e.v = y.w),
totals AS (
    SELECT g AS dataset, sum(stars) AS stars, sum(paths) AS paths, sum(tailed_triangles) AS tailed_triangles,
           sum(diagonals) // 2 AS four_cycles, sum(diamonds) AS diamonds, sum(four_cliques) AS four_cliques
    FROM counts GROUP BY g)
SELECT dataset, (sound * coalesce(COLUMNS(* EXCLUDE (dataset, sound, n_lines)), 0))::DECIMAL(38, 0)
FROM datasets LEFT JOIN totals USING (dataset)"""


def read_edge_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``dataset, src, dst`` from edge files that have no malformed lines.

    Invalid files are skipped entirely so that downstream jobs never process a partial graph.
    """
    return edge_files.read_edge_list(spark, _write_text_files(spark, data_dir))


READ_EDGE_LIST_SQL = f"""
WITH {sql.PARSED_EDGE_LINES}
SELECT dataset, src, dst FROM parsed
WHERE is_edge AND dataset NOT IN (SELECT dataset FROM parsed WHERE is_bad)"""


def edge_file_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each edge file and count its edge, blank and malformed lines.

    Runs in a single scan. ``first_bad_line_id`` identifies the first line that needs fixing.
    """
    return edge_files.validate_edge_lines(read_table(spark, data_dir, "edge_lines"))


EDGE_FILE_VALIDATION_SQL = f"""
WITH {sql.PARSED_EDGE_LINES}
SELECT dataset, count(*) AS n_lines, count(*) FILTER (is_edge) AS n_edges,
       count(*) FILTER (is_blank) AS n_blank, count(*) FILTER (is_bad) AS n_malformed,
       min(line_id) FILTER (is_bad) AS first_bad_line_id, NOT bool_or(is_bad) AS is_valid
FROM parsed GROUP BY dataset"""


@sweeping
def edge_ingest_quarantine(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest the valid edges from each file into a table partitioned by dataset.

    Invalid lines are quarantined with a reason. Returns the stored ``dataset, u, v, n_lines`` rows.
    """
    ingest = EdgeIngest(spark, output_path(spark, output, "edge-ingest"))
    ingest.load(read_table(spark, data_dir, "edge_lines"))
    return ingest.edges()


EDGE_INGEST_QUARANTINE_SQL = f"""
WITH {sql.PARSED_EDGE_LINES}
SELECT dataset, least(src, dst) AS u, greatest(src, dst) AS v, count(*) AS n_lines
FROM parsed WHERE src <> dst GROUP BY ALL"""


def graph_transitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute transitivity and average clustering coefficient per edge file, skipping invalid lines.

    Both metrics are ratios, so unlike raw counts they are comparable across graph sizes.
    """
    parsed_df = edge_files.parse_edge_lines(read_table(spark, data_dir, "edge_lines"))
    return transitivity(Graph.from_edge_list(parsed_df, ["dataset"]))


GRAPH_TRANSITIVITY_SQL = f"""
WITH {sql.PARSED_EDGE_LINES}, {sql.graph_ctes("parsed", "dataset")}
SELECT g AS dataset, (sum(triangles) // 3)::BIGINT AS triangles,
       sum(degree * (degree - 1) // 2)::BIGINT AS wedges,
       sum(vertices.triangles) / nullif(wedges, 0) AS transitivity,
       avg(clustering) AS avg_clustering
FROM vertices GROUP BY g"""
