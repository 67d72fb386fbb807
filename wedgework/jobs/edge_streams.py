"""Streaming jobs that replay ``edge_arrivals``, starting from an empty graph."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wedgework.jobs import sql_parts as sql
from wedgework.jobs.settings import COLORING
from wedgework.sources.tables import output_path, read_table
from wedgework.streaming.replay import replay
from wedgework.streaming.triangles import (
    FixedMemoryTriangles,
    RunningTriangleCount,
    WindowTriangles,
)

_BATCHES = "(SELECT DISTINCT batch_id AS latest FROM edge_arrivals)"
_SO_FAR = f"{_BATCHES} JOIN edge_arrivals ON batch_id <= latest"


def stream_triangle_count(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return cumulative edge and triangle counts, and the number of new triangles, per batch."""
    job = RunningTriangleCount(spark, output_path(spark, output, "stream-triangles"))
    return (
        replay(read_table(spark, data_dir, "edge_arrivals"), job)
        .counts()
        .drop("estimate")
    )


STREAM_TRIANGLE_COUNT_SQL = f"""
WITH {sql.graph_ctes(_SO_FAR, "latest")},
counts AS (
    SELECT latest AS batch_id, (SELECT count(*) FROM edges WHERE g = latest) AS n_edges,
           (SELECT count(*) FROM triangles WHERE g = latest) AS n
    FROM {_BATCHES})
SELECT batch_id, n_edges, n - lag(n, 1, 0) OVER (ORDER BY batch_id) AS new_triangles, n AS triangles
FROM counts"""


def stream_color_estimate(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Estimate the triangle count after each batch, using a quarter of the exact count's storage."""
    job = RunningTriangleCount(
        spark, output_path(spark, output, "stream-estimate"), COLORING
    )
    counts_df = replay(read_table(spark, data_dir, "edge_arrivals"), job).counts()
    return counts_df.selectExpr("batch_id", "n_edges AS n_kept_edges", "estimate")


_KEPT_SO_FAR = (
    f"{_SO_FAR} AND {sql.vertex_color_sql('src')} = {sql.vertex_color_sql('dst')}"
)
STREAM_COLOR_ESTIMATE_SQL = f"""
WITH {sql.graph_ctes(_KEPT_SO_FAR, "latest")}
SELECT latest AS batch_id, (SELECT count(*) FROM edges WHERE g = latest) AS n_kept_edges,
       16 * (SELECT count(*) FROM triangles WHERE g = latest) AS estimate
FROM {_BATCHES}"""


def stream_window_triangles(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Count edges and triangles per six-hour ``created_at`` window to detect bursts of new edges."""
    job = WindowTriangles(
        spark, output_path(spark, output, "window-triangles"), seconds=6 * 3600
    )
    return replay(read_table(spark, data_dir, "edge_arrivals"), job).counts()


STREAM_WINDOW_TRIANGLES_SQL = f"""
WITH {sql.graph_ctes("edge_arrivals", "time_bucket(INTERVAL 6 HOURS, created_at)")}
SELECT *, (SELECT count(*) FROM triangles WHERE g = window_start) AS triangles
FROM (SELECT g AS window_start, count(*) AS n_edges FROM edges WHERE g IS NOT NULL GROUP BY g)"""


def stream_triangles_fixed_memory(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    capacity: int = 20_000,
) -> DataFrame:
    """Estimate the triangle count and its error after each micro-batch from at most ``capacity`` edges."""
    job = FixedMemoryTriangles(
        spark, output_path(spark, output, "edge-sample"), capacity
    )
    job.store.expire_after(1)
    return replay(read_table(spark, data_dir, "edge_arrivals"), job).estimates()
