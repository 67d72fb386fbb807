"""Clustering coefficients, transitivity and vertex outlier scores."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    exp,
    lit,
    log,
    log1p,
    regr_slope,
    when,
)

from wedgework.functions.hashing import HashPair
from wedgework.functions.numeric import floor_divide, pair_count, ratio, total
from wedgework.operators.estimators import median_color_estimate
from wedgework.operators.graph import Graph, explode_endpoints
from wedgework.operators.sketch import CountSketch, SketchSpec
from wedgework.operators.triangles import vertex_triangles
from wedgework.plans.scratch import materialize
from wedgework.plans.shapes import combine_summaries


def vertex_clustering(graph: Graph) -> DataFrame:
    """Compute local clustering coefficients as ``vertex, degree, triangles, clustering``.

    The coefficient is the fraction of a vertex's neighbor pairs that are adjacent, or 0 at degree 1.
    """
    degree = col("degree").cast("double")
    coefficient = ratio(2 * col("triangles"), degree * (degree - 1))
    return vertex_triangles(graph).withColumn(
        "clustering", coalesce(coefficient, lit(0.0))
    )


def clustering_by_degree(graph: Graph) -> DataFrame:
    """Return ``degree, n_vertices, n_without_triangle, avg_clustering`` for each distinct degree."""
    return (
        vertex_clustering(graph)
        .groupBy(*graph.by, "degree")
        .agg(
            count("*").alias("n_vertices"),
            count_if(col("triangles") == 0).alias("n_without_triangle"),
            avg("clustering").alias("avg_clustering"),
        )
    )


def transitivity(graph: Graph) -> DataFrame:
    """Return ``triangles, wedges, transitivity, avg_clustering`` for each graph.

    A wedge is a pair of edges that share a vertex. Transitivity is the fraction of closed wedges.
    """
    triangles = floor_divide(total("triangles"), 3)
    wedges = total(pair_count("degree"))
    return (
        vertex_clustering(graph)
        .groupBy(*graph.by)
        .agg(
            triangles.alias("triangles"),
            wedges.alias("wedges"),
            ratio(3 * triangles, wedges).alias("transitivity"),
            avg("clustering").alias("avg_clustering"),
        )
    )


def estimate_transitivity(
    edges: DataFrame, spec: SketchSpec, colors: int, hash_pairs: Sequence[HashPair]
) -> DataFrame:
    """Return one ``n_edges, wedges_est, triangles_est, transitivity_est`` row for distinct edges.

    The wedge count is ``(sum of squared degrees) / 2 - edges``. That sum is the second moment of
    the stream of edge endpoints, so a Count Sketch can estimate it without building a degree table.
    """
    edge_table = materialize(edges)
    endpoints = explode_endpoints(edge_table.rows).withColumnRenamed("vertex", "item")
    estimates = combine_summaries(
        CountSketch.of(endpoints, spec).second_moment(),
        median_color_estimate(edge_table.rows, colors, hash_pairs),
    )
    wedges = col("f2_est").cast("double") / 2 - edge_table.size
    return estimates.select(
        lit(edge_table.size).cast("long").alias("n_edges"),
        wedges.alias("wedges_est"),
        col("estimate").alias("triangles_est"),
        when(wedges > 0, ratio(3 * col("estimate"), wedges)).alias("transitivity_est"),
    )


def score_triangle_outliers(graph: Graph) -> DataFrame:
    """Score each vertex of degree 2 or more against the expected triangle count for its degree.

    Regresses ``ln(1 + triangles)`` on ``ln(degree)`` by least squares over the whole table (based on
    Akoglu, McGlohon and Faloutsos 2010). ``ratio`` is ``(1 + triangles) / fitted``: far below 1 for
    the center of a star, such as a link spammer, and far above 1 inside a clique.
    """
    x, y = log("degree"), log1p("triangles")
    vertices = materialize(
        vertex_triangles(graph).filter(col("degree") > 1),
        slope=when(F.min("degree") < F.max("degree"), regr_slope(y, x)).otherwise(0.0),
        mean_x=avg(x),
        mean_y=avg(y),
    )
    fit = {name: lit(value).cast("double") for name, value in vertices.metrics.items()}
    fitted = exp(fit["mean_y"] + fit["slope"] * (x - fit["mean_x"]))
    return vertices.rows.withColumns(
        {"fitted": fitted, "ratio": (1 + col("triangles")) / fitted}
    )
