"""Triangle reports that read edge files from a path and return one row per dataset.

A dataset with a malformed line gets null metrics and a logged warning; other datasets are unaffected.
``n_edges`` counts edge lines, including duplicates and self-loops, which triangle counts ignore.

``seed`` and ``prime`` determine the hash functions. Each file is a separate dataset, unless ``name``
is given, in which case all files form a single dataset.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count, count_if, lit, when

from wedgework.functions.hashing import DEFAULT_PRIME, DEFAULT_SEED, hash_pairs
from wedgework.operators.estimators import (
    color_and_partition_estimates,
    edge_sample_filter,
    median_estimate,
)
from wedgework.operators.graph import Graph, endpoints_if
from wedgework.operators.motifs import MOTIFS, count_four_vertex_motifs
from wedgework.operators.triangles import enumerate_triangles, triangle_count
from wedgework.plans.joins import lookup, sized
from wedgework.plans.scratch import SizedTable, materialize
from wedgework.plans.shapes import combine_summaries
from wedgework.sources.edge_files import parse_edge_lines, read_edge_lines
from wedgework.validation import require_positive

log = logging.getLogger(__name__)


def comparison_report(
    spark: SparkSession,
    path: str,
    colors: int,
    repetitions: int,
    seed: int | None = None,
    prime: int = DEFAULT_PRIME,
    name: str | None = None,
) -> DataFrame:
    """Compare the median vertex-coloring estimate with the edge-partition estimate for each dataset.

    Returns ``dataset, n_edges, colors, repetitions, color_estimate, partition_estimate``.
    """
    require_positive(colors=colors, repetitions=repetitions)
    pairs = hash_pairs(repetitions, seed, prime)
    datasets, edges = _load_datasets(read_edge_lines(spark, path, name), lit(True))
    by = ["dataset"]
    estimates = color_and_partition_estimates(
        edges.rows, colors, pairs, DEFAULT_SEED if seed is None else seed, by
    )
    report = combine_summaries(datasets, estimates, on=by)
    estimate_cols = map(_null_if_failed, ["color_estimate", "partition_estimate"])
    return report.select(*_header_columns(colors, repetitions), *estimate_cols)


def triangle_report(
    spark: SparkSession,
    path: str,
    colors: int,
    repetitions: int,
    exact: int,
    seed: int | None = None,
    prime: int = DEFAULT_PRIME,
    name: str | None = None,
) -> DataFrame:
    """Count triangles per dataset: the median coloring estimate if ``exact`` is 0, otherwise the exact count.

    Returns ``dataset, n_edges, colors, repetitions, method, triangles``. The exact count depends on
    neither colors nor repetitions, and is computed once.
    """
    require_positive(colors=colors, repetitions=repetitions)
    pairs = hash_pairs(repetitions, seed, prime)
    edge_filter = (
        lit(True) if exact else edge_sample_filter(colors, pairs, "src", "dst")
    )
    datasets, edges = _load_datasets(read_edge_lines(spark, path, name), edge_filter)
    by = ["dataset"]
    if exact:
        counts = triangle_count(Graph(edges, by))
    else:
        sampled_triangles = enumerate_triangles(Graph(edges, by))
        counts = sampled_triangles.groupBy(by).agg(
            median_estimate(colors, pairs).alias("triangles")
        )
    return combine_summaries(datasets, counts, on=by).select(
        *_header_columns(colors, repetitions),
        lit("exact" if exact else "approx").alias("method"),
        _null_if_failed("triangles"),
    )


def motif_report(spark: SparkSession, path: str, name: str | None = None) -> DataFrame:
    """Return exact counts of the six connected four-vertex motifs for each ``dataset``."""
    datasets, edges = _load_datasets(read_edge_lines(spark, path, name), lit(True))
    by = ["dataset"]
    report = combine_summaries(
        datasets, count_four_vertex_motifs(Graph(edges, by)), on=by
    )
    return report.select("dataset", *map(_null_if_failed, MOTIFS))


def _load_datasets(
    lines: DataFrame, edge_filter: Column
) -> tuple[DataFrame, SizedTable]:
    """Return ``dataset, n_edges, failed`` and the valid datasets' distinct edges matching ``edge_filter``.

    Both come from one scan and one shuffle, in which all other lines of a dataset are aggregated into
    one or two rows per task.
    """
    parsed = parse_edge_lines(lines)
    is_malformed = col("is_malformed")
    edge_counts = materialize(
        parsed.groupBy("dataset", is_malformed, *endpoints_if(edge_filter)).agg(
            count("src").alias("n_edges")
        ),
        n_failed=count_if(is_malformed),
        example=F.min(when(is_malformed, col("dataset"))),
    )
    datasets = edge_counts.rows.groupBy("dataset").agg(
        F.sum("n_edges").alias("n_edges"), bool_or(is_malformed).alias("failed")
    )
    edges = edge_counts.rows.filter("u < v").select("dataset", "u", "v")
    if n_failed := edge_counts.metrics["n_failed"]:
        example = edge_counts.metrics["example"]
        log.warning(
            "Failing %s dataset(s) with malformed lines, such as %s", n_failed, example
        )
        invalid_datasets = sized(
            edge_counts.rows.filter(is_malformed).select("dataset"), at_most=n_failed
        )
        edges = lookup(edges, invalid_datasets, ["dataset"], "anti")
    return datasets, SizedTable(edges, edge_counts.size)


def _header_columns(colors: int, repetitions: int) -> list[Column]:
    return [
        col("dataset"),
        _null_if_failed("n_edges"),
        lit(colors).alias("colors"),
        lit(repetitions).alias("repetitions"),
    ]


def _null_if_failed(figure: str) -> Column:
    return when(~col("failed"), coalesce(figure, lit(0))).alias(figure)
