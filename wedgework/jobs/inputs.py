"""Input readers shared across jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wedgework.jobs.settings import ITEM_RANGE
from wedgework.operators.frequencies import item_frequencies, filter_items_in_range
from wedgework.operators.graph import Graph, undirected_edges
from wedgework.sources.tables import read_table


def read_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``graph_edges`` as deduplicated, undirected edges with ``u < v``."""
    return undirected_edges(read_table(spark, data_dir, "graph_edges"))


def read_graph(spark: SparkSession, data_dir: str) -> Graph:
    return Graph.of(read_edges(spark, data_dir))


def read_items(spark: SparkSession, data_dir: str, *extra_cols: str) -> DataFrame:
    """Read ``batch_id``, ``item`` and any extra columns from ``item_stream``."""
    return read_table(spark, data_dir, "item_stream").select(
        "batch_id", "item", *extra_cols
    )


def read_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return item_frequencies(read_items(spark, data_dir))


def read_range_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return item_frequencies(
        filter_items_in_range(read_items(spark, data_dir), *ITEM_RANGE)
    )
