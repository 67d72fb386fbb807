"""Helpers for building small test DataFrames and graphs."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence
from datetime import datetime, timedelta, timezone
from itertools import combinations, pairwise

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wedgework.operators.graph import Graph

LOWEST, HIGHEST = -(2**63), 2**63 - 1

Edges = list[tuple[int | None, int | None]]


def make_arrow_table(rows: Iterable[Sequence], schema: str) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def table(spark: SparkSession, rows: Iterable[Sequence], schema: str) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(rows, schema))


def make_edge_df(spark: SparkSession, edges: Edges) -> DataFrame:
    return table(spark, edges, "src long, dst long")


def make_graph(spark: SparkSession, edges: Edges) -> Graph:
    return Graph.from_edge_list(make_edge_df(spark, edges))


def read_sample_edges(data_dir: str) -> Edges:
    records = pq.read_table(f"{data_dir}/graph_edges.parquet").to_pylist()
    return [(edge["src"], edge["dst"]) for edge in records]


def items(spark: SparkSession, values: Iterable[int | None]) -> DataFrame:
    return table(spark, [(value,) for value in values], "item long")


def utc_timestamp(seconds: float) -> datetime:
    return datetime(1970, 1, 1, tzinfo=timezone.utc) + timedelta(seconds=seconds)


def clique(vertices: Iterable[int]) -> Edges:
    return list(combinations(vertices, 2))


def path_graph(vertices: Iterable[int]) -> Edges:
    return list(pairwise(vertices))


def cycle_graph(vertices: Sequence[int]) -> Edges:
    return path_graph([*vertices, vertices[0]])


def star_graph(hub: int, leaves: Iterable[int]) -> Edges:
    return [(hub, leaf) for leaf in leaves]


def disjoint_cliques(n_cliques: int, size: int) -> Edges:
    """Return the edges of disjoint cliques, grouped by clique, with random ids that compress poorly."""
    ids = random.Random(0).sample(range(-(2**40), 2**40), n_cliques * size)
    return [
        edge
        for start in range(0, len(ids), size)
        for edge in clique(sorted(ids[start : start + size]))
    ]


def messy_graph(seed: int, n: int = 60) -> Edges:
    """Generate overlapping communities with three hubs, extreme ids, a tail, duplicates, self-loops and nulls."""
    rng = random.Random(seed)
    ids = [
        LOWEST,
        HIGHEST,
        -1,
        0,
        8191,
        16382,
        2**53 + 1,
        *rng.sample(range(1, 8000), n - 7),
    ]
    rng.shuffle(ids)
    edges = [
        edge
        for start in range(0, n - 8, 6)
        for edge in clique(ids[start : start + 8])
        if rng.random() < 0.7
    ]
    for hub, degree_divisor in zip(rng.sample(ids, 3), (2, 2, 4), strict=True):
        edges += star_graph(hub, rng.sample(ids, n // degree_divisor))
    edges += path_graph([ids[0], 9001, 9002, 9003]) + [(9010, 9011)]
    edges += [(dst, src) for src, dst in rng.sample(edges, 10)] + rng.sample(edges, 10)
    edges += [
        (ids[1], ids[1]),
        (9020, 9020),
        (ids[2], None),
        (None, 9021),
        (None, None),
    ]
    rng.shuffle(edges)
    return edges
