"""Partition a graph by vertex color or by edge bucket.

With ``C`` colors, a triangle is monochromatic with probability about ``1 / C^2``. With ``C``
buckets, its three edges share a bucket with the same probability. The resulting subgraphs are the
samples used by :mod:`wedgework.operators.estimators`.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    get,
    inline,
    lit,
    pmod,
    row_number,
    sequence,
    sort_array,
)

from wedgework.functions.hashing import (
    DEFAULT_PRIME,
    DEFAULT_SEED,
    DEFAULT_HASH_PAIRS,
    HashPair,
    affine_hash,
    edge_hash,
)
from wedgework.functions.literals import literal_structs
from wedgework.functions.numeric import total
from wedgework.operators.graph import Graph, explode_endpoints
from wedgework.operators.triangles import count_edges_and_triangles, enumerate_triangles
from wedgework.plans.scratch import MaterializedTable, materialize
from wedgework.plans.shapes import union_by_name
from wedgework.validation import require_positive

COLOR_TRIPLE_COLUMNS = ("c1", "c2", "c3")


@dataclass(frozen=True)
class Coloring:
    """Assigns vertex ``x`` the color ``((a * x + b) mod prime) mod colors``."""

    colors: int
    pair: HashPair = HashPair(*DEFAULT_HASH_PAIRS[0])

    def __post_init__(self) -> None:
        require_positive(colors=self.colors)

    def of(self, vertex: Column | str) -> Column:
        return (self.pair.of(vertex) % self.colors).cast("int")


def index_hash_pairs(
    hash_pairs: DataFrame, prime: int = DEFAULT_PRIME
) -> MaterializedTable:
    """Reduce hash parameters ``a, b`` modulo ``prime`` and add a zero-based ``run`` ordered by ``j``."""
    reduced = hash_pairs.select(
        "j", *[pmod(name, lit(prime)).alias(name) for name in "ab"]
    )
    return materialize(
        reduced.withColumn(
            "run", row_number().over(Window.orderBy("j")).cast("long") - 1
        )
    )


def all_equal(first: Column, *others: Column) -> Column:
    return reduce(and_, [first == other for other in others])


def color_vertices(edges: DataFrame, coloring: Coloring) -> DataFrame:
    """Return ``vertex, color`` for each distinct endpoint. The ``u, v`` edges may contain duplicates."""
    return (
        explode_endpoints(edges).distinct().withColumn("color", coloring.of("vertex"))
    )


def monochromatic_edges(edges: DataFrame, coloring: Coloring) -> DataFrame:
    """Filter to edges whose endpoints share a color, and add it as the ``color`` column.

    Colors are computed rather than joined, so Spark pushes this filter below any upstream shuffle.
    """
    filtered = edges.filter(coloring.of("u") == coloring.of("v"))
    return filtered.select(coloring.of("u").alias("color"), "*")


def is_monochromatic_in_any(
    colorings: Sequence[Coloring], u: str = "u", v: str = "v"
) -> Column:
    """Return a predicate for edges whose endpoints share a color under at least one coloring."""
    return reduce(or_, [coloring.of(u) == coloring.of(v) for coloring in colorings])


def explode_monochromatic_runs(
    df: DataFrame, vertex_cols: Sequence[str], colorings: Sequence[Coloring]
) -> DataFrame:
    """Emit each row once per coloring under which all its ``vertex_cols`` share a color.

    ``run`` is the coloring's index in ``colorings``.
    """
    coloring_params = literal_structs(
        [
            (i, c.colors, c.pair.a, c.pair.b, c.pair.prime)
            for i, c in enumerate(colorings)
        ],
        "run int, _colors int, _a long, _b long, _prime long",
    )
    a, b, prime, colors = map(col, ("_a", "_b", "_prime", "_colors"))
    same_color = all_equal(
        *[affine_hash(vertex, a, b, prime) % colors for vertex in vertex_cols]
    )
    return (
        df.select("*", inline(coloring_params))
        .filter(same_color)
        .select("run", *df.columns)
    )


def bucket_edges(edges: DataFrame, buckets: int, seed: int = DEFAULT_SEED) -> DataFrame:
    """Assign each ``u, v`` edge a deterministic ``bucket`` by hashing its endpoints."""
    require_positive(buckets=buckets)
    return edges.select(
        (edge_hash("u", "v", seed) % buckets).cast("int").alias("bucket"), "*"
    )


def triangles_by_color(edges: DataFrame, coloring: Coloring) -> DataFrame:
    """Return ``color, n_edges, triangles`` per monochromatic subgraph. Edges must be distinct."""
    return count_edges_and_triangles(
        Graph.of(monochromatic_edges(edges, coloring), ["color"])
    )


def triangles_by_bucket(
    edges: DataFrame, buckets: int, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return ``bucket, n_edges, triangles`` per bucket. Edges must be distinct."""
    return count_edges_and_triangles(
        Graph.of(bucket_edges(edges, buckets, seed), ["bucket"])
    )


def _with_color_triple(
    df: DataFrame, color_cols: Sequence[Column | str], *extra_cols: Column | str
) -> DataFrame:
    with_triple = df.withColumn("_triple", sort_array(array(*color_cols)))
    return with_triple.select(
        *[get("_triple", i).alias(c) for i, c in enumerate(COLOR_TRIPLE_COLUMNS)],
        *extra_cols,
    )


def _explode_colors(coloring: Coloring) -> Column:
    return explode(sequence(lit(0), lit(coloring.colors - 1)))


def color_triple_edges(edges: DataFrame, coloring: Coloring) -> DataFrame:
    """Replicate each edge to every color triple that contains its endpoints' colors.

    Returns ``c1 <= c2 <= c3, u, v``, with one row per edge and color. Every triangle is fully
    contained in its own triple's subgraph, so other tools can process the subgraphs independently.
    """
    replicated = edges.withColumn("_third", _explode_colors(coloring))
    return _with_color_triple(
        replicated, [coloring.of("u"), coloring.of("v"), "_third"], "u", "v"
    )


def triangles_by_color_triple(graph: Graph, coloring: Coloring) -> DataFrame:
    """Return ``c1, c2, c3, n_edges, triangles`` for each color triple's subgraph.

    A triangle counts only toward the triple that exactly matches its colors, so the counts sum to
    the exact total. The subgraphs are never built: triangles are enumerated once and then colored,
    and edges are pre-aggregated by color pair before being assigned to triples.
    """
    by = graph.by
    color_pairs = graph.edges.groupBy(
        *by, coloring.of("u").alias("p"), coloring.of("v").alias("q")
    )
    edge_counts = color_pairs.agg(count("*").alias("n_edges")).withColumn(
        "r", _explode_colors(coloring)
    )
    vertex_colors = [coloring.of(vertex) for vertex in "abc"]
    partial_counts = [
        _with_color_triple(edge_counts, "pqr", *by, "n_edges"),
        _with_color_triple(
            enumerate_triangles(graph), vertex_colors, *by, lit(1).alias("triangles")
        ),
    ]
    return (
        union_by_name(partial_counts)
        .groupBy(*by, *COLOR_TRIPLE_COLUMNS)
        .agg(total("n_edges").alias("n_edges"), total("triangles").alias("triangles"))
    )
