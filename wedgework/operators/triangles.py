"""Exact triangle counting and listing.

Each edge is directed from its lower-degree endpoint to its higher-degree endpoint. A vertex then has
at most ``sqrt(2m)`` forward neighbors in a graph of ``m`` edges, regardless of its degree, and a hub
has almost none. Every triangle is found once, on the edge between its two lower-ranked vertices, as a
common forward neighbor of both (Chiba and Nishizeki 1985; Suri and Vassilvitskii 2011).

Open wedges (two-edge paths) are never materialized as rows: they exist only inside an array intersection.

In graphs with very many vertices, typical degrees are treated as equal, so an adjacency list may also be
a few times as long as the mean degree.
"""

from __future__ import annotations

from math import comb

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    col,
    collect_list,
    concat,
    count,
    explode,
    flatten,
    greatest,
    inline,
    least,
    lit,
    map_from_entries,
    pmod,
    posexplode,
    size,
    sort_array,
    struct,
    try_element_at,
    when,
    xxhash64,
)

from wedgework.functions.numeric import pair_count, total
from wedgework.operators.graph import Graph, ordered_endpoints
from wedgework.plans.joins import (
    copartitioned_join,
    max_shard_rows,
    task_count,
    repartition_by_task,
    drop_null_keys,
)
from wedgework.plans.scratch import MaterializedTable, materialize
from wedgework.plans.shapes import combine_summaries, union_by_name

_MIN_COLORS = 8
# Limits the edges a tile holds in memory: 16 million by default, or about 400 MB.
_SHARDS_PER_TILE = 800
_MIN_HEADS_PER_COLOR = 3


def orient_edges(graph: Graph) -> DataFrame:
    """Direct each edge from ``vertex`` to ``head``, in ascending order of degree and then id.

    Edges incident to a known leaf cannot be in a triangle and are dropped; in a sparse sample that is
    most edges.
    """
    non_leaf_edges = graph.with_rough_degrees(graph.edges, "uv").filter(
        "least(u_degree, v_degree) > 1"
    )
    u_is_source = col("u_degree") <= col("v_degree")
    return non_leaf_edges.withColumns(
        {
            "vertex": when(u_is_source, col("u")).otherwise(col("v")),
            "head": when(u_is_source, col("v")).otherwise(col("u")),
        }
    )


def forward_adjacency_lists(
    graph: Graph, *extra_aggs: Column, ranked: bool = False
) -> DataFrame:
    """Return ``vertex, heads`` and ``extra_aggs`` for each vertex that has forward neighbors.

    If the table is too large to broadcast, each list is sorted in edge orientation order, so that an edge
    only needs the heads after its own. This roughly halves the largest shuffle. Set ``ranked`` to sort
    the lists regardless of size.
    """
    keys = [*graph.by, "vertex"]
    oriented = orient_edges(graph).withColumn(
        "head_degree", greatest("u_degree", "v_degree")
    )
    # collect_list does not shrink the data, so aggregate only after the shuffle. Fix the partition count
    # because Spark would coalesce by byte size, which understates the cost of the later intersections.
    partitioned = drop_null_keys(oriented, keys).repartition(
        task_count(graph.spark, graph.size), *keys
    )
    heads = collect_list("head")
    if ranked or not graph.is_small:
        heads = sort_array(collect_list(struct("head_degree", "head")))["head"]
    return partitioned.groupBy(keys).agg(heads.alias("heads"), *extra_aggs)


def find_edge_apexes(graph: Graph, forward: DataFrame) -> DataFrame:
    """Return directed edges ``a, b`` with ``apexes``, the common forward neighbors that complete a triangle."""
    outgoing = forward.filter(size("heads") > 1).withColumnRenamed("vertex", "a")
    edges = outgoing.select("*", posexplode("heads").alias("position", "b"))
    if not graph.is_small:
        remaining_heads = F.slice("heads", col("position") + 2, size("heads"))
        edges = edges.filter("position + 1 < size(heads)").withColumn(
            "heads", remaining_heads
        )
    joined = graph.join_vertices(
        edges.drop("position"), "b", graph.neighbor_lists(forward)
    )
    return joined.withColumn("apexes", array_intersect("heads", "b_heads"))


def _tile_colors(graph: Graph) -> int:
    """Return the number of colors for :func:`_find_edge_apexes_tiled`.

    Returns 0 if the graph is small or its adjacency lists are too short to benefit from tiling.
    """
    spark, n_colors = graph.spark, _MIN_COLORS
    n_tiles = max(
        graph.size / (_SHARDS_PER_TILE * max_shard_rows(spark)),
        spark.sparkContext.defaultParallelism,
    )
    while comb(n_colors, 2) < n_tiles:
        n_colors += 1
    has_long_lists = graph.size >= _MIN_HEADS_PER_COLOR * n_colors * graph.degrees.size
    return n_colors if has_long_lists and not graph.is_small else 0


def _find_edge_apexes_tiled(graph: Graph, n_colors: int) -> DataFrame:
    """Like :func:`find_edge_apexes`, but an edge's ``apexes`` may be split across several rows.

    Vertices are hashed into colors, and each partition, or *tile*, holds the edges between two colors. It
    receives the heads of those colors from every adjacency list. Each head is therefore replicated
    ``n_colors - 1`` times regardless of list length, instead of once for every other head in its list.
    """
    by, n_tiles = graph.by, comb(n_colors, 2)

    def get_color(vertex_col: str) -> Column:
        return pmod(xxhash64(*by, vertex_col), lit(n_colors))

    def get_tile_id(color_a: Column | str, color_b: Column | str) -> Column:
        return (
            (pair_count(greatest(color_a, color_b)) + least(color_a, color_b))
            .cast("int")
            .alias("task")
        )

    heads_by_color = [
        collect_list(when(get_color("head") == color, col("head")))
        for color in range(n_colors)
    ]
    forward = forward_adjacency_lists(
        graph, array(*heads_by_color).alias("parts")
    ).drop("heads")
    sublists = forward.select("*", posexplode("parts").alias("color", "part"))
    color_pairs = sublists.select(
        "*", posexplode("parts").alias("other", "other_part")
    ).filter("color < other")
    heads = concat("part", "other_part").alias("heads")
    a_lists = color_pairs.select(
        *by, get_tile_id("color", "other"), col("vertex").alias("a"), heads
    )
    edges = repartition_by_task(a_lists.filter("size(heads) > 1"), n_tiles).withColumn(
        "b", explode("heads")
    )

    # Assign monochromatic edges to the tile for their color and the next color.
    vertex_color = get_color("vertex")
    other_color = when(
        col("color") == vertex_color, (vertex_color + 1) % n_colors
    ).otherwise(col("color"))
    b_lists = sublists.filter("size(part) > 0").select(
        *by, get_tile_id(vertex_color, other_color), "vertex", "part"
    )
    joined = copartitioned_join(
        edges,
        repartition_by_task(b_lists.toDF(*by, "task", "b", "b_heads"), n_tiles),
        [*by, "b"],
    )
    return joined.withColumn("apexes", array_intersect("heads", "b_heads"))


def _search_triangles(graph: Graph, forward: DataFrame | None = None) -> DataFrame:
    """Find each triangle once, as ``a, b, apexes`` rows, using the strategy that shuffles less data."""
    if n_colors := _tile_colors(graph):
        return _find_edge_apexes_tiled(graph, n_colors)
    return find_edge_apexes(
        graph, forward_adjacency_lists(graph) if forward is None else forward
    )


def triangle_fans(graph: Graph, forward: DataFrame | None = None) -> MaterializedTable:
    """Materialize triangles compactly as *fans*: one ``a, b, apexes`` row per edge on which any are found.

    The ``n_triangles`` metric holds the triangle count. Pass ``forward`` to reuse existing adjacency lists.
    """
    edge_keys = [*graph.by, "a", "b"]
    fans = (
        _search_triangles(graph, forward)
        .filter("size(apexes) > 0")
        .select(*edge_keys, "apexes")
    )
    if _tile_colors(graph):
        fans = fans.groupBy(edge_keys).agg(
            flatten(collect_list("apexes")).alias("apexes")
        )
    return materialize(fans, n_triangles=total(size("apexes")))


def explode_fans(fans: DataFrame, *keep_cols: str) -> DataFrame:
    """Explode ``a, b, apexes`` rows into one ``a, b, c`` row per triangle."""
    return fans.select(*keep_cols, "a", "b", explode("apexes").alias("c"))


def enumerate_triangles(graph: Graph) -> DataFrame:
    """Return one ``a, b, c`` row per triangle, with vertices in no particular order."""
    return explode_fans(_search_triangles(graph), *graph.by)


def with_sorted_vertices(triangles: DataFrame) -> DataFrame:
    """Add columns ``u < v < w`` holding the vertices ``a, b, c`` in sorted order."""
    middle = greatest(least("a", "b"), least(greatest("a", "b"), "c"))
    return triangles.withColumns(
        {"u": least(*"abc"), "v": middle, "w": greatest(*"abc")}
    )


def list_triangles(graph: Graph) -> DataFrame:
    """Return one row per triangle, with vertices ``u < v < w``."""
    return with_sorted_vertices(enumerate_triangles(graph)).drop(*"abc")


def labeled_triangles(
    graph: Graph, label_col: str, labeled_only: bool = False
) -> DataFrame:
    """Return triangles ``a, b, c`` with edge labels ``ab, ac, bc`` taken from ``label_col``.

    With ``labeled_only``, triangles whose three labels are all null are excluded; most are pruned
    before enumeration.
    """
    label_entry = when(col(label_col).isNotNull(), struct("head", label_col))
    forward = forward_adjacency_lists(
        graph, map_from_entries(collect_list(label_entry)).alias("labels")
    )
    fans = find_edge_apexes(graph, forward)
    if labeled_only:
        fans = fans.filter(size("labels") + size("b_labels") > 0)
    triangles = fans.withColumn("c", explode("apexes")).select(
        *graph.by,
        *"abc",
        try_element_at("labels", "b").alias("ab"),
        try_element_at("labels", "c").alias("ac"),
        try_element_at("b_labels", "c").alias("bc"),
    )
    return (
        triangles.dropna("all", subset=["ab", "ac", "bc"])
        if labeled_only
        else triangles
    )


def triangle_count(graph: Graph) -> DataFrame:
    """Count ``triangles`` overall or per ``graph.by`` group. Groups with no triangles may be absent."""
    return (
        _search_triangles(graph)
        .groupBy(*graph.by)
        .agg(total(size("apexes")).alias("triangles"))
    )


def count_edges_and_triangles(graph: Graph) -> DataFrame:
    """Return ``n_edges, triangles`` overall, or for each ``graph.by`` group with at least one edge."""
    edge_counts = graph.edges.groupBy(*graph.by).agg(count("*").alias("n_edges"))
    return combine_summaries(edge_counts, triangle_count(graph), on=graph.by).fillna(
        {"triangles": 0}
    )


def explode_triangle_vertices(
    triangles: DataFrame, *keep_cols: Column | str
) -> DataFrame:
    """Explode each triangle ``a, b, c`` into one row per ``vertex``."""
    return triangles.select(*keep_cols, explode(array("a", "b", "c")).alias("vertex"))


def vertex_triangles(graph: Graph, triangles: DataFrame | None = None) -> DataFrame:
    """Return ``vertex, degree, triangles`` for every vertex, counting the given triangles (default: all)."""
    by = graph.by
    triangle_vertices = explode_triangle_vertices(
        enumerate_triangles(graph) if triangles is None else triangles, *by
    )
    return (
        union_by_name([graph.degrees.rows, triangle_vertices])
        .groupBy(*by, "vertex")
        .agg(F.max("degree").alias("degree"), (count("*") - 1).alias("triangles"))
    )


def edge_support(graph: Graph, triangles: DataFrame | None = None) -> DataFrame:
    """Return ``u, v, support``, the number of triangles containing each edge.

    Only ``triangles`` are counted, if given. Edges in no triangle, such as bridges, have support 0.
    """
    by = graph.by
    edge_structs = array(
        *[struct(*ordered_endpoints(*side)) for side in ("ab", "ac", "bc")]
    )
    triangle_edges = (
        enumerate_triangles(graph) if triangles is None else triangles
    ).select(*by, inline(edge_structs))
    return (
        union_by_name([graph.edges.select(*by, "u", "v"), triangle_edges])
        .groupBy(*by, "u", "v")
        .agg((count("*") - 1).alias("support"))
    )
