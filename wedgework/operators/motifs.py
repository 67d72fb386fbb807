"""Exact counts of connected four-vertex motifs (Pinar, Seshadhri and Vishal 2017).

Counts are non-induced: a motif is counted once per edge set that forms it, regardless of other edges between
its vertices. Four of the six motifs have closed-form counts based on degrees and per-edge triangle counts.
4-cycles and 4-cliques are searched in degree order, which avoids generating pairs of a hub's neighbors.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    broadcast,
    coalesce,
    col,
    explode,
    lit,
    posexplode,
    size,
)

from wedgework.functions.numeric import WIDE_INTEGER, pair_count, total, wide_product
from wedgework.operators.graph import Graph
from wedgework.operators.triangles import (
    edge_support,
    explode_fans,
    forward_adjacency_lists,
    triangle_fans,
)
from wedgework.plans.joins import (
    find_hot_keys,
    copartitioned_join,
    task_count,
    repartition_by_keys,
    drop_null_keys,
)
from wedgework.plans.scratch import MaterializedTable, materialize
from wedgework.plans.shapes import combine_summaries, union_by_name

MOTIFS = (
    "stars",
    "paths",
    "tailed_triangles",
    "four_cycles",
    "diamonds",
    "four_cliques",
)


def count_four_vertex_motifs(graph: Graph) -> DataFrame:
    """Count the ``MOTIFS`` as ``decimal(38,0)``, in one row overall or one per ``graph.by`` group with an edge."""
    adjacency = materialize(
        forward_adjacency_lists(graph, ranked=True),
        n_wedges=total(pair_count(size("heads"))),
    )
    fans = triangle_fans(graph, adjacency.rows)
    counts = combine_summaries(
        _count_closed_form_motifs(graph, fans),
        _count_four_cycles(graph, adjacency),
        _count_four_cliques(fans, graph.by),
        on=graph.by,
    )
    count_cols = [
        coalesce(name, lit(0)).cast(WIDE_INTEGER).alias(name) for name in MOTIFS
    ]
    return counts.select(*graph.by, *count_cols)


def _count_closed_form_motifs(graph: Graph, fans: MaterializedTable) -> DataFrame:
    edges = edge_support(graph, explode_fans(fans.rows, *graph.by))
    for endpoint in "uv":
        edges = graph.join_vertices(edges, endpoint, graph.degrees)
    u_excess_degree = col("u_degree") - 1
    v_excess_degree = col("v_degree") - 1
    support = col("support")
    # Summing over edges counts each star 6 times (3 edges x 2 orders of the others) and each tailed triangle twice.
    ordered_pairs = wide_product(u_excess_degree, u_excess_degree - 1) + wide_product(
        v_excess_degree, v_excess_degree - 1
    )
    return edges.groupBy(*graph.by).agg(
        (total(ordered_pairs) / 6).alias("stars"),
        total(wide_product(u_excess_degree, v_excess_degree) - support).alias("paths"),
        (total(wide_product(support, u_excess_degree + v_excess_degree - 2)) / 2).alias(
            "tailed_triangles"
        ),
        _total_pairs(support).alias("diamonds"),
    )


def _count_four_cycles(graph: Graph, adjacency: MaterializedTable) -> DataFrame:
    """Count 4-cycles as pairs of two-hop paths from the highest-degree vertex, ``top``, to the opposite ``vertex``.

    Paths are shuffled by ``vertex`` as ``tops`` arrays and exploded only after the shuffle. A hub has too
    many paths for one task, so its rows skip the repartition and are pre-aggregated map-side.
    """
    by, vertex_keys = graph.by, [*graph.by, "vertex"]
    edges = adjacency.rows.select("*", posexplode("heads").alias("position", "head"))
    later_heads = F.slice("heads", col("position") + 2, size("heads"))
    via_lower = edges.filter("position + 1 < size(heads)").select(
        *by, "head", later_heads
    )
    neighbor_lists = graph.neighbor_lists(adjacency.rows)
    via_higher = graph.join_vertices(
        edges.select(*vertex_keys, "head"), "head", neighbor_lists
    )
    path_lists = union_by_name(
        df.toDF(*vertex_keys, "tops")
        for df in (via_lower, via_higher.select(*vertex_keys, "head_heads"))
    )

    hubs = find_hot_keys(graph.degrees.rows, "degree")
    n_tasks = task_count(graph.spark, 2 * adjacency.metrics["n_wedges"])
    split_dfs = [
        path_lists.join(broadcast(hubs.rows), vertex_keys, "anti").repartition(
            n_tasks, *vertex_keys
        )
    ]
    if hubs.size:
        split_dfs.append(path_lists.join(broadcast(hubs.rows), vertex_keys, "semi"))
    path_dfs = [df.withColumn("top", explode("tops")) for df in split_dfs]
    path_counts = union_by_name(
        df.groupBy(*vertex_keys, "top").count() for df in path_dfs
    )
    return (
        path_counts.filter("count > 1")
        .groupBy(*by)
        .agg(_total_pairs(col("count")).alias("four_cycles"))
    )


def _count_four_cliques(fans: MaterializedTable, by: Sequence[str]) -> DataFrame:
    """Count 4-cliques by intersecting the apexes of the two edges at each triangle's lowest-ranked vertex."""
    partition_keys = [*by, "a"]
    n_tasks = task_count(fans.rows.sparkSession, fans.metrics["n_triangles"])
    partitioned = repartition_by_keys(
        drop_null_keys(fans.rows, [*partition_keys, "b"]), partition_keys, n_tasks
    )
    triangles = partitioned.filter("size(apexes) > 1").withColumn(
        "b", explode("apexes")
    )
    joined = copartitioned_join(
        triangles,
        partitioned.withColumnRenamed("apexes", "b_apexes"),
        [*partition_keys, "b"],
    )
    n_common_apexes = size(array_intersect("apexes", "b_apexes"))
    return joined.groupBy(*by).agg(total(n_common_apexes).alias("four_cliques"))


def _total_pairs(n: Column) -> Column:
    return total(wide_product(n, n - 1)) / 2
