"""K-trusses: subgraphs in which every edge is in at least ``k - 2`` triangles (Cohen 2008).

A triangle's *level* is the largest ``k - 2`` for which it belongs to the k-truss. Triangles are
enumerated once, with an upper bound as their initial level, and two alternating steps tighten the bounds:

1. Each task peels its own block of triangles to local convergence (:mod:`.peeling`).
2. Spark checks the boundary edges shared between blocks: if an edge has fewer than ``h`` triangles of
   level ``h`` or more, all of them are capped below ``h`` (the h-index rule of Sariyüce, Seshadhri
   and Pinar 2018).

When the second step lowers no bounds, the levels are exact. Nearby triangles share a logical partition
(the ``place`` column) and blocks consist of whole partitions, so most cascading updates finish within one
pass. Later passes peel and write only the partitions affected by the check, and recheck only the edges of
triangles whose level decreased. Partitions are merged if convergence is slow.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial
from itertools import count

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    isnull,
    least,
    lit,
    size,
    stack,
    when,
)

from wedgework.functions.hashing import mixed_hash
from wedgework.operators import peeling
from wedgework.operators.components import find_local_clusters
from wedgework.operators.graph import (
    Graph,
    lookup_vertices,
    ordered_endpoints,
    normalize_edges,
)
from wedgework.operators.peeling import SIDES, SUPPORTS
from wedgework.operators.triangles import (
    edge_support,
    explode_fans,
    with_sorted_vertices,
    triangle_fans,
)
from wedgework.plans.joins import (
    copartitioned_join,
    lookup,
    lookup_each,
    max_shard_rows,
    shuffle_partitions,
    sized,
    repartition_by_task,
    repartition_by_keys,
    drop_null_keys,
)
from wedgework.plans.scratch import (
    MaterializedTable,
    ScratchScope,
    SizedTable,
    materialize,
)
from wedgework.plans.shapes import union_by_name

# Serialize the peeling module by value so this package need not be installed on executors.
cloudpickle.register_pickle_by_value(peeling)

# Sets the block size and the maximum logical partition size: 500,000 triangles by default.
_SHARDS_PER_BLOCK = 25
_MIN_TASK_TRIANGLES = 4000
_PASSES_PER_MERGE = 5
_MAX_DEGREE_RATIO = 8
_NO_BOUND = 2**31 - 1


def k_truss(graph: Graph, k: int) -> DataFrame:
    """Return ``u, v, support`` for the largest subgraph whose edges all have support of at least ``k - 2``."""
    if k < 2:
        raise ValueError(f"k must be at least 2, got {k}")
    if k == 2:
        return edge_support(graph)
    triangles = _triangle_levels(graph, only_level=k - 2)
    return (
        _explode_triangle_edges(triangles, graph.by)
        .groupBy(*graph.by, "u", "v")
        .agg(F.count("*").alias("support"))
    )


def truss_decomposition(graph: Graph) -> DataFrame:
    """Return each edge ``u, v`` with its ``trussness``, the largest ``k`` whose k-truss contains it."""
    edge_keys = [*graph.by, "u", "v"]
    triangle_edges = _explode_triangle_edges(
        _triangle_levels(graph), [*graph.by, "level"]
    )
    trussness = coalesce(F.max("level"), lit(0)) + 2
    return (
        union_by_name([graph.edges.select(edge_keys), triangle_edges])
        .groupBy(edge_keys)
        .agg(trussness.alias("trussness"))
    )


def _triangle_levels(graph: Graph, only_level: int | None = None) -> DataFrame:
    """Return triangles ``u, v, w`` with their ``level``, limited to those that reach ``only_level`` if set."""
    by, lowest = graph.by, only_level or 0
    edge_keys = [*by, "u", "v"]
    meets_min_level = col("level") >= lowest
    with ScratchScope() as scratch:
        triangles = _with_shared_support(_partition_triangles(graph), by)
        initial_level = lit(only_level or _NO_BOUND)
        peeled = _peel(
            triangles.withColumn("level", initial_level), initial_level, by, lowest
        )
        scratch.sweep(peeled)
        state = peeled.rows.where(meets_min_level)
        candidate_edges = _boundary_edges(state, by)
        for n_passes in count(1):
            edge_bounds = materialize(_find_under_supported_edges(candidate_edges, by))
            if not edge_bounds.size:
                break
            if n_passes % _PASSES_PER_MERGE == 0:
                merged = _merge_adjacent_partitions(state, by)
                scratch.sweep(merged, edge_bounds)
                state, candidate_edges = merged.rows, _boundary_edges(merged.rows, by)
            active_partitions = materialize(
                lookup(candidate_edges, edge_bounds, edge_keys, "semi")
                .select("place")
                .distinct()
            )
            active_triangles = _join_triangle_edges(
                lookup(state, active_partitions, ["place"], "semi"), edge_bounds, by
            )
            bound = least("level", *[f"{side}_bound" for side in SIDES])
            peeled = _peel(active_triangles.repartition("place"), bound, by, lowest)
            state = union_by_name(
                [
                    lookup(state, active_partitions, ["place"], "anti"),
                    peeled.rows.where(meets_min_level),
                ]
            )
            changed_edges = _boundary_edges(
                peeled.rows.where("level < level_before"), by
            )
            changed_keys = sized(
                changed_edges.select(edge_keys).distinct(),
                at_most=len(SIDES) * peeled.size,
            )
            candidate_edges = materialize(
                lookup(_boundary_edges(state, by), changed_keys, edge_keys, "semi")
            ).rows
    return state


def _partition_triangles(graph: Graph) -> SizedTable:
    """Assign each triangle a logical partition (``place``) based on the cluster of its lowest-degree vertex.

    Triangles are shuffled once, as fans, to the ``task`` that owns their partition. A cluster that exceeds
    the block size is split into one partition per fan.
    """
    by = graph.by
    fans = triangle_fans(graph)
    clusters = find_local_clusters(
        _build_affinity_graph(graph, fans.rows), weight="count"
    )
    fan_sizes = fans.rows.select(
        *by, col("a").alias("vertex"), size("apexes").alias("count")
    )
    per_vertex = union_by_name([fan_sizes, clusters.rows]).groupBy(
        *by, col("vertex").alias("a")
    )
    per_vertex = per_vertex.agg(
        F.sum("count").alias("count"), F.max("component").alias("a_component")
    )
    target_partition = mixed_hash("group", *by, coalesce("a_component", "a")).alias(
        "target"
    )
    cluster_sizes = per_vertex.groupBy(target_partition).agg(
        F.sum("count").alias("count")
    )
    oversized_clusters = materialize(
        cluster_sizes.where(col("count") > _max_block_rows(cluster_sizes))
    )

    clustered_fans = lookup_vertices(fans.rows, "a", clusters, by).select(
        "*", target_partition
    )
    joined = lookup(clustered_fans, oversized_clusters, ["target"], "left")
    partition_key = when(isnull("count"), col("target")).otherwise(
        mixed_hash("side", *by, "a", "b")
    )
    keyed_fans = drop_null_keys(
        joined.select(*by, "a", "b", "apexes", partition_key.alias("place")), [*by, "a"]
    )
    n_triangles = fans.metrics["n_triangles"]
    # Sorting improves shuffle compression, since fans in the same logical partition repeat a few ids.
    sorted_fans = keyed_fans.sortWithinPartitions("place", "a")
    shuffled = repartition_by_keys(
        sorted_fans, ["place"], _first_pass_task_count(keyed_fans, n_triangles)
    )
    return SizedTable(
        with_sorted_vertices(explode_fans(shuffled, *by, "task", "place")).drop(*"abc"),
        n_triangles,
    )


def _first_pass_task_count(df: DataFrame, n_triangles: int) -> int:
    """Return a task count that keeps all cores busy and limits each task to roughly one block."""
    spark = df.sparkSession
    n_cores = min(shuffle_partitions(spark), spark.sparkContext.defaultParallelism)
    n_blocks = n_triangles // max(_max_block_rows(df), _MIN_TASK_TRIANGLES) + 1
    return max(
        min(n_cores, n_triangles // min(_max_block_rows(df), _MIN_TASK_TRIANGLES) + 1),
        n_blocks,
    )


def _merge_adjacent_partitions(
    state: DataFrame, by: Sequence[str]
) -> MaterializedTable:
    """Merge adjacent logical partitions so that updates cascading across them need fewer passes."""
    boundary_groups = _boundary_edges(state, by).groupBy(*by, "u", "v")
    partition_edges = boundary_groups.agg(
        F.min("place").alias("src"), F.max("place").alias("dst")
    )
    clusters = find_local_clusters(
        Graph.of(normalize_edges(partition_edges).groupBy("u", "v").count()),
        weight="count",
    )
    partition_mapping = SizedTable(clusters.rows.toDF("place", "target"), clusters.size)
    return _reassign_within_capacity(
        lookup(state, partition_mapping, ["place"], "left"), clusters.size + 1
    )


def _reassign_within_capacity(
    triangles: DataFrame, n_targets: int
) -> MaterializedTable:
    """Set ``place`` to ``target``, unless the target partition would exceed the block size."""
    target_sizes = sized(triangles.groupBy("target").count(), at_most=n_targets)
    fits_in_block = col("count") <= _max_block_rows(triangles)
    reassigned = lookup(triangles, target_sizes, ["target"], "left").withColumn(
        "place", when(fits_in_block, col("target")).otherwise(col("place"))
    )
    return materialize(reassigned.drop("target", "count"))


def _build_affinity_graph(graph: Graph, fans: DataFrame) -> Graph:
    """Build a graph of the fan edges between vertices of similar degree, weighted by triangle ``count``.

    Excluding the other edges prevents hubs from clustering unrelated triangles together.
    """
    weighted_edges = graph.with_rough_degrees(
        fans.select(*graph.by, "a", "b", size("apexes").alias("count")), "ab"
    )
    affinity_edges = weighted_edges.where(
        col("b_degree") <= _MAX_DEGREE_RATIO * col("a_degree")
    )
    return Graph.of(
        affinity_edges.select(*graph.by, *ordered_endpoints("a", "b"), "count"),
        graph.by,
    )


def _with_shared_support(triangles: SizedTable, by: Sequence[str]) -> DataFrame:
    """Add ``<side>_support``: the global support of edges shared between logical partitions, otherwise 0.

    The triangles are not shuffled. Each task emits one partial count per edge, and only the totals of
    shared edges are joined back.
    """
    edge_keys = [*by, "u", "v"]
    local_counts = _explode_triangle_edges(
        triangles.rows, [*by, "task", "place"]
    ).groupBy("task", *edge_keys)
    local_counts = local_counts.agg(
        F.count("*").alias("count"), (F.min("place") < F.max("place")).alias("is_split")
    )
    with_support = local_counts.withColumn(
        "support", F.sum("count").over(Window.partitionBy(edge_keys))
    )
    shared_edges = with_support.where("is_split OR count < support").select(
        "task", *edge_keys, "support"
    )
    shared_edges = repartition_by_task(
        drop_null_keys(shared_edges, edge_keys),
        _first_pass_task_count(shared_edges, triangles.size),
    )
    joined = triangles.rows
    for side in SIDES:
        side_support = shared_edges.toDF("task", *by, *side, f"{side}_support")
        joined = copartitioned_join(joined, side_support, [*by, *side], "left")
    return joined.fillna(0, SUPPORTS)


def _max_block_rows(triangles: DataFrame) -> int:
    return _SHARDS_PER_BLOCK * max_shard_rows(triangles.sparkSession)


def _peel(
    triangles: DataFrame, bound: Column, by: Sequence[str], lowest: int
) -> MaterializedTable:
    """Cap each ``level`` at ``bound`` and peel locally, saving the previous level as ``level_before``.

    All triangles with the same ``place`` must be colocated in one task.
    """
    peel_fn = partial(
        peeling.peel_blocks, by=by, block_rows=_max_block_rows(triangles), lowest=lowest
    )
    level_cols = col("level").alias("level_before"), bound.alias("level")
    bounded = triangles.select(*by, *"uvw", "place", *SUPPORTS, *level_cols)
    return materialize(
        bounded.sortWithinPartitions("place", *"uvw").mapInPandas(
            peel_fn, bounded.schema
        )
    )


def _boundary_edges(triangles: DataFrame, by: Sequence[str]) -> DataFrame:
    edge_cols = [name for side in SIDES for name in (*side, f"{side}_support")]
    stacked_edges = stack(lit(len(SIDES)), *edge_cols).alias("u", "v", "support")
    return triangles.select(*by, "place", "level", stacked_edges).where("support > 0")


def _find_under_supported_edges(
    triangle_edges: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Return ``u, v, bound`` for edges whose h-index (``bound``) is below their highest triangle level."""
    edge_keys = [*by, "u", "v"]
    level_counts = triangle_edges.groupBy(*edge_keys, "level").count()
    cumulative_count = F.sum("count").over(
        Window.partitionBy(edge_keys).orderBy(desc("level"))
    )
    return (
        level_counts.withColumn("sustained", least("level", cumulative_count))
        .groupBy(edge_keys)
        .agg(
            F.max("sustained").cast("int").alias("bound"), F.max("level").alias("level")
        )
        .where("bound < level")
        .drop("level")
    )


def _explode_triangle_edges(
    triangles: DataFrame, keep_cols: Sequence[str]
) -> DataFrame:
    """Explode each triangle ``u < v < w`` into one ``u, v`` row per edge."""
    return triangles.select(
        *keep_cols, stack(lit(len(SIDES)), *"".join(SIDES)).alias("u", "v")
    )


def _join_triangle_edges(
    triangles: DataFrame, edges: SizedTable, by: Sequence[str]
) -> DataFrame:
    """Left join each triangle edge to a ``u, v, <metric>`` table, adding ``<side>_<metric>`` columns."""
    metric_col = edges.rows.columns[-1]
    lookup_tables = {
        (*by, *side): SizedTable(
            edges.rows.toDF(*by, *side, f"{side}_{metric_col}"), edges.size
        )
        for side in SIDES
    }
    return lookup_each(triangles, lookup_tables, "left")
