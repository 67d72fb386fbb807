"""Incremental triangle enumeration: find the triangles that new edges add to a graph."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    explode,
    isnull,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from wedgework.functions.hashing import mixed_hash
from wedgework.operators.graph import (
    arcs,
    explode_endpoints,
    lookup_vertices,
    ordered_endpoints,
)
from wedgework.plans.joins import (
    fits_broadcast,
    find_hot_keys,
    copartitioned_join,
    task_count,
    repartition_by_keys,
    drop_null_keys,
)
from wedgework.plans.scratch import MaterializedTable, SizedTable, materialize
from wedgework.plans.shapes import union_by_name

# Degrees are estimated by sampling one in this many edges. The estimates affect performance, never results.
_DEGREE_STRIDE = 8
_HIGH_DEGREE_THRESHOLD = 32


def find_new_triangles(
    existing_edges: DataFrame,
    new_edges: SizedTable,
    by: Sequence[str] = (),
    arrival: str | None = None,
) -> DataFrame:
    """Return each triangle ``a, b, c`` that has at least one new edge, exactly once.

    ``existing_edges`` and ``new_edges`` must be disjoint sets of distinct edges ``u < v``. If ``arrival``
    names the new edges' arrival time column, ``closed_at`` is the arrival time of a triangle's last edge.

    The neighbors of each new edge's lower-degree endpoint are checked against its other endpoint, so
    triangles made only of existing edges are never enumerated. Existing edges are shuffled once, with hub
    edges salted across several tasks. If the new edges can be broadcast, existing edges that share no
    endpoint with them are filtered out on read.
    """
    spark = existing_edges.sparkSession
    timestamped_edges = new_edges.rows.select(
        *by, "u", "v", (col(arrival) if arrival else lit(0)).alias("at")
    )
    edges = union_by_name([timestamped_edges, existing_edges.select(*by, "u", "v")])
    directed_edges = drop_null_keys(
        arcs(edges, [*by, "at"]), [*by, "vertex", "neighbor"]
    )
    if fits_broadcast(spark, 2 * new_edges.size):
        directed_edges = directed_edges.join(
            broadcast(explode_endpoints(timestamped_edges, by)), [*by, "vertex"], "semi"
        )
    high_degrees = _find_high_degree_vertices(directed_edges, by)
    hubs = find_hot_keys(high_degrees.rows, "degree").rows
    n_tasks = task_count(spark, directed_edges.count())

    def repartition_salted(
        df: DataFrame, endpoint: str, neighbor: str | None = None
    ) -> DataFrame:
        """Repartition by ``endpoint``, salting hubs by ``neighbor`` or, if omitted, replicating to all their shards."""
        with_shards = df.join(
            broadcast(hubs.withColumnRenamed("vertex", endpoint)),
            [*by, endpoint],
            "left",
        )
        n_shards = coalesce("_shards", lit(1))
        all_shards = explode(sequence(lit(0), n_shards - 1))
        shard = pmod(xxhash64(neighbor), n_shards) if neighbor else all_shards
        partitioned = repartition_by_keys(
            with_shards.withColumn("_shard", shard), [*by, endpoint, "_shard"], n_tasks
        )
        return partitioned.drop("_shard", "_shards")

    adjacency = repartition_salted(directed_edges, "vertex", "neighbor").select(
        "task", *by, "vertex", "neighbor", "at"
    )
    ac, bc = (adjacency.toDF("task", *by, *side, side) for side in ("ac", "bc"))
    ab = repartition_salted(
        _orient_by_degree(edges.filter("at IS NOT NULL"), high_degrees, by), "a"
    )
    wedges = (
        copartitioned_join(ab, ac, [*by, "a"])
        .filter(precedes_new_edge("ac"))
        .select(*by, *"abc", "at")
    )
    triangles = copartitioned_join(
        repartition_salted(wedges, "b", "c"), bc, [*by, "b", "c"]
    ).filter(precedes_new_edge("bc"))
    return triangles.select(*by, *"abc", col("at").alias("closed_at"))


def _find_high_degree_vertices(
    directed_edges: DataFrame, by: Sequence[str]
) -> MaterializedTable:
    """Estimate degrees from a sample and return ``vertex, degree`` for those at or above the threshold."""
    sample = directed_edges.filter(
        pmod(mixed_hash("degree", "vertex", "neighbor"), lit(_DEGREE_STRIDE)) == 0
    )
    estimates = sample.groupBy(*by, "vertex").agg(
        (count("*") * _DEGREE_STRIDE).alias("degree")
    )
    return materialize(estimates.filter(col("degree") >= _HIGH_DEGREE_THRESHOLD))


def _orient_by_degree(
    edges: DataFrame, high_degrees: SizedTable, by: Sequence[str]
) -> DataFrame:
    u_is_lower = zeroifnull("u_degree") <= zeroifnull("v_degree")
    u = col("u")
    v = col("v")
    endpoints = when(u_is_lower, u).otherwise(v).alias("a"), when(
        u_is_lower, v
    ).otherwise(u).alias("b")
    return lookup_vertices(edges, "uv", high_degrees, by).select(*by, *endpoints, "at")


def precedes_new_edge(side: str) -> Column:
    """Check whether ``side`` already existed or sorts before the new edge ``a, b``, to avoid duplicate triangles."""
    sort_key = struct(col(side).alias("at"), *ordered_endpoints(*side))
    return isnull(side) | (sort_key < struct("at", *ordered_endpoints("a", "b")))
