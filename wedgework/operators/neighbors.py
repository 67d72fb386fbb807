"""Common neighbor counts, for requested vertex pairs and for all pairs with high Jaccard similarity."""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_xor,
    bool_or,
    ceil,
    col,
    desc,
    explode,
    explode_outer,
    greatest,
    least,
    lit,
    log2,
    pmod,
    row_number,
    sequence,
    stack,
    struct,
    when,
)

from wedgework.functions.hashing import mixed_hash
from wedgework.functions.numeric import floor_divide, power_of_two, total
from wedgework.operators.graph import (
    Graph,
    adjacency_blocks,
    lookup_vertices,
    ordered_endpoints,
    normalize_edges,
)
from wedgework.plans.joins import (
    with_join_hint,
    fits_broadcast,
    lookup,
    anti_join_stored,
    shard_count,
    max_shard_rows,
    sized_lists,
    tiled_join,
)
from wedgework.plans.scratch import SizedTable, materialize
from wedgework.validation import require_positive

# Candidate pair generation is split across tasks for any neighbor shared by more vertices than this.
_TILE_ROWS = 2_048
_MAX_TILES = 1_024

# The columns of a 128-bit bitmap in which each neighbor flips one hashed bit.
_BITMAP_COLUMNS = ("bitmap_low", "bitmap_high")


@dataclass(frozen=True)
class Neighborhoods:
    """The degrees and full adjacency lists of a subset of vertices, materialized separately from the graph.

    ``lists`` holds their :func:`adjacency_blocks`. ``arcs`` holds the same data as one row per vertex ``u``
    and neighbor ``v``, and has no more rows than the graph has edges.
    """

    degrees: SizedTable
    lists: SizedTable
    arcs: DataFrame


def common_neighbors(
    graph: Graph, pairs: DataFrame, neighborhoods: Neighborhoods | None = None
) -> SizedTable:
    """Add ``u_degree, v_degree, common_neighbors, is_edge`` to distinct pairs ``u < v``.

    Each neighbor of the lower-degree endpoint is checked for an edge to the other endpoint. The cost of
    a pair is therefore its smaller degree, and a hub's neighbors are scanned, block by block, only when
    it is paired with a larger hub. An endpoint that is not in the graph has degree 0.

    If given, ``neighborhoods`` is read instead of the full graph and must cover both endpoints of every pair.
    """
    by = graph.by
    degrees = neighborhoods.degrees if neighborhoods else graph.degrees
    pairs = lookup_vertices(pairs, "uv", degrees, by).fillna(
        0, ["u_degree", "v_degree"]
    )
    u_is_lower = col("u_degree") <= col("v_degree")
    orientation_cols = {
        "vertex": when(u_is_lower, col("u")).otherwise(col("v")),
        "other": when(u_is_lower, col("v")).otherwise(col("u")),
        "degree": least("u_degree", "v_degree"),
    }
    oriented_pairs = materialize(pairs.withColumns(orientation_cols))

    if neighborhoods:
        adjacency = neighborhoods.lists
        edges = neighborhoods.arcs
        tail, head = col("other"), col("neighbor")
    else:
        adjacency = _lower_endpoint_adjacency(graph, oriented_pairs)
        edges = graph.edges
        tail, head = ordered_endpoints("neighbor", "other")
    all_blocks = explode(sequence(lit(0), shard_count(graph.spark, "degree") - 1))
    pair_blocks = oriented_pairs.rows.withColumn("block", all_blocks)
    probes = lookup(pair_blocks, adjacency, [*by, "vertex", "block"], "left").select(
        *pairs.columns, "other", explode_outer("neighbors").alias("neighbor")
    )
    probes = probes.withColumns({"tail": tail, "head": head})
    edge_lookup = edges.select(*by, "u", "v", lit(1)).toDF(*by, "tail", "head", "hit")
    # Both sides are plain shuffles, so AQE can split the skewed partition of an edge that many pairs probe.
    joined = probes.join(
        with_join_hint(SizedTable(edge_lookup, graph.size)),
        [*by, "tail", "head"],
        "left",
    )
    pair_stats = joined.groupBy(pairs.columns).agg(
        F.count("hit").alias("common_neighbors"),
        bool_or(col("neighbor").eqNullSafe(col("other"))).alias("is_edge"),
    )
    return SizedTable(pair_stats, oriented_pairs.size)


def _lower_endpoint_adjacency(graph: Graph, oriented_pairs: SizedTable) -> SizedTable:
    lower_endpoints = oriented_pairs.rows.select(
        *graph.by, "vertex", "degree"
    ).distinct()
    n_lists = min(oriented_pairs.size, graph.degrees.size)
    blocks = adjacency_blocks(
        graph, SizedTable(lower_endpoints.filter("degree > 0"), n_lists)
    ).drop("degree")
    return sized_lists(blocks, n_lists, 2 * graph.size)


def common_neighbors_for_requests(graph: Graph, requests: DataFrame) -> DataFrame:
    """Compute :func:`common_neighbors` for each request ``src, dst`` with two different vertices.

    Other request columns are preserved. Duplicate pairs are computed only once.
    """
    join_keys = [*graph.by, "u", "v"]
    valid_requests = normalize_edges(requests, *requests.drop("src", "dst").columns)
    return lookup(
        valid_requests,
        common_neighbors(graph, valid_requests.select(join_keys).distinct()),
        join_keys,
    )


def triangle_closing_pairs(
    graph: Graph, min_common: int = 3, min_share: float = 0.5
) -> DataFrame:
    """Find all non-adjacent pairs ``u < v`` that meet the common neighbor and Jaccard similarity thresholds.

    A pair qualifies if it has at least ``min_common`` common neighbors and they make up at least
    ``min_share`` of ``all_neighbors``, the vertices adjacent to either endpoint. The result is exact:
    candidates come from a filter with no false negatives and are then verified with exact counts.
    """
    require_positive(min_common=min_common)
    if not 0 < min_share <= 1:
        raise ValueError(f"min_share must be above 0 and at most 1, got {min_share}")
    min_jaccard = Fraction(min_share).limit_denominator(1_000_000)
    candidates = materialize(_generate_candidate_pairs(graph, min_common, min_jaccard))
    neighborhoods = _materialize_neighborhoods(graph, candidates.rows)
    join_keys = [*graph.by, "u", "v"]
    pairs = SizedTable(candidates.rows.select(join_keys), candidates.size)
    unlinked_pairs = anti_join_stored(
        pairs, neighborhoods.arcs if neighborhoods else graph.edges, join_keys
    )
    if not fits_broadcast(graph.spark, graph.degrees.size):
        # The pairs may be sampled for hot keys, so materialize them to avoid rerunning the anti join per sample.
        unlinked_pairs = materialize(unlinked_pairs).rows
    n_common = col("common_neighbors")
    union_size = col("u_degree") + col("v_degree") - n_common
    meets_thresholds = (n_common >= min_common) & (
        n_common >= _ceil_share(union_size, min_jaccard)
    )
    pair_stats = common_neighbors(graph, unlinked_pairs, neighborhoods).rows
    return pair_stats.filter(meets_thresholds).select(
        *graph.by, "u", "v", n_common, union_size.alias("all_neighbors")
    )


def _materialize_neighborhoods(graph: Graph, pairs: DataFrame) -> Neighborhoods | None:
    """Materialize the neighbors of every endpoint in ``u, v, u_degree, v_degree`` in one pass over the graph.

    Returns None if they outnumber the graph's edges, since the edge table is then cheaper to read and join.
    """
    by = graph.by
    stacked_endpoints = stack(lit(2), "u", "u_degree", "v", "v_degree").alias(
        "vertex", "degree"
    )
    endpoints = materialize(
        pairs.select(*by, stacked_endpoints).distinct(), n_arcs=total("degree")
    )
    n_arcs = endpoints.metrics["n_arcs"]
    if n_arcs > graph.size:
        return None
    blocks = materialize(adjacency_blocks(graph, endpoints).drop("degree"))
    arcs = blocks.rows.select(
        *by, col("vertex").alias("u"), explode("neighbors").alias("v")
    )
    return Neighborhoods(endpoints, sized_lists(blocks.rows, blocks.size, n_arcs), arcs)


def _ceil_share(count: Column, share: Fraction) -> Column:
    """Compute ``ceil(count * share)`` with exact integer arithmetic."""
    return floor_divide(
        count * share.numerator + share.denominator - 1, share.denominator
    )


def _bitmap_of(element_col: str) -> dict[str, Column]:
    """Return the 64-bit words of a single element's bitmap, which has exactly one bit set."""
    bit_index = pmod(mixed_hash("bit", element_col), lit(64 * len(_BITMAP_COLUMNS)))
    return {
        word: when(
            floor_divide(bit_index, 64) == word_index, power_of_two(bit_index % 64)
        ).otherwise(0)
        for word_index, word in enumerate(_BITMAP_COLUMNS)
    }


def _rank_neighbors(graph: Graph, min_common: int, min_jaccard: Fraction) -> DataFrame:
    """Rank each vertex's neighbors by ascending degree; ``left`` is the length of the suffix starting at each.

    A hub's neighbors are ranked in ``2^level`` hash slices rather than in one task. Two sets that meet
    a Jaccard threshold also meet it in at least one slice, so there are no false negatives. Both
    vertices must be sliced the same way, so each is also replicated to the levels of the lower-degree
    vertices that it could match.
    """
    by = graph.by
    both_directions = stack(
        lit(2), "u", "u_degree", "v", "v_degree", "v", "v_degree", "u", "u_degree"
    )
    directed_edges = graph.join_both_ends(graph.degrees).select(
        *by, both_directions.alias("vertex", "degree", "neighbor", "popularity")
    )

    def slice_level(degree: Column) -> Column:
        return ceil(log2(shard_count(graph.spark, degree))).cast("int")

    degree = col("degree")
    edges_by_level = directed_edges.filter(degree >= min_common).withColumn(
        "level",
        explode(
            sequence(slice_level(_ceil_share(degree, min_jaccard)), slice_level(degree))
        ),
    )
    slice_id = pmod(mixed_hash("slice", "neighbor"), power_of_two("level"))
    slice_window = Window.partitionBy(*by, "vertex", "level", "slice")
    rank_window = slice_window.orderBy(desc("popularity"), desc("neighbor"))
    unbounded_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return edges_by_level.withColumn("slice", slice_id).withColumns(
        {
            **{
                word: bit_xor(mask).over(unbounded_window)
                for word, mask in _bitmap_of("neighbor").items()
            },
            "size": F.count("*").over(unbounded_window),
            "left": row_number().over(rank_window),
            "is_own_level": col("level") == slice_level(degree),
        }
    )


def _generate_candidate_pairs(
    graph: Graph, min_common: int, min_jaccard: Fraction
) -> DataFrame:
    """Generate a superset of the qualifying pairs, with degrees, by prefix filtering (Xiao, Wang, Lin and Yu 2008).

    In both lists of a qualifying pair, the suffix starting at the lowest-degree common neighbor contains
    all common neighbors. Only neighbors with a long enough suffix need to be joined, so a hub, which sorts
    last in nearly every list, does not generate pairs of its neighbors. A bitmap filter in the join then
    drops most false positives: the Hamming distance between two bitmaps is at most the size of the sets'
    symmetric difference (Sandes et al. 2020).
    """
    by = graph.by
    min_overlap = when(col("level") == 0, min_common).otherwise(1)

    def overlap_threshold(combined_size: Column) -> Column:
        return greatest(
            min_overlap, _ceil_share(combined_size, min_jaccard / (1 + min_jaccard))
        )

    prefixes = _rank_neighbors(graph, min_common, min_jaccard).filter(
        (col("popularity") > 1)
        & (col("left") >= greatest(min_overlap, _ceil_share(col("size"), min_jaccard)))
    )
    prefixes = materialize(prefixes).rows

    tile_rows = min(_TILE_ROWS, max_shard_rows(graph.spark))
    n_tiles = least(floor_divide("popularity", tile_rows) + 1, lit(_MAX_TILES))
    entry = struct("degree", "vertex", "size", "left", *_BITMAP_COLUMNS)
    join_keys = [*by, "level", "neighbor", "popularity"]
    # An unsliced set is only matched against sets at least as large, so a shorter prefix is enough.
    can_match_larger = col("left") >= overlap_threshold(2 * col("size"))
    smaller_sets = prefixes.filter(
        col("is_own_level") & ((col("level") > 0) | can_match_larger)
    )
    join_sides = smaller_sets.select(*join_keys, entry.alias("x")), prefixes.select(
        *join_keys, entry.alias("y")
    )
    total_size = col("x.size") + col("y.size")
    required_overlap = overlap_threshold(total_size)
    hamming_distance = sum(
        bit_count(col("x")[word].bitwiseXOR(col("y")[word])) for word in _BITMAP_COLUMNS
    )
    x_is_u = col("x.vertex") < col("y.vertex")
    u_degree = (
        when(x_is_u, col("x.degree")).otherwise(col("y.degree")).alias("u_degree")
    )
    v_degree = (
        when(x_is_u, col("y.degree")).otherwise(col("x.degree")).alias("v_degree")
    )
    return (
        tiled_join(*join_sides, join_keys, n_tiles)
        .filter(col("x") < col("y"))
        .filter(col("x.degree") >= _ceil_share(col("y.degree"), min_jaccard))
        .filter(least("x.left", "y.left") >= required_overlap)
        .filter(hamming_distance <= total_size - 2 * required_overlap)
        .select(*by, *ordered_endpoints("x.vertex", "y.vertex"), u_degree, v_degree)
        .distinct()
    )
