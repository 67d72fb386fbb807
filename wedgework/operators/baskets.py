"""Edge and triangle counts for the co-occurrence graph, which links items that share a basket.

A basket of ``n`` items is a clique of ``n * (n - 1) / 2`` edges, so only baskets up to a size
threshold are expanded into edges. Larger baskets are counted exactly with closed-form formulas.
Items that belong to the same set of large baskets form an equivalence *class*. Two classes
*overlap* if they share a large basket, in which case every member of one is adjacent to every
member of the other. This handles skew: even a basket with a third of all rows reduces to one count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    coalesce,
    col,
    collect_set,
    count_distinct,
    explode,
    inline,
    length,
    lit,
    posexplode,
    sort_array,
    stack,
    struct,
    when,
    xxhash64,
)

from wedgework.functions.hashing import mixed_hash
from wedgework.functions.numeric import pair_count, total, wide_product
from wedgework.operators.graph import Graph, lookup_vertices, ordered_endpoints
from wedgework.operators.triangles import count_edges_and_triangles, labeled_triangles
from wedgework.plans.joins import lookup, sized, tiled_join
from wedgework.plans.scratch import MaterializedTable, SizedTable, materialize
from wedgework.plans.shapes import union_by_name
from wedgework.validation import require_positive

MAX_EXPANDED_BASKET = 128
_TILES = 64


def cooccurrence_triangles(
    df: DataFrame, max_expanded: int = MAX_EXPANDED_BASKET
) -> DataFrame:
    """Return one ``n_edges, triangles`` row for the graph of ``basket, item`` rows, ignoring nulls.

    ``max_expanded`` only affects how a basket is counted, never the result. Raises an error if a
    count overflows 64 bits.
    """
    require_positive(max_expanded=max_expanded)
    df = df.filter("basket IS NOT NULL AND item IS NOT NULL").select("basket", "item")
    basket_sizes = (
        df.groupBy("basket").count().withColumn("tier", length(F.bin("count")))
    )
    large_baskets = materialize(
        basket_sizes.filter(col("count") > max_expanded), tiers=collect_set("tier")
    )
    if not large_baskets.size:
        return count_edges_and_triangles(Graph.of(_expand_small_baskets(df).distinct()))

    df = materialize(df.distinct()).rows
    formula_baskets = _select_formula_baskets(df, large_baskets)
    classes = _build_equivalence_classes(_filter_by_baskets(df, formula_baskets))
    overlaps = _find_class_overlaps(_filter_by_baskets(df, formula_baskets), classes)
    medium_df = _filter_by_baskets(
        _filter_by_baskets(df, large_baskets), formula_baskets, "anti"
    )
    edges = [
        _expand_small_baskets(_filter_by_baskets(df, large_baskets, "anti")),
        _expand_baskets_tiled(medium_df),
    ]
    expanded_graph = Graph.of(union_by_name(edges).distinct())
    plain_graph = Graph.of(
        _exclude_large_basket_edges(expanded_graph, classes, overlaps)
    )
    partial_counts = [
        count_edges_and_triangles(plain_graph),
        *_count_within_large_baskets(classes, overlaps),
        _count_three_class_triangles(plain_graph, classes, overlaps),
        *_count_two_plain_edge_triangles(plain_graph, overlaps),
    ]
    return union_by_name(partial_counts).agg(
        total("n_edges").alias("n_edges"), total("triangles").alias("triangles")
    )


def _filter_by_baskets(
    df: DataFrame, baskets: SizedTable, how: str = "semi"
) -> DataFrame:
    return lookup(df, baskets, ["basket"], how)


def _select_formula_baskets(
    df: DataFrame, large_baskets: MaterializedTable
) -> SizedTable:
    """Select the baskets to count by formula: all those at or above the lowest-cost ``tier`` cutoff.

    A tier covers the sizes between consecutive powers of two. Medium baskets can split the largest
    ones into so many classes that searching the classes costs more than expanding the medium
    baskets. A basket's search cost is cubic in its class count, or in its item count if expanded.
    The number of selected baskets is not capped.
    """
    cutoffs = sorted(large_baskets.metrics["tiers"])
    if len(cutoffs) == 1:
        return large_baskets
    large_df = _filter_by_baskets(df, large_baskets, "inner")

    def class_for_cutoff(cutoff: int) -> Column:
        fingerprint = bit_xor(
            when(col("tier") >= cutoff, mixed_hash("class", "basket"))
        )
        return struct(lit(cutoff).alias("cut"), fingerprint.alias("class"))

    item_classes = large_df.groupBy("item").agg(
        array(*map(class_for_cutoff, cutoffs)).alias("classes")
    )
    members = lookup(
        large_df, materialize(item_classes.select("item", inline("classes"))), ["item"]
    )
    member_key = when(col("tier") >= col("cut"), col("class")).otherwise(
        xxhash64("item")
    )
    sizes = members.groupBy("cut", "basket").agg(count_distinct(member_key).alias("n"))
    min_cost_row = (
        sizes.groupBy("cut")
        .agg(F.sum(F.pow("n", 3)).alias("cost"))
        .orderBy("cost", "cut")
        .first()
    )
    return SizedTable(
        large_baskets.rows.filter(col("tier") >= min_cost_row.cut), large_baskets.size
    )


def _expand_baskets_tiled(df: DataFrame) -> DataFrame:
    """Expand baskets that are too large for a single task into edges, using a tiled self-join."""
    join_sides = df.toDF("basket", "u"), df.toDF("basket", "v")
    return (
        tiled_join(*join_sides, ["basket"], lit(_TILES)).filter("u < v").drop("basket")
    )


def _expand_small_baskets(df: DataFrame) -> DataFrame:
    """Expand baskets into edges. Each basket must be small enough to collect into an array."""
    by_basket = df.repartition("basket").groupBy("basket")
    baskets = by_basket.agg(sort_array(collect_set("item")).alias("items"))
    exploded = baskets.select("items", posexplode("items").alias("place", "u"))
    remaining_items = F.slice("items", col("place") + 2, F.size("items"))
    return exploded.select("u", explode(remaining_items).alias("v"))


def _build_equivalence_classes(df: DataFrame) -> MaterializedTable:
    """Return ``vertex, class, size`` for the items in the baskets counted by formula.

    The class id is its smallest member. Each item's basket set is represented by a 128-bit
    fingerprint to avoid collecting the baskets into a single row.
    """
    fingerprint_cols = ["high", "low"]
    hash_exprs = [
        bit_xor(mixed_hash(name, "basket")).alias(name) for name in fingerprint_cols
    ]
    items = materialize(df.groupBy(col("item").alias("vertex")).agg(*hash_exprs))
    classes = items.rows.groupBy(fingerprint_cols).agg(
        F.min("vertex").alias("class"), F.count("*").alias("size")
    )
    members = lookup(items.rows, sized(classes, items.size), fingerprint_cols).drop(
        *fingerprint_cols
    )
    return materialize(members)


def _classes_by_basket(df: DataFrame, classes: MaterializedTable) -> DataFrame:
    representatives = lookup(
        df.withColumnRenamed("item", "vertex"), _class_sizes(classes), ["vertex"]
    )
    return representatives.select("basket", "vertex", "size")


def _find_class_overlaps(
    df: DataFrame, classes: MaterializedTable
) -> MaterializedTable:
    """Return ``u, u_size, v, v_size`` for each pair of classes that share a basket."""
    basket_classes = materialize(_classes_by_basket(df, classes)).rows
    join_sides = basket_classes.toDF("basket", "u", "u_size"), basket_classes.toDF(
        "basket", "v", "v_size"
    )
    overlaps = (
        tiled_join(*join_sides, ["basket"], lit(_TILES)).filter("u < v").drop("basket")
    )
    return materialize(overlaps.distinct())


def _class_sizes(classes: MaterializedTable) -> SizedTable:
    """Return ``vertex, size`` for the representative of each class."""
    return SizedTable(classes.rows.filter("vertex = class").drop("class"), classes.size)


def _exclude_large_basket_edges(
    graph: Graph, classes: MaterializedTable, overlaps: MaterializedTable
) -> DataFrame:
    """Return ``u, v, u_class, v_class`` for *plain* edges: those not in any basket counted by formula."""
    edges = graph.join_both_ends(classes, "left").filter(
        ~coalesce(col("u_class") == col("v_class"), lit(False))
    )
    # An item without a class uses its own id as the join key, which never matches an overlap.
    low, high = ordered_endpoints(coalesce("u_class", "u"), coalesce("v_class", "v"))
    overlap_keys = SizedTable(
        overlaps.rows.select("u", "v").toDF("low", "high"), overlaps.size
    )
    plain_edges = lookup(
        edges.withColumns({"low": low, "high": high}),
        overlap_keys,
        ["low", "high"],
        "anti",
    )
    return plain_edges.select("u", "v", "u_class", "v_class")


def _select_counts(
    df: DataFrame, triangles: Column, n_edges: Column | None = None
) -> DataFrame:
    n_edges = lit(0) if n_edges is None else n_edges
    return df.select(n_edges.alias("n_edges"), triangles.alias("triangles"))


def _count_within_large_baskets(
    classes: MaterializedTable, overlaps: MaterializedTable
) -> list[DataFrame]:
    """Count the large baskets' edges, and their triangles that span one or two classes."""
    size = col("size")
    u_size = col("u_size")
    v_size = col("v_size")
    # The cast raises on overflow, whereas integer division would silently wrap around.
    one_class_triangles = (wide_product(pair_count(size), size - 2) / 3).cast("long")
    two_class_triangles = pair_count(u_size) * v_size + pair_count(v_size) * u_size
    return [
        _select_counts(
            _class_sizes(classes).rows, one_class_triangles, pair_count(size)
        ),
        _select_counts(overlaps.rows, two_class_triangles, u_size * v_size),
    ]


def _count_three_class_triangles(
    plain_graph: Graph, classes: MaterializedTable, overlaps: MaterializedTable
) -> DataFrame:
    """Count the triangles that span three classes and have at most one plain edge.

    Searches the class-level graph, whose edges are either overlaps or aggregated plain edges.
    """
    plain_edge_counts = (
        plain_graph.edges.dropna(subset=["u_class", "v_class"])
        .groupBy(*ordered_endpoints("u_class", "v_class"))
        .agg(F.count("*").alias("n_plain"))
    )
    class_graph = Graph.of(
        union_by_name([plain_edge_counts, overlaps.rows.select("u", "v")])
    )
    triangles = lookup_vertices(
        labeled_triangles(class_graph, "n_plain"), "abc", _class_sizes(classes)
    )
    ab, ac, bc, a, b, c = map(col, ("ab", "ac", "bc", "a_size", "b_size", "c_size"))
    count = (
        when(ac.isNull() & bc.isNull(), coalesce(ab, a * b) * c)
        .when(ab.isNull() & bc.isNull(), ac * b)
        .when(ab.isNull() & ac.isNull(), bc * a)
    )
    return _select_counts(triangles, count)


def _count_two_plain_edge_triangles(
    plain_graph: Graph, overlaps: MaterializedTable
) -> list[DataFrame]:
    """Count the triangles where a wedge of two plain edges is closed by a large-basket edge.

    The wedge's endpoints are either in one class or in two overlapping classes. The second case is
    found as item-class-class triangles in a graph whose vertices are tagged as items or classes.
    """
    both_directions = stack(lit(2), "u", "v_class", "v", "u_class").alias(
        "item", "class"
    )
    neighbor_counts = materialize(
        plain_graph.edges.select(both_directions)
        .dropna()
        .groupBy("item", "class")
        .count()
    ).rows

    def tag_vertex(vertex: str, is_class: bool) -> Column:
        return struct(lit(is_class).alias("is_class"), col(vertex).alias("id"))

    edges = [
        neighbor_counts.select(
            tag_vertex("item", False).alias("u"),
            tag_vertex("class", True).alias("v"),
            "count",
        ),
        overlaps.rows.select(
            tag_vertex("u", True).alias("u"), tag_vertex("v", True).alias("v")
        ),
    ]
    triangles = labeled_triangles(
        Graph.of(union_by_name(edges)), "count", labeled_only=True
    )
    ab, ac, bc = (coalesce(edge_col, lit(1)) for edge_col in ("ab", "ac", "bc"))
    return [
        _select_counts(neighbor_counts, pair_count("count")),
        _select_counts(triangles, ab * ac * bc),
    ]
