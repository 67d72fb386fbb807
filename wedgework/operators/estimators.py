"""Triangle count estimators based on vertex coloring and edge partitioning, with accuracy metrics.

Both estimators count the triangles preserved by a split into ``C`` parts and scale by ``C^2``
(Pagh and Tsourakakis 2012). Repetitions are keyed by a ``run`` column and share the same Spark stages.

Estimate-only operators take distinct ``u, v`` edges and search the union of their samples. The union contains
each edge once, so it never costs more to search than the full graph. Operators that compare against the exact
count take a :class:`Graph`. Both kinds enumerate each triangle once and test it against every sample.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    col,
    count,
    count_if,
    desc,
    inline,
    isnull,
    lit,
    struct,
    when,
)

from wedgework.functions.hashing import (
    DEFAULT_PRIME,
    DEFAULT_SEED,
    HashPair,
    affine_hash,
    edge_hash,
)
from wedgework.functions.literals import literal_structs, literal_table
from wedgework.functions.numeric import (
    median_of,
    median_with_zeros,
    relative_error,
    total,
)
from wedgework.operators.coloring import (
    Coloring,
    all_equal,
    bucket_edges,
    is_monochromatic_in_any,
    monochromatic_edges,
    index_hash_pairs,
    explode_monochromatic_runs,
)
from wedgework.operators.graph import Graph
from wedgework.operators.triangles import (
    explode_triangle_vertices,
    list_triangles,
    enumerate_triangles,
    triangle_count,
)
from wedgework.plans.joins import lookup
from wedgework.plans.scratch import ScratchScope, materialize
from wedgework.plans.shapes import repeat_rows, union_by_name, top_k
from wedgework.validation import require_positive

_STEPS_PER_SEARCH = 4


def _build_colorings(colors: int, hash_pairs: Sequence[HashPair]) -> list[Coloring]:
    require_positive(colors=colors, repetitions=len(hash_pairs))
    # With one color, every coloring samples the full graph, so a single run is enough.
    return [
        Coloring(colors, pair)
        for pair in (hash_pairs[:1] if colors == 1 else hash_pairs)
    ]


def _scaled_median(triangles: Column | str, colorings: Sequence[Coloring]) -> Column:
    """Aggregate one count per run into a median scaled by ``C^2``, treating missing runs as 0."""
    return (
        median_with_zeros(triangles, len(colorings)).cast("double")
        * colorings[0].colors ** 2
    )


def edge_sample_filter(
    colors: int, hash_pairs: Sequence[HashPair], u: str = "u", v: str = "v"
) -> Column:
    """Return a predicate for the edges sampled by at least one coloring.

    Spark pushes it below deduplication, so unsampled edges are never shuffled.
    """
    return is_monochromatic_in_any(_build_colorings(colors, hash_pairs), u, v)


def median_estimate(colors: int, hash_pairs: Sequence[HashPair]) -> Column:
    """Aggregate ``a, b, c`` triangles into a median estimate. The graph must include all sampled edges."""
    run_counts = [
        count_if(all_equal(*map(coloring.of, "abc")))
        for coloring in _build_colorings(colors, hash_pairs)
    ]
    return median_of(array(*run_counts), len(run_counts)).cast("double") * colors**2


def color_estimate(edges: DataFrame, coloring: Coloring) -> DataFrame:
    """Return one ``estimate`` row from a single coloring. Exact with one color."""
    sample = Graph.of(monochromatic_edges(edges, coloring).drop("color"))
    scaled = col("triangles") * coloring.colors**2
    return triangle_count(sample).select(scaled.alias("estimate"))


def median_color_estimate(
    edges: DataFrame,
    colors: int,
    hash_pairs: Sequence[HashPair],
    by: Sequence[str] = (),
) -> DataFrame:
    """Return the median ``estimate`` across colorings, using one coloring per hash pair.

    A ``by`` group with no sampled triangles may be missing from the output; its estimate is 0.
    """
    triangles = enumerate_triangles(
        Graph.of(edges.filter(edge_sample_filter(colors, hash_pairs)), by)
    )
    return triangles.groupBy(*by).agg(
        median_estimate(colors, hash_pairs).alias("estimate")
    )


def partition_estimate(
    edges: DataFrame, buckets: int, seed: int = DEFAULT_SEED, by: Sequence[str] = ()
) -> DataFrame:
    """Compute ``estimate`` from the triangles whose three edges share a bucket. Exact with one bucket."""
    counts = triangle_count(
        Graph.of(bucket_edges(edges, buckets, seed), [*by, "bucket"])
    )
    return counts.groupBy(*by).agg((total("triangles") * buckets**2).alias("estimate"))


def color_and_partition_estimates(
    edges: DataFrame,
    colors: int,
    hash_pairs: Sequence[HashPair],
    seed: int = DEFAULT_SEED,
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute ``color_estimate`` and ``partition_estimate`` in a single triangle search."""
    colorings = _build_colorings(colors, hash_pairs)
    # Treat each bucket as an additional run, numbered after the coloring runs.
    bucketed = bucket_edges(edges, colors, seed).withColumn(
        "run", col("bucket") + len(colorings)
    )
    samples = union_by_name(
        [explode_monochromatic_runs(edges, "uv", colorings), bucketed.drop("bucket")]
    )
    is_bucket = col("run") >= len(colorings)
    triangles = col("triangles")
    return (
        triangle_count(Graph.of(samples, [*by, "run"]))
        .groupBy(*by)
        .agg(
            _scaled_median(when(~is_bucket, triangles), colorings).alias(
                "color_estimate"
            ),
            (total(when(is_bucket, triangles)) * colors**2).alias("partition_estimate"),
        )
    )


def adaptive_color_estimate(
    edges: DataFrame,
    hash_pairs: Sequence[HashPair],
    colors: int = 64,
    tolerance: float = 0.05,
) -> DataFrame:
    """Halve ``colors`` until the median estimate converges or only one color is left.

    The estimate has converged when it is positive and within ``tolerance * estimate`` of the
    previous one. The samples are nested, so four steps share one search of their largest sample.
    Returns ``colors, estimate, is_final`` for each step.
    """
    require_positive(colors=colors, repetitions=len(hash_pairs))
    steps: list[tuple[int, float, bool]] = []
    previous = math.inf
    for n_colors, estimate in _iter_halving_estimates(edges, colors, hash_pairs):
        converged = estimate > 0 and abs(estimate - previous) / estimate <= tolerance
        steps.append((n_colors, estimate, converged or n_colors == 1))
        if converged:
            break
        previous = estimate
    return literal_table(
        edges.sparkSession, steps, "colors int, estimate double, is_final boolean"
    )


def _iter_halving_estimates(
    edges: DataFrame, colors: int, hash_pairs: Sequence[HashPair]
) -> Iterator[tuple[int, float]]:
    """Yield the color count and median estimate for each halving step, running searches lazily."""
    schedule = [colors >> i for i in range(colors.bit_length())]
    for start in range(0, len(schedule), _STEPS_PER_SEARCH):
        color_counts = schedule[start : start + _STEPS_PER_SEARCH]
        # The sample for an even color count is a subset of the sample for half that count.
        covering_counts = [
            n_colors
            for n_colors in color_counts
            if n_colors % 2 or n_colors == color_counts[-1]
        ]
        is_sampled = is_monochromatic_in_any(
            [
                coloring
                for n_colors in covering_counts
                for coloring in _build_colorings(n_colors, hash_pairs)
            ]
        )
        with ScratchScope() as scratch:
            triangles = enumerate_triangles(Graph.of(edges.filter(is_sampled)))
            estimates = triangles.agg(
                *[median_estimate(n_colors, hash_pairs) for n_colors in color_counts]
            ).first()
            scratch.sweep()
        yield from zip(color_counts, estimates, strict=True)


def color_estimate_runs(
    graph: Graph, colors: int, hash_pairs: DataFrame, prime: int = DEFAULT_PRIME
) -> DataFrame:
    """Return ``j, n_kept_edges, estimate, rel_error`` per ``j, a, b`` hash pair, for any number of pairs."""
    require_positive(colors=colors)
    runs = index_hash_pairs(hash_pairs, prime)

    def sample_per_run(df: DataFrame, vertex_cols: str) -> DataFrame:
        # One extra run has no hash pair and keeps every row, which yields the exact count.
        replicated = lookup(
            repeat_rows(df, "run", lit(runs.size + 1)), runs, ["run"], "left"
        )
        hashes = [
            affine_hash(vertex, col("a"), col("b"), prime) % colors
            for vertex in vertex_cols
        ]
        return replicated.filter(isnull("a") | all_equal(*hashes))

    count_inputs = [
        runs.rows.select("j"),
        sample_per_run(graph.edges, "uv").select("j", "u"),
        sample_per_run(enumerate_triangles(graph).toDF(*"uvw"), "uvw").select("j", "w"),
    ]
    count_exprs = [count("u").alias("n_kept_edges"), count("w").alias("triangles")]
    counts = materialize(
        union_by_name(count_inputs).groupBy("j").agg(*count_exprs),
        exact=F.max("triangles"),
    )
    estimate = col("triangles") * colors**2
    return counts.rows.filter("j IS NOT NULL").select(
        "j",
        "n_kept_edges",
        estimate.alias("estimate"),
        relative_error(estimate, lit(counts.metrics["exact"])).alias("rel_error"),
    )


def accuracy_sweep(
    graph: Graph,
    color_counts: Sequence[int],
    hash_pairs: Sequence[HashPair],
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Return the exact count, both estimates and their relative errors, one row per color count."""
    require_positive(colors=min(color_counts), repetitions=len(hash_pairs))
    color_rows = [(colors,) for colors in dict.fromkeys(color_counts)]

    def diff_hashes(first: Column, second: Column, third: Column) -> Column:
        # Three hashes are equal modulo C if and only if C divides both of these differences.
        return struct((second - first).alias("x"), (third - first).alias("y"))

    def estimate_from_sample(sample_col: str) -> Column:
        x, y = (col(f"{sample_col}.{field}") % col("colors") for field in "xy")
        return count_if(all_equal(lit(0), x, y)) * col("colors") * col("colors")

    run_diffs = {
        f"run_{i}": diff_hashes(*map(pair.of, "uvw"))
        for i, pair in enumerate(hash_pairs)
    }
    bucket_diffs = diff_hashes(*[edge_hash(*edge, seed) for edge in ("uv", "uw", "vw")])
    hashed = list_triangles(graph).withColumns({**run_diffs, "buckets": bucket_diffs})
    trials = hashed.select("*", inline(literal_structs(color_rows, "colors int")))
    median = median_of(
        array(*map(estimate_from_sample, run_diffs)), len(run_diffs)
    ).cast("double")
    estimates = (
        union_by_name([trials, literal_table(graph.spark, color_rows, "colors int")])
        .groupBy("colors")
        .agg(
            count("u").alias("triangles"),
            median.alias("color_estimate"),
            estimate_from_sample("buckets").alias("partition_estimate"),
        )
    )
    return estimates.withColumns(
        {
            "color_rel_error": relative_error("color_estimate", "triangles"),
            "partition_rel_error": relative_error("partition_estimate", "triangles"),
        }
    )


def top_triangle_vertices(
    graph: Graph, k: int, colors: int, hash_pairs: Sequence[HashPair]
) -> DataFrame:
    """Return ``vertex, rank, triangles, est_triangles`` for the top ``k`` vertices by triangle count.

    The estimate is the median across colorings. Ties are broken by ascending vertex id.
    """
    sample_flags = {
        f"run_{i}": all_equal(*map(coloring.of, "abc"))
        for i, coloring in enumerate(_build_colorings(colors, hash_pairs))
    }
    by = graph.by
    triangle_vertices = explode_triangle_vertices(
        enumerate_triangles(graph).withColumns(sample_flags), *by, *sample_flags
    )
    estimate = (
        median_of(array(*map(count_if, sample_flags)), len(sample_flags)).cast("double")
        * colors**2
    )
    counts = triangle_vertices.groupBy(*by, "vertex").agg(
        count("*").alias("triangles"), estimate.alias("est_triangles")
    )
    top_vertices = top_k(counts, k, [desc("triangles"), asc("vertex")], by)
    return top_vertices.select(*by, "vertex", "rank", "triangles", "est_triangles")
