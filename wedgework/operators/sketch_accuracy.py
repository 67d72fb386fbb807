"""Accuracy evaluation and width tuning for Count Sketches.

All operators take the exact histogram ``item, freq`` and sketch it with the frequencies as weights.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    expr,
    inline,
    length,
    lit,
    median,
    pmod,
    shiftright,
    when,
)

from wedgework.functions.hashing import (
    DEFAULT_PRIME,
    DEFAULT_SEED,
    HashPair,
    affine_hash,
    md5_sign,
)
from wedgework.functions.literals import literal_structs, literal_table
from wedgework.functions.numeric import (
    normalized_moment,
    power_of_two,
    relative_error,
    sum_of_squares,
    total,
)
from wedgework.operators.frequencies import frequency_moments, top_items
from wedgework.operators.sketch import CELL_KEY, SIGN_MODES, CountSketch, SketchSpec
from wedgework.plans.joins import lookup
from wedgework.plans.scratch import SizedTable, materialize
from wedgework.plans.shapes import (
    repeat_rows,
    combine_summaries,
    union_by_name,
    unpivot_columns,
)
from wedgework.validation import require_positive


def _total_relative_error() -> Column:
    return total(relative_error("est_freq", "freq"))


def top_items_with_estimates(
    histogram: DataFrame, sketch: CountSketch, k: int
) -> DataFrame:
    """Return ``item, rank, freq, est_freq`` for the top ``k`` items by exact frequency."""
    return sketch.estimate(top_items(histogram, k))


def top_k_relative_error(
    histogram: DataFrame, sketch: CountSketch, k_values: Sequence[int]
) -> DataFrame:
    """Return ``k, n_items, avg_rel_error`` over the ``k`` most frequent items, for each of ``k_values``.

    The total error is divided by ``k`` even if there are fewer than ``k`` items.
    """
    require_positive(k=min(k_values))
    cutoffs = [(k,) for k in dict.fromkeys(k_values)]
    top_estimates = top_items_with_estimates(histogram, sketch, max(k_values))
    within_cutoff = top_estimates.select(
        "*", inline(literal_structs(cutoffs, "k int"))
    ).filter("rank <= k")
    return (
        union_by_name(
            [within_cutoff, literal_table(histogram.sparkSession, cutoffs, "k int")]
        )
        .groupBy("k")
        .agg(
            count("item").alias("n_items"),
            (_total_relative_error() / col("k")).alias("avg_rel_error"),
        )
    )


def moments_with_estimate(histogram: DataFrame, sketch: CountSketch) -> DataFrame:
    """Return one row with the exact frequency moments, plus ``f2_est`` and ``f2_est_norm``."""
    return combine_summaries(
        frequency_moments(histogram), sketch.second_moment().drop("n_items")
    )


def error_by_frequency(histogram: DataFrame, sketch: CountSketch) -> DataFrame:
    """Summarize estimation errors by ``band``, the item's frequency rounded down to a power of two."""
    band = power_of_two(length(F.bin("freq")) - 1)
    abs_error = F.abs(col("freq") - col("est_freq"))
    return (
        sketch.estimate(histogram)
        .groupBy(band.alias("band"))
        .agg(
            count("*").alias("n_items"),
            avg(abs_error).alias("mean_abs_error"),
            F.max(abs_error).alias("max_abs_error"),
            avg(abs_error / col("freq")).alias("mean_rel_error"),
            count_if(col("est_freq") < 0).alias("n_negative"),
        )
    )


class _SharedHashRows:
    """Sketch rows for multiple specs. Rows that differ only in width share one hash computation."""

    def __init__(self, spark: SparkSession, specs: Mapping[int, SketchSpec]):
        self._signs: dict[str, Column] = {}
        self._hashes: dict[tuple[int, HashPair, str], Column] = {}
        for spec in specs.values():
            if not self._hashes.keys() >= set(self._identities(spec)):
                self._signs |= spec.signs
                self._hashes |= zip(self._identities(spec), spec.positions, strict=True)
        hash_ids = {hash_key: hash_id for hash_id, hash_key in enumerate(self._hashes)}
        layout_rows = [
            (hash_ids[hash_key], spec_id, row_id, spec.width)
            for spec_id, spec in specs.items()
            for row_id, hash_key in enumerate(self._identities(spec))
        ]
        schema = "hash_id int, spec_id long, row_id int, width int"
        self.layout = SizedTable(
            literal_table(spark, layout_rows, schema), len(layout_rows)
        )

    @staticmethod
    def _identities(spec: SketchSpec) -> Iterator[tuple[int, HashPair, str]]:
        return zip(range(spec.depth), spec.pairs, spec.sign_names, strict=True)

    def positions(self, histogram: DataFrame) -> DataFrame:
        """Return ``item, freq, hash_id, position, sign`` for each item and shared hash."""
        return unpivot_columns(
            histogram.withColumns(self._signs),
            ["item", "freq"],
            "hash_id",
            position=list(self._hashes.values()),
            sign=[sign_name for _, _, sign_name in self._hashes],
        )


class _SettingsTableRows:
    """Like :class:`_SharedHashRows`, but built from a settings table and a table of hash pairs.

    Each sketch uses the first ``sketch_depth`` pairs. Each pair defines two hashes: an even ``hash_id``
    with the shared sign, and an odd one with a per-row sign.
    """

    def __init__(self, settings: DataFrame, pairs: SizedTable):
        self._pairs = pairs
        layout_rows = repeat_rows(settings, "row_id", col("sketch_depth")).selectExpr(
            "2 * row_id + int(sign_mode = 'per_row') AS hash_id",
            "spec_id",
            "row_id",
            "sketch_width AS width",
        )
        max_odd_hash_id = expr("max(hash_id * (hash_id % 2))")
        self.layout = materialize(
            layout_rows, last=F.max("hash_id"), last_odd=max_odd_hash_id
        )

    def positions(self, histogram: DataFrame) -> DataFrame:
        """Return ``item, freq, hash_id, position, sign`` for each item and hash in use."""
        hash_id = col("hash_id")
        layout_metrics = self.layout.metrics
        is_shared = hash_id % 2 == 0
        signed_items = histogram.withColumn(
            "shared_sign", md5_sign("item", str(DEFAULT_SEED))
        )
        replicated = repeat_rows(
            signed_items, "hash_id", lit(layout_metrics["last"] + 1)
        )
        replicated = replicated.filter(
            is_shared | (hash_id <= layout_metrics["last_odd"])
        )
        joined = lookup(
            replicated.withColumn("run", shiftright(hash_id, 1)), self._pairs, ["run"]
        )
        per_row_sign = md5_sign(concat_ws(":", "j", "item"), str(DEFAULT_SEED))
        return joined.select(
            "item",
            "freq",
            "hash_id",
            affine_hash("item", col("a"), col("b"), DEFAULT_PRIME).alias("position"),
            when(is_shared, col("shared_sign")).otherwise(per_row_sign).alias("sign"),
        )


def compare_sketches(
    histogram: DataFrame, specs: Mapping[int, SketchSpec], k: int
) -> DataFrame:
    """Compute ``spec_id, avg_rel_error, f2_norm, f2_est_norm`` for each spec in one pass over the items.

    Items are pre-aggregated once per shared hash, over its full range, and then re-bucketed for each
    width. The affine hash's range is bounded by its prime, so extra widths add no per-item cost.
    """
    return _compute_accuracy_metrics(
        histogram, _SharedHashRows(histogram.sparkSession, specs), k
    )


def compare_settings(
    histogram: DataFrame, settings: DataFrame, pairs: SizedTable, k: int
) -> DataFrame:
    """Compute the metrics of :func:`compare_sketches` for a settings table of any size.

    ``settings`` has the columns ``spec_id, sketch_depth, sketch_width, sign_mode``. Each sketch uses the
    first ``sketch_depth`` pairs from :func:`.coloring.index_hash_pairs` and salts per-row signs with ``j``.
    """
    return _compute_accuracy_metrics(histogram, _SettingsTableRows(settings, pairs), k)


def _compute_accuracy_metrics(
    histogram: DataFrame, hash_rows: _SharedHashRows | _SettingsTableRows, k: int
) -> DataFrame:
    require_positive(k=k)
    if not hash_rows.layout.size:
        schema = (
            "spec_id long, avg_rel_error double, f2_norm double, f2_est_norm double"
        )
        return literal_table(histogram.sparkSession, [], schema)

    def assign_buckets(positions: DataFrame) -> DataFrame:
        return lookup(positions, hash_rows.layout, ["hash_id"]).withColumn(
            "bucket", pmod("position", "width")
        )

    exact_freqs = materialize(
        histogram, n_items=total("freq"), f2=sum_of_squares("freq").cast("double")
    )
    position_sums = (
        hash_rows.positions(exact_freqs.rows)
        .groupBy("hash_id", "position")
        .agg(F.sum(col("sign") * col("freq")).alias("counter"))
    )
    cell_keys = ["spec_id", *CELL_KEY]
    counters = materialize(
        assign_buckets(position_sums)
        .groupBy(cell_keys)
        .agg(F.sum("counter").alias("counter"))
    )
    top_estimates = (
        assign_buckets(hash_rows.positions(top_items(exact_freqs.rows, k)))
        .join(counters.rows, cell_keys)
        .groupBy("spec_id", "item", "freq")
        .agg(median(col("sign") * col("counter")).alias("est_freq"))
        .select("spec_id", "freq", "est_freq")
    )
    row_sums = (
        union_by_name([counters.rows, hash_rows.layout.rows])
        .groupBy("spec_id", "row_id")
        .agg(sum_of_squares("counter").alias("row_sum"))
    )
    n_items = lit(exact_freqs.metrics["n_items"])
    return (
        union_by_name([top_estimates, row_sums])
        .groupBy("spec_id")
        .agg(
            (_total_relative_error() / k).alias("avg_rel_error"),
            normalized_moment(lit(exact_freqs.metrics["f2"]), n_items).alias("f2_norm"),
            normalized_moment(median("row_sum"), n_items).alias("f2_est_norm"),
        )
    )


def validate_sketch_settings(
    settings: DataFrame, n_pairs: int
) -> tuple[DataFrame, DataFrame]:
    """Split ``sketch_depth, sketch_width, sign_mode`` rows into valid rows and rejects with a ``reason``."""

    def is_false_or_null(condition: Column) -> Column:
        return ~coalesce(condition, lit(False))

    reason = (
        when(
            is_false_or_null(col("sketch_depth").between(1, n_pairs)),
            f"depth is not 1 to {n_pairs}",
        )
        .when(is_false_or_null(col("sketch_width") >= 1), "width is not at least 1")
        .when(
            is_false_or_null(col("sign_mode").isin(*SIGN_MODES)), "sign mode is unknown"
        )
    )
    with_reason = settings.withColumn("reason", reason)
    return settings.filter(reason.isNull()), with_reason.dropna(subset="reason")


def search_sketch_width(
    histogram: DataFrame, base_spec: SketchSpec, max_width: int, k: int, target: float
) -> DataFrame:
    """Double the width until the top-``k`` error is at most ``target``, or ``max_width`` is reached.

    Returns ``width, avg_rel_error, meets_target`` up to that width. All widths are evaluated in a
    single pass, which is cheaper than even two passes of one width each.
    """
    widths = [
        base_spec.width << n for n in range((max_width // base_spec.width).bit_length())
    ]
    specs = {width: replace(base_spec, width=width) for width in widths}
    results = compare_sketches(histogram, specs, k).select(
        col("spec_id").cast("int").alias("width"),
        "avg_rel_error",
        (col("avg_rel_error") <= target).alias("meets_target"),
    )
    preceding_window = Window.orderBy("width").rowsBetween(
        Window.unboundedPreceding, -1
    )
    already_met = count_if("meets_target").over(preceding_window) > 0
    return (
        results.withColumn("already_met", already_met)
        .filter("NOT already_met")
        .drop("already_met")
    )
