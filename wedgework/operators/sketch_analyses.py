"""Sketch-based analyses of two streams, or of two periods of the same stream."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, count_if, lit, when

from wedgework.functions.numeric import relative_error, total, wide_product
from wedgework.operators.frequencies import item_frequencies, top_items
from wedgework.operators.sketch import CountSketch, SketchSpec
from wedgework.plans.joins import lookup
from wedgework.plans.scratch import SizedTable, materialize
from wedgework.plans.shapes import combine_summaries, top_k


def join_size(left: DataFrame, right: DataFrame, spec: SketchSpec) -> DataFrame:
    """Return one row of ``join_size, join_size_est, rel_error`` for an inner join on ``item``.

    The join itself is never run: the exact size is computed from the two histograms.
    """
    left_freqs = item_frequencies(left)
    right_freqs = item_frequencies(right)
    matched = left_freqs.join(right_freqs.withColumnRenamed("freq", "other"), "item")
    exact_size = matched.agg(total(wide_product("freq", "other")).alias("join_size"))
    est_size = CountSketch.of(left_freqs, spec, "freq").inner_product(
        CountSketch.of(right_freqs, spec, "freq")
    )
    summary = combine_summaries(exact_size, est_size.toDF("join_size_est"))
    return summary.withColumn("rel_error", relative_error("join_size_est", "join_size"))


def _period_frequencies(items: DataFrame, is_later: Column) -> DataFrame:
    grouped = items.filter(col("item").isNotNull()).groupBy("item")
    return materialize(
        grouped.agg(
            count_if(~is_later).alias("freq_early"),
            count_if(is_later).alias("freq_later"),
        )
    ).rows


def heavy_changers(
    items: DataFrame, is_later: Column, spec: SketchSpec, k: int
) -> DataFrame:
    """Return ``item, freq_early, freq_later, est_change`` for the top ``k`` items by absolute change.

    ``est_change`` is estimated from the later sketch minus the early one. Sketches are linear, so
    the difference sketch is built directly, using the frequency changes as weights.
    """
    change = col("freq_later") - col("freq_early")
    period_freqs = _period_frequencies(items, is_later)
    diff_sketch = CountSketch.of(
        period_freqs.withColumn("change", change), spec, "change"
    )
    top_changers = top_k(period_freqs, k, [F.abs(change).desc(), asc("item")]).drop(
        "rank"
    )
    return diff_sketch.estimate(top_changers, "est_change")


def learned_heavy_item_sketch(
    items: DataFrame, is_later: Column, spec: SketchSpec, n_learned: int
) -> DataFrame:
    """Return ``item, is_learned, freq, est_freq`` for every item in the later period.

    The early period's top ``n_learned`` heavy hitters are counted exactly and excluded from the sketch,
    which removes the largest errors from the other estimates (Hsu, Indyk, Katabi and Vakilian 2019).
    """
    period_freqs = _period_frequencies(items, is_later)
    early_freqs, later_freqs = (
        period_freqs.select("item", col(freq_col).alias("freq")).filter("freq > 0")
        for freq_col in ("freq_early", "freq_later")
    )
    heavy_hitters = top_items(early_freqs, n_learned).select(
        "item", lit(True).alias("is_learned")
    )
    flagged = lookup(
        later_freqs, SizedTable(heavy_hitters, n_learned), ["item"], "left"
    ).fillna({"is_learned": False})
    estimates = CountSketch.of(flagged.filter("NOT is_learned"), spec, "freq").estimate(
        flagged
    )
    est_freq = when(col("is_learned"), col("freq")).otherwise(col("est_freq"))
    return estimates.select("item", "is_learned", "freq", est_freq.alias("est_freq"))
