"""Exact item frequencies and the statistics derived from them.

A *histogram* is a DataFrame ``item, freq`` with one row per item. It is built with map-side partial
aggregation, so even a heavily skewed item contributes only one row per task to the shuffle.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    count,
    count_if,
    desc,
    exp,
    lit,
    log,
    regr_intercept,
    regr_r2,
    regr_slope,
    struct,
    when,
)

from wedgework.functions.numeric import normalized_moment, sum_of_squares, total
from wedgework.plans.shapes import repeat_rows, union_by_name, top_k
from wedgework.validation import require_nonempty_range


def filter_items_in_range(items: DataFrame, lower: int, upper: int) -> DataFrame:
    """Return the rows whose ``item`` is in ``[lower, upper]``. Supports batch and streaming input."""
    require_nonempty_range(lower, upper)
    return items.filter(col("item").between(lower, upper))


def item_frequencies(
    items: DataFrame, by: Sequence[Column | str] = (), weight: str | None = None
) -> DataFrame:
    """Build a histogram per group by counting rows, or by summing the ``weight`` column if given.

    Rows with a null item or weight are ignored. Supports batch and streaming input.
    """
    valid_items = items.filter(col("item").isNotNull())
    if weight is None:
        return valid_items.groupBy(*by, "item").agg(count("*").alias("freq"))
    valid_items = valid_items.filter(col(weight).isNotNull())
    return valid_items.groupBy(*by, "item").agg(F.sum(weight).alias("freq"))


def most_frequent_item() -> Column:
    """Return an aggregate that finds a histogram's most frequent item as a struct ``(minus_freq, item)``.

    Ties go to the smaller item. Partial results can be merged with ``min``.
    """
    return F.min(struct((-col("freq")).alias("minus_freq"), "item"))


def frequency_moments(
    histogram: DataFrame, by: Sequence[str] = (), *extra_aggs: Column
) -> DataFrame:
    """Compute ``n_items, n_distinct, f2, f2_norm`` and any ``extra_aggs`` for each group.

    ``f2``, the second frequency moment, is the exact sum of squared frequencies.
    """
    moments = histogram.groupBy(*by).agg(
        total("freq").alias("n_items"),
        count_if(col("freq") != 0).alias("n_distinct"),
        sum_of_squares("freq").alias("f2"),
        *extra_aggs,
    )
    return moments.withColumn("f2_norm", normalized_moment("f2", "n_items"))


def top_items(histogram: DataFrame, k: int, by: Sequence[str] = ()) -> DataFrame:
    """Return ``item, rank, freq`` for the ``k`` most frequent items per group; ties go to the smaller item."""
    ranked = top_k(histogram, k, [desc("freq"), asc("item")], by)
    return ranked.select(*by, "item", "rank", "freq")


def top_item_shares(histogram: DataFrame, k: int, by: Sequence[str]) -> DataFrame:
    """Return :func:`top_items` with each item's ``share`` of its group's total frequency."""
    group_totals = histogram.groupBy(*by).agg(F.sum("freq").alias("n_items"))
    top_with_totals = top_items(histogram, k, by).join(group_totals, list(by))
    return top_with_totals.withColumn("share", col("freq") / col("n_items")).drop(
        "n_items"
    )


def key_skew_profile(keys_by_label: Mapping[str, DataFrame]) -> DataFrame:
    """Compute the frequency moments and most frequent key of each single-column DataFrame of integer keys.

    ``f2`` is the row count of a self-join on the key, and ``top_freq`` is the size of its largest shuffle group.
    """
    profiles = []
    for label, key_df in keys_by_label.items():
        histogram = item_frequencies(
            key_df.toDF("item").select(col("item").cast("long"))
        )
        moments = frequency_moments(histogram, (), most_frequent_item().alias("top"))
        profiles.append(moments.withColumn("key_column", lit(label)))
    return union_by_name(profiles).select(
        "key_column",
        "n_items",
        "n_distinct",
        "f2",
        "f2_norm",
        col("top.item").alias("top_item"),
        coalesce(-col("top.minus_freq"), lit(0)).alias("top_freq"),
    )


def fit_power_law(histogram: DataFrame) -> DataFrame:
    """Fit ``freq = fitted_top_freq * rank ^ -exponent`` by least squares on a log-log scale.

    Returns one row ``n_distinct, exponent, fitted_top_freq, r_squared``; the fit is null unless at least
    two frequencies differ. Items are never sorted: those with equal frequency take consecutive ranks, so
    only the distinct frequencies need ordering, and a stream of length ``N`` has at most ``sqrt(2N)``.
    """
    freq_counts = histogram.groupBy("freq").agg(count("*").alias("n_items"))
    rank_offset = F.sum("n_items").over(Window.orderBy(desc("freq"))) - col("n_items")
    ranks = repeat_rows(
        freq_counts.withColumn("ahead", rank_offset),
        "place",
        col("n_items"),
        spread=True,
    )
    log_rank = log(col("ahead") + col("place") + 1)
    log_freq = log("freq")
    has_variance = F.min("freq") < F.max("freq")
    return ranks.agg(
        count("*").alias("n_distinct"),
        when(has_variance, -regr_slope(log_freq, log_rank)).alias("exponent"),
        when(has_variance, exp(regr_intercept(log_freq, log_rank))).alias(
            "fitted_top_freq"
        ),
        when(has_variance, regr_r2(log_freq, log_rank)).alias("r_squared"),
    )
