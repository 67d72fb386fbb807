"""Exact stream statistics for many item ranges at once, using only equi-joins.

The 64-bit items are treated as leaves of a prefix tree that branches on one byte per level. A *node* is a
prefix ``item >> shift``. Every range is the disjoint union of at most a few thousand nodes, and every
item belongs to exactly eight. Items are aggregated per node and nodes per range, so the cost per
item is independent of both the number of ranges and how much they overlap.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_union,
    bitwise_not,
    call_function,
    col,
    explode,
    greatest,
    least,
    lit,
    sequence,
    shiftright,
    when,
)

from wedgework.functions.numeric import normalized_moment, total
from wedgework.operators.frequencies import frequency_moments, most_frequent_item
from wedgework.plans.joins import lookup
from wedgework.plans.scratch import SizedTable, materialize

_BITS_PER_LEVEL = 8
_SHIFTS = list(range(0, 64, _BITS_PER_LEVEL))
_LAST_CHILD = 2**_BITS_PER_LEVEL - 1
_NODE_KEY = ["shift", "prefix"]


def validate_ranges(ranges: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split ``range_id, range_left, range_right`` into valid rows and rejected rows with a ``reason``."""
    left = col("range_left")
    right = col("range_right")
    reason = when(left.isNull() | right.isNull(), "an end is missing").when(
        left > right, "the left end is above the right end"
    )
    return ranges.filter(left <= right), ranges.withColumn("reason", reason).dropna(
        subset="reason"
    )


def range_reports(histogram: DataFrame, ranges: DataFrame) -> DataFrame:
    """Compute ``range_id, n_in_range, n_distinct, f2, f2_norm, top_item`` for each valid range."""
    range_nodes = materialize(_covering_nodes(ranges))
    item_nodes = histogram.withColumn("shift", explode(lit(_SHIFTS)))
    item_nodes = item_nodes.withColumn("prefix", _shift_right("item", col("shift")))
    matched = lookup(
        item_nodes,
        SizedTable(range_nodes.rows.select(_NODE_KEY).distinct(), range_nodes.size),
        _NODE_KEY,
        "semi",
    )
    node_stats = frequency_moments(
        matched, _NODE_KEY, most_frequent_item().alias("top")
    )
    return (
        lookup(
            range_nodes.rows,
            SizedTable(node_stats, range_nodes.size),
            _NODE_KEY,
            "left",
        )
        .groupBy("range_id")
        .agg(
            total("n_items").alias("n_in_range"),
            total("n_distinct").alias("n_distinct"),
            total("f2").alias("f2"),
            normalized_moment(total("f2"), total("n_items")).alias("f2_norm"),
            F.min("top")["item"].alias("top_item"),
        )
    )


def _shift_right(col_name: str, n_bits: Column) -> Column:
    return call_function("shiftright", col(col_name).cast("long"), n_bits)


def _covering_nodes(ranges: DataFrame) -> DataFrame:
    """Return ``range_id, shift, prefix`` for each node that is contained in a range while its parent is not."""
    shift = col("shift")

    def is_in_range(prefix: Column, n_bits: Column) -> Column:
        node_start = call_function("shiftleft", prefix, n_bits)
        suffix_mask = bitwise_not(
            call_function("shiftleft", lit(-1).cast("long"), n_bits)
        )
        return (node_start >= col("range_left")) & (
            node_start.bitwiseOR(suffix_mask) <= col("range_right")
        )

    # A covering node either contains one of the range's bounds or is a sibling of a node that does.
    left_prefix = _shift_right("range_left", shift)
    right_prefix = _shift_right("range_right", shift)
    siblings = array_union(
        sequence(left_prefix, least(right_prefix, left_prefix.bitwiseOR(_LAST_CHILD))),
        sequence(
            greatest(left_prefix, right_prefix.bitwiseAND(~_LAST_CHILD)), right_prefix
        ),
    )
    parent_in_range = (shift < _SHIFTS[-1]) & is_in_range(
        shiftright("prefix", _BITS_PER_LEVEL), shift + _BITS_PER_LEVEL
    )
    return (
        ranges.withColumn("shift", explode(lit(_SHIFTS)))
        .withColumn("prefix", explode(siblings))
        .filter(is_in_range(col("prefix"), shift) & ~parent_in_range)
        .select("range_id", *_NODE_KEY)
    )
