"""Data-skipping filters that let a small update avoid scanning most of a large table sorted by key.

Parquet stores min/max statistics for every page, so only the pages that can match such a filter
are read. The filters are bounded in size and may match extra rows, but never drop a row the update needs.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, pmod, shiftright

from wedgework.functions.hashing import mixed_hash

N_BUCKETS = 4096
_RANGE_BITS = 8
# Ranges closer together than this are merged, since they share Parquet pages anyway.
_MIN_GAP = 4096


def hash_bucket(*key_cols: Column | str) -> Column:
    """Return a hash bucket to use as the storage sort key when a key has no useful natural order."""
    return pmod(mixed_hash("bucket", *key_cols), lit(N_BUCKETS)).cast("int")


def in_buckets(column: str, buckets: Collection[int]) -> Column:
    """Build a filter matching ``buckets``, or all rows if there are too many buckets to skip any page."""
    if not 0 < len(buckets) <= N_BUCKETS // 4:
        return lit(bool(buckets))
    return expr(f"{column} IN ({', '.join(map(str, buckets))})")


def block_pruning_filter(
    column: str, values: DataFrame, least: int, greatest: int
) -> Column:
    """Build a range filter on an integer ``column`` from the min and max of ``values`` in each block."""
    shift = max((greatest - least).bit_length() - _RANGE_BITS, 0)
    block_bounds = values.groupBy(shiftright(column, shift)).agg(
        F.min(column), F.max(column)
    )
    ranges: list[tuple[int, int]] = []
    for _, lower, upper in sorted(block_bounds.collect()):
        should_merge = ranges and lower - ranges[-1][1] < _MIN_GAP
        ranges.append((ranges.pop()[0] if should_merge else lower, upper))
    return _in_ranges(col(column), ranges)


def _in_ranges(value: Column, ranges: Sequence[tuple[int, int]]) -> Column:
    middle = len(ranges) // 2
    if not middle:
        return value.between(*ranges[0])
    return _in_ranges(value, ranges[:middle]) | _in_ranges(value, ranges[middle:])
