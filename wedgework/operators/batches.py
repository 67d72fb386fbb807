"""Split a recorded stream into ranges of whole, consecutive batches."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, ntile

from wedgework.validation import require_positive


def get_batch_ranges(df: DataFrame, parts: int) -> list[tuple[int, int]]:
    """Return up to ``parts`` inclusive ``batch_id`` ranges, in ascending order.

    Batches are split evenly; if there is a remainder, the later ranges get one extra batch each.
    Only the distinct ids are sorted, and at most ``parts`` rows are collected to the driver.
    """
    require_positive(parts=parts)
    batch_ids = df.select("batch_id").distinct()
    period = ntile(parts).over(Window.orderBy(desc("batch_id")))
    by_period = batch_ids.withColumn("period", period).groupBy("period")
    return sorted(
        tuple(row[1:])
        for row in by_period.agg(F.min("batch_id"), F.max("batch_id")).collect()
    )


def find_batch_at_row_count(df: DataFrame, n_rows: int) -> int | None:
    """Return the first ``batch_id`` where the cumulative row count reaches ``n_rows``, or ``None``."""
    batch_sizes = df.groupBy("batch_id").count()
    running_totals = batch_sizes.withColumn(
        "so_far", F.sum("count").over(Window.orderBy("batch_id"))
    )
    return (
        running_totals.filter(col("so_far") >= n_rows).agg(F.min("batch_id")).first()[0]
    )


def split_by_batch(df: DataFrame, parts: int) -> list[DataFrame]:
    """Return one DataFrame per range from :func:`get_batch_ranges`, using predicate pushdown."""
    ranges = get_batch_ranges(df, parts)
    return [df.filter(col("batch_id").between(first, last)) for first, last in ranges]


def in_later_half(df: DataFrame) -> Column:
    """Return a predicate for the second half of the batches, including the middle batch if any."""
    ranges = get_batch_ranges(df, 2)
    return col("batch_id") >= ranges[-1][0] if ranges else lit(True)
