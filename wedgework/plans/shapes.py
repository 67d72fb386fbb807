"""DataFrame helpers for summary rows, rankings, running totals and row expansion."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    desc,
    explode,
    get,
    least,
    lit,
    pmod,
    posexplode,
    row_number,
    sequence,
    spark_partition_id,
    xxhash64,
)

from wedgework.plans.joins import shuffle_partitions
from wedgework.plans.scratch import materialize
from wedgework.validation import require_positive

# Spark keeps only k rows per group and task before the shuffle, unless k exceeds this setting.
_GROUP_LIMIT_CONF = "spark.sql.optimizer.windowGroupLimitThreshold"
_RANKING_SHARDS = 1024
_CHUNK_ROWS = 16_384


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def combine_summaries(*summaries: DataFrame, on: Sequence[str] = ()) -> DataFrame:
    """Combine tables that have at most one row per key ``on`` into one wide row per key.

    With no key, this combines single-row aggregates without a cross join.
    """
    unioned = union_by_name(summaries)
    aggregates = [F.max(name).alias(name) for name in unioned.columns if name not in on]
    return unioned.groupBy(*on).agg(*aggregates)


def top_k(
    df: DataFrame, k: int, order_by: Sequence[Column], by: Sequence[str] = ()
) -> DataFrame:
    """Return the first ``k`` rows sorted by ``order_by``, overall or per group, with a 1-based ``rank``.

    Each task first limits its rows to ``k`` per group, so no task sorts a whole group.
    """
    require_positive(k=k)
    if not by:
        df = df.orderBy(*order_by).limit(k)
    elif k > int(df.sparkSession.conf.get(_GROUP_LIMIT_CONF)):
        shard = pmod(xxhash64(*df.columns), lit(_RANKING_SHARDS))
        df = _rank_and_limit(df, k, order_by, [*by, shard]).drop("rank")
    return _rank_and_limit(df, k, order_by, by)


def _rank_and_limit(
    df: DataFrame, k: int, order_by: Sequence[Column], by: Sequence
) -> DataFrame:
    rank = row_number().over(Window.partitionBy(*by).orderBy(*order_by))
    return df.withColumn("rank", rank).filter(col("rank") <= k)


def running_totals(
    df: DataFrame,
    order_by: Sequence[Column | str],
    by: Sequence[str] = (),
    **amounts: Column,
) -> DataFrame:
    """Add an inclusive cumulative sum column for each amount, per group ``by`` and sorted by ``order_by``.

    The rows are range-partitioned into roughly equal sizes, and each range is offset by the sum of the
    preceding ones. No task sorts a whole group, even if there is only one group. ``df`` is read twice.
    """
    partitioned = df.withColumns(amounts).repartitionByRange(*by, *order_by)
    with_range_id = materialize(
        partitioned.withColumn("_range", spark_partition_id())
    ).rows
    keys = [*by, "_range"]
    range_sums = with_range_id.groupBy(keys).agg(
        *[F.sum(name).alias(name) for name in amounts]
    )
    preceding_window = (
        Window.partitionBy(*by)
        .orderBy("_range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = range_sums.withColumns(
        {name: F.sum(name).over(preceding_window) for name in amounts}
    )
    range_window = Window.partitionBy(keys).orderBy(desc("_carried"), *order_by)
    cumulative_window = range_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    with_offsets = union_by_name(
        [with_range_id, offsets.withColumn("_carried", lit(True))]
    )
    totals = with_offsets.withColumns(
        {name: F.sum(name).over(cumulative_window) for name in amounts}
    )
    return totals.filter("_carried IS NULL").drop("_range", "_carried")


def unpivot_columns(
    df: DataFrame,
    id_cols: Sequence[str],
    index_col: str,
    **values: Sequence[Column | str],
) -> DataFrame:
    """Unpivot equal-length lists of columns into one row per list position, stored in ``index_col``."""
    first, *others = values
    arrays = [array(*values[name]).alias(name) for name in others]
    exploded = df.select(
        *id_cols, *arrays, posexplode(array(*values[first])).alias(index_col, first)
    )
    return exploded.select(
        *id_cols,
        index_col,
        first,
        *[get(name, index_col).alias(name) for name in others],
    )


def repeat_rows(
    df: DataFrame, index_col: str, n: Column, spread: bool = False
) -> DataFrame:
    """Repeat each row ``n`` times (at least once), with a 0-based copy index in ``index_col``.

    The copies are generated in chunks, so ``n`` is not limited by the maximum array length. With
    ``spread``, the chunks are shuffled first to distribute the copies of one row across tasks.
    """
    last_index = n.cast("long") - 1
    chunks = df.withColumn(
        "_chunk", explode(sequence(lit(0), last_index, lit(_CHUNK_ROWS)))
    )
    if spread:
        chunks = chunks.repartition(
            shuffle_partitions(df.sparkSession), *chunks.columns
        )
    indices = sequence("_chunk", least(col("_chunk") + _CHUNK_ROWS - 1, last_index))
    return chunks.withColumn(index_col, explode(indices)).drop("_chunk")
