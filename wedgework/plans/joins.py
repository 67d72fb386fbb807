"""Skew-resistant joins.

A table is broadcast only if a guaranteed upper bound on its size is within the threshold. Otherwise the
join shuffles, and salting distributes the rows of each hot key across several tasks. A shuffle hash join
is used while each partition of the table fits in memory; the fallback is a sort-merge join, which can spill.
The salt is a hash of the row and its source partition ID. This distributes even exact duplicates, and
a retried task assigns each row the same salt regardless of the order in which it reads them.

Two session settings control this:

``spark.wedgework.broadcastRows``
    The maximum row count of a broadcast table.
``spark.wedgework.shardRows``
    The number of rows above which a key is hot, and the size of the shards it is split into.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    desc,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    xxhash64,
)

from wedgework.functions.hashing import row_hash
from wedgework.functions.numeric import as_column, floor_divide
from wedgework.plans.scratch import MaterializedTable, SizedTable, materialize

BROADCAST_ROWS_CONF = "spark.wedgework.broadcastRows"
SHARD_ROWS_CONF = "spark.wedgework.shardRows"
DEFAULT_BROADCAST_ROWS = 1_000_000
DEFAULT_SHARD_ROWS = 20_000

# Any further keys are joined unsalted; each of them holds less than 1 / MAX_HOT_KEYS of the rows.
MAX_HOT_KEYS = 100_000
MAX_SHARDS = 65_536

# Sets the sampling rate for hot key detection: the expected sample size of a key at the threshold.
SAMPLED_ROWS_PER_SHARD = 100

_ARRAY_VALUES_PER_ROW = 4
_ROWS_PER_TASK = 1_000_000


def _max_rows_in_memory(spark: SparkSession) -> int:
    return int(spark.conf.get(BROADCAST_ROWS_CONF, str(DEFAULT_BROADCAST_ROWS)))


def fits_broadcast(spark: SparkSession, size: int) -> bool:
    """Return whether a table of at most ``size`` rows is small enough to broadcast."""
    return size <= _max_rows_in_memory(spark)


def max_shard_rows(spark: SparkSession) -> int:
    """Return the maximum number of rows per key that one task should process."""
    return int(spark.conf.get(SHARD_ROWS_CONF, str(DEFAULT_SHARD_ROWS)))


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's initial number of shuffle partitions."""
    aqe_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(aqe_partitions or spark.conf.get("spark.sql.shuffle.partitions"))


def task_count(spark: SparkSession, n_rows: int) -> int:
    """Choose a task count for holding ``n_rows`` in memory: low for small inputs, but enough to avoid spills."""
    default_tasks = min(shuffle_partitions(spark), n_rows // max_shard_rows(spark) + 1)
    return max(default_tasks, min(n_rows // _ROWS_PER_TASK + 1, MAX_SHARDS))


def shard_count(spark: SparkSession, n_rows: Column | str) -> Column:
    """Return the number of shards for a group of ``n_rows`` rows; 1 unless the group is hot."""
    return (
        floor_divide(greatest(as_column(n_rows) - 1, lit(0)), max_shard_rows(spark)) + 1
    )


def sized(rows: DataFrame, at_most: int) -> SizedTable:
    """Attach the size bound ``at_most`` to ``rows`` if it allows a broadcast; otherwise materialize and count."""
    return (
        SizedTable(rows, at_most)
        if fits_broadcast(rows.sparkSession, at_most)
        else materialize(rows)
    )


def sized_lists(rows: DataFrame, n_arrays: int, n_values: int) -> SizedTable:
    """Size a table of arrays as the number of flat rows that would use the same memory."""
    return SizedTable(rows, n_arrays + n_values // _ARRAY_VALUES_PER_ROW)


def with_join_hint(table: SizedTable) -> DataFrame:
    """Return ``table`` with a hint for the fastest join strategy that is safe for its size."""
    can_broadcast = fits_broadcast(table.rows.sparkSession, table.size)
    return broadcast(table.rows) if can_broadcast else _hint_shuffle_hash_if_fits(table)


def _hint_shuffle_hash_if_fits(table: SizedTable) -> DataFrame:
    spark = table.rows.sparkSession
    rows_per_task = table.size / shuffle_partitions(spark)
    # Unlike a broadcast, these hash tables are not shared by the tasks of an executor.
    return (
        table.rows.hint("shuffle_hash")
        if rows_per_task < _max_rows_in_memory(spark) / 2
        else table.rows
    )


def drop_null_keys(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Explicitly apply the not-null filter that a later join on ``keys`` would push down.

    Spark reuses a shuffle between two uses of an aggregate only if their plans are identical, and
    would otherwise add this filter only to the one that is joined.
    """
    return rows.filter(" AND ".join(f"`{key}` IS NOT NULL" for key in keys))


def find_hot_keys(key_counts: DataFrame, count_col: str) -> MaterializedTable:
    """Return the keys whose ``count_col`` exceeds the shard size, with their shard count in ``_shards``."""
    spark = key_counts.sparkSession
    hot_keys = (
        key_counts.filter(col(count_col) > max_shard_rows(spark))
        .orderBy(desc(count_col))
        .limit(MAX_HOT_KEYS)
    )
    n_shards = least(shard_count(spark, count_col), lit(MAX_SHARDS))
    return materialize(hot_keys.withColumn("_shards", n_shards).drop(count_col))


def lookup(
    rows: DataFrame,
    table: SizedTable,
    on: Sequence[str],
    how: str = "inner",
    hot: SizedTable | None = None,
) -> DataFrame:
    """Join ``rows``, which may be skewed on the join keys ``on``, to a table with few rows per key.

    ``how`` is ``inner``, ``left``, ``semi`` or ``anti``. Pass ``hot``, from :func:`find_hot_keys`, if
    the hot keys are already known; otherwise they are detected by sampling ``rows``. They affect only
    the partitioning, never the result.
    """
    on = list(on)
    if fits_broadcast(rows.sparkSession, table.size):
        return rows.join(broadcast(table.rows), on, how)
    hot = hot or _sample_hot_keys(rows, on)
    if not hot.size:
        return rows.join(_hint_shuffle_hash_if_fits(table), on, how)
    return _salted_join(rows, table, on, how, broadcast(hot.rows))


def lookup_each(
    rows: DataFrame, tables: Mapping[tuple[str, ...], SizedTable], how: str
) -> DataFrame:
    """Apply :func:`lookup` for each entry of ``tables``, which maps join keys to lookup tables.

    Hot keys are sampled from the original ``rows``, so sampling never triggers the intermediate joins.
    """
    joined = rows
    for on, table in tables.items():
        can_broadcast = fits_broadcast(rows.sparkSession, table.size)
        joined = lookup(
            joined,
            table,
            on,
            how,
            None if can_broadcast else _sample_hot_keys(rows, list(on)),
        )
    return joined


def tiled_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], n_tiles: Column
) -> DataFrame:
    """Run a many-to-many inner join, distributing each key across ``n_tiles`` tasks.

    ``n_tiles`` must be the same for all rows of a key. Such a join costs far more than its input
    size suggests, so Spark is prevented from broadcasting either side or coalescing partitions.
    """
    join_keys = [*on, "_tile"]
    n_tasks = shuffle_partitions(left.sparkSession)
    salted = left.withColumn("_tile", pmod(xxhash64(*left.columns), n_tiles))
    replicated = right.withColumn(
        "_tile", explode(sequence(lit(0), n_tiles.cast("long") - 1))
    )
    salted, replicated = (
        side.repartition(n_tasks, *join_keys) for side in (salted, replicated)
    )
    return salted.join(replicated.hint("merge"), join_keys).drop("_tile")


def repartition_by_task(rows: DataFrame, n_tasks: int) -> DataFrame:
    """Repartition ``rows`` using the integer column ``task`` as the partition ID."""
    return drop_null_keys(rows, ["task"]).repartitionById(n_tasks, "task")


def repartition_by_keys(
    rows: DataFrame, keys: Sequence[str], n_tasks: int
) -> DataFrame:
    """Hash ``keys`` into a ``task`` column and repartition by it."""
    return repartition_by_task(
        rows.withColumn("task", pmod(F.hash(*keys), lit(n_tasks))), n_tasks
    )


def copartitioned_join(
    rows: DataFrame, table: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join two outputs of :func:`repartition_by_task` on ``task`` and ``on``, without another shuffle.

    This lets arrays be shuffled intact and exploded afterwards. Each partition of ``table`` is held in memory.
    """
    return rows.join(table.hint("shuffle_hash"), ["task", *on], how)


def semi_join_stored(
    stored: DataFrame, keys: SizedTable, on: Sequence[str]
) -> DataFrame:
    """Return the rows of a large table, unique on ``on``, that match ``keys``.

    If ``keys`` is small enough to broadcast, the large table is scanned without a shuffle.
    """
    return stored.join(
        with_join_hint(SizedTable(keys.rows.select(*on), keys.size)), list(on), "semi"
    )


def anti_join_stored(
    candidates: SizedTable, stored: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Return the candidates, unique on ``on``, that have no match in the large table ``stored``."""
    existing_keys = SizedTable(
        semi_join_stored(stored.select(*on), candidates, on), candidates.size
    )
    return candidates.rows.join(with_join_hint(existing_keys), list(on), "anti")


def _sample_hot_keys(rows: DataFrame, on: list[str]) -> MaterializedTable:
    fraction = min(1.0, SAMPLED_ROWS_PER_SHARD / max_shard_rows(rows.sparkSession))
    estimated_count = (count("*") / fraction).cast("long").alias("_n_rows")
    return find_hot_keys(
        rows.select(on).sample(fraction, seed=0).groupBy(on).agg(estimated_count),
        "_n_rows",
    )


def _salted_join(
    rows: DataFrame, table: SizedTable, on: list[str], how: str, hot: DataFrame
) -> DataFrame:
    n_shards = coalesce("_shards", lit(1))
    salt = pmod(xxhash64(row_hash(rows), spark_partition_id()), n_shards).alias(
        "_shard"
    )
    all_salts = explode(sequence(lit(0), n_shards - 1)).alias("_shard")
    salted = rows.join(hot, on, "left").select(*rows.columns, salt)
    replicated = table.rows.join(hot, on, "left").select(*table.rows.columns, all_salts)
    build_side = _hint_shuffle_hash_if_fits(SizedTable(replicated, table.size))
    return salted.join(build_side, [*on, "_shard"], how).drop("_shard")
