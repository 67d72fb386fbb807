"""Running counts over a stream of items, either exact or approximated in bounded space."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    count,
    desc,
    hll_sketch_agg,
    hll_sketch_estimate,
    lit,
    when,
)

from wedgework.functions.numeric import total
from wedgework.operators.frequencies import item_frequencies, filter_items_in_range
from wedgework.plans.joins import anti_join_stored
from wedgework.plans.pruning import block_pruning_filter
from wedgework.plans.scratch import materialize
from wedgework.plans.shapes import union_by_name, top_k
from wedgework.sources.store import Commit, Table
from wedgework.streaming.job import UnboundedStateJob, StreamJob
from wedgework.validation import require_nonempty_range

RECORDS = Table("records", "record_id long, item long", sort_by=("record_id",))
DELIVERY_COUNTS = Table("delivery_counts", "item long, freq long, n_rows long")


class RunningAggregate(StreamJob):
    """A stateful aggregation whose changed rows are upserted into ``table`` after each micro-batch."""

    output_mode = "update"
    table: Table

    def process(self, df: DataFrame, commit: Commit) -> None:
        commit.write(self.table, df)

    def read(self) -> DataFrame:
        return self.store.read(self.table)


class RunningHistogram(RunningAggregate, UnboundedStateJob):
    """Maintains an exact ``item, freq`` histogram of the items in ``[left, right]``."""

    table = Table("histogram", "item long, freq long", key=("item",))

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        left: int,
        right: int,
        state_partitions: int | None = None,
    ):
        require_nonempty_range(left, right)
        super().__init__(spark, path, state_partitions, left=left, right=right)
        self.left, self.right = left, right

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return item_frequencies(filter_items_in_range(stream_df, self.left, self.right))


class RecordDeduplicator(StreamJob):
    """Counts items after deduplicating on the record key ``record_id, item``.

    Every key is retained, so duplicates are detected however late they arrive. Keys are stored in a
    Parquet table, which is much smaller and faster than per-key state: each micro-batch reads only the
    ``record_id`` blocks it touches. Duplicates are combined map-side before any shuffle.
    """

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.select("record_id", "item").filter(col("item").isNotNull())

    def process(self, df: DataFrame, commit: Commit) -> None:
        key_cols = ["record_id", "item"]
        incoming = materialize(
            df.groupBy(key_cols).agg(count("*").alias("n_rows")),
            least=F.min("record_id"),
            greatest=F.max("record_id"),
        )
        if not incoming.size:
            return
        pruning_filter = block_pruning_filter(
            "record_id", incoming.rows, **incoming.metrics
        )
        inserted = commit.write(
            RECORDS,
            anti_join_stored(
                incoming, self.store.read(RECORDS).filter(pruning_filter), key_cols
            ),
        )
        increments_df = union_by_name(
            [incoming.rows, inserted.rows.withColumn("freq", lit(1))]
        )
        commit.write(DELIVERY_COUNTS, _sum_by_item(increments_df, "freq", "n_rows"))

    def frequencies(self) -> DataFrame:
        """Return ``item, freq, n_resent``: counts of distinct records and duplicate deliveries per item."""
        counts_df = _sum_by_item(self.store.read(DELIVERY_COUNTS), "freq", "n_rows")
        return counts_df.select(
            "item", "freq", (col("n_rows") - col("freq")).alias("n_resent")
        )


class DistinctPerSender(RunningAggregate):
    """Maintains ``sender_id, n_in_range, est_distinct`` using one HyperLogLog sketch per sender.

    Each sketch has ``2^precision`` registers. The default uses at most 16 kB per sender and has a
    standard error of 0.8%.
    """

    table = Table(
        "senders",
        "sender_id long, n_in_range long, est_distinct long",
        key=("sender_id",),
    )

    def __init__(
        self, spark: SparkSession, path: str, left: int, right: int, precision: int = 14
    ):
        require_nonempty_range(left, right)
        super().__init__(spark, path, left=left, right=right, precision=precision)
        self.left = left
        self.right = right
        self.precision = precision

    def transform(self, stream_df: DataFrame) -> DataFrame:
        distinct_estimate = hll_sketch_estimate(hll_sketch_agg("item", self.precision))
        return (
            filter_items_in_range(stream_df, self.left, self.right)
            .filter(col("sender_id").isNotNull())
            .groupBy("sender_id")
            .agg(
                count("*").alias("n_in_range"), distinct_estimate.alias("est_distinct")
            )
        )


class HeavyHitters(StreamJob):
    """Tracks the frequent items of a stream using a summary of ``1 / error`` rows.

    Implements the mergeable Misra-Gries summary (Agarwal et al. 2012): add a micro-batch's counts, then
    subtract the largest evicted counter from the rest. Each item stores this counter as ``credit``, along
    with ``freq``, its number of occurrences since entering the summary. For a stream of length ``N`` in
    any order, ``freq`` underestimates the true count by at most ``error * N`` and never overestimates it.
    """

    table = Table("summary", "item long, credit long, freq long", snapshot=True)

    def __init__(self, spark: SparkSession, path: str, error: float = 0.001):
        if not 0 < error < 1:
            raise ValueError(f"error must be between 0 and 1, got {error}")
        super().__init__(spark, path, error=error)
        self.error = error
        self.capacity = math.ceil(1 / error)

    @property
    def n_items(self) -> int:
        return self.store.values.get("n_items", 0)

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.select("item").filter(col("item").isNotNull())

    def process(self, df: DataFrame, commit: Commit) -> None:
        increments_df = df.withColumns({"credit": lit(1), "freq": lit(1)})
        merged_df = _sum_by_item(
            union_by_name([self.store.read(self.table), increments_df]),
            "credit",
            "freq",
        )
        top_items_df = top_k(
            merged_df, self.capacity + 1, [desc("credit"), asc("item")]
        )
        evicted_credit = when(col("rank") > self.capacity, col("credit")).otherwise(0)
        reduced_credit = col("credit") - F.max(evicted_credit).over(
            Window.partitionBy()
        )
        commit.write(
            self.table,
            top_items_df.withColumn("credit", reduced_credit).filter("credit > 0"),
        )
        commit.values["n_items"] = self.n_items + df.count()

    def heavy_items(self, share: float) -> DataFrame:
        """Return ``item, est_freq`` for every item whose relative frequency is at least ``share``.

        False positives are possible, but none has a relative frequency below ``share - error``.
        """
        if share <= self.error:
            raise ValueError(f"share must be above the summary's error of {self.error}")
        frequent_df = self.store.read(self.table).filter(
            col("freq") >= (share - self.error) * self.n_items
        )
        return frequent_df.select("item", col("freq").cast("double").alias("est_freq"))


def _sum_by_item(df: DataFrame, *value_cols: str) -> DataFrame:
    return df.groupBy("item").agg(*[total(name).alias(name) for name in value_cols])
