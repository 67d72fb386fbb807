"""Count a stream's items per batch and stop ingesting at a threshold."""

from __future__ import annotations

from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from wedgework.operators.frequencies import item_frequencies
from wedgework.plans.scratch import SizedTable
from wedgework.sources.store import Commit, Table
from wedgework.streaming.job import OrderedJob, batch_order_window
from wedgework.validation import require_positive

DEFAULT_THRESHOLD = 10_000_000

LEDGER = Table("ledger", "batch_id long, n_items long, n_total long")
BATCH_COUNTS = Table("batch_counts", "batch_id long, item long, freq long")


class StreamLengthTracker(OrderedJob):
    """Records per-batch item counts for a ``batch_id, item`` stream in a ledger table.

    If ``threshold`` is set, a batch is admitted in full when the cumulative count before it is below
    the threshold. The batch that reaches the threshold is therefore the last, and the job finishes once
    it is closed. Admission depends only on counts; rows in later batches are never shuffled or stored.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        threshold: int | None = None,
        **settings: Any,
    ):
        if threshold is not None:
            require_positive(threshold=threshold)
        super().__init__(spark, path, threshold=threshold, **settings)
        self.threshold = threshold

    @property
    def n_total(self) -> int:
        return self.store.values.get("n_total", 0)

    @property
    def finished(self) -> bool:
        last_admitted_is_open = (
            self.open_batch_id is not None and self.open_batch_id == self._last_admitted
        )
        return self.rows_wanted == 0 and not last_admitted_is_open

    @property
    def rows_wanted(self) -> int | None:
        return None if self.threshold is None else max(self.threshold - self.n_total, 0)

    @property
    def _last_admitted(self) -> int | None:
        return self.store.values.get("last_admitted")

    def ledger(self) -> DataFrame:
        """Return ``batch_id, n_items, n_total`` for each admitted batch."""
        by_batch = self.store.read(LEDGER).groupBy("batch_id")
        return by_batch.agg(
            F.sum("n_items").alias("n_items"), F.max("n_total").alias("n_total")
        )

    def digest(self, df: DataFrame) -> DataFrame:
        return df.groupBy("batch_id").agg(count("item").alias("n_items"))

    def advance(self, aggregates: SizedTable, df: DataFrame, commit: Commit) -> None:
        ledger_df = aggregates.rows.withColumn(
            "n_total", F.sum("n_items").over(batch_order_window()) + self.n_total
        )
        if self.threshold is not None:
            starts_below_threshold = col("n_total") - col("n_items") < self.threshold
            ledger_df = ledger_df.filter(
                starts_below_threshold | col("batch_id").eqNullSafe(self._last_admitted)
            )
        written = commit.write(
            LEDGER, ledger_df, n_total=F.max("n_total"), last_admitted=F.max("batch_id")
        )
        if written.size:
            commit.values.update(written.metrics)
            self.take_in(
                df.filter(col("batch_id") <= written.metrics["last_admitted"]), commit
            )

    def take_in(self, admitted_df: DataFrame, commit: Commit) -> None:
        """Subclass hook to update tables other than the ledger from a micro-batch's admitted rows."""


class CountsUntilThreshold(StreamLengthTracker):
    """Tracks stream length and stores item frequencies for each admitted batch."""

    def __init__(
        self, spark: SparkSession, path: str, threshold: int = DEFAULT_THRESHOLD
    ):
        super().__init__(spark, path, threshold)

    def batch_counts(self) -> DataFrame:
        """Return ``batch_id, item, freq`` for the admitted batches."""
        counts_df = self.store.read(BATCH_COUNTS)
        if self.store.values.get("has_pieces"):
            return item_frequencies(counts_df, ["batch_id"], "freq")
        return counts_df

    def take_in(self, admitted_df: DataFrame, commit: Commit) -> None:
        commit.write(BATCH_COUNTS, item_frequencies(admitted_df, ["batch_id"]))
        if self.open_batch_id is not None:
            commit.values["has_pieces"] = True
