"""Streaming jobs over raw text lines: item ingestion and the full frequency report.

Both accept any stream with a ``line`` column. ``batch_id`` and ``line_id`` are used if present.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, lit

from wedgework.maintenance.saved_sketches import (
    sketch_settings,
    sketch_table,
    read_stored_sketch,
)
from wedgework.operators.frequencies import item_frequencies, filter_items_in_range
from wedgework.operators.sketch import CountSketch, SketchSpec
from wedgework.operators.sketch_accuracy import (
    moments_with_estimate,
    top_items_with_estimates,
    top_k_relative_error,
)
from wedgework.plans.shapes import combine_summaries
from wedgework.sources.item_lines import malformed_item_lines, parse_item_lines
from wedgework.sources.store import Commit, Table
from wedgework.streaming.admission import DEFAULT_THRESHOLD, StreamLengthTracker
from wedgework.streaming.job import StreamJob, with_batch_id
from wedgework.validation import require_positive, require_nonempty_range

ITEMS = Table("items", "batch_id long, item long")
ITEM_COUNTS = Table("item_counts", "item long, freq long")
QUARANTINE = Table(
    "quarantine", "batch_id long, line_id long, line string, reason string"
)
TOP_ITEMS = Table(
    "top_items", "item long, rank int, freq long, est_freq double", snapshot=True
)
SUMMARY = Table(
    "summary",
    "depth int, width int, range_left long, range_right long, k int, threshold long, "
    "n_batches long, n_total long, n_in_range long, n_distinct long, avg_rel_error double, "
    "f2 decimal(38,0), f2_est decimal(38,0), f2_norm double, f2_est_norm double",
    snapshot=True,
)


class ItemRecorder(StreamJob):
    """Appends parsed items to a typed table and malformed lines to a quarantine table."""

    def process(self, df: DataFrame, commit: Commit) -> None:
        lines_df = with_batch_id(df, commit)
        items_df = parse_item_lines(lines_df).filter(col("item").isNotNull())
        commit.write_all({ITEMS: items_df, QUARANTINE: malformed_item_lines(lines_df)})

    def items(self) -> DataFrame:
        return self.store.read(ITEMS)

    def quarantine(self) -> DataFrame:
        return self.store.read(QUARANTINE)


class FrequencyReport(StreamLengthTracker):
    """Maintains both an exact histogram and a Count Sketch of the items in ``[left, right]``.

    Out-of-range items only count towards the threshold. The stream length, histogram and sketch are
    updated in a single commit, so they always cover exactly the same batches. ``k``, the number of
    top items to report, does not affect the state and may change between restarts.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        spec: SketchSpec,
        left: int,
        right: int,
        k: int,
        threshold: int = DEFAULT_THRESHOLD,
    ):
        require_nonempty_range(left, right)
        require_positive(k=k)
        super().__init__(
            spark, path, threshold, left=left, right=right, **sketch_settings(spec)
        )
        self.spec = spec
        self.left = left
        self.right = right
        self.k = k

    def digest(self, df: DataFrame) -> DataFrame:
        return super().digest(parse_item_lines(df))

    def take_in(self, admitted_df: DataFrame, commit: Commit) -> None:
        in_range_df = filter_items_in_range(
            parse_item_lines(admitted_df), self.left, self.right
        )
        counts = commit.write(ITEM_COUNTS, item_frequencies(in_range_df))
        commit.write_all(
            {
                sketch_table(self.store): self.sketch()
                .update(counts.rows, "freq")
                .cells,
                QUARANTINE: malformed_item_lines(admitted_df),
            }
        )

    def histogram(self) -> DataFrame:
        return item_frequencies(self.store.read(ITEM_COUNTS), weight="freq")

    def sketch(self) -> CountSketch:
        return read_stored_sketch(self.store)

    def quarantine(self) -> DataFrame:
        return self.store.read(QUARANTINE)

    def totals(self) -> DataFrame:
        """Return one row with the batch and item counts and the exact and estimated second moments."""
        counts_df = self.ledger().agg(
            count_if(col("n_items") > 0).alias("n_batches"),
            lit(self.n_total).cast("long").alias("n_total"),
        )
        moments_df = moments_with_estimate(self.histogram(), self.sketch())
        return combine_summaries(
            counts_df, moments_df.withColumnRenamed("n_items", "n_in_range")
        )

    def write_top_items(self) -> DataFrame:
        """Write and return ``item, rank, freq, est_freq`` for the ``k`` most frequent items."""
        top_items_df = top_items_with_estimates(self.histogram(), self.sketch(), self.k)
        with self.store.commit() as commit:
            return commit.write(TOP_ITEMS, top_items_df).rows

    def write_summary(self) -> DataFrame:
        """Write and return the parameters, :meth:`totals` and average relative error of the top ``k`` items."""
        error_df = top_k_relative_error(self.histogram(), self.sketch(), [self.k]).drop(
            "n_items"
        )
        parameters = {
            "depth": lit(self.spec.depth),
            "width": lit(self.spec.width),
            "range_left": lit(self.left),
            "range_right": lit(self.right),
            "threshold": lit(self.threshold),
        }
        summary_df = combine_summaries(error_df, self.totals()).withColumns(parameters)
        with self.store.commit() as commit:
            return commit.write(SUMMARY, summary_df).rows
