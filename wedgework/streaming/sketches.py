"""Streaming jobs that maintain Count Sketches of item frequencies."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, asc_nulls_first, col, desc, get, struct, when

from wedgework.functions.numeric import median_of, normalized_moment, wide_product
from wedgework.maintenance.saved_sketches import (
    sketch_settings,
    sketch_table,
    read_stored_sketch,
)
from wedgework.operators.frequencies import item_frequencies, filter_items_in_range
from wedgework.operators.sketch import CELL_KEY, CountSketch, SketchSpec
from wedgework.plans.joins import semi_join_stored
from wedgework.plans.scratch import SizedTable
from wedgework.plans.shapes import union_by_name
from wedgework.sources.store import Commit, Table
from wedgework.streaming.job import OrderedJob, StreamJob
from wedgework.validation import require_nonempty_range

HISTOGRAM = Table("histogram", "item long, freq long", key=("item",))
MOMENTS = Table(
    "moments",
    "batch_id long, n_in_range long, n_distinct long, f2_norm double, f2_est_norm double, "
    "f2 decimal(38,0), row_sums array<decimal(38,0)>",
)


class _RangeSketchJob(StreamJob):
    """Base class for jobs that persist a sketch of the items in ``[left, right]``, readable by ``load_sketch``."""

    def __init__(
        self, spark: SparkSession, path: str, spec: SketchSpec, left: int, right: int
    ):
        require_nonempty_range(left, right)
        super().__init__(spark, path, left=left, right=right, **sketch_settings(spec))
        self.spec = spec
        self.left = left
        self.right = right

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return filter_items_in_range(stream_df, self.left, self.right)

    def sketch(self) -> CountSketch:
        return read_stored_sketch(self.store)


class RunningSketch(_RangeSketchJob):
    """Maintains the sketch as a stateful aggregation whose only state is the sketch's cells."""

    output_mode = "complete"

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return CountSketch.of(super().transform(stream_df), self.spec).cells

    def process(self, df: DataFrame, commit: Commit) -> None:
        commit.write(sketch_table(self.store), df)


class RunningSecondMoment(_RangeSketchJob, OrderedJob):
    """Writes the exact and estimated cumulative second moment (F2) after each batch.

    Updates are incremental: changing a count from ``x`` to ``y`` adds ``y^2 - x^2`` to the sum of
    squares, so each batch only needs the previous counts of the items and cells it touches.
    """

    def moments(self) -> DataFrame:
        """Return ``batch_id, n_in_range, n_distinct, f2_norm, f2_est_norm`` for each batch with in-range items."""
        # A batch that spans micro-batches has one row for each; the latest has the highest n_in_range.
        metrics = struct("n_in_range", "n_distinct", "f2_norm", "f2_est_norm")
        latest_df = (
            self.store.read(MOMENTS)
            .groupBy("batch_id")
            .agg(F.max(metrics).alias("figures"))
        )
        return latest_df.select("batch_id", "figures.*")

    def digest(self, df: DataFrame) -> DataFrame:
        return item_frequencies(df, ["batch_id"])

    def advance(self, aggregates: SizedTable, df: DataFrame, commit: Commit) -> None:
        counts_df = union_by_name(
            [
                semi_join_stored(self.store.read(HISTOGRAM), aggregates, ["item"]),
                aggregates.rows,
            ]
        )
        batch_sketches = CountSketch.of(
            aggregates.rows, self.spec, "freq", ["batch_id"]
        )
        cells_df = union_by_name([self.sketch().cells, batch_sketches.cells])
        commit.write_all(
            {
                MOMENTS: self._moments_after_each_batch(counts_df, cells_df),
                HISTOGRAM: item_frequencies(counts_df, weight="freq"),
                sketch_table(self.store): CountSketch.sum_of(cells_df, self.spec).cells,
            }
        )

    def _moments_after_each_batch(
        self, counts_df: DataFrame, cells_df: DataFrame
    ) -> DataFrame:
        row_sum_cols = [f"row_{row_id}" for row_id in range(self.spec.depth)]
        sum_cols = ["n_in_range", "n_distinct", "f2", *row_sum_cols]
        item_deltas_df = _squared_count_deltas(counts_df, ["item"], "freq").select(
            "batch_id",
            col("freq").alias("n_in_range"),
            (col("before") == 0).cast("long").alias("n_distinct"),
            col("gain").alias("f2"),
        )
        cell_deltas_df = _squared_count_deltas(cells_df, CELL_KEY, "counter").select(
            "batch_id",
            *[
                when(col("row_id") == i, col("gain")).alias(name)
                for i, name in enumerate(row_sum_cols)
            ],
        )
        latest_df = self.store.read(MOMENTS).orderBy(desc("n_in_range")).limit(1)
        previous_totals_df = latest_df.withColumns(
            {name: get("row_sums", i) for i, name in enumerate(row_sum_cols)}
        )
        running_totals_df = (
            union_by_name(
                [previous_totals_df.select(sum_cols), item_deltas_df, cell_deltas_df]
            )
            .groupBy("batch_id")
            .agg(*[F.sum(name).alias(name) for name in sum_cols])
            .select("batch_id", *[_running_sum(name).alias(name) for name in sum_cols])
            .filter(col("batch_id").isNotNull())
            .withColumn("row_sums", array(*row_sum_cols))
        )
        f2_estimate = median_of(col("row_sums"), self.spec.depth)
        return running_totals_df.withColumns(
            {
                "f2_norm": normalized_moment("f2", "n_in_range"),
                "f2_est_norm": normalized_moment(f2_estimate, "n_in_range"),
            }
        )


def _running_sum(value_col: str, by: Sequence[str] = ()) -> Column:
    """Return the cumulative sum in ``batch_id`` order. Previously stored totals have a null ID and sort first."""
    return F.sum(value_col).over(
        Window.partitionBy(*by).orderBy(asc_nulls_first("batch_id"))
    )


def _squared_count_deltas(
    increments_df: DataFrame, key_cols: Sequence[str], value_col: str
) -> DataFrame:
    """Add the previous count (``before``) and the change in its square (``gain``) to each per-batch increment."""
    updated_count = col("before") + col(value_col)
    return (
        increments_df.withColumn(
            "before", _running_sum(value_col, key_cols) - col(value_col)
        )
        .filter(col("batch_id").isNotNull())
        .withColumn("gain", wide_product(value_col, col("before") + updated_count))
    )
