"""Event-time window aggregations over a stream of ``item, sent_at``.

Windows are aligned to the epoch, with an inclusive start and an exclusive end. None of these jobs uses
a watermark, because Spark silently drops rows older than the watermark. Instead, a late row either
updates its window or is written to a side table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    greatest,
    lit,
    make_dt_interval,
    timestamp_micros,
    unix_micros,
    when,
)

from wedgework.functions.numeric import sum_of_squares, total
from wedgework.operators.frequencies import item_frequencies, top_items
from wedgework.operators.sketch import CountSketch, SketchSpec
from wedgework.plans.joins import lookup
from wedgework.plans.scratch import SizedTable, materialize
from wedgework.plans.shapes import union_by_name
from wedgework.sources.store import Commit, Table
from wedgework.streaming.frequencies import RunningAggregate
from wedgework.streaming.job import UnboundedStateJob, OrderedJob, batch_order_window
from wedgework.validation import require_positive

TOP_ITEMS = Table(
    "top_items",
    "window_start timestamp, item long, rank int, freq long",
    key=("window_start", "rank"),
)
STREAM_CLOCK = Table(
    "clock", "batch_id long, latest timestamp, latest_before timestamp"
)
WINDOW_COUNTS = Table("window_counts", "window_start timestamp, item long, freq long")
LATE_ROWS = Table(
    "late_rows",
    "record_id long, batch_id long, item long, sender_id long, sent_at timestamp, "
    "window_start timestamp",
)


def assign_windows(
    df: DataFrame, time_col: str, seconds: int, slide: int | None = None
) -> DataFrame:
    """Add ``window_start``, emitting one row per window containing ``time_col``; drop null timestamps."""
    window = F.window(time_col, f"{seconds} seconds", f"{slide or seconds} seconds")
    return df.filter(col(time_col).isNotNull()).withColumn(
        "window_start", window["start"]
    )


class WindowTopItems(UnboundedStateJob):
    """Maintains the ``k`` most frequent items per window, updating them when late rows arrive.

    Counts never decrease, so a window's new top ``k`` can only contain its previous top ``k`` and the
    items that were just updated. Each micro-batch ranks only those candidates.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        seconds: int,
        k: int,
        state_partitions: int | None = None,
    ):
        require_positive(seconds=seconds, k=k)
        super().__init__(spark, path, state_partitions, seconds=seconds, k=k)
        self.seconds, self.k = seconds, k

    def transform(self, stream: DataFrame) -> DataFrame:
        return item_frequencies(
            assign_windows(stream, "sent_at", self.seconds), ["window_start"]
        )

    def process(self, df: DataFrame, commit: Commit) -> None:
        window_keys = ["window_start"]
        updated_top_k = materialize(top_items(df, self.k, window_keys))
        previous_top_k = lookup(self.top_items(), updated_top_k, window_keys, "semi")
        candidates = union_by_name([previous_top_k, updated_top_k.rows]).groupBy(
            *window_keys, "item"
        )
        commit.write(
            TOP_ITEMS,
            top_items(candidates.agg(F.max("freq").alias("freq")), self.k, window_keys),
        )

    def top_items(self) -> DataFrame:
        """Return ``window_start, item, rank, freq``, with ties broken by ascending ``item``."""
        return self.store.read(TOP_ITEMS)


class WindowMoments(OrderedJob):
    """Counts items per window and routes late rows to a side table.

    A row is late if its ``sent_at`` is more than ``lateness`` seconds before the maximum ``sent_at`` of
    all earlier batches. This depends only on ``batch_id``, not on micro-batch boundaries.
    """

    def __init__(self, spark: SparkSession, path: str, seconds: int, lateness: int):
        require_positive(seconds=seconds)
        super().__init__(spark, path, seconds=seconds, lateness=lateness)
        self.seconds, self.lateness = seconds, lateness

    def transform(self, stream: DataFrame) -> DataFrame:
        return assign_windows(
            stream.filter(col("item").isNotNull()), "sent_at", self.seconds
        )

    def digest(self, df: DataFrame) -> DataFrame:
        return df.groupBy("batch_id").agg(F.max("sent_at").alias("latest"))

    def advance(self, digest: SizedTable, df: DataFrame, commit: Commit) -> None:
        prior_batches = batch_order_window().rowsBetween(Window.unboundedPreceding, -1)
        stored_latest = self._carried("latest_micros")
        when_open_batch = when(
            col("batch_id").eqNullSafe(self.open_batch_id),
            self._carried("before_micros"),
        )
        latest_before = when_open_batch.otherwise(
            greatest(F.max("latest").over(prior_batches), stored_latest)
        )
        clock = commit.write(
            STREAM_CLOCK,
            digest.rows.withColumn("latest_before", latest_before),
            before_micros=unix_micros(F.max("latest_before")),
            latest_micros=unix_micros(F.max(greatest("latest", stored_latest))),
        )
        commit.values.update(clock.metrics)

        joined = lookup(df, clock, ["batch_id"])
        lateness_cutoff = col("latest_before") - make_dt_interval(
            secs=lit(self.lateness)
        )
        is_late = coalesce(col("sent_at") < lateness_cutoff, lit(False))
        commit.write_all(
            {
                WINDOW_COUNTS: item_frequencies(
                    joined.filter(~is_late), ["window_start"]
                ),
                LATE_ROWS: joined.filter(is_late),
            }
        )

    def _carried(self, state_key: str) -> Column:
        return timestamp_micros(lit(self.store.values.get(state_key)).cast("long"))

    def late_rows(self) -> DataFrame:
        return self.store.read(LATE_ROWS)

    def moments(self) -> DataFrame:
        """Return ``window_start, n_items, n_distinct, f2`` for on-time rows, plus ``n_late``."""
        counts = item_frequencies(
            self.store.read(WINDOW_COUNTS), ["window_start"], "freq"
        )
        return (
            union_by_name([counts, self.late_rows().select("window_start")])
            .groupBy("window_start")
            .agg(
                total("freq").alias("n_items"),
                count("item").alias("n_distinct"),
                sum_of_squares("freq").alias("f2"),
                count_if(col("item").isNull()).alias("n_late"),
            )
        )


class SlidingSketches(RunningAggregate):
    """Maintains a Count Sketch per sliding window of ``seconds``, starting at multiples of ``slide``.

    The state holds one sketch per *pane* of ``slide`` seconds, and a window's sketch is the sum of its
    panes. Each row therefore updates a single sketch, regardless of how much the windows overlap.
    """

    table = Table(
        "panes",
        "pane timestamp, row_id int, bucket int, counter long",
        key=("pane", "row_id", "bucket"),
    )

    def __init__(
        self, spark: SparkSession, path: str, spec: SketchSpec, seconds: int, slide: int
    ):
        require_positive(seconds=seconds, slide=slide)
        if seconds % slide:
            raise ValueError(
                f"seconds ({seconds}) must be a multiple of slide ({slide})"
            )
        super().__init__(
            spark, path, sketch=spec.to_dict(), seconds=seconds, slide=slide
        )
        self.spec = spec
        self.seconds = seconds
        self.slide = slide

    def transform(self, stream: DataFrame) -> DataFrame:
        panes = assign_windows(stream, "sent_at", self.slide).withColumnRenamed(
            "window_start", "pane"
        )
        return CountSketch.of(panes, self.spec, by=["pane"]).cells

    def sketches(self) -> CountSketch:
        """Return the sketches keyed by ``window_start``."""
        cells = assign_windows(self.read(), "pane", self.seconds, self.slide)
        return CountSketch.sum_of(cells, self.spec, ["window_start"])
