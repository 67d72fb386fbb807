"""Streaming jobs that replay ``item_stream`` and return their final stored results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wedgework.jobs import sql_parts as sql
from wedgework.jobs.inputs import read_items
from wedgework.jobs.settings import ITEM_RANGE, SKETCH_SPEC
from wedgework.operators.ranges import validate_ranges
from wedgework.sources.tables import output_path, read_table
from wedgework.streaming.admission import CountsUntilThreshold, StreamLengthTracker
from wedgework.streaming.frequencies import (
    DistinctPerSender,
    HeavyHitters,
    RecordDeduplicator,
    RunningHistogram,
)
from wedgework.streaming.quantiles import RangeSummary
from wedgework.streaming.replay import replay
from wedgework.streaming.sketches import RunningSecondMoment, RunningSketch
from wedgework.streaming.windows import SlidingSketches, WindowMoments, WindowTopItems


def stream_length(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the item count and running total per batch, for monitoring stream volume."""
    job = StreamLengthTracker(spark, output_path(spark, output, "stream-length"))
    return replay(read_items(spark, data_dir), job).ledger()


STREAM_LENGTH_SQL = """
SELECT batch_id, count(item) AS n_items, sum(count(item)) OVER (ORDER BY batch_id)::BIGINT AS n_total
FROM item_stream GROUP BY batch_id"""


def stream_until_threshold(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compute item frequencies per batch, stopping once half of all items have been processed."""
    items_df = read_items(spark, data_dir)
    threshold = max(1, (items_df.filter("item IS NOT NULL").count() + 1) // 2)
    job = CountsUntilThreshold(
        spark, output_path(spark, output, "stream-counts"), threshold
    )
    return replay(items_df, job, deliveries=5).batch_counts()


STREAM_UNTIL_THRESHOLD_SQL = """
SELECT batch_id, item, count(*) AS freq
FROM (
    FROM item_stream WHERE item IS NOT NULL
    QUALIFY rank() OVER (ORDER BY batch_id) <= ceil(count(*) OVER () / 2))
GROUP BY ALL"""


def stream_frequencies(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    state_partitions: int | None = None,
) -> DataFrame:
    """Upsert frequencies for the item range after each micro-batch and return ``item, freq``."""
    path = output_path(spark, output, "stream-histogram")
    job = RunningHistogram(spark, path, *ITEM_RANGE, state_partitions)
    return replay(read_items(spark, data_dir), job).read()


STREAM_FREQUENCIES_SQL = (
    f"WITH {sql.histogram(where=sql.IN_RANGE)} SELECT item, freq FROM histogram"
)


def stream_count_sketch(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain a Count Sketch of the item range in fixed-size state and return its counters."""
    job = RunningSketch(
        spark, output_path(spark, output, "stream-sketch"), SKETCH_SPEC, *ITEM_RANGE
    )
    return replay(read_items(spark, data_dir), job).sketch().counters


STREAM_COUNT_SKETCH_SQL = f"""
WITH {sql.histogram(where=sql.IN_RANGE)}, {sql.sketch()}
SELECT row_id, bucket, counter::BIGINT AS counter FROM sketch"""


def stream_running_f2(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the running normalized F2 and its sketch estimate after each batch."""
    path = output_path(spark, output, "stream-moments")
    job = RunningSecondMoment(spark, path, SKETCH_SPEC, *ITEM_RANGE)
    return replay(read_items(spark, data_dir), job).moments()


STREAM_RUNNING_F2_SQL = f"""
WITH counts AS (
    SELECT batch_id AS arrival, item, count(*) AS n FROM item_stream WHERE {sql.IN_RANGE} GROUP BY ALL),
so_far AS (
    SELECT batch_id, item, sum(n) AS freq
    FROM (SELECT DISTINCT arrival AS batch_id FROM counts) JOIN counts ON arrival <= batch_id
    GROUP BY ALL),
{sql.sketch("so_far", "batch_id")}
SELECT batch_id, {sql.STREAM_LENGTH} AS n_in_range, count(*) AS n_distinct,
       {sql.normalized_moment_sql(sql.F2)} AS f2_norm, {sql.normalized_moment_sql("max(f2_est)")} AS f2_est_norm
FROM so_far JOIN moments ON g = batch_id GROUP BY batch_id"""


def stream_dedup_frequencies(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the deduplicated record count and the number of duplicates for each item."""
    job = RecordDeduplicator(spark, output_path(spark, output, "stream-records"))
    return replay(read_items(spark, data_dir, "record_id"), job).frequencies()


STREAM_DEDUP_FREQUENCIES_SQL = """
SELECT item, count(DISTINCT record_id) AS freq, count(*) - freq AS n_resent
FROM item_stream WHERE item IS NOT NULL GROUP BY item"""


def stream_window_top_items(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    state_partitions: int | None = None,
) -> DataFrame:
    """Rank the top ten items per 10-second event-time window, updating as late data arrives."""
    path = output_path(spark, output, "window-top-items")
    job = WindowTopItems(
        spark, path, seconds=10, k=10, state_partitions=state_partitions
    )
    return replay(read_items(spark, data_dir, "sent_at"), job).top_items()


_TIMED = """timed AS (
    SELECT *, time_bucket(INTERVAL 10 SECONDS, sent_at) AS window_start
    FROM item_stream WHERE item IS NOT NULL AND sent_at IS NOT NULL)"""

STREAM_WINDOW_TOP_ITEMS_SQL = f"""
WITH {_TIMED}
SELECT window_start, item,
       row_number() OVER (PARTITION BY window_start ORDER BY count(*) DESC, item)::INT AS rank,
       count(*) AS freq
FROM timed GROUP BY window_start, item QUALIFY rank <= 10"""


def stream_window_moments(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compute the total count, distinct count and F2 per 10-second event-time window.

    Rows that arrive behind the 10-second watermark are counted in ``n_late`` and written to a
    separate table.
    """
    job = WindowMoments(
        spark, output_path(spark, output, "window-moments"), seconds=10, lateness=10
    )
    return replay(
        read_items(spark, data_dir, "record_id", "sender_id", "sent_at"), job
    ).moments()


STREAM_WINDOW_MOMENTS_SQL = f"""
WITH {_TIMED},
deadlines AS (
    SELECT batch_id, max(max(sent_at)) OVER (
        ORDER BY batch_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) - INTERVAL 10 SECONDS AS deadline
    FROM timed GROUP BY batch_id),
counts AS (
    SELECT window_start, count(*) FILTER (sent_at < deadline) AS late, count(*) - late AS freq
    FROM timed JOIN deadlines USING (batch_id) GROUP BY window_start, item)
SELECT window_start, {sql.STREAM_LENGTH} AS n_items, count(*) FILTER (freq > 0) AS n_distinct,
       {sql.F2} AS f2, sum(late)::BIGINT AS n_late
FROM counts GROUP BY window_start"""


def stream_sliding_f2(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Estimate normalized F2 over 30-second windows sliding every 10 seconds; spikes indicate hot items."""
    path = output_path(spark, output, "sliding-sketches")
    job = SlidingSketches(spark, path, SKETCH_SPEC, seconds=30, slide=10)
    sketches = replay(read_items(spark, data_dir, "sent_at"), job).sketches()
    return sketches.second_moment().drop("f2_est")


STREAM_SLIDING_F2_SQL = f"""
WITH {_TIMED},
counts AS (
    SELECT timed.window_start - to_seconds(10 * back) AS start, item, count(*) AS freq
    FROM timed, range(3) steps(back) GROUP BY ALL),
{sql.sketch("counts", "start")}
SELECT start AS window_start, {sql.STREAM_LENGTH} AS n_items, {sql.normalized_moment_sql("max(f2_est)")} AS f2_est_norm
FROM counts JOIN moments ON g = start GROUP BY start"""


def stream_heavy_hitters(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Find the items that make up at least 0.5% of the stream, using a 1,000-row summary."""
    job = HeavyHitters(spark, output_path(spark, output, "heavy-hitters"), error=0.001)
    return replay(read_items(spark, data_dir), job).heavy_items(share=0.005)


def stream_approx_distinct(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return each sender's row count and approximate distinct item count within the item range."""
    job = DistinctPerSender(
        spark, output_path(spark, output, "sender-distinct"), *ITEM_RANGE
    )
    return replay(read_items(spark, data_dir, "sender_id"), job).read()


def stream_range_estimates(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Estimate the item count per row of ``item_ranges`` from a summary built independently of the ranges."""
    job = RangeSummary(spark, output_path(spark, output, "range-summary"))
    valid_ranges_df, _ = validate_ranges(read_table(spark, data_dir, "item_ranges"))
    return replay(read_items(spark, data_dir), job).estimates(valid_ranges_df)
