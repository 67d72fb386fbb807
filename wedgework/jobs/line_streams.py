"""Streaming jobs that replay the raw text lines in ``item_lines``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from wedgework.jobs import sql_parts as sql
from wedgework.jobs.settings import ITEM_RANGE, SKETCH_SPEC, TOP_K
from wedgework.sources.tables import output_path, read_table
from wedgework.streaming.lines import FrequencyReport, ItemRecorder
from wedgework.streaming.replay import Replay, replay


def read_item_stream(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest raw lines and return the stored ``batch_id, item`` rows, quarantining malformed lines."""
    recorder = ItemRecorder(spark, output_path(spark, output, "item-recording"))
    return replay(read_table(spark, data_dir, "item_lines"), recorder).items()


READ_ITEM_STREAM_SQL = f"WITH {sql.PARSED_ITEM_LINES} SELECT batch_id, item FROM parsed"


def _build_report_job(spark: SparkSession, output: str | None) -> FrequencyReport:
    path = output_path(spark, output, "stream-report")
    return FrequencyReport(spark, path, SKETCH_SPEC, *ITEM_RANGE, k=TOP_K)


_ADMITTED = f"""{sql.PARSED_ITEM_LINES},
admitted AS (FROM parsed QUALIFY rank() OVER (ORDER BY batch_id) <= 10000000),
{sql.histogram("admitted", sql.IN_RANGE)}, {sql.sketch()},
top_items AS (
    SELECT item, rank, freq, est_freq FROM histogram JOIN estimates USING (item) WHERE rank <= 20)"""


def stream_report(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write a one-row summary of sketch accuracy on the raw stream, up to ten million items.

    The stored summary also includes the job parameters.
    """
    job = replay(
        read_table(spark, data_dir, "item_lines"), _build_report_job(spark, output)
    )
    return job.write_summary().select(
        "n_total", "n_in_range", "n_distinct", "avg_rel_error", "f2_norm", "f2_est_norm"
    )


STREAM_REPORT_SQL = f"""
WITH {_ADMITTED}
SELECT (SELECT count(*) FROM admitted) AS n_total, {sql.STREAM_LENGTH} AS n_in_range,
       count(*) AS n_distinct,
       (SELECT coalesce(sum(abs(freq - est_freq) / freq), 0) / 20 FROM top_items) AS avg_rel_error,
       {sql.normalized_moment_sql(sql.F2)} AS f2_norm, {sql.normalized_moment_sql(sql.F2_EST)} AS f2_est_norm
FROM histogram"""


def stream_report_top_items(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the 20 most frequent items ingested from the raw stream, with their sketch estimates."""
    job = replay(
        read_table(spark, data_dir, "item_lines"), _build_report_job(spark, output)
    )
    return job.write_top_items()


STREAM_REPORT_TOP_ITEMS_SQL = f"WITH {_ADMITTED} FROM top_items"


def stream_report_restart(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Simulate a restart of the stream report job, which must not affect its totals.

    The job stops halfway through the replay. A new instance resumes from the stored state, and the
    last completed batch is redelivered to it.
    """
    job = _build_report_job(spark, output)
    replayer = Replay(
        read_table(spark, data_dir, "item_lines"), job.store.path, deliveries=4
    )
    replayer.feed(job, deliveries=2)

    restarted_job = _build_report_job(spark, job.store.path)
    if restarted_job.last_batch_id is not None:
        replayer.resend(restarted_job.last_batch_id)
    replayer.feed(restarted_job)
    return restarted_job.totals().select(
        "n_batches",
        "n_total",
        "n_in_range",
        "n_distinct",
        "f2",
        col("f2_est").cast("double"),
    )


STREAM_REPORT_RESTART_SQL = f"""
WITH {_ADMITTED}
SELECT (SELECT count(DISTINCT batch_id) FROM admitted) AS n_batches,
       (SELECT count(*) FROM admitted) AS n_total, {sql.STREAM_LENGTH} AS n_in_range,
       count(*) AS n_distinct, {sql.F2} AS f2, {sql.F2_EST}::DOUBLE AS f2_est
FROM histogram"""
