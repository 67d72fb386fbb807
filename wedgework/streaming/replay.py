"""Replay a static table through a streaming job, for backfills or testing against known data."""

from __future__ import annotations

import uuid
from functools import cached_property
from itertools import count, islice
from typing import TypeVar

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from wedgework.operators.batches import find_batch_at_row_count, get_batch_ranges
from wedgework.sources import files
from wedgework.streaming.job import StreamJob

DEFAULT_DELIVERIES = 3

Job = TypeVar("Job", bound=StreamJob)


class Replay:
    """Copies complete batches from a source table, in order, to a directory read as a file stream.

    The source is split into ``deliveries`` chunks. Each is copied on demand, without a shuffle, and becomes
    one micro-batch regardless of its file count. If the job has a threshold, a chunk ends early at the first
    batch that could reach it, so the remainder of a large source is never copied. Batches delivered by an
    earlier replay to the same ``path`` are skipped, so a replay can be resumed along with its job.
    """

    def __init__(
        self, source_df: DataFrame, path: str, deliveries: int = DEFAULT_DELIVERIES
    ):
        self._spark = source_df.sparkSession
        self._recording = source_df
        self._inbox = f"{path}/inbox"
        self._staging = f"{path}/staging"
        delivered_dirs = files.glob_names(self._spark, f"{self._inbox}/through_*")
        self._through = max(
            (int(name.split("_")[1]) for name in delivered_dirs), default=None
        )
        self._pending = [
            end_batch_id
            for _, end_batch_id in get_batch_ranges(self._undelivered(), deliveries)
        ]

    def feed(self, job: StreamJob, deliveries: int | None = None) -> None:
        """Run ``job`` on the next ``deliveries`` chunks (all by default), stopping early if it finishes."""
        if not self._pending and files.exists(self._spark, self._inbox):
            job.catch_up(self._stream(), whole_batches=True)
        for _ in islice(count(), deliveries):
            if job.finished or not self._pending:
                break
            self._deliver(job.rows_wanted)
            job.catch_up(self._stream(), whole_batches=True)

    def _deliver(self, rows_needed: int | None) -> None:
        end_batch_id = self._pending[0]
        if rows_needed is not None and rows_needed < self._n_rows:
            cutoff_batch_id = find_batch_at_row_count(
                self._undelivered().filter(col("batch_id") <= end_batch_id), rows_needed
            )
            end_batch_id = end_batch_id if cutoff_batch_id is None else cutoff_batch_id
        staging_path = f"{self._staging}/{uuid.uuid4().hex}"
        self._undelivered().filter(col("batch_id") <= end_batch_id).write.parquet(
            staging_path
        )
        files.move(self._spark, staging_path, f"{self._inbox}/through_{end_batch_id}")
        self._through, self._pending = end_batch_id, [
            batch_id for batch_id in self._pending if batch_id > end_batch_id
        ]

    def _undelivered(self) -> DataFrame:
        if self._through is None:
            return self._recording
        return self._recording.filter(col("batch_id") > self._through)

    @cached_property
    def _n_rows(self) -> int:
        return self._recording.count()

    def resend(self, batch_id: int) -> None:
        """Redeliver a batch to simulate a retry by an at-least-once producer."""
        batch_df = self._recording.filter(col("batch_id") == batch_id)
        batch_df.write.parquet(f"{self._inbox}/resent_{uuid.uuid4().hex}")

    def _stream(self) -> DataFrame:
        return self._spark.readStream.schema(self._recording.schema).parquet(
            f"{self._inbox}/*"
        )


def replay(source_df: DataFrame, job: Job, deliveries: int = DEFAULT_DELIVERIES) -> Job:
    """Run ``job`` over ``source_df``, which must have a ``batch_id`` column, and return the job."""
    Replay(source_df, job.store.path, deliveries).feed(job)
    return job
