"""Base classes for streaming jobs: persisted settings, one commit per micro-batch, and termination."""

from __future__ import annotations

import logging
import math
import threading
import time
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from typing import Any

from pyspark.sql import DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_first, col, lit, struct, to_json

from wedgework.plans.scratch import (
    MaterializedTable,
    ScratchScope,
    SizedTable,
    materialize,
)
from wedgework.plans.shapes import union_by_name
from wedgework.sources.store import Commit, Store, Table
from wedgework.validation import SettingsMismatch, require_positive

log = logging.getLogger(__name__)

# Keep unbounded state on disk rather than on the JVM heap, unless the session overrides these settings.
_ROCKSDB_STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_SHUFFLE_PARTITIONS_CONF = "spark.sql.shuffle.partitions"
_STATE_PARTITIONS_PER_CORE = 4
_POLL_SECONDS = 0.5
_session_lock = threading.Lock()

STALE_ROWS = Table("stale_rows", "batch_id long, row string")
OPEN_LINES = Table("open_lines", "batch_id long, line_id long", snapshot=True)


class StreamJob(ABC):
    """A streaming query whose checkpoint, settings and result tables are stored under ``path``.

    A job created with a previously used ``path`` resumes from it, and raises ``SettingsMismatch`` if
    its settings differ from the saved ones. Each micro-batch's writes are committed atomically with
    its ID, so processing is idempotent when Spark replays a micro-batch after a failure.
    """

    output_mode = "append"

    def __init__(self, spark: SparkSession, path: str, **settings: Any):
        self.spark = spark
        self.store = Store(spark, path, {"job": type(self).__name__, **settings})
        self.whole_batches = False

    def transform(self, stream_df: DataFrame) -> DataFrame:
        """Apply the job's streaming transformations, such as a stateful aggregation."""
        return stream_df

    @abstractmethod
    def process(self, df: DataFrame, commit: Commit) -> None:
        """Write the updates for one micro-batch of the transformed stream."""

    @property
    def finished(self) -> bool:
        """Whether the job has stopped accepting input."""
        return False

    @property
    def rows_wanted(self) -> int | None:
        """Minimum number of additional rows needed to finish, or ``None`` if the job has no limit."""
        return None

    def catch_up(self, stream_df: DataFrame, whole_batches: bool = False) -> None:
        """Process the currently available data, returning when it is exhausted or the job finishes.

        Set ``whole_batches`` only if no ``batch_id`` spans multiple micro-batches.
        """
        self._run(stream_df, whole_batches, math.inf, availableNow=True)

    def follow(
        self,
        stream_df: DataFrame,
        interval: str = "1 second",
        timeout: float = math.inf,
        whole_batches: bool = False,
    ) -> None:
        """Process new data as it arrives, until the job finishes or ``timeout`` seconds elapse."""
        self._run(stream_df, whole_batches, timeout, processingTime=interval)

    def _run(
        self,
        stream_df: DataFrame,
        whole_batches: bool,
        timeout: float,
        **trigger_options: Any,
    ) -> None:
        if self.finished:
            return
        self.whole_batches = whole_batches or "batch_id" not in stream_df.columns
        writer = (
            self.transform(stream_df)
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(self._commit_once)
            .option("checkpointLocation", f"{self.store.path}/checkpoint")
            .trigger(**trigger_options)
        )
        with _temporary_session_conf(stream_df.sparkSession, self._query_settings):
            query = writer.start()
        deadline = time.monotonic() + timeout
        try:
            while not query.awaitTermination(_POLL_SECONDS):
                if self.finished or time.monotonic() > deadline:
                    # Poll once more so Spark can checkpoint the last micro-batch before the query stops.
                    query.awaitTermination(_POLL_SECONDS)
                    break
        finally:
            query.stop()

    def _query_settings(self, spark: SparkSession) -> dict[str, str]:
        dynamic_allocation = (
            spark.conf.get("spark.dynamicAllocation.enabled", "false") == "true"
        )
        if self.output_mode == "append" or dynamic_allocation:
            return {}
        # Spark never coalesces an aggregation's state partitions, so match their number to the core count.
        return _get_unset_defaults(
            spark,
            {_SHUFFLE_PARTITIONS_CONF: str(spark.sparkContext.defaultParallelism)},
        )

    def _commit_once(self, df: DataFrame, micro_batch_id: int) -> None:
        if self.finished:
            return
        last_committed_id = self.store.values.get("micro_batch", -1)
        if micro_batch_id not in (last_committed_id, last_committed_id + 1):
            raise RuntimeError(
                f"the checkpoint of {self.store.path} is at micro-batch {micro_batch_id}, but its tables are "
                f"at {last_committed_id}; going on would skip or lose rows"
            )
        if micro_batch_id == last_committed_id:
            # Already committed, but Spark only updates its state store if the rows are consumed.
            df.write.format("noop").mode("append").save()
            return
        with ScratchScope() as scratch:
            with self.store.commit() as commit:
                commit.values["micro_batch"] = micro_batch_id
                self.process(df, commit)
            scratch.sweep()


class UnboundedStateJob(StreamJob):
    """A stateful aggregation with disk-backed state that grows with the data.

    ``state_partitions`` cannot change after the first run, so choose it for the expected state size.
    It defaults to the session's shuffle partition count if set, otherwise four per core.
    """

    output_mode = "update"

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        state_partitions: int | None,
        **settings: Any,
    ):
        super().__init__(spark, path, **settings)
        saved_partitions = self.store.values.get("state_partitions")
        if state_partitions is None:
            default_partitions = (
                _STATE_PARTITIONS_PER_CORE * spark.sparkContext.defaultParallelism
            )
            state_partitions = saved_partitions or int(
                spark.conf.get(_SHUFFLE_PARTITIONS_CONF, None) or default_partitions
            )
        require_positive(state_partitions=state_partitions)
        if saved_partitions not in (None, state_partitions):
            raise SettingsMismatch(
                f"{path} has {saved_partitions} state partitions, not {state_partitions}"
            )
        self.state_partitions = state_partitions

    def _query_settings(self, spark: SparkSession) -> dict[str, str]:
        if "state_partitions" not in self.store.values:
            with self.store.commit() as commit:
                commit.values["state_partitions"] = self.state_partitions
        return _get_unset_defaults(spark, _ROCKSDB_STATE_DEFAULTS) | {
            _SHUFFLE_PARTITIONS_CONF: str(self.state_partitions)
        }


class OrderedJob(StreamJob):
    """A job whose result depends on the order of *batches* (groups of rows sharing a ``batch_id``).

    Batches arrive in ascending order. A micro-batch may contain any number of them and may end mid-batch:
    the latest batch stays *open* until a higher ID arrives, unless the source guarantees ``whole_batches``.
    If the source has no ``batch_id``, each micro-batch is treated as one batch.

    Late and duplicate rows go to :meth:`stale_rows` and are not counted. These are rows of a closed batch,
    and rows of the open batch whose ``line_id`` (if the source has that column) was already processed.
    """

    @abstractmethod
    def digest(self, df: DataFrame) -> DataFrame:
        """Compute the aggregates the job needs from a micro-batch, preserving every ``batch_id``."""

    @abstractmethod
    def advance(self, aggregates: SizedTable, df: DataFrame, commit: Commit) -> None:
        """Write the updates for new rows, given their aggregates. The rows may continue the open batch."""

    @property
    def last_batch_id(self) -> int | None:
        return self.store.values.get("last_batch_id")

    @property
    def open_batch_id(self) -> int | None:
        return self.last_batch_id if self.store.values.get("is_open") else None

    def stale_rows(self) -> DataFrame:
        """Return ``batch_id, row`` for late and duplicate rows, with ``row`` serialized as JSON."""
        return self.store.read(STALE_ROWS)

    def process(self, df: DataFrame, commit: Commit) -> None:
        df = with_batch_id(df, commit)
        aggregates = self._digested(df)
        if (
            aggregates.size
            and self.last_batch_id is not None
            and aggregates.metrics["first"] <= self.last_batch_id
        ):
            new_df, stale_df = self._split_off_resent(df)
            row_json = to_json(struct("*")).alias("row")
            if n_stale := commit.write(
                STALE_ROWS, stale_df.select("batch_id", row_json)
            ).size:
                log.warning(
                    "Setting aside %s row(s) that came again or too late", n_stale
                )
                df, aggregates = new_df, self._digested(new_df)
        if not aggregates.size:
            return
        latest_batch_id = aggregates.metrics["last"]
        commit.values.update(
            last_batch_id=latest_batch_id, is_open=not self.whole_batches
        )
        if "line_id" in df.columns and not self.whole_batches:
            seen_df = union_by_name(
                [self.store.read(OPEN_LINES), df.select("batch_id", "line_id")]
            )
            commit.write(OPEN_LINES, seen_df.filter(col("batch_id") == latest_batch_id))
        self.advance(aggregates, df, commit)

    def _digested(self, df: DataFrame) -> MaterializedTable:
        return materialize(
            self.digest(df), first=F.min("batch_id"), last=F.max("batch_id")
        )

    def _split_off_resent(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        batch_id = col("batch_id")
        is_on_time = (batch_id > self.last_batch_id) | batch_id.eqNullSafe(
            self.open_batch_id
        )
        on_time_df = df.filter(is_on_time)
        late_df = df.filter(~is_on_time)
        if self.open_batch_id is None or "line_id" not in df.columns:
            return on_time_df, late_df
        seen_df = self.store.read(OPEN_LINES)
        join_keys = ["batch_id", "line_id"]
        return on_time_df.join(seen_df, join_keys, "anti"), union_by_name(
            [late_df, on_time_df.join(seen_df, join_keys, "semi")]
        )


def batch_order_window() -> WindowSpec:
    """Return a window for running aggregates over a micro-batch summarized to one row per batch.

    The window runs in a single task, but only processes those few summary rows, never the raw stream.
    """
    return Window.orderBy(asc_nulls_first("batch_id"))


def with_batch_id(df: DataFrame, commit: Commit) -> DataFrame:
    """Add a ``batch_id`` column set to the micro-batch ID if the source does not provide one."""
    if "batch_id" in df.columns:
        return df
    return df.withColumn("batch_id", lit(commit.values["micro_batch"]).cast("long"))


def _get_unset_defaults(
    spark: SparkSession, defaults: dict[str, str]
) -> dict[str, str]:
    return {
        key: value
        for key, value in defaults.items()
        if spark.conf.get(key, None) is None
    }


@contextmanager
def _temporary_session_conf(
    spark: SparkSession, choose: Callable[[SparkSession], dict[str, str]]
) -> Iterator[None]:
    """Apply the session config overrides returned by ``choose``, restoring the previous values on exit.

    A lock is held throughout so one job cannot mistake another's overrides for the session's own config.
    """
    with _session_lock:
        overrides = choose(spark)
        previous_conf = {key: spark.conf.get(key, None) for key in overrides}
        for key, value in overrides.items():
            spark.conf.set(key, value)
        try:
            yield
        finally:
            for key, value in previous_conf.items():
                if value is None:
                    spark.conf.unset(key)
                else:
                    spark.conf.set(key, value)
