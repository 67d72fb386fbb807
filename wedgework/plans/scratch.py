"""Intermediate tables in the cluster's shared checkpoint directory.

A result that is reused, or that feeds the next iteration of a loop, is written as Parquet under
``spark.checkpoint.dir``. It then survives executor loss, downstream plans start from a plain
scan, and its row count is known, which determines whether it can be broadcast.
"""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Callable
from contextvars import ContextVar
from dataclasses import dataclass
from functools import wraps
from typing import Any, ParamSpec

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from wedgework.sources import files

Arguments = ParamSpec("Arguments")


@dataclass(frozen=True)
class SizedTable:
    """A table with a guaranteed upper bound on its row count."""

    rows: DataFrame
    size: int


@dataclass(frozen=True)
class MaterializedTable(SizedTable):
    """A table written to storage: ``size`` is its exact row count and ``metrics`` were observed on write."""

    path: str
    metrics: dict[str, Any]


def scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under the shared checkpoint directory."""
    return (
        f"{_get_checkpoint_dir(spark).rstrip('/')}/wedgework/{label}-{uuid.uuid4().hex}"
    )


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise ValueError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="wedgework-"))
    return sc.getCheckpointDir()


def save(
    rows: DataFrame, path: str, partition_by: str | None = None, **metrics: Column
) -> MaterializedTable:
    """Write ``rows`` to a new directory and read them back, computing ``metrics`` in the same job."""
    observation = Observation()
    aggregates = [metric.alias(name) for name, metric in metrics.items()]
    observed = rows.observe(observation, count("*").alias("_size"), *aggregates)
    observed.write.parquet(path, mode="errorifexists", partitionBy=partition_by)
    metric_values = dict(observation.get)
    saved = rows.sparkSession.read.schema(rows.schema).parquet(path)
    return MaterializedTable(saved, metric_values.pop("_size"), path, metric_values)


def materialize(rows: DataFrame, **metrics: Column) -> MaterializedTable:
    """Truncate the lineage of ``rows`` by writing them to a scratch table."""
    return save(rows, scoped_scratch_path(rows.sparkSession, "table"), **metrics)


def scoped_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a new :func:`scratch_path`, registered for cleanup with the current :class:`ScratchScope`, if any."""
    path = scratch_path(spark, label)
    if scope := _current_scope.get():
        scope.made[path] = spark
    return path


class ScratchScope:
    """Tracks the scratch tables created inside a ``with`` block so that a loop can delete stale ones.

    Tables that remain on exit are transferred to the enclosing scope, if there is one.
    """

    def __init__(self) -> None:
        self.made: dict[str, SparkSession] = {}

    def __enter__(self) -> ScratchScope:
        self._token = _current_scope.set(self)
        return self

    def __exit__(self, *exc_info: object) -> None:
        _current_scope.reset(self._token)
        if parent_scope := _current_scope.get():
            parent_scope.made |= self.made

    def sweep(self, *keep: MaterializedTable | DataFrame) -> None:
        """Delete the tables written in this scope, except those in ``keep`` or read by a DataFrame in it."""
        if not self.made:
            return
        keep_paths = [
            [table.path] if isinstance(table, MaterializedTable) else table.inputFiles()
            for table in keep
        ]
        keep_names = {
            segment
            for paths in keep_paths
            for path in paths
            for segment in path.split("/")
        }
        for path in [
            path for path in self.made if path.rpartition("/")[2] not in keep_names
        ]:
            files.remove(self.made.pop(path), path)


def sweeping(job: Callable[Arguments, DataFrame]) -> Callable[Arguments, DataFrame]:
    """Decorate a job to delete the scratch tables it wrote, except those its result still reads."""

    @wraps(job)
    def wrapper(*args: Arguments.args, **kwargs: Arguments.kwargs) -> DataFrame:
        with ScratchScope() as scope:
            result = job(*args, **kwargs)
            scope.sweep(result)
        return result

    return wrapper


_current_scope: ContextVar[ScratchScope | None] = ContextVar(
    "scratch_scope", default=None
)
