"""Read and write Parquet tables, each stored as ``<name>.parquet`` in a directory."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from wedgework.plans.scratch import save, scratch_path
from wedgework.sources import files

log = logging.getLogger(__name__)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` from ``folder``. It may be a single Parquet file or a directory of them."""
    path = f"{str(folder).rstrip('/')}/{name}.parquet"
    if not files.exists(spark, path):
        raise FileNotFoundError(f"no table at {path}")
    return spark.read.parquet(path)


def output_path(spark: SparkSession, output: str | None, label: str) -> str:
    """Return ``output`` if provided, otherwise a new path under the shared checkpoint directory."""
    return output or scratch_path(spark, label)


def write_result(df: DataFrame, output: str | None, label: str) -> DataFrame:
    """Write a job's result to a new directory and return a DataFrame that reads it back."""
    return save(df, output_path(df.sparkSession, output, label)).rows


def report_rejects(rejected_df: DataFrame, path: str) -> None:
    """Write rejected input rows to a new directory and log a warning if there are any."""
    if n_rejected := save(rejected_df, path).size:
        log.warning(
            "Going on without %s invalid row(s), which are listed in %s",
            n_rejected,
            path,
        )
