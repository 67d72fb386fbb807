"""Measure shuffle, spill and output bytes and input rows using the Spark event log."""

from __future__ import annotations

import json
from collections.abc import Callable
from pathlib import Path
from typing import Any

from pyspark.sql import SparkSession


def measure_io_bytes(
    spark: SparkSession, log_dir: Path, action: Callable[[], Any]
) -> tuple[Any, int]:
    """Run ``action`` and return its result and the total bytes shuffled, spilled and written.

    The event log is written to ``log_dir``.
    """
    result, task_metrics = _run_with_task_metrics(spark, log_dir, action)
    return result, sum(
        metrics["Shuffle Write Metrics"]["Shuffle Bytes Written"]
        + metrics["Disk Bytes Spilled"]
        + metrics["Output Metrics"]["Bytes Written"]
        for metrics in task_metrics
    )


def measure_rows_read(
    spark: SparkSession, log_dir: Path, action: Callable[[], Any]
) -> tuple[Any, int]:
    """Run ``action`` and return its result and the number of rows scanned.

    The event log is written to ``log_dir``.
    """
    result, task_metrics = _run_with_task_metrics(spark, log_dir, action)
    return result, sum(
        metrics["Input Metrics"]["Records Read"] for metrics in task_metrics
    )


def _run_with_task_metrics(
    spark: SparkSession, log_dir: Path, action: Callable[[], Any]
) -> tuple[Any, list[dict]]:
    jvm, sc = spark._jvm, spark._jsc.sc()
    conf = sc.getConf().set("spark.eventLog.compress", "false")
    conf.set("spark.eventLog.rolling.enabled", "false")
    uri = jvm.java.net.URI(log_dir.as_uri())
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "events", jvm.scala.Option.empty(), uri, conf, sc.hadoopConfiguration()
    )
    listener.start()
    sc.addSparkListener(listener)
    try:
        result = action()
        sc.listenerBus().waitUntilEmpty()
    finally:
        sc.removeSparkListener(listener)
        listener.stop()
    events = map(json.loads, (log_dir / "events").read_text().splitlines())
    task_metrics = [
        event["Task Metrics"] for event in events if "Task Metrics" in event
    ]
    assert task_metrics, "no task was logged"
    return result, task_metrics
