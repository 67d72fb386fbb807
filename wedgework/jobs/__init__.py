"""Predefined jobs that run on a directory of Parquet tables.

Each job is a function that takes ``(spark, data_dir)`` and returns a DataFrame. Jobs that write
data also accept ``output``, which defaults to a new directory under ``spark.checkpoint.dir``.
Where a job has a plain SQL equivalent, the query is defined next to it as ``<JOB>_SQL``.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from wedgework.jobs import (
    cohesion,
    edge_files,
    edge_streams,
    frequencies,
    graphs,
    item_streams,
    line_streams,
    links,
    sketch_accuracy,
    sketches,
    triangles,
)

MODULES = (
    edge_files,
    graphs,
    triangles,
    cohesion,
    links,
    edge_streams,
    frequencies,
    sketches,
    sketch_accuracy,
    line_streams,
    item_streams,
)


def get_all_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all job functions, keyed by name."""
    return {
        name: function
        for module in MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
