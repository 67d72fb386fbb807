"""Python UDFs that process their input in Arrow blocks of bounded size."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Callable, Iterator
from pathlib import Path
from typing import Any
from weakref import WeakSet

import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from wedgework.plans.scratch import scratch_path
from wedgework.sources import files

_BLOCK_BYTES = 1 << 20
_contexts_with_package = WeakSet()

ColumnFunction = Callable[[Column | str], Column]


def ship_package(spark: SparkSession) -> None:
    """Ship this package to the executors, once per application, so it need not be installed there."""
    if spark.sparkContext in _contexts_with_package:
        return
    package_dir = Path(__file__).parents[1]
    archive = io.BytesIO()
    with zipfile.ZipFile(archive, "w") as zip_file:
        for source in package_dir.rglob("*.py"):
            zip_file.writestr(
                source.relative_to(package_dir.parent).as_posix(), source.read_bytes()
            )
    path = f"{scratch_path(spark, 'code')}.zip"
    files.write_atomically(spark, path, archive.getvalue())
    spark.sparkContext.addPyFile(path)
    _contexts_with_package.add(spark.sparkContext)


def block_udf(func: Callable[[pa.Array], pa.Array], return_type: str) -> ColumnFunction:
    """Create an Arrow UDF that applies ``func`` to blocks of up to 1 MiB, or to a single larger value.

    Spark runs nested calls of these UDFs in one worker, so intermediate results stay in Python.
    """

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from map(func, _blocks(batch))

    ship_package(SparkSession.active())
    return arrow_udf(apply, return_type)


def elementwise_udf(func: Callable[[Any], Any], return_type: str) -> ColumnFunction:
    """Create a :func:`block_udf` from a scalar function. ``func`` returns structs as tuples."""
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))
    return block_udf(
        lambda block: pa.array(
            [func(value) for value in block.to_pylist()], arrow_type
        ),
        return_type,
    )


def _blocks(values: pa.Array) -> Iterator[pa.Array]:
    if values.nbytes <= _BLOCK_BYTES or len(values) == 1:
        yield values
    else:
        yield from _blocks(values[: len(values) // 2])
        yield from _blocks(values[len(values) // 2 :])


class BoundedCache(dict):
    """Memoizes ``func`` for short keys. The cache is cleared when full to bound memory use."""

    _LONGEST_KEY = 48

    def __init__(self, func: Callable[[Any], Any], capacity: int = 340_000):
        super().__init__()
        self._function = func
        self._capacity = capacity

    def __missing__(self, key: str | bytes | tuple) -> Any:
        result = self._function(key)
        if len(key) <= self._LONGEST_KEY:
            if len(self) >= self._capacity:
                self.clear()
            self[key] = result
        return result
