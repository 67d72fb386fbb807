"""Helpers for validating embedding tables and converting between Arrow arrays and NumPy matrices."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exists, forall, size

from wedgework.plans.scratch import SizedTable


@dataclass(frozen=True)
class Vectors(SizedTable):
    """A table of ``id, vector`` rows whose vectors are valid and have the same dimension."""

    dimensions: int


def group_vectors_by_dimension(
    df: DataFrame, id_column: str, vector_column: str
) -> list[Vectors]:
    """Split the output of :func:`filter_valid_vectors` by dimension. Return one empty table if none are valid."""
    valid_df = filter_valid_vectors(df, id_column, vector_column)
    dim_counts = sorted(valid_df.groupBy(size("vector")).count().collect()) or [(1, 0)]
    return [
        Vectors(valid_df.filter(size("vector") == dim), n_rows, dim)
        for dim, n_rows in dim_counts
    ]


def filter_valid_vectors(
    df: DataFrame, id_column: str, vector_column: str
) -> DataFrame:
    """Return ``id, vector`` for rows whose vector is finite, nonzero and contains no nulls."""
    is_finite = forall("vector", lambda component: F.abs(component) < float("inf"))
    vectors = df.select(
        col(id_column).cast("long").alias("id"), col(vector_column).alias("vector")
    )
    return vectors.filter(
        is_finite & exists("vector", lambda component: component != 0)
    )


def as_matrix(
    list_array: pa.Array | pa.ChunkedArray, dtype: type = np.float64
) -> np.ndarray:
    """Convert a non-empty Arrow array of equal-length lists to a matrix with one row per list."""
    return (
        pc.list_flatten(list_array)
        .to_numpy()
        .reshape(len(list_array), -1)
        .astype(dtype)
    )


def rescale_vectors(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Divide each vector by a power of two near its max norm, avoiding overflow and preserving cosine similarity."""
    matrix = as_matrix(vectors)
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def as_lists(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list array with one list per row."""
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1) * matrix.shape[1], matrix.ravel()
    )
