"""Helpers for embedding job parameters as literals in the query plan."""

from __future__ import annotations

import json
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import from_json, inline, lit
from pyspark.sql.types import ArrayType, StructType


def literal_structs(rows: Iterable[Sequence], schema: str) -> Column:
    """Build a literal array of structs that ``inline`` can expand to one row per parameter setting."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return from_json(lit(json.dumps(records)), ArrayType(struct_type))


def literal_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Build a small DataFrame of parameters. Unlike ``createDataFrame``, this needs no Python worker."""
    return spark.range(1, numPartitions=1).select(inline(literal_structs(rows, schema)))
