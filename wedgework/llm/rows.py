"""Helpers for passing input rows through an operator without column name collisions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, lit, min_by, pmod, struct

from wedgework.functions.hashing import mixed_hash, row_hash
from wedgework.functions.numeric import as_column
from wedgework.plans.joins import lookup
from wedgework.plans.scratch import SizedTable, materialize


def pack_rows(df: DataFrame, key: Column | str) -> DataFrame:
    """Return ``key, row``, packing each row into a struct to avoid collisions with intermediate columns."""
    return df.select(as_column(key).alias("key"), struct("*").alias("row"))


def unpack_rows(
    packed_df: DataFrame, results: dict[str, Column] | None = None
) -> DataFrame:
    """Unpack the ``row`` struct and add ``results``, overwriting any columns with the same names."""
    new_columns = {
        name.lower(): result.alias(name) for name, result in (results or {}).items()
    }
    names = packed_df.schema["row"].dataType.names
    row_columns = [
        new_columns.pop(name.lower(), col("row")[name].alias(name)) for name in names
    ]
    return packed_df.select(*row_columns, *new_columns.values())


def pack_and_join(
    df: DataFrame, key: Column | str, table: SizedTable, how: str
) -> DataFrame:
    """Pack the rows and join them on ``key`` to the ``key`` column of ``table``. Hot keys are salted."""
    return lookup(pack_rows(df, key), table, ["key"], how)


def deduplicate_by_id(df: DataFrame, id_column: str) -> DataFrame:
    """Drop rows with a null id and deterministically keep one row per id.

    Only the ids and the rows with duplicate ids are shuffled.
    """
    df = df.filter(col(id_column).isNotNull())
    counts = df.groupBy(col(id_column).alias("key")).agg(count("*").alias("n_rows"))
    duplicate_ids = materialize(counts.filter("n_rows > 1").select("key"))
    if not duplicate_ids.size:
        return df
    duplicates = pack_and_join(df, id_column, duplicate_ids, "semi")
    deduplicated = duplicates.groupBy("key").agg(
        min_by("row", row_hash(duplicates, arrays=True)).alias("row")
    )
    return unpack_rows(
        pack_and_join(df, id_column, duplicate_ids, "anti").unionByName(deduplicated)
    )


def bounded_sample(
    table: SizedTable, id_column: str, max_rows: int, seed: int
) -> DataFrame:
    """Deterministically sample up to ``max_rows`` rows in random order, prefiltering to limit the shuffle."""
    bucket = pmod(mixed_hash(f"sample:{seed}", id_column), lit(max(table.size, 1)))
    return (
        table.rows.filter(bucket < 1.25 * max_rows + 100)
        .orderBy(bucket, id_column)
        .limit(max_rows)
    )
