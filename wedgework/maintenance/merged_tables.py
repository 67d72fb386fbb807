"""Keyed tables maintained by upserting complete batches."""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, col, count, lit

from wedgework.operators.frequencies import item_frequencies
from wedgework.operators.graph import normalize_edges
from wedgework.plans.joins import lookup
from wedgework.plans.shapes import union_by_name
from wedgework.sources.store import Commit, Store, Table

APPLIED_BATCHES = Table("applied_batches", "batch_id long")


class UpsertTable(ABC):
    """A table initialized from base rows and updated by incremental loads of complete batches.

    Each load writes only inserted or updated rows. Its batch ids are recorded in the same commit,
    so each batch is applied exactly once even if loads are replayed or overlap.
    """

    table: Table

    def __init__(self, spark: SparkSession, path: str):
        self.store = Store(spark, path, {"table": self.table.name})

    def initialize(self, base_df: DataFrame) -> None:
        """Write the base rows unless the table is already initialized."""
        if not self.store.values.get("has_base"):
            with self.store.commit() as commit:
                self._upsert(commit, self._base_rows(base_df))
                commit.values["has_base"] = True

    def merge(self, load_df: DataFrame) -> None:
        """Upsert the rows of batches that have not been applied yet."""
        batch_ids = load_df.select("batch_id").distinct()
        unapplied_ids = batch_ids.join(
            self.store.read(APPLIED_BATCHES), "batch_id", "anti"
        )
        with self.store.commit() as commit:
            new_batches = commit.write(APPLIED_BATCHES, unapplied_ids)
            if new_batches.size:
                self._upsert(
                    commit,
                    self._load_rows(lookup(load_df, new_batches, ["batch_id"], "semi")),
                )

    def read(self) -> DataFrame:
        return self.store.read(self.table)

    def _upsert(self, commit: Commit, incoming: DataFrame) -> None:
        key_columns = list(self.table.key)
        rows_to_merge = union_by_name(
            [self.read().join(incoming, key_columns, "semi"), incoming]
        )
        commit.write(
            self.table, rows_to_merge.groupBy(key_columns).agg(*self._combined())
        )

    @abstractmethod
    def _base_rows(self, base_df: DataFrame) -> DataFrame:
        """Transform the base input to the table's schema."""

    @abstractmethod
    def _load_rows(self, load_df: DataFrame) -> DataFrame:
        """Transform a single load to the table's schema, independently of stored rows."""

    @abstractmethod
    def _combined(self) -> list[Column]:
        """Return the aggregate expressions that merge stored and incoming rows with the same key."""


class EdgeTable(UpsertTable):
    """Undirected edges with an occurrence count and the latest batch id for each.

    The base input has columns ``src, dst`` and loads have columns ``batch_id, src, dst``.
    """

    table = Table(
        "edges",
        "u long, v long, n_rows long, is_new boolean, last_batch_id long",
        key=("u", "v"),
    )

    def _base_rows(self, base_df: DataFrame) -> DataFrame:
        with_null_batch_id = base_df.withColumn("batch_id", lit(None).cast("long"))
        return self._load_rows(with_null_batch_id).withColumn("is_new", lit(False))

    def _load_rows(self, load_df: DataFrame) -> DataFrame:
        return (
            normalize_edges(load_df, "batch_id")
            .groupBy("u", "v")
            .agg(count("*").alias("n_rows"), F.max("batch_id").alias("last_batch_id"))
            .withColumn("is_new", lit(True))
        )

    def _combined(self) -> list[Column]:
        return [
            F.sum("n_rows").alias("n_rows"),
            bool_and("is_new").alias("is_new"),
            F.max("last_batch_id").alias("last_batch_id"),
        ]


class FrequencyTable(UpsertTable):
    """Exact item frequencies. Items are retained even if their total is zero or negative.

    The base input has columns ``item, freq`` and loads have one ``batch_id, item`` row per occurrence.
    """

    table = Table(
        "frequencies", "item long, freq long, last_batch_id long", key=("item",)
    )

    def _base_rows(self, base_df: DataFrame) -> DataFrame:
        totals = item_frequencies(base_df, weight="freq")
        return totals.withColumn("last_batch_id", lit(None).cast("long"))

    def _load_rows(self, load_df: DataFrame) -> DataFrame:
        return (
            load_df.filter(col("item").isNotNull())
            .groupBy("item")
            .agg(count("*").alias("freq"), F.max("batch_id").alias("last_batch_id"))
        )

    def _combined(self) -> list[Column]:
        return [
            F.sum("freq").alias("freq"),
            F.max("last_batch_id").alias("last_batch_id"),
        ]
