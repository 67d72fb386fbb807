"""Ingestion of raw edge files into a table of simple graphs, quarantining malformed lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, coalesce, col, count, lit

from wedgework.functions.hashing import mixed_hash
from wedgework.functions.parsing import edge_rejection_reason
from wedgework.operators.graph import normalize_edges
from wedgework.plans.joins import lookup
from wedgework.plans.scratch import materialize
from wedgework.sources.edge_files import folder_name, parse_edge_lines
from wedgework.sources.store import Store, Table
from wedgework.validation import InputChanged

DATASETS = Table("datasets", "dataset string, last_line_id long, checksum long")
EDGES = Table(
    "edges",
    "dataset string, u long, v long, n_lines long, folder string",
    partition_by="folder",
)
QUARANTINE = Table(
    "quarantine", "line_id long, dataset string, line string, reason string"
)

# Above this many datasets, rebalance before writing so that each task does not write a file to every partition.
_MANY_DATASETS = 32


class EdgeIngest:
    """Incrementally ingests one simple graph per dataset. Reloading a dataset appends only its new lines."""

    def __init__(self, spark: SparkSession, path: str):
        self.store = Store(spark, path, {"table": "ingested_edges"})

    def load(self, lines: DataFrame) -> None:
        """Ingest the ``line_id, dataset, line`` rows that have not been loaded yet.

        An existing dataset may be passed in full or with only its appended lines. If previously loaded
        lines have changed, this raises ``InputChanged`` and loads nothing.
        """
        with self.store.commit() as commit:
            if self.store.n_commits:
                lines = self._not_yet_loaded(lines)
            updated_datasets = commit.write(
                DATASETS, _summarize_datasets(_with_checksum(lines), "line_id")
            )
            if not updated_datasets.size:
                return
            commit.values["n_loads"] = self.store.values.get("n_loads", 0) + 1
            parsed = parse_edge_lines(lines)
            edges = (
                normalize_edges(parsed, "dataset")
                .groupBy("dataset", "u", "v")
                .agg(count("*").alias("n_lines"))
                .withColumn("folder", folder_name(col("dataset")))
            )
            if updated_datasets.size > _MANY_DATASETS:
                edges = edges.hint("rebalance", "folder")
            rejected = parsed.filter("is_malformed").withColumn(
                "reason", edge_rejection_reason(col("line"))
            )
            commit.write_all({EDGES: edges, QUARANTINE: rejected})

    def _not_yet_loaded(self, lines: DataFrame) -> DataFrame:
        watermarks = _summarize_datasets(
            self.store.read(DATASETS), "last_line_id"
        ).withColumnRenamed("checksum", "saved")
        with_watermark = lookup(lines, materialize(watermarks), ["dataset"], "left")
        is_loaded = coalesce(col("line_id") <= col("last_line_id"), lit(False))
        replayed = _with_checksum(with_watermark.filter(is_loaded)).groupBy(
            "dataset", "saved"
        )
        if (
            changed := replayed.agg(bit_xor("checksum").alias("now"))
            .filter("now <> saved")
            .first()
        ):
            raise InputChanged(
                f"lines of {changed.dataset} have changed since they were loaded"
            )
        return with_watermark.filter(~is_loaded).select(lines.columns)

    def edges(self, dataset: str | None = None) -> DataFrame:
        """Return ``dataset, u, v, n_lines`` for all datasets, or for one dataset using partition pruning."""
        edges = self.store.read(EDGES)
        if dataset is not None:
            edges = edges.filter(col("folder") == folder_name(lit(dataset)))
        if self.store.values.get("n_loads", 0) > 1:
            return edges.groupBy("dataset", "u", "v").agg(
                F.sum("n_lines").alias("n_lines")
            )
        return edges.drop("folder")

    def quarantine(self) -> DataFrame:
        """Return ``line_id, dataset, line, reason`` for every malformed line."""
        return self.store.read(QUARANTINE)


def _with_checksum(lines: DataFrame) -> DataFrame:
    return lines.withColumn("checksum", mixed_hash("line", "line_id", "line"))


def _summarize_datasets(df: DataFrame, line_id_column: str) -> DataFrame:
    """Aggregate individual lines or previous load summaries into ``dataset, last_line_id, checksum``."""
    return df.groupBy("dataset").agg(
        F.max(line_id_column).alias("last_line_id"),
        bit_xor("checksum").alias("checksum"),
    )
