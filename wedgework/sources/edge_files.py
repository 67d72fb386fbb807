"""Edge lists as text, one ``u,v`` per line.

Each *dataset* is a separate graph. A path may contain datasets in either of two layouts:

* plain files, each a dataset named after the file;
* ``dataset=<name>`` partition directories, as produced by :func:`write_edge_files`, so that a large
  dataset is written in parallel. Names that are not path-safe are recorded in an index table.
"""

from __future__ import annotations

import logging
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    concat,
    count,
    count_if,
    inline,
    lit,
    md5,
    replace,
    struct,
    url_decode,
    when,
)

from wedgework.functions.parsing import has_text, parse_edge
from wedgework.plans.joins import lookup
from wedgework.plans.scratch import SizedTable, materialize
from wedgework.sources import files

log = logging.getLogger(__name__)

# Readers skip directories with an in-progress copy suffix, and some file systems strip a trailing dot.
_SAFE_NAME_PATTERN = r"\A[A-Za-z0-9]([A-Za-z0-9._-]{0,98}[A-Za-z0-9])?\z"
_NAME_INDEX_PATH = "_index/names"
_BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"
_LINE_REPLACEMENTS = {"\r": " ", "\n": " ", _BYTE_ORDER_MARK: f" {_BYTE_ORDER_MARK}"}


def folder_name(dataset: Column) -> Column:
    """Return the dataset name if it is safe on every file system, otherwise a hash of the name."""
    return when(dataset.rlike(_SAFE_NAME_PATTERN), dataset).otherwise(
        concat(lit("~"), md5(dataset))
    )


def write_edge_files(lines: DataFrame, path: str) -> None:
    """Write ``dataset, line`` rows as text files under the new directory ``path``.

    Each row is written as one line that parses the same way: nulls become blank lines, embedded line
    breaks become spaces, and a byte order mark is prefixed with a space so that readers do not strip it.
    """
    text = coalesce("line", lit(""))
    for char, replacement in _LINE_REPLACEMENTS.items():
        text = replace(text, lit(char), lit(replacement))
    with_folder = lines.select(
        "dataset", folder_name(col("dataset")).alias("folder"), text.alias("value")
    )
    has_alias = col("folder") != col("dataset")
    observation = Observation()
    observed = with_folder.observe(observation, bool_or(has_alias).alias("has_alias"))
    observed.selectExpr("folder AS dataset", "value").write.partitionBy("dataset").text(
        path
    )
    if observation.get["has_alias"]:
        with_folder.filter(has_alias).select(
            "folder", "dataset"
        ).distinct().write.parquet(f"{path}/{_NAME_INDEX_PATH}")


def read_edge_lines(
    spark: SparkSession, path: str, name: str | None = None
) -> DataFrame:
    """Read ``dataset, line`` rows from a file, directory or glob pattern.

    If ``name`` is given, all files are read as a single dataset with that name.
    """
    if not files.exists(spark, path):
        raise FileNotFoundError(f"no edge files at {path}")
    if name is None and files.exists(spark, f"{path}/dataset=*"):
        return _read_dataset_folders(spark, path)
    lines = spark.read.text(path)
    if name is None:
        # Spark reports file names URI-encoded, where a plus sign is literal and must not decode to a space.
        dataset = url_decode(replace(col("_metadata.file_name"), lit("+"), lit("%2B")))
        names = {unquote(uri.rpartition("/")[2]) for uri in lines.inputFiles()}
    else:
        dataset, names = lit(name), {name}
    # An empty file yields no rows, so add one blank line per dataset to ensure it is still reported.
    datasets = spark.createDataFrame(
        pa.table({"dataset": pa.array(names, pa.string())})
    )
    blank_lines = datasets.withColumn("line", lit(""))
    return lines.select(
        dataset.alias("dataset"), col("value").alias("line")
    ).unionByName(blank_lines)


def _read_dataset_folders(spark: SparkSession, path: str) -> DataFrame:
    lines = (
        spark.read.schema("value string, dataset string")
        .text(path)
        .toDF("line", "folder")
    )
    if not files.exists(spark, f"{path}/{_NAME_INDEX_PATH}"):
        return lines.selectExpr("folder AS dataset", "line")
    name_index = spark.read.parquet(f"{path}/{_NAME_INDEX_PATH}")
    joined = lookup(
        lines, SizedTable(name_index, name_index.count()), ["folder"], "left"
    )
    return joined.select(coalesce("dataset", "folder").alias("dataset"), "line")


def parse_edge_lines(lines: DataFrame) -> DataFrame:
    """Add ``src`` and ``dst`` (both null unless the line is a valid edge) and an ``is_malformed`` flag."""
    src, dst = parse_edge(col("line"))
    # A generator blocks predicate pushdown, so each line is parsed once regardless of downstream filters.
    parsed = lines.select(
        "*", inline(array(struct(src.alias("src"), dst.alias("dst"))))
    )
    is_edge = col("src").isNotNull() & col("dst").isNotNull()
    return parsed.withColumns(
        {
            "src": when(is_edge, col("src")),
            "dst": when(is_edge, col("dst")),
            "is_malformed": ~is_edge & has_text(col("line")),
        }
    )


def validate_edge_lines(lines: DataFrame) -> DataFrame:
    """Summarize ``dataset, line_id, line`` rows per dataset: counts by line type and the first malformed line."""
    counts = (
        parse_edge_lines(lines)
        .groupBy("dataset")
        .agg(
            count("*").alias("n_lines"),
            count("src").alias("n_edges"),
            count_if(col("src").isNull() & ~col("is_malformed")).alias("n_blank"),
            count_if("is_malformed").alias("n_malformed"),
            F.min(when(col("is_malformed"), col("line_id"))).alias("first_bad_line_id"),
        )
    )
    return counts.withColumn("is_valid", col("n_malformed") == 0)


def read_edge_list(
    spark: SparkSession, path: str, fail_fast: bool = False
) -> DataFrame:
    """Read ``dataset, src, dst`` edges from every dataset that has no malformed lines.

    Duplicates, reversed edges and self-loops are kept. The files are validated eagerly, so no
    later projection or count can skip validation. An invalid dataset is logged and excluded, or
    raises ``ValueError`` if ``fail_fast`` is set.
    """
    parsed = parse_edge_lines(read_edge_lines(spark, path))
    invalid_datasets = materialize(
        parsed.filter("is_malformed").select("dataset").distinct(),
        example=F.min("dataset"),
    )
    edges = parsed.filter(col("src").isNotNull()).select("dataset", "src", "dst")
    if not invalid_datasets.size:
        return edges
    message = f"{invalid_datasets.size} dataset(s) with malformed lines, such as {invalid_datasets.metrics['example']}"
    if fail_fast:
        raise ValueError(message)
    log.warning("Refusing %s", message)
    return lookup(edges, invalid_datasets, ["dataset"], "anti")
