"""Item streams as text, one integer per line."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, explode

from wedgework.functions.parsing import has_text, item_rejection_reason, parse_item

# A job can stop only between micro-batches, so the batch size is capped per source type.
FILES_PER_BATCH = {"maxFilesPerTrigger": "1"}
RECORDS_PER_BATCH = {"maxOffsetsPerTrigger": "1000000"}
_TABLE_FORMATS = ("parquet", "orc", "json")
_BATCH_LIMITS = dict.fromkeys(["text", *_TABLE_FORMATS], FILES_PER_BATCH) | {
    "kafka": RECORDS_PER_BATCH
}


def open_line_stream(
    spark: SparkSession, source_format: str, **options: str
) -> DataFrame:
    """Open a stream of ``line`` from any source with a ``line`` or ``value`` column: files, Kafka or a socket.

    ``batch_id`` and ``line_id`` are kept if the source has them. A micro-batch is limited to one file or a
    million Kafka records, unless overridden by a ``max...PerTrigger`` option. Socket sources are not
    replayable, so only the other sources can recover after a restart.
    """
    reader = spark.readStream.format(source_format).options(**options)
    if not any(
        re.fullmatch(r"max\w+PerTrigger", option, re.IGNORECASE) for option in options
    ):
        reader = reader.options(**_BATCH_LIMITS.get(source_format, {}))
    if source_format in _TABLE_FORMATS:
        reader = reader.schema(
            spark.read.format(source_format).options(**options).load().schema
        )
    source = reader.load()
    line = (
        col("line" if "line" in source.columns else "value")
        .cast("string")
        .alias("line")
    )
    return source.select(
        *[name for name in ("batch_id", "line_id") if name in source.columns], line
    )


def parse_item_lines(lines: DataFrame) -> DataFrame:
    """Add ``item``, which is null for a blank or malformed line. Supports batch and streaming DataFrames."""
    # A generator blocks predicate pushdown, so each line is parsed once regardless of downstream filters.
    return lines.withColumn("item", explode(array(parse_item(col("line")))))


def malformed_item_lines(lines: DataFrame) -> DataFrame:
    """Return the original rows whose ``line`` is neither a valid item nor blank, with a rejection ``reason``."""
    line = col("line")
    malformed = lines.filter(parse_item(line).isNull() & has_text(line))
    return malformed.withColumn("reason", item_rejection_reason(line))
