"""Corpus preprocessing pipeline: filter, deduplicate, mix and tokenize raw documents.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory. Its output
is materialized as Parquet and read back as the next stage's ``docs``.

All stages process texts of any length without truncation, treat null text as empty, and return empty output
for empty input. All but the last preserve every other column, regardless of name, type or null values.

Usage: ``spark-submit corpus_pipeline.py <input directory> <new output directory>``
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, lit, size, struct, when

from wedgework.llm import jobs
from wedgework.llm.bpe import BpeCodec
from wedgework.llm.line_templates import drop_template_lines
from wedgework.llm.rows import unpack_rows
from wedgework.llm.simhash import drop_near_duplicates
from wedgework.llm.text import WORD_PATTERN
from wedgework.llm.vocabularies import resolve_tokenizer_path
from wedgework.plans.scratch import ScratchScope, materialize
from wedgework.sources.tables import read_table


def drop_toxic_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a toxicity classifier on the ``labels`` table and drop documents classified as toxic.

    Scoring uses only the text, so duplicate rows and rows without an id or label are also scored.
    """
    return jobs.train_toxicity_model(docs, sf_dir).drop_toxic(
        docs, jobs.TOXICITY_THRESHOLD
    )


def drop_boilerplate_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove boilerplate lines from all but the first text containing them, and drop documents left blank.

    ``n_chars`` is recomputed for modified documents. Null and empty texts pass through unchanged.
    Identical texts are counted once and cleaned the same way.
    """
    # Pack the other columns into a struct so the operator's count columns cannot overwrite them.
    packed_row = struct("*").withField("text", lit("")).alias("row")
    cleaned_df = drop_template_lines(
        docs.select("text", packed_row), keep_first="row.doc_id"
    )
    text = col("text")
    is_unchanged = col("n_dropped_lines") == 0
    updates = {"text": text}
    if "n_chars" in docs.columns:
        updates["n_chars"] = when(is_unchanged, col("row.n_chars")).otherwise(
            length(text)
        )
    return unpack_rows(
        cleaned_df.filter(is_unchanged | text.rlike(WORD_PATTERN)), updates
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each SimHash group; texts without words form one group.

    Rows with a null id are dropped, and the rest are deduplicated by id.
    """
    return drop_near_duplicates(docs, jobs.MAX_BIT_DISTANCE, jobs.SHINGLE_WORDS)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return documents in training order, with one row per sampled copy and their original ids.

    Documents with no words or a null id are never sampled. A null source is treated as a separate source,
    rows with the same id are counted once, and ties are broken by the smaller id.
    """
    return jobs.build_default_mix(docs).documents()


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row and return ``doc_id, source, n_tokens, token_ids`` and the ``decoded`` text.

    A text without words has no token ids and decodes to the empty string. Duplicate rows are preserved.
    """
    encoded = BpeCodec(spark, resolve_tokenizer_path(jobs.BPE_TOKENIZER)).round_trip(
        "text"
    )
    n_tokens = size("encoded.token_ids").cast("long").alias("n_tokens")
    return docs.withColumn("encoded", encoded).select(
        "doc_id", "source", n_tokens, "encoded.*"
    )


STAGES = [
    ("toxicity", drop_toxic_documents),
    ("line_dedup", drop_boilerplate_lines),
    ("simhash_near_dedup", drop_near_copies),
    ("source_mixing", mix_sources),
    ("bpe_encoding", encode_documents),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table. Empty input produces an empty result."""
    docs = read_table(spark, sf_dir, "documents")
    with ScratchScope() as scratch:
        for _, stage in STAGES:
            materialized = materialize(stage(spark, docs, sf_dir))
            scratch.sweep(materialized)
            docs = materialized.rows
    return docs


if __name__ == "__main__":
    tables, output = sys.argv[1:]
    run_pipeline(
        SparkSession.builder.appName("corpus pipeline").getOrCreate(), tables
    ).write.parquet(output)
