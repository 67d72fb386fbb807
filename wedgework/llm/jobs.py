"""Predefined corpus jobs over a directory of Parquet tables, each taking ``(spark, data_dir)``."""

from __future__ import annotations

import hashlib
import logging

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, size

from wedgework.functions.literals import literal_table
from wedgework.llm.blocks import block_udf
from wedgework.llm.bpe import BpeCodec
from wedgework.llm.embedding_dedup import embedding_groups
from wedgework.llm.line_templates import drop_template_lines
from wedgework.llm.mixing import Mix
from wedgework.llm.multi_index import MultiIndex
from wedgework.llm.pseudonyms import pseudonymize
from wedgework.llm.simhash import near_duplicate_groups
from wedgework.llm.token_counts import count_tokens
from wedgework.llm.toxicity import ToxicityModel
from wedgework.llm.url_filter import judge_urls
from wedgework.llm.vocabularies import read_word_pieces, resolve_tokenizer_path
from wedgework.plans.scratch import sweeping
from wedgework.sources.tables import read_table

log = logging.getLogger(__name__)

SOURCE_WEIGHTS = (5, 2, 1)
BUDGET_SHARE = 1.5
MAX_EPOCHS = 2
WORD_PIECE_VOCABULARY = "byte_bpe_50k.json"
BPE_TOKENIZER = "word_bpe_49k.json"
TOXICITY_THRESHOLD = 0.3
N_FOLDS, HELD_OUT_FOLD = 4, 2
SHINGLE_WORDS = 3
MAX_BIT_DISTANCE = 2
QUERY_STRIDE = 20
N_NEIGHBORS = 20
MIN_COSINE = 0.9
URL_RULES = (
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
)

# Spark redacts settings with "secret" in their name from its logs.
PSEUDONYM_KEY_SETTING = "spark.wedgework.pseudonymSecret"
_DEMO_KEY = "for trials only"


@sweeping
def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words each document contributes to a mix 1.5 times the corpus size."""
    return build_default_mix(read_table(spark, data_dir, "documents")).report()


def build_default_mix(docs: DataFrame) -> Mix:
    """Build a mix with round-robin source weights 5, 2, 1, a 150% word budget and at most two epochs."""
    return Mix(docs, SOURCE_WEIGHTS, BUDGET_SHARE, MAX_EPOCHS)


def word_piece_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count the words and greedily matched word pieces in each document."""
    vocabulary = read_word_pieces(
        resolve_tokenizer_path(WORD_PIECE_VOCABULARY, tokenizer_dir)
    )
    token_counts = count_tokens(read_table(spark, data_dir, "documents"), vocabulary)
    return token_counts.select("doc_id", "n_tokens", "n_words", "n_unknown")


def pseudonymized_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pseudonymize PII in each document using the key in ``spark.wedgework.pseudonymSecret``."""
    key = spark.conf.get(PSEUDONYM_KEY_SETTING, None)
    if not key:
        log.warning(
            "%s is not set, so anyone can undo these pseudonyms", PSEUDONYM_KEY_SETTING
        )
    masked = pseudonymize(
        read_table(spark, data_dir, "documents"), (key or _DEMO_KEY).encode()
    )
    return masked.select(
        "doc_id", "text", size("pseudonyms").alias("n_pseudonyms"), "pseudonyms"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score document toxicity and list offending sentences; ``held_out`` rows are excluded from training."""
    docs = read_table(spark, data_dir, "documents")
    scored = train_toxicity_model(docs, data_dir).score(docs, TOXICITY_THRESHOLD)
    predicted = (col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    return scored.select(
        "doc_id", _is_held_out().alias("held_out"), "score", predicted, "offending"
    )


def train_toxicity_model(docs: DataFrame, data_dir: str) -> ToxicityModel:
    """Train a model to predict ``labels.toxic``, holding out a quarter of the documents."""
    labels = read_table(docs.sparkSession, data_dir, "labels")
    return ToxicityModel.fit(docs, labels.filter(~_is_held_out()))


def _is_held_out() -> Column:
    return crc32(col("doc_id").cast("string").cast("binary")) % N_FOLDS == HELD_OUT_FOLD


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and near-duplicate group."""
    return near_duplicate_groups(
        read_table(spark, data_dir, "documents"), MAX_BIT_DISTANCE, SHINGLE_WORDS
    )


def template_free_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove boilerplate lines whose template recurs across the corpus."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return drop_template_lines(docs)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's allow/block verdict and matching rule. Unmatched pages are allowed."""
    rules = literal_table(spark, URL_RULES, "host string, path string, verdict string")
    verdicts = judge_urls(
        read_table(spark, data_dir, "pages").select("page_id", "url"), rules
    )
    return verdicts.select("page_id", "host", "path", "rule", "verdict")


URL_VERDICTS_SQL = f"""
WITH rules(host, path, verdict) AS (VALUES {", ".join(map(str, URL_RULES))}),
urls AS (
  SELECT page_id,
    translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
      'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
    regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
  FROM pages)
SELECT page_id, urls.host, urls.path, rules.host || rules.path AS rule, coalesce(verdict, 'allow') AS verdict
FROM urls LEFT JOIN rules
  ON ends_with('.' || urls.host, '.' || rules.host) AND starts_with(urls.path, rules.path)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule) DESC) = 1
"""


@sweeping
def nearest_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 neighbors by inner product for each embedding whose id is divisible by 20."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return MultiIndex(embeddings).search(
        embeddings.filter(col("vec_id") % QUERY_STRIDE == 0), N_NEIGHBORS
    )


@sweeping
def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate embeddings by cosine similarity and flag the one to keep in each group."""
    return embedding_groups(read_table(spark, data_dir, "embeddings"), MIN_COSINE)


def bpe_digests(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Compute checksums of each document's BPE round trip, for comparison with another tokenizer."""
    codec = BpeCodec(spark, resolve_tokenizer_path(BPE_TOKENIZER, tokenizer_dir))
    digest_udf = block_udf(
        _compute_digests, "n_tokens long, ids_sha256 string, decoded_sha256 string"
    )
    docs = read_table(spark, data_dir, "documents").withColumn(
        "digests", digest_udf(codec.round_trip("text"))
    )
    return docs.select("doc_id", "digests.*")


def _compute_digests(round_trips: pa.StructArray) -> pa.StructArray:
    token_ids, decoded = round_trips.flatten()
    columns = {
        "n_tokens": token_ids.value_lengths().cast(pa.int64()),
        "ids_sha256": [
            hashlib.sha256(ids.values.to_numpy().astype("<u4")).hexdigest()
            for ids in token_ids
        ],
        "decoded_sha256": [
            hashlib.sha256(text.as_buffer()).hexdigest() for text in decoded
        ],
    }
    return pa.record_batch(columns).to_struct_array()


JOBS = (
    source_mix,
    word_piece_counts,
    pseudonymized_documents,
    toxicity_scores,
    simhash_groups,
    template_free_documents,
    url_verdicts,
    nearest_neighbors,
    embedding_duplicates,
    bpe_digests,
)
