"""Rule-based URL filtering with a blocked Bloom filter as a prefilter, using only DataFrame functions.

A rule is a canonical URL prefix: a host and a path prefix. Each URL is expanded into an array of the prefixes
that could match a rule. These are probed against a Bloom filter of the rules, which stores all bits for a key
in one block so that each probe is a single lookup (Putze, Sanders and Singler 2007). Only the few candidates
that pass go on to an exact hash join with the rules table, which removes the false positives.

Candidate arrays are deduplicated across pages, so even a hot rule is joined only once per distinct array.
Pages without candidates are never shuffled. The Bloom filter is bounded in size and sent to every task;
the rules table can be arbitrarily large.
"""

from __future__ import annotations

import math
import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    bit_get,
    bit_or,
    call_function,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count_if,
    exists,
    flatten,
    get,
    inline_outer,
    left,
    length,
    lit,
    octet_length,
    pmod,
    regexp_extract,
    size,
    sort_array,
    split,
    struct,
    to_json,
    transform,
    translate,
)

from wedgework.functions.hashing import mixed_hash
from wedgework.functions.literals import literal_structs
from wedgework.functions.numeric import power_of_two, total
from wedgework.llm.rows import unpack_rows
from wedgework.llm.text import content_hash, null_to_empty
from wedgework.plans.joins import fits_broadcast, lookup
from wedgework.plans.scratch import (
    MaterializedTable,
    ScratchScope,
    SizedTable,
    materialize,
    save,
    scratch_path,
)
from wedgework.plans.shapes import union_by_name
from wedgework.validation import require_positive

VERDICTS = ("allow", "block")

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
# A block is eight 64-bit words, and a key sets one bit in each.
_WORDS = 8
_BYTES_PER_PLAIN_ROW = 32


def url_host(url: Column | str) -> Column:
    """Extract the ASCII-lowercased host, from the first ``://`` to ``/``, ``?`` or ``#``; empty if missing."""
    return _lower_ascii(regexp_extract(null_to_empty(url), _HOST_AND_PATH, 1))


def url_path(url: Column | str) -> Column:
    """Extract the URL path, excluding the query string and fragment."""
    return regexp_extract(null_to_empty(url), _HOST_AND_PATH, 2)


def _lower_ascii(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


class BlockedBloomFilter:
    """A Bloom filter over ``host, path`` keys, stored in at most ``max_blocks`` 64-byte blocks.

    At 16 bits per key the false positive rate is about 0.1%. Exceeding the filter's capacity only
    increases that rate.
    """

    def __init__(
        self, keys: SizedTable, bits_per_key: int = 16, max_blocks: int = 1 << 19
    ):
        require_positive(bits_per_key=bits_per_key, max_blocks=max_blocks)
        spark = keys.rows.sparkSession
        self.n_blocks = min(
            max(math.ceil(keys.size * bits_per_key / (64 * _WORDS)), 1), max_blocks
        )
        hashed = keys.rows.select(self._hash(struct("host", "path")).alias("hash"))
        with_block = hashed.withColumn("block", self._block(col("hash")))
        masks = [
            power_of_two(self._bit(col("hash"), lit(word_index)))
            for word_index in range(_WORDS)
        ]
        words = array(*[coalesce(bit_or(mask), lit(0)) for mask in masks]).alias(
            "words"
        )
        blocks = (
            union_by_name([with_block, spark.range(self.n_blocks).toDF("block")])
            .groupBy("block")
            .agg(words)
        )
        # Exclude this table from scratch cleanup: it is read only by a subquery, which a sweep cannot detect.
        saved = save(blocks, scratch_path(spark, "bloom-filter")).rows
        self._blocks = saved.agg(
            sort_array(collect_list(struct("block", "words")))["words"]
        )

    @staticmethod
    def _hash(key: Column) -> Column:
        return mixed_hash("bits", key["host"], key["path"])

    def _block(self, key_hash: Column) -> Column:
        return pmod(mixed_hash("block", key_hash), lit(self.n_blocks)).cast("int")

    @staticmethod
    def _bit(key_hash: Column, word_index: Column) -> Column:
        return (
            call_function("shiftrightunsigned", key_hash, 6 * word_index)
            .bitwiseAND(63)
            .cast("int")
        )

    def with_possible_hits(self, df: DataFrame, probes: Column) -> DataFrame:
        """Add ``hits``, the ``host, path`` structs in the ``probes`` array that pass the filter, without a shuffle."""

        def all_bits_set(key_hash: Column) -> Column:
            # Reference the blocks only once so that Spark inlines them instead of copying them into each row.
            block = get("_blocks", self._block(key_hash))
            return (
                array_min(
                    transform(
                        block, lambda word, i: bit_get(word, self._bit(key_hash, i))
                    )
                )
                == 1
            )

        hits = F.filter(
            probes, lambda probe: exists(array(self._hash(probe)), all_bits_set)
        )
        return (
            df.withColumn("_blocks", self._blocks.scalar())
            .withColumn("hits", hits)
            .drop("_blocks")
        )


def judge_urls(
    pages: DataFrame,
    rules: DataFrame,
    unlisted: str = "allow",
    url: str = "url",
    bits_per_rule: int = 16,
    max_blocks: int = 1 << 19,
) -> DataFrame:
    """Add ``host, path, rule, verdict`` columns to ``pages``, replacing them if they exist.

    ``rules`` has columns ``host, path, verdict``. A rule matches URLs on its host or any subdomain whose path
    starts with the rule's path. The longest rule takes precedence; ties go to the longer host, then to ``block``.
    ``rule`` is the matched host and path. If no rule matches, it is null and the verdict defaults to ``unlisted``.

    URLs that are null or lack ``://`` have an empty host and path and match no rule. Rules without a host are
    ignored, a null rule path matches every path, and a verdict other than ``allow`` or ``block`` raises
    ``ValueError``. Duplicate pages are preserved, and either input may be empty.
    """
    with ScratchScope() as scratch:
        normalized_rules = _normalize_rules(rules)
        if unlisted not in VERDICTS or normalized_rules.metrics["n_invalid"]:
            raise ValueError(f"every verdict must be one of {VERDICTS}")
        packed = pages.select(struct("*").alias("row"), col(url).alias("url"))
        bloom = BlockedBloomFilter(normalized_rules, bits_per_rule, max_blocks)
        probed_pages = bloom.with_possible_hits(
            packed, _url_prefixes("url", normalized_rules.metrics["shapes"])
        )
        decisions = _select_best_rules(
            probed_pages.select("hits").distinct(), normalized_rules
        )
        scratch.sweep(decisions)
    output_columns = {
        "host": url_host("url"),
        "path": url_path("url"),
        "rule": col("rule"),
        "verdict": coalesce("verdict", lit(unlisted)),
    }
    return unpack_rows(
        _join_decisions(probed_pages, _sized_by_bytes(decisions)), output_columns
    )


def _sized_by_bytes(table: MaterializedTable) -> SizedTable:
    """Estimate the memory size of a table with string columns as an equivalent number of fixed-width rows."""
    return SizedTable(
        table.rows, table.size + table.metrics["n_bytes"] // _BYTES_PER_PLAIN_ROW
    )


def _rule_shape(host: Column, path: Column) -> Column:
    return struct(
        size(split(host, r"\.")).alias("n_labels"), length(path).alias("length")
    )


def _normalize_rules(rules: DataFrame) -> MaterializedTable:
    """Normalize and deduplicate rules, collecting their few distinct ``shapes`` (host label count, path length)."""
    canonical_columns = [
        _lower_ascii(col("host")).alias("host"),
        null_to_empty("path").alias("path"),
        "verdict",
    ]
    return materialize(
        rules.filter("host <> ''").select(canonical_columns).distinct(),
        n_invalid=count_if(~null_to_empty("verdict").isin(*VERDICTS)),
        n_bytes=total(octet_length(concat("host", "path"))),
        shapes=collect_set(_rule_shape(col("host"), col("path"))),
    )


def _url_prefixes(url: str, shapes: list[tuple[int, int]]) -> Column:
    """Build an array of ``host, path`` structs by truncating the URL to each shape it is long enough for."""
    shape_array = literal_structs(sorted(shapes), "n_labels int, length int")

    def build_prefixes(url_parts: Column) -> Column:
        def is_long_enough(shape: Column) -> Column:
            return (shape.n_labels <= url_parts.shape.n_labels) & (
                shape.length <= url_parts.shape.length
            )

        def truncate(shape: Column) -> Column:
            domain = call_function(
                "substring_index", url_parts.host, lit("."), -shape.n_labels
            )
            return struct(
                domain.alias("host"), left(url_parts.path, shape.length).alias("path")
            )

        return transform(F.filter(shape_array, is_long_enough), truncate)

    # Bind the parsed URL to a lambda argument so that it is parsed once rather than once per shape.
    host, path = url_host(url), url_path(url)
    parsed = struct(
        host.alias("host"), path.alias("path"), _rule_shape(host, path).alias("shape")
    )
    return flatten(transform(array(parsed), build_prefixes))


def _hits_join_key() -> Column:
    return content_hash(to_json("hits")).alias("key")


def _select_best_rules(
    candidates: DataFrame, rules: MaterializedTable
) -> MaterializedTable:
    """Return the highest-precedence match as ``key, rule, verdict`` for each ``hits`` array with an exact match."""
    probes = candidates.select(_hits_join_key(), inline_outer("hits"))
    matches = lookup(probes, _sized_by_bytes(rules), ["host", "path"])
    rule = concat("host", "path")
    best_match = F.max(
        struct(length(rule), length("host"), "verdict", rule.alias("rule"))
    ).alias("best")
    decisions = (
        matches.groupBy("key")
        .agg(best_match)
        .select("key", "best.rule", "best.verdict")
    )
    return materialize(decisions, n_bytes=total(octet_length("rule")))


def _join_decisions(probed_pages: DataFrame, decisions: SizedTable) -> DataFrame:
    """Join decisions to pages, returning ``row, url, rule, verdict``.

    If ``decisions`` is too large to broadcast, only pages with Bloom filter hits are shuffled.
    """

    def add_verdicts(pages: DataFrame) -> DataFrame:
        return lookup(
            pages.select(_hits_join_key(), "row", "url"), decisions, ["key"], "left"
        ).drop("key")

    if fits_broadcast(probed_pages.sparkSession, decisions.size):
        return add_verdicts(probed_pages)
    unmatched = probed_pages.filter("size(hits) = 0").selectExpr(
        "row", "url", "null AS rule", "null AS verdict"
    )
    return add_verdicts(probed_pages.filter("size(hits) > 0")).unionByName(unmatched)
