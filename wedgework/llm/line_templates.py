"""Boilerplate line removal by log-template mining, using only DataFrame functions.

As in log parsing (He et al. 2017, "Drain"), obviously variable tokens are masked, and a fixed-depth tree
routes each line to a leaf by its token count and leading tokens. A field is a (leaf, position, token)
combination. Fields shared across documents are constants, and the rest are generalized to wildcards. The
result is the line's template, so "Posted by Ann on 3 May" and "Posted by Bo on 17 May" have the same one.

Constants are chosen by document frequency rather than by merging lines incrementally. The result is
therefore independent of row order, and a heavily skewed leaf only requires a large count over hashes.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_join,
    array_remove,
    array_size,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    dense_rank,
    element_at,
    explode,
    first,
    flatten,
    floor,
    get,
    greatest,
    inline,
    isnull,
    least,
    lit,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from wedgework.functions.numeric import total
from wedgework.llm.rows import pack_and_join, unpack_rows
from wedgework.llm.text import WORD_PATTERN, content_hash, null_to_empty
from wedgework.plans.joins import (
    lookup,
    max_shard_rows,
    shuffle_partitions,
    sized_lists,
)
from wedgework.plans.scratch import (
    MaterializedTable,
    ScratchScope,
    SizedTable,
    materialize,
)
from wedgework.validation import require_positive

# Tokens containing a digit, email addresses and URLs are variable regardless of position.
_VARIABLE_MARKER = r"[0-9@]|://"
_VARIABLE_TOKEN = rf"(?<!\S)(?=\S*?(?:{_VARIABLE_MARKER}))\S+"
_WILDCARD = "<*>"
# A line without these characters has no variable tokens and no whitespace other than spaces.
_NEEDS_NORMALIZATION = r"[0-9@:\x09-\x0D]"


def drop_template_lines(
    docs: DataFrame,
    min_documents: int = 5,
    similarity: float = 0.7,
    leading_tokens: int = 2,
    keep_first: Column | str | None = None,
    text: str = "text",
    distinctive_tokens: int = 8,
) -> DataFrame:
    """Remove lines from ``docs`` whose template occurs in at least ``min_documents`` distinct texts.

    Two distinct texts are enough for a template with at least ``distinctive_tokens`` constant tokens, since
    such a match is unlikely to be accidental. Masked tokens do not count toward that number.

    Lines with the same token count and first ``leading_tokens`` tokens are compared token by token. A line
    has a template only if the fraction of constant tokens is at least ``similarity``. If ``keep_first`` is
    given (usually the id column), each template is retained in the text with the smallest value, so one of
    a set of near duplicates stays intact.

    Every row is returned with ``n_lines`` and ``n_dropped_lines``, overwriting any columns with those names.
    Lines are split on line feeds, and retained lines are unchanged. Blank lines are always retained. Lines
    with no letters outside their variable tokens, such as rows of numbers, are compared unmasked. Identical
    texts and duplicate rows are counted once and get the same result. Null texts stay null and, like empty
    texts, have zero lines. Empty input returns no rows.
    """
    require_positive(
        min_documents=min_documents,
        leading_tokens=leading_tokens,
        distinctive_tokens=distinctive_tokens,
    )
    if not 0 < similarity <= 1:
        raise ValueError(f"similarity must be above 0 and at most 1, got {similarity}")
    min_support = min(min_documents, 2)

    def is_recurring(n_constants_column: str) -> Column:
        is_distinctive = col(n_constants_column) >= distinctive_tokens
        return col("n_texts") >= when(is_distinctive, min_support).otherwise(
            min_documents
        )

    tokenized_lines = transform(split(null_to_empty(text), "\n"), _tokens)
    parsed = docs.select(
        content_hash(text).alias("key"),
        struct(lit(0) if keep_first is None else keep_first).alias("place"),
        transform(
            tokenized_lines, lambda tokens: _leaf_key(tokens, leading_tokens)
        ).alias("lines"),
    )
    with ScratchScope() as scratch:
        distinct_texts = parsed.groupBy("key").agg(
            F.min("place").alias("place"), first("lines").alias("lines")
        )
        candidates = _find_candidate_lines(
            materialize(distinct_texts).rows, is_recurring
        )
        candidate_lines = _read_lines(docs, text, candidates).rows
        matched = _match_templates(
            candidate_lines, min_support, similarity, distinctive_tokens
        )
        template_stats = matched.rows.groupBy("template", "n_constants").agg(
            count("*").alias("n_texts"),
            F.min(struct("place", "key"))["key"].alias("first_key"),
        )
        recurring = materialize(
            template_stats.filter(is_recurring("n_constants")).select(
                "template", "first_key"
            )
        )
        boilerplate = lookup(matched.rows, recurring, ["template"])
        if keep_first is not None:
            boilerplate = boilerplate.filter("key <> first_key")
        line_numbers = array_distinct(flatten(collect_list("numbers")))
        per_text = boilerplate.groupBy("key").agg(line_numbers.alias("numbers"))
        lines_to_drop = materialize(per_text, n_lines=total(size("numbers")))
        scratch.sweep(lines_to_drop)
    return _remove_lines(docs, text, lines_to_drop)


def _tokens(line: Column) -> Column:
    masked = regexp_replace(line, _VARIABLE_TOKEN, _WILDCARD)
    use_mask = line.rlike(_VARIABLE_MARKER) & masked.rlike(r"\p{L}")
    regex_tokens = regexp_extract_all(
        when(use_mask, masked).otherwise(line), lit(WORD_PATTERN), 0
    )
    return when(line.rlike(_NEEDS_NORMALIZATION), regex_tokens).otherwise(
        array_remove(split(line, " "), "")
    )


def _leaf_key(tokens: Column, leading_tokens: int) -> Column:
    n_tokens = size(tokens)
    leaf = xxhash64(n_tokens, F.slice(tokens, 1, leading_tokens))
    return struct(leaf.alias("leaf"), n_tokens.alias("n_tokens"))


def _find_candidate_lines(
    texts: DataFrame, is_recurring: Callable[[str], Column]
) -> MaterializedTable:
    """Return ``key, place, lines``, keeping lines whose leaf has enough texts for a template to recur."""
    exploded = texts.select("key", "place", posexplode("lines").alias("number", "line"))
    lines = exploded.select("key", "place", "number", "line.*").filter("n_tokens > 0")
    leaf_stats = lines.groupBy("leaf", "n_tokens").agg(
        count_distinct("key").alias("n_texts"),
        (F.sum("n_tokens") > max_shard_rows(texts.sparkSession)).alias("hot"),
    )
    frequent_leaves = materialize(
        leaf_stats.filter(is_recurring("n_tokens")).select("leaf", "hot")
    )
    lines_agg = collect_list(struct("number", "leaf", "n_tokens", "hot")).alias("lines")
    per_text = (
        lookup(lines, frequent_leaves, ["leaf"]).groupBy("key", "place").agg(lines_agg)
    )
    return materialize(per_text, n_lines=total(size("lines")))


def _read_lines(
    docs: DataFrame, text: str, candidates: MaterializedTable
) -> MaterializedTable:
    """Return one row per candidate line, with its text in the ``line`` column."""
    lookup_table = SizedTable(
        candidates.rows, candidates.size + candidates.metrics["n_lines"]
    )

    def attach_line_text(lines: Column) -> Column:
        return transform(
            "lines", lambda line: line.withField("line", get(lines, line["number"]))
        )

    lines = transform(array(split(col("row")[text], "\n")), attach_line_text)[0].alias(
        "lines"
    )
    texts = pack_and_join(
        docs.select(text), content_hash(text), lookup_table, "inner"
    ).select("key", "place", lines)
    return materialize(
        texts.dropDuplicates(["key"]).select("key", "place", inline("lines"))
    )


def _match_templates(
    lines: DataFrame, min_support: int, similarity: float, distinctive_tokens: int
) -> MaterializedTable:
    """Return ``key, place, template, n_constants, numbers``: each text's line numbers per template.

    Each leaf is counted within one partition, so lines are shuffled rather than tokens. Only hot (skewed)
    leaves are distributed across all partitions by field, with each distinct token sequence matched once.
    """
    line_keys = ["key", "place", "number"]
    tokens = _tokens(col("line"))
    is_frequent = col("count") >= min_support
    field_window = Window.partitionBy("leaf", "field")

    def explode_fields(df: DataFrame, key_columns: list[str]) -> DataFrame:
        exploded = df.select(
            "leaf",
            "n_tokens",
            *key_columns,
            posexplode(tokens).alias("position", "token"),
        )
        derived_columns = {
            "field": xxhash64("leaf", "position", "token"),
            "literal": col("token") != _WILDCARD,
        }
        return exploded.withColumns(derived_columns).drop("position", "token")

    def build_templates(
        frequent_fields: DataFrame, key_columns: list[str]
    ) -> DataFrame:
        sorted_fields = sort_array(
            collect_list(struct("count", "field", "literal")), asc=False
        )
        line_fields = frequent_fields.groupBy("leaf", "n_tokens", *key_columns).agg(
            sorted_fields.alias("by_votes")
        )
        templates = _with_templates(line_fields, similarity, distinctive_tokens)
        return templates.select(*key_columns, "template", "n_constants")

    n_partitions = shuffle_partitions(lines.sparkSession)
    cold_fields = explode_fields(
        lines.filter("NOT hot").repartition(n_partitions, "leaf"), line_keys
    )
    ranked = cold_fields.withColumn(
        "count", dense_rank().over(field_window.orderBy("key"))
    )
    cold_matches = build_templates(
        ranked.withColumn("count", F.max("count").over(field_window)).filter(
            is_frequent
        ),
        line_keys,
    )

    hot_lines = lines.filter("hot").withColumn("wording", xxhash64(tokens))
    field_counts = (
        explode_fields(hot_lines, ["key"])
        .groupBy("field")
        .agg(count_distinct("key").alias("count"))
    )
    hot_fields = explode_fields(hot_lines.dropDuplicates(["wording"]), ["wording"])
    hot_templates = build_templates(
        lookup(hot_fields, materialize(field_counts.filter(is_frequent)), ["field"]),
        ["wording"],
    )
    hot_matches = lookup(
        hot_lines.select(*line_keys, "wording"), materialize(hot_templates), ["wording"]
    ).drop("wording")

    matched = cold_matches.unionByName(hot_matches).groupBy(
        "key", "place", "template", "n_constants"
    )
    return materialize(matched.agg(collect_list("number").alias("numbers")))


def _with_templates(
    line_fields: DataFrame, similarity: float, distinctive_tokens: int
) -> DataFrame:
    """Add each ``template`` of a line and its ``n_constants``, based on the frequent fields in ``by_votes``."""
    max_variables = floor(col("n_tokens") * (1 - similarity) + 1e-9)
    min_constants = greatest(col("n_tokens") - max_variables, lit(1)).cast("int")

    def filter_literals(fields_column: str) -> Column:
        return F.filter(fields_column, lambda field: field["literal"])

    # A variable field's value may also be frequent, but it has lower support than the constant fields.
    general_support = element_at("by_votes", min_constants)["count"]
    # If that cutoff leaves too few constants to be distinctive, also emit a more specific template.
    specific_support = least(
        general_support,
        get(filter_literals("by_votes"), distinctive_tokens - 1)["count"],
    )
    supports = array_distinct(array(general_support, specific_support))
    with_support = line_fields.filter(size("by_votes") >= min_constants).withColumn(
        "support", explode(supports)
    )
    constants = F.filter("by_votes", lambda field: field["count"] >= col("support"))
    derived_columns = {
        "template": xxhash64("constants.field"),
        "n_constants": size(filter_literals("constants")),
    }
    return with_support.withColumn("constants", constants).withColumns(derived_columns)


def _remove_lines(
    docs: DataFrame, text: str, lines_to_drop: MaterializedTable
) -> DataFrame:
    lookup_table = sized_lists(
        lines_to_drop.rows, lines_to_drop.size, lines_to_drop.metrics["n_lines"]
    )
    original_text = col("row")[text]

    def join_retained_lines(lines: Column) -> Column:
        retained_indices = array_except(sequence(lit(0), size(lines) - 1), "numbers")
        return array_join(transform(retained_indices, lambda i: get(lines, i)), "\n")

    # Pass the lines as a lambda argument so the text is split only once, even in a pushed-down filter.
    split_lines = split(original_text, "\n")
    cleaned_text = transform(array(split_lines), join_retained_lines)[0]
    output_columns = {
        text: when(isnull("numbers"), original_text).otherwise(cleaned_text),
        "n_lines": when(original_text != "", size(split_lines))
        .otherwise(0)
        .cast("long"),
        "n_dropped_lines": coalesce(array_size("numbers"), lit(0)).cast("long"),
    }
    return unpack_rows(
        pack_and_join(docs, content_hash(text), lookup_table, "left"), output_columns
    )
