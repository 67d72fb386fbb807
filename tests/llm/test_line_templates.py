from __future__ import annotations

import re
from collections import Counter

import pytest

from tests.building import table
from tests.comparing import rows, run_sql
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_ordered_by_id,
    documents,
    random_text,
    with_conflicting_columns,
    random_words,
)
from wedgework.llm import jobs
from wedgework.llm.line_templates import drop_template_lines


def reference_fields(line):
    tokens = re.findall(r"[^\x20\x09-\x0D]+", line)
    masked = ["<*>" if re.search("[0-9@]|://", token) else token for token in tokens]
    tokens = masked if any(char.isalpha() for char in "".join(masked)) else tokens
    group_key = (len(tokens), *tokens[:2])
    return [(group_key, position, token) for position, token in enumerate(tokens)]


def reference_drop_template_lines(texts):
    parsed = {
        text: [reference_fields(line) for line in text.split("\n")] for text in texts
    }
    doc_freq = Counter(
        field for lines in parsed.values() for field in set().union(*lines)
    )

    def get_literals(fields):
        return [field for field in fields if field[-1] != "<*>"]

    def get_templates(fields):
        min_matches = len(fields) - 3 * len(fields) // 10
        frequent_fields = sorted(
            (field for field in fields if doc_freq[field] >= 2),
            key=doc_freq.get,
            reverse=True,
        )
        if not fields or len(frequent_fields) < min_matches:
            return set()
        max_support = doc_freq[frequent_fields[min_matches - 1]]
        supports = {
            max_support,
            *(
                min(max_support, doc_freq[field])
                for field in get_literals(frequent_fields)[7:8]
            ),
        }
        return {
            frozenset(field for field in fields if doc_freq[field] >= support)
            for support in supports
        }

    template_counts = Counter(
        template
        for lines in parsed.values()
        for template in set().union(*map(get_templates, lines))
    )
    recurring = {
        template
        for template, n_texts in template_counts.items()
        if n_texts >= (2 if len(get_literals(template)) >= 8 else 5)
    }
    return [
        "\n".join(
            line
            for line in text.split("\n")
            if not get_templates(reference_fields(line)) & recurring
        )
        for text in texts
    ]


def make_boilerplate_lines(n):
    # The names and addresses are synthetic test data.
    name, town = random_words(n, 2)
    return [
        f"Posted by {name} in {town} on {n + 1} May at {n}:30",
        f"Write to {name}@example.com or see https://example.com/{town}",
        f"  All   rights reserved{' ' * n}\r",
        f"{random_text(-1, 30)} {name} {random_text(-2, 30)}",
    ]


def make_template_line(seed, n_tokens, variable_positions, n):
    """Return variant ``n`` of a template line whose tokens differ at ``variable_positions``."""
    return " ".join(
        word + "X" * n * (i in variable_positions)
        for i, word in enumerate(random_words(seed, n_tokens))
    )


def test_drops_lines_that_differ_only_in_variable_fields(either_spark):
    content_lines = [
        [
            f"Posted by {random_text(100 + n, 8)}",
            "",
            f"{n} {n * n} 7",
            f"All rights {random_words(n, 1)[0]}",
        ]
        for n in range(6)
    ]
    rare_lines = ["Seen in just four texts"] * 4 + ["x", "y"]
    retained_lines = [[*lines, rare_lines[n]] for n, lines in enumerate(content_lines)]
    texts = [
        "\n".join(
            [
                *make_boilerplate_lines(n)[:2],
                *retained_lines[n],
                *make_boilerplate_lines(n),
            ]
        )
        for n in range(6)
    ]
    docs = with_conflicting_columns(
        documents(either_spark, [*texts, *EDGE_CASE_TEXTS]), "N_LINES"
    )

    cleaned_df = drop_template_lines(docs)

    assert cleaned_df.columns == [*docs.columns[:-1], "n_lines", "n_dropped_lines"]
    actual = collect_ordered_by_id(cleaned_df, "text", "n_lines", "n_dropped_lines")
    assert actual[:8] == [
        *[("\n".join(lines), 11, 6) for lines in retained_lines],
        (None, 0, 0),
        ("", 0, 0),
    ]
    assert [text for text, *_ in actual[6:]] == EDGE_CASE_TEXTS


def test_similarity_is_matching_token_fraction_regardless_of_position(either_spark):
    dropped_templates = [
        (1, 20, {5, 7, 12, 15}),
        (2, 100, {10, 35, 60, 85}),
        (3, 100, range(10, 100, 3)),
    ]
    retained_templates = [(4, 100, range(7, 100, 3)), (5, 100, range(69, 100))]

    def make_texts(templates):
        return [
            "\n".join(make_template_line(*template, n) for template in templates)
            for n in range(6)
        ]

    cleaned_df = drop_template_lines(
        documents(either_spark, make_texts(dropped_templates + retained_templates))
    )
    assert collect_ordered_by_id(cleaned_df, "text") == make_texts(retained_templates)


def test_distinctive_template_requires_only_two_texts(either_spark):
    line_in_two = random_text(1, 60)
    line_in_three = random_text(2, 60)
    dropped_lines = [
        [
            line_in_two,
            line_in_three,
            random_text(3, 8),
            make_template_line(4, 20, {9}, n),
            random_text(5, 10),
        ]
        for n in range(2)
    ]
    dropped_lines.append([line_in_three])
    retained_lines = [
        [random_text(10 + n, 60), random_text(6, 7), "Sales by month" + f" {n}" * 12]
        for n in range(2)
    ]
    # A seven-token partial match in a third text must not mask the ten-token match between the other two.
    retained_lines.append([make_template_line(5, 10, {7, 8, 9}, 1)])
    texts = [
        "\n".join(dropped + retained)
        for dropped, retained in zip(dropped_lines, retained_lines, strict=True)
    ]

    cleaned_df = drop_template_lines(documents(either_spark, texts))

    assert collect_ordered_by_id(cleaned_df, "text") == [
        "\n".join(lines) for lines in retained_lines
    ]


def test_detects_variable_field_with_dominant_value(spark):
    content_lines = [random_text(n, 5) for n in range(7)]
    texts = [
        f"Edited by {'bob' if n == 6 else 'alice'} today\n{content_lines[n]}"
        for n in range(7)
    ]
    assert (
        collect_ordered_by_id(drop_template_lines(documents(spark, texts)), "text")
        == content_lines
    )


def test_duplicate_texts_and_repeats_within_a_text_are_not_templates(spark):
    records = [(None, "the same text")] * 9 + [(1, "once more\n" * 9)] * 2
    cleaned_df = drop_template_lines(table(spark, records, "doc_id long, text string"))
    assert rows(cleaned_df.select("doc_id", "text")) == records


def test_keep_first_preserves_first_near_duplicate(spark):
    texts = [
        f"{random_text(1, 20)}\n{random_text(2, 20)}\n{random_text(10 + n, 5)}"
        for n in range(6)
    ]
    cleaned_texts = collect_ordered_by_id(
        drop_template_lines(documents(spark, texts), keep_first="doc_id"), "text"
    )
    assert cleaned_texts == [texts[0], *(random_text(10 + n, 5) for n in range(1, 6))]


def test_handles_very_long_texts_and_lines(spark):
    long_text = (
        "x" * 500_000 + "1 " + random_text(3, 50_000) + "\nits own line" * 50_000
    )
    texts = [f"Page {n}\nown {word}" for n, word in enumerate(random_words(4, 5))] + [
        "Page 7\n" * 50_000 + long_text
    ]
    cleaned_df = drop_template_lines(documents(spark, texts)).filter(
        "length(text) > 100"
    )
    assert collect_ordered_by_id(cleaned_df, "text", "n_dropped_lines") == [
        (long_text, 50_000)
    ]


def test_matches_reference_on_sample_documents(spark, larger_tables):
    texts = run_sql("SELECT text FROM documents ORDER BY doc_id", larger_tables)[
        "text"
    ].to_pylist()
    cleaned_texts = collect_ordered_by_id(
        jobs.template_free_documents(spark, larger_tables), "text"
    )

    assert cleaned_texts == reference_drop_template_lines(texts)
    assert 0.9 < len("".join(cleaned_texts)) / len("".join(texts)) < 1


def test_handles_empty_input_and_rejects_invalid_similarity(spark):
    assert drop_template_lines(documents(spark, [])).isEmpty()
    with pytest.raises(ValueError, match="similarity"):
        drop_template_lines(documents(spark, []), similarity=0)
