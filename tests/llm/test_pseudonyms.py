"""All PII and keys in these tests are synthetic or published sample values."""

from __future__ import annotations

import ipaddress
import re
from datetime import date, datetime

import pytest

from tests.comparing import run_sql
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_ordered_by_id,
    documents,
    with_conflicting_columns,
)
from wedgework.llm import jobs
from wedgework.llm.feistel import Permutation
from wedgework.llm.pseudonyms import (
    PII_KINDS,
    pseudonymize,
    restore,
    rewrite,
    compile_pii_pattern,
)

KEY = b"made-up key"
VALUES = [
    ("card", "4111111111111111"),
    ("card", "5500-0000-0000-0004"),
    ("card", "3782 822463 10005"),
    ("iban", "DE89370400440532013000"),
    ("iban", "GB82 WEST 1234 5698 7654 32"),
    ("ssn", "123-45-6789"),
    ("phone", "+1 (202) 555-0143"),
    ("phone", "202.555.0143"),
    ("phone", "+44 20 7946 0958"),
    ("ipv4", "192.0.2.17"),
    ("date", "2024-02-29"),
    ("date", "02/29/2024"),
    ("date", "29.02.2024"),
    ("date", "25/12/1999"),
    ("date", "3/7/1985"),
    ("email", "Jo.Doe+7@mail3.example.com"),
]
INVALID_PII_TEXT = (
    "4111111111111112 DE00370400440532013000 666-45-6789 256.1.1.1 1.2.3.4.5 2023-02-29"
)
INVALID_PII_TEXT += " x4111111111111111"


def pseudonymize_text(text, key=KEY):
    result = rewrite(text, compile_pii_pattern(PII_KINDS), Permutation(key))
    return result[0] if result else text


def layout(value):
    return re.sub("[a-z]", "a", re.sub("[A-Z]", "A", re.sub(r"\d", "9", value)))


@pytest.mark.parametrize("size", [2, 3, 10, 97, 100, 1000])
def test_permutation_is_invertible_and_has_no_fixed_points(size):
    outputs = [Permutation(KEY)(value, size, "test") for value in range(size)]
    assert sorted(outputs) == list(range(size))
    assert all(output != value for value, output in enumerate(outputs))
    assert [
        Permutation(KEY, inverse=True)(output, size, "test") for output in outputs
    ] == list(range(size))


@pytest.mark.parametrize(("kind", "value"), VALUES)
def test_pseudonym_preserves_format_and_depends_on_key(kind, value):
    text, spans = rewrite(
        f"é\n({value}).", compile_pii_pattern(PII_KINDS), Permutation(KEY)
    )

    assert spans == [(kind, 3, 3 + len(value))]
    assert layout(text[3:-2]) == layout(value)
    assert len({value, text[3:-2], pseudonymize_text(value, b"another key")}) == 3


def test_pseudonyms_are_valid():
    for key in (bytes([n]) for n in range(50)):
        card = [int(digit) for digit in pseudonymize_text("4111111111111111", key)]
        assert (
            sum(card[1::2]) + sum(sum(divmod(2 * digit, 10)) for digit in card[::2])
        ) % 10 == 0
        iban = pseudonymize_text("GB82WEST12345698765432", key)
        assert (
            int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97 == 1
        )
        assert ipaddress.ip_address(pseudonymize_text("203.0.113.77", key))
        assert date.fromisoformat(pseudonymize_text("1999-12-31", key))


def test_pseudonyms_are_consistent_across_formats():
    assert pseudonymize_text("4111 1111 1111 1111").replace(
        " ", ""
    ) == pseudonymize_text("4111111111111111")
    assert re.sub(
        r"\D", "", pseudonymize_text("+1 (202) 555-0143")
    ) == "1" + pseudonymize_text("202-555-0143").replace("-", "")
    assert pseudonymize_text("JO@EXAMPLE.COM").lower() == pseudonymize_text(
        "jo@example.com"
    )
    assert datetime.strptime(
        pseudonymize_text("29.02.2024"), "%d.%m.%Y"
    ) == datetime.fromisoformat(pseudonymize_text("2024-02-29"))


def test_adjacent_values_are_pseudonymized_independently():
    for _, first in VALUES:
        for _, second in VALUES:
            assert (
                pseudonymize_text(f"{first} {second}")
                == f"{pseudonymize_text(first)} {pseudonymize_text(second)}"
            )


def test_detects_valid_value_overlapping_invalid_match():
    assert pseudonymize_text("2025 4111 1111 1111 1111") == "2025 " + pseudonymize_text(
        "4111 1111 1111 1111"
    )


def test_documents_round_trip_and_text_without_pii_is_unchanged(spark):
    pii_text = " and\n".join(value for _, value in VALUES)
    clean_texts = [
        *EDGE_CASE_TEXTS,
        INVALID_PII_TEXT,
        "9" * 500_000,
        "a." * 200_000 + "@",
    ]
    texts = [*clean_texts, pii_text, pii_text, "filler " * 300_000 + pii_text]
    docs_df = with_conflicting_columns(documents(spark, texts), "pseudonyms")

    masked_df = pseudonymize(docs_df, KEY)

    assert masked_df.columns == docs_df.columns
    assert collect_ordered_by_id(masked_df, "text", "pseudonyms")[
        : len(clean_texts)
    ] == [(text, []) for text in clean_texts]
    for text, spans in collect_ordered_by_id(masked_df, "text", "pseudonyms")[
        len(clean_texts) :
    ]:
        assert [text[span.start : span.end] for span in spans] == [
            pseudonymize_text(value) for _, value in VALUES
        ]
    assert collect_ordered_by_id(restore(masked_df, KEY), "text") == texts
    assert pseudonymize(documents(spark, []), KEY).isEmpty()


def test_replaces_all_pii_in_sample_documents(spark, larger_tables):
    pii_pattern = re.compile(
        r"\b4\d{15}\b|\S+@\S+\.com|\(\d{3}\) \d{3}-\d{4}|\d+\.\d+\.\d+\.\d+"
    )
    texts = run_sql("SELECT text FROM documents ORDER BY doc_id", larger_tables)[
        "text"
    ].to_pylist()
    masked_texts = collect_ordered_by_id(
        jobs.pseudonymized_documents(spark, larger_tables), "text"
    )

    assert sum(map(bool, map(pii_pattern.search, texts))) > 20
    for before, after in zip(texts, masked_texts, strict=True):
        assert len(before) == len(after)
        assert not any(
            value in after
            for value in pii_pattern.findall(before)
            if pseudonymize_text(value) != value
        )
        assert not any(
            value in after
            for value in pii_pattern.findall(before)
            if not value.isdigit()
        )


def test_rejects_invalid_parameters(spark):
    with pytest.raises(ValueError, match="key"):
        pseudonymize(documents(spark, []), b"")
    with pytest.raises(ValueError, match="kinds"):
        pseudonymize(documents(spark, []), KEY, kinds=["name"])
