"""Parsers for the two line formats: ``u,v`` for an edge and a single integer for an item.

An integer consists of ASCII digits with an optional sign and optional surrounding ASCII whitespace,
and must fit in 64 bits. Null, empty and whitespace-only lines are blank. Anything else is malformed.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import lit, regexp_count, substring_index, when

# Possessive quantifiers keep matching linear on long runs of whitespace or digits.
_INTEGER = r"\s*+[+-]?[0-9]++\s*+"
_ITEM_LINE = rf"\A{_INTEGER}\z"
_EDGE_LINE = rf"\A{_INTEGER},{_INTEGER}\z"


def has_text(line: Column) -> Column:
    """Return whether the line is non-blank. The result is never null."""
    return line.isNotNull() & line.rlike(r"\S")


def parse_item(line: Column) -> Column:
    """Parse the line as an integer, returning null if it is blank or malformed."""
    return when(line.rlike(_ITEM_LINE), line.try_cast("long"))


def item_rejection_reason(line: Column) -> Column:
    """Return the rejection reason for a malformed item line."""
    return when(line.rlike(_ITEM_LINE), "beyond 64 bits").otherwise("not an integer")


def parse_edge(line: Column) -> tuple[Column, Column]:
    """Parse the line into source and destination IDs. The edge is valid only if both are non-null."""
    src = when(line.rlike(_EDGE_LINE), substring_index(line, ",", 1).try_cast("long"))
    return src, substring_index(line, ",", -1).try_cast("long")


def edge_rejection_reason(line: Column) -> Column:
    """Return the rejection reason for a malformed edge line."""
    return (
        when(regexp_count(line, lit(",")) != 1, "not two fields")
        .when(line.rlike(_EDGE_LINE), "beyond 64 bits")
        .otherwise("not an integer")
    )
