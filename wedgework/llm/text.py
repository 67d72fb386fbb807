"""Text column expressions shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    lit,
    make_valid_utf8,
    regexp_count,
    sha2,
    substring,
    unhex,
)

# A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def null_to_empty(text: Column | str) -> Column:
    """Replace null with the empty string."""
    return coalesce(text, lit(""))


def sanitize_utf8(text: Column | str) -> Column:
    """Make text safe for Python by replacing null with the empty string and invalid UTF-8 with U+FFFD."""
    return make_valid_utf8(null_to_empty(text))


def word_count(text: Column | str) -> Column:
    """Return the number of words, or 0 for null."""
    return regexp_count(null_to_empty(text), lit(WORD_PATTERN)).cast("long")


def content_hash(text: Column | str) -> Column:
    """Hash text to a 16-byte join key. The collision probability is about 10^-15 for 10^12 texts."""
    return unhex(substring(sha2(null_to_empty(text), 256), 1, 32))
