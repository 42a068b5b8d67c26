"""Unicode-aware text expressions.

Java's shorthand character classes are ASCII-only, so the patterns use explicit Unicode properties.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    lit,
    lower,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
)

_NON_WHITESPACE_PATTERN = r"\P{IsWhite_Space}"


def strip_space(text: Column) -> Column:
    """Trim leading and trailing Unicode whitespace."""
    return regexp_extract(
        text, rf"(?s){_NON_WHITESPACE_PATTERN}(?:.*{_NON_WHITESPACE_PATTERN})?", 0
    )


def count_words(text: Column) -> Column:
    """Count the words separated by Unicode whitespace."""
    return regexp_count(text, lit(f"{_NON_WHITESPACE_PATTERN}+")).cast("bigint")


def tokenize(text: Column, min_length: int = 2) -> Column:
    """Extract lowercase tokens of letters or underscores, in order. Digits and punctuation act as delimiters."""
    return regexp_extract_all(lower(text), lit(rf"[\p{{L}}_]{{{min_length},}}"), 0)
