"""Column expressions over whole texts, in built-in functions only."""

from __future__ import annotations

from collections.abc import Callable
from fractions import Fraction
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_remove,
    coalesce,
    col,
    lit,
    replace,
    split,
    transform,
    when,
)

# Besides the space and the line feed, these characters separate words.
_RARE_WHITESPACE = "\t\v\f\r"


def named(name: str) -> Column:
    """The column of exactly this name, even if it holds dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")


def unique_column_name(df: DataFrame, name: str) -> str:
    """``name``, with as many leading underscores as keep it from clashing with a column of ``df``."""
    taken = {column.lower() for column in df.columns}
    while name in taken:
        name = f"_{name}"
    return name


def text_or_empty(name: str = "text") -> Column:
    """The text column, with null read as the empty text."""
    return coalesce(col(name).cast("string"), lit(""))


def split_on_whitespace(text: Column) -> Column:
    """The pieces between single characters of ASCII white space, empty ones included."""
    # Looking for single bytes and splitting at one literal character is several times faster than any pattern.
    has_rare_blank = reduce(or_, map(text.contains, _RARE_WHITESPACE))
    parts = when(has_rare_blank, split(text, f"[ \n{_RARE_WHITESPACE}]"))
    parts = parts.when(
        text.contains("\n"), split(replace(text, lit("\n"), lit(" ")), " ")
    )
    return parts.otherwise(split(text, " "))


def split_words(text: Column) -> Column:
    """The runs of characters other than ASCII white space, in order."""
    return array_remove(split_on_whitespace(text), "")


def split_lines(text: Column) -> Column:
    """The pieces between line feeds, blank ones included."""
    return split(text, "\n")


def has_word(text: Column) -> Column:
    """Whether there is anything but ASCII white space."""
    return text.rlike(r"[^\x20\x09-\x0D]")


def evaluate_once(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once.

    Catalyst copies an expression into every place that uses it, and inside a lambda that means once per element.
    """
    return transform(array(value), lambda bound: body(bound))[0]


def threshold_to_fraction(threshold: float) -> Fraction:
    """A threshold in (0, 1] as the fraction it is written as, so that comparisons with it need no rounding."""
    if not 0 < threshold <= 1:
        raise ValueError(
            f"the threshold must be above 0 and at most 1, not {threshold}"
        )
    return Fraction(threshold).limit_denominator(10_000)
