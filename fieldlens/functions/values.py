"""Column helpers for missing values, overflow-safe arithmetic, exact means and name formatting."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    expr,
    lit,
    trim,
    try_divide,
    when,
)

# Spark orders NaN above infinity, so a single range predicate excludes both and can be pushed down to the scan.
_IS_FINITE_SQL = "`{0}` > double('-inf') AND `{0}` < double('inf')"


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine ``conditions`` with AND. Returns true if there are none."""
    return reduce(and_, conditions, lit(True))


def all_not_null(names: Iterable[str]) -> Column:
    """Return true where none of the named columns is null."""
    return all_of(col(name).isNotNull() for name in names)


def is_finite(name: str) -> Column:
    """Return true where the named column is neither NaN nor infinite."""
    return expr(_IS_FINITE_SQL.format(name))


def finite_or_null(name: str) -> Column:
    """Cast the named column to double, keeping its name and replacing NaN and infinite values with null."""
    return expr(
        f"if({_IS_FINITE_SQL.format(name)}, double(`{name}`), NULL) AS `{name}`"
    )


def indicator(condition: Column) -> Column:
    """Return 1 where ``condition`` is true, and 0 where it is false or null."""
    return when(condition, 1).otherwise(0)


def ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    """Divide two columns, returning 0 where the denominator is zero or either input is null."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def exact_mean(value: Column, scale: int = 0) -> Column:
    """Aggregate integers, or decimals with ``scale`` places, into a high-precision decimal mean.

    Unlike a double, the result handles half values and ties correctly when it is rounded or compared.
    """
    return try_divide(F.sum(value).cast(f"decimal(20,{scale})"), count(value))


def full_name(first_name: Column, last_name: Column) -> Column:
    """Concatenate the first and last name with a space, skipping nulls. Never returns null."""
    return trim(concat_ws(" ", first_name, last_name))
