"""Case-insensitive substring search over text columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, concat_ws, explode, lit, lower, when

from fieldlens.operators.joins import deduplicate_by_key


def search(
    df: DataFrame, columns: Sequence[str], search_terms: Sequence[str]
) -> DataFrame:
    """Return each row once per search term found in its space-joined ``columns``, with the term in ``needle``.

    Matching is literal and case-insensitive. All terms are matched in a single scan.
    """
    text_df = df.withColumn("_text", lower(concat_ws(" ", *columns)))
    match_exprs = [
        when(col("_text").contains(lower(lit(term))), term)
        for term in dict.fromkeys(search_terms)
    ]
    matches_df = text_df.withColumn(
        "needle", explode(array(*match_exprs).cast("array<string>"))
    )
    return matches_df.filter("needle IS NOT NULL").drop("_text")


def find_first_matches(
    df: DataFrame, columns: Sequence[str], search_terms: Sequence[str], order_by: str
) -> DataFrame:
    """Return the :func:`search` match with the lowest ``order_by`` value for each search term."""
    return deduplicate_by_key(search(df, columns, search_terms), ["needle"], order_by)
