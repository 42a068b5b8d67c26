"""Lookup of the original text of documents that have had lines removed.

Line removal can push near duplicates and leaked test items below every similarity threshold, so downstream steps
also check each document's original text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_except, col, size, transform

from fieldlens.llm.columns import split_lines
from fieldlens.llm.scratch import broadcast_ids_if_small, materialize


def find_original_texts(docs: DataFrame, originals: DataFrame) -> DataFrame:
    """Return ``(doc_id, text)`` of the ``originals`` that appear in ``docs`` under the same id with lines removed.

    Unchanged texts, null texts, null ids, and unrelated texts that only share an id do not match.
    """

    def hash_lines(df: DataFrame, output_col: str) -> DataFrame:
        return df.select(
            "doc_id",
            transform(split_lines(col("text")), lambda line: F.hash(line)).alias(
                output_col
            ),
        )

    joined_df = hash_lines(docs, "now").join(hash_lines(originals, "before"), "doc_id")
    shortened_df = joined_df.filter(
        (size("now") < size("before")) & (size(array_except("now", "before")) == 0)
    )
    return originals.select("doc_id", "text").join(
        broadcast_ids_if_small(materialize(shortened_df.select("doc_id"))),
        "doc_id",
        "left_semi",
    )
