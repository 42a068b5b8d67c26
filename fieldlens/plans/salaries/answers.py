"""Validation rules for the salary survey. Declined answers are stored as the sentinel values 0 or -1."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, when

from fieldlens.operators.cleaning import normalize_missing
from fieldlens.sources.tables import read_table

VALIDITY_CONDITIONS = {
    "salary": "salary > 0",
    "age": "age > 0",
    "experience_years": "experience_years >= 0",
}


def load_valid_rows(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Load the rows where all ``columns`` are valid, converting empty strings to null."""
    return normalize_missing(
        read_table(spark, data_dir, "developers").filter(
            " AND ".join(VALIDITY_CONDITIONS[name] for name in columns)
        )
    )


def nullify_invalid_values() -> list[Column]:
    """Return the salary, age and experience columns, each with its invalid values replaced by null."""
    return [
        when(expr(condition), col(name)).alias(name)
        for name, condition in VALIDITY_CONDITIONS.items()
    ]
