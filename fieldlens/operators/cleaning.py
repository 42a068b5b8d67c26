"""Detect, drop and impute missing values."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, expr, lit
from pyspark.sql.types import DoubleType, FloatType, StringType, StructField

from fieldlens.functions.values import all_of, is_finite
from fieldlens.operators.quantiles import compute_medians
from fieldlens.operators.shaping import get_numeric_columns, get_string_columns

UNKNOWN = "unknown"


def normalize_missing(df: DataFrame) -> DataFrame:
    """Convert empty strings and NaN to null, the only missing value that Spark's aggregates skip."""
    return df.selectExpr(*map(_null_if_missing, df.schema))


def filter_complete_rows(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Cast ``columns`` to double and keep the rows in which all of them are finite."""
    cast_df = df.withColumns({name: expr(f"double(`{name}`)") for name in columns})
    return cast_df.filter(all_of(map(is_finite, columns)))


def fit_fill_values(
    df: DataFrame, without: Sequence[str] = ()
) -> dict[str, float | str]:
    """Compute per-column fill values: 'unknown' for strings, and the exact median (0 if there is none) for numbers."""
    numeric_fills = {
        name: median or 0.0
        for name, median in compute_medians(
            df, get_numeric_columns(df, without)
        ).items()
    }
    return numeric_fills | dict.fromkeys(get_string_columns(df, without), UNKNOWN)


def fill_missing(df: DataFrame, fill_values: Mapping[str, float | str]) -> DataFrame:
    """Fill nulls. Unlike ``fillna`` this widens a column to hold its fill value, so a median of 2.5 stays 2.5."""
    return df.withColumns(
        {name: coalesce(name, lit(value)) for name, value in fill_values.items()}
    )


def _null_if_missing(field: StructField) -> str:
    name = f"`{field.name}`"
    if isinstance(field.dataType, StringType):
        return f"nullif({name}, '') AS {name}"
    if isinstance(field.dataType, DoubleType | FloatType):
        return f"if(isnan({name}), NULL, {name}) AS {name}"
    return name
