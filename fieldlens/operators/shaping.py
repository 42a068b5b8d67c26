"""Helpers for selecting, renaming, casting and unpivoting columns."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, stack
from pyspark.sql.types import (
    IntegerType,
    NumericType,
    StringType,
    StructField,
    StructType,
)

from fieldlens.functions.parsing import parse_int
from fieldlens.runtime import create_local_df


def get_numeric_columns(df: DataFrame, without: Sequence[str] = ()) -> list[str]:
    """Return the names of the numeric columns, in schema order."""
    return [
        f.name
        for f in df.schema
        if isinstance(f.dataType, NumericType) and f.name not in without
    ]


def get_string_columns(df: DataFrame, without: Sequence[str] = ()) -> list[str]:
    """Return the names of the string columns, in schema order."""
    return [
        f.name
        for f in df.schema
        if isinstance(f.dataType, StringType) and f.name not in without
    ]


def conform_to_schema(df: DataFrame, schema: str) -> DataFrame:
    """Rename the columns by position and cast them to the types in ``schema``. Values that fail to cast become null."""
    target_schema = StructType.fromDDL(schema)
    if len(df.columns) != len(target_schema):
        raise ValueError(
            f"expected {len(target_schema)} columns to name {target_schema.names}, found {df.columns}"
        )

    def cast_field(field: StructField) -> Column:
        value = col(field.name)
        # Exports often write integers as '3.0' when the column has nulls, which a plain cast rejects.
        return (
            parse_int(value.cast("string"))
            if field.dataType == IntegerType()
            else value.try_cast(field.dataType)
        )

    return df.toDF(*target_schema.names).select(
        [cast_field(field).alias(field.name) for field in target_schema]
    )


def unpivot_columns(
    df: DataFrame,
    value_exprs: Mapping[str, Column],
    id_columns: Sequence[str] = (),
    variable_column: str = "column_name",
) -> DataFrame:
    """Unpivot to long format ``(*id_columns, <variable_column>, value)``, so all columns share one scan and shuffle."""
    return df.select(
        *id_columns,
        stack(lit(len(value_exprs)), *_interleave_labels(value_exprs)).alias(
            variable_column, "value"
        ),
    )


def create_names_df(
    spark: SparkSession, column: str, names: Iterable[str]
) -> DataFrame:
    """Create a DataFrame with one row per name. Left-join results to it to retain names that have no data."""
    return create_local_df(spark, [(name,) for name in names], f"{column} string")


def _interleave_labels(value_exprs: Mapping[str, Column]) -> list[Column]:
    return [
        part for label, value in value_exprs.items() for part in (lit(label), value)
    ]
