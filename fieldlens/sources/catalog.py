"""Catalog helpers for databases, external Parquet tables and temporary views."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from fieldlens.operators.profiling import measurement_scales, profile_tables
from fieldlens.runtime import create_local_df

_COLUMN_METADATA_SCHEMA = "table_name string, column_name string, ordinal int, data_type string, is_nullable boolean, n_columns int"


def build_database_name(prefix: str, location: str) -> str:
    """Return a deterministic database name that is unique to ``location``."""
    return f"{prefix}_{hashlib.sha256(location.encode()).hexdigest()[:12]}"


def create_database(spark: SparkSession, database: str, location: str) -> None:
    """Create the database if it does not exist."""
    spark.sql(
        "CREATE DATABASE IF NOT EXISTS IDENTIFIER(:name) LOCATION :location",
        {"name": database, "location": location},
    )


def register_external_table(
    spark: SparkSession, name: str, path: str, schema: StructType
) -> None:
    """Create or replace an external Parquet table. Replacing it does not modify the files at ``path``."""
    if spark.catalog.tableExists(name):
        if spark.catalog.getTable(name).tableType != "EXTERNAL":
            raise ValueError(
                f"{name} is not an external table; replacing it would delete its data"
            )
        spark.sql("DROP TABLE IDENTIFIER(:name)", {"name": name})
    spark.catalog.createTable(name, path=path, source="parquet", schema=schema)


def load_catalog_tables(spark: SparkSession, database: str) -> dict[str, DataFrame]:
    """Return the non-temporary tables in ``database``, keyed by name."""
    table_rows = spark.sql(
        "SHOW TABLES IN IDENTIFIER(:name)", {"name": database}
    ).collect()
    return {
        row.tableName: spark.table(f"{database}.{row.tableName}")
        for row in table_rows
        if not row.isTemporary
    }


def describe_tables(spark: SparkSession, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per column with its data type, measurement scale and its table's row and column counts."""
    column_metadata = [
        (
            name,
            field.name,
            ordinal,
            field.dataType.simpleString(),
            field.nullable,
            len(table.columns),
        )
        for name, table in tables.items()
        for ordinal, field in enumerate(table.schema, 1)
    ]
    scales_df = profile_tables(tables, measurement_scales)
    return (
        create_local_df(spark, column_metadata, _COLUMN_METADATA_SCHEMA)
        .join(scales_df, ["table_name", "column_name"])
        .select(
            "table_name",
            "column_name",
            "ordinal",
            "data_type",
            "is_nullable",
            "scale",
            "n_rows",
            "n_columns",
        )
    )


@contextmanager
def named_tables(tables: Mapping[str, DataFrame]) -> Iterator[None]:
    """Register the DataFrames as temporary views. On exit, drop them and restore any views they shadowed."""
    spark = next(iter(tables.values())).sparkSession
    temp_view_names = {
        row.viewName for row in spark.sql("SHOW VIEWS").collect() if row.isTemporary
    }
    shadowed_views = {
        name: spark.table(name) for name in tables if name in temp_view_names
    }
    try:
        for name, table in tables.items():
            table.createOrReplaceTempView(name)
        yield
    finally:
        for name in tables:
            spark.catalog.dropTempView(name)
        for name, view in shadowed_views.items():
            view.createTempView(name)
