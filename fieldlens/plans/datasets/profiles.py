"""Data profiling jobs: catalog metadata, missing values, string columns and class balance."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from fieldlens.operators.joins import union_all
from fieldlens.operators.profiling import (
    approximate_text_profile,
    missing_values,
    profile_tables,
    text_profile,
    value_counts,
)
from fieldlens.plans.football.views import (
    SCORE_COLUMNS,
    TABLES,
    load_distinct_matches,
    home_win,
)
from fieldlens.sources.catalog import (
    load_catalog_tables,
    create_database,
    build_database_name,
    register_external_table,
    describe_tables,
)
from fieldlens.sources.store import Store
from fieldlens.sources.tables import read_table, read_tables, table_path

PREVIEW_ROWS = 3


def describe_catalog(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    tables: Sequence[str] = (*TABLES, "match_files", "developers"),
) -> DataFrame:
    """Register the tables as external tables in a catalog database, and describe that database."""
    store = Store.open(spark, out_dir)
    database = build_database_name("extracts", f"{data_dir} {sorted(tables)}")
    create_database(spark, database, store.root)
    for name, table in read_tables(spark, data_dir, tables).items():
        register_external_table(
            spark, f"{database}.{name}", table_path(data_dir, name), table.schema
        )
    return describe_database(spark, database, store)


def describe_database(spark: SparkSession, database: str, store: Store) -> DataFrame:
    """List the columns of every table registered in ``database``, and write ``previews/<table>``."""
    tables = load_catalog_tables(spark, database)
    store.write_all(
        {
            f"previews/{name}": table.limit(PREVIEW_ROWS)
            for name, table in tables.items()
        }
    )
    return describe_tables(spark, tables)


def missing_report(
    spark: SparkSession,
    data_dir: str,
    tables: Sequence[str] = (
        "cup_matches",
        "goals",
        "players",
        "developers",
        "lab_samples",
        "wines",
    ),
) -> DataFrame:
    """Count the null, NaN and empty values in every column."""
    return profile_tables(read_tables(spark, data_dir, tables), missing_values)


def categorical_profile(
    spark: SparkSession,
    data_dir: str,
    tables: Sequence[str] = ("cup_matches", "players", "developers"),
) -> DataFrame:
    """Profile every string column with its missing rate, exact distinct count and most frequent value."""
    return profile_tables(read_tables(spark, data_dir, tables), text_profile)


def approximate_distinct_counts(
    spark: SparkSession,
    data_dir: str,
    tables: Sequence[str] = ("goals", "cup_matches", "players"),
) -> DataFrame:
    """Estimate the distinct count of every string column using sketches, without shuffling the values."""
    return profile_tables(
        read_tables(spark, data_dir, tables), approximate_text_profile
    )


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the class distribution of the three labels used for model training."""
    dfs_by_label = {
        "target": read_table(spark, data_dir, "lab_samples"),
        "quality": read_table(spark, data_dir, "wines"),
        "home_win": load_distinct_matches(spark, data_dir, *SCORE_COLUMNS).select(
            home_win()
        ),
    }
    return union_all(
        value_counts(df, label)
        .select(lit(label), "*")
        .toDF("label_name", "label_value", "n", "class_share")
        for label, df in dfs_by_label.items()
    )
