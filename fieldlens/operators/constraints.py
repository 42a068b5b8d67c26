"""Report and flag violations of primary and foreign key constraints, which Spark tables do not enforce."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, stack, when

from fieldlens.functions.values import all_of, all_not_null
from fieldlens.operators.joins import LookupTable, join_lookups, union_all

NULL_KEY = "null_key"
REPEAT = "repeated_key"
ORPHAN = "orphan"


@dataclass(frozen=True)
class ForeignKey:
    """``columns`` of ``table`` must reference ``parent_columns`` of ``parent``, unless one of them is null."""

    table: str
    columns: tuple[str, ...]
    parent: str
    parent_columns: tuple[str, ...]

    def parent_keys(self, tables: Mapping[str, DataFrame]) -> DataFrame:
        """Return the parent's key columns, renamed to match the child's."""
        return tables[self.parent].select(*self.parent_columns).toDF(*self.columns)


def build_violation_report(
    tables: Mapping[str, DataFrame],
    primary_keys: Mapping[str, Sequence[str]],
    foreign_keys: Sequence[ForeignKey],
) -> DataFrame:
    """Count invalid rows and distinct invalid values for every rule, including rules with no violations.

    Rows are aggregated by key before any join, so a hot key is shuffled only once per task.
    """
    reports = [
        _count_key_violations(name, tables[name], key)
        for name, key in primary_keys.items()
    ]
    return union_all(
        [
            *reports,
            *(_count_orphans(tables, foreign_key) for foreign_key in foreign_keys),
        ]
    )


def flag_violations(
    df: DataFrame,
    key: Sequence[str],
    foreign_keys: Sequence[ForeignKey],
    parents: Mapping[str, DataFrame],
    order_column: str | None = None,
) -> DataFrame:
    """Add a ``fault`` column with each row's first violation, if any: null key, duplicate key or missing parent.

    A key's first row has the lowest value in the unique ``order_column``; later rows are duplicates. Without it, rows
    sharing a key must be identical. The extra copies are then collapsed into one row, with their count in ``n_rows``.
    """
    fks_by_flag = {
        f"_found_{index}": foreign_key for index, foreign_key in enumerate(foreign_keys)
    }
    joined_df = join_lookups(
        df,
        [
            LookupTable.of_keys(fk.parent_keys(parents), flag)
            for flag, fk in fks_by_flag.items()
        ],
    )
    has_parents = all_of(
        col(flag).isNotNull() | ~all_not_null(fk.columns)
        for flag, fk in fks_by_flag.items()
    )

    one = lit(1).cast("bigint")
    if not key:
        flagged_df = joined_df.withColumns({"_is_first": lit(True), "n_rows": one})
    elif order_column:
        first_rows_df = (
            df.groupBy(*key)
            .agg(F.min(order_column).alias(order_column))
            .select(order_column, lit(True).alias("_is_first"))
        )
        flagged_df = joined_df.join(first_rows_df, order_column, "left").withColumn(
            "n_rows", one
        )
    else:
        counts_df = joined_df.groupBy(*joined_df.columns).agg(
            count("*").alias("_copies")
        )
        first_and_duplicates = stack(
            lit(2), lit(True), one, lit(None), col("_copies") - 1
        )
        flagged_df = counts_df.select(
            "*", first_and_duplicates.alias("_is_first", "n_rows")
        ).filter("n_rows > 0")

    violation = (
        when(~all_not_null(key), NULL_KEY)
        .when(col("_is_first").isNull(), REPEAT)
        .when(~has_parents, ORPHAN)
    )
    return flagged_df.select(*df.columns, "n_rows", violation.alias("fault"))


def _count_key_violations(
    table_name: str, df: DataFrame, key: Sequence[str]
) -> DataFrame:
    key_not_null = all_not_null(key)
    row_count = col("count")
    totals_df = (
        df.groupBy(*key)
        .count()
        .agg(
            _sum_or_zero(when(~key_not_null, row_count)).alias("null_rows"),
            _sum_or_zero(when(key_not_null, row_count - 1)).alias("extra_rows"),
            count_if(key_not_null & (row_count > 1)).alias("repeated_keys"),
        )
    )
    null_rule = [lit(NULL_KEY), "null_rows", lit(0).cast("bigint")]
    duplicate_rule = [lit(REPEAT), "extra_rows", "repeated_keys"]
    rules = stack(lit(2), *null_rule, *duplicate_rule).alias(
        "rule", "bad_rows", "bad_values"
    )
    return totals_df.select(*_label_columns(table_name, key), rules)


def _count_orphans(
    tables: Mapping[str, DataFrame], foreign_key: ForeignKey
) -> DataFrame:
    columns = list(foreign_key.columns)
    key_counts_df = (
        tables[foreign_key.table]
        .filter(all_not_null(columns))
        .groupBy(*columns)
        .count()
    )
    orphans_df = key_counts_df.join(
        foreign_key.parent_keys(tables).distinct(), columns, "left_anti"
    )
    totals_df = orphans_df.agg(
        _sum_or_zero(col("count")).alias("bad_rows"), count("*").alias("bad_values")
    )
    return totals_df.select(
        *_label_columns(foreign_key.table, columns), lit(ORPHAN).alias("rule"), "*"
    )


def _label_columns(table_name: str, columns: Sequence[str]) -> list[Column]:
    return [
        lit(table_name).alias("table_name"),
        lit(",".join(columns)).alias("column_name"),
    ]


def _sum_or_zero(column: Column) -> Column:
    return coalesce(F.sum(column), lit(0))
