"""Categorical encoding. Mappings are stored as DataFrames, so columns can have any cardinality."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    lit,
    try_divide,
    when,
    zeroifnull,
)

from fieldlens.operators.joins import LookupTable, join_lookups
from fieldlens.operators.ordering import number_rows
from fieldlens.operators.shaping import unpivot_columns
from fieldlens.runtime import materialize, create_local_df

CODE_SCHEMA = "column_name string, category string, code bigint"
# Weight of the prior, in rows, when smoothing a category's target mean towards the global mean.
SMOOTHING_WEIGHT = 3


def fit_label_encoding(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Build a code table that numbers each column's distinct non-null values from 0 in code-point order."""
    if not columns:
        return create_local_df(df.sparkSession, [], CODE_SCHEMA)
    categories_df = unpivot_columns(
        df, {name: col(name) for name in columns}
    ).withColumnRenamed("value", "category")
    return number_rows(
        categories_df.dropna().distinct(),
        ["category"],
        "code",
        by=["column_name"],
        start=0,
    )


def apply_label_encoding(
    df: DataFrame,
    codes_df: DataFrame,
    columns: Sequence[str],
    unseen: int | None = 0,
    suffix: str = "_code",
) -> DataFrame:
    """Add each column's code as ``<column><suffix>``. Nulls and values missing from ``codes_df`` get ``unseen``."""
    encoded_df = join_category_values(df, codes_df, columns, "code", suffix)
    return (
        encoded_df
        if unseen is None or not columns
        else encoded_df.fillna(unseen, [name + suffix for name in columns])
    )


def join_category_values(
    df: DataFrame,
    lookup_df: DataFrame,
    columns: Sequence[str],
    value_col: str,
    suffix: str,
) -> DataFrame:
    """Join ``value_col`` from a table keyed by ``(column_name, category)``. An empty suffix overwrites the column."""
    joined_df = join_lookups(
        df,
        [
            _build_column_lookup(lookup_df, name, value_col, f"_found_{name}")
            for name in columns
        ],
    )
    output_cols = {name + suffix: col(f"_found_{name}") for name in columns}
    return joined_df.withColumns(output_cols).select(
        *dict.fromkeys([*df.columns, *output_cols])
    )


def add_group_means(
    df: DataFrame, mean_specs: Mapping[str, tuple[str, str]], train_df: DataFrame
) -> DataFrame:
    """For each ``name: (key, value)``, add the mean of ``value`` over the ``train_df`` rows with the same non-null key.

    Uses an aggregation and a lookup join, because a window would send all rows of a hot key to one task.
    """
    lookups = [
        LookupTable.of(train_df.groupBy(key).agg(avg(value).alias(name)), key)
        for name, (key, value) in mean_specs.items()
    ]
    return join_lookups(df, lookups).select(*df.columns, *mean_specs)


@dataclass(frozen=True)
class TargetEncoder:
    """Smoothed target mean encoder that supports out-of-fold encoding.

    Target statistics are stored as an array: the sum and count over all rows, then the sum and count for each fold.
    ``table`` holds one array per category in its ``tally`` column, and ``overall`` holds the global statistics.
    """

    columns: Sequence[str]
    table: DataFrame
    overall: Sequence[float]

    @classmethod
    def fit(
        cls, df: DataFrame, columns: Sequence[str], target: str, folds: int
    ) -> TargetEncoder:
        """Compute target statistics for all columns and folds in one aggregation. Requires a zero-based ``fold``."""
        target_value = col(target).cast("double")
        target_exprs = [
            target_value,
            *(when(col("fold") == fold, target_value) for fold in range(folds)),
        ]
        stats = array(
            *(
                stat
                for expr in target_exprs
                for stat in (zeroifnull(F.sum(expr)), count(expr))
            )
        )
        unpivoted_df = unpivot_columns(
            df, {name: col(name) for name in columns}, [target, "fold"]
        )
        stats_df = unpivoted_df.groupBy(
            "column_name", col("value").alias("category")
        ).agg(stats.alias("tally"))
        return cls(columns, materialize(stats_df), df.agg(stats).first()[0])

    def attach(self, df: DataFrame) -> DataFrame:
        """Add the target statistics as ``<column>_tally``, from which :meth:`means` computes the encodings."""
        return join_category_values(df, self.table, self.columns, "tally", "_tally")

    def encode(
        self, df: DataFrame, excluded_folds: Sequence[Column | int] = ()
    ) -> DataFrame:
        """Add the :meth:`means` columns, dropping each statistics array right after its join to avoid shuffling it."""

        def build_lookup(name: str) -> LookupTable:
            column_encoder = replace(self, columns=[name])
            stats_col = f"{name}_tally"
            lookup = _build_column_lookup(self.table, name, "tally", stats_col)
            return replace(
                lookup,
                narrow=lambda joined_df: column_encoder.means(
                    joined_df, excluded_folds
                ).drop(stats_col),
            )

        return join_lookups(df, [build_lookup(name) for name in self.columns])

    def means(
        self, joined_df: DataFrame, excluded_folds: Sequence[Column | int] = ()
    ) -> DataFrame:
        """Add ``<column>_mean`` over all folds except ``excluded_folds``. Unseen categories get the global mean."""

        def subtract_excluded_folds(stats: Column) -> list[Column]:
            return [
                zeroifnull(
                    stats[i] - sum(stats[2 * fold + 2 + i] for fold in excluded_folds)
                )
                for i in range(2)
            ]

        global_sum, global_count = subtract_excluded_folds(lit(list(self.overall)))
        # Scale the prior by the fraction of rows remaining, so that excluding folds does not increase the smoothing.
        prior_sum, prior_count = (
            SMOOTHING_WEIGHT / max(self.overall[1], 1) * stat
            for stat in (global_sum, global_count)
        )
        category_stats = {
            f"{name}_mean": subtract_excluded_folds(col(f"{name}_tally"))
            for name in self.columns
        }
        return joined_df.withColumns(
            {
                name: zeroifnull(try_divide(total + prior_sum, n + prior_count))
                for name, (total, n) in category_stats.items()
            }
        )


def _build_column_lookup(
    lookup_df: DataFrame, column: str, value_col: str, output_col: str
) -> LookupTable:
    mapping_df = lookup_df.filter(col("column_name") == column).select(
        "category", value_col
    )
    return LookupTable.of(mapping_df.toDF(column, output_col), column)
