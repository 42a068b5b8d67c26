"""Distributed exact quantiles. Spark's ``percentile`` instead collects every distinct value into a single buffer."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, expr, floor, lit, when

from fieldlens.operators.ordering import add_running_totals
from fieldlens.operators.shaping import unpivot_columns


def compute_exact_quantiles(
    df: DataFrame,
    value_column: str,
    probabilities: Mapping[str, float],
    by: Sequence[str] = (),
    copies: str | None = None,
) -> DataFrame:
    """Return one column per named probability ``p``: the value at sorted position ``p * (n - 1)``, linearly interpolated.

    For pre-aggregated input, ``copies`` names the column that holds each row's frequency.
    """
    counts_df = (
        df.filter(col(value_column).isNotNull())
        .groupBy(*by, value_column)
        .agg(F.sum(copies or lit(1)).alias("n"))
    )
    runs_df = add_running_totals(counts_df, [value_column], ["n"], by)
    return runs_df.groupBy(*by).agg(
        *(
            quantile_from_runs(value_column, p).alias(name)
            for name, p in probabilities.items()
        )
    )


def quantile_from_runs(value_column: str, probability: float) -> Column:
    """Build a quantile aggregate over distinct values with the count columns ``n``, ``n_before`` and ``n_total``."""

    def value_at(position: Column) -> Column:
        contains_position = position.between(col("n_before"), expr("n_before + n - 1"))
        return F.max(when(contains_position, col(value_column).cast("double")))

    position = expr("n_total - 1") * probability
    lower = value_at(floor(position))
    upper = value_at(ceil(position))
    return lower + (upper - lower) * F.max(position % 1)


def compute_medians(df: DataFrame, columns: Sequence[str]) -> dict[str, float | None]:
    """Compute the exact median of each column in one scan. Columns with no non-null values map to None."""
    if not columns:
        return {}
    long_df = unpivot_columns(df, {name: col(name).cast("double") for name in columns})
    median_rows = compute_exact_quantiles(
        long_df, "value", {"median": 0.5}, ["column_name"]
    ).collect()
    return dict.fromkeys(columns) | {row.column_name: row.median for row in median_rows}
