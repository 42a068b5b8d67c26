"""Two-sample and correlation tests. Every statistic is a distributed aggregate, and all p-values are two-sided."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
    lit,
    sequence,
    sqrt,
    stack,
    try_divide,
    var_samp,
    when,
)

from fieldlens.functions.distributions import normal_upper_tail, t_two_sided_p_value
from fieldlens.operators.correlation import compute_correlations
from fieldlens.operators.normality import shapiro_wilk_from_runs
from fieldlens.operators.ordering import number_rows, add_running_totals
from fieldlens.operators.shaping import create_names_df

ALPHA = 0.05
# Smaller p-values are reported as 0 because they are dominated by rounding error.
MIN_P_VALUE = 1e-12

_SIDES = ("a", "b")


def compare_samples(
    df: DataFrame,
    value_col: str,
    in_a: Column,
    series_df: DataFrame | None = None,
    alpha: float = ALPHA,
    copies: str | None = None,
) -> DataFrame:
    """Compare two samples with Welch's t-test if both pass Shapiro-Wilk, otherwise with the Mann-Whitney U test.

    A row belongs to sample a where ``in_a`` is true, to b where it is false, and to neither where it is
    null. To run several tests at once, pass ``series_df`` with one row per test; its columns are the grouping
    keys in ``df``. For pre-aggregated input, ``copies`` names the column that holds each row's frequency.
    The distinct values are ranked once and reused by all three tests.
    """
    output_keys = series_df.columns if series_df is not None else []
    if series_df is None:
        df, series_df = df.withColumn("series", lit("all")), create_names_df(
            df.sparkSession, "series", ["all"]
        )
    group_cols = series_df.columns
    runs = _build_ranked_runs(
        df, value_col, in_a, col(copies) if copies else lit(1), group_cols
    )
    summary = series_df.join(
        _aggregate_two_samples(runs, group_cols), group_cols, "left"
    ).join(_check_normality(runs, group_cols, alpha), group_cols, "left")
    summary = summary.fillna(
        {"n_a": 0, "n_b": 0, "u": 0.0, "normal_a": False, "normal_b": False}
    )

    both_normal = col("normal_a") & col("normal_b")
    t, degrees_of_freedom = _welch_t_and_dof()
    p_value = when(both_normal, t_two_sided_p_value(t, degrees_of_freedom)).otherwise(
        _mann_whitney_p()
    )
    results = summary.select(
        *output_keys,
        "n_a",
        "n_b",
        "normal_a",
        "normal_b",
        when(both_normal, "welch").otherwise("mann_whitney").alias("test_name"),
        when(both_normal, t).otherwise(col("u")).alias("statistic"),
        p_value.alias("p_value"),
    )
    return _add_significance_flag(results, "reject", alpha)


def run_pairwise_welch_tests(
    df: DataFrame, value_col: str, group_col: str, alpha: float = ALPHA
) -> DataFrame:
    """Run Welch's t-test on every pair of groups, with ``group_a`` sorting before ``group_b``.

    Rows are aggregated per group first, so only the group statistics are self-joined.
    """
    value = col(value_col).cast("double")
    group_stats = (
        df.dropna(subset=[group_col, value_col])
        .groupBy(col(group_col).alias("group"))
        .agg(
            count("*").alias("n"),
            avg(value).alias("mean"),
            var_samp(value).alias("variance"),
        )
    )
    numbered = number_rows(group_stats, ["group"], "place")
    stats_a, stats_b = (
        numbered.toDF(*(f"{name}_{side}" for name in numbered.columns))
        for side in _SIDES
    )
    preceding_index = explode(sequence(lit(1).cast("bigint"), col("place_b") - 1))
    pairs = (
        stats_b.filter("place_b > 1")
        .withColumn("place_a", preceding_index)
        .join(stats_a, "place_a")
    )

    t, degrees_of_freedom = _welch_t_and_dof()
    results = pairs.select(
        *(f"{name}_{side}" for name in ("group", "n", "mean") for side in _SIDES),
        t.alias("t_statistic"),
        degrees_of_freedom.alias("degrees_of_freedom"),
        t_two_sided_p_value(t, degrees_of_freedom).alias("p_value"),
    )
    return _add_significance_flag(results, "reject", alpha)


def run_pearson_tests(
    df: DataFrame, features: Sequence[str], target: str, alpha: float = ALPHA
) -> DataFrame:
    """Test whether each feature's correlation with ``target`` differs from zero, using pairwise complete rows."""
    n, r = col("n"), col("r")
    t = when(n >= 3, r * sqrt(try_divide(n - 2, 1 - r * r)))
    p_value = when((n >= 3) & (F.abs(r) == 1), 0.0).otherwise(
        t_two_sided_p_value(t, n - 2)
    )
    results = compute_correlations(
        df, [(feature, target) for feature in features]
    ).select(
        col("column_a").alias("feature"),
        n,
        r,
        t.alias("t_statistic"),
        p_value.alias("p_value"),
    )
    return _add_significance_flag(results, "significant", alpha)


def _build_ranked_runs(
    df: DataFrame,
    value_col: str,
    in_a: Column,
    copies: Column,
    group_cols: Sequence[str],
) -> DataFrame:
    """Return each sample's count and sum per distinct value, with their running totals."""
    observations = df.select(
        *group_cols,
        col(value_col).cast("double").alias("value"),
        in_a.alias("in_a"),
        copies.alias("n"),
    ).dropna()
    counts = observations.groupBy(*group_cols, "value").agg(
        expr("sum(if(in_a, n, 0)) AS a"), expr("sum(if(in_a, 0, n)) AS b")
    )
    value_sums = {f"mass_{side}": col(side) * col("value") for side in _SIDES}
    return add_running_totals(
        counts.withColumns(value_sums), ["value"], [*_SIDES, *value_sums], group_cols
    )


def _aggregate_two_samples(runs: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    moments = []
    for side in _SIDES:
        mean = try_divide(col(f"mass_{side}_total"), col(f"{side}_total"))
        sum_of_squares = F.sum(col(side) * (col("value") - mean) ** 2)
        moments += [
            F.sum(side).alias(f"n_{side}"),
            F.max(mean).alias(f"mean_{side}"),
            try_divide(sum_of_squares, F.sum(side) - 1).alias(f"variance_{side}"),
        ]
    tie_count = (col("a") + col("b")).cast("double")
    return runs.groupBy(*group_cols).agg(
        *moments,
        F.sum(col("a") * (col("b_before") + col("b") / 2)).alias("u"),
        F.sum(tie_count**3 - tie_count).alias("ties"),
        count("*").alias("n_distinct"),
    )


def _check_normality(
    runs: DataFrame, group_cols: Sequence[str], alpha: float
) -> DataFrame:
    stack_args = [
        arg
        for s in _SIDES
        for arg in (lit(s), s, f"{s}_before", f"{s}_total", f"mass_{s}_total")
    ]
    per_side = runs.select(
        *group_cols,
        "value",
        stack(lit(2), *stack_args).alias(
            "side", "n", "n_before", "n_total", "mass_total"
        ),
    )
    results = shapiro_wilk_from_runs(per_side, [*group_cols, "side"])
    is_normal = col("p_value") > alpha
    return results.groupBy(*group_cols).agg(
        *(bool_or(is_normal & (col("side") == s)).alias(f"normal_{s}") for s in _SIDES)
    )


def _welch_t_and_dof() -> tuple[Column, Column]:
    """Compute Welch's t and the Welch-Satterthwaite degrees of freedom from each sample's n, mean and variance."""
    se_squared_a, se_squared_b = (
        try_divide(col(f"variance_{side}"), col(f"n_{side}")) for side in _SIDES
    )
    t = try_divide(col("mean_a") - col("mean_b"), sqrt(se_squared_a + se_squared_b))
    dof_denominator = try_divide(se_squared_a**2, col("n_a") - 1) + try_divide(
        se_squared_b**2, col("n_b") - 1
    )
    return t, try_divide((se_squared_a + se_squared_b) ** 2, dof_denominator)


def _mann_whitney_p() -> Column:
    """Compute the p-value for U using the normal approximation, with tie and continuity correction."""
    n_a = col("n_a").cast("double")
    n_b = col("n_b").cast("double")
    n, n_pairs = n_a + n_b, n_a * n_b
    variance = n_pairs / 12 * (n + 1 - try_divide(col("ties"), n * (n - 1)))
    z = try_divide(
        greatest(F.abs(col("u") - n_pairs / 2) - 0.5, lit(0.0)), sqrt(variance)
    )
    return when(col("n_distinct") > 1, 2 * normal_upper_tail(z))


def _add_significance_flag(
    results: DataFrame, flag_col: str, alpha: float
) -> DataFrame:
    p_value = col("p_value")
    return results.withColumns(
        {
            "p_value": when(p_value < MIN_P_VALUE, 0.0).otherwise(p_value),
            flag_col: coalesce(p_value < alpha, lit(False)),
        }
    )
