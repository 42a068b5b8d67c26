"""Shapiro-Wilk normality test using Royston's 1992 approximation, computed on full samples of any size."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asin,
    ceil,
    coalesce,
    col,
    count,
    exp,
    explode,
    greatest,
    least,
    lit,
    log,
    sequence,
    sqrt,
    when,
)

from fieldlens.functions.distributions import (
    normal_quantile,
    normal_upper_tail,
    evaluate_polynomial,
)
from fieldlens.operators.ordering import add_running_totals
from fieldlens.runtime import get_shuffle_partition_count

# The sample sizes for which the p-value approximation was fitted.
RELIABLE_SAMPLE_SIZE_RANGE = (3, 5000)
# Runs of tied values are scored in chunks of this many ranks, which spreads a skewed value across all tasks.
RANKS_PER_PIECE = 8192

# Royston's polynomial coefficients, lowest power first: corrections to the two outermost weights in 1/sqrt(n),
# then the parameters that normalise W, in n for n <= 11 and in log(n) otherwise.
_OUTER_CORRECTION = (0.0, 0.221157, -0.147981, -2.071190, 4.434685, -2.706056)
_INNER_CORRECTION = (0.0, 0.042981, -0.293762, -1.752461, 5.682633, -3.582633)
_SMALL_BOUND = (-2.273, 0.459)
_SMALL_MEAN = (0.5440, -0.39978, 0.025054, -0.0006714)
_SMALL_LOG_DEVIATION = (1.3822, -0.77857, 0.062767, -0.0020322)
_LARGE_MEAN = (-1.5861, -0.31082, -0.083751, 0.0038915)
_LARGE_LOG_DEVIATION = (-0.4803, -0.082676, 0.0030302)


def shapiro_wilk(df: DataFrame, value_column: str, by: Sequence[str] = ()) -> DataFrame:
    """Return ``n``, ``w`` and ``p_value`` per group. The last two are null for under 3 values or zero variance."""
    non_null_df = df.select(
        *by, col(value_column).cast("double").alias("value")
    ).filter(col("value").isNotNull())
    counts_df = non_null_df.groupBy(*by, "value").agg(
        count("*").alias("n"), F.sum("value").alias("mass")
    )
    return shapiro_wilk_from_runs(
        add_running_totals(counts_df, ["value"], ["n", "mass"], by), by
    )


def shapiro_wilk_from_runs(runs_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute :func:`shapiro_wilk` from ranked value counts ``(value, n, n_before, n_total, mass_total)``."""
    rank, n = col("rank"), col("n_total")
    scored_df = _explode_ranks(runs_df, by).select(
        *by,
        rank,
        n,
        (col("value") - col("mass_total") / n).alias("x"),
        normal_quantile((rank - 0.375) / (n + 0.25)).alias("score"),
    )
    x, score = col("x"), col("score")

    def value_at_rank(target_rank: Column | int, value: Column) -> Column:
        return F.max(when(rank == target_rank, value))

    sums_df = scored_df.groupBy(*by).agg(
        count("*").alias("n"),
        F.sum(x * x).alias("xx"),
        F.sum(x * score).alias("xs"),
        F.sum(score * score).alias("ss"),
        value_at_rank(n, score).alias("outer_score"),
        value_at_rank(n - 1, score).alias("inner_score"),
        (value_at_rank(n, x) - value_at_rank(1, x)).alias("outer_span"),
        (value_at_rank(n - 1, x) - value_at_rank(2, x)).alias("inner_span"),
    )
    is_testable = (col("n") >= 3) & (col("outer_span") > 0)
    statistic_df = sums_df.withColumn(
        "w", when(is_testable, least(_weighted_sum() ** 2 / col("xx"), lit(1.0)))
    )
    return statistic_df.select(
        *by, "n", "w", _p_value(col("w"), col("n").cast("double")).alias("p_value")
    )


def _explode_ranks(runs_df: DataFrame, by: Sequence[str]) -> DataFrame:
    first_rank = col("n_before") + 1
    last_rank = col("n_before") + col("n")
    # For very long runs the chunk size grows as sqrt(n), which keeps both exploded arrays small.
    chunk_size = greatest(ceil(sqrt("n")), lit(RANKS_PER_PIECE))
    chunk_starts = explode(sequence(first_rank, last_rank, chunk_size))
    chunks_df = (
        runs_df.filter("n > 0")
        .withColumn("_start", chunk_starts)
        .repartition(get_shuffle_partition_count(runs_df.sparkSession), *by, "_start")
    )
    chunk_end = least(col("_start") + chunk_size - 1, last_rank)
    return chunks_df.withColumn("rank", explode(sequence("_start", chunk_end)))


def _weighted_sum() -> Column:
    """Sum the sorted values using Royston's weights: normal scores with the outermost one or two pairs corrected."""
    n, norm = col("n"), sqrt("ss")
    outer_score = col("outer_score")
    inner_score = when(n > 5, col("inner_score")).otherwise(0.0)
    outer_weight = outer_score / norm + evaluate_polynomial(
        1 / sqrt(n), _OUTER_CORRECTION
    )
    inner_weight = when(
        n > 5, inner_score / norm + evaluate_polynomial(1 / sqrt(n), _INNER_CORRECTION)
    ).otherwise(0.0)
    outer_span = col("outer_span")
    inner_span = col("inner_span")

    middle_sum = col("xs") - outer_score * outer_span - inner_score * inner_span
    middle_scale = sqrt(
        (1 - 2 * outer_weight**2 - 2 * inner_weight**2)
        / (col("ss") - 2 * outer_score**2 - 2 * inner_score**2)
    )
    weighted_sum = (
        outer_weight * outer_span
        + inner_weight * inner_span
        + middle_sum * middle_scale
    )
    return when(n == 3, outer_span * math.sqrt(0.5)).otherwise(weighted_sum)


def _p_value(w: Column, n: Column) -> Column:
    def standardize(
        value: Column,
        size: Column,
        mean_coeffs: Sequence[float],
        log_std_coeffs: Sequence[float],
    ) -> Column:
        return (value - evaluate_polynomial(size, mean_coeffs)) / exp(
            evaluate_polynomial(size, log_std_coeffs)
        )

    z_small_n = standardize(
        -log(evaluate_polynomial(n, _SMALL_BOUND) - log(1 - w)),
        n,
        _SMALL_MEAN,
        _SMALL_LOG_DEVIATION,
    )
    z_large_n = standardize(log(1 - w), log(n), _LARGE_MEAN, _LARGE_LOG_DEVIATION)
    exact_p_n3 = greatest(6 / math.pi * (asin(sqrt(w)) - math.pi / 3), lit(0.0))
    approx_p = coalesce(
        normal_upper_tail(when(n <= 11, z_small_n).otherwise(z_large_n)), lit(0.0)
    )
    return (
        when(w.isNull(), None)
        .when(w == 1, 1.0)
        .when(n == 3, exact_p_n3)
        .otherwise(approx_p)
    )
