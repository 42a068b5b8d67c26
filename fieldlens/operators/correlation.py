"""Pearson correlations with pairwise deletion of nulls."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    covar_pop,
    desc_nulls_last,
    lit,
    signum,
    stack,
    stddev_pop,
    try_divide,
    when,
)

from fieldlens.operators.ordering import top_k
from fieldlens.runtime import create_local_df

# Floating-point error can keep a perfect correlation from reaching exactly +/-1, so snap anything this close.
_PERFECT_CORRELATION_THRESHOLD = 1 - 1e-13


def compute_correlations(df: DataFrame, pairs: Sequence[tuple[str, str]]) -> DataFrame:
    """Compute ``n`` and ``r`` for each column pair in a single scan. ``r`` is null if either column is constant."""
    pair_ids = {
        pair: pair_id
        for pair_id, pair in enumerate(
            dict.fromkeys(tuple(sorted(pair)) for pair in pairs)
        )
    }
    stack_args = [
        arg
        for (a, b), pair_id in pair_ids.items()
        for arg in (lit(pair_id), _as_double(a), _as_double(b))
    ]
    values_df = df.select(
        stack(lit(len(pair_ids)), *stack_args).alias("pair", "x", "y")
    ).dropna()
    # The built-in corr raises on a constant column in ANSI mode.
    r = try_divide(covar_pop("x", "y"), stddev_pop("x") * stddev_pop("y"))
    correlations_df = values_df.groupBy("pair").agg(
        count("*").alias("n"),
        when(F.abs(r) > _PERFECT_CORRELATION_THRESHOLD, signum(r))
        .otherwise(r)
        .alias("r"),
    )
    requested_pairs = [(*pair, pair_ids[tuple(sorted(pair))]) for pair in pairs]
    pairs_df = create_local_df(
        df.sparkSession, requested_pairs, "column_a string, column_b string, pair int"
    )
    return pairs_df.join(correlations_df, "pair", "left").drop("pair").fillna(0, ["n"])


def compute_correlation_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the symmetric correlation matrix of ``columns`` in long format, with one row per cell."""
    return compute_correlations(df, list(product(columns, repeat=2)))


def compute_target_correlations(
    df: DataFrame, features: Sequence[str], target: str
) -> DataFrame:
    """Rank ``features`` by their signed correlation with ``target``."""
    correlations_df = compute_correlations(
        df, [(feature, target) for feature in features]
    )
    features_df = correlations_df.select(col("column_a").alias("feature"), "n", "r")
    return top_k(features_df, [desc_nulls_last("r"), "feature"], len(features)).select(
        "feature", "rank", "n", "r"
    )


def _as_double(name: str) -> Column:
    return col(name).cast("double")
