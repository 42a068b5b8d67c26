"""Sufficient statistics for linear models and projections: row count, column means and covariances."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations_with_replacement
from typing import Any

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, zeroifnull

from fieldlens.runtime import collect_bounded


@dataclass(frozen=True)
class Moments:
    """Row count, means and population covariance (divisor ``n``) of a set of columns.

    Columns must have no missing values, and their means must not be much larger than their standard deviations.
    """

    n: int
    mean: np.ndarray
    covariance: np.ndarray

    @classmethod
    def of(
        cls, df: DataFrame, columns: Sequence[str], weight_col: str | None = None
    ) -> Moments:
        """Compute the moments of ``df`` in one aggregation, with optional frequency weights from ``weight_col``."""
        return cls._from_sums(
            df.agg(*_build_moment_aggregates(columns, weight_col)).first()
        )

    @classmethod
    def per_group(
        cls, df: DataFrame, columns: Sequence[str], group_col: str, n_groups: int
    ) -> dict[Any, Moments]:
        """Compute per-group moments in one aggregation, for a small, known number of groups such as folds."""
        rows = collect_bounded(
            df.groupBy(group_col).agg(*_build_moment_aggregates(columns)),
            n_groups,
            f"values of {group_col}",
        )
        return {row[0]: cls._from_sums(row) for row in rows}

    @classmethod
    def between_classes(
        cls, df: DataFrame, columns: Sequence[str], label_col: str
    ) -> tuple[Moments, int]:
        """Return the between-class moments and the number of classes.

        Each row is replaced by its class mean. Scales to any number of classes.
        """
        means_df = df.groupBy(label_col).agg(
            count("*").alias("_size"), *(avg(name).alias(name) for name in columns)
        )
        row = means_df.agg(
            *_build_moment_aggregates(columns, "_size"), count("*").alias("n_classes")
        ).first()
        return cls._from_sums(row), row.n_classes

    @classmethod
    def _from_sums(cls, row: Row) -> Moments:
        mean, products = (
            np.nan_to_num(np.array(sums, dtype=float)) / max(row.n, 1)
            for sums in (row.sums, row.products)
        )
        second_moment = np.zeros((len(mean), len(mean)))
        upper = np.triu_indices(len(mean))
        second_moment[upper] = second_moment.T[upper] = products
        return cls(row.n, mean, second_moment - np.outer(mean, mean))


def _build_moment_aggregates(
    columns: Sequence[str], weight_col: str | None = None
) -> list[Column]:
    exprs = [f"double(`{name}`)" for name in columns]
    weight_prefix = f"`{weight_col}` * " if weight_col else ""
    sums = ", ".join(f"sum({weight_prefix}{expr})" for expr in exprs)
    products = ", ".join(
        f"sum({weight_prefix}{a} * {b})"
        for a, b in combinations_with_replacement(exprs, 2)
    )
    n = zeroifnull(F.sum(weight_col)) if weight_col else count("*")
    return [
        n.alias("n"),
        F.expr(f"array({sums}) AS sums"),
        F.expr(f"array({products}) AS products"),
    ]
