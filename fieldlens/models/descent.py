"""Gradient descent for the linear model ``y = w * x + b``, recording the loss at each epoch.

The MSE and its gradient depend on a batch only through five means (its sufficient statistics). A single scan
computes them for every batch of every epoch, so the data is read once and never shuffled.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, try_divide, xxhash64

from fieldlens.operators.vectors import Sums, sum_over_batches
from fieldlens.runtime import SEED, create_local_df, repartition_small_scan

HISTORY_SCHEMA = "epoch int, loss double, w double, b double"

_MOMENT_COLUMNS = ("x", "y", "xx", "xy", "yy")


def batch_gradient_descent(
    df: DataFrame, x_col: str, y_col: str, learning_rate: float, epochs: int
) -> DataFrame:
    """Run full-batch gradient descent from ``w = b = 0`` and return the training history.

    Each epoch records ``loss`` before its update, and ``w`` and ``b`` after it.
    """
    means = df.agg(*_moment_sums(x_col, y_col)).agg(*_moment_means()).first()
    history, w, b = [], 0.0, 0.0
    if means.x is not None:
        for epoch in range(1, epochs + 1):
            loss = _mse_loss(means, w, b)
            w, b = _gradient_step(means, w, b, learning_rate)
            history.append((epoch, loss, w, b))
    return create_local_df(df.sparkSession, history, HISTORY_SCHEMA)


def minibatch_gradient_descent(
    df: DataFrame,
    key: str,
    x_col: str,
    y_col: str,
    learning_rate: float,
    epochs: int,
    batches: int = 4,
    seed: int = SEED,
) -> DataFrame:
    """Run mini-batch gradient descent and return the training history.

    Rows are reassigned to batches every epoch. ``loss`` is computed over all rows at the end of the epoch.
    """
    hashed_df = df.select(
        xxhash64(lit(seed), key).alias("lot"),
        *(col(name).cast("double") for name in (x_col, y_col)),
    )
    totals = sum_over_batches(
        repartition_small_scan(hashed_df, "lot"), partial(_batch_sums, epochs, batches)
    )

    def to_means(sums: np.ndarray) -> Row:
        return Row(
            **dict(zip(_MOMENT_COLUMNS, (sums[1:] / sums[0]).tolist(), strict=True))
        )

    history, w, b = [], 0.0, 0.0
    for epoch, epoch_sums in enumerate(totals[0] if totals else (), 1):
        for sums in epoch_sums[epoch_sums[:, 0] > 0]:
            w, b = _gradient_step(to_means(sums), w, b, learning_rate)
        history.append((epoch, _mse_loss(to_means(epoch_sums.sum(axis=0)), w, b), w, b))
    return create_local_df(df.sparkSession, history, HISTORY_SCHEMA)


def assign_batches(row_hashes: np.ndarray, epochs: int, batches: int) -> np.ndarray:
    """Return each row's batch index per epoch, applying a per-epoch multiply-shift hash to its 64-bit row hash."""
    multipliers = (
        np.random.default_rng(SEED).integers(1 << 64, size=(epochs, 1), dtype=np.uint64)
        | 1
    )
    return (
        (multipliers * row_hashes.view(np.uint64) >> 32) * np.uint64(batches) >> 32
    ).astype(np.int64)


def _batch_sums(epochs: int, batches: int, rows: pa.RecordBatch) -> Sums:
    """Return the row count followed by the ``_MOMENT_COLUMNS`` sums for each epoch and batch."""
    row_hashes, x, y = (column.to_numpy() for column in rows.columns)
    bin_ids = (
        assign_batches(row_hashes, epochs, batches)
        + batches * np.arange(epochs)[:, None]
    ).ravel()
    terms = (np.ones(len(x)), x, y, x * x, x * y, y * y)
    sums = [
        np.bincount(bin_ids, np.tile(term, epochs), epochs * batches) for term in terms
    ]
    return [np.stack(sums, axis=1).reshape(epochs, batches, -1)]


def _moment_sums(x_col: str, y_col: str) -> list[Column]:
    x = col(x_col).cast("double")
    y = col(y_col).cast("double")
    terms = zip(_MOMENT_COLUMNS, (x, y, x * x, x * y, y * y), strict=True)
    return [count("*").alias("n"), *(F.sum(term).alias(name) for name, term in terms)]


def _moment_means() -> list[Column]:
    return [try_divide(F.sum(name), F.sum("n")).alias(name) for name in _MOMENT_COLUMNS]


def _gradient_step(means: Row, w: float, b: float, lr: float) -> tuple[float, float]:
    return w - 2 * lr * (w * means.xx + b * means.x - means.xy), b - 2 * lr * (
        w * means.x + b - means.y
    )


def _mse_loss(means: Row, w: float, b: float) -> float:
    return max(
        means.yy
        + w * (w * means.xx - 2 * means.xy)
        + b * (b + 2 * w * means.x - 2 * means.y),
        0.0,
    )
