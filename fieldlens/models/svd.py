"""PCA for high-dimensional vectors using randomised SVD (Halko, Martinsson and Tropp, 2011).

The covariance matrix is never formed. Each pass multiplies the centred vectors by a few test directions and
orthonormalises the products with a tree-reduced QR: within each task, and then across tasks. The same rotations reduce
the vectors to a matrix with one row per test direction, whose SVD gives better directions for the next pass. The size
of each task's output is linear in the dimension and does not depend on the number of rows.
"""

from __future__ import annotations

import logging
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from fieldlens.models.linear import RANK_TOLERANCE
from fieldlens.models.projection import Projection, normalize_axis_signs
from fieldlens.operators.vectors import Sums, to_matrix, sum_over_batches
from fieldlens.runtime import SEED

OVERSAMPLING = 14
# The axes have converged once a pass increases none of their variances by more than this fraction.
TOLERANCE = 1e-8
MAX_PASSES = 60

log = logging.getLogger(__name__)


def fit_randomized_pca(
    df: DataFrame,
    k: int = 2,
    oversampling: int = OVERSAMPLING,
    tolerance: float = TOLERANCE,
    seed: int = SEED,
) -> Projection | None:
    """Fit the top ``k`` unit-length principal axes of a finite ``vector`` column. Return None if ``df`` is empty.

    A zero-variance axis is all zeros and explains 0 variance. ``df`` is scanned once per pass, so materialize it first.
    """
    vectors_df = df.select("vector")
    totals = sum_over_batches(vectors_df, _count_and_sum)
    if not totals:
        return None
    n_rows = int(totals[0])
    centre = totals[1] / totals[0]

    rng = np.random.default_rng(seed)
    n_directions = k + oversampling
    directions, prev_directions = rng.normal(size=(2, n_directions, len(centre)))
    variances = np.zeros(k)
    for iteration in range(1, MAX_PASSES + 1):
        # Including the previous pass's directions makes the test subspace span their latest update as well.
        tests = np.linalg.qr(np.vstack([directions, prev_directions]).T).Q
        reduced, sum_of_squares = sum_over_batches(
            vectors_df,
            partial(_reduce_batch, centre, tests),
            partial(_merge_partials, tests),
        )
        _, singular_values, right_vectors = np.linalg.svd(
            reduced[:, tests.shape[1] :], full_matrices=False
        )
        directions, prev_directions, prev_variances = (
            right_vectors[:n_directions],
            directions,
            variances,
        )
        variances = np.pad(singular_values, (0, k))[:k] ** 2 / n_rows
        total_variance = sum_of_squares / n_rows
        # Centring introduces rounding errors proportional to the mean.
        noise_floor = RANK_TOLERANCE * (
            total_variance + RANK_TOLERANCE * centre @ centre
        )
        if (variances - prev_variances <= tolerance * variances + noise_floor).all():
            log.info("the axes settled after %d passes", iteration)
            break
    else:
        log.warning("the axes had not settled after %d passes", MAX_PASSES)

    has_variance = variances > noise_floor
    axes = (
        np.pad(normalize_axis_signs(directions[:k]), ((0, k), (0, 0)))[:k]
        * has_variance[:, None]
    )
    return Projection(centre, axes, variances * has_variance / (total_variance or 1.0))


def _count_and_sum(batch: pa.RecordBatch) -> Sums:
    return [np.array(len(batch)), to_matrix(batch["vector"]).sum(axis=0, dtype=float)]


def _reduce_batch(centre: np.ndarray, tests: np.ndarray, batch: pa.RecordBatch) -> Sums:
    centred = to_matrix(batch["vector"]) - centre
    return [
        _compress_with_qr(np.hstack([centred @ tests, centred]), tests.shape[1]),
        np.square(centred).sum(),
    ]


def _merge_partials(
    tests: np.ndarray, upper: np.ndarray, lower: np.ndarray
) -> np.ndarray:
    """Merge two partial results in the tree reduction: matrices by QR, sums of squares by addition."""
    return (
        _compress_with_qr(np.vstack([upper, lower]), tests.shape[1])
        if upper.ndim
        else upper + lower
    )


def _compress_with_qr(matrix: np.ndarray, width: int) -> np.ndarray:
    """Project ``matrix`` onto an orthonormal basis of its first ``width`` columns, leaving at most that many rows."""
    return np.linalg.qr(matrix[:, :width]).Q.T @ matrix
