"""Dimensionality reduction: PCA, Fisher's linear discriminant analysis (LDA) and kernel PCA."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import aggregate, lit, zip_with

from fieldlens.models.kernels import KERNELS, KernelMap, kernel_features
from fieldlens.models.linear import RANK_TOLERANCE, LinearModel
from fieldlens.models.moments import Moments
from fieldlens.operators.vectors import (
    DistinctVectors,
    Sums,
    to_matrix,
    sum_over_batches,
)
from fieldlens.runtime import SEED

# Exceeds the 364 dimensions of the cubic kernel on 11 features, so the approximation is exact in that case.
KERNEL_LANDMARKS = 512


@dataclass(frozen=True)
class Projection:
    """The linear projection ``axes @ (x - centre)``.

    ``shares`` is each axis's fraction of the maximized objective, such as the explained variance ratio for PCA.
    """

    centre: np.ndarray
    axes: np.ndarray
    shares: np.ndarray

    def coordinate(self, axis: int, features: Sequence[str]) -> Column:
        """Return the coordinate along the zero-based ``axis``, or null if there is no such axis."""
        if axis >= len(self.axes):
            return lit(None).cast("double")
        return LinearModel(
            self.axes[axis], -np.dot(self.axes[axis], self.centre)
        ).apply(features)

    def coordinate_of(self, axis: int, vector: Column | str) -> Column:
        """Like :meth:`coordinate`, but for an array column. Equal arrays yield exactly the same coordinate."""
        centered = zip_with(
            vector, lit(self.centre.tolist()), lambda value, mean: value - mean
        )
        terms = zip_with(
            centered,
            lit(self.axes[axis].tolist()),
            lambda value, weight: value * weight,
        )
        return aggregate(terms, lit(0.0), lambda acc, term: acc + term)


def fit_pca(moments: Moments, k: int = 2) -> Projection:
    """Return the projection onto the top ``k`` unit-length principal axes."""
    variances, axes = _compute_top_eigenpairs(moments.covariance, k)
    return Projection(
        moments.mean,
        normalize_axis_signs(axes),
        variances / (np.trace(moments.covariance) or 1.0),
    )


def discriminant_axes(
    df: DataFrame, features: Sequence[str], label: str, k: int = 2
) -> Projection | None:
    """Fit up to ``k`` LDA axes, each scaled to a pooled within-class variance of 1.

    Returns None for fewer than two classes.
    """
    class_moments, n_classes = Moments.between_classes(df, features, label)
    if n_classes < 2:
        return None
    total = Moments.of(df, features)
    between_cov = class_moments.covariance
    within_cov = (total.covariance - between_cov) * (
        total.n / (total.n - n_classes) if total.n > n_classes else 0.0
    )

    variances, eigvecs = np.linalg.eigh(within_cov)
    has_variance = variances > RANK_TOLERANCE * np.trace(within_cov + between_cov)
    whitening = eigvecs[:, has_variance] / np.sqrt(variances[has_variance])
    whitened = whitening.T @ between_cov @ whitening
    separation, axes = _compute_top_eigenpairs(whitened, min(k, n_classes - 1))
    return Projection(
        total.mean,
        normalize_axis_signs(axes @ whitening.T),
        separation / (np.trace(whitened) or 1.0),
    )


def kernel_components(
    points: DistinctVectors,
    kernels: Sequence[str] = tuple(KERNELS),
    k: int = 2,
    n_landmarks: int = KERNEL_LANDMARKS,
    seed: int = SEED,
) -> dict[str, KernelMap]:
    """Fit kernel PCA and return each kernel's map to its first ``k`` components.

    Landmarks only define the basis. The covariance in that basis is computed over all rows, in a single pass shared
    by all kernels.
    """
    landmarks = points.landmarks(n_landmarks, seed)
    bases = [kernel_features(kernel, landmarks) for kernel in kernels]
    sums = sum_over_batches(
        points.frame,
        partial(_compute_feature_sums, [feature_map for feature_map, _ in bases]),
    )

    fitted_maps = {}
    for (feature_map, signs), feature_sum, product_sum in zip(
        bases, sums[::2], sums[1::2], strict=True
    ):
        mean = feature_sum / points.n_rows
        axes = _compute_signed_components(
            product_sum / points.n_rows - np.outer(mean, mean), signs, k
        )
        axes = axes * _compute_axis_signs(((feature_map(landmarks) - mean) @ axes).T)
        fitted_maps[feature_map.kernel] = feature_map.then(axes, -mean @ axes)
    return fitted_maps


def compute_mds_layout(vectors: np.ndarray, n_iter: int = 300) -> np.ndarray:
    """Embed a small set of vectors in 2D, approximating their pairwise distances by stress majorization (SMACOF)."""
    centered = vectors - vectors.mean(axis=0)
    target_distances = np.linalg.norm(centered[:, None] - centered, axis=2)
    positions = (
        centered
        @ normalize_axis_signs(_compute_top_eigenpairs(centered.T @ centered, 2)[1]).T
    )
    for _ in range(n_iter):
        offsets = positions[:, None] - positions
        ratios = target_distances / np.maximum(np.linalg.norm(offsets, axis=2), 1e-12)
        positions = (ratios[:, :, None] * offsets).mean(axis=1)
    return positions


def _compute_feature_sums(maps: Sequence[KernelMap], batch: pa.RecordBatch) -> Sums:
    vectors = to_matrix(batch["vector"])
    sqrt_weights = np.sqrt(batch["weight"].to_numpy())
    weighted = (feature_map(vectors) * sqrt_weights[:, None] for feature_map in maps)
    return [
        total for block in weighted for total in (sqrt_weights @ block, block.T @ block)
    ]


def _compute_signed_components(
    covariance: np.ndarray, signs: np.ndarray, k: int
) -> np.ndarray:
    """Return the matrix projecting centered features onto the top components of the kernel ``f(x) * signs * f(y)``."""
    variances, directions = np.linalg.eigh(covariance)
    sqrt_cov = directions * np.sqrt(np.maximum(variances, 0))
    signed_sqrt_cov = signs[:, None] * sqrt_cov
    eigvals, eigvecs = _compute_top_eigenpairs(sqrt_cov.T @ signed_sqrt_cov, k)
    nonzero = np.flatnonzero(eigvals > RANK_TOLERANCE)
    axes = np.zeros((len(signs), k))
    axes[:, nonzero] = signed_sqrt_cov @ eigvecs[nonzero].T / np.sqrt(eigvals[nonzero])
    return axes


def _compute_top_eigenpairs(
    matrix: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    eigvals, eigvecs = np.linalg.eigh(matrix)
    return np.maximum(eigvals[::-1][:k], 0), eigvecs.T[::-1][:k]


def _compute_axis_signs(rows: np.ndarray) -> np.ndarray:
    """Return the sign that makes each row's largest-magnitude entry positive, breaking ties by lowest index."""
    return np.array(
        [-1.0 if row[np.abs(row).round(10).argmax()] < 0 else 1.0 for row in rows]
    )


def normalize_axis_signs(axes: np.ndarray) -> np.ndarray:
    return axes * _compute_axis_signs(axes)[:, None]
