"""Nystrom kernel approximation: build features from a bounded set of landmarks to avoid an n x n kernel matrix."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

from fieldlens.operators.vectors import squared_distances


def _cube(matrix: np.ndarray) -> np.ndarray:
    return matrix * matrix * matrix


def _normalize_rows(matrix: np.ndarray) -> np.ndarray:
    norms = np.linalg.norm(matrix, axis=1, keepdims=True)
    return matrix / np.where(norms > 0, norms, 1.0)


# Each kernel takes two matrices of standardized features, with gamma = 1 / n_features, degree = 3 and coef0 = 1.
KERNELS: dict[str, Callable[[np.ndarray, np.ndarray], np.ndarray]] = {
    "linear": lambda x, y: x @ y.T,
    "poly": lambda x, y: _cube(x @ (y.T / x.shape[1]) + 1),
    "rbf": lambda x, y: np.exp(squared_distances(x, y) * (-1 / x.shape[1])),
    "sigmoid": lambda x, y: np.tanh(x @ (y.T / x.shape[1]) + 1),
    "cosine": lambda x, y: _normalize_rows(x) @ _normalize_rows(y).T,
}
# These kernels are dot products in the input space, so using the standard basis as landmarks is exact.
_AXIS_KERNELS = ("linear", "cosine")
# Eigenvalues whose magnitude is below this fraction of the largest are dropped.
_NEGLIGIBLE, _NEGLIGIBLE_IF_SIGNED = 1e-11, 3e-4


@dataclass(frozen=True)
class KernelMap:
    """The map ``kernel(x, landmarks) @ weights + offset``, used for kernel features and linear models on them."""

    kernel: str
    landmarks: np.ndarray
    weights: np.ndarray
    offset: np.ndarray | float = 0.0

    def __call__(self, vectors: np.ndarray) -> np.ndarray:
        return self.similarities(vectors) @ np.asarray(self.weights) + self.offset

    def similarities(self, vectors: np.ndarray) -> np.ndarray:
        """Return the kernel matrix between ``vectors`` and the landmarks."""
        return KERNELS[self.kernel](vectors, np.asarray(self.landmarks))

    def then(self, weights: np.ndarray, offset: np.ndarray | float) -> KernelMap:
        """Compose this feature map with a subsequent linear transform into a single map."""
        return KernelMap(self.kernel, self.landmarks, self.weights @ weights, offset)


def kernel_features(kernel: str, landmarks: np.ndarray) -> tuple[KernelMap, np.ndarray]:
    """Return a feature map ``f`` and ``signs`` such that ``sum(f(x) * signs * f(y))`` approximates ``kernel(x, y)``.

    The signs are needed because the sigmoid kernel is indefinite. Its small eigenvalues are numerically unstable
    and need a higher cutoff (Nakatsukasa and Park, 2023).
    """
    if kernel in _AXIS_KERNELS:
        landmarks = np.eye(landmarks.shape[1])
    eigvals, eigvecs = np.linalg.eigh(KERNELS[kernel](landmarks, landmarks))
    magnitudes = np.abs(eigvals)
    mask = (
        magnitudes
        > (_NEGLIGIBLE_IF_SIGNED if kernel == "sigmoid" else _NEGLIGIBLE)
        * magnitudes.max()
    )
    return KernelMap(
        kernel, landmarks, eigvecs[:, mask] / np.sqrt(magnitudes[mask])
    ), np.sign(eigvals[mask])
