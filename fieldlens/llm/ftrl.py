"""Logistic regression over hashed features using FTRL-proximal (McMahan et al., "Ad Click Prediction", 2013).

Each coordinate stores ``z``, the adjusted sum of gradients, and ``n``, the sum of squared gradients, which determines
the per-coordinate learning rate. A weight is exactly zero until ``|z|`` exceeds the L1 penalty.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np


class FtrlState(NamedTuple):
    """Sparse optimizer state per hash bucket. Omitted buckets have ``z`` and ``n`` equal to zero."""

    bucket: np.ndarray
    z: np.ndarray
    n: np.ndarray

    @classmethod
    def none(cls) -> FtrlState:
        """Return the empty initial state."""
        return cls(
            np.empty(0, np.int32), np.empty(0, np.float32), np.empty(0, np.float32)
        )


@dataclass(frozen=True)
class FtrlParams:
    """FTRL hyperparameters: per-coordinate learning rate ``alpha / (beta + sqrt(n))``, penalties ``l1`` and ``l2``."""

    alpha: float = 2.0
    beta: float = 1.0
    l1: float = 3.0
    l2: float = 0.01

    def weights(self, z: np.ndarray, n: np.ndarray) -> np.ndarray:
        """Compute the weights that minimise the cumulative regularised loss."""
        return (np.clip(z, -self.l1, self.l1) - z) / (
            (self.beta + np.sqrt(n)) / self.alpha + self.l2
        )


class FtrlLearner:
    """Online FTRL learner, initialised from the state ``start``."""

    def __init__(self, params: FtrlParams, n_buckets: int, start: FtrlState) -> None:
        self._ftrl = params
        # Pack z and n into one complex number so that accessing a coordinate costs a single cache miss.
        self._state = np.zeros(n_buckets, np.complex64)
        self._state[start.bucket] = start.z + 1j * start.n

    def learn(self, buckets: np.ndarray, values: np.ndarray, label: int) -> None:
        """Update the state from one example with the given feature ``values``. ``buckets`` must be distinct."""
        state = self._state[buckets]
        z, n = state.real, state.imag
        weights = self._ftrl.weights(z, n)
        gradient = (
            0.5 + 0.5 * math.tanh(0.5 * (weights * values).sum()) - label
        ) * values
        updated_n = n + gradient * gradient
        z += gradient - (np.sqrt(updated_n) - np.sqrt(n)) / self._ftrl.alpha * weights
        n[:] = updated_n
        self._state[buckets] = state

    def coordinates(self, threshold: float = 0.0) -> FtrlState:
        """Return the state of the buckets where ``|z|`` exceeds ``threshold``."""
        buckets = np.flatnonzero(np.abs(self._state.real) > threshold).astype(np.int32)
        return FtrlState(buckets, self._state.real[buckets], self._state.imag[buckets])
