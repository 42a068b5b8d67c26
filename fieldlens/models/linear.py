"""Least squares, ridge, lasso and elastic net, all fitted exactly from moments computed in a single pass."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import expr

from fieldlens.models.moments import Moments

# Variances below this fraction of the largest variance are treated as zero.
RANK_TOLERANCE = 1e-11
MAX_SWEEPS = 20_000
CONVERGENCE_TOLERANCE = 1e-11

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class LinearModel:
    """A fitted linear model: weights in feature order, an unpenalized intercept and the minimized objective value."""

    weights: Sequence[float]
    intercept: float
    objective: float | None = None

    def apply(self, features: Sequence[str]) -> Column:
        """Return a column expression for the model's prediction."""
        terms = [
            f"`{name}` * {float(weight)!r}D"
            for name, weight in zip(features, self.weights, strict=True)
        ]
        return expr(" + ".join([f"{float(self.intercept)!r}D", *terms]))


def least_squares(moments: Moments) -> LinearModel:
    """Minimize RSS, using the minimum-norm solution if not unique. The target is the last column of ``moments``."""
    return ridge(moments, alpha=0.0)


def ridge(moments: Moments, alpha: float = 1.0) -> LinearModel:
    """Minimize ``RSS + alpha * sum(w^2)``."""
    gram = moments.covariance[:-1, :-1]
    cov_xy = moments.covariance[:-1, -1]
    weights = np.linalg.lstsq(
        gram + alpha / max(moments.n, 1) * np.eye(len(gram)),
        cov_xy,
        rcond=RANK_TOLERANCE,
    )[0]
    return _build_model(
        moments, weights, moments.n * _mse(moments, weights) + alpha * weights @ weights
    )


def lasso(moments: Moments, alpha: float = 0.01) -> LinearModel:
    """Minimize ``MSE / 2 + alpha * sum|w|``."""
    return elastic_net(moments, alpha, l1_ratio=1.0)


def elastic_net(
    moments: Moments, alpha: float = 0.01, l1_ratio: float = 0.5
) -> LinearModel:
    """Minimize ``MSE / 2 + alpha * (l1_ratio * sum|w| + (1 - l1_ratio) * sum(w^2) / 2)`` by coordinate descent."""
    gram = moments.covariance[:-1, :-1]
    cov_xy = moments.covariance[:-1, -1]
    l1, l2 = alpha * l1_ratio, alpha * (1 - l1_ratio)
    weights = np.zeros(len(gram))
    non_constant = np.flatnonzero(
        gram.diagonal() > RANK_TOLERANCE * (gram.diagonal() + moments.mean[:-1] ** 2)
    )
    for _ in range(MAX_SWEEPS):
        previous = weights.copy()
        for j in non_constant:
            rho = cov_xy[j] - gram[j] @ weights + gram[j, j] * weights[j]
            weights[j] = (rho - min(max(rho, -l1), l1)) / (gram[j, j] + l2)
        if (
            gram.diagonal() @ (weights - previous) ** 2
            <= CONVERGENCE_TOLERANCE * moments.covariance[-1, -1]
        ):
            break
    else:
        log.warning("coordinate descent had not converged after %d sweeps", MAX_SWEEPS)

    # Coordinate descent has identified the active set and its signs, so one linear solve gives the exact weights.
    active = np.flatnonzero(weights)
    hessian = gram + l2 * np.eye(len(gram))
    neg_grad = cov_xy - hessian @ weights - l1 * np.sign(weights)
    exact = (
        weights[active]
        + np.linalg.lstsq(
            hessian[np.ix_(active, active)], neg_grad[active], rcond=RANK_TOLERANCE
        )[0]
    )
    if (exact * weights[active] > 0).all():
        weights[active] = exact
    penalty = l1 * np.abs(weights).sum() + l2 * weights @ weights / 2
    return _build_model(moments, weights, _mse(moments, weights) / 2 + penalty)


LINEAR_FITS: dict[str, Callable[[Moments], LinearModel]] = {
    "linear": least_squares,
    "ridge": ridge,
    "lasso": lasso,
    "elastic_net": elastic_net,
}


def _mse(moments: Moments, weights: np.ndarray) -> float:
    residual_coefs = np.append(-weights, 1.0)
    return max(residual_coefs @ moments.covariance @ residual_coefs, 0.0)


def _build_model(
    moments: Moments, weights: np.ndarray, objective: float
) -> LinearModel:
    return LinearModel(
        weights.tolist(),
        float(moments.mean[-1] - weights @ moments.mean[:-1]),
        float(objective),
    )
