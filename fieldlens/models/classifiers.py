"""Binary classifiers on z-scored features: logistic regression and an RBF support vector machine."""

from __future__ import annotations

import logging
import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, atan, avg, col, count, count_if, exp, floor

from fieldlens.functions.values import indicator
from fieldlens.models.kernels import KernelMap, kernel_features
from fieldlens.models.linear import LinearModel
from fieldlens.operators.vectors import (
    Sums,
    to_matrix,
    sample_vectors,
    map_vectors,
    sum_over_batches,
)
from fieldlens.runtime import SEED, cached, get_training_partition_count

SVM_LANDMARKS = 256
# Half-width of the quadratic region of the smoothed hinge loss. Newton's method needs the curvature it provides.
HINGE_SMOOTHING = 0.5
SVM_TOLERANCE = 1e-4
SVM_MAX_PASSES = 100
# Number of histogram bins for margin calibration. Bins are narrowest near the decision boundary.
CALIBRATION_BINS = 4096

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class TrainingSet:
    """Training rows with an ``id``, feature columns and a 0/1 ``label``. Class counts are computed once and reused."""

    rows: DataFrame
    features: Sequence[str]
    n: int
    positives: int

    @classmethod
    def of(cls, df: DataFrame, features: Sequence[str]) -> TrainingSet:
        """Build a training set from ``df``, counting its total and positive rows."""
        return cls(
            df, features, *df.agg(count("*"), count_if(col("label") == 1)).first()
        )

    @property
    def has_both_classes(self) -> bool:
        """Whether the set contains both positive and negative examples."""
        return 0 < self.positives < self.n


@dataclass(frozen=True)
class LogisticClassifier:
    """Logistic regression: a linear model of the log odds of class 1."""

    features: Sequence[str]
    log_odds: LinearModel

    @classmethod
    def fit(
        cls,
        examples: TrainingSet,
        c: float = 1.0,
        max_iterations: int = 1000,
        tolerance: float = 1e-10,
    ) -> LogisticClassifier:
        """Minimise ``c`` times the summed log loss plus ``sum(w^2) / 2``."""
        train_df = examples.rows.select(
            "label", array_to_vector(array(*examples.features)).alias("features")
        )
        estimator = LogisticRegression(
            regParam=1 / (c * examples.n),
            standardization=False,
            maxIter=max_iterations,
            tol=tolerance,
        )
        model = estimator.fit(
            train_df.coalesce(get_training_partition_count(examples.n))
        )
        return cls(
            examples.features,
            LinearModel(model.coefficients.toArray().tolist(), model.intercept),
        )

    def probability(self) -> Column:
        """Return the predicted probability of class 1."""
        return 1 / (1 + exp(-self.log_odds.apply(self.features)))

    def predict(self, df: DataFrame) -> DataFrame:
        """Add the ``probability`` and ``predicted`` columns."""
        scored = df.withColumn("probability", self.probability())
        return scored.withColumn("predicted", indicator(col("probability") > 0.5))


@dataclass(frozen=True)
class KernelSvm:
    """A linear SVM on RBF kernel features, trained on all rows and calibrated with Platt scaling."""

    features: Sequence[str]
    margin: KernelMap
    calibration: LogisticClassifier

    @classmethod
    def fit(
        cls,
        examples: TrainingSet,
        c: float = 1.0,
        landmarks: int = SVM_LANDMARKS,
        seed: int = SEED,
    ) -> KernelSvm:
        """Minimise ``c`` times the summed hinge loss plus half the squared norm, with gamma = 1 / dimension."""
        with cached(
            examples.rows.select(
                "id", "label", array(*examples.features).alias("vector")
            )
        ) as df:
            basis, _ = kernel_features(
                "rbf", sample_vectors(df, examples.n, landmarks, seed)
            )
            weights = _minimise_hinge_loss(df, basis, c)
            margin = basis.then(weights[:-1], weights[-1])
            calibration = _fit_platt_scaling(
                df.select(
                    "label", map_vectors("vector", margin, "double").alias("margin")
                )
            )
        return cls(
            examples.features, margin, LogisticClassifier(["margin"], calibration)
        )

    def predict(self, df: DataFrame) -> DataFrame:
        """Add the ``margin``, ``probability`` and ``predicted`` columns. The margin's sign determines the class."""
        scored = df.withColumn(
            "margin", map_vectors(array(*self.features), self.margin, "double")
        )
        return scored.withColumns(
            {
                "probability": self.calibration.probability(),
                "predicted": indicator(col("margin") > 0),
            }
        )


def _fit_platt_scaling(margins: DataFrame) -> LinearModel:
    """Fit log odds linear in ``margin`` with a non-negative slope, using Newton's method on a histogram of all rows."""
    bins = margins.groupBy(floor(atan("margin") * (CALIBRATION_BINS / math.pi)))
    _, margin, n, positives = np.array(
        sorted(bins.agg(avg("margin"), count("*"), F.sum("label")).collect())
    ).T
    design = np.column_stack([margin, np.ones(len(margin))])
    penalty = np.diag([1.0, 0.0])
    coef = intercept_only = np.array(
        [0.0, math.log(positives.sum() / (n - positives).sum())]
    )

    def loss(coef: np.ndarray) -> float:
        return (
            n @ np.logaddexp(0, design @ coef)
            - positives @ design @ coef
            + coef[0] ** 2 / 2
        )

    for _ in range(50):
        prob = 0.5 + 0.5 * np.tanh(design @ coef / 2)
        hessian = design.T * (n * prob * (1 - prob)) @ design + penalty
        step = np.linalg.solve(
            hessian, design.T @ (n * prob - positives) + penalty @ coef
        )
        coef = min((coef - step / 2**halvings for halvings in range(8)), key=loss)
    slope, intercept = (coef if coef[0] >= 0 else intercept_only).tolist()
    return LinearModel([slope], intercept)


def _minimise_hinge_loss(df: DataFrame, basis: KernelMap, c: float) -> np.ndarray:
    """Return the feature weights followed by the intercept, using Newton's method in the primal (Chapelle, 2007).

    This takes about ten passes and computes the kernel features on the fly. MLlib's LinearSVC takes over a
    hundred, on a cached copy of those features that is dozens of times the size of the input.
    """
    penalty_mask = np.append(np.ones(basis.weights.shape[1]), 0.0)
    (weights, gradient, step), best_objective = (
        np.zeros((3, len(penalty_mask))),
        math.inf,
    )
    for _ in range(SVM_MAX_PASSES):
        candidate = weights - step
        loss, loss_gradient, hessian = sum_over_batches(
            df, partial(_hinge_sums, basis, candidate)
        )
        objective = c * loss + penalty_mask @ candidate**2 / 2
        if objective > best_objective:
            # Backtracking line search: shrink the step to the minimum of a quadratic fitted through its endpoints.
            step *= max(
                gradient @ step / (objective - best_objective + gradient @ step) / 2,
                0.02,
            )
            continue
        weights = candidate
        best_objective = objective
        gradient = c * loss_gradient + penalty_mask * candidate
        step = np.linalg.solve(c * hessian + np.eye(len(candidate)), gradient)
        if gradient @ step <= SVM_TOLERANCE * objective:
            break
    else:
        log.warning(
            "the support vector machine had not converged after %d passes",
            SVM_MAX_PASSES,
        )
    return weights


def _hinge_sums(basis: KernelMap, weights: np.ndarray, batch: pa.RecordBatch) -> Sums:
    """Return the batch's loss, gradient and Hessian. Only rows in the quadratic region need explicit features."""
    similarity = basis.similarities(to_matrix(batch["vector"]))
    sign = 2.0 * batch["label"].to_numpy() - 1
    slack = (
        1
        + HINGE_SMOOTHING
        - sign * (similarity @ (basis.weights @ weights[:-1]) + weights[-1])
    )
    slope = np.clip(slack / (2 * HINGE_SMOOTHING), 0, 1)
    gradient = -np.append((sign * slope) @ similarity @ basis.weights, sign @ slope)

    # With zero weights no row is in the quadratic region. Using all rows makes the first step a least-squares fit.
    active, width = (
        (similarity[(slope > 0) & (slope < 1)], 2 * HINGE_SMOOTHING)
        if weights.any()
        else (similarity, 1)
    )
    features = np.column_stack([active @ basis.weights, np.ones(len(active))])
    return [
        slope @ (slack - slope * HINGE_SMOOTHING),
        gradient,
        features.T @ features / width,
    ]
