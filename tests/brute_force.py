"""Single-machine reference implementations used to verify the distributed algorithms."""

import math
from statistics import NormalDist

import numpy as np
import pandas as pd


def filter_finite_rows(df: pd.DataFrame, columns) -> pd.DataFrame:
    return df[np.isfinite(df[list(columns)].astype(float)).all(axis=1)]


def z_scores(values, fit_on=None) -> np.ndarray:
    values = np.asarray(values, dtype=float)
    fit_on = values if fit_on is None else np.asarray(fit_on, dtype=float)
    has_variance = np.ptp(fit_on, axis=0) > 0
    return (values - np.where(has_variance, fit_on.mean(axis=0), fit_on[0])) / np.where(
        has_variance, fit_on.std(axis=0), 1
    )


def distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.array([np.sqrt(np.square(right - row).sum(axis=1)) for row in left])


def nearest_neighbor_indices(points: np.ndarray, k: int) -> np.ndarray:
    distance_matrix = distances(points, points)
    np.fill_diagonal(distance_matrix, np.inf)
    return np.argsort(distance_matrix, axis=1, kind="stable")[:, :k]


def student_t_p_value(t: float, degrees_of_freedom: float) -> float:
    """Compute the two-sided p-value by numerically integrating the density.

    The substitution t = sqrt(df) * tan(angle) turns the density into a power of the cosine.
    """

    def integrate_tail(start: float) -> float:
        angles = np.linspace(start, math.pi / 2, 400_001)
        return np.trapezoid(np.cos(angles) ** (degrees_of_freedom - 1), angles)

    return integrate_tail(
        math.atan(abs(t) / math.sqrt(degrees_of_freedom))
    ) / integrate_tail(0)


def welch_t_test(a: np.ndarray, b: np.ndarray) -> tuple[float, float, float]:
    se_squared_a = a.var(ddof=1) / len(a)
    se_squared_b = b.var(ddof=1) / len(b)
    t = (a.mean() - b.mean()) / math.sqrt(se_squared_a + se_squared_b)
    degrees_of_freedom = (se_squared_a + se_squared_b) ** 2 / (
        se_squared_a**2 / (len(a) - 1) + se_squared_b**2 / (len(b) - 1)
    )
    return t, degrees_of_freedom, student_t_p_value(t, degrees_of_freedom)


def u_statistic(a: np.ndarray, b: np.ndarray) -> float:
    return float(sum((value > b).sum() + (value == b).sum() / 2 for value in a))


def mann_whitney(a: np.ndarray, b: np.ndarray) -> tuple[float, float]:
    """Return the U statistic and its p-value, using the variance of the mid-ranks to correct for ties."""
    ranks = pd.Series(np.concatenate([a, b])).rank()
    u_std = math.sqrt(len(a) * len(b) * ranks.var() / len(ranks))
    u = u_statistic(a, b)
    return u, min(
        2 * NormalDist().cdf(-(abs(u - len(a) * len(b) / 2) - 0.5) / u_std), 1.0
    )


def auc(labels, scores) -> float:
    is_positive = np.asarray(labels) == 1
    scores = np.asarray(scores)
    return (
        u_statistic(scores[is_positive], scores[~is_positive])
        / is_positive.sum()
        / (~is_positive).sum()
    )


def shapiro_w(sample: np.ndarray) -> float:
    """Return the squared correlation of the sorted sample with Royston's weights. Requires more than five values."""
    n = len(sample)
    scores = np.array(
        [NormalDist().inv_cdf((rank - 0.375) / (n + 0.25)) for rank in range(1, n + 1)]
    )
    corrections = [
        np.polyval([-3.582633, 5.682633, -1.752461, -0.293762, 0.042981, 0], n**-0.5),
        np.polyval([-2.706056, 4.434685, -2.071190, -0.147981, 0.221157, 0], n**-0.5),
    ]
    tail_weights = scores[-2:] / np.linalg.norm(scores) + corrections
    middle_weights = (
        scores[2:-2]
        / np.linalg.norm(scores[2:-2])
        * math.sqrt(1 - 2 * tail_weights @ tail_weights)
    )
    return (
        np.corrcoef(
            np.concatenate([-tail_weights[::-1], middle_weights, tail_weights]),
            np.sort(sample),
        )[0, 1]
        ** 2
    )


def logistic_probabilities(
    x_train: np.ndarray, labels: np.ndarray, x_test: np.ndarray
) -> np.ndarray:
    design = np.column_stack([x_train, np.ones(len(x_train))])
    penalty = np.diag([1.0] * x_train.shape[1] + [0.0])
    weights = np.zeros(design.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-design @ weights))
        weights -= np.linalg.solve(
            design.T * (p * (1 - p)) @ design + penalty,
            design.T @ (p - labels) + penalty @ weights,
        )
    return 1 / (1 + np.exp(-x_test @ weights[:-1] - weights[-1]))


def svm_margins(
    x_train: np.ndarray, labels: np.ndarray, x_test: np.ndarray
) -> np.ndarray:
    """Return the margins of an exact RBF-kernel SVM with C = 1, fitted by SMO on the maximal violating pair."""
    kernel = np.exp(-(distances(x_train, x_train) ** 2) / x_train.shape[1])
    sign = 2.0 * labels - 1
    dual = np.zeros(len(sign))
    gradient = sign.copy()
    lower = np.minimum(sign, 0)
    upper = np.maximum(sign, 0)
    while True:
        i = np.where(dual < upper - 1e-12, gradient, -np.inf).argmax()
        j = np.where(dual > lower + 1e-12, gradient, np.inf).argmin()
        if gradient[i] - gradient[j] < 1e-3:
            return (
                np.exp(-(distances(x_test, x_train) ** 2) / x_train.shape[1]) @ dual
                + (gradient[i] + gradient[j]) / 2
            )
        step = min(
            upper[i] - dual[i],
            dual[j] - lower[j],
            (gradient[i] - gradient[j]) / max(2 - 2 * kernel[i, j], 1e-12),
        )
        dual[[i, j]] += step, -step
        gradient -= step * (kernel[i] - kernel[j])


def forest_predictions(
    x_train: np.ndarray, target: np.ndarray, x_test: np.ndarray, n_trees: int = 15
) -> np.ndarray:
    """Predict with bagged regression trees of maximum depth 10 that evaluate every split of every feature."""
    prediction_sums = np.zeros(len(x_test))
    rng = np.random.default_rng(0)

    def grow_tree(train_idx: np.ndarray, test_idx: np.ndarray, depth: int) -> None:
        splits = []
        for feature in range(x_train.shape[1] if depth and len(test_idx) else 0):
            values, groups = np.unique(x_train[train_idx, feature], return_inverse=True)
            sizes, sums = (
                np.bincount(groups, weights).cumsum()[:-1]
                for weights in (None, target[train_idx] - target[train_idx].mean())
            )
            if len(sizes):
                gains = sums**2 / sizes / (len(train_idx) - sizes)
                splits.append(
                    (gains.max(), feature, values[gains.argmax() :][:2].mean())
                )
        if not splits:
            prediction_sums[test_idx] += target[train_idx].mean()
            return
        _, feature, threshold = max(splits)
        for compare in (np.less_equal, np.greater):
            grow_tree(
                train_idx[compare(x_train[train_idx, feature], threshold)],
                test_idx[compare(x_test[test_idx, feature], threshold)],
                depth - 1,
            )

    for _ in range(n_trees):
        grow_tree(
            rng.integers(len(x_train), size=len(x_train)), np.arange(len(x_test)), 10
        )
    return prediction_sums / n_trees


def within_cluster_sse(points: np.ndarray, labels) -> float:
    labels = np.asarray(labels)
    return sum(
        points[labels == label].var(axis=0).sum() * (labels == label).sum()
        for label in np.unique(labels)
    )


def kmeans_cost(points: np.ndarray, k: int) -> float:
    """Return the lowest within-cluster SSE of ten k-means runs, each iterated to convergence."""
    rng, costs = np.random.default_rng(0), []
    for _ in range(10):
        centroids, labels = points[rng.integers(len(points), size=1)], None
        while len(centroids) < k:
            squared_distances = distances(centroids, points).min(axis=0) ** 2
            centroids = np.vstack(
                [
                    centroids,
                    rng.choice(points, p=squared_distances / squared_distances.sum()),
                ]
            )
        while not np.array_equal(
            labels, labels := distances(centroids, points).argmin(axis=0)
        ):
            centroids = np.array(
                [points[labels == label].mean(axis=0) for label in np.unique(labels)]
            )
        costs.append(within_cluster_sse(points, labels))
    return min(costs)


def ward_costs(points: np.ndarray) -> np.ndarray:
    """Return exact Ward clustering costs, indexed by cluster count, using the nearest-neighbor chain algorithm."""
    centroids = points.copy()
    sizes = np.ones(len(points))
    chain = []
    merge_costs = []
    while len(merge_costs) < len(points) - 1:
        chain = chain or [int(sizes.argmax())]
        current = chain[-1]
        costs = (
            sizes
            * sizes[current]
            / (sizes + sizes[current])
            * np.square(centroids - centroids[current]).sum(axis=1)
        )
        costs[sizes == 0] = costs[current] = np.inf
        if len(chain) > 1 and costs[chain[-2]] <= costs.min():
            neighbor, chain = chain[-2], chain[:-2]
            merge_costs.append(costs[neighbor])
            centroids[current] = np.average(
                centroids[[current, neighbor]],
                axis=0,
                weights=sizes[[current, neighbor]],
            )
            sizes[current], sizes[neighbor] = sizes[current] + sizes[neighbor], 0
        else:
            chain.append(int(costs.argmin()))
    return np.concatenate([[np.nan], np.cumsum(sorted(merge_costs))[::-1], [0.0]])


def silhouette(points: np.ndarray, labels) -> float:
    _, labels, sizes = np.unique(labels, return_inverse=True, return_counts=True)
    scores = []
    for point, label in zip(points, labels, strict=True):
        sums = np.bincount(labels, distances([point], points)[0])
        intra_dist = sums[label] / max(sizes[label] - 1, 1)
        inter_dist = np.delete(sums / sizes, label).min()
        scores.append(
            (inter_dist - intra_dist) / max(intra_dist, inter_dist)
            if sizes[label] > 1 and max(intra_dist, inter_dist)
            else 0
        )
    return float(np.mean(scores))


def davies_bouldin(points: np.ndarray, labels) -> float:
    clusters = [points[np.asarray(labels) == label] for label in np.unique(labels)]
    centroids = np.array([cluster.mean(axis=0) for cluster in clusters])
    scatter = np.array(
        [distances([cluster.mean(axis=0)], cluster).mean() for cluster in clusters]
    )
    centroid_distances = distances(centroids, centroids) + np.diag(
        np.full(len(clusters), np.inf)
    )
    return float(((scatter + scatter[:, None]) / centroid_distances).max(axis=1).mean())


def kernel_matrices(left: np.ndarray, right: np.ndarray) -> dict[str, np.ndarray]:
    dot_products = left @ right.T
    n_features = left.shape[1]
    return {
        "linear": dot_products,
        "poly": (dot_products / n_features + 1) ** 3,
        "rbf": np.exp(-(distances(left, right) ** 2) / n_features),
        "sigmoid": np.tanh(dot_products / n_features + 1),
        "cosine": dot_products
        / np.outer(np.linalg.norm(left, axis=1), np.linalg.norm(right, axis=1)),
    }
