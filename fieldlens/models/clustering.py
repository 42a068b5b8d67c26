"""K-means and Ward clustering of z-scored vectors.

Both start from micro-clusters: one pass assigns every row to the nearest of a bounded set of anchors and aggregates
a count and mean per anchor. A fitted model derives the label from the vector alone, so labelling rows needs no join.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial
from operator import attrgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession

from fieldlens.operators.vectors import (
    DistinctVectors,
    Sums,
    to_matrix,
    map_vectors,
    squared_distances,
    sum_over_batches,
)
from fieldlens.runtime import SEED, cached, create_local_df

MICRO_CLUSTERS = 1024
RESTARTS = 20
# Number of best restarts on the micro-clusters that are then refined on the full dataset.
TOP_RESTARTS = 10
MAX_PASSES = 300
# A run has converged once updating its centres would reduce its inertia by less than this fraction.
TOLERANCE = 1e-4
MERGE_SCHEMA = "step int, left int, right int, distance double, size bigint"

log = logging.getLogger(__name__)


def nearest_centre(centres: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Return the index of each vector's nearest centre. Ties within floating-point error go to the lowest index."""
    distances = squared_distances(vectors, centres)
    threshold = distances.min(axis=1) + 1e-13 * (1 + np.square(vectors).sum(axis=1))
    return (distances <= threshold[:, None]).argmax(axis=1).astype(np.int32)


@dataclass(frozen=True)
class MicroClusters:
    """Input vectors chosen as ``anchors``, with the count and mean of the rows nearest to each."""

    anchors: np.ndarray
    sizes: np.ndarray
    means: np.ndarray

    @classmethod
    def of(
        cls, points: DistinctVectors, count: int = MICRO_CLUSTERS, seed: int = SEED
    ) -> MicroClusters:
        """Aggregate ``points``, which must not be empty, into at most ``count`` micro-clusters."""
        anchors = points.landmarks(count, seed)
        sizes, sums, _ = sum_over_batches(
            points.frame, partial(_assignment_sums, [anchors])
        )
        non_empty = sizes > 0
        return cls(
            anchors[non_empty],
            sizes[non_empty],
            sums[non_empty] / sizes[non_empty, None],
        )


@dataclass(frozen=True)
class KMeans:
    """Cluster centres and their inertia, the sum of squared distances from each row to its nearest centre."""

    centres: np.ndarray
    inertia: float
    converged: bool = True

    def label(self, vector: Column | str) -> Column:
        """Return each row's zero-based cluster label."""
        return map_vectors(
            vector, partial(nearest_centre, np.asarray(self.centres)), "int"
        )


def fit_kmeans(
    points: DistinctVectors,
    micro: MicroClusters,
    ks: Sequence[int],
    tolerance: float = TOLERANCE,
    seed: int = SEED,
) -> dict[int, KMeans]:
    """Return the best k-means run for each of ``ks``, none of which may exceed the number of micro-clusters.

    Each pass over the data updates all active runs at once, so a full sweep with restarts costs about
    as many scans as a single MLlib fit.
    """
    inits = [
        run.centres
        for k in ks
        for run in _select_best_initializations(
            micro, k, np.random.default_rng([seed, k])
        )
    ]
    with cached(points.frame.select("vector", "weight")) as df:
        runs = _run_lloyd(
            inits,
            lambda active: sum_over_batches(df, partial(_assignment_sums, active)),
            micro.anchors,
            tolerance,
        )
    best = {
        k: min(
            (run for run in runs if len(run.centres) == k), key=attrgetter("inertia")
        )
        for k in ks
    }
    if unconverged_ks := [k for k, run in best.items() if not run.converged]:
        log.warning(
            "k-means had not converged after %d passes for k in %s",
            MAX_PASSES,
            unconverged_ks,
        )
    return best


@dataclass(frozen=True)
class WardTree:
    """Ward merges ``(left, right, distance, size)`` of micro-clusters. Merge i creates node ``len(anchors) + i``."""

    anchors: np.ndarray
    merges: Sequence[tuple[int, int, float, int]]

    @classmethod
    def fit(cls, micro: MicroClusters) -> WardTree:
        """Merge the two closest clusters until one is left. Sizes and means cover every row, so distances are exact."""
        sizes = micro.sizes.astype(float)
        means = micro.means.copy()
        count = len(micro.sizes)
        nodes = np.arange(count)
        active = np.ones(count, dtype=bool)

        def compute_merge_costs(index: int) -> np.ndarray:
            costs = (
                2
                * sizes
                * sizes[index]
                / (sizes + sizes[index])
                * np.square(means - means[index]).sum(axis=1)
            )
            return np.where(active & (np.arange(count) != index), costs, np.inf)

        costs = np.array([compute_merge_costs(index) for index in range(count)])
        merges = []
        for step in range(count - 1):
            left, right = divmod(costs.argmin(), count)
            size = sizes[left] + sizes[right]
            merges.append(
                (
                    int(nodes[left]),
                    int(nodes[right]),
                    float(np.sqrt(costs[left, right])),
                    int(size),
                )
            )
            means[left] = (
                sizes[left] * means[left] + sizes[right] * means[right]
            ) / size
            sizes[left], nodes[left], active[right] = size, count + step, False
            costs[right] = costs[:, right] = np.inf
            costs[left] = costs[:, left] = compute_merge_costs(left)
        return cls(micro.anchors, merges)

    def next_merge_distance(self, k: int) -> float:
        """Return the distance of the merge that reduces ``k`` clusters to ``k - 1``."""
        return self.merges[len(self.anchors) - k][2]

    def labels(self, vector: Column | str, ks: Sequence[int]) -> Column:
        """Return an array of each row's zero-based cluster labels, one per dendrogram cut in ``ks``."""
        cuts = np.column_stack([self._cut(k) for k in ks])
        anchors = np.asarray(self.anchors)
        return map_vectors(
            vector, lambda vectors: cuts[nearest_centre(anchors, vectors)], "array<int>"
        )

    def as_table(self, spark: SparkSession) -> DataFrame:
        """Return the ordered merges as a DataFrame for plotting a dendrogram."""
        return create_local_df(
            spark,
            [(step, *merge) for step, merge in enumerate(self.merges, 1)],
            MERGE_SCHEMA,
        )

    def _cut(self, k: int) -> np.ndarray:
        count = len(self.anchors)
        nodes = np.arange(count)
        for step, (left, right, _, _) in enumerate(self.merges[: max(count - k, 0)]):
            nodes[(nodes == left) | (nodes == right)] = count + step
        return np.unique(nodes, return_inverse=True)[1].astype(np.int32)


def _assignment_sums(runs: Sequence[np.ndarray], batch: pa.RecordBatch) -> Sums:
    return _weighted_sums(to_matrix(batch["vector"]), batch["weight"].to_numpy(), runs)


def _weighted_sums(
    vectors: np.ndarray, weights: np.ndarray, runs: Sequence[np.ndarray]
) -> Sums:
    """Return a flat list with the cluster sizes, per-cluster vector sums and inertia of each run in order."""
    weighted = (vectors * weights[:, None]).T.copy()
    sums = []
    for centres in runs:
        labels = nearest_centre(centres, vectors)
        sums.append(np.bincount(labels, weights, len(centres)))
        sums.append(
            np.column_stack(
                [np.bincount(labels, column, len(centres)) for column in weighted]
            )
        )
        sums.append(weights @ np.square(vectors - centres[labels]).sum(axis=1))
    return sums


def _run_lloyd(
    inits: Sequence[np.ndarray],
    aggregate: Callable[[Sequence[np.ndarray]], Sums],
    fallbacks: np.ndarray,
    tolerance: float,
) -> list[KMeans]:
    """Run Lloyd's algorithm from each initialisation until convergence. Reseed empty clusters from ``fallbacks``."""
    active, finished = list(inits), []
    for passes_left in reversed(range(MAX_PASSES)):
        if not active:
            break
        sums = aggregate(active)
        current = active
        active = []
        for centres, sizes, totals, inertia in zip(
            current, sums[::3], sums[1::3], sums[2::3], strict=True
        ):
            means = totals / np.maximum(sizes, 1)[:, None]
            improvement = sizes @ np.square(means - centres).sum(axis=1)
            converged = bool(sizes.all() and improvement <= tolerance * inertia + 1e-18)
            if converged or not passes_left:
                finished.append(KMeans(centres, float(inertia), converged))
                continue
            for empty_index in np.flatnonzero(sizes == 0):
                means[empty_index] = fallbacks[
                    squared_distances(fallbacks, means).min(axis=1).argmax()
                ]
            active.append(means)
    return finished


def _select_best_initializations(
    micro: MicroClusters, k: int, rng: np.random.Generator
) -> list[KMeans]:
    inits = [_kmeans_plus_plus_init(micro, k, rng) for _ in range(RESTARTS)]
    runs = _run_lloyd(
        inits, partial(_weighted_sums, micro.means, micro.sizes), micro.means, TOLERANCE
    )
    return sorted(runs, key=attrgetter("inertia"))[:TOP_RESTARTS]


def _kmeans_plus_plus_init(
    micro: MicroClusters, k: int, rng: np.random.Generator
) -> np.ndarray:
    """Choose initial centres by greedy k-means++: each is the best of a few candidates sampled by squared distance."""
    chosen = [rng.choice(len(micro.sizes), p=micro.sizes / micro.sizes.sum())]
    min_sq_dists = np.square(micro.means - micro.means[chosen[0]]).sum(axis=1)
    for _ in range(k - 1):
        candidates = rng.choice(
            len(min_sq_dists),
            size=4,
            p=micro.sizes * min_sq_dists / (micro.sizes @ min_sq_dists),
        )
        candidate_sq_dists = np.minimum(
            min_sq_dists,
            np.square(micro.means - micro.means[candidates, None]).sum(axis=2),
        )
        best = (candidate_sq_dists @ micro.sizes).argmin()
        chosen.append(candidates[best])
        min_sq_dists = candidate_sq_dists[best]
    return micro.means[chosen]
