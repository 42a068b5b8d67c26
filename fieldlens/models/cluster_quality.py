"""Cluster quality metrics for z-scored vectors: silhouette score, Davies-Bouldin index and cluster profiles.

Per-cluster statistics stay in DataFrames, so a labelling may have any number of clusters.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    first,
    greatest,
    inline,
    least,
    lit,
    pmod,
    sequence,
    sort_array,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from fieldlens.operators.joins import LookupTable, join_lookup, join_lookups
from fieldlens.operators.scaling import Scaler
from fieldlens.operators.vectors import (
    Sums,
    to_matrix,
    iter_chunks,
    squared_distance,
    squared_distances,
    sum_over_batches,
    seeded_uniform,
)
from fieldlens.runtime import (
    SEED,
    materialize,
    create_local_df,
    get_shuffle_partition_count,
)

SILHOUETTE_TOLERANCE = 0.01
# Approximate block size for pairwise centroid comparisons. Each tile covers one pair of blocks.
CLUSTERS_PER_BLOCK = 2048

_CLUSTER_KEY = ["labeling", "cluster"]
_DISTANCES_PER_CHUNK = 1 << 18
# Squared distances below this are treated as floating-point error between identical points.
_ZERO_DISTANCE_TOLERANCE = 1e-12


@dataclass(frozen=True)
class Labelings:
    """A few labellings of the same points in long format, with each point joined to its cluster's size and moments.

    ``sizes`` maps each labelling to its row count ``n`` and cluster count ``n_clusters``.
    """

    members: DataFrame
    sizes: Mapping[Any, Row]

    @classmethod
    def of(cls, points: DataFrame, dimension: int) -> Labelings:
        """Summarise ``(labeling, cluster, id, vector, weight)`` rows. The input is scanned up to four times."""
        weight = col("weight")
        elements = [col("vector")[i] for i in range(dimension)]
        summary = points.groupBy(*_CLUSTER_KEY).agg(
            F.sum(weight).alias("n"),
            array(*(F.sum(weight * x) / F.sum(weight) for x in elements))
            .cast("array<double>")
            .alias("centroid"),
            (F.sum(weight * sum(x * x for x in elements)) / F.sum(weight)).alias(
                "mean_square"
            ),
        )
        variance = col("mean_square") - sum(
            col("centroid")[i] ** 2 for i in range(dimension)
        )
        clusters = materialize(
            summary.withColumn("variance", greatest(variance, lit(0.0))).drop(
                "mean_square"
            )
        )
        sizes = (
            clusters.groupBy("labeling")
            .agg(F.sum("n").alias("n"), count("*").alias("n_clusters"))
            .collect()
        )
        members = join_lookups(
            points, [LookupTable.of(clusters, *_CLUSTER_KEY)], "inner"
        )
        return cls(members, {row.labeling: row for row in sorted(sizes)})


def silhouette_scores(
    labelings: Labelings, tolerance: float = SILHOUETTE_TOLERANCE, seed: int = SEED
) -> dict[Any, float | None]:
    """Estimate each labelling's mean Euclidean silhouette within ``tolerance``, or None if it has a single cluster.

    The exact mean requires all pairwise distances. Instead, both the rows to score and each cluster's representatives
    are sampled, with inverse probability weighting. Both sampling probabilities depend on the tolerance and reach 1
    for small inputs. MLlib's evaluator is cheaper, but uses squared distances and so gives different values.
    """
    row_counts = {
        name: size.n for name, size in labelings.sizes.items() if size.n_clusters > 1
    }
    if not row_counts:
        return dict.fromkeys(labelings.sizes)
    members = labelings.members.filter(col("labeling").isin(*row_counts))
    # Scores lie between -1 and 1, so the tolerance is at least 2.5 standard errors, and usually about ten.
    probability = least(
        (2.5 / tolerance) ** 2 * col("weight") / min(row_counts.values()), lit(1.0)
    )
    sampled = (
        _sample_members(members, probability, seed + 1)
        .select(*_CLUSTER_KEY, "n", "vector", "weight")
        .toArrow()
    )
    probes = {name: sampled.filter(pc.field("labeling") == name) for name in row_counts}

    representatives = _sample_representatives(members, 0.1 / tolerance**2, seed)
    distances = sum_over_batches(
        representatives, partial(_intra_and_nearest_distances, probes), np.minimum
    )
    mean_scores = dict.fromkeys(labelings.sizes)
    for (name, sample), (raw_intra, nearest) in zip(
        probes.items(), distances, strict=True
    ):
        size = sample["n"].to_numpy()
        intra = raw_intra * size / np.maximum(size - 1, 1)
        scores = np.where(
            size > 1,
            (nearest - intra)
            / np.maximum(np.maximum(intra, nearest), _ZERO_DISTANCE_TOLERANCE),
            0.0,
        )
        mean_scores[name] = float(
            np.average(scores, weights=sample["weight"].to_numpy())
        )
    return mean_scores


def davies_bouldin(labelings: Labelings) -> DataFrame:
    """Return each cluster's ``scatter``, most similar cluster and overlap ratio, with the mean ratio per labelling."""
    spark = labelings.members.sparkSession
    distance = sqrt(squared_distance("vector", "centroid"))
    scatter = (F.sum(col("weight") * distance) / F.sum("weight")).alias("scatter")
    clusters = labelings.members.groupBy(*_CLUSTER_KEY, "centroid").agg(scatter)

    # The index is defined over all pairs of clusters. Each tile emits only the highest-ratio pair per cluster.
    n_blocks = math.ceil(
        max((size.n_clusters for size in labelings.sizes.values()), default=1)
        / CLUSTERS_PER_BLOCK
    )
    block = pmod(xxhash64("cluster"), lit(n_blocks))
    tiles = transform(
        sequence(lit(0), lit(n_blocks - 1)),
        lambda other: sort_array(array(block, other)),
    )
    types = dict(clusters.dtypes)
    schema = "labeling {labeling}, cluster {cluster}, scatter double, other {cluster}, ratio double".format(
        **types
    )
    pairs = (
        clusters.withColumn("tile", explode(tiles))
        .groupBy("labeling", "tile")
        .applyInArrow(_max_overlap_ratios, schema)
    )

    worst = F.min(when(col("ratio") >= 0, struct(-col("ratio"), "other", "ratio")))
    report = materialize(
        pairs.groupBy(*_CLUSTER_KEY).agg(
            F.max("scatter").alias("scatter"),
            worst.other.alias("worst_cluster"),
            worst.ratio.alias("worst_ratio"),
        )
    )
    scores = report.groupBy("labeling").agg(avg("worst_ratio").alias("davies_bouldin"))
    return join_lookup(
        report, create_local_df(spark, scores.collect(), scores.schema), "labeling"
    )


def cluster_profiles(
    df: DataFrame, cluster_col: str, scaler: Scaler, extra_aggs: Sequence[Column] = ()
) -> DataFrame:
    """Return the size, share, ``extra_aggs`` and raw and z-scored centre for each cluster and scaled ``measure``."""
    centres = [
        struct(
            lit(name).alias("measure"),
            avg(name).alias("centre"),
            scaler.z_score(name, avg(name)).alias("centre_z"),
        )
        for name in scaler.means
    ]
    groups = df.groupBy(cluster_col).agg(
        count("*").alias("n"), *extra_aggs, array(*centres).alias("_centres")
    )
    with_share = groups.withColumn(
        "group_share", col("n") / groups.select(F.sum("n")).scalar()
    )
    return with_share.select("*", inline("_centres")).drop("_centres")


def _sample_members(members: DataFrame, probability: Column, seed: int) -> DataFrame:
    """Sample each member with the given ``probability`` and apply inverse probability weighting."""
    sampled = members.withColumn("chance", probability).filter(
        seeded_uniform("id", seed) < col("chance")
    )
    return sampled.withColumn("weight", col("weight") / col("chance"))


def _sample_representatives(members: DataFrame, size: float, seed: int) -> DataFrame:
    """Return one row per cluster with its moments and about ``size`` points, favouring frequent points and outliers."""
    outlier_score = coalesce(
        try_divide(squared_distance("vector", "centroid"), "variance"), lit(1.0)
    )
    sampled = _sample_members(
        members,
        least(size * col("weight") / col("n") * (1 + outlier_score) / 2, lit(1.0)),
        seed,
    )
    by_cluster = sampled.repartition(
        get_shuffle_partition_count(members.sparkSession), *_CLUSTER_KEY
    ).groupBy(*_CLUSTER_KEY)
    moments = [first(name).alias(name) for name in ("centroid", "variance")]
    return by_cluster.agg(
        *moments, collect_list(struct("vector", "weight")).alias("points")
    )


def _intra_and_nearest_distances(
    probes: Mapping[Any, pa.Table], clusters: pa.RecordBatch
) -> Sums:
    """Return the mean intra-cluster and nearest-cluster distances per labelling and probe, within ``clusters``."""
    results = []
    for name, sample in probes.items():
        vectors = to_matrix(sample["vector"])
        labels = sample["cluster"].to_numpy()
        intra, nearest = result = np.full((2, len(sample)), np.inf)
        for cluster in clusters.filter(
            pc.equal(clusters["labeling"], name)
        ).to_pylist():
            distances = _mean_distances(vectors, cluster)
            is_member = labels == cluster["cluster"]
            intra[is_member] = distances[is_member]
            np.minimum(nearest, distances, out=nearest, where=~is_member)
        results.append(result)
    return results


def _mean_distances(vectors: np.ndarray, cluster: Mapping[str, Any]) -> np.ndarray:
    """Estimate each vector's mean distance to a cluster's points.

    The moments give the exact RMS distance; the representatives only estimate the ratio of mean to RMS distance.
    """
    points, weights = (
        np.array([point[name] for point in cluster["points"]])
        for name in ("vector", "weight")
    )
    norm_weights, means = weights / weights.sum(), []
    for chunk in iter_chunks(vectors, _DISTANCES_PER_CHUNK // len(points)):
        sq_dists = squared_distances(chunk, points)
        offsets = chunk - cluster["centroid"]
        mean_sq = np.vecdot(offsets, offsets) + cluster["variance"]
        correction = np.sqrt(
            mean_sq / np.maximum(sq_dists @ norm_weights, _ZERO_DISTANCE_TOLERANCE)
        )
        means.append(
            np.where(
                mean_sq > _ZERO_DISTANCE_TOLERANCE,
                np.sqrt(sq_dists, out=sq_dists) @ norm_weights * correction,
                0.0,
            )
        )
    return np.concatenate(means)


def _max_overlap_ratios(tile: pa.Table) -> pa.Table:
    """For each cluster in a tile, find the ``other`` cluster with the highest ``ratio``.

    Ties go to the smaller cluster id. The ratio is -1 if the tile contains no other cluster.
    """
    tile = tile.sort_by("cluster")
    scatter = tile["scatter"].to_numpy()
    centroids = to_matrix(tile["centroid"])
    max_indices, max_ratios = [], []
    for i, centroid in enumerate(centroids):
        offsets = centroids - centroid
        separation = np.sqrt(np.vecdot(offsets, offsets))
        ratios = (scatter + scatter[i]) / np.where(
            separation > _ZERO_DISTANCE_TOLERANCE, separation, np.inf
        )
        ratios[i] = -1.0
        max_indices.append(ratios.argmax())
        max_ratios.append(ratios.max())
    report = tile.select([*_CLUSTER_KEY, "scatter"])
    return report.append_column(
        "other", tile["cluster"].take(max_indices)
    ).append_column("ratio", pa.array(max_ratios))
