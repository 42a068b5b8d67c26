"""Unsupervised clustering of wines, without using their quality grades.

Every job first aggregates the wines into at most ``micro_clusters`` micro-clusters. K-means only uses them for
initialisation. The Ward tree uses them as leaves, so a higher count better approximates the tree over individual wines.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, lit, posexplode_outer

from fieldlens.models.cluster_quality import (
    Labelings,
    cluster_profiles,
    davies_bouldin,
    silhouette_scores,
)
from fieldlens.models.clustering import (
    MICRO_CLUSTERS,
    KMeans,
    MicroClusters,
    WardTree,
    fit_kmeans,
)
from fieldlens.operators.joins import union_all
from fieldlens.operators.profiling import missing_values
from fieldlens.operators.shaping import unpivot_columns
from fieldlens.operators.vectors import DistinctVectors, join_by_vector
from fieldlens.plans.wines.measures import MEASURES, WineDataset
from fieldlens.runtime import (
    materialize,
    run_concurrently,
    create_local_df,
    repartition_small_scan,
)
from fieldlens.sources.store import Store
from fieldlens.sources.tables import read_table

CLUSTER_COUNTS = tuple(range(2, 11))
CLUSTERING_METHODS = ("kmeans", "hierarchical")
# Output labels should be stable across further iterations, which needs tighter convergence than selecting k.
LABEL_TOLERANCE = 5e-6
# Silhouette scores used only to rank values of k need less precision than a standalone reported score.
SWEEP_TOLERANCE = 0.02


def choose_cluster_count(
    spark: SparkSession,
    data_dir: str,
    counts: Sequence[int] = CLUSTER_COUNTS,
    micro_clusters: int = MICRO_CLUSTERS,
) -> DataFrame:
    """Run k-means for each cluster count and flag the one with the highest silhouette score."""
    schema = "k int, n bigint, centres array<array<double>>, inertia double, silhouette double, is_best boolean"
    points = DistinctVectors.of(WineDataset.read(spark, data_dir).vectors())
    if points.n_distinct <= min(counts):
        return create_local_df(spark, [], schema)
    micro = MicroClusters.of(points, micro_clusters)
    models = fit_kmeans(
        points, micro, sorted(k for k in counts if k < len(micro.sizes))
    )

    labelled_df = materialize(
        points.frame.withColumns(
            {str(k): model.label("vector") for k, model in models.items()}
        )
    )
    scores = silhouette_scores(
        _build_labelings(labelled_df, [str(k) for k in models]), SWEEP_TOLERANCE
    )
    best_k = max(models, key=lambda k: scores[str(k)])
    rows = [
        (
            k,
            points.n_rows,
            model.centres.tolist(),
            model.inertia,
            scores[str(k)],
            k == best_k,
        )
        for k, model in models.items()
    ]
    return create_local_df(spark, rows, schema)


def wine_ward_hierarchy(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    counts: Sequence[int] = CLUSTER_COUNTS,
    micro_clusters: int = MICRO_CLUSTERS,
) -> DataFrame:
    """Return each wine's cluster at each nested cut of a Ward tree, and save the tree as ``merge_tree``."""
    wines = WineDataset.read(spark, data_dir)
    points = DistinctVectors.of(wines.vectors())
    if points.n_distinct < min(counts):
        return create_local_df(
            spark, [], "wine_id bigint, k int, cluster_no int, merge_distance double"
        )
    tree = WardTree.fit(MicroClusters.of(points, micro_clusters))
    _save_ward_model(tree, wines, Store.open(spark, out_dir))

    k_values = [k for k in counts if k <= len(tree.anchors)]
    vectors_df = repartition_small_scan(
        wines.vectors().select("wine_id", "vector"), "wine_id"
    )
    labels_df = vectors_df.select(
        "wine_id", tree.labels("vector", k_values).alias("labels")
    )
    return labels_df.select(
        "wine_id", posexplode_outer("labels").alias("cut", "cluster_no")
    ).select(
        "wine_id",
        lit(k_values)[col("cut")].alias("k"),
        "cluster_no",
        lit([tree.next_merge_distance(k) for k in k_values])[col("cut")].alias(
            "merge_distance"
        ),
    )


def cluster_wines(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    k: int = 3,
    micro_clusters: int = MICRO_CLUSTERS,
) -> DataFrame:
    """Assign k-means and Ward cluster labels to every wine.

    Also writes the labelled wines as CSV (``clustered_wines``), both models, ``missing_values``, and the two
    methods' ``quality`` and ``profiles``.
    """
    store = Store.open(spark, out_dir)
    wines = WineDataset.read(spark, data_dir)
    store.write("missing_values", missing_values(read_table(spark, data_dir, "wines")))
    points = DistinctVectors.of(wines.vectors())
    if not points.n_rows:
        return create_local_df(
            spark,
            [],
            "wine_id bigint, quality int, kmeans_cluster int, hierarchical_cluster int",
        )
    kmeans, tree = _fit_cluster_models(points, k, micro_clusters)
    labels_df = _assign_clusters(points, kmeans, tree)
    labelled_df = _join_cluster_labels(wines, labels_df)
    export_df = labelled_df.withColumnsRenamed(
        {method: f"{method}_cluster" for method in CLUSTERING_METHODS}
    )
    write_actions = [
        partial(store.write_csv, "clustered_wines", export_df),
        partial(
            store.write_parameters,
            "kmeans_model",
            asdict(kmeans) | {"scaler": asdict(wines.scaler)},
        ),
        partial(_save_ward_model, tree, wines, store),
        lambda: store.write("quality", _evaluate_clusters(labels_df)),
        lambda: store.write("profiles", _compute_cluster_profiles(labelled_df, wines)),
    ]
    run_concurrently(spark, write_actions)
    return export_df.select(
        "wine_id", "quality", *(f"{method}_cluster" for method in CLUSTERING_METHODS)
    )


def compare_wine_clusterings(
    spark: SparkSession, data_dir: str, k: int = 3, micro_clusters: int = MICRO_CLUSTERS
) -> DataFrame:
    """Compare k-means and Ward clustering by silhouette score and Davies-Bouldin index."""
    points = DistinctVectors.of(WineDataset.read(spark, data_dir).vectors())
    if not points.n_rows:
        return create_local_df(
            spark,
            [],
            "method string, n_clusters int, silhouette double, davies_bouldin double",
        )
    return _evaluate_clusters(
        _assign_clusters(points, *_fit_cluster_models(points, k, micro_clusters))
    )


def wine_cluster_profiles(
    spark: SparkSession, data_dir: str, k: int = 3, micro_clusters: int = MICRO_CLUSTERS
) -> DataFrame:
    """Return the size, share, mean quality and centroid (in original units) of each k-means and Ward cluster."""
    wines = WineDataset.read(spark, data_dir)
    points = DistinctVectors.of(wines.vectors())
    if not points.n_rows:
        return _compute_cluster_profiles(
            wines.rows.withColumns(dict.fromkeys(CLUSTERING_METHODS, lit(0))), wines
        )
    return _compute_cluster_profiles(
        _join_cluster_labels(
            wines,
            _assign_clusters(points, *_fit_cluster_models(points, k, micro_clusters)),
        ),
        wines,
    )


def _fit_cluster_models(
    points: DistinctVectors, k: int, micro_clusters: int
) -> tuple[KMeans, WardTree]:
    micro = MicroClusters.of(points, micro_clusters)
    k = min(k, len(micro.sizes))
    return fit_kmeans(points, micro, [k], LABEL_TOLERANCE)[k], WardTree.fit(micro)


def _assign_clusters(
    points: DistinctVectors, kmeans: KMeans, tree: WardTree
) -> DataFrame:
    """Label the distinct vectors with both models and materialize the result for downstream reuse."""
    ward_label = tree.labels("vector", [len(kmeans.centres)])[0]
    return materialize(
        points.frame.withColumns(
            {"kmeans": kmeans.label("vector"), "hierarchical": ward_label}
        )
    )


def _join_cluster_labels(wines: WineDataset, labels_df: DataFrame) -> DataFrame:
    return join_by_vector(
        wines.vectors().drop("id"), labels_df.select("vector", *CLUSTERING_METHODS)
    )


def _build_labelings(labelled_df: DataFrame, label_columns: Sequence[str]) -> Labelings:
    unpivoted_df = unpivot_columns(
        labelled_df,
        {name: col(name) for name in label_columns},
        ["id", "vector", "weight"],
        "labeling",
    )
    return Labelings.of(
        unpivoted_df.withColumnRenamed("value", "cluster"), len(MEASURES)
    )


def _evaluate_clusters(labels_df: DataFrame) -> DataFrame:
    labelings = _build_labelings(labels_df, CLUSTERING_METHODS)
    silhouette_df = create_local_df(
        labels_df.sparkSession,
        silhouette_scores(labelings).items(),
        "method string, silhouette double",
    )
    davies_bouldin_df = (
        davies_bouldin(labelings)
        .groupBy(col("labeling").alias("method"), "davies_bouldin")
        .count()
    )
    n_clusters = col("count").cast("int").alias("n_clusters")
    return silhouette_df.join(davies_bouldin_df, "method").select(
        "method", n_clusters, "silhouette", "davies_bouldin"
    )


def _compute_cluster_profiles(labelled_df: DataFrame, wines: WineDataset) -> DataFrame:
    def compute_profiles(method: str) -> DataFrame:
        clustered_df = labelled_df.withColumnRenamed(method, "cluster")
        profiles_df = cluster_profiles(
            clustered_df,
            "cluster",
            wines.scaler,
            [avg("quality").alias("mean_quality")],
        )
        return profiles_df.select(lit(method).alias("method"), "*")

    return union_all(map(compute_profiles, CLUSTERING_METHODS))


def _save_ward_model(tree: WardTree, wines: WineDataset, store: Store) -> None:
    store.write("merge_tree", tree.as_table(store.spark))
    store.write_parameters(
        "ward_model", asdict(tree) | {"scaler": asdict(wines.scaler)}
    )
