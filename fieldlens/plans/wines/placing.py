"""Out-of-sample projection and cluster assignment of ungraded wines, using models trained on graded wines.

Each job fits and saves its models only if they are missing from ``out_dir``, and always reloads them for inference.
"""

from __future__ import annotations

from dataclasses import asdict
from functools import partial

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array

from fieldlens.models.clustering import KMeans, MicroClusters, fit_kmeans
from fieldlens.models.kernels import KernelMap
from fieldlens.models.layout import project_onto_layout
from fieldlens.models.projection import Projection, discriminant_axes, kernel_components
from fieldlens.operators.scaling import Scaler
from fieldlens.operators.shaping import unpivot_columns
from fieldlens.operators.vectors import (
    DistinctVectors,
    join_by_vector,
    fingerprint,
    map_vectors,
)
from fieldlens.plans.wines.clusters import LABEL_TOLERANCE
from fieldlens.plans.wines.maps import GRAPH_NEIGHBORS, GRAPH_SEARCH_REACH, lay_out
from fieldlens.plans.wines.measures import MEASURES, WineDataset
from fieldlens.runtime import run_concurrently, create_local_df
from fieldlens.sources.store import Store


def place_new_wines(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, k: int = 3
) -> DataFrame:
    """Return each wine's k-means cluster and its coordinates in five kernel PCA projections and the LDA projection.

    The scaler, the projections and the k-means model are saved together as ``wine_models``.
    """
    store = Store.open(spark, out_dir)
    if not store.has("wine_models"):
        training_data = WineDataset.read(spark, data_dir, tasted_only=True)
        points = DistinctVectors.of(training_data.vectors())
        if not points.n_rows:
            schema = "wine_id bigint, projection string, is_new boolean, x double, y double, kmeans_cluster int"
            return create_local_df(spark, [], schema)
        store.write_parameters("wine_models", _fit_models(training_data, points, k))

    model_params = store.read_parameters("wine_models")
    wines = WineDataset.read(spark, data_dir, scaler=Scaler(**model_params["scaler"]))
    kernel_models = [KernelMap(**params) for params in model_params["kernels"]]
    lda = Projection(**model_params["discriminant"])
    projection_col = map_vectors(
        "vector",
        lambda batch: np.hstack([model(batch) for model in kernel_models]),
        "array<double>",
    )
    cluster_col = KMeans(**model_params["kmeans"]).label("vector")
    # Score each distinct vector once and join back, so duplicates get identical results.
    results_df = DistinctVectors.of(wines.vectors()).frame.select(
        "vector", projection_col.alias("xy"), cluster_col.alias("kmeans_cluster")
    )
    scored_df = wines.scaler.transform(join_by_vector(wines.vectors(), results_df))

    coordinate_cols = {
        model.kernel: F.slice("xy", 2 * i + 1, 2)
        for i, model in enumerate(kernel_models)
    }
    coordinate_cols["discriminant"] = array(
        *(lda.coordinate(axis, MEASURES) for axis in range(2))
    )
    unpivoted_df = unpivot_columns(
        scored_df,
        coordinate_cols,
        ["wine_id", "quality", "kmeans_cluster"],
        "projection",
    )
    return unpivoted_df.selectExpr(
        "wine_id",
        "projection",
        "quality IS NULL AS is_new",
        "value[0] AS x",
        "value[1] AS y",
        "kmeans_cluster",
    )


def extend_wine_layout(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Project every wine into the graded wines' embedding, near its nearest neighbours, without refitting it.

    The embedding is saved as ``wine_map`` and its scaler as ``wine_map_scaler``.
    """
    store = Store.open(spark, out_dir)
    if not store.has("wine_map_scaler"):
        training_data = WineDataset.read(spark, data_dir, tasted_only=True)
        points = DistinctVectors.of(training_data.vectors())
        if not points.n_rows:
            return create_local_df(
                spark, [], "wine_id bigint, is_new boolean, x double, y double"
            )
        store.write("wine_map", lay_out(points))
        store.write_parameters("wine_map_scaler", asdict(training_data.scaler))

    layout_df = store.read("wine_map")
    vectors_df = WineDataset.read(
        spark, data_dir, scaler=Scaler(**store.read_parameters("wine_map_scaler"))
    ).vectors()
    reference_df, query_df = (
        df.withColumns(fingerprint())
        for df in (layout_df, DistinctVectors.of(vectors_df).frame)
    )
    new_positions_df = project_onto_layout(
        query_df.join(reference_df, list(fingerprint()), "left_anti"),
        layout_df,
        GRAPH_NEIGHBORS,
        GRAPH_SEARCH_REACH,
    )
    embedded_df = join_by_vector(
        vectors_df, layout_df.unionByName(new_positions_df).drop("id")
    )
    return embedded_df.selectExpr("wine_id", "quality IS NULL AS is_new", "x", "y")


def _fit_models(training_data: WineDataset, points: DistinctVectors, k: int) -> dict:
    def fit_kmeans_model() -> KMeans:
        micro = MicroClusters.of(points)
        n_clusters = min(k, len(micro.sizes))
        return fit_kmeans(points, micro, [n_clusters], LABEL_TOLERANCE)[n_clusters]

    fit_actions = [
        partial(kernel_components, points),
        partial(discriminant_axes, training_data.z_scores(), MEASURES, "quality"),
    ]
    kernel_models, lda, kmeans = run_concurrently(
        points.frame.sparkSession, [*fit_actions, fit_kmeans_model]
    )
    return {
        "scaler": asdict(training_data.scaler),
        "kernels": [asdict(model) for model in kernel_models.values()],
        "discriminant": asdict(lda or Projection([], [], [])),
        "kmeans": asdict(kmeans),
    }
