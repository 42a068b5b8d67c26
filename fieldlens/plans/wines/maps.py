"""Two-dimensional projections of the wines, and the k-NN graph used for the neighbour embedding."""

from __future__ import annotations

from dataclasses import asdict
from functools import partial

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from fieldlens.models.layout import (
    MAX_POINT_MASSES,
    CONVERGENCE_TOLERANCE,
    TILE_ROWS,
    compute_neighbor_layout,
)
from fieldlens.models.moments import Moments
from fieldlens.models.projection import (
    KERNEL_LANDMARKS,
    discriminant_axes,
    kernel_components,
    fit_pca,
)
from fieldlens.operators.neighbors import find_nearest_neighbors
from fieldlens.operators.shaping import unpivot_columns
from fieldlens.operators.vectors import DistinctVectors, join_by_vector, map_vectors
from fieldlens.plans.wines.measures import MEASURES, WineDataset
from fieldlens.runtime import run_concurrently, create_local_df
from fieldlens.sources.store import Store

GRAPH_NEIGHBORS = 15
# The outer part of the search radius covers many cells but contains few of the true nearest neighbours.
GRAPH_SEARCH_REACH = 0.5


def wine_pca(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project the wines onto their first two principal components, with explained and unexplained variance ratios."""
    scaled_df = WineDataset.read(spark, data_dir).z_scores()
    projection = fit_pca(Moments.of(scaled_df, MEASURES))
    variance_ratios = projection.shares.tolist()
    return scaled_df.select(
        "wine_id",
        *(
            projection.coordinate(axis, MEASURES).alias(f"pc{axis + 1}")
            for axis in range(2)
        ),
        *(
            lit(ratio).alias(f"explained_{axis}")
            for axis, ratio in enumerate(variance_ratios, 1)
        ),
        lit(1 - sum(variance_ratios)).alias("lost_variance"),
    )


def wine_kernel_pca(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    landmarks: int = KERNEL_LANDMARKS,
) -> DataFrame:
    """Project the wines under each of five kernels. The fits are stored as ``projections/<kernel>``.

    The axes are fitted on all wines and spanned by this many ``landmarks``. More come closer to the exact axes.
    """
    wines = WineDataset.read(spark, data_dir)
    store = Store.open(spark, out_dir).child("projections")
    points = DistinctVectors.of(wines.vectors())
    if not points.n_rows:
        return create_local_df(
            spark, [], "wine_id bigint, kernel string, pc1 double, pc2 double"
        )
    models = kernel_components(points, n_landmarks=landmarks)
    scaler_params = {"scaler": asdict(wines.scaler)}
    run_concurrently(
        spark,
        [
            partial(store.write_parameters, kernel, asdict(model) | scaler_params)
            for kernel, model in models.items()
        ],
    )

    projection_col = map_vectors(
        "vector",
        lambda batch: np.hstack([model(batch) for model in models.values()]),
        "array<double>",
    )
    # Project each distinct vector once and join back, so duplicates get identical coordinates.
    coordinates_df = points.frame.select("vector", projection_col.alias("all_kernels"))
    projected_df = join_by_vector(wines.vectors(), coordinates_df)
    coordinate_cols = {
        kernel: F.slice("all_kernels", 2 * i + 1, 2) for i, kernel in enumerate(models)
    }
    unpivoted_df = unpivot_columns(projected_df, coordinate_cols, ["wine_id"], "kernel")
    return unpivoted_df.select(
        "wine_id", "kernel", col("value")[0].alias("pc1"), col("value")[1].alias("pc2")
    )


def wine_discriminant_axes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Project graded wines onto the first two linear discriminants of quality, and save the model as ``projection``."""
    wines = WineDataset.read(spark, data_dir, tasted_only=True)
    projection = discriminant_axes(wines.z_scores(), MEASURES, "quality")
    if projection is None:
        return create_local_df(
            spark, [], "wine_id bigint, quality int, ld1 double, ld2 double"
        )
    Store.open(spark, out_dir).write_parameters(
        "projection", asdict(projection) | {"scaler": asdict(wines.scaler)}
    )
    coordinate_cols = [
        projection.coordinate(axis, MEASURES).alias(f"ld{axis + 1}")
        for axis in range(2)
    ]
    return wines.z_scores().select("wine_id", "quality", *coordinate_cols)


def wine_neighbor_graph(
    spark: SparkSession, data_dir: str, reach: float = GRAPH_SEARCH_REACH
) -> DataFrame:
    """Find each wine's 15 nearest neighbours, excluding itself. The search is approximate unless ``reach`` is 1."""
    vectors_df = WineDataset.read(spark, data_dir).vectors().select("id", "vector")
    return _build_knn_graph(vectors_df, reach).withColumnRenamed("id", "wine_id")


def wine_neighbor_embedding(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    reach: float = GRAPH_SEARCH_REACH,
    tolerance: float = CONVERGENCE_TOLERANCE,
    tile_rows: int = TILE_ROWS,
    masses: int = MAX_POINT_MASSES,
) -> DataFrame:
    """Compute a neighbour-preserving 2D embedding of the wines and save it as ``layout``.

    A ``reach`` of 1 uses the exact k-NN graph. Optimisation stops once the relative improvement over 30 epochs falls
    below ``tolerance``. Each task updates at most roughly ``tile_rows`` wines, and approximates the repulsion from
    all other wines with about ``masses`` point masses.
    """
    vectors_df = (
        WineDataset.read(spark, data_dir)
        .vectors()
        .select("id", "wine_id", "quality", "vector")
    )
    points = DistinctVectors.of(vectors_df)
    if not points.n_rows:
        return create_local_df(
            spark, [], "wine_id bigint, quality int, x double, y double"
        )
    positions_df = lay_out(
        points, reach, tolerance=tolerance, tile_rows=tile_rows, masses=masses
    )
    layout_df = join_by_vector(vectors_df, positions_df.drop("id"))
    return Store.open(spark, out_dir).write(
        "layout", layout_df.select("wine_id", "quality", "x", "y")
    )


def lay_out(
    points: DistinctVectors, reach: float = GRAPH_SEARCH_REACH, **layout_options: float
) -> DataFrame:
    """Embed the distinct vectors in 2D and return ``(id, vector, x, y)``. ``points`` must not be empty."""
    distinct_df = points.frame.select("id", "vector")
    return distinct_df.join(
        compute_neighbor_layout(
            points, _build_knn_graph(distinct_df, reach), **layout_options
        ),
        "id",
    )


def _build_knn_graph(vectors_df: DataFrame, reach: float) -> DataFrame:
    return find_nearest_neighbors(
        vectors_df, vectors_df, GRAPH_NEIGHBORS, exclude_self=True, reach=reach
    )
