"""Wine quality grades: summary statistics, regression models and class separation metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from fieldlens.models.cluster_quality import (
    SILHOUETTE_TOLERANCE,
    Labelings,
    cluster_profiles,
    davies_bouldin,
    silhouette_scores,
)
from fieldlens.models.knn import knn_regress
from fieldlens.models.linear import LINEAR_FITS
from fieldlens.models.moments import Moments
from fieldlens.operators.cleaning import filter_complete_rows
from fieldlens.operators.profiling import (
    QUARTILES,
    approximate_numeric_profile,
    numeric_profile,
)
from fieldlens.operators.scaling import Scaler
from fieldlens.operators.vectors import DistinctVectors
from fieldlens.plans.wines.measures import MEASURES, WineDataset
from fieldlens.runtime import create_local_df
from fieldlens.sources.tables import read_table

SUMMARY_COLUMNS = (
    "column_name",
    "n",
    "mean",
    "std_dev",
    "min_value",
    *QUARTILES,
    "max_value",
)


def wine_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics with exact quartiles for every feature and for quality."""
    return numeric_profile(
        read_table(spark, data_dir, "wines").drop("wine_id"), QUARTILES
    ).select(*SUMMARY_COLUMNS)


def approximate_wine_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact moments and approximate quartiles for every feature and for quality in a single scan."""
    return approximate_numeric_profile(
        read_table(spark, data_dir, "wines").drop("wine_id")
    ).select(*SUMMARY_COLUMNS)


def least_squares_and_ridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the coefficients of OLS and ridge regressions of quality on the standardised features."""
    return _compute_coefficients(spark, data_dir, "linear", "ridge")


def lasso_and_elastic_net(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lasso and elastic net coefficients for quality. Dropped features have a coefficient of 0."""
    return _compute_coefficients(spark, data_dir, "lasso", "elastic_net")


def knn_wine_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each ungraded wine's quality as the mean of its five nearest graded neighbours."""
    wines_df = filter_complete_rows(read_table(spark, data_dir, "wines"), MEASURES)
    wines_df = wines_df.withColumnsRenamed({"wine_id": "id", "quality": "label"})
    train_df = wines_df.filter("label IS NOT NULL")
    predictions_df = knn_regress(
        train_df,
        wines_df.filter("label IS NULL"),
        MEASURES,
        scaler=Scaler.fit(train_df, MEASURES),
    )
    return predictions_df.toDF("wine_id", "predicted_quality", "farthest_distance")


def grade_silhouette(
    spark: SparkSession, data_dir: str, tolerance: float = SILHOUETTE_TOLERANCE
) -> DataFrame:
    """Compute the mean silhouette score to within ``tolerance``, treating quality grades as clusters."""
    vectors_df = WineDataset.read(spark, data_dir, tasted_only=True).vectors()
    labelings = _build_grade_labelings(
        DistinctVectors.of(vectors_df, by=["quality"]).frame
    )
    size = labelings.sizes.get("quality")
    result = (
        (size.n, size.n_clusters, silhouette_scores(labelings, tolerance)["quality"])
        if size
        else (0, 0, None)
    )
    return create_local_df(
        spark, [result], "n bigint, n_clusters int, silhouette double"
    )


def grade_davies_bouldin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Davies-Bouldin index over quality grades, and report which grade each one overlaps most."""
    vectors_df = WineDataset.read(spark, data_dir, tasted_only=True).vectors()
    davies_bouldin_df = davies_bouldin(
        _build_grade_labelings(vectors_df.withColumn("weight", lit(1)))
    ).drop("labeling")
    return davies_bouldin_df.withColumnsRenamed(
        {"cluster": "quality", "worst_cluster": "worst_quality"}
    )


def grade_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size, share and feature means of each quality grade."""
    wines = WineDataset.read(spark, data_dir, tasted_only=True)
    profiles_df = cluster_profiles(wines.rows, "quality", wines.scaler)
    return profiles_df.select(
        "quality", "measure", "n", "group_share", "centre", "centre_z"
    )


def _compute_coefficients(
    spark: SparkSession, data_dir: str, *model_names: str
) -> DataFrame:
    moments = Moments.of(
        WineDataset.read(spark, data_dir, tasted_only=True).z_scores(),
        [*MEASURES, "quality"],
    )
    models = {name: LINEAR_FITS[name](moments) for name in model_names if moments.n}
    rows = [
        (name, term, coefficient, model.objective)
        for name, model in models.items()
        for term, coefficient in zip(
            [*MEASURES, "intercept"], [*model.weights, model.intercept], strict=True
        )
    ]
    return create_local_df(
        spark, rows, "model string, term string, coefficient double, objective double"
    )


def _build_grade_labelings(points_df: DataFrame) -> Labelings:
    return Labelings.of(
        points_df.withColumns({"labeling": lit("quality"), "cluster": col("quality")}),
        len(MEASURES),
    )
