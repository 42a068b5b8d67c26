"""k-nearest neighbors (k-NN) regression and classification."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col

from fieldlens.functions.values import indicator
from fieldlens.operators.neighbors import EUCLIDEAN, Metric, find_nearest_neighbors
from fieldlens.operators.scaling import Scaler

NEIGHBORS = 5


def knn_regress(
    train_df: DataFrame,
    query_df: DataFrame,
    features: Sequence[str],
    k: int = NEIGHBORS,
    scaler: Scaler | None = None,
) -> DataFrame:
    """Return ``predicted`` (mean ``label`` of the ``k`` nearest neighbors) and ``farthest_distance`` per query ``id``.

    If ``scaler`` is given, pass unscaled features; rows that are equidistant in the original units then tie exactly.
    """
    vector_cols = [array(*features).alias("vector")]
    metric = EUCLIDEAN
    if scaler:
        z_scores = array(*(scaler.z_score(name, col(name)) for name in features))
        vector_cols = [
            z_scores.alias("vector"),
            array(*features).cast("array<double>").alias("raw"),
        ]
        metric = Metric([scaler.deviations[name] for name in features])
    knn_df = find_nearest_neighbors(
        query_df.select("id", *vector_cols),
        train_df.select("id", *vector_cols, "label"),
        k,
        metric=metric,
    )
    return knn_df.groupBy("id").agg(
        avg("label").alias("predicted"), F.max("distance").alias("farthest_distance")
    )


def knn_classify(
    train_df: DataFrame,
    query_df: DataFrame,
    features: Sequence[str],
    k: int = NEIGHBORS,
    scaler: Scaler | None = None,
) -> DataFrame:
    """Return ``probability`` (fraction of neighbors with ``label`` 1) and the majority class per query ``id``."""
    probability = col("predicted")
    votes_df = knn_regress(train_df, query_df, features, k, scaler)
    return votes_df.select(
        "id",
        probability.alias("probability"),
        indicator(probability > 0.5).alias("predicted"),
    )
