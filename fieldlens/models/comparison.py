"""Train several models on the same train/test split and compare them on the test set.

The split must have ``id``, ``label`` and ``is_test`` columns, plus feature columns with no missing values.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict, replace
from functools import cache, partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from fieldlens.models.classifiers import TrainingSet, KernelSvm, LogisticClassifier
from fieldlens.models.knn import NEIGHBORS, knn_classify, knn_regress
from fieldlens.models.linear import LINEAR_FITS, LinearModel
from fieldlens.models.moments import Moments
from fieldlens.operators.features import FeaturePreprocessor
from fieldlens.operators.joins import union_all
from fieldlens.operators.metrics import (
    classification_metrics,
    rank_scores,
    regression_metrics,
    residual,
    roc_auc,
    roc_curve,
)
from fieldlens.operators.profiling import (
    compute_histograms,
    missing_values,
    numeric_profile,
    table_shape,
    text_profile,
    value_counts,
)
from fieldlens.operators.scaling import Scaler
from fieldlens.operators.shaping import get_string_columns
from fieldlens.operators.splitting import Split, train_test_split
from fieldlens.runtime import (
    materialize,
    materialize_repartitioned,
    run_concurrently,
    create_local_df,
)
from fieldlens.sources.store import Store

RESIDUAL_BINS = 20

log = logging.getLogger(__name__)


def compare_classifiers(
    split: Split, features: Sequence[str], store: Store
) -> DataFrame:
    """Return test-set metrics for logistic regression, k-NN and a kernel SVM.

    Features are standardized using training-set statistics. Writes ``class_balance`` and ``roc_curves`` to ``store``.
    """
    df = materialize_repartitioned(
        split.rows.select("id", *features, "label", "is_test"), "id"
    )
    df = Scaler.fit(df.filter("NOT is_test"), features).transform(df)
    train_set = TrainingSet.of(df.filter("NOT is_test"), features)
    test_df = df.filter("is_test")

    def fit_and_predict(
        classifier_cls: type[LogisticClassifier | KernelSvm],
    ) -> DataFrame:
        if train_set.has_both_classes:
            return classifier_cls.fit(train_set).predict(test_df)
        only_class = lit(int(train_set.positives > 0))
        return test_df.withColumns(
            {"probability": only_class.cast("double"), "predicted": only_class}
        )

    models = {
        "logistic": partial(fit_and_predict, LogisticClassifier),
        "knn": lambda: knn_classify(train_set.rows, test_df, features).join(
            test_df, "id"
        ),
        "svm": partial(fit_and_predict, KernelSvm),
    }
    predictions = _predict_all(
        models, test_df, {"probability": "double", "predicted": "int"}, store
    )
    ranked_df = rank_scores(predictions, "label", "probability", ["model"])
    store.write_all(
        {
            "class_balance": value_counts(df, "label"),
            "roc_curves": roc_curve(ranked_df, ["model"]),
        }
    )

    auc_df = roc_auc(ranked_df, ["model"])
    metrics = classification_metrics(predictions, "label", "predicted", ["model"]).join(
        auc_df, "model"
    )
    return metrics.select("model", *_split_size_columns(split), *metrics.columns[1:])


def compare_table_regressors(
    df: DataFrame, key: str, target: str, store: Store
) -> DataFrame:
    """Profile a flat table, preprocess it and run :func:`compare_regressors`.

    All columns other than ``key`` and ``target`` are used as features.
    """
    non_key_df = df.drop(key)
    profilers = {
        "size": table_shape,
        "numbers": numeric_profile,
        "missing_values": missing_values,
    }
    if get_string_columns(non_key_df):
        profilers["text"] = text_profile

    def write_profile(name: str) -> None:
        store.write(f"input_profile/{name}", profilers[name](non_key_df))

    setup = [
        partial(FeaturePreprocessor.fit, df, key, target),
        partial(train_test_split, df, key),
    ]
    preprocessor, split, *_ = run_concurrently(
        store.spark, [*setup, *(partial(write_profile, name) for name in profilers)]
    )
    features_df = preprocessor.transform(split.rows).withColumnsRenamed(
        {key: "id", target: "label"}
    )
    steps = [
        partial(
            compare_regressors,
            replace(split, rows=features_df),
            preprocessor.features,
            store,
        ),
        partial(preprocessor.save, store.child("best_model/preparation")),
    ]
    return run_concurrently(store.spark, steps)[0]


def predict_with_best(df: DataFrame, key: str, store: Store) -> DataFrame:
    """Return ``(key, predicted)`` for new rows, using the best model saved by :func:`compare_table_regressors`."""
    params = store.read_parameters("best_model/parameters")
    features_df = (
        FeaturePreprocessor.load(store.child("best_model/preparation"))
        .transform(df)
        .withColumnRenamed(key, "id")
    )
    if params["model"] == "knn":
        scored_df = knn_regress(
            store.read("best_model/training_rows"),
            features_df,
            params["features"],
            params["neighbors"],
        )
    else:
        scored_df = features_df.withColumn(
            "predicted",
            LinearModel(params["weights"], params["intercept"]).apply(
                params["features"]
            ),
        )
    return scored_df.select(col("id").alias(key), "predicted")


def compare_regressors(
    split: Split, features: Sequence[str], store: Store
) -> DataFrame:
    """Return test-set metrics for four linear models and k-NN; ``is_best`` flags the highest R squared.

    Features must be standardized. Writes the best model to ``store`` as ``best_model``, along with its
    ``predictions`` and ``residual_histogram``.
    """
    df = materialize(
        split.rows.select("id", *features, col("label").cast("double"), "is_test")
    )
    train_df = df.filter("NOT is_test").drop("is_test")
    test_df = df.filter("is_test")
    moments = Moments.of(train_df, [*features, "label"])

    @cache
    def fit_linear(name: str) -> LinearModel:
        return LINEAR_FITS[name](moments)

    def predict_linear(name: str) -> DataFrame:
        return test_df.withColumn("predicted", fit_linear(name).apply(features))

    models = {name: partial(predict_linear, name) for name in LINEAR_FITS}
    models["knn"] = lambda: knn_regress(train_df, test_df, features).join(test_df, "id")
    predictions = _predict_all(models, test_df, {"predicted": "double"}, store)
    metrics = regression_metrics(predictions, "label", "predicted", ["model"]).drop(
        "n", "n_zero"
    )
    scores = sorted(metrics.collect(), key=lambda row: list(models).index(row.model))
    best = (
        max(scores, key=lambda row: -row.mse if row.r2 is None else row.r2).model
        if scores
        else None
    )

    residuals = predictions.filter(col("model") == best).select(
        "*", residual(col("label"), col("predicted"))
    )
    outputs = {
        "predictions": residuals,
        "residual_histogram": compute_histograms(
            residuals, {"residual": RESIDUAL_BINS}
        ),
    }
    if best == "knn":
        outputs["best_model/training_rows"] = train_df
    store.write_all(outputs)
    if best:
        params = {"neighbors": NEIGHBORS} if best == "knn" else asdict(fit_linear(best))
        store.write_parameters(
            "best_model/parameters",
            {"model": best, "features": list(features), **params},
        )

    scores_df = create_local_df(store.spark, scores, metrics.schema)
    return scores_df.select(
        "model",
        *_split_size_columns(split),
        *metrics.columns[1:],
        (col("model") == best).alias("is_best"),
    )


def _predict_all(
    models: Mapping[str, Callable[[], DataFrame]],
    test_df: DataFrame,
    output_types: Mapping[str, str],
    store: Store,
) -> DataFrame:
    """Run all models concurrently and union their predictions. Failures are recorded in ``failed_models``."""
    failures = []

    def try_predict(name: str) -> DataFrame:
        try:
            return materialize(
                models[name]().select(
                    lit(name).alias("model"), "id", "label", *output_types
                )
            )
        except Exception as error:
            log.exception("model %s failed and is left out of the comparison", name)
            failures.append((name, str(error)))
            null_columns = [
                lit(None).cast(dtype).alias(column)
                for column, dtype in output_types.items()
            ]
            return test_df.limit(0).select(
                lit(name).alias("model"), "id", "label", *null_columns
            )

    predictions = union_all(
        run_concurrently(store.spark, [partial(try_predict, name) for name in models])
    )
    store.write(
        "failed_models",
        create_local_df(store.spark, failures, "model string, error string"),
    )
    if len(failures) == len(models):
        raise RuntimeError(f"every model failed; see {store.path('failed_models')}")
    return predictions


def _split_size_columns(split: Split) -> list[Column]:
    return [
        lit(split.n_train).cast("bigint").alias("n_train"),
        lit(split.n_test).cast("bigint").alias("n_test"),
    ]
