"""Diagnosis classifiers trained on all six lab measures."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import asdict
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, when

from fieldlens.models.classifiers import (
    SVM_LANDMARKS,
    TrainingSet,
    KernelSvm,
    LogisticClassifier,
)
from fieldlens.models.comparison import compare_classifiers
from fieldlens.models.knn import knn_classify
from fieldlens.operators.scaling import Scaler
from fieldlens.operators.splitting import train_test_split
from fieldlens.plans.lab.samples import (
    DIAGNOSES,
    MEASURES,
    load_complete_samples,
    unpivot_measures,
)
from fieldlens.runtime import repartition_small_scan
from fieldlens.sources.store import Store
from fieldlens.sources.tables import read_table


def standardize_lab_samples(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Z-score and inverse-transform all samples, fitting on the labeled ones. The parameters are saved as ``scaler``."""
    samples_df = read_table(spark, data_dir, "lab_samples")
    scaler = Scaler.fit(samples_df.filter("target IS NOT NULL"), MEASURES)
    Store.open(spark, out_dir).write_parameters("scaler", asdict(scaler))
    restored_value = coalesce(
        *(
            when(col("measure") == name, scaler.restore(name, col("value")))
            for name in MEASURES
        )
    )
    z_scores_df = unpivot_measures(scaler.transform(samples_df))
    return z_scores_df.select(
        "sample_id",
        "measure",
        col("value").alias("z_score"),
        restored_value.alias("restored"),
    )


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the labeled samples 80/20 into train and test sets, stratified by class."""
    labeled_df = (
        read_table(spark, data_dir, "lab_samples")
        .select("sample_id", "target")
        .filter("target IS NOT NULL")
    )
    return train_test_split(labeled_df, "sample_id", stratify="target").rows


def logistic_diagnosis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each complete sample's probability of a positive diagnosis using regularized logistic regression."""
    return _predict_diagnoses(
        spark,
        data_dir,
        LogisticClassifier.fit,
        {"probability": "double", "predicted": "int"},
    )


def kernel_svm_diagnosis(
    spark: SparkSession, data_dir: str, landmarks: int = SVM_LANDMARKS
) -> DataFrame:
    """Classify each complete sample with a kernel SVM, returning its margin and a calibrated probability.

    The model is fitted on all labeled samples. More ``landmarks`` approximate the decision boundary more closely.
    """
    fit_fn = partial(KernelSvm.fit, landmarks=landmarks)
    return _predict_diagnoses(
        spark,
        data_dir,
        fit_fn,
        {"margin": "double", "probability": "double", "predicted": "int"},
    )


def knn_diagnosis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify the unlabeled samples by majority vote of their five nearest labeled neighbors."""
    samples_df = load_complete_samples(spark, data_dir)
    train_df = samples_df.filter(col("label").isin(*DIAGNOSES))
    predictions_df = knn_classify(
        train_df,
        samples_df.filter("label IS NULL"),
        MEASURES,
        scaler=Scaler.fit(train_df, MEASURES),
    )
    return predictions_df.withColumnRenamed("id", "sample_id")


def compare_lab_classifiers(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compare three diagnosis classifiers on a 20% holdout set."""
    labeled_df = load_complete_samples(spark, data_dir).filter(
        col("label").isin(*DIAGNOSES)
    )
    return compare_classifiers(
        train_test_split(labeled_df, "id", stratify="label"),
        MEASURES,
        Store.open(spark, out_dir),
    )


def _standardize_samples(samples_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return all samples and the labeled subset, both standardized by a scaler fitted on the labeled subset."""
    train_df = samples_df.filter(col("label").isin(*DIAGNOSES))
    scaler = Scaler.fit(train_df, MEASURES)
    return scaler.transform(samples_df), scaler.transform(train_df)


def _predict_diagnoses(
    spark: SparkSession,
    data_dir: str,
    fit_fn: Callable[[TrainingSet], LogisticClassifier | KernelSvm],
    output_schema: dict[str, str],
) -> DataFrame:
    samples_df, train_df = _standardize_samples(load_complete_samples(spark, data_dir))
    training_set = TrainingSet.of(repartition_small_scan(train_df, "id"), MEASURES)
    if training_set.has_both_classes:
        predictions_df = fit_fn(training_set).predict(samples_df)
    else:
        predictions_df = samples_df.limit(0).withColumns(
            {name: lit(None).cast(dtype) for name, dtype in output_schema.items()}
        )
    return predictions_df.select(
        col("id").alias("sample_id"), col("label").alias("target"), *output_schema
    )
