"""Univariate analysis of each lab measure: distribution per diagnosis and performance as a diagnostic marker."""

from __future__ import annotations

from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from fieldlens.operators.metrics import median_cut_metrics, rank_scores, roc_curve
from fieldlens.operators.normality import RELIABLE_SAMPLE_SIZE_RANGE, shapiro_wilk
from fieldlens.operators.shaping import create_names_df
from fieldlens.operators.significance import compare_samples
from fieldlens.plans.lab.samples import DIAGNOSES, MEASURES, load_labeled_readings
from fieldlens.runtime import create_local_df


def lab_normality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a Shapiro-Wilk normality test for each measure and diagnosis, without subsampling."""
    groups_df = create_local_df(
        spark, product(MEASURES, DIAGNOSES), "measure string, target int"
    )
    results_df = shapiro_wilk(
        load_labeled_readings(spark, data_dir), "value", groups_df.columns
    )
    all_results_df = groups_df.join(results_df, groups_df.columns, "left").fillna(
        0, ["n"]
    )
    return all_results_df.withColumn(
        "p_reliable", col("n").between(*RELIABLE_SAMPLE_SIZE_RANGE)
    )


def lab_group_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test each measure for a difference between positive (a) and negative (b) samples."""
    measures_df = create_names_df(spark, "measure", MEASURES)
    return compare_samples(
        load_labeled_readings(spark, data_dir), "value", col("target") == 1, measures_df
    )


def marker_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each measure as a binary classifier that predicts positive above the measure's median."""
    return median_cut_metrics(_rank_readings(spark, data_dir), ["measure"])


def marker_roc_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the full ROC curve for each measure, with one point per distinct value."""
    return roc_curve(_rank_readings(spark, data_dir), ["measure"])


def _rank_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return rank_scores(
        load_labeled_readings(spark, data_dir), "target", "value", ["measure"]
    )
