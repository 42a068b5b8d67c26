"""Distributions, group statistics and significance tests for salaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from fieldlens.operators.profiling import (
    compute_group_statistics,
    compute_histograms,
    numeric_profile,
)
from fieldlens.operators.significance import run_pairwise_welch_tests, run_pearson_tests
from fieldlens.plans.salaries.answers import (
    VALIDITY_CONDITIONS,
    load_valid_rows,
    nullify_invalid_values,
)
from fieldlens.sources.tables import read_table

SURVEY_BINS = {"salary": 20, "age": 15, "experience_years": 15}
ATTENDANCE_BINS = {"attendance": 50}


def salary_univariate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics for salary, age and experience, excluding invalid values per column."""
    profile = numeric_profile(
        read_table(spark, data_dir, "developers").select(nullify_invalid_values()),
        {"median": 0.5},
    )
    return profile.select(
        "column_name", "n", "mean", "median", "min_value", "max_value", "std_dev"
    )


def numeric_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute equal-width histograms of valid salaries, ages and years of experience, and of match attendance."""
    survey_histograms = compute_histograms(
        read_table(spark, data_dir, "developers").select(nullify_invalid_values()),
        SURVEY_BINS,
    )
    return survey_histograms.unionByName(
        compute_histograms(read_table(spark, data_dir, "cup_matches"), ATTENDANCE_BINS)
    )


def salary_group_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank programming languages and cities separately by mean salary."""
    stats_df = compute_group_statistics(
        load_valid_rows(spark, data_dir, *VALIDITY_CONDITIONS),
        ["programming_language", "city"],
        "salary",
    )
    renamed_df = stats_df.withColumnsRenamed(
        {"mean": "mean_salary", "std_dev": "std_salary"}
    )
    return renamed_df.select(
        "dimension",
        "category",
        col("rank").cast("int"),
        "n",
        "mean_salary",
        "std_salary",
    )


def salary_welch_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare mean salaries for each pair of programming languages using Welch's unequal-variance t-test."""
    results_df = run_pairwise_welch_tests(
        load_valid_rows(spark, data_dir, "salary"), "salary", "programming_language"
    )
    return results_df.withColumnsRenamed(
        {"group_a": "language_a", "group_b": "language_b"}
    )


def salary_correlation_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run Pearson correlation tests of experience, age and education level against salary."""
    return run_pearson_tests(
        read_table(spark, data_dir, "developers"),
        ["experience_years", "age", "education_code"],
        "salary",
    )
