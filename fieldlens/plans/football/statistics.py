"""Profiles, correlations and significance tests over deduplicated matches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, lit

from fieldlens.operators.correlation import (
    compute_correlation_matrix,
    compute_target_correlations,
)
from fieldlens.operators.encoding import (
    apply_label_encoding,
    add_group_means,
    fit_label_encoding,
)
from fieldlens.operators.metrics import regression_metrics
from fieldlens.operators.profiling import numeric_profile
from fieldlens.operators.quantiles import compute_exact_quantiles
from fieldlens.operators.shaping import (
    create_names_df,
    get_numeric_columns,
    unpivot_columns,
)
from fieldlens.operators.significance import compare_samples
from fieldlens.plans.football.views import (
    CATEGORICAL_COLUMNS,
    SCORE_COLUMNS,
    load_table_rows,
    load_distinct_matches,
    goal_difference,
    total_goals,
)
from fieldlens.runtime import materialize


def match_numeric_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every numeric match column and total goals: null rate, moments and exact quantiles."""
    numeric_columns = get_numeric_columns(
        load_table_rows(spark, data_dir, "cup_matches")
    )
    return numeric_profile(
        load_distinct_matches(spark, data_dir, *numeric_columns).select(
            *numeric_columns, total_goals()
        )
    ).drop("std_dev")


def attendance_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation matrix of scores, goal metrics and attendance for matches with non-null attendance."""
    matches_df = load_distinct_matches(
        spark, data_dir, *SCORE_COLUMNS, "attendance"
    ).filter("attendance IS NOT NULL")
    metrics_df = matches_df.select(
        *SCORE_COLUMNS, total_goals(), goal_difference(), "attendance"
    )
    return compute_correlation_matrix(metrics_df, metrics_df.columns)


def goal_target_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the numeric and label-encoded match features by their correlation with total goals."""
    features = [*SCORE_COLUMNS, "attendance", *CATEGORICAL_COLUMNS]
    matches_df = load_table_rows(spark, data_dir, "cup_matches")
    encoded_df = apply_label_encoding(
        matches_df,
        materialize(fit_label_encoding(matches_df, CATEGORICAL_COLUMNS)),
        CATEGORICAL_COLUMNS,
        unseen=None,
        suffix="",
    )
    return compute_target_correlations(
        encoded_df.select("match_id", *features, total_goals()).distinct(),
        features,
        "total_goals",
    )


def home_away_goal_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test whether home and away scores differ, treating them as independent samples."""
    scores_df = unpivot_columns(
        load_distinct_matches(spark, data_dir, *SCORE_COLUMNS),
        {name: col(name) for name in SCORE_COLUMNS},
    )
    return compare_samples(scores_df, "value", col("column_name") == "home_team_score")


def attendance_goal_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test whether total goals differ between matches with above-median attendance and the rest."""
    matches_df = load_distinct_matches(spark, data_dir, *SCORE_COLUMNS, "attendance")
    counts_df = materialize(matches_df.groupBy("attendance", total_goals()).count())
    median = lit(
        compute_exact_quantiles(
            counts_df, "attendance", {"median": 0.5}, copies="count"
        ).first()[0]
    ).cast("double")
    result_df = compare_samples(
        counts_df, "total_goals", col("attendance") > median, copies="count"
    )
    return result_df.select(median.alias("median_attendance"), "*")


def goal_baseline_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the overall, season and home-team means as baseline predictors of total goals."""
    matches_df = load_distinct_matches(
        spark, data_dir, "season", "home_team", *SCORE_COLUMNS
    )
    goals_df = materialize(
        matches_df.select("season", "home_team", total_goals()).dropna()
    )
    group_means = {
        f"{key}_mean": (key, "total_goals") for key in ("season", "home_team")
    }
    overall_mean = goals_df.select(avg("total_goals")).scalar()
    predictions_df = add_group_means(goals_df, group_means, goals_df).withColumn(
        "overall_mean", overall_mean
    )

    model_names = ("overall_mean", *group_means)
    unpivoted_df = unpivot_columns(
        predictions_df,
        {name: col(name) for name in model_names},
        ["total_goals"],
        "model",
    )
    metrics_df = regression_metrics(unpivoted_df, "total_goals", "value", ["model"])
    return (
        create_names_df(spark, "model", model_names)
        .join(metrics_df, "model", "left")
        .fillna(0, ["n", "n_zero"])
    )
