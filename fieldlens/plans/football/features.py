"""Feature tables built from the matches."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from fieldlens.functions.values import all_not_null, indicator
from fieldlens.operators.encoding import (
    apply_label_encoding,
    add_group_means,
    fit_label_encoding,
)
from fieldlens.plans.football.views import (
    CATEGORICAL_COLUMNS,
    SCORE_COLUMNS,
    load_table_rows,
    load_distinct_matches,
    goal_difference,
    home_win,
    total_goals,
)
from fieldlens.runtime import materialize
from fieldlens.sources.store import Store

CODE_FEATURES = tuple(f"{name}_code" for name in CATEGORICAL_COLUMNS)
SCORE_FEATURES = (*SCORE_COLUMNS, "total_goals", "goal_difference")
TEAM_MEAN_COLUMNS = {
    "home_team": "home_team_avg_score",
    "away_team": "away_team_avg_score",
}


def is_complete() -> Column:
    """Return a predicate that is true when every input column of the attendance models is non-null."""
    return all_not_null([*CATEGORICAL_COLUMNS, *SCORE_COLUMNS])


def add_score_features(matches: DataFrame) -> DataFrame:
    """Add the sum and the absolute difference of the scores."""
    return matches.select("*", total_goals(), goal_difference())


def encode_matches(matches: DataFrame, codes: DataFrame) -> DataFrame:
    """Add the label-encoded categories and score features, using 0 for nulls and unseen categories."""
    return add_score_features(
        apply_label_encoding(matches, codes, CATEGORICAL_COLUMNS)
    ).fillna(0, SCORE_FEATURES)


def add_team_mean_scores(matches: DataFrame, train: DataFrame) -> DataFrame:
    """Add the home team's mean home score and the away team's mean away score, both computed from ``train``."""
    return add_group_means(
        matches,
        {
            name: (team_column, f"{team_column}_score")
            for team_column, name in TEAM_MEAN_COLUMNS.items()
        },
        train,
    )


def load_matches_with_attendance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the distinct matches with non-null attendance, the training data for the attendance models."""
    return load_distinct_matches(
        spark, data_dir, *CATEGORICAL_COLUMNS, *SCORE_COLUMNS, "attendance"
    ).filter("attendance IS NOT NULL")


def match_category_codes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write ``category_codes``, the sorted label encoding of teams, stadiums and seasons with known attendance."""
    return Store.open(spark, out_dir).write(
        "category_codes",
        fit_label_encoding(
            _load_rows_with_attendance(spark, data_dir), CATEGORICAL_COLUMNS
        ),
    )


def attendance_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the numeric feature table used to train the attendance random forest."""
    matches = _load_rows_with_attendance(spark, data_dir).withColumn(
        "is_complete", is_complete()
    )
    encoded = encode_matches(
        matches, materialize(fit_label_encoding(matches, CATEGORICAL_COLUMNS))
    )
    return encoded.select(
        "match_id", *CODE_FEATURES, *SCORE_FEATURES, "attendance", "is_complete"
    ).distinct()


def encode_latest_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label-encode the latest season with codes fitted on earlier seasons, and count unseen categories per match."""
    columns = ["home_team", "away_team", "stadium"]
    code_columns = [f"{name}_code" for name in columns]
    season = col("season")
    latest_season = (
        load_table_rows(spark, data_dir, "cup_matches").agg(F.max(season)).first()[0]
    )
    earlier_matches = load_table_rows(
        spark, data_dir, "cup_matches", (season > "") & (season < latest_season)
    )
    latest_matches = load_table_rows(
        spark, data_dir, "cup_matches", season == latest_season
    )
    encoded = apply_label_encoding(
        latest_matches,
        materialize(fit_label_encoding(earlier_matches, columns)),
        columns,
        unseen=None,
    )
    n_unseen = sum(indicator(col(name).isNull()) for name in code_columns).alias(
        "n_unseen"
    )
    return encoded.select("match_id", *code_columns, n_unseen).fillna(0).distinct()


def home_win_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label home wins and add each team's mean score, keeping only matches where all three features are non-null."""
    matches = materialize(
        load_distinct_matches(
            spark, data_dir, *TEAM_MEAN_COLUMNS, *SCORE_COLUMNS, "attendance"
        )
    )
    features = ["attendance", *TEAM_MEAN_COLUMNS.values()]
    return (
        add_team_mean_scores(matches, matches)
        .select("match_id", *features, home_win())
        .filter(all_not_null(features))
    )


def _load_rows_with_attendance(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table_rows(spark, data_dir, "cup_matches").filter(
        "attendance IS NOT NULL"
    )
