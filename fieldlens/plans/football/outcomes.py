"""Model comparisons for predicting match outcomes."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, zeroifnull

from fieldlens.functions.values import all_not_null
from fieldlens.models.comparison import compare_classifiers, compare_table_regressors
from fieldlens.operators.splitting import train_test_split
from fieldlens.plans.football.features import TEAM_MEAN_COLUMNS, add_team_mean_scores
from fieldlens.plans.football.views import (
    CATEGORICAL_COLUMNS,
    SCORE_COLUMNS,
    load_distinct_matches,
    home_win,
    total_goals,
)
from fieldlens.runtime import materialize
from fieldlens.sources.store import Store


def compare_home_win_classifiers(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compare three classifiers that predict a home win from attendance and each team's mean score.

    The means are computed on the training set only, to avoid target leakage from the test set.
    """
    matches = load_distinct_matches(
        spark, data_dir, *TEAM_MEAN_COLUMNS, *SCORE_COLUMNS, "attendance"
    )
    valid_matches = matches.filter(
        all_not_null([*TEAM_MEAN_COLUMNS, "attendance"])
    ).withColumnRenamed("match_id", "id")
    split = train_test_split(
        materialize(valid_matches.withColumn("label", home_win())),
        "id",
        stratify="label",
    )

    train = split.rows.filter("NOT is_test")
    global_means = train.agg(
        *(
            zeroifnull(avg(f"{team_column}_score")).alias(name)
            for team_column, name in TEAM_MEAN_COLUMNS.items()
        )
    )
    with_features = add_team_mean_scores(split.rows, train).fillna(
        global_means.first().asDict()
    )
    return compare_classifiers(
        replace(split, rows=with_features),
        ["attendance", *TEAM_MEAN_COLUMNS.values()],
        Store.open(spark, out_dir),
    )


def compare_goal_regressors(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compare five regressors that predict total goals from season, teams and stadium, and save the best model."""
    matches = load_distinct_matches(
        spark, data_dir, *CATEGORICAL_COLUMNS, *SCORE_COLUMNS
    ).filter(all_not_null(SCORE_COLUMNS))
    dataset = materialize(
        matches.select("match_id", *CATEGORICAL_COLUMNS, total_goals())
    )
    return compare_table_regressors(
        dataset, "match_id", "total_goals", Store.open(spark, out_dir)
    )
