"""Dashboard metrics computed directly from the extracts. Unlike the standard reports, they include duplicate rows."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    bround,
    col,
    collect_set,
    count,
    count_distinct,
    desc,
    expr,
    sort_array,
    zeroifnull,
)

from fieldlens.functions.values import exact_mean, full_name
from fieldlens.operators.joins import join_lookup
from fieldlens.operators.ordering import top_k
from fieldlens.operators.search import find_first_matches
from fieldlens.operators.shaping import create_names_df
from fieldlens.plans.football.reports import add_goal_counts
from fieldlens.plans.football.views import (
    DEFAULT_LIMIT,
    TABLES,
    load_table_rows,
    validate_limit,
    total_goals,
)
from fieldlens.runtime import create_local_df
from fieldlens.sources.store import Store
from fieldlens.sources.tables import read_tables

DEFAULT_SEARCH_TERMS = ("TÉLLURIK", "x vor ", "ЛЬД", "nan", ".*")

log = logging.getLogger(__name__)


def home_attendance_all(
    spark: SparkSession, data_dir: str, limit: int = DEFAULT_LIMIT
) -> DataFrame:
    """Rank home teams by total attendance, including teams missing from ``teams`` and matches with zero attendance."""
    matches = load_table_rows(spark, data_dir, "cup_matches").filter(
        "home_team IS NOT NULL"
    )
    teams = matches.groupBy(col("home_team").alias("team_name")).agg(
        count("attendance").alias("home_matches"),
        zeroifnull(F.sum("attendance")).alias("total_attendance"),
        bround(exact_mean(col("attendance"))).cast("bigint").alias("avg_attendance"),
    )
    return top_k(teams, [desc("total_attendance"), "team_name"], validate_limit(limit))


def top_scorers_by_name(
    spark: SparkSession, data_dir: str, limit: int = DEFAULT_LIMIT
) -> DataFrame:
    """Rank scorers by goals, grouped by name, team and nationality. A goal counts once per matching player row."""
    group_cols = ["first_name", "last_name", "team", "nationality"]
    goal_counts = (
        load_table_rows(spark, data_dir, "goals")
        .groupBy(col("pid").alias("player_id"))
        .count()
    )
    player_goals = join_lookup(
        load_table_rows(spark, data_dir, "players").dropna(subset=group_cols),
        goal_counts,
        "player_id",
        "inner",
    )
    scorers = player_goals.groupBy(*group_cols).agg(F.sum("count").alias("total_goals"))
    name = full_name(col("first_name"), col("last_name")).alias("full_name")
    return top_k(
        scorers, [desc("total_goals"), *group_cols], validate_limit(limit)
    ).select(
        "rank", "first_name", "last_name", name, "team", "nationality", "total_goals"
    )


def top_scorer_nationalities(
    spark: SparkSession, data_dir: str, limit: int = DEFAULT_LIMIT
) -> DataFrame:
    """Return each nationality's total and share of the top scorers' goals."""
    top_scorers = top_scorers_by_name(spark, data_dir, limit)
    goals_by_nationality = top_scorers.groupBy("nationality").agg(
        F.sum("total_goals").alias("total_goals")
    )
    return goals_by_nationality.withColumn(
        "goal_share", expr("total_goals / sum(total_goals) OVER ()")
    )


def find_players(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    needles: Sequence[str] = DEFAULT_SEARCH_TERMS,
) -> DataFrame:
    """Return the first player whose name contains each search term (case-insensitive), with their goal counts.

    Search terms with no match are written to ``unmatched_needles``.
    """
    first_hits = find_first_matches(
        load_table_rows(spark, data_dir, "players"),
        ["first_name", "last_name"],
        needles,
        "line_no",
    )
    # Safe to collect: there is at most one row per search term.
    hit_rows = first_hits.collect()

    unmatched = sorted(set(needles) - {row.needle for row in hit_rows})
    if unmatched:
        log.warning("no player matches %s", unmatched)
    Store.open(spark, out_dir).write(
        "unmatched_needles", create_names_df(spark, "needle", unmatched)
    )

    goals = load_table_rows(
        spark,
        data_dir,
        "goals",
        col("pid").isin([row.player_id for row in hit_rows if row.player_id]),
    )
    goal_counts = goals.groupBy(col("pid").alias("player_id")).agg(
        count("*").alias("total_goals"),
        count_distinct("match_id").alias("matches_scored_in"),
    )
    matched_players = create_local_df(spark, hit_rows, first_hits.schema).fillna(
        "", ["first_name", "last_name"]
    )
    return add_goal_counts(matched_players, goal_counts, "needle")


def stadium_usage_by_name(
    spark: SparkSession, data_dir: str, limit: int = DEFAULT_LIMIT
) -> DataFrame:
    """Rank stadiums by match count, joined on name. Stadium rows that share a name each get the full count."""
    matches = load_table_rows(spark, data_dir, "cup_matches").filter(
        "stadium IS NOT NULL"
    )
    match_counts = matches.groupBy(col("stadium").alias("stadium_name")).agg(
        count("*").alias("n_matches")
    )
    sort_keys = [desc("n_matches"), "stadium_name"]
    # Every name yields at least one output row, so it is safe to apply the limit before the join.
    top_names = match_counts.orderBy(*sort_keys).limit(validate_limit(limit))
    stadiums = load_table_rows(spark, data_dir, "stadiums").withColumnRenamed(
        "name", "stadium_name"
    )
    details = (
        stadiums.join(broadcast(top_names), "stadium_name")
        .orderBy(*sort_keys, "line_no")
        .limit(limit)
    )
    candidates = top_names.join(
        details.drop("n_matches"), "stadium_name", "left"
    ).fillna(0, ["capacity"])
    return top_k(candidates, [*sort_keys, "line_no"], limit).select(
        "rank", "stadium_name", "city", "country", "capacity", "n_matches"
    )


def season_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each season: matches, goals and mean attendance."""
    return summarize_seasons(load_table_rows(spark, data_dir, "cup_matches"))


def summarize_seasons(matches: DataFrame) -> DataFrame:
    """Aggregate a batch or streaming DataFrame of matches by season. Means are rounded half to even."""
    return (
        matches.filter("season IS NOT NULL")
        .groupBy("season")
        .agg(
            count("*").alias("n_matches"),
            zeroifnull(F.sum(total_goals())).alias("total_goals"),
            bround(exact_mean(total_goals()), 2).cast("double").alias("avg_goals"),
            bround(exact_mean(col("attendance")), 2)
            .cast("double")
            .alias("avg_attendance"),
        )
    )


def season_score_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean home, away and total goals per season."""
    goals = {
        "home": col("home_team_score"),
        "away": col("away_team_score"),
        "total": total_goals(),
    }
    means = [
        bround(exact_mean(value), 2).cast("double").alias(f"avg_{side}_goals")
        for side, value in goals.items()
    ]
    return (
        load_table_rows(spark, data_dir, "cup_matches")
        .filter("season IS NOT NULL")
        .groupBy("season")
        .agg(*means)
    )


def dataset_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a single row with the row counts of the six football tables and the seasons they cover."""
    row_counts = [
        table.select(count("*")).scalar().alias(f"n_{name.removeprefix('cup_')}")
        for name, table in read_tables(spark, data_dir, TABLES).items()
    ]
    seasons = load_table_rows(spark, data_dir, "cup_matches").agg(
        sort_array(collect_set("season")).alias("seasons")
    )
    return seasons.select(*row_counts, "seasons")
