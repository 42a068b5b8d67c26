"""The eight standard reports. Duplicate rows count once, and players are deduplicated to their first row by ID."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    asc_nulls_last,
    broadcast,
    col,
    collect_list,
    count,
    desc,
    desc_nulls_last,
    expr,
    lit,
    sort_array,
)

from fieldlens.functions.parsing import parse_int
from fieldlens.functions.values import exact_mean
from fieldlens.operators.joins import deduplicate_by_key, join_lookup
from fieldlens.operators.ordering import top_k, top_k_distinct
from fieldlens.plans.football.views import (
    DEFAULT_LIMIT,
    FEATURED_PLAYER,
    SCORE_COLUMNS,
    load_table_rows,
    validate_limit,
    load_distinct_matches,
    flag_listed_team,
    load_team_names,
    get_stadium_cities,
    total_goals,
)
from fieldlens.runtime import materialize
from fieldlens.sources.tables import read_table


def home_attendance(
    spark: SparkSession, data_dir: str, limit: int = DEFAULT_LIMIT
) -> DataFrame:
    """Rank the teams in the teams table by total home attendance, counting only matches with positive attendance."""
    matches = load_distinct_matches(spark, data_dir, "home_team", "attendance").filter(
        "attendance > 0"
    )
    per_team = matches.groupBy(col("home_team").alias("team_name")).agg(
        count("*").alias("home_matches"),
        F.sum("attendance").alias("total_attendance"),
        F.round(exact_mean(col("attendance"))).cast("bigint").alias("avg_attendance"),
    )
    listed_teams = per_team.join(
        load_team_names(spark, data_dir, "team_name"), "team_name", "left_semi"
    )
    return top_k(
        listed_teams, [desc("total_attendance"), "team_name"], validate_limit(limit)
    )


def top_scorers(
    spark: SparkSession, data_dir: str, limit: int = DEFAULT_LIMIT
) -> DataFrame:
    """Rank players by total goals, keeping only those whose team is in the teams table."""
    goals = (
        load_table_rows(spark, data_dir, "goals").select("goal_id", "pid").distinct()
    )
    goal_counts = goals.groupBy(col("pid").alias("player_id")).agg(
        count("*").alias("total_goals")
    )
    player_rows = load_table_rows(spark, data_dir, "players")
    players = (
        flag_listed_team(player_rows, data_dir)
        .groupBy("player_id")
        .agg(
            F.min("line_no").alias("line_no"),
            expr("min(line_no) FILTER (WHERE team_is_listed) AS first_listed"),
        )
    )
    scorers = players.filter("line_no = first_listed").join(goal_counts, "player_id")
    top_players = top_k(
        scorers, [desc("total_goals"), "player_id"], validate_limit(limit)
    ).drop("player_id")

    # Join names only for the top-ranked players, so the name columns are never shuffled.
    return player_rows.join(broadcast(top_players), "line_no").selectExpr(
        "rank",
        "player_id",
        "first_name",
        "last_name",
        "team AS team_name",
        "nationality",
        "total_goals",
    )


def player_profile(
    spark: SparkSession,
    data_dir: str,
    first_name: str = FEATURED_PLAYER[0],
    last_name: str = FEATURED_PLAYER[1],
) -> DataFrame:
    """Return a profile of each player with this exact name, with counts of goals and of known matches scored in."""
    has_name = (col("first_name") == first_name) & (col("last_name") == last_name)
    # Filter early to IDs that have this name in any row, so other players and their goals are never shuffled.
    player_ids = (
        read_table(spark, data_dir, "players")
        .filter(has_name)
        .select("player_id")
        .distinct()
    )
    player_rows = flag_listed_team(
        join_lookup(
            load_table_rows(spark, data_dir, "players"),
            player_ids,
            "player_id",
            "left_semi",
        ),
        data_dir,
    )
    players = deduplicate_by_key(player_rows, ["player_id"], "line_no").filter(
        has_name & col("team_is_listed")
    )

    goals = load_table_rows(spark, data_dir, "goals").select(
        "goal_id", "match_id", col("pid").alias("player_id")
    )
    player_goals = join_lookup(goals, player_ids, "player_id", "left_semi").distinct()
    goals_per_match = materialize(player_goals.groupBy("player_id", "match_id").count())
    matches = load_table_rows(spark, data_dir, "cup_matches").select(
        "match_id", lit(True).alias("is_known")
    )
    known_matches = join_lookup(
        matches, goals_per_match.select("match_id").distinct(), "match_id", "left_semi"
    ).distinct()
    goal_counts = (
        join_lookup(goals_per_match, known_matches, "match_id")
        .groupBy("player_id")
        .agg(
            F.sum("count").alias("total_goals"),
            count("is_known").alias("matches_scored_in"),
        )
    )
    return add_goal_counts(players, goal_counts).withColumnRenamed(
        "team", "current_team"
    )


def add_goal_counts(
    players: DataFrame, goal_counts: DataFrame, *leading_columns: str
) -> DataFrame:
    """Return each player's profile columns with their goal counts, defaulting to 0 for players with no goals."""
    return (
        players.join(goal_counts, "player_id", "left")
        .fillna(0, ["total_goals", "matches_scored_in"])
        .select(
            *leading_columns,
            *(
                "player_id",
                "first_name",
                "last_name",
                "team",
                "nationality",
                "position",
            ),
            *(parse_int(col(name)).alias(name) for name in ("height", "weight")),
            *("total_goals", "matches_scored_in"),
        )
    )


def stadium_usage(
    spark: SparkSession, data_dir: str, limit: int = DEFAULT_LIMIT
) -> DataFrame:
    """Rank stadiums, keyed by name and city, by the number of matches hosted. Unused stadiums have a count of 0."""
    stadium_rows = load_table_rows(spark, data_dir, "stadiums")
    stadiums = deduplicate_by_key(
        stadium_rows.dropna(subset=["name", "city"]), ["name", "city"], "line_no"
    )
    counts_by_name = (
        load_distinct_matches(spark, data_dir, "stadium").groupBy("stadium").count()
    )
    match_counts = (
        get_stadium_cities(stadium_rows)
        .join(counts_by_name, "stadium")
        .toDF("name", "city", "n_matches")
    )
    usage = stadiums.join(match_counts, ["name", "city"], "left").fillna(
        0, ["n_matches"]
    )
    report = usage.select(
        col("name").alias("stadium_name"), "city", "country", "capacity", "n_matches"
    )
    return top_k(
        report, [desc("n_matches"), "stadium_name", "city"], validate_limit(limit)
    )


def season_goals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count matches and goals per season. Matches with a null season form their own group."""
    return (
        load_distinct_matches(spark, data_dir, "season", *SCORE_COLUMNS)
        .groupBy("season")
        .agg(
            count("*").alias("n_matches"),
            F.round(exact_mean(total_goals()), 2).cast("double").alias("avg_goals"),
            F.sum(total_goals()).alias("total_goals"),
        )
    )


def home_goal_difference(
    spark: SparkSession, data_dir: str, limit: int = DEFAULT_LIMIT, more_than: int = 5
) -> DataFrame:
    """Rank teams whose home match count exceeds ``more_than`` by home goals scored minus conceded."""
    teams = (
        load_distinct_matches(spark, data_dir, "home_team", *SCORE_COLUMNS)
        .groupBy("home_team")
        .agg(
            count("*").alias("home_matches"),
            F.sum("home_team_score").alias("goals_scored"),
            F.sum("away_team_score").alias("goals_conceded"),
            (F.sum("home_team_score") - F.sum("away_team_score")).alias(
                "goal_difference"
            ),
        )
    )
    order = [desc_nulls_last("goal_difference"), asc_nulls_last("home_team")]
    return top_k(
        teams.filter(col("home_matches") > more_than), order, validate_limit(limit)
    )


def multi_team_scorers(
    spark: SparkSession, data_dir: str, limit: int = DEFAULT_LIMIT
) -> DataFrame:
    """Rank scorers registered with more than one team in the teams table by team count, and list those teams."""
    players = load_table_rows(spark, data_dir, "players").select(
        "line_no", "player_id", "first_name", "last_name", "team"
    )
    player_teams = (
        flag_listed_team(players.select("player_id", "team"), data_dir)
        .filter("team_is_listed")
        .distinct()
    )
    team_counts = (
        player_teams.groupBy("player_id")
        .agg(count("*").alias("teams_count"))
        .filter("teams_count > 1")
    )
    scorers = (
        load_table_rows(spark, data_dir, "goals")
        .select(col("pid").alias("player_id"))
        .distinct()
    )
    order = [desc("teams_count"), "player_id"]
    top_players = broadcast(
        top_k(
            team_counts.join(scorers, "player_id", "left_semi"),
            order,
            validate_limit(limit),
        )
    )

    # Look up names and build team lists only for the top-ranked players.
    names = deduplicate_by_key(
        players.drop("team").join(top_players, "player_id"), ["player_id"], "line_no"
    )
    teams_list = array_join(sort_array(collect_list("team")), ", ").alias("teams_list")
    teams_per_player = (
        player_teams.join(top_players, "player_id")
        .groupBy(*top_players.columns)
        .agg(teams_list)
    )
    return names.join(teams_per_player, top_players.columns).select(
        "rank", "player_id", "first_name", "last_name", "teams_count", "teams_list"
    )


def top_scoring_matches(
    spark: SparkSession, data_dir: str, limit: int = DEFAULT_LIMIT
) -> DataFrame:
    """Rank matches by their total goals."""
    matches = load_table_rows(spark, data_dir, "cup_matches").select(
        "match_id", "season", "home_team", "away_team", *SCORE_COLUMNS
    )
    return top_k_distinct(
        matches.select("*", total_goals()),
        "total_goals",
        "match_id",
        validate_limit(limit),
    )
