"""Reports that run directly on the six CSV extracts, for use before the database is loaded."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    count_distinct,
    desc,
    lit,
    when,
    zeroifnull,
)

from fieldlens.operators.cleaning import normalize_missing
from fieldlens.operators.joins import join_lookup, union_all
from fieldlens.operators.ordering import number_rows, top_k
from fieldlens.operators.profiling import profile_tables, table_shape
from fieldlens.plans.football.views import (
    DEFAULT_LIMIT,
    FEATURED_PLAYER,
    validate_limit,
)
from fieldlens.runtime import materialize, run_concurrently
from fieldlens.sources.csv_files import read_csv

# Columns that the reports need from each extract.
USED_COLUMNS = {
    "stadiums": ("name", "city", "country", "capacity"),
    "teams": ("team_name",),
    "players": ("player_id", "first_name", "last_name", "nationality", "team"),
    "managers": ("team",),
    "cup_matches": ("match_id", "home_team", "stadium", "attendance"),
    "goals": ("goal_id", "pid"),
}
# All other columns are IDs and names, which stay strings even if every value looks numeric.
NUMERIC_COLUMNS = {"capacity", "attendance"}


def read_extracts(spark: SparkSession, csv_dir: str) -> dict[str, DataFrame]:
    """Read each semicolon-delimited ``<table>.csv`` file or directory with inferred types, materialized for reuse."""

    def read_extract(name: str, columns: Sequence[str]) -> DataFrame:
        string_columns = set(columns) - NUMERIC_COLUMNS
        extract = read_csv(
            spark,
            f"{csv_dir}/{name}.csv",
            ";",
            infer_types=True,
            keep_text=string_columns,
        )
        return materialize(normalize_missing(extract.select(*columns).toDF(*columns)))

    extracts = run_concurrently(
        spark,
        [
            partial(read_extract, name, columns)
            for name, columns in USED_COLUMNS.items()
        ],
    )
    return dict(zip(USED_COLUMNS, extracts, strict=True))


def report_on_extracts(
    spark: SparkSession,
    csv_dir: str,
    limit: int = DEFAULT_LIMIT,
    first_name: str = FEATURED_PLAYER[0],
    last_name: str = FEATURED_PLAYER[1],
) -> DataFrame:
    """Return row counts and four reports on the CSV extracts as ``(report, rank, subject, detail, amount)`` rows.

    The extracts are not deduplicated, so duplicate join keys fan out. Each side is pre-aggregated by key and the
    counts are multiplied, which gives the same totals without computing the row-level join.
    """
    tables = read_extracts(spark, csv_dir)
    teams = (
        tables["teams"]
        .groupBy(col("team_name").alias("team"))
        .agg(count("*").alias("listings"))
    )
    players = join_lookup(tables["players"], teams, "team", "inner")
    order = [desc("amount"), asc_nulls_last("subject"), asc_nulls_last("detail")]
    reports = {
        "row_count": top_k(
            _to_report_rows(
                profile_tables(tables, table_shape), "table_name", None, "n_rows"
            ),
            order,
            len(tables),
        ),
        "attendance": top_k(
            _build_attendance_report(tables["cup_matches"], teams),
            order,
            validate_limit(limit),
        ),
        "scorers": top_k(_build_scorers_report(players, tables["goals"]), order, limit),
        "profile": number_rows(
            _build_player_report(players, tables["goals"], first_name, last_name),
            order,
            "rank",
        ),
        "stadiums": top_k(
            _build_stadium_report(tables["stadiums"], tables["cup_matches"]),
            order,
            limit,
        ),
    }
    return union_all(
        report.select(
            lit(name).alias("report"),
            col("rank").cast("int"),
            "subject",
            "detail",
            "amount",
        )
        for name, report in reports.items()
    )


def _build_attendance_report(matches: DataFrame, teams: DataFrame) -> DataFrame:
    attendance = matches.select(
        col("home_team").alias("team"),
        col("attendance").try_cast("bigint").alias("crowd"),
    )
    totals = (
        attendance.filter("crowd > 0")
        .groupBy("team")
        .agg(F.sum("crowd").alias("crowd"))
    )
    return _to_report_rows(
        totals.join(teams, "team"), "team", None, col("crowd") * col("listings")
    )


def _build_scorers_report(players: DataFrame, goals: DataFrame) -> DataFrame:
    with_goal_counts = join_lookup(
        players,
        goals.groupBy(col("pid").alias("player_id")).count(),
        "player_id",
        "inner",
    )
    scorers = with_goal_counts.groupBy(
        "player_id", "team", "first_name", "last_name", "nationality"
    )
    return _to_report_rows(
        scorers.agg(F.sum(col("count") * col("listings")).alias("goals")),
        "player_id",
        "team",
        "goals",
    )


def _build_player_report(
    players: DataFrame, goals: DataFrame, first_name: str, last_name: str
) -> DataFrame:
    matching_players = players.filter(
        (col("first_name") == first_name) & (col("last_name") == last_name)
    )
    player_teams = matching_players.select("player_id", "team").distinct()
    player_goals = join_lookup(
        goals.withColumnRenamed("pid", "player_id"),
        player_teams.select("player_id").distinct(),
        "player_id",
        "left_semi",
    )
    goal_counts = player_goals.groupBy("player_id").agg(
        count_distinct("goal_id").alias("goals")
    )
    return _to_report_rows(
        player_teams.join(goal_counts, "player_id", "left"),
        "player_id",
        "team",
        zeroifnull("goals"),
    )


def _build_stadium_report(stadiums: DataFrame, matches: DataFrame) -> DataFrame:
    match_counts = matches.groupBy(col("stadium").alias("name")).agg(
        count_distinct("match_id").alias("matches")
    )
    stadium_counts = join_lookup(
        stadiums.groupBy("name", "city", "country", "capacity").count(),
        match_counts,
        "name",
    )
    amount = when(col("city").isNotNull(), col("count") * col("matches"))
    return _to_report_rows(stadium_counts, "name", "city", zeroifnull(amount))


def _to_report_rows(
    df: DataFrame, subject: str, detail: str | None, amount: Column | str
) -> DataFrame:
    return df.select(subject, detail or lit(None).cast("string"), amount).toDF(
        "subject", "detail", "amount"
    )
