"""Publish SQL-defined reports and JSON match exports for downstream systems."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from importlib import resources

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    json_tuple,
    lit,
    zeroifnull,
)

from fieldlens.operators.joins import deduplicate_by_key, join_lookup, union_all
from fieldlens.plans.football.database import (
    load_parsed_matches,
    parse_goals,
    parse_players,
)
from fieldlens.plans.football.views import (
    DEFAULT_LIMIT,
    FEATURED_PLAYER,
    SCORE_COLUMNS,
    load_table_rows,
    validate_limit,
    load_distinct_matches,
    flag_listed_team,
    total_goals,
)
from fieldlens.sources.catalog import named_tables
from fieldlens.sources.store import Store

# Maps each standard report to the column summed as its control total, which consumers use for reconciliation.
CONTROL_COLUMNS = {
    "home_attendance": "total_attendance",
    "top_scorers": "total_goals",
    "player_profile": "total_goals",
    "stadium_usage": "n_matches",
    "season_goals": "total_goals",
    "home_goal_difference": "goal_difference",
    "multi_team_scorers": "teams_count",
    "top_scoring_matches": "total_goals",
}

_SHARED_TABLES = ("matches", "players", "scorers")


@dataclass(frozen=True)
class Report:
    """A Spark SQL report over the tables from :func:`load_report_tables`.

    The query may use the named parameters ``:limit``, ``:first_name`` and ``:last_name``.
    """

    name: str
    sql: str
    control_column: str


def get_standard_reports() -> list[Report]:
    """Return the eight reports that ship with the package."""
    sql_dir = resources.files(__package__) / "report_texts"
    return [
        Report(name, (sql_dir / f"{name}.sql").read_text("utf-8"), column)
        for name, column in CONTROL_COLUMNS.items()
    ]


def load_report_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Load the typed, deduplicated tables, plus two derived tables that let queries avoid joins on skewed keys.

    ``registrations`` holds each player's distinct teams, and ``scorers`` holds each scorer's goal and match counts.
    """
    stadiums = load_table_rows(spark, data_dir, "stadiums")
    goals = load_table_rows(spark, data_dir, "goals")
    players = flag_listed_team(load_table_rows(spark, data_dir, "players"), data_dir)
    return {
        "stadiums": deduplicate_by_key(
            stadiums.dropna(subset=["name", "city"]), ["name", "city"], "line_no"
        ),
        "teams": load_table_rows(spark, data_dir, "teams").distinct(),
        "players": parse_players(deduplicate_by_key(players, ["player_id"], "line_no")),
        "matches": load_parsed_matches(spark, data_dir).distinct(),
        "goals": parse_goals(goals.dropDuplicates(["goal_id"])),
        "registrations": players.select(
            "player_id", "team", "team_is_listed"
        ).distinct(),
        "scorers": _aggregate_scorers(
            goals, load_table_rows(spark, data_dir, "cup_matches")
        ),
    }


def query_football(spark: SparkSession, data_dir: str, sql: str) -> DataFrame:
    """Run a Spark SQL query over stadiums, teams, players, matches, goals, registrations and scorers."""
    with named_tables(load_report_tables(spark, data_dir)):
        return spark.sql(sql)


def run_football_reports(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    limit: int = DEFAULT_LIMIT,
    first_name: str = FEATURED_PLAYER[0],
    last_name: str = FEATURED_PLAYER[1],
    reports: Sequence[Report] | None = None,
) -> DataFrame:
    """Run SQL reports, write each to a directory named after it, and return row counts and control totals."""
    parameters = {
        "limit": validate_limit(limit),
        "first_name": first_name,
        "last_name": last_name,
    }
    reports = reports or get_standard_reports()
    store, tables = Store.open(spark, out_dir), load_report_tables(spark, data_dir)
    # Materialize the tables shared by several reports to avoid recomputing them.
    tables |= store.child("report_tables").write_all(
        {name: tables[name] for name in _SHARED_TABLES}
    )
    with named_tables(tables):
        results = {report.name: spark.sql(report.sql, parameters) for report in reports}
    written = store.write_all(results)
    return union_all(
        written[report.name].agg(
            lit(report.name).alias("report"),
            count("*").alias("rows_written"),
            zeroifnull(F.sum(report.control_column))
            .cast("bigint")
            .alias("control_total"),
        )
        for report in reports
    )


def export_match_json(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export every match with its total goals to ``matches_json`` as JSON Lines, and return the written records."""
    matches = load_distinct_matches(
        spark, data_dir, "season", "home_team", "away_team", *SCORE_COLUMNS
    ).select("*", total_goals())
    records = matches.toDF(*(name.upper() for name in matches.columns))
    json_lines = Store.open(spark, out_dir).write_json_lines("matches_json", records)
    return json_lines.select(
        json_tuple("record", "MATCH_ID", "TOTAL_GOALS").alias("match_id", "goals"),
        "record",
    ).select("match_id", col("goals").cast("bigint").alias("total_goals"), "record")


def _aggregate_scorers(goals: DataFrame, matches: DataFrame) -> DataFrame:
    known_matches = matches.select(
        "match_id", col("match_id").alias("known_match")
    ).distinct()
    player_goals = join_lookup(goals, known_matches, "match_id").select(
        "goal_id", col("pid").alias("player_id"), "known_match"
    )
    aggregations = [
        count("*").alias("total_goals"),
        count_distinct("known_match").alias("matches_scored_in"),
    ]
    return (
        player_goals.filter("player_id IS NOT NULL")
        .distinct()
        .groupBy("player_id")
        .agg(*aggregations)
    )
