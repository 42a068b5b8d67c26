"""Shared loaders for the football tables, and columns derived from match scores."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from fieldlens.functions.values import indicator
from fieldlens.operators.cleaning import normalize_missing
from fieldlens.operators.joins import LookupTable, get_latest_values, join_lookups
from fieldlens.sources.tables import read_table

TABLES = ("stadiums", "teams", "players", "managers", "cup_matches", "goals")
CATEGORICAL_COLUMNS = ("home_team", "away_team", "stadium", "season")
SCORE_COLUMNS = ("home_team_score", "away_team_score")

DEFAULT_LIMIT = 10
MAX_LIMIT = 50
FEATURED_PLAYER = ("Orvaneth", "Téllurik")


def load_table_rows(
    spark: SparkSession, data_dir: str, table: str, predicate: Column | None = None
) -> DataFrame:
    """Load a table without deduplicating it, converting empty strings to null.

    ``predicate`` is applied to the raw values, including empty strings, so it can be pushed down to the Parquet scan.
    """
    raw_df = read_table(spark, data_dir, table)
    return normalize_missing(raw_df if predicate is None else raw_df.filter(predicate))


def load_distinct_matches(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    """Load deduplicated matches. Rows with the same ID are identical, so only ``columns`` need to be shuffled."""
    matches_df = load_table_rows(spark, data_dir, "cup_matches")
    return (
        matches_df.select("match_id", *columns) if columns else matches_df
    ).distinct()


def load_team_names(spark: SparkSession, data_dir: str, output_col: str) -> DataFrame:
    """Load the distinct team names into a column named ``output_col``."""
    return (
        load_table_rows(spark, data_dir, "teams")
        .select(col("team_name").alias(output_col))
        .distinct()
    )


def flag_listed_team(df: DataFrame, data_dir: str) -> DataFrame:
    """Add a ``team_is_listed`` flag indicating whether ``team`` exists in the teams table."""
    team_lookup = LookupTable.of_keys(
        load_team_names(df.sparkSession, data_dir, "team"), "team_is_listed"
    )
    return join_lookups(df, [team_lookup]).select(
        *df.columns, col("team_is_listed").isNotNull().alias("team_is_listed")
    )


def get_stadium_cities(stadiums_df: DataFrame, key_col: str = "stadium") -> DataFrame:
    """Return ``(key_col, stadium_city)`` from the latest record per name, the only join key teams and matches have."""
    return get_latest_values(stadiums_df, "name", "city", "line_no").toDF(
        key_col, "stadium_city"
    )


def total_goals() -> Column:
    """Return the sum of the home and away scores, or null if either is null."""
    return (col("home_team_score").cast("bigint") + col("away_team_score")).alias(
        "total_goals"
    )


def goal_difference() -> Column:
    """Return the absolute difference between the scores, or null if either is null."""
    return F.abs(col("home_team_score").cast("bigint") - col("away_team_score")).alias(
        "goal_difference"
    )


def home_win() -> Column:
    """Return 1 for a home win and 0 otherwise, including when a score is null."""
    return indicator(col("home_team_score") > col("away_team_score")).alias("home_win")


def validate_limit(limit: int) -> int:
    """Return the row limit for a ranking, raising ``ValueError`` if it is out of range."""
    if not 1 <= limit <= MAX_LIMIT:
        raise ValueError(f"limit must be between 1 and {MAX_LIMIT}, not {limit}")
    return limit
