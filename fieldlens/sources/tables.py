"""Schemas and readers for the input tables, each stored as a ``<name>.parquet`` file or directory."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "stadiums": "line_no bigint, name string, city string, country string, capacity int",
    "teams": "team_name string, country string, home_stadium string",
    "players": (
        "line_no bigint, player_id string, first_name string, last_name string, nationality string, dob string, "
        "team string, jersey_number string, position string, height string, weight string, foot string"
    ),
    "managers": "line_no bigint, first_name string, last_name string, nationality string, dob string, team string",
    "cup_matches": (
        "match_id string, season string, date_time string, home_team string, away_team string, stadium string, "
        "home_team_score int, away_team_score int, penalty_shoot_out int, attendance int"
    ),
    "goals": "goal_id string, match_id string, pid string, duration string, assist string, goal_desc string",
    "match_files": "file_id bigint, file_name string, received_at timestamp_ntz, file_bytes binary",
    "developers": (
        "row_no bigint, experience_years int, age int, education string, city string, programming_language string, "
        "company_size string, english_level string, education_code int, salary decimal(10,2)"
    ),
    "lab_samples": (
        "sample_id bigint, gravity double, ph double, osmo int, cond double, urea int, calc double, target int"
    ),
    "wines": (
        "wine_id bigint, fixed_acidity double, volatile_acidity double, citric_acid double, residual_sugar double, "
        "chlorides double, free_sulfur_dioxide double, total_sulfur_dioxide double, density double, ph double, "
        "sulphates double, alcohol double, quality int"
    ),
    "track_files": "file_id bigint, file_name string, file_text string",
    "lexicon": "entry_no bigint, form string, lemma string, stop_list string",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of the table ``name`` in ``data_dir``."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table, using its declared schema if available to avoid a schema inference job."""
    reader = spark.read.schema(SCHEMAS[name]) if name in SCHEMAS else spark.read
    return reader.parquet(table_path(data_dir, name))


def read_tables(
    spark: SparkSession, data_dir: str, names: Iterable[str]
) -> dict[str, DataFrame]:
    """Read several tables and return them keyed by name."""
    return {name: read_table(spark, data_dir, name) for name in names}


def stream_table(
    spark: SparkSession, data_dir: str, name: str, batch_bytes: int
) -> DataFrame:
    """Stream a table's files as they arrive, reading about ``batch_bytes`` per micro-batch."""
    # The file stream source accepts a single file only through a glob; this one also matches a directory.
    pattern = table_path(data_dir, "{" + name + "}")
    return (
        spark.readStream.schema(SCHEMAS[name])
        .option("maxBytesPerTrigger", batch_bytes)
        .parquet(pattern)
    )
