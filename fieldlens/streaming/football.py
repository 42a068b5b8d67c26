"""Incrementally update goals, season statistics and attendance predictions as files arrive.

Each job processes the available files and returns its output table. Rerunning it with the same ``out_dir``
processes only new files. Rows are deduplicated by key, however late or often the duplicates arrive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, when
from pyspark.sql.types import StructType

from fieldlens.operators.joins import LookupTable, join_lookups
from fieldlens.plans.football.attendance_models import (
    SERVING_FOREST,
    AttendanceForest,
    forest_predictions,
)
from fieldlens.plans.football.dashboard import summarize_seasons
from fieldlens.plans.football.database import parse_goals
from fieldlens.plans.football.features import load_matches_with_attendance, is_complete
from fieldlens.plans.football.views import (
    CATEGORICAL_COLUMNS,
    SCORE_COLUMNS,
    load_table_rows,
)
from fieldlens.runtime import cached
from fieldlens.sources.store import Store
from fieldlens.streaming.runner import (
    append_batch,
    read_input_stream,
    process_available_batches,
    deduplicate_stream,
    write_bucketed_keys,
    read_stream_output,
    find_unmatched_keys,
    upsert,
)


def stream_goal_load(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Append incoming goals to ``goals``, or to ``quarantined_goals`` if their match or scorer is unknown."""
    store = Store.open(spark, out_dir)
    goals = parse_goals(
        deduplicate_stream(read_input_stream(spark, data_dir, "goals"), "goal_id")
    )
    reference_keys = {
        "unknown_match": write_bucketed_keys(
            load_table_rows(spark, data_dir, "cup_matches").select("match_id")
        ),
        "unknown_player": write_bucketed_keys(
            load_table_rows(spark, data_dir, "players").select(
                col("player_id").alias("pid")
            )
        ),
    }
    status = coalesce(
        *(when(col(reason), reason) for reason in reference_keys), lit("loaded")
    ).alias("status")

    def load_batch(batch: DataFrame, batch_id: int) -> None:
        with cached(batch):
            unmatched_lookups = [
                LookupTable.of_keys(find_unmatched_keys(batch, keys), reason)
                for reason, keys in reference_keys.items()
            ]
            with cached(
                join_lookups(batch, unmatched_lookups).select(*goals.columns, status)
            ) as validated:
                append_batch(
                    store, "goals", validated.filter("status = 'loaded'"), batch_id
                )
                append_batch(
                    store,
                    "quarantined_goals",
                    validated.filter("status != 'loaded'"),
                    batch_id,
                )

    process_available_batches(goals, store, "goals", load_batch)
    schema = goals.withColumn("status", lit("")).schema
    return read_stream_output(store, "goals", schema).union(
        read_stream_output(store, "quarantined_goals", schema)
    )


def stream_season_stats(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert each season's match, goal and attendance statistics into ``season_stats``."""
    store = Store.open(spark, out_dir)
    matches = read_input_stream(spark, data_dir, "cup_matches").select(
        "match_id", "season", *SCORE_COLUMNS, "attendance"
    )
    season_stats = summarize_seasons(deduplicate_stream(matches, "match_id"))
    process_available_batches(
        season_stats,
        store,
        "season_stats",
        lambda updates, _: upsert(store, "season_stats", updates, "season"),
        mode="update",
    )
    return read_stream_output(store, "season_stats", season_stats.schema)


def stream_attendance_predictions(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Append predictions for new matches with no attendance to ``attendance_answers``, flagging incomplete requests."""
    store = Store.open(spark, out_dir)
    forest = AttendanceForest.load_or_train(
        load_matches_with_attendance(spark, data_dir), store.child(SERVING_FOREST)
    )
    unlabeled_matches = read_input_stream(spark, data_dir, "cup_matches").filter(
        "attendance IS NULL"
    )
    requests = unlabeled_matches.select(
        "match_id",
        *CATEGORICAL_COLUMNS,
        *SCORE_COLUMNS,
        is_complete().alias("is_valid"),
    )

    def predict_batch(batch: DataFrame, batch_id: int) -> None:
        with cached(batch):
            predicted = when(col("is_valid"), col("predicted")).alias("predicted")
            predictions = forest_predictions(forest, batch).select(
                "match_id", "is_valid", predicted
            )
            append_batch(store, "attendance_answers", predictions, batch_id)

    process_available_batches(
        deduplicate_stream(requests, "match_id"),
        store,
        "attendance_answers",
        predict_batch,
    )
    return read_stream_output(
        store,
        "attendance_answers",
        StructType.fromDDL("match_id string, is_valid boolean, predicted double"),
    )
