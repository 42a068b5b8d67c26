import pytest

from fieldlens.streaming import football, football_sql, runner
from tests.support import append_rows, assert_same_rows, read_pandas, run_sql


@pytest.fixture(autouse=True)
def one_file_per_batch(monkeypatch):
    monkeypatch.setattr(runner, "BATCH_BYTES_PER_CORE", 1)


def inject_failure_after_writes(monkeypatch, writer_name: str, calls: int) -> None:
    """Make a stream fail once, after a write completes but before it is committed to the checkpoint."""
    original_write = getattr(football, writer_name)
    recorded_calls = []

    def write_with_failure(*args):
        original_write(*args)
        recorded_calls.append(args)
        if len(recorded_calls) == calls:
            raise RuntimeError("made-up stop")

    monkeypatch.setattr(football, writer_name, write_with_failure)


@pytest.mark.parametrize(
    ("job", "table", "writer", "sql"),
    [
        (
            football.stream_goal_load,
            "goals",
            "append_batch",
            football_sql.VALIDATED_GOALS,
        ),
        (
            football.stream_season_stats,
            "cup_matches",
            "upsert",
            football_sql.SEASON_STATS,
        ),
    ],
    ids=["goals", "seasons"],
)
def test_stream_resumes_after_failure_and_ignores_late_duplicates(
    spark, awkward_dir, tmp_path, store, monkeypatch, job, table, writer, sql
):
    for name in {"cup_matches", "players"} - {table}:
        append_rows(tmp_path, name, read_pandas(awkward_dir, name))
    rows = read_pandas(awkward_dir, table)
    for start in (0, 40, 80):
        data_dir = append_rows(tmp_path, table, rows[start : start + 60])

    inject_failure_after_writes(monkeypatch, writer, calls=3)
    with pytest.raises(Exception, match="made-up stop"):
        job(spark, data_dir, store.root)
    assert_same_rows(job(spark, data_dir, store.root), run_sql(sql, data_dir))

    append_rows(tmp_path, table, rows)
    assert_same_rows(job(spark, data_dir, store.root), run_sql(sql, data_dir))


def test_prediction_requests_are_processed_exactly_once_without_training_data(
    spark, awkward_dir, tmp_path, store, monkeypatch
):
    requests = read_pandas(awkward_dir, "cup_matches").assign(attendance=None)
    for batch in (requests[:100], requests):
        data_dir = append_rows(tmp_path, "cup_matches", batch)

    inject_failure_after_writes(monkeypatch, "append_batch", calls=2)
    with pytest.raises(Exception, match="made-up stop"):
        football.stream_attendance_predictions(spark, data_dir, store.root)
    predictions = football.stream_attendance_predictions(
        spark, data_dir, store.root
    ).toPandas()
    assert sorted(predictions.match_id) == sorted(set(requests.match_id))
    assert predictions.is_valid.any() and predictions.predicted.isna().all()
