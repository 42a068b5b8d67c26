import pytest

from fieldlens import cli
from tests.support import read_pandas


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)


def test_job_parameters_are_exposed_as_cli_options(spark, small_dir, tmp_path):
    cli.main(
        [
            "top_scorers",
            "--data-dir",
            small_dir,
            "--limit",
            "3",
            "--save",
            str(tmp_path / "out"),
            "--save-format",
            "json",
        ]
    )
    assert spark.read.json(str(tmp_path / "out")).count() == 3


def test_prints_query_result(small_dir, capsys):
    cli.main(
        [
            "query_football",
            "--data-dir",
            small_dir,
            "--sql",
            "SELECT count(*) AS n FROM matches",
        ]
    )
    assert (
        f"|{read_pandas(small_dir, 'cup_matches').match_id.nunique()}|"
        in capsys.readouterr().out
    )


def test_help_lists_all_jobs():
    help_text = cli.build_parser().format_help()
    assert all(job.__name__ in help_text for job in cli.JOBS)
