from datetime import datetime

import pytest

from fieldlens.plans.datasets.profiles import describe_catalog
from fieldlens.plans.football import dashboard, reports
from fieldlens.plans.football.database import load_football_database
from fieldlens.plans.football.extracts import read_extracts, report_on_extracts
from fieldlens.plans.football.publishing import (
    CONTROL_COLUMNS,
    Report,
    run_football_reports,
)
from fieldlens.sources.catalog import register_external_table
from fieldlens.sources.tables import read_table
from tests.support import (
    append_rows,
    assert_same_rows,
    read_pandas,
    collect_sorted_rows,
)


def test_load_cascades_rejections_and_is_idempotent(spark, tmp_path, store):
    append_rows(
        tmp_path,
        "stadiums",
        [
            {"line_no": 1, "name": "Bowl", "city": "Alby"},
            {"line_no": 2, "name": "Park", "city": ""},
        ],
    )
    append_rows(tmp_path, "teams", [{"team_name": "Ash", "home_stadium": "Park"}] * 3)
    append_rows(
        tmp_path,
        "players",
        [
            {"line_no": 1, "player_id": "p1", "team": "Gone"},
            {"line_no": 2, "player_id": "p1", "team": "Ash"},
        ],
    )
    append_rows(
        tmp_path,
        "managers",
        [
            {"line_no": 4, "team": "Gone"},
            {"line_no": 9, "team": "Ash", "dob": "2.3.1970"},
        ],
    )
    append_rows(
        tmp_path,
        "cup_matches",
        [{"match_id": "m1", "home_team": "Ash", "stadium": "Bowl"}],
    )
    goals = [
        {"goal_id": "g1", "match_id": "m1", "pid": "p1"},
        {"goal_id": "g2", "match_id": "m1", "duration": "67.0"},
    ]
    data_dir = append_rows(tmp_path, "goals", goals)

    for _ in range(2):
        load_counts = {
            row[0]: row[1:]
            for row in collect_sorted_rows(
                load_football_database(spark, data_dir, store.root, "cup")
            )
        }
        assert load_counts["teams"] == (3, 1, 0, 2, 0)
        assert load_counts["players"] == (2, 0, 0, 1, 1)
        assert collect_sorted_rows(spark.table("cup.goals"), "goal_id", "duration") == [
            ("g2", 67)
        ]
        assert collect_sorted_rows(
            spark.table("cup.managers"), "manager_id", "dob"
        ) == [(1, datetime(1970, 2, 3))]
        assert collect_sorted_rows(spark.table("cup.cup_matches"), "stadium_city") == [
            ("Alby",)
        ]
        assert collect_sorted_rows(
            store.read("checked/goals/state=quarantined"), "goal_id", "fault"
        ) == [("g1", "orphan")]
        assert (
            spark.table("cup.goals").columns
            == read_table(spark, data_dir, "goals").columns
        )
        assert spark.table("cup.players").isEmpty()
        assert collect_sorted_rows(
            store.read("missing_cities"), "stadium", "is_listed"
        ) == [("Park", True)]


def test_register_external_table_does_not_drop_managed_table(spark, tmp_path):
    spark.range(2).write.saveAsTable("precious")
    with pytest.raises(ValueError, match="not an external table"):
        register_external_table(spark, "precious", str(tmp_path), spark.range(0).schema)
    assert spark.table("precious").count() == 2


def test_describe_catalog_matches_source_tables(spark, awkward_dir, store):
    catalog_pdf = (
        describe_catalog(spark, awkward_dir, store.root)
        .toPandas()
        .sort_values("ordinal")
    )
    assert catalog_pdf.table_name.nunique() == 8
    for name, columns in catalog_pdf.groupby("table_name"):
        source_pdf = read_pandas(awkward_dir, name)
        assert list(columns.column_name) == list(source_pdf.columns)
        assert set(zip(columns.n_rows, columns.n_columns, strict=True)) == {
            source_pdf.shape
        }
        assert store.read(f"previews/{name}").count() == 3
        for column in columns.itertuples():
            string_scale = (
                "categorical"
                if source_pdf[column.column_name].nunique() < 10
                else "nominal"
            )
            assert column.scale == {"string": string_scale, "binary": "undefined"}.get(
                column.data_type, "quantitative"
            )


def test_sql_reports_match_dataframe_reports(spark, awkward_dir, store):
    run_football_reports(spark, awkward_dir, store.root)
    for name in CONTROL_COLUMNS:
        assert_same_rows(store.read(name), getattr(reports, name)(spark, awkward_dir))


def test_custom_report_binds_parameters_and_preserves_existing_temp_views(
    spark, awkward_dir, store
):
    spark.range(7).createOrReplaceTempView("teams")
    report = Report(
        "echo", "SELECT :last_name AS name, 2 AS n FROM teams LIMIT :limit", "n"
    )
    totals_df = run_football_reports(
        spark, awkward_dir, store.root, limit=3, last_name="O'Neil", reports=[report]
    )
    assert collect_sorted_rows(totals_df) == [("echo", 3, 6)]
    assert store.read("echo").first().name == "O'Neil"
    assert spark.table("teams").count() == 7


@pytest.mark.parametrize("limit", [0, 51])
@pytest.mark.parametrize(
    "job",
    [
        run_football_reports,
        dashboard.home_attendance_all,
        dashboard.top_scorers_by_name,
        dashboard.stadium_usage_by_name,
    ],
)
def test_rejects_out_of_range_limits(spark, awkward_dir, job, limit):
    with pytest.raises(ValueError, match="between 1 and 50"):
        job(spark, awkward_dir, limit=limit)


def test_find_players_reports_unmatched_search_terms(spark, awkward_dir, store):
    matched_df = dashboard.find_players(
        spark, awkward_dir, store.root, ["ГОЛЬД", "no such name", "%"]
    )
    assert collect_sorted_rows(matched_df, "needle", "first_name") == [
        ("ГОЛЬД", "Гольд")
    ]
    assert collect_sorted_rows(store.read("unmatched_needles")) == [
        ("%",),
        ("no such name",),
    ]


def test_extract_reports_keep_numeric_looking_names_as_strings(spark, tmp_path):
    extracts = {
        "stadiums": 'NAME;CITY;COUNTRY;CAPACITY\n"Bowl;\nNorth";Alby;;100',
        "teams": "TEAM_NAME;COUNTRY\n007;A\n007;A\n7;B",
        "players": "PLAYER_ID;FIRST_NAME;LAST_NAME;NATIONALITY;TEAM\n01;Ann;Lee;;007",
        "managers": "FIRST_NAME;TEAM",
        "cup_matches": 'MATCH_ID;HOME_TEAM;STADIUM;ATTENDANCE\n1;007;"Bowl;\nNorth";40',
        "goals": "GOAL_ID;PID\r\n1;01\r\n1;01\r\n2;1\r\n",
    }
    for name, text in extracts.items():
        (tmp_path / f"{name}.csv").write_bytes(text.encode("utf-8-sig"))
    assert (
        dict(read_extracts(spark, str(tmp_path))["stadiums"].dtypes)["capacity"]
        == "int"
    )
    assert collect_sorted_rows(
        report_on_extracts(
            spark, str(tmp_path), first_name="Ann", last_name="Lee"
        ).where("rank = 1")
    ) == [
        ("attendance", 1, "007", None, 80),
        ("profile", 1, "01", "007", 1),
        ("row_count", 1, "goals", None, 3),
        ("scorers", 1, "01", "007", 4),
        ("stadiums", 1, "Bowl;\nNorth", "Alby", 1),
    ]
