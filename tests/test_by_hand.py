"""Small cases with hand-computed results that validate both the jobs and their reference SQL."""

import math

import pytest

from fieldlens.operators.corpus import compute_tfidf
from fieldlens.plans.football import reports
from fieldlens.runtime import create_local_df
from tests.support import append_rows, collect_sorted_rows

MATCH_COLUMNS = (
    "match_id",
    "season",
    "home_team",
    "stadium",
    "home_team_score",
    "away_team_score",
    "attendance",
)
MATCHES = [
    ("m1", "s1", "Reds", "Park", 2, 1, 100),
    ("m1", "s1", "Reds", "Park", 2, 1, 100),
    ("m2", "s1", "Reds", "Park", 0, 0, 201),
    ("m3", "s1", "Reds", "Dome", 1, 0, 0),
    ("m4", "s2", "Blues", "Park", 4, 3, 50),
    ("m5", "s2", "Unlisted", None, 1, 1, 900),
]


@pytest.fixture(scope="module")
def cup(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("cup")
    players = [(1, "Reds"), (2, "Blues"), (3, "Unlisted")]
    goals = [
        ("g1", "p1"),
        ("g1", "p1"),
        ("g2", "p2"),
        ("g3", "p2"),
        ("g4", "p3"),
        ("g5", None),
    ]
    append_rows(
        data_dir, "teams", [{"team_name": name} for name in ("Reds", "Reds", "Blues")]
    )
    append_rows(
        data_dir,
        "goals",
        [{"goal_id": goal, "match_id": "m1", "pid": player} for goal, player in goals],
    )
    append_rows(
        data_dir,
        "players",
        [{"line_no": n, "player_id": f"p{n}", "team": team} for n, team in players],
    )
    return append_rows(
        data_dir,
        "cup_matches",
        [dict(zip(MATCH_COLUMNS, match, strict=True)) for match in MATCHES],
    )


def test_home_attendance(spark, cup):
    assert collect_sorted_rows(reports.home_attendance(spark, cup)) == [
        (1, "Reds", 2, 301, 151),
        (2, "Blues", 1, 50, 50),
    ]


def test_season_goals(spark, cup):
    assert [
        set(row) for row in collect_sorted_rows(reports.season_goals(spark, cup))
    ] == [{"s1", 3, 4, 1.33}, {"s2", 2, 9, 4.5}]


def test_top_scorers_and_matches(spark, cup):
    scorers = collect_sorted_rows(reports.top_scorers(spark, cup))
    assert [(rank, player, goals) for rank, player, *_, goals in scorers] == [
        (1, "p2", 2),
        (2, "p1", 1),
    ]
    ranked_matches = collect_sorted_rows(
        reports.top_scoring_matches(spark, cup), "rank", "match_id", "total_goals"
    )
    assert ranked_matches == [
        (1, "m4", 7),
        (2, "m1", 3),
        (3, "m5", 2),
        (4, "m3", 1),
        (5, "m2", 0),
    ]


def test_tfidf(spark):
    corpus_df = create_local_df(
        spark,
        [(1, ["sea", "sea", "sky"]), (2, ["sea"]), (3, [])],
        "id int, terms array<string>",
    )
    sky_idf = math.log(3 / 2) + 1
    weights = {
        row[:2]: row[2]
        for row in collect_sorted_rows(
            compute_tfidf(corpus_df, ["id"]), "id", "term", "weight"
        )
    }
    l2_norm = math.hypot(2, sky_idf)
    assert weights == pytest.approx(
        {(1, "sea"): 2 / l2_norm, (1, "sky"): sky_idf / l2_norm, (2, "sea"): 1}
    )
