"""DuckDB reference queries for the dashboard metrics."""

from fieldlens.plans.football.views_sql import (
    FOOTBALL_VIEWS,
    rounded_mean_sql,
    top_ten_sql,
    parse_integer_sql,
)

HOME_ATTENDANCE_ALL = FOOTBALL_VIEWS + top_ten_sql(
    f"""
    SELECT home_team AS team_name, count(attendance) AS home_matches,
        coalesce(sum(attendance), 0)::BIGINT AS total_attendance,
        ({rounded_mean_sql("attendance", 0, half_to_even=True)})::BIGINT AS avg_attendance
    FROM match_rows
    WHERE home_team IS NOT NULL
    GROUP BY home_team""",
    "total_attendance DESC, team_name",
)

TOP_SCORERS_BY_NAME = FOOTBALL_VIEWS + top_ten_sql(
    """
    SELECT first_name, last_name, trim(first_name || ' ' || last_name, ' ') AS full_name, team, nationality,
        count(*) AS total_goals
    FROM goal_rows JOIN player_rows ON pid = player_id
    WHERE first_name || last_name || team || nationality IS NOT NULL
    GROUP BY ALL""",
    "total_goals DESC, first_name, last_name, team, nationality",
)

TOP_SCORER_NATIONALITIES = f"""
SELECT nationality, sum(total_goals)::BIGINT AS total_goals,
    sum(total_goals) / sum(sum(total_goals)) OVER () AS goal_share
FROM ({TOP_SCORERS_BY_NAME})
GROUP BY nationality"""

FIND_PLAYERS = f"""{FOOTBALL_VIEWS},
found AS (
    FROM (VALUES ('TÉLLURIK'), ('x vor '), ('ЛЬД'), ('nan'), ('.*')) AS needles(needle)
    JOIN player_rows ON contains(lower(concat_ws(' ', first_name, last_name)), lower(needle))
    QUALIFY row_number() OVER (PARTITION BY needle ORDER BY line_no) = 1
)
SELECT needle, player_id, coalesce(first_name, '') AS first_name, coalesce(last_name, '') AS last_name,
    team, nationality, position, {parse_integer_sql("height")} AS height, {parse_integer_sql("weight")} AS weight,
    count(pid) AS total_goals, count(DISTINCT match_id) AS matches_scored_in
FROM found LEFT JOIN goal_rows ON pid = player_id
GROUP BY ALL"""

STADIUM_USAGE_BY_NAME = f"""{FOOTBALL_VIEWS}
SELECT row_number() OVER (ORDER BY n_matches DESC, stadium, line_no)::INTEGER AS rank,
    stadium AS stadium_name, city, country, coalesce(capacity, 0) AS capacity, n_matches
FROM (SELECT stadium, count(*) AS n_matches FROM match_rows WHERE stadium IS NOT NULL GROUP BY stadium)
LEFT JOIN stadium_rows ON name = stadium
QUALIFY rank <= 10"""

SEASON_METRICS = f"""
SELECT season, count(*) AS n_matches, coalesce(sum(score_sum), 0)::BIGINT AS total_goals,
    {rounded_mean_sql("score_sum", 2, half_to_even=True)} AS avg_goals,
    {rounded_mean_sql("attendance", 2, half_to_even=True)} AS avg_attendance"""

SEASON_SUMMARY = f"{FOOTBALL_VIEWS} {SEASON_METRICS} FROM match_rows WHERE season IS NOT NULL GROUP BY season"

SEASON_SCORE_MEANS = f"""{FOOTBALL_VIEWS}
SELECT season,
    {rounded_mean_sql("home_team_score", 2, half_to_even=True)} AS avg_home_goals,
    {rounded_mean_sql("away_team_score", 2, half_to_even=True)} AS avg_away_goals,
    {rounded_mean_sql("score_sum", 2, half_to_even=True)} AS avg_total_goals
FROM match_rows
WHERE season IS NOT NULL
GROUP BY season"""

DATASET_OVERVIEW = """
SELECT
    (SELECT count(*) FROM stadiums) AS n_stadiums,
    (SELECT count(*) FROM teams) AS n_teams,
    (SELECT count(*) FROM players) AS n_players,
    (SELECT count(*) FROM managers) AS n_managers,
    (SELECT count(*) FROM cup_matches) AS n_matches,
    (SELECT count(*) FROM goals) AS n_goals,
    (SELECT coalesce(list(DISTINCT season ORDER BY season), []) FROM cup_matches WHERE season <> '') AS seasons"""
