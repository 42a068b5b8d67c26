"""DuckDB reference queries for the match feature tables."""

from fieldlens.plans.football.views_sql import FOOTBALL_VIEWS, label_code_sql

_CATEGORICAL_COLUMNS = ("home_team", "away_team", "stadium", "season")

MATCH_CATEGORY_CODES = FOOTBALL_VIEWS + " UNION ALL ".join(
    f"""
    SELECT DISTINCT '{column}' AS column_name, {column} AS category, {label_code_sql(column)} AS code
    FROM matches
    WHERE attendance IS NOT NULL AND {column} IS NOT NULL"""
    for column in _CATEGORICAL_COLUMNS
)

ATTENDANCE_FEATURES = f"""{FOOTBALL_VIEWS}
SELECT match_id, {", ".join(f"coalesce({label_code_sql(column)}, 0) AS {column}_code" for column in _CATEGORICAL_COLUMNS)},
    coalesce(home_team_score, 0) AS home_team_score, coalesce(away_team_score, 0) AS away_team_score,
    coalesce(score_sum, 0) AS total_goals, coalesce(score_gap, 0) AS goal_difference, attendance,
    home_team || away_team || stadium || season || score_sum IS NOT NULL AS is_complete
FROM matches
WHERE attendance IS NOT NULL"""

LATEST_SEASON_CODES = f"""{FOOTBALL_VIEWS},
earlier AS (FROM matches WHERE season < (SELECT max(season) FROM matches))
SELECT match_id, coalesce(home, 0) AS home_team_code, coalesce(away, 0) AS away_team_code,
    coalesce(ground, 0) AS stadium_code, (3 - list_count([home, away, ground]))::INTEGER AS n_unseen
FROM matches
LEFT JOIN (SELECT DISTINCT home_team, {label_code_sql("home_team")} AS home FROM earlier) USING (home_team)
LEFT JOIN (SELECT DISTINCT away_team, {label_code_sql("away_team")} AS away FROM earlier) USING (away_team)
LEFT JOIN (SELECT DISTINCT stadium, {label_code_sql("stadium")} AS ground FROM earlier) USING (stadium)
WHERE season = (SELECT max(season) FROM matches)"""

HOME_WIN_FEATURES = f"""{FOOTBALL_VIEWS}
SELECT match_id, attendance,
    avg(home_team_score) OVER (PARTITION BY home_team) AS home_team_avg_score,
    avg(away_team_score) OVER (PARTITION BY away_team) AS away_team_avg_score,
    coalesce(home_team_score > away_team_score, false)::INTEGER AS home_win
FROM matches
QUALIFY attendance + home_team_avg_score + away_team_avg_score IS NOT NULL AND home_team || away_team IS NOT NULL"""
