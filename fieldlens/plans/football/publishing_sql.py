"""DuckDB reference queries for the published outputs."""

from fieldlens.plans.football import reports_sql
from fieldlens.plans.football.views_sql import FOOTBALL_VIEWS

REPORT_CONTROL_TOTALS = " UNION ALL ".join(
    f"""SELECT '{name}' AS report, count(*) AS rows_written, coalesce(sum({column}), 0)::BIGINT AS control_total
    FROM ({query})"""
    for name, column, query in (
        ("home_attendance", "total_attendance", reports_sql.HOME_ATTENDANCE),
        ("top_scorers", "total_goals", reports_sql.TOP_SCORERS),
        ("player_profile", "total_goals", reports_sql.PLAYER_PROFILE),
        ("stadium_usage", "n_matches", reports_sql.STADIUM_USAGE),
        ("season_goals", "total_goals", reports_sql.SEASON_GOALS),
        ("home_goal_difference", "goal_difference", reports_sql.HOME_GOAL_DIFFERENCE),
        ("multi_team_scorers", "teams_count", reports_sql.MULTI_TEAM_SCORERS),
        ("top_scoring_matches", "total_goals", reports_sql.TOP_SCORING_MATCHES),
    )
)

MATCH_JSON = f"""{FOOTBALL_VIEWS}
SELECT match_id, score_sum AS total_goals,
    json_object(
        'MATCH_ID', match_id, 'SEASON', season, 'HOME_TEAM', home_team, 'AWAY_TEAM', away_team,
        'HOME_TEAM_SCORE', home_team_score, 'AWAY_TEAM_SCORE', away_team_score, 'TOTAL_GOALS', score_sum
    )::VARCHAR AS record
FROM matches"""
