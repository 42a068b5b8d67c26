"""DuckDB reference queries for the expected output of the streaming jobs once all input is processed."""

from fieldlens.plans.football.dashboard_sql import SEASON_METRICS
from fieldlens.plans.football.views_sql import FOOTBALL_VIEWS, parse_integer_sql

VALIDATED_GOALS = f"""{FOOTBALL_VIEWS}
SELECT goal_id, match_id, pid, {parse_integer_sql("duration")} AS duration, assist, goal_desc,
    CASE
        WHEN match_id IS NOT NULL AND match_id NOT IN (SELECT match_id FROM cup_matches) THEN 'unknown_match'
        WHEN pid IS NOT NULL AND pid NOT IN (SELECT player_id FROM players) THEN 'unknown_player'
        ELSE 'loaded'
    END AS status
FROM distinct_goals"""

SEASON_STATS = f"{FOOTBALL_VIEWS} {SEASON_METRICS} FROM matches WHERE season IS NOT NULL GROUP BY season"
