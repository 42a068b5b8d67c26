"""DuckDB reference queries for the standard reports."""

from fieldlens.plans.football.views_sql import (
    FOOTBALL_VIEWS,
    rounded_mean_sql,
    top_ten_sql,
    parse_integer_sql,
)

HOME_ATTENDANCE = FOOTBALL_VIEWS + top_ten_sql(
    f"""
    SELECT home_team AS team_name, count(*) AS home_matches, sum(attendance)::BIGINT AS total_attendance,
        ({rounded_mean_sql("attendance", 0, half_to_even=False)})::BIGINT AS avg_attendance
    FROM matches
    WHERE attendance > 0 AND home_team IN (SELECT team_name FROM team_rows)
    GROUP BY home_team""",
    "total_attendance DESC, team_name",
)

TOP_SCORERS = FOOTBALL_VIEWS + top_ten_sql(
    """
    SELECT player_id, first_name, last_name, team AS team_name, nationality, count(*) AS total_goals
    FROM first_players JOIN distinct_goals ON pid = player_id
    WHERE team IN (SELECT team_name FROM team_rows)
    GROUP BY ALL""",
    "total_goals DESC, player_id",
)

PLAYER_PROFILE = f"""{FOOTBALL_VIEWS}
SELECT player_id, first_name, last_name, team AS current_team, nationality, position,
    {parse_integer_sql("height")} AS height, {parse_integer_sql("weight")} AS weight,
    count(pid) AS total_goals, count(DISTINCT matches.match_id) AS matches_scored_in
FROM first_players
LEFT JOIN distinct_goals ON pid = player_id
LEFT JOIN matches ON matches.match_id = distinct_goals.match_id
WHERE first_name = 'Orvaneth' AND last_name = 'Téllurik' AND team IN (SELECT team_name FROM team_rows)
GROUP BY ALL"""

STADIUM_USAGE = FOOTBALL_VIEWS + top_ten_sql(
    """
    SELECT name AS stadium_name, city, country, capacity, count(stadium) AS n_matches
    FROM first_stadiums LEFT JOIN (matches JOIN cities ON name = stadium) USING (name, city)
    GROUP BY ALL""",
    "n_matches DESC, stadium_name, city",
)

SEASON_GOALS = f"""{FOOTBALL_VIEWS}
SELECT season, count(*) AS n_matches, {rounded_mean_sql("score_sum", 2, half_to_even=False)} AS avg_goals,
    sum(score_sum)::BIGINT AS total_goals
FROM matches
GROUP BY season"""

HOME_GOAL_DIFFERENCE = FOOTBALL_VIEWS + top_ten_sql(
    """
    SELECT home_team, count(*) AS home_matches, sum(home_team_score)::BIGINT AS goals_scored,
        sum(away_team_score)::BIGINT AS goals_conceded, goals_scored - goals_conceded AS goal_difference
    FROM matches
    GROUP BY home_team
    HAVING count(*) > 5""",
    "goal_difference DESC NULLS LAST, home_team NULLS LAST",
)

MULTI_TEAM_SCORERS = FOOTBALL_VIEWS + top_ten_sql(
    """
    SELECT player_id, first_name, last_name, count(*) AS teams_count,
        string_agg(spell, ', ' ORDER BY spell) AS teams_list
    FROM first_players JOIN (SELECT DISTINCT player_id, team AS spell FROM player_rows) USING (player_id)
    WHERE spell IN (SELECT team_name FROM team_rows) AND player_id IN (SELECT pid FROM goal_rows)
    GROUP BY ALL
    HAVING count(*) > 1""",
    "teams_count DESC, player_id",
)

TOP_SCORING_MATCHES = FOOTBALL_VIEWS + top_ten_sql(
    """
    SELECT match_id, season, home_team, away_team, home_team_score, away_team_score, score_sum AS total_goals
    FROM matches""",
    "total_goals DESC NULLS LAST, match_id",
)
