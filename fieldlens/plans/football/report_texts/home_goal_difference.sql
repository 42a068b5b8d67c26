WITH leaders AS (
    SELECT
        home_team,
        count(*) AS home_matches,
        sum(home_team_score) AS goals_scored,
        sum(away_team_score) AS goals_conceded,
        sum(home_team_score) - sum(away_team_score) AS goal_difference
    FROM matches
    GROUP BY home_team
    HAVING home_matches > 5
    ORDER BY goal_difference DESC NULLS LAST, home_team NULLS LAST
    LIMIT :limit
)
SELECT row_number() OVER (ORDER BY goal_difference DESC NULLS LAST, home_team NULLS LAST) AS rank, * FROM leaders
