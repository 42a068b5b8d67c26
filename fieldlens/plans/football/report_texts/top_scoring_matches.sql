WITH leaders AS (
    SELECT
        match_id, season, home_team, away_team, home_team_score, away_team_score,
        CAST(home_team_score AS BIGINT) + away_team_score AS total_goals
    FROM matches
    ORDER BY total_goals DESC NULLS LAST, match_id
    LIMIT :limit
)
SELECT row_number() OVER (ORDER BY total_goals DESC NULLS LAST, match_id) AS rank, * FROM leaders
