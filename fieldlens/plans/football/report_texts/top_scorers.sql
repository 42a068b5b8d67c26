WITH leaders AS (
    SELECT player_id, first_name, last_name, team AS team_name, nationality, total_goals
    FROM players
    JOIN scorers USING (player_id)
    WHERE team_is_listed
    ORDER BY total_goals DESC, player_id
    LIMIT :limit
)
SELECT row_number() OVER (ORDER BY total_goals DESC, player_id) AS rank, * FROM leaders
