SELECT
    player_id, first_name, last_name, team AS current_team, nationality, position, height, weight,
    coalesce(total_goals, 0) AS total_goals,
    coalesce(matches_scored_in, 0) AS matches_scored_in
FROM players
LEFT JOIN scorers USING (player_id)
WHERE first_name = :first_name AND last_name = :last_name AND team_is_listed
