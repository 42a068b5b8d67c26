WITH listed AS (
    SELECT player_id, team FROM registrations WHERE team_is_listed
),
leaders AS (
    SELECT player_id, teams_count
    FROM (SELECT player_id, count(*) AS teams_count FROM listed GROUP BY player_id)
    SEMI JOIN scorers USING (player_id)
    WHERE teams_count > 1
    ORDER BY teams_count DESC, player_id
    LIMIT :limit
),
-- There are at most :limit leaders.
lists AS (
    SELECT /*+ BROADCAST(leaders) */
        player_id, teams_count, listagg(team, ', ') WITHIN GROUP (ORDER BY team) AS teams_list
    FROM listed
    JOIN leaders USING (player_id)
    GROUP BY player_id, teams_count
)
SELECT /*+ BROADCAST(lists) */
    row_number() OVER (ORDER BY teams_count DESC, player_id) AS rank,
    player_id,
    first_name,
    last_name,
    teams_count,
    teams_list
FROM lists
JOIN players USING (player_id)
