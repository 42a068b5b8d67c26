WITH leaders AS (
    SELECT team_name, home_matches, total_attendance
    FROM (
        SELECT home_team AS team_name, count(*) AS home_matches, sum(attendance) AS total_attendance
        FROM matches
        WHERE attendance > 0
        GROUP BY home_team
    )
    SEMI JOIN teams USING (team_name)
    ORDER BY total_attendance DESC, team_name
    LIMIT :limit
)
SELECT
    row_number() OVER (ORDER BY total_attendance DESC, team_name) AS rank,
    *,
    CAST(round(CAST(total_attendance AS DECIMAL(20, 0)) / home_matches) AS BIGINT) AS avg_attendance
FROM leaders
