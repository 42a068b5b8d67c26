SELECT
    season,
    count(*) AS n_matches,
    CAST(round(try_divide(CAST(sum(n_goals) AS DECIMAL(20, 0)), count(n_goals)), 2) AS DOUBLE) AS avg_goals,
    sum(n_goals) AS total_goals
FROM (SELECT season, CAST(home_team_score AS BIGINT) + away_team_score AS n_goals FROM matches)
GROUP BY season
