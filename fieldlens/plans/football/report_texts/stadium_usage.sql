WITH hosted AS (
    SELECT stadium AS name, stadium_city AS city, count(*) AS n FROM matches GROUP BY stadium, stadium_city
),
leaders AS (
    SELECT name AS stadium_name, city, country, capacity, coalesce(n, 0) AS n_matches
    FROM stadiums
    LEFT JOIN hosted USING (name, city)
    ORDER BY n_matches DESC, stadium_name, city
    LIMIT :limit
)
SELECT row_number() OVER (ORDER BY n_matches DESC, stadium_name, city) AS rank, * FROM leaders
