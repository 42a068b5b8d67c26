"""DuckDB reference queries for the loaded tables and key constraint checks."""

from fieldlens.plans.football.views_sql import (
    FOOTBALL_VIEWS,
    parse_birth_date_sql,
    parse_integer_sql,
)

TYPED_MATCHES = f"""{FOOTBALL_VIEWS}
SELECT match_id, season,
    CASE WHEN regexp_full_match(
        date_time, '(?i)[0-9]{{2}}-[a-z]{{3}}-[0-9]{{2}} (0[1-9]|1[0-2])([.][0-5][0-9]){{2}}[.][0-9]{{1,9}} [ap]m'
    ) THEN try_strptime(date_time[1:18] || upper(date_time[-3:]), '%d-%b-%y %I.%M.%S %p')
        + to_microseconds(rpad(date_time[20:-4], 6, '0')::BIGINT)
    END AS date_time,
    home_team, away_team, stadium, city AS stadium_city, home_team_score, away_team_score, penalty_shoot_out, attendance
FROM matches LEFT JOIN cities ON name = stadium"""

TYPED_PLAYERS = f"""{FOOTBALL_VIEWS}
SELECT line_no, player_id, first_name, last_name, trim(concat(first_name, ' ', last_name), ' ') AS full_name,
    nationality, {parse_birth_date_sql("dob")} AS dob, team, {parse_integer_sql("jersey_number")} AS jersey_number, position,
    {parse_integer_sql("height")} AS height, {parse_integer_sql("weight")} AS weight, foot
FROM player_rows"""

KEYED_MANAGERS = f"""{FOOTBALL_VIEWS}
SELECT row_number() OVER (ORDER BY line_no) AS manager_id, first_name, last_name, nationality,
    {parse_birth_date_sql("dob")} AS dob, team
FROM manager_rows"""

_KEY_RULES = [
    f"""
    SELECT '{table}' AS table_name, '{key}' AS column_name, 'null_key' AS rule,
        count(*) FILTER ({key.replace(",", " || ")} IS NULL) AS bad_rows, 0::BIGINT AS bad_values
    FROM {source_view}
    UNION ALL
    SELECT '{table}', '{key}', 'repeated_key', coalesce(sum(n - 1), 0)::BIGINT, count(*) FILTER (n > 1)
    FROM (SELECT count(*) AS n FROM {source_view} WHERE {key.replace(",", " || ")} IS NOT NULL GROUP BY {key})"""
    for table, source_view, key in (
        ("stadiums", "stadium_rows", "name,city"),
        ("teams", "team_rows", "team_name"),
        ("players", "player_rows", "player_id"),
        ("cup_matches", "match_rows", "match_id"),
        ("goals", "goal_rows", "goal_id"),
    )
]
_ORPHAN_RULES = [
    f"""
    SELECT '{table}', '{column}', 'orphan', count({column}), count(DISTINCT {column})
    FROM {child_view} AS child ANTI JOIN {parent_view} AS parent ON child.{column} = parent.{parent_key}"""
    for table, child_view, column, parent_view, parent_key in (
        ("teams", "team_rows", "home_stadium", "stadium_rows", "name"),
        ("cup_matches", "match_rows", "stadium", "stadium_rows", "name"),
        ("players", "player_rows", "team", "team_rows", "team_name"),
        ("managers", "manager_rows", "team", "team_rows", "team_name"),
        ("cup_matches", "match_rows", "home_team", "team_rows", "team_name"),
        ("cup_matches", "match_rows", "away_team", "team_rows", "team_name"),
        ("goals", "goal_rows", "match_id", "match_rows", "match_id"),
        ("goals", "goal_rows", "pid", "player_rows", "player_id"),
    )
]
KEY_VIOLATIONS = FOOTBALL_VIEWS + " UNION ALL ".join(_KEY_RULES + _ORPHAN_RULES)

MISSING_STADIUM_CITIES = f"""{FOOTBALL_VIEWS}
SELECT table_name, stadium, name IS NOT NULL AS is_listed
FROM (
    SELECT 'teams' AS table_name, home_stadium AS stadium FROM team_rows
    UNION
    SELECT 'cup_matches', stadium FROM match_rows
)
LEFT JOIN cities ON name = stadium
WHERE stadium IS NOT NULL AND city IS NULL"""

_AUDIT_COUNTS = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, count(*) AS rows_read, (SELECT count(*) FROM {loaded_view}) AS rows_loaded,
        count(*) - count({key}) AS null_keys, count({key}) - count(DISTINCT {key}) AS repeats
    FROM {source_view}"""
    for table, source_view, key, loaded_view in (
        (
            "stadiums",
            "stadium_rows",
            "length(name) || ':' || name || city",
            "first_stadiums",
        ),
        ("teams", "team_rows", "team_name", "kept_teams"),
        ("players", "player_rows", "player_id", "kept_players"),
        ("managers", "manager_rows", "line_no", "kept_managers"),
        ("cup_matches", "match_rows", "match_id", "kept_matches"),
        ("goals", "goal_rows", "goal_id", "kept_goals"),
    )
)
# A stadium name that resolves to a city always matches a loaded stadium, so the two stadium foreign keys reject no rows.
LOAD_ACCOUNTS = f"""{FOOTBALL_VIEWS},
kept_teams AS (SELECT DISTINCT team_name FROM team_rows WHERE team_name IS NOT NULL),
kept_players AS (
    SELECT player_id FROM first_players WHERE player_id IS NOT NULL AND (team IS NULL OR team IN (FROM kept_teams))
),
kept_managers AS (FROM manager_rows WHERE team IS NULL OR team IN (FROM kept_teams)),
kept_matches AS (
    SELECT match_id FROM matches
    WHERE match_id IS NOT NULL
        AND (home_team IS NULL OR home_team IN (FROM kept_teams))
        AND (away_team IS NULL OR away_team IN (FROM kept_teams))
),
kept_goals AS (
    FROM distinct_goals
    WHERE goal_id IS NOT NULL
        AND (match_id IS NULL OR match_id IN (FROM kept_matches))
        AND (pid IS NULL OR pid IN (FROM kept_players))
)
SELECT *, rows_read - rows_loaded - null_keys - repeats AS orphans FROM ({_AUDIT_COUNTS})"""
