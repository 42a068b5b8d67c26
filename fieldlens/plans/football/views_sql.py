"""DuckDB SQL for the football views and conversions, shared by the other SQL modules."""

FOOTBALL_VIEWS = """
WITH stadium_rows AS (
    SELECT line_no, nullif(name, '') AS name, nullif(city, '') AS city, nullif(country, '') AS country, capacity
    FROM stadiums
),
team_rows AS (SELECT nullif(COLUMNS(*), '') FROM teams),
player_rows AS (SELECT line_no, nullif(COLUMNS(* EXCLUDE line_no), '') FROM players),
manager_rows AS (SELECT line_no, nullif(COLUMNS(* EXCLUDE line_no), '') FROM managers),
goal_rows AS (SELECT nullif(COLUMNS(*), '') FROM goals),
match_rows AS (
    SELECT
        nullif(COLUMNS(['match_id', 'season', 'date_time', 'home_team', 'away_team', 'stadium']), ''),
        home_team_score, away_team_score, penalty_shoot_out, attendance,
        home_team_score::BIGINT + away_team_score AS score_sum,
        abs(home_team_score::BIGINT - away_team_score) AS score_gap
    FROM cup_matches
),
matches AS (SELECT DISTINCT * FROM match_rows),
distinct_goals AS (SELECT DISTINCT * FROM goal_rows),
first_players AS (FROM player_rows QUALIFY row_number() OVER (PARTITION BY player_id ORDER BY line_no) = 1),
first_stadiums AS (
    FROM stadium_rows
    WHERE name IS NOT NULL AND city IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY name, city ORDER BY line_no) = 1
),
cities AS (
    SELECT name, city FROM stadium_rows QUALIFY row_number() OVER (PARTITION BY name ORDER BY line_no DESC) = 1
)"""


def parse_integer_sql(expr: str) -> str:
    """Build SQL that parses a plain decimal string and rounds it to an integer."""
    return f"""CASE WHEN regexp_full_match({expr}, ' *[+-]?[0-9]+([.][0-9]+)? *')
        THEN try_cast(round(try_cast(trim({expr}) AS DECIMAL(38, 20))) AS INTEGER) END"""


def parse_birth_date_sql(expr: str) -> str:
    """Build SQL that parses a date in month.day.year or year-month-day format."""
    return f"""CASE
        WHEN {expr} LIKE '%0000%' THEN NULL
        WHEN regexp_full_match(trim({expr}), '[0-9]{{1,2}}[.][0-9]{{1,2}}[.][0-9]{{4}}')
            THEN try_strptime(trim({expr}), '%m.%d.%Y')
        WHEN regexp_full_match(trim({expr}), '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
            THEN try_strptime(trim({expr}), '%Y-%m-%d') END"""


def rounded_mean_sql(expr: str, scale: int, half_to_even: bool) -> str:
    """Build SQL for the mean of an integer expression, rounded to ``scale`` decimals using integer arithmetic."""
    scaled_sum = f"(abs(sum({expr})) * {10**scale})"
    n = f"count({expr})"
    tie_adjustment = (
        f"({scaled_sum} % (2 * {n}) * 2 = {n})::INTEGER" if half_to_even else "0"
    )
    return f"(sign(sum({expr})) * ((2 * {scaled_sum} + {n}) // (2 * {n}) - {tie_adjustment}))::DOUBLE / {10**scale}"


def top_ten_sql(query: str, order_by: str) -> str:
    """Build SQL that selects the top ten rows of a query with their rank."""
    return f"SELECT row_number() OVER (ORDER BY {order_by})::INTEGER AS rank, * FROM ({query}) QUALIFY rank <= 10"


def label_code_sql(column: str) -> str:
    """Build SQL that label-encodes a column by each value's zero-based index among the sorted distinct values."""
    return f"CASE WHEN {column} IS NOT NULL THEN dense_rank() OVER (ORDER BY {column} NULLS LAST) - 1 END"


def pearson_sql(x: str, y: str) -> str:
    """Build SQL for the non-null pair count ``n`` and Pearson correlation ``r`` of two variables."""
    return (
        f"regr_count({x}, {y})::BIGINT AS n, nullif(corr({x}, {y}), 'NaN'::DOUBLE) AS r"
    )
