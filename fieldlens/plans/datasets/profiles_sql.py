"""DuckDB reference queries for the profiling jobs."""


def _unpivot_tables_sql(*tables: str) -> str:
    """Build SQL that unpivots the tables to one ``(table_name, column_name, kind, text)`` row per cell."""
    return " UNION ALL ".join(f"""
        SELECT '{table}' AS table_name, column_name, cell[1] AS kind, cell[2] AS text
        FROM (SELECT [typeof(COLUMNS(*)), COLUMNS(*)::VARCHAR] FROM {table})
        UNPIVOT (cell FOR column_name IN (COLUMNS(*)))""" for table in tables)


MISSING_REPORT = f"""
SELECT table_name, column_name, count(*) AS n_rows,
    count(*) FILTER (coalesce(text, '') = '' OR (kind = 'DOUBLE' AND text LIKE '%nan')) AS n_missing,
    100 * n_missing / n_rows AS missing_pct
FROM ({_unpivot_tables_sql("cup_matches", "goals", "players", "developers", "lab_samples", "wines")})
GROUP BY table_name, column_name"""

CATEGORICAL_PROFILE = f"""
SELECT table_name, column_name, coalesce(sum(n) FILTER (text IS NULL), 0) / sum(n) AS missing_share,
    count(text) AS n_distinct, any_value(text ORDER BY n DESC, text) AS mode_value,
    coalesce(max(n) FILTER (text IS NOT NULL), 0) AS mode_count
FROM (
    SELECT table_name, column_name, nullif(text, '') AS text, count(*) AS n
    FROM ({_unpivot_tables_sql("cup_matches", "players", "developers")})
    WHERE kind = 'VARCHAR'
    GROUP BY ALL
)
GROUP BY table_name, column_name"""

CLASS_BALANCE = """
SELECT label_name, label_value, count(*) AS n, count(*) / sum(count(*)) OVER (PARTITION BY label_name) AS class_share
FROM (
    SELECT 'target' AS label_name, target AS label_value FROM lab_samples
    UNION ALL
    SELECT 'quality', quality FROM wines
    UNION ALL
    SELECT 'home_win', coalesce(home_team_score > away_team_score, false)::INTEGER
    FROM (SELECT DISTINCT * FROM cup_matches)
)
WHERE label_value IS NOT NULL
GROUP BY label_name, label_value"""
