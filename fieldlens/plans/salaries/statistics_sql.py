"""DuckDB reference queries for the salary statistics."""

_VALIDITY_CONDITIONS = {
    "salary": "salary > 0",
    "age": "age > 0",
    "experience_years": "experience_years >= 0",
}

SALARY_UNIVARIATE = " UNION ALL ".join(
    f"""
    SELECT '{column}' AS column_name, count(*) AS n, avg(x) AS mean, median(x) AS median, min(x) AS min_value,
        max(x) AS max_value, stddev_samp(x) AS std_dev
    FROM (SELECT {column}::DOUBLE AS x FROM developers WHERE {condition})"""
    for column, condition in _VALIDITY_CONDITIONS.items()
)

# Scale values by 100 so that bin assignment uses integer arithmetic.
NUMERIC_HISTOGRAMS = """
WITH hundredths AS (
    SELECT 'salary' AS column_name, 20 AS wanted, (salary * 100)::BIGINT AS x FROM developers WHERE salary > 0
    UNION ALL SELECT 'age', 15, age::BIGINT * 100 FROM developers WHERE age > 0
    UNION ALL SELECT 'experience_years', 15, experience_years::BIGINT * 100 FROM developers WHERE experience_years >= 0
    UNION ALL SELECT 'attendance', 50, attendance::BIGINT * 100 FROM cup_matches WHERE attendance IS NOT NULL
),
ranges AS (
    SELECT column_name, min(x) AS low, max(x) - min(x) AS span, if(span = 0, 1, max(wanted)) AS bins
    FROM hundredths
    GROUP BY column_name
),
placed AS (
    SELECT column_name, least((x - low) * bins // greatest(span, 1) + 1, bins) AS bin, x
    FROM hundredths JOIN ranges USING (column_name)
)
SELECT column_name, bin::INTEGER AS bin, (low + span * (bin - 1) / bins) / 100 AS lower_edge,
    (low + span * bin / bins) / 100 AS upper_edge, count(x) AS n
FROM (SELECT *, unnest(generate_series(1, bins)) AS bin FROM ranges) LEFT JOIN placed USING (column_name, bin)
GROUP BY ALL"""

SALARY_GROUP_STATS = " UNION ALL ".join(f"""
    SELECT '{dimension}' AS dimension, {dimension} AS category,
        row_number() OVER (ORDER BY round(avg(salary), 10) DESC, {dimension})::INTEGER AS rank,
        count(*) AS n, avg(salary) AS mean_salary, stddev_samp(salary) AS std_salary
    FROM developers
    WHERE {" AND ".join(_VALIDITY_CONDITIONS.values())} AND {dimension} <> ''
    GROUP BY {dimension}""" for dimension in ("programming_language", "city"))
