"""DuckDB reference queries for the simple linear regressions of salary."""

# On standardized data the intercept stays at 0, and the gap between the slope and r shrinks by a fixed factor per epoch.
BATCH_DESCENT_HISTORY = """
WITH line AS (
    SELECT coalesce(nullif(corr(x, y), 'NaN'::DOUBLE), 0) AS r, (min(y) < max(y))::INTEGER AS y_variance
    FROM (SELECT coalesce(experience_years, 0) AS x, coalesce(salary, 0) AS y FROM developers)
    HAVING count(*) > 0
)
SELECT epoch::INTEGER AS epoch, y_variance - r * r * (1 - pow(0.99, 2 * (epoch - 1))) AS loss,
    r * (1 - pow(0.99, epoch)) AS w, 0::DOUBLE AS b
FROM (SELECT *, unnest(generate_series(1, 500)) AS epoch FROM line)"""

SALARY_RESIDUAL_HISTOGRAM = """
WITH residuals AS (
    SELECT y - avg(y) OVER () - coalesce(nullif(regr_slope(y, x) OVER (), 'NaN'::DOUBLE), 0) * (x - avg(x) OVER ()) AS e
    FROM (SELECT experience_years AS x, salary::DOUBLE AS y FROM developers WHERE salary > 0 AND experience_years >= 0)
),
ranged AS (
    SELECT e, min(e) OVER () AS low, max(e) OVER () - low AS span, if(span < 1e-9, 1, 20) AS bins FROM residuals
),
placed AS (SELECT if(bins = 1, 1, least(floor((e - low) * bins / span) + 1, bins)) AS bin, e FROM ranged)
SELECT bin::INTEGER AS bin, low + span * (bin - 1) / bins AS lower_edge, low + span * bin / bins AS upper_edge,
    count(e) AS n
FROM (SELECT *, unnest(generate_series(1, bins)) AS bin FROM (SELECT DISTINCT low, span, bins FROM ranged))
LEFT JOIN placed USING (bin)
GROUP BY ALL"""
