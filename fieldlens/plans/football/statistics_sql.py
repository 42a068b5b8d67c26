"""DuckDB reference queries for the match statistics."""

from itertools import product

from fieldlens.plans.football.views_sql import (
    FOOTBALL_VIEWS,
    label_code_sql,
    pearson_sql,
)

_SCORE_COLUMNS = ("home_team_score", "away_team_score")
_MATCH_METRICS = (
    "(SELECT *, score_sum AS total_goals, score_gap AS goal_difference FROM matches)"
)

MATCH_NUMERIC_PROFILE = FOOTBALL_VIEWS + " UNION ALL ".join(
    f"""
    SELECT '{column}' AS column_name, count(x) AS n, 1 - count(x) / nullif(count(*), 0) AS missing_share,
        min(x) AS min_value, max(x) AS max_value, avg(x) AS mean, var_samp(x) AS variance,
        quantile_cont(x, 0.1) AS q10, quantile_cont(x, 0.25) AS q25, quantile_cont(x, 0.5) AS median,
        quantile_cont(x, 0.75) AS q75, quantile_cont(x, 0.9) AS q90
    FROM (SELECT {column}::DOUBLE AS x FROM {_MATCH_METRICS})"""
    for column in (*_SCORE_COLUMNS, "penalty_shoot_out", "attendance", "total_goals")
)

ATTENDANCE_CORRELATIONS = FOOTBALL_VIEWS + " UNION ALL ".join(
    f"SELECT '{a}' AS column_a, '{b}' AS column_b, {pearson_sql(a, b)} FROM {_MATCH_METRICS} WHERE attendance IS NOT NULL"
    for a, b in product(
        (*_SCORE_COLUMNS, "total_goals", "goal_difference", "attendance"), repeat=2
    )
)

_FEATURES = {name: name for name in (*_SCORE_COLUMNS, "attendance")} | {
    name: label_code_sql(name)
    for name in ("season", "stadium", "home_team", "away_team")
}
_FEATURE_CORRELATIONS = " UNION ALL ".join(
    f"SELECT '{name}' AS feature, {pearson_sql('x', 'score_sum')} FROM (SELECT {expr} AS x, score_sum FROM matches)"
    for name, expr in _FEATURES.items()
)
GOAL_TARGET_CORRELATIONS = f"""{FOOTBALL_VIEWS}
SELECT feature, row_number() OVER (ORDER BY round(r, 12) DESC NULLS LAST, feature)::INTEGER AS rank, n, r
FROM ({_FEATURE_CORRELATIONS})"""

GOAL_BASELINE_METRICS = FOOTBALL_VIEWS + " UNION ALL ".join(
    f"""
    SELECT '{model}' AS model, count(*) AS n, count(*) FILTER (y = 0) AS n_zero, avg(abs(e)) AS mae,
        avg(e * e) AS mse, sqrt(mse) AS rmse, 1 - mse / nullif(var_pop(y), 0) AS r2,
        100 * avg(abs(e / nullif(y, 0))) AS mape
    FROM (
        SELECT score_sum AS y, score_sum - avg(score_sum) OVER ({window}) AS e
        FROM matches
        WHERE score_sum IS NOT NULL AND season IS NOT NULL AND home_team IS NOT NULL
    )"""
    for model, window in (
        ("overall_mean", ""),
        ("season_mean", "PARTITION BY season"),
        ("home_team_mean", "PARTITION BY home_team"),
    )
)
