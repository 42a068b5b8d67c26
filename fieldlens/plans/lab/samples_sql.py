"""DuckDB SQL for the lab samples in long format, shared by the other SQL modules."""

READINGS = """
WITH readings AS (
    SELECT sample_id, target, measure, if(isfinite(x), x, NULL) AS x
    FROM (SELECT sample_id, target, COLUMNS(* EXCLUDE (sample_id, target))::DOUBLE FROM lab_samples)
    UNPIVOT INCLUDE NULLS (x FOR measure IN (gravity, ph, osmo, cond, urea, calc))
),
diagnosed AS (FROM readings WHERE target IN (0, 1) AND x IS NOT NULL)"""
