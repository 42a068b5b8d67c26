"""DuckDB reference queries for the wine summaries and brute-force k-NN quality predictions."""

_READINGS_CTE = """
WITH readings AS (
    FROM wines UNPIVOT (x FOR measure IN (COLUMNS(* EXCLUDE (wine_id, quality)))) WHERE isfinite(x)
),
complete AS (FROM readings QUALIFY count(*) OVER (PARTITION BY wine_id) = 11),
scaler AS (
    SELECT measure, avg(x) AS mean, if(min(x) = max(x), 1, stddev_pop(x)) AS deviation
    FROM complete
    WHERE quality IS NOT NULL
    GROUP BY measure
),
scaled AS (SELECT *, (x - mean) / deviation AS z FROM complete JOIN scaler USING (measure)),
points AS (SELECT wine_id, quality, list(z ORDER BY measure) AS z FROM scaled GROUP BY ALL)"""

WINE_SUMMARY = """
SELECT column_name, count(x) AS n, avg(x) AS mean, stddev_samp(x) AS std_dev, min(x) AS min_value,
    quantile_cont(x, 0.25) AS q25, median(x) AS median, quantile_cont(x, 0.75) AS q75, max(x) AS max_value
FROM (
    SELECT column_name, if(isfinite(x), x, NULL) AS x
    FROM (SELECT COLUMNS(* EXCLUDE wine_id)::DOUBLE FROM wines)
    UNPIVOT INCLUDE NULLS (x FOR column_name IN (COLUMNS(*)))
)
GROUP BY column_name"""

NEIGHBOR_GRADES = f"""{_READINGS_CTE}
SELECT wine_id, list_avg(min_by(quality, (round(distance, 11), neighbor_id), 5)) AS predicted_quality,
    list_max(min(distance, 5)) AS farthest_distance
FROM (
    SELECT asked.wine_id, known.wine_id AS neighbor_id, known.quality, list_distance(asked.z, known.z) AS distance
    FROM points AS asked JOIN points AS known ON asked.quality IS NULL AND known.quality IS NOT NULL
)
GROUP BY wine_id"""

GRADE_PROFILES = f"""{_READINGS_CTE}
SELECT quality, measure, count(*) AS n, count(*) / sum(count(*)) OVER (PARTITION BY measure) AS group_share,
    avg(x) AS centre, avg(z) AS centre_z
FROM scaled
WHERE quality IS NOT NULL
GROUP BY quality, measure"""

GRADE_DAVIES_BOULDIN = f"""{_READINGS_CTE},
centroids AS (
    SELECT quality, list(z ORDER BY measure) AS centroid
    FROM (SELECT quality, measure, avg(z) AS z FROM scaled GROUP BY ALL)
    GROUP BY quality
),
grades AS (
    SELECT quality, centroid, avg(list_distance(z, centroid)) AS scatter
    FROM points JOIN centroids USING (quality)
    GROUP BY ALL
),
worst AS (
    SELECT own.quality, own.scatter, other.quality AS worst_quality,
        list_distance(own.centroid, other.centroid) AS gap,
        if(gap < 1e-12, 0, (own.scatter + other.scatter) / gap) AS worst_ratio
    FROM grades AS own LEFT JOIN grades AS other ON own.quality <> other.quality
    QUALIFY row_number() OVER (PARTITION BY own.quality ORDER BY round(worst_ratio, 10) DESC, other.quality) = 1
)
SELECT * EXCLUDE gap, avg(worst_ratio) OVER () AS davies_bouldin FROM worst"""
