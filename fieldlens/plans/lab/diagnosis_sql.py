"""DuckDB reference queries for standardization and brute-force k-NN classification."""

from fieldlens.plans.lab.samples_sql import READINGS

STANDARDIZED_READINGS = f"""{READINGS},
scaler AS (
    SELECT measure, avg(x) AS mean, if(min(x) = max(x), 1, stddev_pop(x)) AS deviation
    FROM readings
    WHERE target IS NOT NULL
    GROUP BY measure
)
SELECT sample_id, measure, (x - mean) / deviation AS z_score, if(mean IS NULL, NULL, x) AS restored
FROM readings LEFT JOIN scaler USING (measure)"""

NEIGHBOR_VOTES = f"""{READINGS},
complete AS (FROM readings QUALIFY count(x) OVER (PARTITION BY sample_id) = 6),
scaler AS (
    SELECT measure, avg(x) AS mean, if(min(x) = max(x), 1, stddev_pop(x)) AS deviation
    FROM complete
    WHERE target IN (0, 1)
    GROUP BY measure
),
points AS (
    SELECT sample_id, target, list((x - mean) / deviation ORDER BY measure) AS z
    FROM complete JOIN scaler USING (measure)
    GROUP BY ALL
)
SELECT asked.sample_id,
    list_avg(min_by(known.target, (round(list_distance(asked.z, known.z), 11), known.sample_id), 5)) AS probability,
    (probability > 0.5)::INTEGER AS predicted
FROM points AS asked JOIN points AS known ON asked.target IS NULL AND known.target IN (0, 1)
GROUP BY asked.sample_id"""
