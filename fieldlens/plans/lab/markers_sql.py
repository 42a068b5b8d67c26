"""DuckDB reference queries for each measure's classification metrics and ROC curve."""

from fieldlens.plans.lab.samples_sql import READINGS

MARKER_METRICS = f"""{READINGS},
ranked AS (
    SELECT *, median(x) OVER (PARTITION BY measure) AS threshold,
        rank() OVER (PARTITION BY measure ORDER BY x) + (count(*) OVER (PARTITION BY measure, x) - 1) / 2 AS mid_rank
    FROM diagnosed
)
SELECT measure, threshold,
    count(*) FILTER (target = 1 AND x > threshold) AS tp, count(*) FILTER (target = 0 AND x > threshold) AS fp,
    count(*) FILTER (target = 1 AND x <= threshold) AS fn, count(*) FILTER (target = 0 AND x <= threshold) AS tn,
    (tp + tn) / count(*) AS accuracy, tp / greatest(tp + fp, 1) AS precision, tp / greatest(tp + fn, 1) AS recall,
    2 * tp / greatest(2 * tp + fp + fn, 1) AS f1,
    (sum(mid_rank * target) - (tp + fn) * (tp + fn + 1) / 2) / nullif((tp + fn) * (fp + tn), 0) AS roc_auc
FROM ranked
GROUP BY measure, threshold"""

MARKER_ROC_CURVES = f"""{READINGS}
SELECT measure, row_number() OVER downwards AS point_no, x AS threshold,
    sum(sum(1 - target)) OVER downwards / nullif(sum(sum(1 - target)) OVER whole, 0) AS fpr,
    sum(sum(target)) OVER downwards / nullif(sum(sum(target)) OVER whole, 0) AS tpr
FROM diagnosed
GROUP BY measure, x
WINDOW whole AS (PARTITION BY measure), downwards AS (PARTITION BY measure ORDER BY x DESC)"""
