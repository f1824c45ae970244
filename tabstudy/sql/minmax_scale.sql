-- Two-half sweep means min-max scaled within each target, halves pooled.
WITH d AS (SELECT DISTINCT * FROM fold_scores WHERE experiment = 'experiment_2' AND set_index <> 999),
m AS (SELECT run_id, set_index, target, half, budget, avg(CASE WHEN auc::varchar ILIKE '%nan%' THEN NULL ELSE auc END) AS auc_mean FROM d GROUP BY ALL)
SELECT run_id, set_index, target, half, auc_mean,
  CASE WHEN max(auc_mean) OVER w > min(auc_mean) OVER w THEN (auc_mean - min(auc_mean) OVER w) / (max(auc_mean) OVER w - min(auc_mean) OVER w) END AS scaled
FROM m WINDOW w AS (PARTITION BY run_id, target)
