-- Mean fold score per configuration, target, half and budget over distinct rows.
WITH d AS (SELECT DISTINCT * FROM fold_scores),
c AS (SELECT run_id, experiment, set_index, target, half, budget, cv, CASE WHEN auc::varchar ILIKE '%nan%' THEN NULL ELSE auc END AS auc FROM d)
SELECT run_id, experiment, set_index, target, half, budget,
       avg(auc) AS auc_mean,
       CAST(count(DISTINCT CASE WHEN auc IS NOT NULL THEN cv END) AS INTEGER) AS n_folds
FROM c GROUP BY run_id, experiment, set_index, target, half, budget
