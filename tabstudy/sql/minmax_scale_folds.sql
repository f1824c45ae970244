-- Fold scores scaled within (run, experiment, target[, half]) first, then averaged per configuration.
WITH d AS (SELECT DISTINCT run_id, experiment, set_index, target, half, cv, CASE WHEN auc::varchar ILIKE '%nan%' THEN NULL ELSE auc END AS auc
           FROM fold_scores WHERE experiment IN ('experiment_1', 'experiment_2')),
g AS (SELECT *, CASE WHEN experiment = 'experiment_1' THEN NULL ELSE half END AS gh FROM d),
s AS (SELECT *, min(auc) OVER w AS lo, max(auc) OVER w AS hi FROM g WINDOW w AS (PARTITION BY run_id, experiment, target, gh))
SELECT run_id, experiment, set_index, target, half, avg(CASE WHEN hi > lo THEN (auc - lo) / (hi - lo) END) AS value
FROM s GROUP BY run_id, experiment, set_index, target, half
