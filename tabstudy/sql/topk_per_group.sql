-- k = 50 best configurations per (run, experiment, target, half, budget).
WITH d AS (SELECT DISTINCT * FROM fold_scores),
c AS (SELECT run_id, experiment, set_index, target, half, budget, cv, CASE WHEN auc::varchar ILIKE '%nan%' THEN NULL ELSE auc END AS auc FROM d WHERE set_index <> 999),
m AS (SELECT run_id, experiment, set_index, target, half, budget, avg(auc) AS auc_mean FROM c GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY run_id, experiment, target, half, budget ORDER BY round(auc_mean, 10) DESC, set_index) AS rank
      FROM m WHERE auc_mean IS NOT NULL)
SELECT run_id, experiment, target, half, budget, CAST(rank AS INTEGER) AS rank, set_index, auc_mean FROM r WHERE rank <= 50
