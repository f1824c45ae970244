-- Mean top-50 overlap between hospital targets per (half, budget) and the outside tasks.
WITH d AS (SELECT DISTINCT * FROM fold_scores WHERE experiment IN ('experiment_2', 'experiment_3') AND set_index <> 999),
m AS (SELECT run_id, target, half, CASE WHEN experiment = 'experiment_2' THEN 172 ELSE budget END AS budget, set_index,
             avg(CASE WHEN auc::varchar ILIKE '%nan%' THEN NULL ELSE auc END) AS auc_mean
      FROM d GROUP BY run_id, target, half, 4, set_index, experiment),
t AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY run_id, half, budget, target ORDER BY round(auc_mean, 10) DESC, set_index) AS rk
      FROM m WHERE auc_mean IS NOT NULL) WHERE rk <= 50),
e AS (SELECT * FROM (SELECT task_id, set_index, row_number() OVER (PARTITION BY task_id ORDER BY round(auc, 10) DESC, set_index) AS rk
      FROM external_scores WHERE auc::varchar NOT ILIKE '%nan%' AND auc IS NOT NULL) WHERE rk <= 50),
p AS (SELECT DISTINCT run_id, half, budget, target FROM m),
tasks AS (SELECT DISTINCT task_id FROM external_scores),
pairs AS (SELECT p.*, tasks.task_id FROM p, tasks),
inter AS (SELECT t.run_id, t.half, t.budget, t.target, e.task_id, count(*) AS n FROM t JOIN e ON t.set_index = e.set_index GROUP BY ALL)
SELECT pairs.run_id, CAST(pairs.half AS INTEGER) AS half, CAST(pairs.budget AS INTEGER) AS budget, avg(coalesce(inter.n, 0)) AS mean_overlap
FROM pairs LEFT JOIN inter USING (run_id, half, budget, target, task_id)
GROUP BY pairs.run_id, pairs.half, pairs.budget
