-- Shared top-50 configurations between a target in half 1 and another target in half 2, experiment_2.
WITH d AS (SELECT DISTINCT * FROM fold_scores WHERE experiment = 'experiment_2' AND set_index <> 999),
m AS (SELECT run_id, target, half, set_index, avg(CASE WHEN auc::varchar ILIKE '%nan%' THEN NULL ELSE auc END) AS auc_mean FROM d GROUP BY ALL),
t AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY run_id, target, half ORDER BY round(auc_mean, 10) DESC, set_index) AS rk
      FROM m WHERE auc_mean IS NOT NULL) WHERE rk <= 50),
p AS (SELECT DISTINCT run_id, target, half FROM m)
SELECT a.run_id, a.target AS target_a, b.target AS target_b,
       CAST((SELECT count(*) FROM t x JOIN t y ON x.run_id = y.run_id AND x.set_index = y.set_index
             WHERE x.run_id = a.run_id AND x.target = a.target AND x.half = 1 AND y.target = b.target AND y.half = 2) AS INTEGER) AS overlap
FROM p a JOIN p b ON a.run_id = b.run_id AND a.target <> b.target AND a.half = 1 AND b.half = 2
