-- view: sum_ranking
-- view: external_sum_ranking
-- Best half-1 score of a held-out target over the first i configurations of three learnt orders.
WITH d AS (SELECT DISTINCT * FROM fold_scores WHERE experiment = 'experiment_2' AND set_index <> 999),
m AS (SELECT run_id, set_index, target, half, avg(CASE WHEN auc::varchar ILIKE '%nan%' THEN NULL ELSE auc END) AS v FROM d GROUP BY ALL),
tv AS (SELECT run_id, target, set_index, v FROM m WHERE half = 1),
o AS (SELECT run_id, held_out AS target, CASE WHEN source_half = 1 THEN 'same_half' ELSE 'other_half' END AS source, rank, set_index
      FROM sum_ranking WHERE rank <= 100
      UNION ALL
      SELECT r.run_id, r.target, 'external', e.rank, e.set_index FROM (SELECT DISTINCT run_id, target FROM m) r, external_sum_ranking e WHERE e.rank <= 100),
curves AS (SELECT DISTINCT run_id, target, source FROM o),
g AS (SELECT curves.*, s.range AS step FROM curves, range(1, 101) s),
j AS (SELECT g.*, tv.v FROM g LEFT JOIN o ON o.run_id = g.run_id AND o.target = g.target AND o.source = g.source AND o.rank = g.step
      LEFT JOIN tv ON tv.run_id = o.run_id AND tv.target = o.target AND tv.set_index = o.set_index)
SELECT run_id, target, source, CAST(step AS INTEGER) AS step,
       max(v) OVER (PARTITION BY run_id, target, source ORDER BY step ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS best
FROM j
