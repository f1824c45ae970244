-- Configurations ordered by mean scaled value over the targets other than the held-out one (NULL: none).
WITH d AS (SELECT DISTINCT run_id, set_index, target, cv, CASE WHEN auc::varchar ILIKE '%nan%' THEN NULL ELSE auc END AS auc
           FROM fold_scores WHERE experiment = 'experiment_1'),
s AS (SELECT *, min(auc) OVER w AS lo, max(auc) OVER w AS hi FROM d WINDOW w AS (PARTITION BY run_id, target)),
v AS (SELECT run_id, set_index, target, avg(CASE WHEN hi > lo THEN (auc - lo) / (hi - lo) END) AS value FROM s GROUP BY ALL),
ho AS (SELECT DISTINCT run_id, target AS held_out FROM v UNION ALL SELECT DISTINCT run_id, NULL FROM v),
m AS (SELECT ho.run_id, ho.held_out, v.set_index, avg(v.value) AS mean_value
      FROM ho JOIN v ON v.run_id = ho.run_id AND (ho.held_out IS NULL OR v.target <> ho.held_out) GROUP BY ALL)
SELECT run_id, held_out, CAST(row_number() OVER (PARTITION BY run_id, held_out ORDER BY round(mean_value, 10) DESC NULLS LAST, set_index) AS INTEGER) AS rank,
       set_index, mean_value
FROM m
