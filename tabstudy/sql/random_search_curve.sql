-- Expected best score of random search after i tries (i = 1..100) from the half-1 distribution;
-- quantiles by linear interpolation between order statistics.
WITH d AS (SELECT DISTINCT * FROM fold_scores WHERE experiment = 'experiment_2' AND set_index <> 999),
m AS (SELECT run_id, set_index, target, half, avg(CASE WHEN auc::varchar ILIKE '%nan%' THEN NULL ELSE auc END) AS v FROM d GROUP BY ALL),
x AS (SELECT run_id, target, list_sort(list(v)) AS xs, count(*) AS n FROM m WHERE half = 1 AND v IS NOT NULL GROUP BY ALL),
st AS (SELECT range AS i FROM range(100)),
h AS (SELECT run_id, target, xs, n, i, (n - 1) * (1 - 1 / (i + 2)) AS pos FROM x, st),
q AS (SELECT run_id, target, i, xs[n] AS mx,
             xs[CAST(floor(pos) AS BIGINT) + 1] + (pos - floor(pos)) * (xs[least(CAST(floor(pos) AS BIGINT) + 2, n)] - xs[CAST(floor(pos) AS BIGINT) + 1]) AS qi
      FROM h)
SELECT q.run_id, q.target, CAST(q.i + 1 AS INTEGER) AS step, q.qi + (q.mx - ql.qi) AS expected
FROM q JOIN q ql ON ql.run_id = q.run_id AND ql.target = q.target AND ql.i = 99
