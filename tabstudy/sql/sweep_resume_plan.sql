-- Expected configuration batches with fewer than four distinct folds present.
WITH g AS (SELECT row_number() OVER (ORDER BY param_index) - 2 AS set_index FROM param_grid QUALIFY row_number() OVER (ORDER BY param_index) >= 2),
t AS (SELECT unnest(['diabetes_diagnosed', 'hypertensive_diagnosed', 'ischematic_diagnosed', 'heart_diagnosed', 'overweight_diagnosed',
        'anemia_diagnosed', 'respiratory_diagnosed', 'hypotension_diagnosed', 'lipoid_diagnosed', 'atrial_diagnosed', 'purpura_diagnosed',
        'alcohol_diagnosed']) AS target),
lay AS (SELECT 'experiment_1' AS experiment, NULL::INTEGER AS half, NULL::INTEGER AS budget
        UNION ALL SELECT 'experiment_2', h, NULL FROM (VALUES (1), (2)) v(h)
        UNION ALL SELECT 'experiment_3', h, b FROM (VALUES (1), (2)) v(h), (VALUES (10), (20), (50), (100)) w(b)),
runs AS (SELECT DISTINCT run_id, experiment FROM fold_scores),
exp AS (SELECT runs.run_id, runs.experiment, g.set_index, t.target, lay.half, lay.budget FROM runs JOIN lay USING (experiment), g, t),
pres AS (SELECT run_id, experiment, set_index, target, half, budget, count(DISTINCT cv) AS n FROM fold_scores GROUP BY ALL)
SELECT exp.run_id, exp.experiment, CAST(exp.set_index AS INTEGER) AS set_index, exp.target, exp.half, exp.budget, CAST(coalesce(pres.n, 0) AS INTEGER) AS n_folds
FROM exp LEFT JOIN pres ON exp.run_id = pres.run_id AND exp.experiment = pres.experiment AND exp.set_index = pres.set_index
  AND exp.target = pres.target AND exp.half IS NOT DISTINCT FROM pres.half AND exp.budget IS NOT DISTINCT FROM pres.budget
WHERE coalesce(pres.n, 0) < 4
