-- view: mean_score
-- view: grid_normalize
-- Mean and best score per quarter of each parameter's values, by target and booster.
WITH grid AS (
    UNPIVOT (SELECT set_index, booster, CAST(subsample AS DOUBLE) AS subsample, CAST(max_depth AS DOUBLE) AS max_depth,
                    CAST(min_child_weight AS DOUBLE) AS min_child_weight,
                    CAST(colsample_bytree AS DOUBLE) AS colsample_bytree,
                    CAST(colsample_bylevel AS DOUBLE) AS colsample_bylevel, CAST(n_estimators AS DOUBLE) AS n_estimators,
                    CAST(learning_rate AS DOUBLE) AS learning_rate
             FROM grid_normalize)
    ON subsample, max_depth, min_child_weight, colsample_bytree, colsample_bylevel, n_estimators, learning_rate
    INTO NAME parameter VALUE v),
quarters AS (
    SELECT g.set_index, g.booster, g.parameter, g.v,
           (SELECT count(*) FROM grid o WHERE o.booster = g.booster AND o.parameter = g.parameter AND o.v <= g.v) AS r,
           (SELECT count(*) FROM grid_normalize o WHERE o.booster = g.booster) AS n
    FROM grid g)
SELECT run_id, experiment, target, half, budget, booster, parameter, CAST(ceil(4.0 * r / n) AS INTEGER) AS quarter,
       count(*) AS n_sets, min(v) AS low, max(v) AS high, avg(auc_mean) AS mean_auc, max(auc_mean) AS best_auc
FROM mean_score JOIN quarters USING (set_index)
WHERE auc_mean IS NOT NULL AND set_index <> 999
GROUP BY ALL
