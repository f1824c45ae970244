-- Distinct valid fold-score rows with bare booster names and NaN as NULL.
WITH c AS (SELECT DISTINCT run_id, experiment, set_index, target, half, budget,
             regexp_replace(booster, '^[\s'']+|[\s'']+$', '', 'g') AS booster, subsample, max_depth, min_child_weight,
             colsample_bytree, colsample_bylevel, n_estimators, learning_rate, cv,
             CASE WHEN auc::varchar ILIKE '%nan%' THEN NULL ELSE auc END AS auc
           FROM fold_scores)
SELECT * FROM c
WHERE cv BETWEEN 1 AND 4 AND (auc IS NULL OR auc BETWEEN 0 AND 1)
  AND target IN ('diabetes_diagnosed', 'hypertensive_diagnosed', 'ischematic_diagnosed', 'heart_diagnosed', 'overweight_diagnosed',
                 'anemia_diagnosed', 'respiratory_diagnosed', 'hypotension_diagnosed', 'lipoid_diagnosed', 'atrial_diagnosed',
                 'purpura_diagnosed', 'alcohol_diagnosed')
  AND CASE WHEN experiment = 'experiment_1' THEN half IS NULL ELSE half IN (1, 2) END
  AND CASE WHEN experiment = 'experiment_3' THEN budget IN (10, 20, 50, 100) ELSE budget IS NULL END
  AND run_id IS NOT NULL AND set_index IS NOT NULL AND experiment IS NOT NULL
