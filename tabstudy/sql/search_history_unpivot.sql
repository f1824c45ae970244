-- One score row per guided-search trial and fold.
SELECT run_id, target, half, iteration AS set_index, param_booster AS booster, param_subsample AS subsample,
       param_max_depth AS max_depth, param_min_child_weight AS min_child_weight, param_colsample_bytree AS colsample_bytree,
       param_colsample_bylevel AS colsample_bylevel, param_n_estimators AS n_estimators, param_learning_rate AS learning_rate,
       CAST(k + 1 AS INTEGER) AS cv,
       CASE k WHEN 0 THEN split0_test_score WHEN 1 THEN split1_test_score WHEN 2 THEN split2_test_score ELSE split3_test_score END AS auc
FROM search_trials, (SELECT range AS k FROM range(4))
