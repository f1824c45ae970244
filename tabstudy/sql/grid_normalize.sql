-- Numbered configurations: first grid row dropped, learner parameter names.
SELECT CAST(row_number() OVER (ORDER BY param_index) - 2 AS INTEGER) AS set_index, booster, subsample, max_depth,
       min_child_weight, colsample_bytree, colsample_bylevel, nrounds AS n_estimators, eta AS learning_rate
FROM param_grid QUALIFY row_number() OVER (ORDER BY param_index) >= 2
