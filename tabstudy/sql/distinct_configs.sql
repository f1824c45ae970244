-- Distinct parameter combinations of the normalised grid with their configurations.
WITH g AS (SELECT row_number() OVER (ORDER BY param_index) - 2 AS set_index, * FROM param_grid QUALIFY row_number() OVER (ORDER BY param_index) >= 2)
SELECT booster, subsample, max_depth, min_child_weight, colsample_bytree, colsample_bylevel, nrounds AS n_estimators, eta AS learning_rate,
       count(*) AS n_sets, CAST(min(set_index) AS INTEGER) AS first_set_index, list_sort(list(CAST(set_index AS INTEGER))) AS set_indexes
FROM g GROUP BY ALL
