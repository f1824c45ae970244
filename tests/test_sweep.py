import os

import pytest

from tabstudy.operators import sweep

CONFIGS = [
    {"set_index": 0, "booster": "gbtree", "subsample": 0.8, "max_depth": 2, "min_child_weight": 1.0,
     "colsample_bytree": 1.0, "colsample_bylevel": 1.0, "n_estimators": 3, "learning_rate": 0.3},
    {"set_index": 1, "booster": "'gblinear'", "subsample": 1.0, "max_depth": 6, "min_child_weight": 1.0,
     "colsample_bytree": 1.0, "colsample_bylevel": 1.0, "n_estimators": 5, "learning_rate": 0.3},
]


def test_mean_imputation(spark):
    """Missing values get the mean; a column without values is left out."""
    data = spark.createDataFrame([(1.0, None, None), (float("nan"), 4.0, None), (3.0, None, None)], "a double, b double, c double")
    filled, kept = sweep.mean_impute(data, ["a", "b", "c"])
    assert kept == ["a", "b"] and [tuple(r)[:2] for r in filled.collect()] == [(1.0, 4.0), (2.0, 4.0), (3.0, 4.0)]


def test_learner_refuses_what_it_cannot_take():
    with pytest.raises(ValueError):
        sweep.learner(CONFIGS[0] | {"min_child_weight": 0.2}, "y")
