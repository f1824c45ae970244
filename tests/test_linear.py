"""Models from additive sums against direct fits, and what follows from them. All rows are made up."""

import os
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from tabstudy.operators import grid, scores
from tests.fixtures import table

PREDICTORS, TARGETS = ["a", "b", "c", "d", "none"], ["t", "u"]


@pytest.fixture(scope="module")
def data():
    """400 subjects; ``a`` decides target t, ``b`` and ``c`` lean towards u, ``none`` has no values."""
    rng = np.random.default_rng(4)
    x = rng.normal(size=(400, 5)) * [1, 50, 0.01, 3, 1] + [0, 900, 5, -2, 0]
    y = np.stack([x[:, 0] > 0.3, (x[:, 1] - 900) / 50 + (x[:, 2] - 5) * 60 + rng.normal(size=400) > 0], axis=1)
    x[rng.random(x.shape) < 0.15] = np.nan
    x[:, 4] = np.nan
    return x, y, rng.integers(1, 3, 400), rng.integers(1, 5, (400, 2))


def _direct(x, y, chosen, rounds, rate):
    """Gradient steps on the rows themselves, missing values replaced by the column mean."""
    mean = np.array([np.nanmean(x[:, c]) for c in chosen])
    filled = np.where(np.isnan(x[:, chosen]), mean, x[:, chosen]) - mean
    scale = filled.std(axis=0)
    z, weights = filled / scale, np.zeros(len(chosen))
    step = rate / np.linalg.eigvalsh(z.T @ z / len(z))[-1]
    for _ in range(rounds):
        weights += step * z.T @ (y - y.mean() - z @ weights) / len(z)
    return mean, weights / scale


def _auc(score, y):
    return np.mean((score[y][:, None] > score[~y]) + 0.5 * (score[y][:, None] == score[~y]))


def _expected(data, chosen, rounds, rate):
    x, y, half, fold = data
    found = {}
    for h in (1, 2):
        for k, target in enumerate(TARGETS):
            for f in range(1, 5):
                own, held = (half == h) & (fold[:, k] != f), (half == h) & (fold[:, k] == f)
                mean, weights = _direct(x[own], y[own, k], chosen, rounds, rate)
                score = np.nan_to_num(x[held][:, chosen] - mean) @ weights
                found[h, target, f] = _auc(score, y[held, k])
    return found


def test_trials_use_every_stratum_once(spark):
    settings = table(spark, "param_grid", [
        {"param_index": i, "nrounds": 10 * i, "eta": i / 10, "booster": b, "subsample": 1.0, "min_child_weight": 1.0,
         "colsample_bytree": 0.5, "colsample_bylevel": 0.5, "max_depth": i} for i, b in ((1, "gbtree"), (2, "gbtree"), (3, "gblinear"), (9, "gbtree"))])
    best = spark.createDataFrame([(1, "experiment_1", "t", None, None, s) for s in (0, 1)] + [(1, "experiment_1", "u", None, None, 2)],
                                 "run_id long, experiment string, target string, half int, budget int, set_index int")
    rows = grid.next_trials(best, settings, n=10).collect()
    own = [r for r in rows if r.target == "t"]
    assert len(rows) == 20 and sorted(r.trial for r in own) == list(range(10))
    assert sorted(int((r.learning_rate - 0.2) / 0.1 * 10) for r in own) == list(range(10))
    assert sorted(r.n_estimators for r in own)[0] >= 20 and {r.max_depth for r in own} == {2, 3}
    assert sorted(r.booster for r in own) == ["gblinear"] * 5 + ["gbtree"] * 5
    assert {(r.booster, r.max_depth, r.learning_rate) for r in rows if r.target == "u"} == {("gbtree", 9, 0.9)}
    assert rows == grid.next_trials(best, settings, n=10).collect()
