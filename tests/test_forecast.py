"""Forecasts of configuration scores, on made-up sweeps."""

import numpy as np
import pandas as pd

from tabstudy import jobs
from tabstudy.operators.forecast import NUMERIC, forecast_run


def _run(n=200, seed=5):
    """Two targets in two halves; scores follow the learning rate and the depth."""
    rng = np.random.default_rng(seed)
    sets = pd.DataFrame({c: rng.random(n) for c in NUMERIC} | {"set_index": np.arange(n), "tree": 1.0, "outside": np.nan})
    rows = pd.concat([sets.assign(run_id=1, experiment="experiment_2", target=t, half=h, budget=np.nan,
                                  auc_mean=0.6 + level + 0.1 * sets["learning_rate"] - 0.05 * sets["max_depth"] ** 2
                                  + rng.normal(0, 0.005, n))
                      for t, level in (("a", 0.0), ("b", 0.1)) for h in (1, 2)], ignore_index=True)
    rows.loc[rng.random(len(rows)) < 0.2, "auc_mean"] = np.nan
    return rows


def test_forecast_beats_the_mean_and_covers_missing_batches():
    rows = _run()
    found = forecast_run(rows)
    assert found["forecast"].notna().all() and len(found) == len(rows)
    for _, part in found.dropna(subset=["auc_mean"]).groupby(["target", "half"]):
        error = (part["forecast"].astype(float) - part["auc_mean"]).abs().mean()
        assert error < 0.5 * (part["auc_mean"] - part["auc_mean"].mean()).abs().mean()


def test_own_score_never_matters():
    rows = _run()
    before = forecast_run(rows)["forecast"]
    for i in np.flatnonzero(rows["auc_mean"].notna())[::97]:
        changed = rows.copy()
        changed.loc[i, "auc_mean"] = 0.01
        assert forecast_run(changed)["forecast"][i] == before[i]


def test_single_score_is_not_its_own_forecast():
    rows = _run()
    rows["auc_mean"] = np.where(rows.index == 7, 0.7, np.nan)
    found = forecast_run(rows)["forecast"]
    assert found[7] is None and (found.drop(7).astype(float) == 0.7).all()


def test_job_beats_group_means(spark, data_root):
    found = jobs.score_forecast(spark, f"{data_root}/sf0.01").toPandas()
    keys = ["run_id", "experiment", "target", "half", "budget"]
    assert not found.duplicated(keys + ["set_index"]).any()
    for _, part in found.dropna(subset=["auc_mean"]).groupby(keys, dropna=False):
        if len(part) >= 50:
            mean_error = (part["auc_mean"] - part["auc_mean"].mean()).abs().mean()
            assert (part["forecast"] - part["auc_mean"]).abs().mean() < mean_error
