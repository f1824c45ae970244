"""Forecasts of configuration scores, so that a sweep can run promising ones first.

A score depends on how good its group is (experiment, target, half and budget) and
on how good its configuration is. The second part is learnt by a ridge regression
per group, from the configuration's parameters, its scores on outside tasks and its
scores in the run's other groups. A batch is forecast by a model fitted without it.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tabstudy.functions.exprs import nan_to_null
from tabstudy.operators.grid import expected_batches, grid_normalize
from tabstudy.operators.scores import MEAN_KEYS, mean_scores

cloudpickle.register_pickle_by_value(sys.modules[__name__])  # workers need numpy, not this package

#: Parts of a group that take turns being forecast, ridge penalty, and the fewest scores a model is fitted to.
PARTS, PENALTY, LEAST = 10, 1.0, 20
NUMERIC = ("subsample", "max_depth", "min_child_weight", "colsample_bytree", "colsample_bylevel", "n_estimators",
           "learning_rate")


def traits(param_grid: DataFrame, external_scores: DataFrame) -> DataFrame:
    """One row per configuration: booster, parameters, and how far its outside scores lie from their tasks' means."""
    auc = nan_to_null("auc")
    outside = external_scores.select(
        "set_index", (auc - F.avg(auc).over(Window.partitionBy("task_id"))).alias("_d"))  # a task has grid-size rows
    settings = grid_normalize(param_grid).select(
        "set_index", (F.col("booster") == "gbtree").cast("double").alias("tree"), *[F.col(c).cast("double") for c in NUMERIC])
    return settings.join(outside.groupBy("set_index").agg(F.avg("_d").alias("outside")), "set_index", "left")


def _standard(x: np.ndarray) -> np.ndarray:
    """Columns with mean 0 and deviation 1; what is missing or constant becomes 0."""
    x = np.where(np.isfinite(x), x, np.nan)
    known = np.maximum((~np.isnan(x)).sum(axis=0), 1)
    x = np.nan_to_num(x - np.nansum(x, axis=0) / known)
    spread = np.sqrt((x ** 2).sum(axis=0) / known)
    return x / np.where(spread > 1e-12, spread, 1.0)


def _parameter_columns(sets: pd.DataFrame) -> np.ndarray:
    """Parameters, logarithms of the two that act by ratio, squares, and each of them for trees alone."""
    x = sets[list(NUMERIC)].to_numpy(float)
    x[:, -2:] = np.log(np.maximum(x[:, -2:], 1e-6))
    x, tree = _standard(x), sets[["tree"]].to_numpy(float)
    return _standard(np.hstack([x, x ** 2, x * tree, x ** 2 * tree, tree, sets[["outside"]].to_numpy(float)]))


def _mean(x: np.ndarray, axis: int | None = None) -> np.ndarray:
    """Mean of the known values, NaN where there are none."""
    n = (~np.isnan(x)).sum(axis=axis)
    return np.where(n > 0, np.nansum(x, axis=axis) / np.maximum(n, 1), np.nan)


def forecast_run(rows: pd.DataFrame) -> pd.DataFrame:
    """Forecasts for one run: its size is that of the grid times the sweep's groups."""
    group = pd.factorize(pd.Series(list(zip(
        rows["experiment"], rows["target"], rows["half"].fillna(0), rows["budget"].fillna(0)))), sort=True)[0]
    sets = rows.drop_duplicates("set_index").sort_values("set_index")
    place = np.searchsorted(sets["set_index"].to_numpy(), rows["set_index"].to_numpy())
    scores = np.full((group.max() + 1, len(sets)), np.nan)
    scores[group, place] = rows["auc_mean"].to_numpy(float)
    same_target = pd.Series(rows["target"].to_numpy()).groupby(group).first().to_numpy()
    above = scores - _mean(scores, 1)[:, None]
    parameters, part = _parameter_columns(sets), np.arange(len(sets)) % PARTS
    guess = np.full(scores.shape, np.nan)
    for g, own in enumerate(scores):
        others = np.arange(len(scores)) != g
        related = [above[others], above[others & (same_target == same_target[g])]]
        x = np.hstack([parameters, _standard(np.stack([_mean(r, 0) for r in related], axis=1))])
        elsewhere = _mean(scores[others])
        for p in range(PARTS):
            fit, ask = ~np.isnan(own) & (part != p), part == p
            if not fit.any():
                guess[g, ask] = elsewhere
                continue
            level = own[fit].mean()
            guess[g, ask] = level
            if fit.sum() >= LEAST:
                centre = x[fit].mean(axis=0)
                z = x[fit] - centre
                weights = np.linalg.solve(z.T @ z + PENALTY * np.eye(z.shape[1]), z.T @ (own[fit] - level))
                guess[g, ask] += (x[ask] - centre) @ weights
    for g, c in np.argwhere(np.isnan(guess)):  # the run's only scores lie in this part of this group
        guess[g, c] = _mean(np.delete(scores[g], c))
    found = np.clip(guess[group, place], 0, 1)
    return rows[list(MEAN_KEYS) + ["auc_mean"]].assign(forecast=np.where(np.isnan(found), None, found))


def score_forecast(fold_scores: DataFrame, param_grid: DataFrame, external_scores: DataFrame) -> DataFrame:
    """Every batch a sweep must produce, complete or not, with its mean score and its forecast.

    The forecast lies between 0 and 1 and is NULL only where the run has no other
    score. Repeated score rows change nothing, and equal input gives equal output."""
    expected, means = expected_batches(fold_scores, param_grid), mean_scores(fold_scores)
    same = [expected[k].eqNullSafe(means[k]) for k in MEAN_KEYS]
    batches = expected.join(means, same, "left").select(*[expected[k] for k in MEAN_KEYS], "auc_mean")
    rows = batches.join(F.broadcast(traits(param_grid, external_scores)), "set_index")  # grid size
    schema = batches.schema.add("forecast", "double")
    return rows.groupBy("run_id").applyInPandas(forecast_run, schema)
