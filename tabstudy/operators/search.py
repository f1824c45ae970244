"""Guided search of linear boosting models: each trial is placed by a model of the earlier ones.

The held-out squared error of a linear model follows from the same additive sums as
its weights (see ``linear``). A search of any number of trials therefore reads no
rows; each target and half is a task of its own. The AUC of all tried models is then
measured in one pass over the held-out rows.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabstudy.operators.linear import CELL, Study, boosted_weights, fold_scores, sums_by_fold
from tabstudy.session import stored

#: Most rounds, smallest step size and smallest share of predictors that a trial may use.
MOST_ROUNDS, LEAST_RATE, LEAST_SHARE = 1000, 2.0**-10, 0.1
#: Trials at random before the guided ones, and random places among which each guided one is chosen.
FIRST, PLACES = 10, 512
#: Reach of a trial's result in the unit cube, and the variance of results that the place does not explain.
REACH, NOISE = 0.3, 0.01
FOLDS = 4
TRIED = "n_estimators int, learning_rate double, predictor_share double, loss double"


def next_place(tried: np.ndarray, losses: np.ndarray, places: np.ndarray) -> np.ndarray:
    """The place with the lowest plausible loss: expected value less two deviations of a Gaussian process."""

    def alike(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return np.exp(-((a[:, None] - b) ** 2).sum(axis=2) / (2 * REACH**2))

    size = np.log(np.maximum(losses, 1e-12))  # a slipped unit among the held-out values can multiply a loss
    units = (size - size.mean()) / (size.std() or 1.0)
    near = alike(places, tried)
    solved = np.linalg.solve(alike(tried, tried) + NOISE * np.eye(len(tried)), np.column_stack([units, near.T]))
    spread = np.sqrt(np.maximum(1 - (near * solved[:, 1:].T).sum(axis=1), 0))
    return places[np.argmin(near @ solved[:, 0] - 2 * spread)]


def by_strength(sums: np.ndarray) -> np.ndarray:
    """Places of the predictors, the strongest correlation with the label first."""
    size = len(sums) // 2 - 1
    known, value = slice(0, size), slice(size, 2 * size)
    count, total = np.diag(sums[known, known]), np.diag(sums[known, value])
    means = np.divide(total, count, out=np.zeros(size), where=count > 0)
    spread = np.diag(sums[value, value]) - means * total
    together = np.abs(sums[value, -1] - means * sums[known, -1])
    return np.argsort(-np.divide(together, np.sqrt(np.maximum(spread, 0)), out=np.zeros(size), where=spread > 1e-9), kind="stable")


def held_out_error(sums: np.ndarray, means: np.ndarray, weights: np.ndarray, share: float) -> float:
    """Mean squared error of a model on the rows behind ``sums``; ``share`` is the training rows' positive share."""
    residual = np.concatenate([weights * means, -weights, [-share, 1.0]])
    return float(residual @ sums @ residual / sums[-2, -2])


def search_models(sums: DataFrame, predictors: int, trials: int = 100, seed: int = 1) -> DataFrame:
    """Models of all trials per held-out fold, half and target, as from ``linear.fit_models``.

    A trial sets the rounds, the step size and the share of predictors used: those that
    correlate best with the label among the training rows. One row of each half and
    target also lists the trials in ``tried``. Folds whose training rows hold a single class get no model.
    """
    kinds = pa.schema([("half", pa.int32()), ("target", pa.string()), ("fold", pa.int32()), ("budget", pa.int32()),
                       ("means", pa.binary()), ("weights", pa.binary()),
                       ("tried", pa.list_(pa.struct([("n_estimators", pa.int32()), ("learning_rate", pa.float64()),
                                                     ("predictor_share", pa.float64()), ("loss", pa.float64())])))])

    def search(parts: pa.Table) -> pa.Table:
        folds = sums_by_fold(parts, predictors)
        whole = sum(folds.values())
        training = {f: whole - own for f, own in sorted(folds.items()) if 0 < (whole - own)[-1, -1] < (whole - own)[-2, -2]}
        if not training:
            return pa.Table.from_pylist([], schema=kinds)
        half, target = parts["half"][0].as_py(), parts["target"][0].as_py()
        numbers = np.random.default_rng([seed, half, *target.encode()])
        order = {f: by_strength(own) for f, own in training.items()}
        places, tried, means = np.zeros((trials, 3)), [], {}
        weights = {f: np.zeros((trials, predictors)) for f in training}
        for i in range(trials):
            drawn = numbers.random((PLACES, 3))
            places[i] = drawn[0] if i < FIRST else next_place(places[:i], np.array([t["loss"] for t in tried]), drawn)
            rounds = round(MOST_ROUNDS ** places[i, 0])
            rate = LEAST_RATE ** (1 - places[i, 1])
            used = max(1, round((LEAST_SHARE + (1 - LEAST_SHARE) * places[i, 2]) * predictors))
            losses = []
            for f, own in training.items():
                means[f], found = boosted_weights(own, order[f][:used], np.array([rounds]), np.array([rate]))
                weights[f][i] = found[0]
                losses.append(held_out_error(folds[f], means[f], found[0], own[-1, -1] / own[-2, -2]))
            tried.append({"n_estimators": rounds, "learning_rate": rate, "predictor_share": used / predictors,
                          "loss": float(np.mean(losses))})
        return pa.Table.from_pylist([
            {"half": half, "target": target, "fold": f, "budget": None, "means": means[f].tobytes(),
             "weights": weights[f].tobytes(), "tried": None if k else tried} for k, f in enumerate(training)], schema=kinds)

    return sums.groupBy(*CELL).applyInArrow(
        search, f"half int, target string, fold int, budget int, means binary, weights binary, tried array<struct<{TRIED}>>")


def guided_search(study: Study, trials: int = 100, seed: int = 1, run_id: int = 0) -> DataFrame:
    """One row per trial with its parameters and the AUC of each fold, in the columns of recorded searches.

    The search lowers the mean squared error on held-out rows (``loss``). Parameters
    that a linear model does not have are null, and so is the score of a fold
    without both classes. ``scores.search_history_curve`` reads the result.
    """
    models = stored(search_models(study.sums, len(study.predictors), trials, seed), "search-models")
    scores = fold_scores(study.rows, models.drop("tried"), study.units, [(i, 0, 0.0) for i in range(trials)], study.targets)
    wide = scores.groupBy(*CELL, F.col("set_index").alias("iteration")).agg(*[
        F.max(F.when(F.col("cv") == k + 1, F.col("auc"))).alias(f"split{k}_test_score") for k in range(FOLDS)])
    tried = models.select(*CELL, F.posexplode("tried").alias("iteration", "_t")).select(*CELL, "iteration", "_t.*")
    missing = {"subsample": "double", "min_child_weight": "double", "colsample_bytree": "double",
               "colsample_bylevel": "double", "max_depth": "int"}
    return tried.join(wide, [*CELL, "iteration"], "left").select(
        F.lit(run_id).cast("long").alias("run_id"), "target", "half", "iteration", F.lit("gblinear").alias("param_booster"),
        *[F.col(p).alias(f"param_{p}") for p in ("n_estimators", "learning_rate")],
        *[F.lit(None).cast(kind).alias(f"param_{p}") for p, kind in missing.items()],
        *[f"split{k}_test_score" for k in range(FOLDS)], "predictor_share", "loss")
