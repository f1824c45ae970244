import math

from tabstudy.operators import scores
from tests.fixtures import table


def _fold(run, exp, s, target, cv, auc, half=None, budget=None, booster="'gbtree'"):
    return {"run_id": run, "experiment": exp, "set_index": s, "target": target, "half": half, "budget": budget,
            "booster": booster, "subsample": 1.0, "max_depth": 3, "min_child_weight": 1.0, "colsample_bytree": 1.0,
            "colsample_bylevel": 1.0, "n_estimators": 10, "learning_rate": 0.1, "cv": cv, "auc": auc}


def test_mean_skips_nan_and_repeats(spark):
    # made-up fold rows: a NaN fold, a repeated row, and a group with only NaN
    rows = [_fold(1, "experiment_1", 0, "t", 1, 0.6), _fold(1, "experiment_1", 0, "t", 1, 0.6),
            _fold(1, "experiment_1", 0, "t", 2, 0.8), _fold(1, "experiment_1", 0, "t", 3, float("nan")),
            _fold(1, "experiment_1", 1, "t", 1, float("nan"))]
    got = {r.set_index: r for r in scores.mean_scores(table(spark, "fold_scores", rows)).collect()}
    assert math.isclose(got[0].auc_mean, 0.7) and got[0].n_folds == 2
    assert got[1].auc_mean is None and got[1].n_folds == 0


def test_topk_ties_and_exclusion(spark):
    rows = [_fold(1, "experiment_1", s, "t", 1, a) for s, a in [(5, 0.9), (3, 0.9), (999, 1.0), (4, 0.8), (6, None)]]
    top = scores.topk_per_group(table(spark, "fold_scores", rows), k=2).orderBy("rank").collect()
    assert [(r.rank, r.set_index) for r in top] == [(1, 3), (2, 5)]


def test_overlap_symmetric_and_bounded(spark):
    rows = []
    for t, order in {"a": [1, 2, 3, 4], "b": [2, 1, 5, 6], "c": [7, 8, 9, 10]}.items():
        for i, s in enumerate(order):
            rows.append(_fold(1, "experiment_1", s, t, 1, 1.0 - i / 10))
    ov = {(r.target_a, r.target_b): r.overlap for r in scores.topk_overlap(table(spark, "fold_scores", rows), k=2).collect()}
    assert ov[("a", "b")] == ov[("b", "a")] == 2
    assert ov[("a", "c")] == 0 and ("a", "a") not in ov and len(ov) == 6


def test_minmax_constant_group_is_null(spark):
    rows = [_fold(1, "experiment_2", s, "t", 1, 0.7, half=1) for s in (0, 1)]
    got = scores.minmax_scale(table(spark, "fold_scores", rows)).collect()
    assert all(r.scaled is None for r in got)


def test_search_curve_starts_from_zero(spark):
    trial = {"run_id": 1, "target": "t", "half": 1, "param_booster": "gbtree", "param_subsample": 1.0,
             "param_max_depth": 6, "param_min_child_weight": 1.0, "param_colsample_bytree": 1.0,
             "param_colsample_bylevel": 1.0, "param_n_estimators": 10, "param_learning_rate": 0.1}
    rows = [{**trial, "iteration": 0, "split0_test_score": None, "split1_test_score": None, "split2_test_score": None,
             "split3_test_score": None},
            {**trial, "iteration": 1, "split0_test_score": 0.6, "split1_test_score": 0.8, "split2_test_score": None,
             "split3_test_score": 0.7},
            {**trial, "iteration": 2, "split0_test_score": 0.5, "split1_test_score": 0.5, "split2_test_score": 0.5,
             "split3_test_score": 0.5}]
    curve = scores.search_history_curve(table(spark, "search_trials", rows)).orderBy("step").collect()
    assert [round(r.best, 9) for r in curve] == [0.0, 0.7, 0.7]


def test_random_search_curve_ends_at_max(spark):
    rows = [_fold(1, "experiment_2", s, "t", 1, 0.5 + s / 100, half=1) for s in range(20)]
    curve = scores.random_search_curve(table(spark, "fold_scores", rows)).orderBy("step").collect()
    assert len(curve) == 100 and math.isclose(curve[-1].expected, 0.69)
    assert all(a.expected <= b.expected + 1e-12 for a, b in zip(curve, curve[1:]))
