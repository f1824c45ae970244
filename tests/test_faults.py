"""Edge cases of AUC and rank correlation, with results worked out by hand."""
from tabstudy.operators.scores import rank_correlation
from tabstudy.sources.schemas import FOLD_SCORES


def test_targets_without_a_shared_set_are_listed(spark):
    def score(index, target, auc):
        row = dict.fromkeys(FOLD_SCORES.names)
        row |= {"run_id": 1, "experiment": "experiment_1", "set_index": index, "target": target, "cv": 1, "auc": auc}
        return tuple(row[name] for name in FOLD_SCORES.names)

    rows = [score(1, "x", 0.5), score(2, "x", 0.6), score(1, "y", 0.7), score(2, "y", 0.8), score(3, "z", 0.9)]
    nullable = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in FOLD_SCORES)
    got = {(r.target_a, r.target_b): (r.n_sets, r.rho) for r in
           rank_correlation(spark.createDataFrame(rows, nullable)).collect()}
    assert got == {("x", "y"): (2, 1.0), ("y", "x"): (2, 1.0), **{p: (0, None) for p in (
        ("x", "z"), ("z", "x"), ("y", "z"), ("z", "y"))}}
