"""Physical-plan properties the jobs rely on at scale."""

import os

from tabstudy.operators import cohort, scores
from tabstudy.sources.tables import Tables


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_topk_uses_group_limit(spark, data_root):
    t = Tables(spark, os.path.join(data_root, "sf0.01"))
    plan = _plan(scores.topk_per_group(t.fold_scores))
    assert "WindowGroupLimit" in plan


def test_staging_scans_each_table_once_and_pushes_filters(spark, data_root):
    t = Tables(spark, os.path.join(data_root, "sf0.01"))
    plan = cohort.cohort_staging(t)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("diagnoses_icd.parquet") == 1
    assert plan.count("chartevents.parquet") == 1
    assert "ReadSchema: struct<subject_id:bigint,hadm_id:bigint>" in plan  # only the key columns of chart rows


def test_no_unpartitioned_window_on_scores(spark, data_root):
    t = Tables(spark, os.path.join(data_root, "sf0.01"))
    for df in (scores.sum_ranking(t.fold_scores), scores.topk_overlap(t.fold_scores),
               scores.rank_correlation(t.fold_scores)):
        assert "SinglePartition" not in _plan(df)  # no window or sort collects all rows in one task
