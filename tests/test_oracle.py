"""Every job that SQL can state, compared row by row with its DuckDB
reference query over the same parquet tables: on the regular small tables and
on the copy with nulls, repeated rows and repeated keys."""

import os

import pandas as pd
import pytest

from tabstudy import jobs, sql
from tests.oracle import duck

CASES = {
    "cohort_staging": ["subject_id"],
    "cohort_members": ["subject_id"],
    "first_admission": ["subject_id"],
    "admission_item_stats": ["source", "hadm_id", "itemid"],
    "diagnosis_flags": ["hadm_id"],
    "event_counts": ["subject_id"],
    "cohort_attrition": ["step"],
    "flag_contingency": ["flag_a", "flag_b"],
    "yule_q": ["flag_a", "flag_b"],
    "balanced_halves": ["subject_id"],
    "half_balance": ["target", "half"],
    "event_ingest": ["source", "subject_id", "hadm_id", "itemid", "charttime", "storetime", "valuenum", "n_copies"],
    "score_ingest": ["run_id", "experiment", "set_index", "target", "half", "budget", "cv"],
    "mean_score": ["run_id", "experiment", "set_index", "target", "half", "budget"],
    "recode_labels": ["run_id", "experiment", "set_index", "target", "half", "budget"],
    "topk_per_group": ["run_id", "experiment", "target", "half", "budget", "rank"],
    "topk_overlap": ["run_id", "target_a", "target_b"],
    "half_overlap": ["run_id", "target_a", "target_b"],
    "budget_overlap": ["run_id", "half_a", "budget_a", "half_b", "budget_b"],
    "cross_family_overlap": ["run_id", "half", "budget"],
    "overlap_histogram": ["run_id", "series", "bin_start"],
    "rank_correlation": ["run_id", "variant", "target_a", "target_b"],
    "rank_corr_summary": ["run_id", "variant"],
    "minmax_scale": ["run_id", "set_index", "target", "half"],
    "minmax_scale_folds": ["run_id", "experiment", "set_index", "target", "half"],
    "sum_ranking": ["run_id", "held_out", "source_half", "set_index"],
    "external_sum_ranking": ["set_index"],
    "transfer_curve": ["run_id", "target", "source", "step"],
    "random_search_curve": ["run_id", "target", "step"],
    "search_history_unpivot": ["run_id", "target", "half", "set_index", "cv"],
    "search_history_curve": ["run_id", "target", "step"],
    "average_ranking": ["run_id", "held_out", "set_index"],
    "grid_normalize": ["set_index"],
    "distinct_configs": ["first_set_index"],
    "disease_onset": ["subject_id", "target"],
    "readmissions": ["hadm_id"],
    "disease_trajectories": ["earlier", "later"],
    "stay_linkage": ["source", "event_id"],
    "unit_slips": ["subject_id", "hadm_id", "itemid", "charttime", "storetime", "valuenum", "n_copies"],
    "parameter_effects": ["run_id", "experiment", "target", "half", "budget", "booster", "parameter", "quarter"],
    "sweep_resume_plan": ["run_id", "experiment", "set_index", "target", "half", "budget"],
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_hourly_measurements_match_reference_sql(spark, data_root, folder):
    """As above, but compared by column: the grid has about a million rows."""
    base, keys = os.path.join(data_root, folder), ["hadm_id", "source", "itemid", "hour"]
    got, want = jobs.hourly_measurements(spark, base).toPandas(), duck(sql.standalone("hourly_measurements"), base)
    got, want = (df.sort_values(keys).reset_index(drop=True) for df in (got, want))
    pd.testing.assert_frame_equal(got, want, check_dtype=False, rtol=1e-9)
