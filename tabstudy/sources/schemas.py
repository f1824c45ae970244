"""Declared schemas of the source tables.

Every job reads its inputs through these schemas instead of inferring them, so
a file with a drifted type fails at the scan rather than deep inside a plan.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    ByteType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


L, I, D, S, T, B = LongType(), IntegerType(), DoubleType(), StringType(), TimestampNTZType(), ByteType()

PATIENTS = _schema(("subject_id", L), ("gender", S), ("anchor_age", I), ("anchor_year", I), ("dod", T))

ADMISSIONS = _schema(
    ("hadm_id", L), ("subject_id", L), ("admittime", T), ("dischtime", T), ("deathtime", T),
    ("admission_type", S), ("hospital_expire_flag", B),
)

CHARTEVENTS = _schema(
    ("subject_id", L), ("hadm_id", L), ("stay_id", L), ("charttime", T), ("storetime", T),
    ("itemid", I), ("value", S), ("valuenum", D), ("valueuom", S), ("warning", B),
)

LABEVENTS = _schema(
    ("labevent_id", L), ("subject_id", L), ("hadm_id", L), ("specimen_id", L), ("itemid", I),
    ("charttime", T), ("storetime", T), ("value", S), ("valuenum", D), ("valueuom", S),
    ("ref_range_lower", D), ("ref_range_upper", D), ("flag", S), ("priority", S), ("comments", S),
)

OUTPUTEVENTS = _schema(
    ("subject_id", L), ("hadm_id", L), ("stay_id", L), ("charttime", T), ("storetime", T),
    ("itemid", I), ("value", D), ("valueuom", S),
)

MICROBIOLOGYEVENTS = _schema(
    ("microevent_id", L), ("subject_id", L), ("hadm_id", L), ("chartdate", T), ("charttime", T),
    ("spec_type_desc", S), ("org_name", S), ("comments", S),
)

DIAGNOSES_ICD = _schema(("subject_id", L), ("hadm_id", L), ("seq_num", I), ("icd_code", S), ("icd_version", I))

PARAM_GRID = _schema(
    ("param_index", I), ("missing", D), ("nrounds", I), ("eta", D), ("booster", S), ("subsample", D),
    ("max_depth", I), ("min_child_weight", D), ("colsample_bytree", D), ("colsample_bylevel", D),
)

FOLD_SCORES = _schema(
    ("run_id", L), ("experiment", S), ("set_index", I), ("target", S), ("half", I), ("budget", I),
    ("booster", S), ("subsample", D), ("max_depth", I), ("min_child_weight", D), ("colsample_bytree", D),
    ("colsample_bylevel", D), ("n_estimators", I), ("learning_rate", D), ("cv", I), ("auc", D),
)

SEARCH_TRIALS = _schema(
    ("run_id", L), ("target", S), ("half", I), ("iteration", I), ("param_booster", S),
    ("param_subsample", D), ("param_max_depth", I), ("param_min_child_weight", D),
    ("param_colsample_bytree", D), ("param_colsample_bylevel", D), ("param_n_estimators", I),
    ("param_learning_rate", D), ("split0_test_score", D), ("split1_test_score", D),
    ("split2_test_score", D), ("split3_test_score", D),
)

EXTERNAL_SCORES = _schema(("task_id", L), ("set_index", I), ("auc", D))

SCHEMAS: dict[str, StructType] = {
    "patients": PATIENTS,
    "admissions": ADMISSIONS,
    "chartevents": CHARTEVENTS,
    "labevents": LABEVENTS,
    "outputevents": OUTPUTEVENTS,
    "microbiologyevents": MICROBIOLOGYEVENTS,
    "diagnoses_icd": DIAGNOSES_ICD,
    "param_grid": PARAM_GRID,
    "fold_scores": FOLD_SCORES,
    "search_trials": SEARCH_TRIALS,
    "external_scores": EXTERNAL_SCORES,
}

# Cleaned score rows (score_ingest output) keep the raw fold_scores layout.
CLEAN_SCORES = FOLD_SCORES

__all__ = ["SCHEMAS", "CLEAN_SCORES", "BooleanType"]
