"""Small hand-written tables for edge cases. All rows are made up for the tests."""

from __future__ import annotations

from datetime import datetime, timedelta

from tabstudy.sources.schemas import SCHEMAS
from tabstudy.sources.tables import Tables

T0 = datetime(2150, 1, 1)


def table(spark, name, rows):
    """A DataFrame with the declared schema of ``name``; rows are dicts, missing
    columns are NULL."""
    schema = SCHEMAS[name]
    return spark.createDataFrame([tuple(r.get(f.name) for f in schema.fields) for r in rows], schema)


def tables(spark, **rows_by_table) -> Tables:
    t = Tables(spark, None)
    for name in ("patients", "admissions", "chartevents", "outputevents", "labevents", "microbiologyevents",
                 "diagnoses_icd"):
        t = t.with_table(name, table(spark, name, rows_by_table.get(name, [])))
    return t


def hospital(spark) -> Tables:
    """Five patients:
    1: two admissions with the same admittime (smaller hadm_id wins), stay
       of exactly 60 days, duplicate diagnosis rows, a dotted atrial code;
    2: no admission at all;
    3: stay of 59 days, gender 'f', codes ' I48' and 'i48' (no match),
       a NULL code, a chart row of another admission;
    4: NULL discharge (NULL stay), died;
    5: negative stay (discharge before admission), gender NULL, age 0.
    """
    d = timedelta
    return tables(
        spark,
        patients=[
            {"subject_id": 1, "gender": "F", "anchor_age": 50, "anchor_year": 2150},
            {"subject_id": 2, "gender": "M", "anchor_age": 60, "anchor_year": 2150},
            {"subject_id": 3, "gender": "f", "anchor_age": 70, "anchor_year": 2150},
            {"subject_id": 4, "gender": "F ", "anchor_age": 80, "anchor_year": 2150},
            {"subject_id": 5, "gender": None, "anchor_age": 0, "anchor_year": 2150},
        ],
        admissions=[
            {"hadm_id": 11, "subject_id": 1, "admittime": T0, "dischtime": T0 + d(days=60), "admission_type": "x", "hospital_expire_flag": 0},
            {"hadm_id": 10, "subject_id": 1, "admittime": T0, "dischtime": T0 + d(days=60), "admission_type": "x", "hospital_expire_flag": 0},
            {"hadm_id": 12, "subject_id": 1, "admittime": T0 + d(days=100), "dischtime": T0 + d(days=101), "admission_type": "x", "hospital_expire_flag": 0},
            {"hadm_id": 30, "subject_id": 3, "admittime": T0, "dischtime": T0 + d(days=59), "admission_type": "x", "hospital_expire_flag": 0},
            {"hadm_id": 31, "subject_id": 3, "admittime": T0 + d(days=200), "dischtime": T0 + d(days=201), "admission_type": "x", "hospital_expire_flag": 0},
            {"hadm_id": 40, "subject_id": 4, "admittime": T0, "dischtime": None, "deathtime": T0 + d(days=3), "admission_type": "x", "hospital_expire_flag": 1},
            {"hadm_id": 50, "subject_id": 5, "admittime": T0, "dischtime": T0 - d(days=1), "admission_type": "x", "hospital_expire_flag": 0},
        ],
        chartevents=[
            {"subject_id": 1, "hadm_id": 10, "itemid": 220045, "charttime": T0, "storetime": T0, "valuenum": 80.0},
            {"subject_id": 1, "hadm_id": 10, "itemid": 220045, "charttime": T0, "storetime": T0, "valuenum": 80.0},
            {"subject_id": 1, "hadm_id": 11, "itemid": 220045, "charttime": T0, "storetime": T0, "valuenum": 90.0},
            {"subject_id": 3, "hadm_id": 30, "itemid": 226512, "charttime": T0, "storetime": None, "valuenum": 70.0},
            {"subject_id": 3, "hadm_id": 30, "itemid": 226512, "charttime": T0, "storetime": T0, "valuenum": None},
            {"subject_id": 3, "hadm_id": 31, "itemid": 220045, "charttime": T0, "storetime": T0, "valuenum": 1.0},
            {"subject_id": 4, "hadm_id": 40, "itemid": 220045, "charttime": T0, "storetime": T0, "valuenum": float("nan")},
            {"subject_id": 5, "hadm_id": 50, "itemid": 220045, "charttime": T0, "storetime": T0, "valuenum": 5.0},
        ],
        labevents=[
            {"labevent_id": 1, "subject_id": 1, "hadm_id": 10, "itemid": 50818, "charttime": T0, "valuenum": 1.0, "priority": "", "value": "1", "valueuom": "", "specimen_id": 1},
            {"labevent_id": 2, "subject_id": 1, "hadm_id": None, "itemid": 50818, "charttime": T0, "valuenum": 2.0, "priority": "", "value": "2", "valueuom": "", "specimen_id": 2},
            {"labevent_id": 3, "subject_id": 3, "hadm_id": 30, "itemid": 50818, "charttime": T0, "valuenum": 3.0, "priority": "", "value": "3", "valueuom": "", "specimen_id": 3},
            {"labevent_id": 4, "subject_id": 5, "hadm_id": 50, "itemid": 50818, "charttime": T0, "valuenum": 3.0, "priority": "", "value": "3", "valueuom": "", "specimen_id": 4},
        ],
        outputevents=[
            {"subject_id": 1, "hadm_id": 10, "itemid": 1, "charttime": T0, "storetime": T0, "value": 1.0, "valueuom": "ml", "stay_id": 1},
        ],
        microbiologyevents=[
            {"microevent_id": 1, "subject_id": 1, "hadm_id": 10, "chartdate": T0, "spec_type_desc": "x"},
            {"microevent_id": 2, "subject_id": 1, "hadm_id": None, "chartdate": T0, "spec_type_desc": "x"},
        ],
        diagnoses_icd=[
            {"subject_id": 1, "hadm_id": 10, "seq_num": 1, "icd_code": "25000", "icd_version": 9},
            {"subject_id": 1, "hadm_id": 10, "seq_num": 1, "icd_code": "25000", "icd_version": 9},
            {"subject_id": 1, "hadm_id": 10, "seq_num": 2, "icd_code": "427.31", "icd_version": 9},
            {"subject_id": 3, "hadm_id": 30, "seq_num": 1, "icd_code": " I48", "icd_version": 10},
            {"subject_id": 3, "hadm_id": 30, "seq_num": 2, "icd_code": "i48", "icd_version": 10},
            {"subject_id": 3, "hadm_id": 30, "seq_num": 3, "icd_code": None, "icd_version": 10},
            {"subject_id": 3, "hadm_id": 30, "seq_num": 4, "icd_code": "I5023", "icd_version": 10},
            {"subject_id": 5, "hadm_id": 50, "seq_num": 1, "icd_code": "E78", "icd_version": 10},
        ],
    )
