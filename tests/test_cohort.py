from datetime import timedelta
from tabstudy.operators import cohort
from tests.fixtures import hospital


def _rows(df, key="subject_id"):
    return {r[key]: r.asDict() for r in df.collect()}


def test_staging_edge_cases(spark):
    s = _rows(cohort.cohort_staging(hospital(spark)))
    assert set(s) == {1, 2, 3, 4, 5}
    one = s[1]
    assert one["first_admission_id"] == 10  # same admittime as 11: smaller id wins
    assert one["time_spent"] == timedelta(days=60)
    assert one["gender"] == 1 and one["died"] is False
    assert one["chartevents_count"] == 2  # repeated rows count each time
    assert one["labevents_count"] == 1  # the lab row without admission never matches
    assert one["microbiologyevents_count"] == 1 and one["outputevents_count"] == 1
    assert one["diagnoses_count"] == 3
    assert one["diabetes_diagnosed"] and one["atrial_diagnosed"]
    assert not one["heart_diagnosed"]
    none = s[2]
    assert none["first_admission_id"] is None and none["time_spent"] is None
    assert none["died"] is False and none["chartevents_count"] == 0 and not none["diabetes_diagnosed"]
    three = s[3]
    assert three["gender"] == 0  # 'f' is not 'F'
    assert not three["atrial_diagnosed"]  # ' I48' and 'i48' are compared as stored
    assert three["heart_diagnosed"]
    assert three["chartevents_count"] == 2  # the row of admission 31 is not counted
    assert s[4]["gender"] == 0 and s[4]["died"] is True and s[4]["time_spent"] is None
    assert s[5]["gender"] == 0 and s[5]["time_spent"] == timedelta(days=-1)


def test_cohort_filter_and_attrition(spark):
    t = hospital(spark)
    members = {r.subject_id for r in cohort.cohort_members(t).collect()}
    # 1: exactly 60 days fails; 2: no admission; 4: NULL stay and no lab; 5: age 0
    assert members == {3}
    wider = {r.subject_id for r in cohort.cohort_members(t, max_stay=timedelta(days=61)).collect()}
    assert wider == {1, 3}
    steps = [(r.step, r.condition, r.remaining, r.removed) for r in cohort.cohort_attrition(t).orderBy("step").collect()]
    assert steps == [(1, "age", 4, 1), (2, "admission", 3, 1), (3, "chart", 3, 0), (4, "lab", 2, 1),
                     (5, "diagnoses", 2, 0), (6, "stay", 1, 1)]
