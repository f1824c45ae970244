"""Stays, samples and bedside values worked out by hand; all rows are made up for the tests."""

from datetime import timedelta

from tabstudy.operators import slips, stays
from tests.fixtures import T0, tables


def _day(n):
    return T0 + timedelta(days=n)


def _stay(hadm, start, end, subject=1, death=None):
    return {"hadm_id": hadm, "subject_id": subject, "admittime": _day(start), "dischtime": None if end is None else _day(end),
            "deathtime": death, "admission_type": "x", "hospital_expire_flag": 0}


def test_readmissions_by_hand(spark):
    t = tables(spark, patients=[{"subject_id": 1, "anchor_year": 2150, "dod": _day(100)}], admissions=[
        _stay(1, 0, 0),      # ends as it begins: stay 2 is the return, not itself
        _stay(2, 0, 5),
        _stay(3, 3, 10),     # begins before stay 2 ends, so it is no return of it
        _stay(4, 50, 80),
        _stay(5, 70, 60),    # discharge before admission: no row, but a stay that others return to
        _stay(6, 0, 4, subject=2)])
    found = {r.hadm_id: (r.n_prior, r.next_hadm_id, r.days_to_next, r.outcome) for r in stays.readmissions(t).collect()}
    assert found == {1: (0, 2, 0.0, "readmitted"), 2: (1, 4, 45.0, "none"), 3: (2, 4, 40.0, "none"),
                     4: (3, None, None, "died"), 6: (0, None, None, "none")}


def test_samples_find_the_latest_stay_under_way(spark):
    lab = {"subject_id": 1, "itemid": 1, "priority": "", "value": "", "valueuom": "", "specimen_id": 1}
    t = tables(spark, admissions=[_stay(8, 0, 10), _stay(7, 0, 10), _stay(9, 2, None)], labevents=[
        lab | {"labevent_id": 1, "charttime": _day(10)}, lab | {"labevent_id": 2, "charttime": _day(11)},
        lab | {"labevent_id": 3, "charttime": _day(1), "hadm_id": 99}, lab | {"labevent_id": 4, "charttime": _day(1), "subject_id": 5}])
    links = stays.link_stays(t.labevents, t.admissions)
    assert {r.labevent_id: (r.n_matches, r.linked_hadm_id) for r in links.collect()} == {1: (2, 7), 2: (0, None), 4: (0, None)}
    filled = stays.with_linked_stays(t.labevents, links)
    assert filled.columns == t.labevents.columns
    assert {r.labevent_id: r.hadm_id for r in filled.collect()} == {1: 7, 2: None, 3: 99, 4: None}


def test_trajectories_by_hand(spark):
    """Subject 1 gets A, then B; subject 2 gets both at once and comes back; subject 3 gets A and never returns."""
    code = {"seq_num": 1, "icd_version": 10}
    t = tables(spark, admissions=[_stay(1, 0, 1), _stay(2, 10, 11), _stay(3, 0, 1, 2), _stay(4, 5, 6, 2), _stay(5, 0, 1, 3)],
               diagnoses_icd=[code | {"subject_id": s, "hadm_id": h, "icd_code": c} for s, h, c in (
                   (1, 1, "a11.2"), (1, 1, "A112"), (1, 2, "B22"), (2, 3, "A11"), (2, 3, "B22"), (3, 5, "A11"), (1, 2, " "))])
    found = [tuple(r) for r in stays.disease_trajectories(t).collect()]
    assert found == [("10-A11", "10-B22", 1, 0, 1, 1.0, 10.0)]


def test_slips_are_mended_in_every_copy(spark):
    chart = {"subject_id": 1, "hadm_id": 1, "itemid": 7, "charttime": T0}
    values = [1.0, 2.0, 2.0, 3.0, 4.0, 2500.0, 2500.0, float("nan"), float("inf"), None]
    events = tables(spark, chartevents=[chart | {"valuenum": v} for v in values]).chartevents
    medians = slips.item_medians(events, n_ranges=3)
    assert [r.median_value for r in medians.collect()] == [3.0]  # of 1, 2, 3, 4 and 2500
    found, = slips.unit_slips(events, medians).collect()
    assert (found.valuenum, found.mended, found.n_copies) == (2500.0, 2.5, 2)
    mended = [r.valuenum for r in slips.mend_slips(events, medians).collect()]
    assert len(mended) == len(values) and mended.count(2.5) == 2 and 2500.0 not in mended
