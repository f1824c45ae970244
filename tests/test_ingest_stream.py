import os
from datetime import datetime, timedelta
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tabstudy.operators.cohort import STAGING_COLUMNS, cohort_staging
from tabstudy.plans import ingest, staging
from tabstudy.sources.tables import Tables, read_table
from tabstudy.streaming import chart_stats
from tests.fixtures import hospital, table, tables
from tests.oracle import assert_same
from tests.test_scores import _fold


def test_score_ingest_cleans_and_quarantines(spark):
    rows = [_fold(1, "experiment_1", 0, "diabetes_diagnosed", 1, 0.7, booster="' gbtree'"),
            _fold(1, "experiment_1", 0, "diabetes_diagnosed", 1, 0.7, booster="' gbtree'"),
            _fold(1, "experiment_1", 0, "diabetes_diagnosed", 5, 0.7),
            _fold(1, "experiment_2", 0, "diabetes_diagnosed", 1, 0.7, half=None),
            _fold(1, "experiment_3", 0, "diabetes_diagnosed", 1, float("nan"), half=1, budget=10),
            _fold(1, "experiment_1", 0, "unknown_target", 1, 0.7)]
    clean, bad = ingest.score_ingest(table(spark, "fold_scores", rows))
    got = clean.collect()
    assert len(got) == 2 and {r.booster for r in got} == {"gbtree"}
    assert [r.auc for r in got if r.experiment == "experiment_3"] == [None]
    assert bad.count() == 3


def test_event_ingest_counts_copies_and_quarantines(spark):
    """Two equal rows, one that differs in a column outside the layout, and one without a time; made up for the test."""
    row = {"subject_id": 1, "hadm_id": 1, "itemid": 7, "charttime": datetime(2150, 1, 1), "storetime": datetime(2150, 1, 3),
           "valuenum": 2.0}
    t = tables(spark, chartevents=[row, row, row | {"value": "two"}, row | {"charttime": None}])
    clean, bad = ingest.event_ingest(t)
    assert sorted((r.n_copies, r.late) for r in clean.collect()) == [(1, True), (2, True)]
    assert [(r.itemid, r.charttime) for r in bad.collect()] == [(7, None)]


def test_score_merge_replaces_and_rejects_conflicts(spark):
    stored, _ = ingest.score_ingest(table(spark, "fold_scores", [
        _fold(1, "experiment_1", 0, "diabetes_diagnosed", 1, 0.5), _fold(1, "experiment_1", 0, "diabetes_diagnosed", 2, 0.6)]))
    batch = table(spark, "fold_scores", [_fold(1, "experiment_1", 0, "diabetes_diagnosed", 1, 0.9),
                                         _fold(1, "experiment_1", 1, "diabetes_diagnosed", 1, 0.4)])
    merged, _ = ingest.score_merge(stored, batch)
    got = {(r.set_index, r.cv): r.auc for r in merged.collect()}
    assert got == {(0, 1): 0.9, (0, 2): 0.6, (1, 1): 0.4}
    conflicting = table(spark, "fold_scores", [_fold(1, "experiment_1", 0, "diabetes_diagnosed", 1, 0.9),
                                               _fold(1, "experiment_1", 0, "diabetes_diagnosed", 1, 0.8)])
    with pytest.raises(ValueError):
        ingest.score_merge(stored, conflicting)


def test_merge_touches_its_partitions_only(spark, scratch):
    clean, bad = ingest.score_ingest(table(spark, "fold_scores", [
        _fold(1, "experiment_1", 0, "diabetes_diagnosed", 1, 0.5), _fold(1, "experiment_1", 0, "heart_diagnosed", 1, 0.6),
        _fold(1, "experiment_2", 0, "heart_diagnosed", 1, 0.7, half=1)]))
    ingest.store_scores(clean, bad, scratch)
    before = {p: p.stat().st_mtime_ns for p in Path(scratch, "scores").rglob("*.parquet")}
    ingest.merge_scores(spark, scratch, table(spark, "fold_scores", [
        _fold(1, "experiment_1", 0, "diabetes_diagnosed", 1, 0.9), _fold(1, "experiment_1", 3, "diabetes_diagnosed", 1, 0.4),
        _fold(1, "experiment_1", 3, "diabetes_diagnosed", 9, 0.4)]))
    got = {(r.experiment, r.target, r.half, r.set_index): r.auc for r in ingest.read_scores(spark, scratch).collect()}
    assert got == {("experiment_1", "diabetes_diagnosed", None, 0): 0.9, ("experiment_1", "diabetes_diagnosed", None, 3): 0.4,
                   ("experiment_1", "heart_diagnosed", None, 0): 0.6, ("experiment_2", "heart_diagnosed", 1, 0): 0.7}
    after = {p: p.stat().st_mtime_ns for p in Path(scratch, "scores").rglob("*.parquet")}
    assert sum(before.get(p) == t for p, t in after.items()) == 2
    assert spark.read.parquet(f"{scratch}/quarantine").count() == 1


def test_appended_batches_repeat_without_harm(spark, scratch):
    path = os.path.join(scratch, "sweep")
    assert ingest.read_batches(spark, path) is None
    first = [_fold(1, "experiment_1", 0, "diabetes_diagnosed", cv, 0.5) for cv in (1, 2, 3, 4)]
    second = [*first[:1], _fold(1, "experiment_1", 1, "diabetes_diagnosed", 1, 0.7)]
    ingest.append_batch(table(spark, "fold_scores", first), path, "a")
    for _ in range(2):
        ingest.append_batch(table(spark, "fold_scores", second), path, "b")
    got = sorted((r.batch, r.set_index, r.cv) for r in ingest.read_batches(spark, path).collect())
    assert got == [("a", 0, 1), ("a", 0, 2), ("a", 0, 3), ("a", 0, 4), ("b", 1, 1)]


def test_events_without_a_key_are_set_aside(spark):
    """Rows without subject, item or chart time go to the quarantine; repeated rows count as copies."""
    t0 = datetime(2150, 1, 1)
    row = {"subject_id": 1, "hadm_id": 1, "itemid": 7, "charttime": t0, "storetime": t0, "valuenum": 5.0}
    late = row | {"storetime": t0 + timedelta(hours=25)}
    broken = [row | {"subject_id": None}, row | {"itemid": None}, row | {"charttime": None}]
    clean, bad = ingest.event_ingest(tables(spark, chartevents=[row, row, late, *broken]))
    assert sorted((r.late, r.n_copies) for r in clean.collect()) == [(False, 2), (True, 1)]
    assert bad.count() == 3


def test_stored_scores_round_trip(spark, data_root, scratch):
    raw = read_table(spark, os.path.join(data_root, "sf0.01"), "fold_scores")
    clean, bad = ingest.score_ingest(raw)
    ingest.store_scores(clean, bad, scratch)
    back = ingest.read_scores(spark, scratch)
    keys = list(ingest.SCORE_KEYS)
    assert_same(back.toPandas(), clean.toPandas(), keys)
    assert {p.split("=")[0] for p in os.listdir(os.path.join(scratch, "scores"))
            if "=" in p} == {"experiment"}


def test_staging_merge_equals_full_rebuild(spark, data_root, scratch):
    base = os.path.join(data_root, "sf0.01")
    whole = Tables(spark, base)
    old, new = Tables(spark, base), {}
    for name in staging.SOURCE_TABLES:
        df = whole.get(name)
        key = ["subject_id"] if name == "patients" else df.columns
        arriving = F.pmod(F.xxhash64(*key), F.lit(7)) == 3
        old, new[name] = old.with_table(name, df.where(~arriving)), df.where(arriving)
    path = os.path.join(scratch, "staging")
    staging.write_staging(cohort_staging(old), path)
    merged = staging.staging_merge(spark, path, old, new).toPandas()
    assert_same(merged[list(STAGING_COLUMNS)], cohort_staging(whole).toPandas(), ["subject_id"])


def test_staging_merge_writes_touched_partitions_only(spark, scratch):
    """New events of subject 3's first admission change that row alone."""
    old = hospital(spark)
    path = os.path.join(scratch, "staging")
    staging.write_staging(cohort_staging(old), path)
    stay = old.admissions.where("subject_id = 3").orderBy("admittime", "hadm_id").first()
    new = {"diagnoses_icd": table(spark, "diagnoses_icd", [
        {"subject_id": 3, "hadm_id": stay.hadm_id, "seq_num": 90, "icd_code": "F10", "icd_version": 10}])}
    times = {d: os.stat(os.path.join(path, d)).st_mtime_ns for d in os.listdir(path) if d.startswith("part=")}
    was = {r.subject_id: r for r in staging.read_staging(spark, path).collect()}
    now = {r.subject_id: r for r in staging.staging_merge(spark, path, old, new).collect()}
    assert sum(os.stat(os.path.join(path, d)).st_mtime_ns != t for d, t in times.items()) == 1
    assert now[3].alcohol_diagnosed and now[3].diagnoses_count == was[3].diagnoses_count + 1
    assert {k: r for k, r in now.items() if k != 3} == {k: r for k, r in was.items() if k != 3}


def test_stream_restart_does_not_double_count(spark, data_root, scratch):
    rows = read_table(spark, os.path.join(data_root, "sf0.001"), "chartevents")
    src, ckpt, out = (os.path.join(scratch, x) for x in ("src", "ckpt", "out"))
    cut = rows.agg(F.percentile_approx(F.unix_micros(F.col("storetime").cast("timestamp")), 0.5)).first()[0]
    t = F.unix_micros(F.col("storetime").cast("timestamp"))
    rows.where(t < cut).coalesce(1).write.parquet(os.path.join(src, "chunk=0"))
    chart_stats.run_to_completion(spark, os.path.join(src, "chunk=*"), ckpt, out)
    later = rows.where(t >= cut).unionByName(rows.where(t < cut).limit(5))  # late repeats of earlier rows
    later.coalesce(1).write.parquet(os.path.join(src, "chunk=1"))
    got = chart_stats.run_to_completion(spark, os.path.join(src, "chunk=*"), ckpt, out).toPandas()
    d = rows.distinct()
    v = F.nanvl("valuenum", F.lit(None).cast("double"))
    want = d.groupBy("hadm_id", "itemid").agg(
        F.min("subject_id").alias("subject_id"), F.count(F.lit(1)).alias("n_rows"), F.count(v).alias("n_values"),
        F.min(v).alias("min_value"), F.avg(v).alias("avg_value"), F.max(v).alias("max_value"),
        F.max("charttime").alias("last_charttime")).toPandas()
    assert_same(got, want, ["hadm_id", "itemid"], tol=1e-9)
