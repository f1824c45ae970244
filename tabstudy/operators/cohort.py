"""One row per patient from the event-shaped hospital tables.

The staging table (demographics, first admission, stay, death flag, event
counts of the first admission and twelve diagnosis flags) is built as one
plan: every event table is aggregated to (subject_id, hadm_id) before any
shuffle (partial aggregation shrinks a 100 TB event table to one row per
admission), all five tables share one exchange through a tagged union, and the
diagnosis table is scanned once for both its count and its flags.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabstudy.functions.exprs import rule_matches
from tabstudy.functions.rules import COUNTED_TABLES, DIAGNOSIS_RULES, PrefixRule
from tabstudy.sources.tables import Tables

STAGING_COLUMNS = (
    "subject_id", "age", "gender", "first_admission_id", "time_spent", "died",
    *[name for name, _ in COUNTED_TABLES],
    *[rule.name for rule in DIAGNOSIS_RULES],
)

DEFAULT_MAX_STAY = timedelta(days=60)


def first_admission(admissions: DataFrame) -> DataFrame:
    """Each subject's earliest admission (ties: smallest hadm_id) with its
    times and the subject's number of distinct admissions.

    One aggregation: ``min(struct(admittime, hadm_id, ...))`` picks the row
    without sorting the subject's admissions."""
    first = F.min(F.struct("admittime", "hadm_id", "dischtime", "deathtime")).alias("_first")
    return (
        admissions.where(F.col("subject_id").isNotNull() & F.col("hadm_id").isNotNull())
        .groupBy("subject_id")
        .agg(first, F.count_distinct("hadm_id").alias("n_admissions"))
        .select(
            "subject_id",
            F.col("_first.hadm_id").alias("first_admission_id"),
            F.col("_first.admittime").alias("admittime"),
            F.col("_first.dischtime").alias("dischtime"),
            F.col("_first.deathtime").alias("deathtime"),
            "n_admissions",
        )
    )


def diagnosis_flags(tables: Tables, rules: tuple[PrefixRule, ...] = DIAGNOSIS_RULES) -> DataFrame:
    """Twelve diagnosis-group flags for every admission present in the
    diagnosis table, with its subject and its number of coded rows."""
    code = F.col("icd_code")
    return (
        tables.diagnoses_icd.groupBy("hadm_id")
        .agg(
            F.min("subject_id").alias("subject_id"),
            F.count(F.lit(1)).alias("n_codes"),
            *[F.bool_or(rule_matches(code, r)).alias(r.name) for r in rules],
        )
        .select("hadm_id", "subject_id", "n_codes", *[r.name for r in rules])
    )


def admission_event_summary(tables: Tables, rules=DIAGNOSIS_RULES) -> DataFrame:
    """Rows per (subject_id, hadm_id) of every counted table, plus diagnosis
    flags, from one exchange over a tagged union of the key columns."""
    parts = []
    for i, (_, name) in enumerate(COUNTED_TABLES):
        df = tables.get(name)
        cols = [F.col("subject_id"), F.col("hadm_id"), F.lit(i).alias("_src")]
        if name == "diagnoses_icd":
            cols += [rule_matches(F.col("icd_code"), r).alias(r.name) for r in rules]
        else:
            cols += [F.lit(False).alias(r.name) for r in rules]
        parts.append(df.where(F.col("hadm_id").isNotNull() & F.col("subject_id").isNotNull()).select(*cols))
    events = parts[0]
    for p in parts[1:]:
        events = events.unionByName(p)
    return events.groupBy("subject_id", "hadm_id").agg(
        *[F.count_if(F.col("_src") == i).alias(count_name) for i, (count_name, _) in enumerate(COUNTED_TABLES)],
        *[F.bool_or(r.name).alias(r.name) for r in rules],
    )


def cohort_staging(tables: Tables, rules: tuple[PrefixRule, ...] = DIAGNOSIS_RULES) -> DataFrame:
    """One row per patient: age, gender (1 for exactly 'F'), first admission,
    its stay length and death flag, the five event counts of that admission
    and the diagnosis-group flags of its codes."""
    patients = tables.patients.select(
        "subject_id",
        F.col("anchor_age").alias("age"),
        F.when(F.col("gender") == "F", 1).otherwise(0).alias("gender"),
    )
    first = first_admission(tables.admissions).select(
        "subject_id",
        "first_admission_id",
        (F.col("dischtime") - F.col("admittime")).alias("time_spent"),
        F.col("deathtime").isNotNull().alias("died"),
    )
    summary = admission_event_summary(tables, rules).withColumnRenamed("hadm_id", "first_admission_id")
    staged = patients.join(first, on="subject_id", how="left").join(
        summary, on=["subject_id", "first_admission_id"], how="left"
    )
    return staged.select(
        "subject_id",
        "age",
        "gender",
        "first_admission_id",
        "time_spent",
        F.coalesce("died", F.lit(False)).alias("died"),
        *[F.coalesce(name, F.lit(0)).cast("long").alias(name) for name, _ in COUNTED_TABLES],
        *[F.coalesce(r.name, F.lit(False)).alias(r.name) for r in rules],
    )


def event_counts(tables: Tables) -> DataFrame:
    """Rows of the five event tables within each patient's first admission."""
    staged = cohort_staging(tables)
    return staged.select("subject_id", "first_admission_id", *[name for name, _ in COUNTED_TABLES])


def cohort_conditions(max_stay: timedelta = DEFAULT_MAX_STAY) -> list[tuple[str, F.Column]]:
    """The cohort's conditions in the order they are applied; NULL fails."""
    stay_bound = F.lit(max_stay)
    conds = [
        ("age", F.col("age") > 0),
        ("admission", F.col("first_admission_id").isNotNull()),
        ("chart", F.col("chartevents_count") > 0),
        ("lab", F.col("labevents_count") > 0),
        ("diagnoses", F.col("diagnoses_count") > 0),
        ("stay", F.col("time_spent") < stay_bound),
    ]
    return [(name, F.coalesce(c, F.lit(False))) for name, c in conds]


def cohort_members(tables: Tables | None = None, staged: DataFrame | None = None, max_stay: timedelta = DEFAULT_MAX_STAY) -> DataFrame:
    """Staged patients with positive age, a first admission with chart, lab and
    diagnosis rows, and a stay shorter than ``max_stay`` (negative stays pass)."""
    if staged is None:
        staged = cohort_staging(tables)
    cond = F.lit(True)
    for _, c in cohort_conditions(max_stay):
        cond = cond & c
    return staged.where(cond)


def cohort_attrition(tables: Tables, max_stay: timedelta = DEFAULT_MAX_STAY) -> DataFrame:
    """How many staged patients each cohort condition removes, in filter order.

    One aggregation pass computes every cumulative count; the per-step rows
    are then derived from that single row."""
    staged = cohort_staging(tables)
    conds = cohort_conditions(max_stay)
    cum = F.lit(True)
    aggs = [F.count(F.lit(1)).alias("n0")]
    for i, (_, c) in enumerate(conds, start=1):
        cum = cum & c
        aggs.append(F.count_if(cum).alias(f"n{i}"))
    counts = staged.agg(*aggs)
    steps = F.array(*[
        F.struct(F.lit(i).alias("step"), F.lit(name).alias("condition"), F.col(f"n{i}").alias("remaining"),
                 (F.col(f"n{i - 1}") - F.col(f"n{i}")).alias("removed"))
        for i, (name, _) in enumerate(conds, start=1)
    ])
    return counts.select(F.inline(steps)).select(
        F.col("step").cast("int"), "condition", F.col("remaining").cast("long"), F.col("removed").cast("long")
    )


def disease_onset(tables: Tables, members: DataFrame | None = None,
                  rules: tuple[PrefixRule, ...] = DIAGNOSIS_RULES) -> DataFrame:
    """First later appearance of every diagnosis group that a cohort member's
    first admission lacks: one row per (subject_id, target).

    ``onset_hadm_id`` is the earliest later admission with the flag, and ``days``
    runs from the first admission to it, or to the subject's last admission if
    the group never appears. Diagnoses become one row of flags per admission, and
    admissions one row per subject, each with partial aggregation, so neither a
    repeated diagnosis nor a subject with many admissions needs a sort."""
    if members is None:
        members = cohort_members(tables)
    code = F.col("icd_code")
    flags = tables.diagnoses_icd.groupBy("subject_id", "hadm_id").agg(
        *[F.bool_or(rule_matches(code, r)).alias(r.name) for r in rules])
    firsts = members.select("subject_id", "first_admission_id")
    visit = F.struct("admittime", "hadm_id")
    later = F.col("hadm_id") != F.col("first_admission_id")
    per_subject = (
        tables.admissions.select("subject_id", "hadm_id", "admittime").join(firsts, on="subject_id")
        .join(flags, on=["subject_id", "hadm_id"], how="left")
        .groupBy("subject_id").agg(
            F.count_if(later).alias("n_later"), F.min("admittime").alias("_start"), F.max("admittime").alias("_end"),
            *[F.bool_or(~later & F.coalesce(r.name, F.lit(False))).alias(f"_had_{r.name}") for r in rules],
            *[F.min(F.when(later & F.col(r.name), visit)).alias(r.name) for r in rules])
    )
    long = per_subject.select("subject_id", "n_later", "_start", "_end", F.inline(F.array(*[
        F.struct(F.lit(r.name).alias("target"), F.col(f"_had_{r.name}").alias("_had"), F.col(r.name).alias("_onset"))
        for r in rules])))
    until = F.coalesce(F.col("_onset.admittime"), F.col("_end"))
    return long.where(~F.col("_had")).select(
        "subject_id", "target", "n_later", F.col("_onset").isNotNull().alias("onset"),
        F.col("_onset.hadm_id").alias("onset_hadm_id"),
        (F.timestamp_diff("MICROSECOND", F.col("_start"), until) / 86_400_000_000.0).alias("days"))
