"""Questions about hospital stays: who comes back, which stay a sample belongs
to, and which diagnoses follow which.

A person's admissions are few, so work within one subject (an ordered window or an
array of stays) stays small however large the tables are. Event tables are
reduced or filtered before they meet the admissions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabstudy.sources.tables import Tables

DAY = 86_400_000_000.0


def _days(start: Column, end: Column) -> Column:
    return F.timestamp_diff("MICROSECOND", start, end) / DAY


def readmissions(tables: Tables, within: int = 30) -> DataFrame:
    """Every stay that the patient survived, with the next return and its outcome:
    'readmitted' or 'died' within so many days of discharge, otherwise 'none'.

    A return begins at or after the discharge. Each admission gives two moments,
    its start and its discharge; read backwards in time, the last start seen
    before a discharge is the next return. A stay that ends the moment it begins
    would find itself, so every start also carries the one after it."""
    forward = Window.partitionBy("subject_id").orderBy("admittime", "hadm_id")
    visits = tables.admissions.select(
        "subject_id", "hadm_id", "admittime", "dischtime", "deathtime",
        (F.row_number().over(forward) - 1).cast("long").alias("n_prior"),
        F.lead(F.struct("admittime", "hadm_id")).over(forward).alias("_after"))
    start = F.struct("admittime", "hadm_id", "_after")
    moments = visits.select("*", F.inline(F.array(
        F.struct(F.col("admittime").alias("_time"), start.alias("_start")),
        F.struct(F.col("dischtime").alias("_time"), F.lit(None).cast(
            "struct<admittime:timestamp_ntz,hadm_id:bigint,_after:struct<admittime:timestamp_ntz,hadm_id:bigint>>").alias("_start")))))
    backward = Window.partitionBy("subject_id").orderBy(
        F.desc("_time"), F.col("_start").isNull(), F.desc("hadm_id")).rowsBetween(Window.unboundedPreceding, 0)
    seen = moments.withColumn("_seen", F.last("_start", ignorenulls=True).over(backward)).where(
        F.col("_start").isNull() & F.col("deathtime").isNull() & (F.col("dischtime") >= F.col("admittime")))
    own = F.col("_seen.hadm_id") == F.col("hadm_id")
    following = F.when(own, F.col("_seen._after")).otherwise(F.struct("_seen.admittime", "_seen.hadm_id"))
    stays = seen.withColumn("_next", following).join(tables.patients.select("subject_id", "dod"), "subject_id", "left")
    to_next = _days(F.col("dischtime"), F.col("_next.admittime"))
    died = (F.col("dod") >= F.date_trunc("day", "dischtime")) & (_days(F.col("dischtime"), F.col("dod")) <= within)
    return stays.select(
        "hadm_id", "subject_id", _days(F.col("admittime"), F.col("dischtime")).alias("stay_days"), "n_prior",
        F.col("_next.hadm_id").alias("next_hadm_id"), to_next.alias("days_to_next"),
        F.when(to_next <= within, "readmitted").when(died, "died").otherwise("none").alias("outcome"))


def link_stays(events: DataFrame, admissions: DataFrame) -> DataFrame:
    """Find the stay of events that have none: adds ``n_matches`` and
    ``linked_hadm_id`` (latest start, then smaller id) to their rows.

    A sample matches stays of its subject that were under way at its charttime, or
    on the day of its ``chartdate`` where it has no time. Every subject's stays are
    joined as one array, so an event stays one row and is shuffled once."""
    stays = admissions.where(F.col("dischtime") >= F.col("admittime")).groupBy("subject_id").agg(
        F.collect_list(F.struct("admittime", (-F.col("hadm_id")).alias("_id"), "dischtime")).alias("_stays"))

    def under_way(stay: Column) -> Column:
        timed = F.col("charttime").between(stay["admittime"], stay["dischtime"])
        if "chartdate" not in events.columns:
            return timed
        day = F.to_date("chartdate").between(F.to_date(stay["admittime"]), F.to_date(stay["dischtime"]))
        return F.when(F.col("charttime").isNull(), day).otherwise(timed)

    found = events.where(F.col("hadm_id").isNull()).join(stays, "subject_id", "left").withColumn(
        "_stays", F.filter(F.coalesce("_stays", F.array()), under_way))
    return found.select(*events.columns, F.size("_stays").alias("n_matches"),
                        (-F.array_max("_stays")["_id"]).alias("linked_hadm_id"))


def with_linked_stays(events: DataFrame, links: DataFrame) -> DataFrame:
    """All events, with the found stays filled in; rows that had a stay are not moved."""
    filled = links.withColumn("hadm_id", F.col("linked_hadm_id")).select(*events.columns)
    return events.where(F.col("hadm_id").isNotNull()).unionByName(filled)


def diagnosis_category(version: Column, code: Column) -> Column:
    """ICD version and the code's first three characters, such as '10-E11'; NULL without a code."""
    plain = F.upper(F.translate(code, " .", ""))
    return F.when(plain != "", F.concat_ws("-", version.cast("string"), F.substring(plain, 1, 3)))


def disease_trajectories(tables: Tables) -> DataFrame:
    """Which diagnosis category starts after which, over successive admissions.

    Diagnoses shrink to one row per subject and category, its first admission.
    Pairs are listed once per subject, in name order, and counted for both
    directions at once; partial counts limit the shuffle to the pairs of
    categories that exist, not to those of patients."""
    stay = ["subject_id", "hadm_id"]
    coded = tables.diagnoses_icd.select(
        *stay, diagnosis_category(F.col("icd_version"), F.col("icd_code")).alias("_category")).where(
        F.col("_category").isNotNull()).distinct()
    visit = F.struct("admittime", "hadm_id")
    starts = tables.admissions.select(*stay, "admittime").join(coded, stay, "left").groupBy("subject_id", "_category").agg(
        F.min(visit).alias("at"), F.max(visit).alias("_last"))
    # categories are a code list, which bounds a subject's array
    subjects = starts.groupBy("subject_id").agg(
        F.collect_list(F.when(F.col("_category").isNotNull(), F.struct(F.col("_category").alias("name"), "at"))).alias("_all"),
        F.max("_last").alias("_last"))
    firsts = subjects.select("_all", "_last", F.explode("_all").alias("a"))
    further = firsts.where(F.col("a.at") < F.col("_last")).groupBy(F.col("a.name").alias("earlier")).agg(
        F.count(F.lit(1)).alias("_further"))
    pairs = firsts.select("a", "_last", F.explode(F.filter("_all", lambda b: b["name"] > F.col("a.name"))).alias("b"))

    def direction(x: str, y: str) -> list[Column]:
        follows = F.col(f"{x}.at") < F.col(f"{y}.at")
        gap = _days(F.col(f"{x}.at.admittime"), F.col(f"{y}.at.admittime"))
        return [F.count_if(follows).alias(f"_{x}{y}"), F.avg(F.when(follows, gap)).alias(f"_days_{x}{y}"),
                F.count_if(~follows & (F.col(f"{x}.at") < F.col("_last"))).alias(f"_had_{x}{y}")]

    counted = pairs.groupBy(F.col("a.name").alias("a"), F.col("b.name").alias("b")).agg(
        *direction("a", "b"), *direction("b", "a"))
    both = counted.select(F.inline(F.array(*[
        F.struct(F.col(x).alias("earlier"), F.col(y).alias("later"), F.col(f"_{x}{y}").alias("n_followed"),
                 F.col(f"_{y}{x}").alias("n_reversed"), F.col(f"_had_{x}{y}").alias("_had"),
                 F.col(f"_days_{x}{y}").alias("mean_days")) for x, y in (("a", "b"), ("b", "a"))])))
    at_risk = F.col("_further") - F.col("_had")
    return both.where("n_followed > 0").join(further, "earlier").select(
        "earlier", "later", "n_followed", "n_reversed", at_risk.alias("n_at_risk"),
        (F.col("n_followed") / at_risk).alias("share"), "mean_days")
