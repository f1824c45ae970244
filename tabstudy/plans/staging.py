"""Incremental maintenance of the per-patient staging table.

The stored table is partitioned by a hash of the subject. A merge computes new rows
for the subjects mentioned by new source rows and replaces the partitions that hold
them; the other subjects' rows there are copied unchanged.

Event rows only add to the counts and flags of a first admission. Old source
rows are therefore read again only for subjects with new patient or admission
rows, whose first admission may have changed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabstudy.functions.rules import COUNTED_TABLES, DIAGNOSIS_RULES
from tabstudy.operators.cohort import STAGING_COLUMNS, admission_event_summary, cohort_staging
from tabstudy.plans.ingest import replace_partitions
from tabstudy.session import stored
from tabstudy.sources.tables import Tables

SOURCE_TABLES = ("patients", "admissions", "chartevents", "outputevents", "labevents", "microbiologyevents",
                 "diagnoses_icd")
PARTS = 64


def _with_part(rows: DataFrame) -> DataFrame:
    return rows.select(*STAGING_COLUMNS, F.pmod(F.xxhash64("subject_id"), F.lit(PARTS)).cast("int").alias("part"))


def write_staging(staged: DataFrame, path: str) -> None:
    """Store a whole staging table."""
    _with_part(staged).hint("rebalance", "part").write.partitionBy("part").parquet(path)


def read_staging(spark: SparkSession, path: str) -> DataFrame:
    """The staging table: one row per subject."""
    return spark.read.parquet(path).select(*STAGING_COLUMNS)


def _subjects(tables: list[DataFrame]) -> DataFrame:
    ids = tables[0].select("subject_id")
    for df in tables[1:]:
        ids = ids.unionByName(df.select("subject_id"))
    return ids.where(F.col("subject_id").isNotNull()).distinct()


def rebuilt_rows(old: Tables, new: Tables, subjects: DataFrame) -> DataFrame:
    """Staging rows of the given subjects from all their source rows."""
    merged = old
    for name in SOURCE_TABLES:
        rows = old.get(name)
        rows = rows.unionByName(new.get(name).select(*rows.columns))
        merged = merged.with_table(name, rows.join(subjects, on="subject_id", how="left_semi"))
    return cohort_staging(merged)


def grown_rows(staged: DataFrame, new: Tables, subjects: DataFrame) -> DataFrame:
    """Staging rows of all but the given subjects with new events in their first admission:
    counts grow, and flags may turn true."""
    counts, flags = [name for name, _ in COUNTED_TABLES], [rule.name for rule in DIAGNOSIS_RULES]
    added = admission_event_summary(new).select(
        "subject_id", F.col("hadm_id").alias("first_admission_id"),
        *[F.col(c).alias(f"_new_{c}") for c in (*counts, *flags)])
    rows = staged.join(subjects, on="subject_id", how="left_anti").join(
        added, on=["subject_id", "first_admission_id"])
    return rows.withColumns({
        **{c: F.col(c) + F.col(f"_new_{c}") for c in counts}, **{c: F.col(c) | F.col(f"_new_{c}") for c in flags},
    }).select(*STAGING_COLUMNS)


def staging_merge(spark: SparkSession, path: str, old: Tables, new_rows: dict[str, DataFrame]) -> DataFrame:
    """Merge new source rows into the staging table at ``path`` and return it read back.

    ``old`` holds the source rows that the stored table was built from."""
    new = old
    for name in SOURCE_TABLES:
        new = new.with_table(name, new_rows.get(name, old.get(name).where(F.lit(False))))
    subjects = stored(_subjects([new.patients, new.admissions]), "subjects")
    table = spark.read.parquet(path)
    changed = stored(_with_part(rebuilt_rows(old, new, subjects).unionByName(grown_rows(table, new, subjects))), "changed")
    touched = F.broadcast(changed.select("part").distinct())  # at most ``PARTS`` rows
    kept = table.join(touched, "part", "left_semi").join(changed, "subject_id", "left_anti")
    replace_partitions(stored(kept.unionByName(changed), "merged-staging"), path, ["part"])
    return read_staging(spark, path)
