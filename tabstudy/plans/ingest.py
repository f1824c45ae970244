"""Loading raw appended tables: validation, quarantine, exact-repeat removal
and partitioned storage.

Every loader returns ``(clean, quarantine)`` DataFrames; ``store_events`` and
``store_scores`` write them as partitioned Parquet folders. Later batches replace
the partitions they touch: Spark writes these to a staging folder and swaps them in
when the whole job has succeeded, so a failed merge leaves the table as it was.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabstudy.functions.exprs import nan_to_null, row_digest
from tabstudy.functions.rules import BUDGETS, TARGETS
from tabstudy.session import stored
from tabstudy.sources.schemas import FOLD_SCORES
from tabstudy.sources.tables import Tables

SCORE_KEYS = ("run_id", "experiment", "set_index", "target", "half", "budget", "cv")
SCORE_COLUMNS = (
    "run_id", "experiment", "set_index", "target", "half", "budget", "booster", "subsample", "max_depth",
    "min_child_weight", "colsample_bytree", "colsample_bylevel", "n_estimators", "learning_rate", "cv", "auc",
)
EVENT_COLUMNS = ("source", "subject_id", "hadm_id", "itemid", "charttime", "storetime", "valuenum", "late", "n_copies")

# A measurement stored more than this long after it was charted is late.
LATE_AFTER_HOURS = 24

SCORE_PARTITIONS = ("experiment", "target", "half")


def event_ingest(tables: Tables) -> tuple[DataFrame, DataFrame]:
    """Bedside, lab and output events in one layout, each distinct source
    row once with its number of copies; rows without subject, item or chart
    time are quarantined."""
    sources = (("chart", tables.chartevents, "valuenum"), ("lab", tables.labevents, "valuenum"),
               ("output", tables.outputevents, "value"))
    parts = []
    for name, df, value in sources:
        layout = df.select(F.lit(name).alias("source"), "subject_id", "hadm_id", "itemid", "charttime", "storetime",
                           nan_to_null(value).alias("valuenum"), *row_digest(df.columns))
        parts.append(layout.groupBy(*layout.columns).agg(F.count(F.lit(1)).alias("n_copies")))
    rows = parts[0].unionByName(parts[1]).unionByName(parts[2])
    late = F.coalesce(F.col("storetime") > F.col("charttime") + F.expr(f"INTERVAL {LATE_AFTER_HOURS} HOURS"), F.lit(False))
    rows = rows.withColumn("late", late)
    valid = F.col("subject_id").isNotNull() & F.col("itemid").isNotNull() & F.col("charttime").isNotNull()
    return rows.where(valid).select(*EVENT_COLUMNS), rows.where(~valid).select(*EVENT_COLUMNS)


def _clean_scores(fold_scores: DataFrame) -> DataFrame:
    booster = F.regexp_replace(F.col("booster"), r"^[\s']+|[\s']+$", "")
    return fold_scores.select(
        *[booster.alias(c) if c == "booster" else nan_to_null(c).alias(c) if c == "auc" else F.col(c)
          for c in SCORE_COLUMNS]
    )


def score_validity(targets: Sequence[str] = TARGETS, budgets: Sequence[int] = BUDGETS) -> F.Column:
    exp, half, budget = F.col("experiment"), F.col("half"), F.col("budget")
    cond = (
        F.col("cv").between(1, 4)
        & (F.col("auc").isNull() | F.col("auc").between(0.0, 1.0))
        & F.col("target").isin(list(targets))
        & F.when(exp == "experiment_1", half.isNull()).otherwise(half.isin(1, 2))
        & F.when(exp == "experiment_3", budget.isin(list(budgets))).otherwise(budget.isNull())
        & F.col("run_id").isNotNull() & F.col("set_index").isNotNull() & exp.isNotNull()
    )
    return F.coalesce(cond, F.lit(False))


def score_ingest(fold_scores: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Distinct fold-score rows with bare booster names and NaN as NULL;
    rows breaking the sweep's layout go to quarantine."""
    rows = _clean_scores(fold_scores).dropDuplicates()
    ok = score_validity()
    return rows.where(ok), rows.where(~ok)


def score_merge(stored: DataFrame, batch: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Upsert a batch of raw fold-score rows into the cleaned table on the
    fold key (NULL half / budget match NULL). Fails when the batch holds one
    key twice with different values."""
    clean, quarantine = score_ingest(batch)
    conflicts = clean.groupBy(*SCORE_KEYS).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1).limit(1).collect()
    if conflicts:
        raise ValueError(f"batch holds a fold key twice with different values: {conflicts[0].asDict()}")
    keys = clean.select(*[F.col(k).alias(f"_b_{k}") for k in SCORE_KEYS])
    cond = None
    for k in SCORE_KEYS:
        e = stored[k].eqNullSafe(keys[f"_b_{k}"])
        cond = e if cond is None else cond & e
    kept = stored.join(keys, on=cond, how="left_anti")
    return kept.select(*SCORE_COLUMNS).unionByName(clean.select(*SCORE_COLUMNS)), quarantine


# --- storage -------------------------------------------------------------------

def replace_partitions(rows: DataFrame, path: str, partition_by: Sequence[str]) -> None:
    """Write ``rows`` over the partitions that they belong to; all others stay as they are."""
    (rows.hint("rebalance", *partition_by).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_by).parquet(path))


def store_events(clean: DataFrame, quarantine: DataFrame, root: str) -> None:
    """Store events partitioned by source and item. The REBALANCE hint lets
    adaptive execution split a hot item over several writers and merge small
    items, so no single task writes a large item alone and small items do not
    end up as many tiny files."""
    clean.hint("rebalance", "source", "itemid").write.partitionBy("source", "itemid").parquet(f"{root}/events")
    quarantine.write.parquet(f"{root}/quarantine")


def store_scores(clean: DataFrame, quarantine: DataFrame, root: str) -> None:
    """Store cleaned scores partitioned by experiment, target and half."""
    clean.hint("rebalance", *SCORE_PARTITIONS).write.partitionBy(*SCORE_PARTITIONS).parquet(f"{root}/scores")
    quarantine.write.parquet(f"{root}/quarantine")


def read_scores(spark: SparkSession, root: str) -> DataFrame:
    """The cleaned scores stored under ``root``."""
    return spark.read.schema(FOLD_SCORES).parquet(f"{root}/scores").select(*SCORE_COLUMNS)


def merge_scores(spark: SparkSession, root: str, batch: DataFrame) -> None:
    """Upsert a batch of raw rows into the scores under ``root``, and add its invalid rows to the quarantine.

    Only the experiments, targets and halves in the batch are read and written."""
    touched = score_ingest(batch)[0].select(*[F.col(c).alias(f"_t_{c}") for c in SCORE_PARTITIONS]).distinct()
    table = read_scores(spark, root)
    same = [table[c].eqNullSafe(touched[f"_t_{c}"]) for c in SCORE_PARTITIONS]
    merged, quarantine = score_merge(table.join(F.broadcast(touched), same, "left_semi"), batch)  # targets x halves
    replace_partitions(stored(merged, "merged-scores"), f"{root}/scores", SCORE_PARTITIONS)
    quarantine.write.mode("append").parquet(f"{root}/quarantine")


def append_batch(finished: DataFrame, path: str, batch: str) -> None:
    """Append newly finished folds of a sweep; files of other batches are never touched.

    Folds that another batch has stored before are left out. ``batch`` names this
    append: repeating it, after a failure or by mistake, writes the same rows again
    in place of the first ones. Batches have folders of their own, so several may be
    appended at once."""
    spark = finished.sparkSession
    rows = finished.select(*SCORE_COLUMNS).dropDuplicates(list(SCORE_KEYS))
    before = read_batches(spark, path)
    if before is not None:
        keys = before.where(F.col("batch") != batch).select(*[F.col(k).alias(f"_b_{k}") for k in SCORE_KEYS])
        rows = rows.join(keys, [rows[k].eqNullSafe(keys[f"_b_{k}"]) for k in SCORE_KEYS], "left_anti")
    rows.write.mode("overwrite").parquet(f"{path}/batch={batch}")


def read_batches(spark: SparkSession, path: str) -> DataFrame | None:
    """All appended folds and the name of their batch; None before the first append."""
    try:
        return spark.read.schema(f"{FOLD_SCORES.toDDL()}, batch string").parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
