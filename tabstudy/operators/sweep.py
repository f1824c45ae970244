"""Cross-validated configuration sweeps trained with Spark ML.

A sweep cell is (configuration, target[, half][, budget]); its four fold fits
are distributed Spark ML jobs, and several cells are submitted at once from a
small driver thread pool so the cluster stays busy. The held-out predictions
of a cell's folds are scored together: AUC per fold comes from one grouped
rank-sum aggregation (``metrics``), not from one evaluator job per fold.
Finished cells are appended to the score table right away; a restarted sweep
skips cells that already have all their folds.

Boosted trees map to ``GBTClassifier`` and the linear booster to
``LogisticRegression``; Spark ML has no learner with the exact boosted-tree
parameters, so the mapping keeps the parameters' roles (rounds, step,
depth, row and column sampling, minimum node weight).
"""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.ml.classification import GBTClassifier, LogisticRegression
from pyspark.ml.feature import Imputer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabstudy.functions.ordering import ordered_running_sums
from tabstudy.plans.ingest import SCORE_COLUMNS, append_batch, read_batches
from tabstudy.sources.schemas import FOLD_SCORES

FEATURES = "features"
PARAM_COLUMNS = ("booster", "subsample", "max_depth", "min_child_weight", "colsample_bytree", "colsample_bylevel",
                 "n_estimators", "learning_rate")

# Parameters of the default model (the library defaults of the boosted-tree
# learner the sweep grid was written for).
DEFAULT_CONFIG = {"booster": "gbtree", "subsample": 1.0, "max_depth": 6, "min_child_weight": 1.0,
                  "colsample_bytree": 1.0, "colsample_bylevel": 1.0, "n_estimators": 100, "learning_rate": 0.3}


def mean_impute(data: DataFrame, predictors: Sequence[str]) -> tuple[DataFrame, list[str]]:
    """Replace missing predictor values (NULL or NaN) by the column mean.
    Columns without any value are dropped, as the imputer cannot fill them;
    the kept predictor names are returned."""
    present = data.agg(*[F.count(F.nanvl(F.col(p).cast("double"), F.lit(None).cast("double"))).alias(p)
                         for p in predictors]).first()
    kept = [p for p in predictors if present[p] > 0]
    cast = data.select(*[F.col(c).cast("double").alias(c) if c in kept else F.col(c) for c in data.columns])
    model = Imputer(strategy="mean", inputCols=kept, outputCols=kept).fit(cast)
    return model.transform(cast), kept


def assemble(data: DataFrame, predictors: Sequence[str], impute: bool = True) -> tuple[DataFrame, list[str]]:
    """Add the feature vector column; imputes first unless ``impute`` is off,
    in which case missing values are filled with the column mean as well and
    a missing-indicator column is added per predictor, since the trees do
    not accept missing values."""
    if impute:
        filled, kept = mean_impute(data, predictors)
        cols = kept
    else:
        flagged = data.select("*", *[F.col(p).isNull().cast("double").alias(f"{p}_missing") for p in predictors])
        filled, kept = mean_impute(flagged, predictors)
        cols = [*kept, *[f"{p}_missing" for p in predictors]]
    return VectorAssembler(inputCols=list(cols), outputCol=FEATURES).transform(filled), list(cols)


def learner(config: dict, label: str, seed: int = 1):
    """A Spark ML estimator for one configuration.

    The linear booster has rounds only. Spark ML refuses values outside its own
    ranges (a step above 1, a depth above 30), and fractions of a row as minimum
    node weight are refused here."""
    if str(config["booster"]).strip("' ") == "gblinear":
        return LogisticRegression(featuresCol=FEATURES, labelCol=label, maxIter=int(config["n_estimators"]))
    weight = float(config["min_child_weight"])
    if weight < 1:
        raise ValueError(f"min_child_weight {weight} is less than one row")
    return GBTClassifier(
        featuresCol=FEATURES, labelCol=label, seed=seed,
        maxIter=int(config["n_estimators"]), stepSize=float(config["learning_rate"]), maxDepth=int(config["max_depth"]),
        subsamplingRate=float(config["subsample"]), minInstancesPerNode=round(weight),
        featureSubsetStrategy=str(float(config["colsample_bytree"]) * float(config["colsample_bylevel"])),
    )


def _positive_score(df: DataFrame) -> DataFrame:
    return df.withColumn("_score", vector_to_array("probability")[1])


def fold_auc(scored: DataFrame) -> DataFrame:
    """AUC per fold (cv, auc) of rows with fold, score ``v`` and label; null where a fold has a single class."""
    counts = scored.groupBy("fold", "v").agg(F.count_if("label").alias("pos"), F.count_if(~F.col("label")).alias("neg"))
    below = ordered_running_sums(counts, ["fold"], ["v"], ["neg"], 4, inclusive=False)
    pairs = F.sum("pos").cast("double") * F.sum("neg").cast("double")
    return below.groupBy(F.col("fold").cast("int").alias("cv")).agg(
        F.when(pairs > 0, F.sum(F.col("pos") * (F.col("cum_neg") + F.col("neg") / 2.0)) / pairs).alias("auc"))


def cell_scores(data: DataFrame, folds: DataFrame, target: str, config: dict, id_col: str = "subject_id",
                k: int = 4, seed: int = 1) -> DataFrame:
    """AUC of one configuration on one target for every fold: train on the
    other folds, score the fold, and rank-sum all held-out predictions at once."""
    f = folds.where(F.col("target") == target).select(id_col, "fold")
    labelled = data.join(f, on=id_col).withColumn("_label", F.col(target).cast("double"))
    held = []
    for fold in range(1, k + 1):
        model = learner(config, "_label", seed).fit(labelled.where(F.col("fold") != fold))
        held.append(_positive_score(model.transform(labelled.where(F.col("fold") == fold)))
                    .select("fold", F.col("_score").alias("v"), F.col("_label").cast("boolean").alias("label")))
    preds = held[0]
    for h in held[1:]:
        preds = preds.unionByName(h)
    return fold_auc(preds)


def finished_cells(path: str, spark: SparkSession, run_id: int, experiment: str, k: int = 4) -> set[tuple]:
    """(set_index, target, half, budget) cells of a run with all folds stored."""
    appended = read_batches(spark, path)
    if appended is None:
        return set()
    stored = appended.where((F.col("run_id") == run_id) & (F.col("experiment") == experiment))
    done = stored.groupBy("set_index", "target", "half", "budget").agg(
        F.count_distinct("cv").alias("n")).where(F.col("n") >= k).collect()
    return {(r.set_index, r.target, r.half, r.budget) for r in done}


def cv_sweep(spark: SparkSession, data: DataFrame, folds: DataFrame, configs: DataFrame, targets: Sequence[str],
             experiment: str, run_id: int = 1, half: int | None = None, budget: int | None = None,
             out_path: str | None = None, threads: int = 4, id_col: str = "subject_id", seed: int = 1) -> DataFrame:
    """Score every configuration (rows of ``configs``: set_index and the
    eight parameters) on every target by k-fold AUC. With ``out_path`` each
    finished cell is appended there and cells already complete are skipped.
    The configuration table is small (one row per grid entry) and is
    collected to drive the submissions."""
    data = data.cache()
    cfgs = [r.asDict() for r in configs.select("set_index", *PARAM_COLUMNS).orderBy("set_index").collect()]
    skip = finished_cells(out_path, spark, run_id, experiment) if out_path else set()
    cells = [(c, t) for c in cfgs for t in targets if (c["set_index"], t, half, budget) not in skip]

    def run(cell):
        config, target = cell
        rows = cell_scores(data, folds, target, config, id_col, seed=seed).select(
            F.lit(run_id).cast("long").alias("run_id"), F.lit(experiment).alias("experiment"),
            F.lit(config["set_index"]).cast("int").alias("set_index"), F.lit(target).alias("target"),
            F.lit(half).cast("int").alias("half"), F.lit(budget).cast("int").alias("budget"),
            *[F.lit(config[p]).alias(p) for p in PARAM_COLUMNS],
            "cv", F.round("auc", 6).alias("auc"),
        ).select(*SCORE_COLUMNS)
        if out_path:
            name = f"{run_id}-{experiment}-{config['set_index']}-{target}-{half}-{budget}"
            append_batch(rows, out_path, name)
            return None
        return rows

    with ThreadPoolExecutor(max_workers=max(1, threads)) as pool:
        results = list(pool.map(run, cells))
    data.unpersist()
    if out_path:
        return spark.read.parquet(out_path).select(*SCORE_COLUMNS)
    out = [r for r in results if r is not None]
    if not out:
        return spark.createDataFrame([], FOLD_SCORES)
    merged = out[0]
    for r in out[1:]:
        merged = merged.unionByName(r)
    return merged
