"""The sweep's configuration grid and the bookkeeping of a resumable sweep."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tabstudy.functions.rules import BUDGETS, TARGETS

PARAMS = ("booster", "subsample", "max_depth", "min_child_weight", "colsample_bytree", "colsample_bylevel",
          "n_estimators", "learning_rate")


def grid_normalize(param_grid: DataFrame, skip_rows: int = 1) -> DataFrame:
    """Numbered configurations with the learner's parameter names.

    Rows in param_index order; the first ``skip_rows`` are placeholders and
    dropped; set_index is the 0-based position of the rest. The grid is a
    fixed-size table (it does not grow with the data), so one ordered window
    over it is cheap."""
    w = Window.orderBy("param_index")
    numbered = param_grid.withColumn("_pos", F.row_number().over(w) - 1 - skip_rows)
    return numbered.where(F.col("_pos") >= 0).select(
        F.col("_pos").cast("int").alias("set_index"),
        "booster", "subsample", "max_depth", "min_child_weight", "colsample_bytree", "colsample_bylevel",
        F.col("nrounds").alias("n_estimators"), F.col("eta").alias("learning_rate"),
    )


def distinct_configs(param_grid: DataFrame) -> DataFrame:
    """Every distinct parameter combination with the configurations that use it."""
    grid = grid_normalize(param_grid)
    return grid.groupBy(*PARAMS).agg(
        F.count(F.lit(1)).alias("n_sets"),
        F.min("set_index").alias("first_set_index"),
        F.array_sort(F.collect_list("set_index")).alias("set_indexes"),
    )


def expected_batches(fold_scores: DataFrame, param_grid: DataFrame, targets: Sequence[str] = TARGETS,
                     budgets: Sequence[int] = BUDGETS) -> DataFrame:
    """Every (run, experiment, set_index, target, half, budget) batch a sweep
    present in the score table must produce. The layout of one experiment is
    generated by exploding literal arrays over the grid rows."""
    runs = fold_scores.select("run_id", "experiment").distinct()
    layouts = F.array(
        F.struct(F.lit("experiment_1").alias("experiment"), F.lit(None).cast("int").alias("half"), F.lit(None).cast("int").alias("budget")),
        *[F.struct(F.lit("experiment_2").alias("experiment"), F.lit(h).alias("half"), F.lit(None).cast("int").alias("budget")) for h in (1, 2)],
        *[F.struct(F.lit("experiment_3").alias("experiment"), F.lit(h).alias("half"), F.lit(b).alias("budget"))
          for h in (1, 2) for b in budgets],
    )
    template = (
        grid_normalize(param_grid).select("set_index")
        .select("set_index", F.explode(F.array(*[F.lit(t) for t in targets])).alias("target"))
        .select("set_index", "target", F.inline(layouts))
    )
    return runs.join(F.broadcast(template), on="experiment")  # grid size x targets x layouts


def sweep_resume_plan(fold_scores: DataFrame, param_grid: DataFrame) -> DataFrame:
    """Configuration batches that still have to run: expected batches with
    fewer than four distinct folds present (a NULL score counts as present)."""
    keys = ["run_id", "experiment", "set_index", "target", "half", "budget"]
    present = fold_scores.groupBy(*keys).agg(F.count_distinct("cv").alias("n_folds"))
    expected = expected_batches(fold_scores, param_grid)
    cond = [expected[k].eqNullSafe(present[k]) for k in keys]
    joined = expected.join(present, on=cond, how="left").select(
        *[expected[k] for k in keys], F.coalesce(present["n_folds"], F.lit(0)).cast("int").alias("n_folds"))
    return joined.where(F.col("n_folds") < 4)


def parameter_effects(means: DataFrame, param_grid: DataFrame) -> DataFrame:
    """Mean and best score per quarter of each hyperparameter's values, by target
    and booster.

    A configuration's quarter comes from the share of its booster's grid rows with
    at most its own value, so equal values share a quarter; NaN counts as the
    largest value, and a missing value has no quarter. ``means`` has one mean score
    per configuration, target, half and budget. The grid is a fixed-size table, so
    it goes to all tasks and the scores are aggregated where they lie."""
    numeric = [p for p in PARAMS if p != "booster"]
    long = grid_normalize(param_grid).select("set_index", "booster", F.inline(F.array(*[
        F.struct(F.lit(p).alias("parameter"), F.col(p).cast("double").alias("v")) for p in numeric])))
    same = Window.partitionBy("booster", "parameter")
    share = 4 * F.count("v").over(same.orderBy("v")) / F.count(F.lit(1)).over(same)
    quarters = long.withColumn("quarter", F.ceil(share).cast("int")).where(F.col("v").isNotNull())
    per_set = quarters.groupBy("set_index", "booster").agg(F.collect_list(F.struct("parameter", "quarter", "v")).alias("_p"))
    scored = means.where(F.col("auc_mean").isNotNull()).select(
        "run_id", "experiment", "set_index", "target", "half", "budget", "auc_mean")
    rows = scored.join(F.broadcast(per_set), on="set_index").select("*", F.inline("_p"))
    return rows.groupBy("run_id", "experiment", "target", "half", "budget", "booster", "parameter", "quarter").agg(
        F.count(F.lit(1)).alias("n_sets"), F.min("v").alias("low"), F.max("v").alias("high"),
        F.avg("auc_mean").alias("mean_auc"), F.max("auc_mean").alias("best_auc"))


def next_trials(best: DataFrame, param_grid: DataFrame, n: int = 20, seed: int = 1) -> DataFrame:
    """``n`` new configurations per run, target, half and budget, drawn where the best ones lie.

    ``best`` lists the best configurations of each group (as from ``topk_per_group``);
    their smallest and largest values bound the draw. It is a Latin hypercube: every
    parameter's range is cut into ``n`` equal strata, and each is used once. Whole
    numbers stay whole, and boosters alternate in the same way. Equal seeds give equal
    draws."""
    group = ["run_id", "experiment", "target", "half", "budget"]
    numeric = [p for p in PARAMS if p != "booster"]
    ranges = best.join(F.broadcast(grid_normalize(param_grid)), "set_index").groupBy(*group).agg(  # grid size
        F.array_sort(F.collect_set("booster")).alias("_boosters"),
        *[f(p).alias(f"{side}_{p}") for p in numeric for side, f in (("low", F.min), ("high", F.max))])
    slots = ranges.select("*", F.explode(F.sequence(F.lit(0), F.lit(n - 1))).alias("trial"))

    def draw(name: str) -> F.Column:
        """A number in [0, 1) from a stratum of its own; a group has ``n`` rows to order."""
        key = F.xxhash64(F.lit(seed), F.lit(name), *group, "trial")
        stratum = F.row_number().over(Window.partitionBy(*group).orderBy(key, "trial")) - 1
        return (stratum + F.pmod(F.xxhash64(key), F.lit(1 << 30)) / float(1 << 30)) / n

    def value(name: str) -> F.Column:
        low, high = F.col(f"low_{name}"), F.col(f"high_{name}")
        if name in ("max_depth", "n_estimators"):
            return F.least(low + F.floor(draw(name) * (high - low + 1)), high).cast("int").alias(name)
        return (low + draw(name) * (high - low)).alias(name)

    booster = F.element_at("_boosters", F.floor(draw("booster") * F.size("_boosters")).cast("int") + 1)
    return slots.select(*group, "trial", booster.alias("booster"), *[value(p) for p in numeric])
