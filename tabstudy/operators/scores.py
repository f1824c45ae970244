"""Analyses of the sweep's score tables.

Fold rows are reduced to one mean per (run, experiment, configuration,
target, half, budget) with a single aggregation whose partial stage already
removes repeated rows (a bounded set of (fold, score) pairs per group), and
every analysis below starts from that table. Matrices over target pairs are
built as long tables; where only a mean over pairs is needed, it is derived
from per-configuration counts so that no pair is ever materialised.

Semantics shared by every function: exact repeated fold rows count once, NaN
scores are NULL, NULLs are skipped by means, extremes and rankings, and each
run is analysed on its own.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tabstudy.functions.exprs import array_mean, nan_to_null, scaled
from tabstudy.functions.rules import BUDGETS, EXCLUDED_SET, FULL_BUDGET, TARGET_LABELS

MEAN_KEYS = ("run_id", "experiment", "set_index", "target", "half", "budget")

# Rankings compare means rounded to this many decimals, so that means which
# are equal but were summed in another order still tie.
RANK_DECIMALS = 10


def rank_key(col: str) -> F.Column:
    return F.round(F.col(col), RANK_DECIMALS)


def mean_scores(fold_scores: DataFrame, experiments: Sequence[str] | None = None,
                exclude_sets: Sequence[int] = ()) -> DataFrame:
    """Mean fold score per (run_id, experiment, set_index, target, half,
    budget) and the number of folds with a score.

    ``collect_set`` of (cv, auc) is combined map-side, so a repeated row never
    crosses the shuffle; the set holds at most one entry per fold."""
    rows = fold_scores
    if experiments is not None:
        rows = rows.where(F.col("experiment").isin(list(experiments)))
    if exclude_sets:
        rows = rows.where(~F.col("set_index").isin(list(exclude_sets)))
    auc = nan_to_null("auc")
    grouped = rows.groupBy(*MEAN_KEYS).agg(
        F.array_sort(F.collect_set(F.when(auc.isNotNull(), F.struct(F.col("cv"), auc.alias("auc"))))).alias("_f")
    )
    return grouped.select(
        *MEAN_KEYS,
        array_mean(F.col("_f"), "auc").alias("auc_mean"),
        F.size(F.array_distinct(F.transform("_f", lambda x: x["cv"]))).cast("int").alias("n_folds"),
    )


def recode_labels(means: DataFrame, labels: dict[str, str] = TARGET_LABELS) -> DataFrame:
    """Attach a readable name to every target (NULL when unmapped)."""
    mapping = F.create_map(*[F.lit(x) for kv in sorted(labels.items()) for x in kv])
    return means.select(*MEAN_KEYS, "auc_mean", F.try_element_at(mapping, F.col("target")).alias("label"))


def topk(means: DataFrame, group_cols: Sequence[str], k: int) -> DataFrame:
    """The k configurations with the highest non-null mean in every group,
    ties to the smaller set_index, with their 1-based rank.

    ``row_number() <= k`` plans as a WindowGroupLimit, so each map task
    keeps only its k best rows per group before the shuffle."""
    w = Window.partitionBy(*group_cols).orderBy(rank_key("auc_mean").desc(), F.col("set_index").asc())
    return (
        means.where(F.col("auc_mean").isNotNull())
        .withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
    )


def topk_per_group(fold_scores: DataFrame, k: int = 50, exclude_sets: Sequence[int] = (EXCLUDED_SET,)) -> DataFrame:
    """The k best configurations of each (run, experiment, target, half, budget)."""
    means = mean_scores(fold_scores, exclude_sets=exclude_sets)
    top = topk(means, ["run_id", "experiment", "target", "half", "budget"], k)
    return top.select("run_id", "experiment", "target", "half", "budget", F.col("rank").cast("int"),
                      "set_index", "auc_mean")


def _pair_overlap(top_a: DataFrame, top_b: DataFrame, present_a: DataFrame, present_b: DataFrame) -> DataFrame:
    """Overlap of top-k sets for every pair (target_a, target_b), a != b, of
    targets present on each side; pairs sharing nothing get 0."""
    a = top_a.select("run_id", "set_index", F.col("target").alias("target_a"))
    b = top_b.select("run_id", "set_index", F.col("target").alias("target_b"))
    inter = (
        a.join(b, on=["run_id", "set_index"]).where(F.col("target_a") != F.col("target_b"))
        .groupBy("run_id", "target_a", "target_b").agg(F.count(F.lit(1)).alias("_n"))
    )
    pairs = (
        present_a.select("run_id", F.col("target").alias("target_a"))
        .join(F.broadcast(present_b.select("run_id", F.col("target").alias("target_b"))), on="run_id")  # 12 rows a run
        .where(F.col("target_a") != F.col("target_b"))
    )
    return pairs.join(inter, on=["run_id", "target_a", "target_b"], how="left").select(
        "run_id", "target_a", "target_b", F.coalesce("_n", F.lit(0)).cast("int").alias("overlap")
    )


def topk_overlap(fold_scores: DataFrame, k: int = 50, exclude_sets: Sequence[int] = (EXCLUDED_SET,)) -> DataFrame:
    """Shared top-k configurations for every ordered pair of distinct targets
    of the whole-cohort sweep (experiment_1)."""
    means = mean_scores(fold_scores, ["experiment_1"], exclude_sets)
    top = topk(means, ["run_id", "target"], k)
    present = means.select("run_id", "target").distinct()
    return _pair_overlap(top, top, present, present)


def half_overlap(fold_scores: DataFrame, k: int = 50, exclude_sets: Sequence[int] = (EXCLUDED_SET,)) -> DataFrame:
    """Shared top-k configurations between a target in half 1 and another
    target in half 2 (experiment_2); not symmetric."""
    means = mean_scores(fold_scores, ["experiment_2"], exclude_sets)
    top = topk(means, ["run_id", "target", "half"], k)
    present = means.select("run_id", "target", "half").distinct()
    return _pair_overlap(
        top.where(F.col("half") == 1), top.where(F.col("half") == 2),
        present.where(F.col("half") == 1), present.where(F.col("half") == 2),
    )


def budget_means(fold_scores: DataFrame, exclude_sets: Sequence[int] = (EXCLUDED_SET,),
                 full_budget: int = FULL_BUDGET) -> DataFrame:
    """Mean scores of the budget experiment plus the two-half experiment
    labelled with the full predictor count as its budget."""
    means = mean_scores(fold_scores, ["experiment_2", "experiment_3"], exclude_sets)
    return means.withColumn(
        "budget", F.when(F.col("experiment") == "experiment_2", F.lit(full_budget)).otherwise(F.col("budget"))
    )


def budget_overlap(fold_scores: DataFrame, k: int = 50, exclude_sets: Sequence[int] = (EXCLUDED_SET,),
                   budgets: Sequence[int] = (*BUDGETS, FULL_BUDGET), halves: Sequence[int] = (1, 2)) -> DataFrame:
    """Mean top-k overlap over ordered pairs of distinct targets, for every
    pair of (half, budget) cells.

    With c_G(s) = number of targets of cell G that have s in their top-k,
    the sum over all target pairs is sum_s c_A(s) c_B(s) minus the same-target
    terms, and the number of pairs is n_A n_B minus the shared targets; so the
    mean comes from per-configuration counts without listing target pairs."""
    means = budget_means(fold_scores, exclude_sets)
    cell = ["half", "budget"]
    top = topk(means, ["run_id", *cell, "target"], k).select("run_id", *cell, "target", "set_index")
    present = means.select("run_id", *cell, "target").distinct()

    def side(df: DataFrame, tag: str) -> DataFrame:
        return df.select(*[F.col(c).alias(f"{c}_{tag}") if c in cell else F.col(c) for c in df.columns])

    counts = top.groupBy("run_id", *cell, "set_index").agg(F.count(F.lit(1)).alias("c"))
    s1 = (
        side(counts, "a").withColumnRenamed("c", "ca")
        .join(side(counts, "b").withColumnRenamed("c", "cb"), on=["run_id", "set_index"])
        .groupBy("run_id", "half_a", "budget_a", "half_b", "budget_b").agg(F.sum(F.col("ca") * F.col("cb")).alias("s1"))
    )
    s2 = (
        side(top, "a").join(side(top, "b"), on=["run_id", "target", "set_index"])
        .groupBy("run_id", "half_a", "budget_a", "half_b", "budget_b").agg(F.count(F.lit(1)).alias("s2"))
    )
    n = present.groupBy("run_id", *cell).agg(F.count(F.lit(1)).alias("n"))
    common = (
        side(present, "a").join(side(present, "b"), on=["run_id", "target"])
        .groupBy("run_id", "half_a", "budget_a", "half_b", "budget_b").agg(F.count(F.lit(1)).alias("common"))
    )
    cells = F.array(*[F.struct(F.lit(h).alias("h"), F.lit(b).alias("b")) for h in halves for b in budgets])
    grid = (
        fold_scores.select("run_id").distinct()
        .select("run_id", F.explode(cells).alias("x")).select("run_id", F.col("x.h").alias("half_a"), F.col("x.b").alias("budget_a"))
        .select("run_id", "half_a", "budget_a", F.explode(cells).alias("y"))
        .select("run_id", "half_a", "budget_a", F.col("y.h").alias("half_b"), F.col("y.b").alias("budget_b"))
    )
    keys = ["run_id", "half_a", "budget_a", "half_b", "budget_b"]
    out = (
        grid.join(s1, keys, "left").join(s2, keys, "left").join(common, keys, "left")
        .join(side(n, "a").withColumnRenamed("n", "na"), ["run_id", "half_a", "budget_a"], "left")
        .join(side(n, "b").withColumnRenamed("n", "nb"), ["run_id", "half_b", "budget_b"], "left")
    )
    pairs = F.coalesce("na", F.lit(0)) * F.coalesce("nb", F.lit(0)) - F.coalesce("common", F.lit(0))
    total = F.coalesce("s1", F.lit(0)) - F.coalesce("s2", F.lit(0))
    return out.select(
        "run_id", F.col("half_a").cast("int"), F.col("budget_a").cast("int"), F.col("half_b").cast("int"),
        F.col("budget_b").cast("int"), F.when(pairs > 0, total / pairs).alias("mean_overlap"),
    )


def external_topk(external_scores: DataFrame, k: int) -> DataFrame:
    """Top-k configurations of every outside task by non-NaN score."""
    ext = external_scores.select("task_id", "set_index", nan_to_null("auc").alias("auc_mean"))
    return topk(ext, ["task_id"], k)


def cross_family_overlap(fold_scores: DataFrame, external_scores: DataFrame, k: int = 50,
                         exclude_sets: Sequence[int] = (EXCLUDED_SET,)) -> DataFrame:
    """Mean top-k overlap between every hospital target of a (half, budget)
    cell and every outside task: sum_s c_G(s) x(s) / (n_G n_tasks), where
    x(s) counts the tasks with s in their top-k."""
    means = budget_means(fold_scores, exclude_sets)
    cell = ["run_id", "half", "budget"]
    top = topk(means, [*cell, "target"], k)
    counts = top.groupBy(*cell, "set_index").agg(F.count(F.lit(1)).alias("c"))
    ext_top = external_topk(external_scores, k)
    x = ext_top.groupBy("set_index").agg(F.count(F.lit(1)).alias("x"))
    n_tasks = (external_scores.select("task_id").distinct()
               .agg(F.count(F.lit(1)).alias("n_tasks")).withColumn("_k", F.lit(0)))
    s = counts.join(x, on="set_index").groupBy(*cell).agg(F.sum(F.col("c") * F.col("x")).alias("s"))
    n = means.select(*cell, "target").distinct().groupBy(*cell).agg(F.count(F.lit(1)).alias("n"))
    out = n.join(s, on=cell, how="left").withColumn("_k", F.lit(0)).join(F.broadcast(n_tasks), on="_k", how="inner")
    pairs = F.col("n") * F.col("n_tasks")
    return out.select(
        *cell, F.when(pairs > 0, F.coalesce("s", F.lit(0)) / pairs).alias("mean_overlap")
    ).select("run_id", F.col("half").cast("int"), F.col("budget").cast("int"), "mean_overlap")


def overlap_histogram(fold_scores: DataFrame, k: int = 50, bin_width: int = 2, upper: int = 50) -> DataFrame:
    """Density histograms of the within-cohort ('within') and across-half
    ('across') overlap counts: bins [0,2), [2,4), ..., [48,50] (last closed),
    density = count / (values in series * bin width); empty bins give 0."""
    n_bins = upper // bin_width
    series = topk_overlap(fold_scores, k).select("run_id", F.lit("within").alias("series"), "overlap").unionByName(
        half_overlap(fold_scores, k).select("run_id", F.lit("across").alias("series"), "overlap")
    )
    binned = series.withColumn("bin", F.least(F.floor(F.col("overlap") / bin_width), F.lit(n_bins - 1)).cast("int"))
    counts = binned.groupBy("run_id", "series", "bin").agg(F.count(F.lit(1)).alias("c"))
    totals = binned.groupBy("run_id", "series").agg(F.count(F.lit(1)).alias("total"))
    grid = totals.select("run_id", "series", "total", F.explode(F.sequence(F.lit(0), F.lit(n_bins - 1))).alias("bin"))
    return grid.join(counts, on=["run_id", "series", "bin"], how="left").select(
        "run_id", "series", (F.col("bin") * bin_width).cast("int").alias("bin_start"),
        (F.coalesce("c", F.lit(0)) / (F.col("total") * bin_width)).alias("density"),
    )


def _average_rank(df: DataFrame, group_cols: Sequence[str], value_col: str, out: str) -> DataFrame:
    """Average rank (ties share the mean of their positions), 1-based."""
    w = Window.partitionBy(*group_cols).orderBy(F.col(value_col))
    tie = Window.partitionBy(*group_cols, value_col)
    return df.withColumn(out, F.rank().over(w) + (F.count(F.lit(1)).over(tie) - 1) / 2.0)


def rank_correlation(fold_scores: DataFrame, exclude_sets: Sequence[int] = (EXCLUDED_SET,)) -> DataFrame:
    """Spearman correlation of configuration means for every ordered pair of
    distinct targets: 'exp1' within the whole-cohort sweep, 'halves' between
    half 1 (target_a) and half 2 (target_b) of the two-half sweep.

    Vectors are paired on set_index, ranked on the paired sets only (ranks
    depend on the pair), and correlated with ``corr``. Pairs that share no set
    have n_sets 0 and a null rho. A pair's rows are
    bounded by the number of configurations."""
    means = mean_scores(fold_scores, ["experiment_1", "experiment_2"], exclude_sets).where(F.col("auc_mean").isNotNull())
    v = means.select(
        "run_id", "set_index", "target", "auc_mean",
        F.when(F.col("experiment") == "experiment_1", F.lit("exp1")).otherwise(F.lit("halves")).alias("variant"),
        F.when(F.col("experiment") == "experiment_1", F.lit(0)).otherwise(F.col("half")).alias("side"),
    )
    a = v.where(F.col("side").isin(0, 1)).select(
        "run_id", "variant", "set_index", F.col("target").alias("target_a"), F.col("auc_mean").alias("va"))
    b = v.where(F.col("side").isin(0, 2)).select(
        "run_id", "variant", "set_index", F.col("target").alias("target_b"), F.col("auc_mean").alias("vb"))
    paired = a.join(b, on=["run_id", "variant", "set_index"]).where(F.col("target_a") != F.col("target_b"))
    pair = ["run_id", "variant", "target_a", "target_b"]
    ranked = _average_rank(_average_rank(paired, pair, "va", "ra"), pair, "vb", "rb")
    found = ranked.groupBy(*pair).agg(F.count(F.lit(1)).alias("n_sets"), F.corr("ra", "rb").alias("rho"))
    sides = a.select("run_id", "variant", "target_a").distinct().join(
        b.select("run_id", "variant", "target_b").distinct(), on=["run_id", "variant"])
    return sides.where(F.col("target_a") != F.col("target_b")).join(found, on=pair, how="left").select(
        *pair, F.coalesce("n_sets", F.lit(0)).alias("n_sets"),
        F.when(F.col("n_sets") >= 2, nan_to_null("rho")).alias("rho"))


def rank_corr_summary(correlations: DataFrame) -> DataFrame:
    """Mean and population standard deviation of non-null rho per variant."""
    rho = F.col("rho")
    return correlations.groupBy("run_id", "variant").agg(
        F.count(rho).alias("n_pairs"), F.avg(rho).alias("mean_rho"), F.stddev_pop(rho).alias("std_rho")
    )


def minmax_scale(fold_scores: DataFrame, by_half: bool = False, exclude_sets: Sequence[int] = (EXCLUDED_SET,),
                 experiment: str = "experiment_2") -> DataFrame:
    """Two-half sweep means scaled to [0, 1] within each target (halves
    pooled) or each (target, half). A group holds at most configurations x
    halves rows, so a window does the scaling."""
    means = mean_scores(fold_scores, [experiment], exclude_sets)
    group = ["run_id", "target", "half"] if by_half else ["run_id", "target"]
    w = Window.partitionBy(*group)
    return means.select(
        "run_id", "set_index", "target", "half", "auc_mean",
        scaled(F.col("auc_mean"), F.min("auc_mean").over(w), F.max("auc_mean").over(w)).alias("scaled"),
    )


def minmax_scale_folds(fold_scores: DataFrame, experiments: Sequence[str] = ("experiment_1", "experiment_2"),
                       exclude_sets: Sequence[int] = ()) -> DataFrame:
    """Fold scores scaled within (run, experiment, target[, half]) first
    (half only for the two-half sweep), then averaged per configuration.

    The group extremes are one small aggregation; the scaled mean is taken
    over each configuration's distinct (fold, score) pairs."""
    rows = fold_scores.where(F.col("experiment").isin(list(experiments)))
    if exclude_sets:
        rows = rows.where(~F.col("set_index").isin(list(exclude_sets)))
    rows = rows.withColumn("auc", nan_to_null("auc")).withColumn(
        "_gh", F.when(F.col("experiment") == "experiment_1", F.lit(None).cast("int")).otherwise(F.col("half"))
    )
    group = ["run_id", "experiment", "target", "_gh"]
    bounds = rows.groupBy(*group).agg(F.min("auc").alias("lo"), F.max("auc").alias("hi"))
    keys = ["run_id", "experiment", "set_index", "target", "half"]
    folds = rows.groupBy(*keys, "_gh").agg(
        F.array_sort(F.collect_set(F.when(F.col("auc").isNotNull(), F.struct("cv", "auc")))).alias("_f")
    )
    joined = _join_null_safe(folds, bounds, group)
    vals = F.filter(
        F.transform("_f", lambda x: scaled(x["auc"], F.col("lo"), F.col("hi"))), lambda s: s.isNotNull()
    )
    total = F.aggregate(vals, F.lit(0.0), lambda acc, s: acc + s)
    return joined.select(*keys, F.when(F.size(vals) > 0, total / F.size(vals)).alias("value"))


def _join_null_safe(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Left join on keys where NULL matches NULL; right key columns dropped."""
    r = right.select(*[F.col(c).alias(f"_r_{c}") if c in keys else F.col(c) for c in right.columns])
    cond = None
    for c in keys:
        e = left[c].eqNullSafe(r[f"_r_{c}"])
        cond = e if cond is None else cond & e
    return left.join(r, on=cond, how="left").drop(*[f"_r_{c}" for c in keys])


def _run_targets(values: DataFrame) -> DataFrame:
    return values.groupBy("run_id").agg(F.collect_set("target").alias("_targets"))


def sum_ranking(fold_scores: DataFrame, exclude_sets: Sequence[int] = (EXCLUDED_SET,)) -> DataFrame:
    """For every held-out target and source half: configurations ranked by
    their summed scaled score over the other targets of that half.

    Each scaled row is sent to the held-out targets it counts for (every
    target of its run except its own: at most targets - 1 copies), then one
    aggregation sums per (run, held_out, half, set)."""
    sc = minmax_scale(fold_scores, by_half=False, exclude_sets=exclude_sets)
    spread = sc.join(F.broadcast(_run_targets(sc)), on="run_id").select(
        "run_id", "set_index", F.col("half").alias("source_half"), "scaled",
        F.explode(F.array_remove(F.col("_targets"), F.col("target"))).alias("held_out"),
    )
    score = spread.groupBy("run_id", "held_out", "source_half", "set_index").agg(F.sum("scaled").alias("score"))
    w = Window.partitionBy("run_id", "held_out", "source_half").orderBy(
        rank_key("score").desc_nulls_last(), F.col("set_index").asc())
    return score.select("run_id", "held_out", "source_half", F.row_number().over(w).cast("int").alias("rank"),
                        "set_index", "score")


def external_sum_ranking(external_scores: DataFrame) -> DataFrame:
    """Configurations ranked by their summed raw outside-task score.

    The window runs over one row per configuration (bounded by the grid),
    not over score rows."""
    auc = nan_to_null("auc")
    sums = external_scores.where(auc.isNotNull()).groupBy("set_index").agg(
        F.sum(auc).alias("score"), F.count(F.lit(1)).alias("n_tasks"))
    w = Window.orderBy(rank_key("score").desc(), F.col("set_index").asc())
    return sums.select(F.row_number().over(w).cast("int").alias("rank"), "set_index", "score", "n_tasks")


def transfer_curve(fold_scores: DataFrame, external_scores: DataFrame, steps: int = 100,
                   exclude_sets: Sequence[int] = (EXCLUDED_SET,)) -> DataFrame:
    """Best half-1 score of a held-out target after trying the first i
    configurations of an order learnt elsewhere: the same half's other
    targets ('same_half'), the other half ('other_half') or the outside
    tasks ('external'); i = 1..steps."""
    means = mean_scores(fold_scores, ["experiment_2"], exclude_sets)
    target_vals = means.where(F.col("half") == 1).select("run_id", "target", "set_index", F.col("auc_mean").alias("v"))
    sr = sum_ranking(fold_scores, exclude_sets).where(F.col("rank") <= steps)
    orders = sr.select(
        "run_id", F.col("held_out").alias("target"),
        F.when(F.col("source_half") == 1, F.lit("same_half")).otherwise(F.lit("other_half")).alias("source"),
        "rank", "set_index",
    )
    ext = external_sum_ranking(external_scores).where(F.col("rank") <= steps)
    run_targets = means.select("run_id", "target", F.lit("external").alias("source")).distinct()
    ext_orders = run_targets.join(  # at most ``steps`` rows
        F.broadcast(ext.select(F.lit("external").alias("source"), "rank", "set_index")), on="source")
    all_orders = orders.unionByName(ext_orders)
    valued = all_orders.join(target_vals, on=["run_id", "target", "set_index"], how="left")
    curves = all_orders.select("run_id", "target", "source").distinct().select(
        "run_id", "target", "source", F.explode(F.sequence(F.lit(1), F.lit(steps))).alias("step"))
    grid = curves.join(valued.withColumnRenamed("rank", "step"), on=["run_id", "target", "source", "step"], how="left")
    w = Window.partitionBy("run_id", "target", "source").orderBy("step").rowsBetween(Window.unboundedPreceding, 0)
    return grid.select("run_id", "target", "source", F.col("step").cast("int"), F.max("v").over(w).alias("best"))


def random_search_curve(fold_scores: DataFrame, steps: int = 100, exclude_sets: Sequence[int] = (EXCLUDED_SET,)) -> DataFrame:
    """Expected best score of random search after i tries from the half-1
    score distribution: q_i = quantile at 1 - 1/(i+2) (linear interpolation),
    shifted so that the last step equals the maximum. ``percentile`` is exact
    and its per-group state is bounded by the number of configurations."""
    means = mean_scores(fold_scores, ["experiment_2"], exclude_sets)
    x = means.where((F.col("half") == 1) & F.col("auc_mean").isNotNull())
    probs = [1.0 - 1.0 / (i + 2) for i in range(steps)]
    q = x.groupBy("run_id", "target").agg(
        F.percentile("auc_mean", F.array(*[F.lit(p) for p in probs])).alias("q"), F.max("auc_mean").alias("mx"))
    return q.select("run_id", "target", F.posexplode("q").alias("i", "qi"), "mx", F.col("q")[steps - 1].alias("qlast")).select(
        "run_id", "target", (F.col("i") + 1).cast("int").alias("step"),
        (F.col("qi") + (F.col("mx") - F.col("qlast"))).alias("expected"),
    )


def search_history_unpivot(search_trials: DataFrame) -> DataFrame:
    """One score row per guided-search trial and fold (cv = k + 1 for
    split k), parameters without their prefix."""
    params = ["booster", "subsample", "max_depth", "min_child_weight", "colsample_bytree", "colsample_bylevel",
              "n_estimators", "learning_rate"]
    folds = F.array(*[F.struct(F.lit(k + 1).alias("cv"), F.col(f"split{k}_test_score").alias("auc")) for k in range(4)])
    return search_trials.select(
        "run_id", "target", "half", F.col("iteration").alias("set_index"),
        *[F.col(f"param_{p}").alias(p) for p in params], F.inline(folds),
    )


def search_history_curve(search_trials: DataFrame, half: int = 1) -> DataFrame:
    """Best mean score found so far by the guided search after each trial,
    starting from 0; NULL scores are skipped."""
    rows = search_history_unpivot(search_trials).where(F.col("half") == half)
    trial = rows.groupBy("run_id", "target", "set_index").agg(
        F.array_sort(F.collect_set(F.when(nan_to_null("auc").isNotNull(), F.struct("cv", nan_to_null("auc").alias("auc"))))).alias("_f"))
    trial = trial.select("run_id", "target", "set_index", array_mean(F.col("_f"), "auc").alias("score"))
    w = Window.partitionBy("run_id", "target").orderBy("set_index")
    run = w.rowsBetween(Window.unboundedPreceding, 0)
    return trial.select(
        "run_id", "target", F.row_number().over(w).cast("int").alias("step"),
        F.greatest(F.lit(0.0), F.coalesce(F.max("score").over(run), F.lit(0.0))).alias("best"),
    )
