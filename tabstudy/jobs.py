"""Runnable jobs: each takes a session and the folder holding the source
tables (``{folder}/{table}.parquet``) and returns the job's result as a
DataFrame. Jobs that store data write under the session's checkpoint folder
(``spark.checkpoint.dir``) and return what they stored, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabstudy.functions.rules import EXCLUDED_SET
from tabstudy.operators import (
    association, cohort, features, forecast, grid, linear, metrics, portfolio, scores, search, slips, splits, stays)
from tabstudy.plans import ingest
from tabstudy.session import scratch_path, stored
from tabstudy.sources.tables import Tables


def _t(spark: SparkSession, base: str) -> Tables:
    return Tables(spark, base)


# --- cohort ------------------------------------------------------------------

def cohort_staging(spark: SparkSession, base: str) -> DataFrame:
    """Staging table of all patients, stored and read back."""
    staged = cohort.cohort_staging(_t(spark, base))
    path = scratch_path(spark, "staging")
    staged.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def cohort_members(spark: SparkSession, base: str) -> DataFrame:
    return cohort.cohort_members(_t(spark, base))


def first_admission(spark: SparkSession, base: str) -> DataFrame:
    return cohort.first_admission(_t(spark, base).admissions)


def admission_item_stats(spark: SparkSession, base: str) -> DataFrame:
    return features.admission_item_stats(_t(spark, base))


def diagnosis_flags(spark: SparkSession, base: str) -> DataFrame:
    return cohort.diagnosis_flags(_t(spark, base))


def event_counts(spark: SparkSession, base: str) -> DataFrame:
    return cohort.event_counts(_t(spark, base))


def cohort_attrition(spark: SparkSession, base: str) -> DataFrame:
    return cohort.cohort_attrition(_t(spark, base))


def cohort_feature_table(spark: SparkSession, base: str) -> DataFrame:
    t = _t(spark, base)
    return features.cohort_feature_table(t, _members(t))


def feature_roles(spark: SparkSession, base: str) -> DataFrame:
    t = _t(spark, base)
    return features.feature_roles(t, _members(t))


def item_value_percentiles(spark: SparkSession, base: str) -> DataFrame:
    return features.item_value_percentiles(_t(spark, base))


def flag_contingency(spark: SparkSession, base: str) -> DataFrame:
    return association.flag_contingency(cohort.cohort_members(_t(spark, base)))


def yule_q(spark: SparkSession, base: str) -> DataFrame:
    return association.yule_q(association.flag_contingency(cohort.cohort_members(_t(spark, base))))


def _members(t: Tables) -> DataFrame:
    """The cohort as a stored table, for jobs that read it several times."""
    return stored(cohort.cohort_members(t), "cohort")


def disease_onset(spark: SparkSession, base: str) -> DataFrame:
    """Labels for predicting new disease after the first admission."""
    return cohort.disease_onset(_t(spark, base))


def hourly_measurements(spark: SparkSession, base: str) -> DataFrame:
    """Hourly values of every item measured during the cohort's first admissions."""
    t = _t(spark, base)
    return features.hourly_measurements(t, _members(t))


def readmissions(spark: SparkSession, base: str) -> DataFrame:
    """Return or death within 30 days of every survived stay."""
    return stays.readmissions(_t(spark, base))


def disease_trajectories(spark: SparkSession, base: str) -> DataFrame:
    """Which diagnosis categories follow which, how often and how soon."""
    return stays.disease_trajectories(_t(spark, base))


def stay_linkage(spark: SparkSession, base: str) -> DataFrame:
    """Stays of lab results and cultures recorded without one; both tables are stored with the stays filled in."""
    t = _t(spark, base)
    found = []
    for source, name, key in (("lab", "labevents", "labevent_id"), ("culture", "microbiologyevents", "microevent_id")):
        links = stored(stays.link_stays(t.get(name), t.admissions), f"{source}-links")
        stored(stays.with_linked_stays(t.get(name), links), f"linked-{name}")
        found.append(links.select(F.lit(source).alias("source"), F.col(key).alias("event_id"), "subject_id", "n_matches",
                                  "linked_hadm_id"))
    return found[0].unionByName(found[1])


def unit_slips(spark: SparkSession, base: str) -> DataFrame:
    """Bedside values a thousand times too large; all measurements are stored with these values mended."""
    events = _t(spark, base).chartevents
    medians = stored(slips.item_medians(events), "medians")
    stored(slips.mend_slips(events, medians), "mended-chartevents")
    return slips.unit_slips(events, medians)


def balanced_halves(spark: SparkSession, base: str) -> DataFrame:
    return splits.balanced_halves(_members(_t(spark, base)))


def half_balance(spark: SparkSession, base: str) -> DataFrame:
    members = _members(_t(spark, base))
    return splits.half_balance(members, splits.balanced_halves(members))


def stratified_folds(spark: SparkSession, base: str) -> DataFrame:
    members = _members(_t(spark, base))
    return splits.stratified_folds(members, splits.balanced_halves(members))


def feature_target_auc(spark: SparkSession, base: str) -> DataFrame:
    """AUC of all 172 predictors for all twelve targets over the whole cohort."""
    t = _t(spark, base)
    members = _members(t)
    return metrics.predictor_auc(features.predictor_values(t, members), members, features.feature_names())


def feature_target_auc_folds(spark: SparkSession, base: str) -> DataFrame:
    """The same per balanced half and cross-validation fold."""
    t = _t(spark, base)
    members = _members(t)
    folds = stored(splits.stratified_folds(members, splits.balanced_halves(members)), "folds")
    return metrics.predictor_auc(features.predictor_values(t, members), members, features.feature_names(), folds=folds)


# --- models -------------------------------------------------------------------

def _study(spark: SparkSession, base: str) -> linear.Study:
    t = _t(spark, base)
    members = _members(t)
    folds = splits.stratified_folds(members, splits.balanced_halves(members))
    return linear.Study(features.cohort_feature_table(t, members), folds, features.feature_names())


def baseline_model_scores(spark: SparkSession, base: str) -> DataFrame:
    """Mean fold AUC of the default linear model per target and half."""
    return _study(spark, base).scores().groupBy("target", "half").agg(
        F.count("auc").cast("int").alias("n_folds"), F.avg("auc").alias("mean_auc"), F.stddev_samp("auc").alias("std_auc"))


def permutation_importance(spark: SparkSession, base: str) -> DataFrame:
    """AUC that the default model loses when a predictor is shuffled, for all predictors, targets and halves."""
    return _study(spark, base).importance()


def predictor_selection(spark: SparkSession, base: str) -> DataFrame:
    """The 100 most important predictors per target and half, with the smallest budget that includes each."""
    return linear.select_predictors(_study(spark, base).importance())


def feature_budget(spark: SparkSession, base: str) -> DataFrame:
    """Training tables of the 10, 20, 50 and 100 most important predictors, stored by budget, target and half."""
    study = _study(spark, base)
    chosen = stored(linear.select_predictors(study.importance()), "selection")
    path = scratch_path(spark, "budget-tables")
    linear.write_budget_tables(linear.budget_tables(study.rows, chosen, study.predictors), path)
    return spark.read.parquet(path)


def linear_sweep(spark: SparkSession, base: str) -> DataFrame:
    """Fold AUC of every linear configuration of the grid, per target and half, with all and with the best predictors."""
    study = _study(spark, base)
    settings = grid.grid_normalize(_t(spark, base).param_grid).where("booster = 'gblinear'")
    configurations = [(r.set_index, r.n_estimators, r.learning_rate) for r in settings.collect()]  # grid size
    chosen = stored(linear.select_predictors(study.importance()), "selection")
    found = study.scores(configurations).unionByName(study.scores(configurations, chosen))
    return found.join(F.broadcast(settings), "set_index").select(
        "set_index", "target", "half", "budget", *grid.PARAMS, "cv", "auc")


def guided_search(spark: SparkSession, base: str) -> DataFrame:
    """100 trials of linear models per target and half, each placed by the results of the earlier ones."""
    return search.guided_search(_study(spark, base))


# --- ingest -------------------------------------------------------------------

def event_ingest(spark: SparkSession, base: str) -> DataFrame:
    """Validated distinct events, stored partitioned by source and item."""
    clean, quarantine = ingest.event_ingest(_t(spark, base))
    root = scratch_path(spark, "events")
    ingest.store_events(clean, quarantine, root)
    return spark.read.parquet(f"{root}/events").select(*ingest.EVENT_COLUMNS)


def score_ingest(spark: SparkSession, base: str) -> DataFrame:
    """Cleaned distinct fold scores, stored partitioned by experiment,
    target and half."""
    clean, quarantine = ingest.score_ingest(_t(spark, base).fold_scores)
    root = scratch_path(spark, "scores")
    ingest.store_scores(clean, quarantine, root)
    return ingest.read_scores(spark, root)


# --- scores -------------------------------------------------------------------

def mean_score(spark: SparkSession, base: str) -> DataFrame:
    return scores.mean_scores(_t(spark, base).fold_scores)


def recode_labels(spark: SparkSession, base: str) -> DataFrame:
    return scores.recode_labels(scores.mean_scores(_t(spark, base).fold_scores))


def topk_per_group(spark: SparkSession, base: str) -> DataFrame:
    return scores.topk_per_group(_t(spark, base).fold_scores)


def topk_overlap(spark: SparkSession, base: str) -> DataFrame:
    return scores.topk_overlap(_t(spark, base).fold_scores)


def half_overlap(spark: SparkSession, base: str) -> DataFrame:
    return scores.half_overlap(_t(spark, base).fold_scores)


def budget_overlap(spark: SparkSession, base: str) -> DataFrame:
    return scores.budget_overlap(_t(spark, base).fold_scores)


def cross_family_overlap(spark: SparkSession, base: str) -> DataFrame:
    t = _t(spark, base)
    return scores.cross_family_overlap(t.fold_scores, t.external_scores)


def overlap_histogram(spark: SparkSession, base: str) -> DataFrame:
    return scores.overlap_histogram(_t(spark, base).fold_scores)


def rank_correlation(spark: SparkSession, base: str) -> DataFrame:
    return scores.rank_correlation(_t(spark, base).fold_scores)


def rank_corr_summary(spark: SparkSession, base: str) -> DataFrame:
    return scores.rank_corr_summary(scores.rank_correlation(_t(spark, base).fold_scores))


def minmax_scale(spark: SparkSession, base: str) -> DataFrame:
    return scores.minmax_scale(_t(spark, base).fold_scores)


def minmax_scale_folds(spark: SparkSession, base: str) -> DataFrame:
    return scores.minmax_scale_folds(_t(spark, base).fold_scores)


def sum_ranking(spark: SparkSession, base: str) -> DataFrame:
    return scores.sum_ranking(_t(spark, base).fold_scores)


def external_sum_ranking(spark: SparkSession, base: str) -> DataFrame:
    return scores.external_sum_ranking(_t(spark, base).external_scores)


def transfer_curve(spark: SparkSession, base: str) -> DataFrame:
    t = _t(spark, base)
    return scores.transfer_curve(t.fold_scores, t.external_scores)


def random_search_curve(spark: SparkSession, base: str) -> DataFrame:
    return scores.random_search_curve(_t(spark, base).fold_scores)


def search_history_unpivot(spark: SparkSession, base: str) -> DataFrame:
    return scores.search_history_unpivot(_t(spark, base).search_trials)


def search_history_curve(spark: SparkSession, base: str) -> DataFrame:
    return scores.search_history_curve(_t(spark, base).search_trials)


# --- portfolios and grid --------------------------------------------------------

def average_ranking(spark: SparkSession, base: str) -> DataFrame:
    return portfolio.average_ranking(_t(spark, base).fold_scores)


def greedy_portfolio(spark: SparkSession, base: str) -> DataFrame:
    return portfolio.greedy_portfolio(_t(spark, base).fold_scores)


def layered_portfolio(spark: SparkSession, base: str) -> DataFrame:
    return portfolio.layered_portfolio(_t(spark, base).fold_scores)


def adtm(spark: SparkSession, base: str) -> DataFrame:
    return portfolio.adtm(_t(spark, base).fold_scores)


def portfolio_export(spark: SparkSession, base: str) -> DataFrame:
    """Leave-one-out rankings with parameters, written as one CSV file set
    per target and method and returned as computed."""
    t = _t(spark, base)
    export = portfolio.portfolio_export(t.fold_scores, t.param_grid)
    path = scratch_path(spark, "portfolio-export")
    export.write.mode("errorifexists").parquet(path)
    result = spark.read.parquet(path)
    portfolio.write_portfolio_export(result, scratch_path(spark, "portfolio-csv"))
    return result


def grid_normalize(spark: SparkSession, base: str) -> DataFrame:
    return grid.grid_normalize(_t(spark, base).param_grid)


def distinct_configs(spark: SparkSession, base: str) -> DataFrame:
    return grid.distinct_configs(_t(spark, base).param_grid)


def parameter_effects(spark: SparkSession, base: str) -> DataFrame:
    """How each hyperparameter moves the score."""
    t = _t(spark, base)
    return grid.parameter_effects(scores.mean_scores(t.fold_scores, exclude_sets=[EXCLUDED_SET]), t.param_grid)


def next_trials(spark: SparkSession, base: str) -> DataFrame:
    """New configurations to try for each target, drawn where its 50 best ones lie."""
    t = _t(spark, base)
    return grid.next_trials(scores.topk_per_group(t.fold_scores), t.param_grid)


def score_forecast(spark: SparkSession, base: str) -> DataFrame:
    """Expected score of every batch of a sweep, whether it ran or not."""
    t = _t(spark, base)
    return forecast.score_forecast(t.fold_scores, t.param_grid, t.external_scores)


def sweep_resume_plan(spark: SparkSession, base: str) -> DataFrame:
    """Configuration batches that a stopped sweep still has to run."""
    t = _t(spark, base)
    return grid.sweep_resume_plan(t.fold_scores, t.param_grid)
