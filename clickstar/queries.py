"""Ready-to-run jobs, one function per named query.

Each function takes a ``SparkSession`` and the folder holding the landed
tables (``session_exports.parquet``, ``export_manifest.parquet``,
``scoring_sessions.parquet``, ``prior_metrics.parquet``) and returns a
DataFrame. Jobs that only aggregate stage sessions without ids, which saves
the range shuffle that gap-free numbering needs.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickstar.plans import (
    contacts,
    deliveries,
    drift,
    features,
    incremental,
    ingest,
    insights,
    journeys,
    lifecycle,
    models,
    paths,
    segments,
    trends,
    warehouse,
)
from clickstar.session import job_dir, shared_dir
from clickstar.streaming.abandonment import abandonment_alerts
from clickstar.plans.updates import WarehouseUpdates
from clickstar.plans.warehouse import Star
from clickstar.sources import sinks
from clickstar.sources.exports import (
    read_export_manifest,
    read_scoring_outcomes,
    read_session_exports,
    read_session_visitors,
    table_path,
)

# Export files that one update of the stored warehouse takes on, and the most updates that a backlog is cut into:
# every update reads the keys stored so far, so their number must not grow with the backlog.
FILES_PER_UPDATE = 300
MOST_UPDATES = 3


def _exports(spark: SparkSession, folder: str) -> DataFrame:
    return read_session_exports(spark, table_path(folder, "session_exports"))


def _manifest(spark: SparkSession, folder: str) -> DataFrame:
    return read_export_manifest(spark, table_path(folder, "export_manifest"))


def _star(spark: SparkSession, folder: str, with_ids: bool = False) -> Star:
    return ingest.star_from_folder(spark, folder, with_ids)


# Loading and staging -------------------------------------------------------


def assign_session_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Gap-free ids 1..N in load order, with the numbered row's file and line."""
    landed = ingest.landed_sessions(_exports(spark, folder))
    return ingest.assign_session_ids(landed).select("session_id", "export_file", "line_no")


def normalize_headers(spark: SparkSession, folder: str) -> DataFrame:
    """Each raw header of each export file with its normalised name."""
    return ingest.header_names(_manifest(spark, folder))


def coerce_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Weekend and revenue flags as 0/1 integers per distinct delivered line."""
    return ingest.coerced_flags(_exports(spark, folder))


def stage_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Typed staged sessions with ids."""
    return ingest.staged_from_folder(spark, folder, with_ids=True)


def month_number(spark: SparkSession, folder: str) -> DataFrame:
    """Each staged month label with its month number, or NULL."""
    return ingest.month_numbers(ingest.staged_from_folder(spark, folder, with_ids=False))


def session_measures(spark: SparkSession, folder: str) -> DataFrame:
    """Total page views, total duration and mean duration per page per session."""
    staged = ingest.staged_from_folder(spark, folder, with_ids=True)
    return ingest.session_measures(staged).select(
        "session_id", "total_pageviews", "total_duration", "avg_duration_per_page"
    )


# Star schema ---------------------------------------------------------------


def dim_date(spark: SparkSession, folder: str) -> DataFrame:
    """Date dimension."""
    return warehouse.dim_date(ingest.staged_from_folder(spark, folder, with_ids=False))


def dim_visitor(spark: SparkSession, folder: str) -> DataFrame:
    """Visitor dimension."""
    return warehouse.dim_visitor(ingest.staged_from_folder(spark, folder, with_ids=False))


def dim_device(spark: SparkSession, folder: str) -> DataFrame:
    """Device dimension."""
    return warehouse.dim_device(ingest.staged_from_folder(spark, folder, with_ids=False))


def dim_geo(spark: SparkSession, folder: str) -> DataFrame:
    """Geography dimension."""
    return warehouse.dim_geo(ingest.staged_from_folder(spark, folder, with_ids=False))


def dim_traffic(spark: SparkSession, folder: str) -> DataFrame:
    """Traffic dimension."""
    return warehouse.dim_traffic(ingest.staged_from_folder(spark, folder, with_ids=False))


def fct_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Session fact with all five keys."""
    return _star(spark, folder, with_ids=True).fact()


def mart_conversion_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Conversion per month label."""
    return warehouse.build_mart(_star(spark, folder), "mart_conversion_by_month")


def mart_conversion_by_visitor(spark: SparkSession, folder: str) -> DataFrame:
    """Conversion per visitor type."""
    return warehouse.build_mart(_star(spark, folder), "mart_conversion_by_visitor")


def mart_conversion_by_traffic(spark: SparkSession, folder: str) -> DataFrame:
    """Conversion per traffic code."""
    return warehouse.build_mart(_star(spark, folder), "mart_conversion_by_traffic")


def mart_conversion_by_device(spark: SparkSession, folder: str) -> DataFrame:
    """Conversion per (browser, operating system)."""
    return warehouse.build_mart(_star(spark, folder), "mart_conversion_by_device")


def mart_behavior_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Behaviour means per label value."""
    return warehouse.build_mart(_star(spark, folder), "mart_behavior_summary")


# Integrity -----------------------------------------------------------------


# Business questions --------------------------------------------------------


def best_month(spark: SparkSession, folder: str) -> DataFrame:
    """Month with the highest conversion rate."""
    return insights.best_month(mart_conversion_by_month(spark, folder))


def returning_vs_new(spark: SparkSession, folder: str) -> DataFrame:
    """Returning against new visitors."""
    return insights.returning_vs_new(mart_conversion_by_visitor(spark, folder))


def best_traffic_type(spark: SparkSession, folder: str) -> DataFrame:
    """Traffic code with the highest conversion rate."""
    return insights.best_traffic_type(mart_conversion_by_traffic(spark, folder))


def top_browsers(spark: SparkSession, folder: str) -> DataFrame:
    """Five best browsers by summed counts."""
    return insights.top_browsers(mart_conversion_by_device(spark, folder))


def pageviews_by_conversion(spark: SparkSession, folder: str) -> DataFrame:
    """Mean page views per label value."""
    return insights.pageviews_by_conversion(mart_behavior_summary(spark, folder))


def bounce_stats_by_conversion(spark: SparkSession, folder: str) -> DataFrame:
    """Bounce-rate statistics with exact quartiles per label value."""
    return insights.bounce_stats_by_conversion(warehouse.fct_sessions(ingest.staged_from_folder(spark, folder, False), {}))


def high_intent_conversion(spark: SparkSession, folder: str) -> DataFrame:
    """Conversion among high-intent sessions."""
    return insights.high_intent_conversion(warehouse.fct_sessions(ingest.staged_from_folder(spark, folder, False), {}))


def conversion_by_special_day(spark: SparkSession, folder: str) -> DataFrame:
    """Conversion per closeness-to-holiday value."""
    return insights.conversion_by_special_day(
        warehouse.fct_sessions(ingest.staged_from_folder(spark, folder, False), {})
    )


def session_funnel_by_page_group(spark: SparkSession, folder: str) -> DataFrame:
    """Sessions and conversions at each depth of each page group."""
    return insights.session_funnel_by_page_group(warehouse.fct_sessions(ingest.staged_from_folder(spark, folder, False), {}))


def strongest_segments(spark: SparkSession, folder: str) -> DataFrame:
    """(visitor type, traffic code) segments ranked by rate."""
    star = _star(spark, folder)
    return insights.strongest_segments(star.fact("visitor", "traffic"), star.dim("visitor"), star.dim("traffic"))


def segment_lift(spark: SparkSession, folder: str) -> DataFrame:
    """Segment share and lift over the overall rate."""
    star = _star(spark, folder)
    return insights.segment_lift(star.fact("visitor", "traffic"), star.dim("visitor"), star.dim("traffic"))


def monthly_behavior_by_label(spark: SparkSession, folder: str) -> DataFrame:
    """Behaviour means per month label and label value."""
    star = _star(spark, folder)
    return insights.monthly_behavior_by_label(star.fact("date"), star.dim("date"))


def conversion_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """All conversion marts and the overall rate in one grouped result."""
    star = _star(spark, folder)
    fact = star.fact("date", "visitor", "traffic", "device")
    for name in ("date", "visitor", "traffic", "device"):
        dim = star.dim(name)
        fact = fact.join(dim.drop(*[c for c in dim.columns if c in ("month_num", "is_returning", "is_weekend")]),
                         warehouse.ID_COLUMNS[name], "left")
    return insights.conversion_rollup(fact)


def approx_bounce_quartiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate bounce-rate quartiles per label value."""
    return insights.approx_bounce_quartiles(warehouse.fct_sessions(ingest.staged_from_folder(spark, folder, False), {}))


def approx_distinct_sessions_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Rows and approximate distinct session keys per month label."""
    return insights.approx_distinct_sessions_by_month(ingest.landed_sessions(_exports(spark, folder)))


def approx_page_value_deciles_by_traffic(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate page-value deciles of valued sessions per traffic code."""
    return insights.approx_page_value_deciles_by_traffic(ingest.staged_from_folder(spark, folder, False))


# Deliveries ----------------------------------------------------------------


def dedupe_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Deliveries and distinct contents per session key."""
    return deliveries.dedupe_sessions(_exports(spark, folder))


def session_upsert_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Keys inserted, updated and unchanged per export file."""
    return deliveries.session_upsert_changes(_exports(spark, folder))


def late_arrival_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Distribution of export lateness in whole days."""
    return deliveries.late_arrival_profile(_exports(spark, folder))


def conversion_by_export_day(spark: SparkSession, folder: str) -> DataFrame:
    """Delivered rows and label rate per UTC export date."""
    return deliveries.conversion_by_export_day(_exports(spark, folder))


# Visitors ------------------------------------------------------------------


def _with_visitors(job: Callable[[DataFrame, DataFrame], DataFrame], spark: SparkSession, folder: str) -> DataFrame:
    return job(_exports(spark, folder), read_session_visitors(spark, table_path(folder, "session_visitors")))


def time_to_first_purchase(spark: SparkSession, folder: str) -> DataFrame:
    """Share of visitors still without a purchase after each number of days, per visitor type."""
    shared_dir(spark)
    return _with_visitors(journeys.time_to_first_purchase, spark, folder)


def attribute_purchases_to_traffic(spark: SparkSession, folder: str) -> DataFrame:
    """Purchases shared among the traffic types on visitors' ways to them."""
    shared_dir(spark)
    return _with_visitors(journeys.attribute_purchases_to_traffic, spark, folder)


def visitor_profile_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Each visitor's region and device over time, with the sessions begun under each profile."""
    shared_dir(spark)
    return _with_visitors(journeys.visitor_profile_versions, spark, folder)


def visitor_overlap_by_traffic(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated visitors that each two traffic types share in a month."""
    store = job_dir(spark, "visitor-summaries")
    return _with_visitors(lambda exports, visitors: journeys.visitor_overlap_by_traffic(exports, visitors, store), spark, folder)


def conversion_restatements(spark: SparkSession, folder: str) -> DataFrame:
    """Each month's conversion as known at the start of every later month."""
    return trends.conversion_restatements(_exports(spark, folder))


def conversion_change_points(spark: SparkSession, folder: str) -> DataFrame:
    """Periods of steady conversion, overall and per traffic type."""
    return trends.conversion_change_points(_exports(spark, folder))


def find_conversion_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Combinations of category values with most conversions above the average rate."""
    return segments.find_conversion_segments(lifecycle.model_rows(spark, folder, with_ids=False))


def conversion_rate_intervals(spark: SparkSession, folder: str) -> DataFrame:
    """The stored conversion marts with a 95% interval of each rate."""
    marts = update_warehouse(spark, folder)
    return _with_visitors(lambda exports, visitors: segments.conversion_rate_intervals(marts, exports, visitors), spark, folder)


def frequent_event_paths(spark: SparkSession, folder: str) -> DataFrame:
    """Sequences of actions that at least a tenth of all users go through."""
    return paths.frequent_event_paths(spark.read.parquet(table_path(folder, "events")))


# Model inputs --------------------------------------------------------------


def feature_table(spark: SparkSession, folder: str) -> DataFrame:
    """The star flattened into one model-input row per fully keyed session."""
    return features.feature_table(_star(spark, folder, with_ids=True))


def stratified_split(spark: SparkSession, folder: str) -> DataFrame:
    """Exact per-class 80/20 holdout of the model rows."""
    return lifecycle.split_rows(spark, folder).select("session_id", "converted", "is_test")


def training_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Train and test sizes and the positive rate."""
    return features.training_summary(lifecycle.split_rows(spark, folder))


def standardize_numeric(spark: SparkSession, folder: str) -> DataFrame:
    """Scaler mean and population deviation per numeric input, fitted on all model rows."""
    return features.scaler_parameters(lifecycle.model_rows(spark, folder, with_ids=False))


def one_hot_categories(spark: SparkSession, folder: str) -> DataFrame:
    """One-hot slots of every observed category, fitted on all model rows."""
    return features.one_hot_categories(lifecycle.model_rows(spark, folder, with_ids=False))


def feature_names(spark: SparkSession, folder: str) -> DataFrame:
    """Name of each position of the assembled vector."""
    rows = lifecycle.model_rows(spark, folder, with_ids=False)
    return features.feature_names(features.scaler_parameters(rows), features.one_hot_categories(rows))


def assemble_features(spark: SparkSession, folder: str) -> DataFrame:
    """Standardised numbers then one-hot indicators, per model row."""
    rows = lifecycle.model_rows(spark, folder)
    prep = features.fit_preprocessing(rows)
    out = prep.model(rows).transform(rows).select("session_id", "features", "converted")
    return features.vector_as_array(out)


def train_logistic_regression(spark: SparkSession, folder: str) -> DataFrame:
    """Coefficients of the L2 logistic regression fitted on all model rows."""
    fitted = lifecycle.full_fit(spark, folder, (models.LOGISTIC,))
    return spark.createDataFrame(models.coefficients(fitted), "feature string, coefficient double")


def logistic_coefficients(spark: SparkSession, folder: str) -> DataFrame:
    """The 15 largest absolute logistic coefficients."""
    coefs = train_logistic_regression(spark, folder).where(F.col("feature") != "(intercept)")
    return lifecycle.top_k(coefs.select("feature", F.abs("coefficient").alias("abs_coefficient")), "abs_coefficient")


def train_random_forest(spark: SparkSession, folder: str) -> DataFrame:
    """Normalised impurity importance per feature of the forest fitted on all model rows.

    The forest has 200 trees grown to a depth of at most
    ``models.FOREST_MAX_DEPTH`` (30) levels.
    """
    fitted = lifecycle.full_fit(spark, folder, (models.FOREST,))
    return spark.createDataFrame(models.importances(fitted), "feature string, importance double")


def forest_importance(spark: SparkSession, folder: str) -> DataFrame:
    """The 15 most important forest features."""
    return lifecycle.top_k(train_random_forest(spark, folder), "importance")


def class_weighted_logistic_regression(spark: SparkSession, folder: str) -> DataFrame:
    """Logistic regression with balanced class weights on all model rows."""
    rows = lifecycle.model_rows(spark, folder, with_ids=False)
    return models.class_weighted_coefficients(rows)


# Training, evaluation and scoring -------------------------------------------


def train_models(spark: SparkSession, folder: str) -> DataFrame:
    """Fit and save both models on the training rows; return the training summary."""
    return lifecycle.training_run(spark, folder).summary


def evaluate_models(spark: SparkSession, folder: str) -> DataFrame:
    """ROC AUC, precision, recall and F1 per reloaded model on the test rows."""
    run = lifecycle.training_run(spark, folder)
    tables = lifecycle.evaluate(run)
    lifecycle.write_explanations(tables, f"{run.model_dir.rsplit('/', 1)[0]}/evaluation")
    stored = lifecycle.read_prior(spark, folder).select(F.inline("evaluation"))
    sinks.write_metrics(sinks.metrics_document(run.summary, stored), run.metrics_path)
    lifecycle.merge_metrics(spark, run.metrics_path, tables["metrics"])
    return tables["metrics"]


def model_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    """Rows scored and largest score difference between in-memory and reloaded models."""
    run = lifecycle.training_run(spark, folder)
    return models.roundtrip_report(run.fitted, run.model_dir, lifecycle.model_rows(spark, folder))


def merge_metrics_document(spark: SparkSession, folder: str) -> DataFrame:
    """Merge a fresh evaluation into the stored metrics document."""
    run = lifecycle.training_run(spark, folder)
    path = f"{run.model_dir}/../stored_metrics.json"
    sinks.write_metrics(lifecycle.read_prior(spark, folder), path)
    fresh = lifecycle.evaluate(run)["metrics"]
    return lifecycle.merge_metrics(spark, path, fresh)


def score_new_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Both models' probability and prediction per scoring request."""
    return lifecycle.serve_scores(spark, folder, lifecycle.training_run(spark, folder))


def model_accuracy_on_scored_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Accuracy of the scores as served, now that purchases are known."""
    scores = lifecycle.served_scores(spark, folder, lifecycle.training_run(spark, folder))
    return lifecycle.accuracy_of_served(scores, read_scoring_outcomes(spark, table_path(folder, "scoring_outcomes")))


def scoring_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Daily distribution of scoring inputs against the training rows."""
    requests = lifecycle.staged_scoring_rows(lifecycle.read_scoring(spark, folder))
    return drift.scoring_drift(requests, lifecycle.model_rows(spark, folder, with_ids=False))


def unseen_scoring_categories(spark: SparkSession, folder: str) -> DataFrame:
    """Scoring category values that never occur in the model rows."""
    known = features.one_hot_categories(lifecycle.model_rows(spark, folder, with_ids=False))
    return lifecycle.unseen_categories(lifecycle.read_scoring(spark, folder), known)


def rank_visitors_to_contact(spark: SparkSession, folder: str) -> DataFrame:
    """Known visitors, ranked by their chance to buy within the next 30 days."""
    visitors = read_session_visitors(spark, table_path(folder, "session_visitors"))
    return contacts.rank_visitors(_exports(spark, folder), visitors, job_dir(spark, "contacts"))


def cross_validate_models(spark: SparkSession, folder: str) -> DataFrame:
    """k-fold cross-validation over a small grid for both classifiers."""
    return models.cross_validate(lifecycle.model_rows(spark, folder))


# Warehouse refresh, export and incremental load -----------------------------


def incremental_session_load(spark: SparkSession, folder: str) -> DataFrame:
    """Apply every landed file to a current-sessions table; returns the table."""
    loader = incremental.IncrementalSessionLoad(spark, job_dir(spark, "current-sessions"))
    return loader.run(_exports(spark, folder))


def update_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    """Bring the stored star schema up to date with the landed files; returns its marts."""
    updates = WarehouseUpdates(spark, job_dir(spark, "warehouse-updates"))
    exports = _exports(spark, folder)
    updates.run(exports, max(FILES_PER_UPDATE, -(-updates.pending_files(exports).count() // MOST_UPDATES)))
    return updates.marts()


# Streaming -----------------------------------------------------------------

_INGEST_COLUMNS = [
    "export_file", "line_no", "exported_at", "session_key", "session_start", "page_values", "month",
    "traffic_type", "weekend", "revenue",
]
