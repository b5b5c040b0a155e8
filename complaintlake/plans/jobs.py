"""Jobs over the stored tables: each takes (spark, data_dir) and returns a DataFrame.

``data_dir`` holds the input tables as ``<name>.parquet``: complaint_feed,
csv_exports, dashboard_selections and stop_words.  Every job reads them with
declared schemas and builds one lazy plan from the scan to its result, except
where the job's purpose is to write tables (the loads) or fit models.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from complaintlake.operators import (
    active_customers,
    cleaning,
    customers,
    escalation,
    escalation_risk,
    explore,
    insights,
    metrics,
    quality,
    reports,
    segmentation,
    selection_panels,
    statistics,
    text,
    warehouse,
    workload,
)
from complaintlake.operators import intake_history as history
from complaintlake.plans import dashboard, tables
from complaintlake.plans.exports import replace_export
from complaintlake.session import new_run_dir, shared_dir
from complaintlake.sources import csv_exports as csv_source
from complaintlake.sources.csv_files import read_exported_csv
from complaintlake.sources.feed import read_csv_exports, read_feed, read_selections, read_stop_words
from complaintlake.streaming import backlog_stream, feed_merge, intake_stream, severity_stream

# --- feed and cleaning -------------------------------------------------------


def current_complaints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest valid delivery of each complaint, timestamps parsed, values as delivered."""
    return tables.current(spark, data_dir)


def feed_load_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of feed rows read, quarantined, repeated and superseded."""
    return tables.feed_load(spark, data_dir).report()


def feed_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed rows whose complaint_date does not parse, with the reason."""
    return tables.feed_load(spark, data_dir).quarantine


def clean_complaints(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean complaint table, as written by the warehouse load for this input."""
    return tables.clean(spark, data_dir)


def satisfaction_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median score per resolution status over current complaints, before filling."""
    return cleaning.satisfaction_medians(tables.current(spark, data_dir))


# --- warehouse ---------------------------------------------------------------


def warehouse_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full refresh of the clean table and the star schema; returns the load's fact rows.

    Impossible customer ages and tenures are null in the written customer
    dimension and kept in a quarantine table (``customer_value_quarantine``).
    When the constraint check rejects the load, the tables in use are not
    replaced and the rejection is logged with its violations; the rows returned
    are the rejected load's fact, so nothing is hidden.  A rerun on the same
    input finds the earlier load and changes nothing.
    """
    return tables.warehouse_run(spark, data_dir).read(spark, "fact_complaints")


def customer_value_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """The customer ages and tenures that the warehouse load set aside as impossible."""
    return tables.warehouse_run(spark, data_dir).read(spark, "customer_quarantine")


def warehouse_summary_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complaint figures at every level of detail, by SQL over the load's named tables."""
    tables.warehouse_run(spark, data_dir).create_views(spark)
    return spark.sql(reports.SUMMARY_CUBE)


def dim_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    return warehouse.dim_customer(tables.clean(spark, data_dir))


def dim_product(spark: SparkSession, data_dir: str) -> DataFrame:
    return warehouse.dim_product(tables.clean(spark, data_dir))


def dim_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    return warehouse.dim_channel(tables.clean(spark, data_dir))


def dim_geography(spark: SparkSession, data_dir: str) -> DataFrame:
    return warehouse.dim_geography(tables.clean(spark, data_dir))


def dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    return warehouse.dim_date(tables.clean(spark, data_dir))


def fact_complaints(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.star(spark, data_dir).fact_complaints


def warehouse_constraint_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return warehouse.constraint_violations(tables.star(spark, data_dir))


# --- reports -------------------------------------------------------------------


def monthly_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.monthly_trends(tables.star(spark, data_dir))


def product_complaint_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.product_complaint_rates(tables.star(spark, data_dir))


def top_complaint_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.top_complaint_categories(tables.star(spark, data_dir))


def top_customers_by_complaints(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.top_customers_by_complaints(tables.star(spark, data_dir))


def repeat_complainants(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.repeat_complainants(tables.star(spark, data_dir))


def category_rank_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.category_rank_by_product(tables.star(spark, data_dir))


def resolution_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.resolution_performance(tables.star(spark, data_dir))


def monthly_performance_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.monthly_performance_shifts(tables.star(spark, data_dir))


def customer_rule_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.customer_rule_segments(tables.star(spark, data_dir))


def consecutive_complaints(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.consecutive_complaints(tables.star(spark, data_dir))


def severity_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.severity_summary(tables.star(spark, data_dir))


def volume_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.volume_anomalies(tables.star(spark, data_dir))


# --- dashboard datasets -----------------------------------------------------------


def kpi_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return explore.kpi_summary(tables.clean(spark, data_dir))


def product_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return explore.product_summary(tables.clean(spark, data_dir))


def channel_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return explore.channel_summary(tables.clean(spark, data_dir))


def filter_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    return explore.filter_domains(tables.clean(spark, data_dir))


def selection_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    return explore.selection_matches(tables.clean(spark, data_dir), read_selections(spark, data_dir))


def dashboard_selection_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    return explore.selection_kpis(tables.clean(spark, data_dir), read_selections(spark, data_dir))


def monthly_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return explore.monthly_series(tables.clean(spark, data_dir))


def value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return explore.value_counts(tables.clean(spark, data_dir))


def team_channel_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    return explore.team_channel_pivot(tables.clean(spark, data_dir))


def resolution_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    return explore.resolution_spread(tables.clean(spark, data_dir))


def sla_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    return explore.sla_breakdown(tables.clean(spark, data_dir))


def daily_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    return explore.daily_spikes(tables.clean(spark, data_dir))


def selection_dashboard_panels(spark: SparkSession, data_dir: str) -> DataFrame:
    """The chart panels of every saved selection, in long form."""
    return selection_panels.selection_panels(tables.clean(spark, data_dir), read_selections(spark, data_dir), read_stop_words(spark, data_dir))


# --- insights ------------------------------------------------------------------


def top_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    return insights.top_drivers(tables.clean(spark, data_dir))


def csat_penalty(spark: SparkSession, data_dir: str) -> DataFrame:
    return insights.csat_penalty(tables.clean(spark, data_dir))


def business_insights(spark: SparkSession, data_dir: str) -> DataFrame:
    return insights.business_insights(tables.clean(spark, data_dir))


# --- statistics ------------------------------------------------------------------


def anova_resolution_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    return statistics.anova(tables.clean(spark, data_dir))


def issue_escalation_contingency(spark: SparkSession, data_dir: str) -> DataFrame:
    return statistics.contingency(tables.clean(spark, data_dir))


def chi_square_issue_escalation(spark: SparkSession, data_dir: str) -> DataFrame:
    return statistics.chi_square(statistics.contingency(tables.clean(spark, data_dir)))


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return statistics.correlation_matrix(tables.clean(spark, data_dir))


def satisfaction_mean_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    return statistics.mean_interval(tables.clean(spark, data_dir))


def escalation_rate_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    return statistics.proportion_interval(tables.clean(spark, data_dir))


def escalation_odds_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    return escalation.odds_ratios(tables.clean(spark, data_dir))


# --- text --------------------------------------------------------------------------


def _scored(spark: SparkSession, data_dir: str) -> DataFrame:
    return text.sentiment(tables.clean(spark, data_dir))


def complaint_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    return _scored(spark, data_dir).select("complaint_id", "sentiment_score", "sentiment_label")


def sentiment_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return text.sentiment_distribution(_scored(spark, data_dir))


def top_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    return text.top_phrases(tables.clean(spark, data_dir), read_stop_words(spark, data_dir))


def phrase_tfidf(spark: SparkSession, data_dir: str) -> DataFrame:
    return text.phrase_tfidf(tables.clean(spark, data_dir), read_stop_words(spark, data_dir))


def complaint_themes(spark: SparkSession, data_dir: str) -> DataFrame:
    clean = tables.clean(spark, data_dir)
    stops = read_stop_words(spark, data_dir)
    return text.themes(text.sentiment(clean), text.top_phrases(clean, stops))


def sentiment_by_month_product(spark: SparkSession, data_dir: str) -> DataFrame:
    return text.sentiment_by_month_product(_scored(spark, data_dir))


# --- segmentation ------------------------------------------------------------------


def customer_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return segmentation.customer_features(tables.clean(spark, data_dir))


def standardized_customer_features(spark: SparkSession, data_dir: str) -> DataFrame:
    features = segmentation.customer_features(tables.clean(spark, data_dir))
    return segmentation.standardize(features, segmentation.SEGMENT_FEATURES, key="customer_id")


def _segments(spark: SparkSession, data_dir: str):
    clean = tables.clean(spark, data_dir)
    features_path = new_run_dir(spark, "customer_features")
    segmentation.customer_features(clean).write.parquet(features_path)
    features = spark.read.parquet(features_path)
    scaled = segmentation.standardize(features, segmentation.SEGMENT_FEATURES, key="customer_id")
    assigned = segmentation.kmeans_segments(scaled)
    names = segmentation.cluster_names(features, assigned)
    return clean, features, assigned, names


def customer_kmeans(spark: SparkSession, data_dir: str) -> DataFrame:
    _, _, assigned, _ = _segments(spark, data_dir)
    return assigned


def cluster_names(spark: SparkSession, data_dir: str) -> DataFrame:
    return _segments(spark, data_dir)[3]


def segmented_complaints(spark: SparkSession, data_dir: str) -> DataFrame:
    clean, _, assigned, names = _segments(spark, data_dir)
    return segmentation.segmented_complaints(clean, assigned, names)


def segment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    _, features, assigned, names = _segments(spark, data_dir)
    return segmentation.segment_summary(features, assigned, names)


# --- escalation modelling ----------------------------------------------------------


def escalation_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return escalation.escalation_features(tables.clean(spark, data_dir))


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return escalation.stratified_split(tables.clean(spark, data_dir))


def _model_data(spark: SparkSession, data_dir: str) -> escalation.ModelData:
    return escalation.model_data(tables.clean(spark, data_dir))


def escalation_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    return escalation.fit_logistic(_model_data(spark, data_dir))[1]


def escalation_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    return escalation.fit_forest(_model_data(spark, data_dir))[1]


def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.confusion_metrics(metrics.stand_in_scores(tables.clean(spark, data_dir)))


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.roc_auc(metrics.stand_in_scores(tables.clean(spark, data_dir)))


def pr_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.pr_auc(metrics.stand_in_scores(tables.clean(spark, data_dir)))


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    data = _model_data(spark, data_dir)
    model, _ = escalation.fit_forest(data)
    return escalation.feature_importance(spark, model, data.names)


def model_metrics(name: str, predictions: DataFrame) -> DataFrame:
    """Confusion counts, precision, recall, F1, ROC-AUC and PR-AUC of one model's test predictions."""
    scored = predictions.select(
        F.col("probability").alias("score"), F.col("escalation_flag").alias("label"), "prediction"
    )
    key = F.lit(name).alias("model")
    conf = metrics.confusion_metrics(scored).select(key, "*")
    roc = metrics.roc_auc(scored).select(key, "roc_auc")
    pr = metrics.pr_auc(scored).select(key, "pr_auc")
    return conf.join(roc, "model").join(pr, "model")


def escalation_model_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit both classifiers, save models, test predictions and top importances; return a metrics row per model."""
    out = new_run_dir(spark, "escalation_model")
    data = _model_data(spark, data_dir)
    with ThreadPoolExecutor(max_workers=2) as pool:
        logistic = pool.submit(escalation.fit_logistic, data)
        forest = pool.submit(escalation.fit_forest, data)
        log_model, log_pred = logistic.result()
        rf_model, rf_pred = forest.result()
    log_model.write().save(f"{out}/logistic_model")
    rf_model.write().save(f"{out}/forest_model")
    log_pred.write.parquet(f"{out}/logistic_predictions")
    rf_pred.write.parquet(f"{out}/forest_predictions")
    escalation.feature_importance(spark, rf_model, data.names).write.parquet(f"{out}/forest_importance")
    log_saved = spark.read.parquet(f"{out}/logistic_predictions")
    rf_saved = spark.read.parquet(f"{out}/forest_predictions")
    return model_metrics("logistic", log_saved).unionByName(model_metrics("forest", rf_saved)).select(
        "model", "tp", "fp", "fn", "tn", "precision", "recall", "f1", "roc_auc", "pr_auc"
    )


def escalation_risk_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Open complaints that aren't escalated yet, with their risk and its main reason."""
    return escalation_risk.escalation_risk_queue(tables.clean(spark, data_dir))


# --- ingest and audits ---------------------------------------------------------------


def csv_export_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    return csv_source.parse_exports(read_csv_exports(spark, data_dir)).records


def csv_export_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    return csv_source.parse_exports(read_csv_exports(spark, data_dir)).quarantine


def csv_export_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean table over the feed's current complaints and the well-formed legacy export rows together."""
    ingest = csv_source.parse_exports(read_csv_exports(spark, data_dir))
    out = new_run_dir(spark, "csv_export_backfill")
    ingest.quarantine.write.parquet(f"{out}/quarantine")
    merged = tables.current(spark, data_dir).unionByName(csv_source.latest_export_records(ingest.records))
    merged.write.parquet(f"{out}/current_complaints")
    merged = spark.read.parquet(f"{out}/current_complaints")
    cleaning.satisfaction_medians(merged).write.parquet(f"{out}/satisfaction_medians")
    medians = spark.read.parquet(f"{out}/satisfaction_medians")
    cleaning.clean_complaints(merged, medians).write.parquet(f"{out}/clean_complaints")
    return spark.read.parquet(f"{out}/clean_complaints")


def feed_delivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.feed_delivery_audit(read_feed(spark, data_dir))


def raw_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.column_profile(read_feed(spark, data_dir))


def channel_spelling_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.channel_spelling_audit(tables.current(spark, data_dir))


def customer_repeat_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.customer_repeat_gaps(tables.clean(spark, data_dir))


def approx_monthly_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.approx_monthly_customers(tables.clean(spark, data_dir))


def approx_spend_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.approx_spend_quantiles(warehouse.dim_customer(tables.clean(spark, data_dir)))


# --- customers and workload ------------------------------------------------------------


def customer_sequence_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.sequence_stats(tables.clean(spark, data_dir))


def complaint_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.complaint_episodes(tables.clean(spark, data_dir))


def customer_profile_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.profile_history(tables.clean(spark, data_dir))


def team_daily_caseload(spark: SparkSession, data_dir: str) -> DataFrame:
    return workload.team_daily_caseload(tables.clean(spark, data_dir))


def time_to_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per product and team, the share of complaints still open after so many days."""
    return workload.time_to_resolution(read_feed(spark, data_dir), tables.clean(spark, data_dir))


def intake_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """What was known of each complaint's customer when it came in."""
    run = tables.warehouse_run(spark, data_dir)
    return history.intake_history(run.read(spark, "clean_complaints"), run.read(spark, "current_complaints"))


def active_complainants(spark: SparkSession, data_dir: str) -> DataFrame:
    """About how many customers complained in the last 7, 30 and 90 days, per day and product, from stored summaries."""
    path = new_run_dir(spark, "customer_summaries")
    active_customers.customer_summaries(tables.clean(spark, data_dir)).write.parquet(path)
    return active_customers.active_customers(spark.read.parquet(path), [7, 30, 90])


def spike_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    return workload.spike_drivers(tables.clean(spark, data_dir))


def monthly_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    return workload.monthly_restatement(read_feed(spark, data_dir), tables.clean(spark, data_dir))


def clean_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean table as headed CSV files that replace the previous export, read back from them."""
    clean = tables.clean(spark, data_dir)
    path = replace_export(spark, clean, f"{shared_dir(spark).rstrip('/')}/clean_csv_export")
    return read_exported_csv(spark, path, clean.schema)


# --- batch by batch ---------------------------------------------------------------------


def incremental_feed_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current complaints, merged delivery by delivery; each merge resumes from the checkpoint of the one before."""
    run = new_run_dir(spark, "feed_merge")
    for _ in feed_merge.deliver_in_order(spark, read_feed(spark, data_dir), f"{run}/landing"):
        feed_merge.merge_feed_stream(spark, f"{run}/landing", f"{run}/target", f"{run}/checkpoint", files_per_trigger=1000).awaitTermination()
    return feed_merge.current_state(spark, f"{run}/target")


def incremental_feed_merge_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """The newest valid version of each complaint, as compacted into one table after the last delivery was merged."""
    run = new_run_dir(spark, "feed_merge")
    for _ in feed_merge.deliver_in_order(spark, read_feed(spark, data_dir), f"{run}/landing"):
        feed_merge.merge_feed_stream(spark, f"{run}/landing", f"{run}/target", f"{run}/checkpoint", files_per_trigger=1000).awaitTermination()
    return spark.read.parquet(feed_merge.compact(spark, f"{run}/target"))


def hourly_intake_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct new complaints per event-time hour under a two-day watermark; late rows go to a side table."""
    run = new_run_dir(spark, "hourly_intake")
    for _ in feed_merge.deliver_in_order(spark, read_feed(spark, data_dir), f"{run}/landing"):
        intake_stream.start_intake_stream(spark, f"{run}/landing", f"{run}/target", f"{run}/checkpoint").awaitTermination()
    return intake_stream.hourly_counts(spark, f"{run}/target")


def open_complaint_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """After each delivery batch: open complaints, those past the five-day SLA, and those resolved in it."""
    run = new_run_dir(spark, "open_backlog")
    for _ in feed_merge.deliver_in_order(spark, read_feed(spark, data_dir), f"{run}/landing"):
        backlog_stream.start_backlog_stream(spark, f"{run}/landing", f"{run}/target", f"{run}/checkpoint").awaitTermination()
    return backlog_stream.backlog_counts(spark, f"{run}/target")


def severity_change_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """After each delivery batch, the complaints whose severity is new or has changed."""
    run = new_run_dir(spark, "severity_changes")
    for _ in feed_merge.deliver_in_order(spark, read_feed(spark, data_dir), f"{run}/landing"):
        severity_stream.start_severity_stream(spark, f"{run}/landing", f"{run}/target", f"{run}/checkpoint").awaitTermination()
    return severity_stream.committed_changes(spark, f"{run}/target")


def dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every dashboard panel for the lowest-numbered saved selection, as (section, item, metric, value, text)."""
    return dashboard.dashboard_refresh(spark, tables.clean(spark, data_dir), read_selections(spark, data_dir),
                                       stop_words=read_stop_words(spark, data_dir))
