"""The dashboard's data work for one saved selection, as one long table.

The selection filters the clean complaints (repeat flags and filled scores stay
those of the whole table); every panel is then computed on the filtered rows:
headline KPIs, distributions, sentiment mix, k-means segments, the escalation
model's metrics and importances, themes, the team by channel grid, resolution
spread, SLA breaches, the monthly series, spike days and the prose
insights.  Rows are (section, item, metric, value, text).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from complaintlake.operators import escalation, explore, insights, metrics, segmentation, text
from complaintlake.session import new_run_dir

SCHEMA = "section string, item string, metric string, value double, text string"


def _rows(df: DataFrame, section: str, item, metric, value, txt=None) -> DataFrame:
    return df.select(
        F.lit(section).alias("section"),
        (item if item is not None else F.lit(None)).cast("string").alias("item"),
        F.lit(metric).cast("string").alias("metric") if isinstance(metric, str) else metric.cast("string").alias("metric"),
        (value if value is not None else F.lit(None)).cast("double").alias("value"),
        (txt if txt is not None else F.lit(None)).cast("string").alias("text"),
    )


def _wide_to_rows(df: DataFrame, section: str, item) -> DataFrame:
    cols = [c for c in df.columns if c not in ("item",)]
    pairs = ", ".join(f"'{c}', CAST(`{c}` AS DOUBLE)" for c in cols)
    long = df.selectExpr(f"stack({len(cols)}, {pairs}) as (metric, value)")
    return _rows(long, section, item, F.col("metric"), F.col("value"))


def _panel(df: DataFrame, section: str, names: list[str]) -> DataFrame:
    """One row per measure of each row of ``df``; ``names`` together name the item."""
    values = F.array(*[F.struct(F.lit(c).alias("metric"), F.col(c).cast("double").alias("value")) for c in df.columns if c not in names])
    long = df.select(F.concat_ws(":", *names).alias("item"), F.explode(values).alias("v"))
    return _rows(long, section, F.col("item"), F.col("v.metric"), F.col("v.value"))


def _note(spark: SparkSession, section: str, reason: str) -> DataFrame:
    """A row that says why a panel has no figures."""
    return spark.range(1).select(F.lit(section).alias("section"), F.lit(None).cast("string").alias("item"), F.lit("left out").alias("metric"), F.lit(None).cast("double").alias("value"), F.lit(reason).alias("text"))


def dashboard_refresh(spark: SparkSession, clean: DataFrame, selections: DataFrame, selection_id: int | None = None,
                      stop_words: DataFrame | None = None) -> DataFrame:
    """All dashboard panels for ``selection_id`` (default: the lowest saved id)."""
    chosen = selections.orderBy("selection_id").limit(1) if selection_id is None else selections.filter(
        F.col("selection_id") == selection_id
    )
    path = new_run_dir(spark, "dashboard_selection")
    explore.matched_rows(clean, chosen).drop("selection_id").write.parquet(path)
    rows = spark.read.parquet(path)

    parts = [_wide_to_rows(explore.kpi_summary(rows), "kpi", F.lit(None))]
    counts = explore.value_counts(rows)
    parts.append(_rows(counts, "distribution", F.concat_ws(":", "dimension", "value"), "complaints", F.col("complaints")))
    scored = text.sentiment(rows)
    parts.append(_rows(text.sentiment_distribution(scored), "sentiment", F.col("sentiment_label"), "complaints", F.col("complaints")))

    features = segmentation.customer_features(rows)
    if features.isEmpty():
        parts.append(_note(spark, "segment", "no customer matches"))
    else:
        scaled = segmentation.standardize(features, segmentation.SEGMENT_FEATURES, key="customer_id")
        assigned = segmentation.kmeans_segments(scaled)
        names = segmentation.cluster_names(features, assigned)
        summary = segmentation.segment_summary(features, assigned, names)
        parts.append(_rows(summary, "segment", F.col("cluster_name"), "customers", F.col("customer_count")))

    if rows.select("escalation_flag").distinct().count() < 2:
        parts.append(_note(spark, "forest_model", "the complaints are all of one class"))
    else:
        data = escalation.model_data(rows)
        model, predictions = escalation.fit_forest(data)
        importance = escalation.feature_importance(spark, model, data.names)
        parts.append(_rows(importance, "forest_importance", F.col("feature"), "importance", F.col("importance")))
        scored_rows = predictions.select(
            F.col("probability").alias("score"), F.col("escalation_flag").alias("label"), "prediction"
        )
        conf = metrics.confusion_metrics(scored_rows).select("precision", "recall", "f1")
        parts.append(_wide_to_rows(conf, "forest_model", F.lit(None)))
        parts.append(_wide_to_rows(metrics.roc_auc(scored_rows), "forest_model", F.lit(None)))
        parts.append(_wide_to_rows(metrics.pr_auc(scored_rows).select("pr_auc"), "forest_model", F.lit(None)))

    if stop_words is not None:
        themes = text.themes(scored, text.top_phrases(rows, stop_words))
        parts.append(_panel(themes, "theme", themes.columns[:1]))
    parts.append(_panel(explore.team_channel_pivot(rows), "team_channel", ["agent_team", "complaint_channel"]))
    parts.append(_panel(explore.resolution_spread(rows), "resolution_spread", ["product"]))
    parts.append(_panel(explore.sla_breakdown(rows), "sla", ["product", "agent_team"]))
    monthly = explore.monthly_series(rows)
    parts.append(_panel(monthly, "monthly", monthly.columns[:1]))
    spikes = explore.daily_spikes(rows).agg(F.sum("is_spike").alias("spike_days"))
    parts.append(_wide_to_rows(spikes, "daily_spikes", F.lit(None)))
    prose = insights.business_insights(rows)
    parts.append(_rows(prose, "insight", F.col("section"), F.col("position"), None, F.col("text")))

    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
