"""Plain-SQL statements of what the queries compute, for cross-checking on another engine.

Each ``sql/<name>.sql`` file states one query over the raw tables
(``complaint_feed``, ``dashboard_selections``) or over earlier stages
(``current_complaints``, ``clean_complaints``, the star tables).
``standalone_sql(name)`` chains the stages a statement needs as common table
expressions, giving one self-contained query over the raw tables.
"""

from __future__ import annotations

from importlib import resources

_FEED = ["current_complaints"]
_CLEAN = _FEED + ["clean_complaints"]
_STAR = _CLEAN + ["dim_customer", "dim_product", "dim_channel", "dim_geography", "fact_complaints"]

STAGES = {
    "current_complaints": [],
    "raw_column_profile": [],
    "clean_complaints": _FEED,
    "satisfaction_medians": _FEED,
    "channel_spelling_audit": _FEED,
    "dim_customer": _CLEAN,
    "dim_product": _CLEAN,
    "dim_channel": _CLEAN,
    "dim_geography": _CLEAN,
    "dim_date": _CLEAN,
    "fact_complaints": _CLEAN + ["dim_product", "dim_channel", "dim_geography"],
    "monthly_trends": _STAR,
    "product_complaint_rates": _STAR,
    "top_complaint_categories": _STAR,
    "top_customers_by_complaints": _STAR,
    "repeat_complainants": _STAR,
    "category_rank_by_product": _STAR,
    "resolution_performance": _STAR,
    "monthly_performance_shifts": _STAR,
    "customer_rule_segments": _STAR,
    "consecutive_complaints": _STAR,
    "severity_summary": _STAR,
    "volume_anomalies": _STAR,
    "kpi_summary": _CLEAN,
    "product_summary": _CLEAN,
    "channel_summary": _CLEAN,
    "value_counts": _CLEAN,
    "sla_breakdown": _CLEAN,
    "csat_penalty": _CLEAN,
    "monthly_series": _CLEAN,
    "daily_spikes": _CLEAN,
    "selection_matches": _CLEAN,
    "dashboard_selection_kpis": _CLEAN,
    "issue_escalation_contingency": _CLEAN,
    "escalation_rate_interval": _CLEAN,
    "classification_metrics": _CLEAN,
    "roc_auc": _CLEAN,
    "pr_auc": _CLEAN,
    "customer_features": _CLEAN,
    "customer_repeat_gaps": _CLEAN,
    "top_drivers": _CLEAN,
    "resolution_spread": _CLEAN,
    "complaint_sentiment": _CLEAN,
    "sentiment_distribution": _CLEAN + ["complaint_sentiment"],
    "sentiment_by_month_product": _CLEAN + ["complaint_sentiment"],
    "filter_domains": _CLEAN,
    "team_channel_pivot": _CLEAN,
}


def statement(name: str) -> str:
    """The text of ``sql/<name>.sql``."""
    return resources.files("complaintlake.operators").joinpath("sql", f"{name}.sql").read_text(encoding="utf-8")


def standalone_sql(name: str) -> str:
    """A self-contained query for ``name`` over the raw tables."""
    stages = STAGES[name]
    if not stages:
        return statement(name)
    ctes = ",\n".join(f"{stage} AS (\n{statement(stage)}\n)" for stage in stages)
    return f"WITH {ctes}\nSELECT * FROM (\n{statement(name)}\n) AS result"
