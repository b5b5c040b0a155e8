"""Cleaning of current complaints and the derived columns every report reads.

Order matters and follows the business rules: normalise categories, fill the
narrative, impute satisfaction from per-status medians, derive resolution time
and SLA breach, flag repeat complaints per customer, then grade severity.  No
row is dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from complaintlake.functions.numeric import elapsed_seconds, seconds_to_days_half_even
from complaintlake.functions.text import strip_spaces, title_case
from complaintlake.operators.sequence import with_previous
from complaintlake.sources.schemas import CLEAN_COLUMNS

MISSING_NARRATIVE = "No complaint narrative provided."
DEFAULT_SATISFACTION = 3.0
SLA_DAYS = 5.0
REPEAT_WINDOW_DAYS = 90
MEDIUM_SEVERITY_DAYS = 4.0
FRAUD_ISSUE = "Fraud & Unauthorized Transaction"
SEVERITY_LEVELS = ["CRITICAL", "HIGH", "MEDIUM", "LOW"]


def normalize_categories(df: DataFrame) -> DataFrame:
    """Channel: stripped and title-cased.  Product and issue: stripped only."""
    return df.withColumns(
        {
            "complaint_channel": title_case(strip_spaces("complaint_channel")),
            "product": strip_spaces("product"),
            "issue": strip_spaces("issue"),
        }
    )


def fill_narrative(df: DataFrame, placeholder: str = MISSING_NARRATIVE) -> DataFrame:
    return df.withColumn("complaint_text", F.coalesce(F.col("complaint_text"), F.lit(placeholder)))


def satisfaction_medians(df: DataFrame) -> DataFrame:
    """Exact median score per non-null resolution status, with scored and missing row counts.

    ``median`` keeps a value-to-count map per group, so memory follows the
    number of distinct scores, not rows.
    """
    return (
        df.filter(F.col("resolution_status").isNotNull())
        .groupBy("resolution_status")
        .agg(
            F.median("satisfaction_score").alias("median_score"),
            F.count("satisfaction_score").alias("scored_rows"),
            F.count_if(F.col("satisfaction_score").isNull()).alias("missing_rows"),
        )
    )


def impute_satisfaction(df: DataFrame, medians: DataFrame | None = None, default: float = DEFAULT_SATISFACTION) -> DataFrame:
    """A null score takes its status's median, else ``default`` (also for a null status).

    ``medians`` is the result of ``satisfaction_medians``, computed here if
    absent.  Pass it as a stored table for a large ``df``: its size is then known
    when the join is planned, so ``df`` is not shuffled by its few statuses.
    """
    medians = (satisfaction_medians(df) if medians is None else medians).select(
        F.col("resolution_status").alias("_status"), F.col("median_score").alias("_median")
    )
    joined = df.join(medians, df["resolution_status"] == medians["_status"], "left")
    filled = F.coalesce(F.col("satisfaction_score"), F.col("_median"), F.lit(default))
    return joined.withColumn("satisfaction_score", filled).drop("_status", "_median")


def resolution_sla(df: DataFrame, sla_days: float = SLA_DAYS) -> DataFrame:
    """Resolution time in days (half-even, 2 places) and the SLA breach flag on the rounded value."""
    days = seconds_to_days_half_even(elapsed_seconds("complaint_date", "resolution_date"))
    return df.withColumn("resolution_time_days", days).withColumn(
        "sla_breach_flag", F.when(F.col("resolution_time_days") > F.lit(sla_days), 1).otherwise(0)
    )


def repeat_flag(df: DataFrame, days: int = REPEAT_WINDOW_DAYS, frequent: DataFrame | None = None) -> DataFrame:
    """1 when the customer's previous complaint is at most ``days`` whole days earlier.

    ``frequent`` may hold the ``frequent_keys`` of the customers, if they are cheaper to find elsewhere.
    """
    with_prev = with_previous(df, "customer_id", "complaint_date", "complaint_id", ["complaint_date"], prefix="_prev_", frequent=frequent)
    gap = elapsed_seconds("_prev_complaint_date", "complaint_date")
    flag = F.when(gap.isNotNull() & (F.floor(gap / F.lit(86400)) <= F.lit(days)), 1).otherwise(0)
    return with_prev.withColumn("repeat_complaint_flag", flag).drop("_prev_complaint_date")


def with_repeat_flags(current: DataFrame, frequent: DataFrame | None = None) -> DataFrame:
    """``current`` (one row per complaint) with ``repeat_complaint_flag``, found on three columns and joined by complaint.

    Complaints that were just reduced to their latest delivery already lie by
    ``complaint_id``, so whole rows, texts included, aren't shuffled by customer too.
    Only repeats are joined; every other complaint has flag 0.
    """
    flags = repeat_flag(current.select("complaint_id", "customer_id", "complaint_date"), frequent=frequent)
    flags = flags.where("repeat_complaint_flag = 1").select("complaint_id", "repeat_complaint_flag")
    # One flag per complaint: too many to send to every task, whatever their plan expects.
    joined = current.join(flags.hint("merge"), "complaint_id", "left")
    return joined.withColumn("repeat_complaint_flag", F.coalesce("repeat_complaint_flag", F.lit(0)))


def severity(df: DataFrame) -> DataFrame:
    """First match wins: CRITICAL, HIGH, MEDIUM, else LOW."""
    esc = F.col("escalation_flag") == 1
    level = (
        F.when(esc & (F.col("sla_breach_flag") == 1), "CRITICAL")
        .when(esc | (F.col("repeat_complaint_flag") == 1) | (F.col("issue") == FRAUD_ISSUE), "HIGH")
        .when(F.col("resolution_time_days") > F.lit(MEDIUM_SEVERITY_DAYS), "MEDIUM")
        .otherwise("LOW")
    )
    return df.withColumn("severity_level", level)


def clean_complaints(current: DataFrame, medians: DataFrame | None = None) -> DataFrame:
    """The clean complaint table: current complaints plus the four derived columns.

    ``medians`` may hold the stored ``satisfaction_medians`` of ``current``.  When
    ``current`` comes from ``with_repeat_flags``, its flags are taken as they are,
    and no complaint is shuffled.
    """
    out = (
        current.transform(normalize_categories)
        .transform(fill_narrative)
        .transform(impute_satisfaction, medians)
        .transform(resolution_sla)
    )
    if "repeat_complaint_flag" not in out.columns:
        out = repeat_flag(out)
    return severity(out).select(*CLEAN_COLUMNS)
