"""What customers' complaints tell in their order: workload, episodes of repeats, and profile history.

One customer may file a large share of all complaints, so none of these
operators brings all rows of a customer into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from complaintlake.operators.sequence import in_buckets, with_previous, with_running_total


def sequence_stats(clean: DataFrame) -> DataFrame:
    """Per customer: complaints, the first and last one, and the clock hour with the most (the earliest on a tie)."""
    hours = clean.groupBy("customer_id", F.date_trunc("hour", "complaint_date").cast("timestamp_ntz").alias("hour")).agg(
        F.count(F.lit(1)).alias("n"), F.min("complaint_date").alias("first"), F.max("complaint_date").alias("last")
    )
    busiest = F.min(F.struct((-F.col("n")).alias("less"), "hour"))
    return hours.groupBy("customer_id").agg(
        F.sum("n").alias("complaints"), F.min("first").alias("first_complaint"), F.max("last").alias("last_complaint"), busiest.alias("b")
    ).select(
        "customer_id", "complaints", "first_complaint", "last_complaint",
        F.col("b.hour").alias("busiest_hour"), (-F.col("b.less")).alias("busiest_hour_complaints"),
    )


def complaint_episodes(clean: DataFrame) -> DataFrame:
    """Per customer and episode: its span, complaints, distinct issues, escalations and open complaints.

    A complaint that is no repeat begins an episode; the repeats after it belong to it.
    """
    rows = clean.select(
        "customer_id", "complaint_date", "complaint_id", "issue", "escalation_flag", "resolution_status",
        (F.col("repeat_complaint_flag") == 0).cast("int").alias("begins"),
    )
    return with_running_total(rows, "customer_id", "complaint_date", "complaint_id", "begins", "episode_no").groupBy(
        "customer_id", F.col("episode_no").cast("int").alias("episode_no")
    ).agg(
        F.min("complaint_date").alias("started_at"),
        F.max("complaint_date").alias("last_complaint_at"),
        F.count(F.lit(1)).alias("complaints"),
        F.count_distinct("issue").alias("issues"),
        F.coalesce(F.sum("escalation_flag"), F.lit(0)).cast("long").alias("escalations"),
        F.count_if(F.col("resolution_status") == "In Progress").alias("open_complaints"),
    )


def profile_history(clean: DataFrame) -> DataFrame:
    """The periods in which a customer's segment and region stayed the same, numbered in their order.

    A value that comes back after another one begins a new version.
    """
    profile = ["customer_segment", "geography"]
    rows = in_buckets(clean.select("customer_id", "complaint_date", "complaint_id", *profile), "customer_id", "complaint_date")
    rows = with_previous(rows, "customer_id", "complaint_date", "complaint_id", ["complaint_id", *profile])
    same = F.col("prev_complaint_id").isNotNull()
    for column in profile:
        same = same & F.col(column).eqNullSafe(F.col(f"prev_{column}"))
    rows = rows.withColumn("begins", (~same).cast("int")).drop("prev_complaint_id", *(f"prev_{c}" for c in profile))
    versions = with_running_total(rows, "customer_id", "complaint_date", "complaint_id", "begins", "version_no").groupBy(
        "customer_id", F.col("version_no").cast("int").alias("version_no"), *profile
    ).agg(F.min("complaint_date").alias("valid_from"), F.count(F.lit(1)).alias("complaints"))
    following = versions.select("customer_id", (F.col("version_no") - 1).alias("version_no"), F.col("valid_from").alias("valid_to"))
    return versions.join(following, ["customer_id", "version_no"], "left").select(
        "customer_id", "version_no", *profile, "valid_from", "valid_to", F.col("valid_to").isNull().alias("is_current"), "complaints"
    )
