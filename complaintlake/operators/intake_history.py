"""What was known of a customer's earlier complaints when each complaint came in.

A complaint becomes known when it is made and its outcome when it is resolved.
Both are added up along the customer's time line, so a complaint sees only what
had happened before it.  The line is divided into hours: each hour is added up
by itself and starts from the total of the hours before it, so that a customer
with a large share of all complaints is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from complaintlake.functions.numeric import epoch_seconds

COUNTED = ["complaints", "followed", "resolved", "escalations", "days", "timed"]
HOUR = 3600


def _happenings(clean: DataFrame, delivered: DataFrame) -> DataFrame:
    """``customer_id, moment, at_once`` and what is added then: one row as a complaint is made, one as it is resolved.

    What is ``at_once`` is known to complaints of the same second; the rest only
    to later ones.  A complaint resolved before it was made counts with it.
    """
    scores = delivered.select("complaint_id", F.col("satisfaction_score").alias("score"))
    rows = clean.join(scores, "complaint_id", "left")
    ended = F.col("resolution_date").isNotNull()
    followed = ended | F.coalesce(F.col("resolution_status") == "In Progress", F.lit(False))
    made = rows.select("customer_id", F.col("complaint_date").alias("moment"), F.lit(False).alias("at_once"),
                       F.lit(1).alias("complaints"), followed.cast("int").alias("followed"))
    rated = F.when(F.col("score").isNotNull(), F.struct("resolution_date", "complaint_id", "score"))
    closed = rows.where(ended).select(
        "customer_id", F.greatest("resolution_date", "complaint_date").alias("moment"),
        (F.col("resolution_date") > F.col("complaint_date")).alias("at_once"), F.lit(1).alias("resolved"),
        F.col("escalation_flag").alias("escalations"), F.col("resolution_time_days").alias("days"),
        F.col("resolution_time_days").isNotNull().cast("int").alias("timed"), rated.alias("rated"),
    )
    return made.unionByName(closed, allowMissingColumns=True).fillna(0, COUNTED)


def intake_history(clean: DataFrame, delivered: DataFrame) -> DataFrame:
    """One row per complaint with counts and outcomes of its customer's earlier complaints at that time.

    ``delivered`` has the satisfaction scores as they were given; filled ones
    rest on later complaints.
    """
    moments = _happenings(clean, delivered).groupBy("customer_id", "moment").agg(
        *(F.sum(c).alias(c) for c in COUNTED), F.max("rated").alias("rated"),
        *(F.sum(F.when(F.col("at_once"), F.col(c)).otherwise(0)).alias(f"now_{c}") for c in COUNTED),
        F.max(F.when(F.col("at_once"), F.col("rated"))).alias("now_rated"),
    ).withColumn("hour", F.floor(epoch_seconds("moment") / HOUR))
    hours = moments.groupBy("customer_id", "hour").agg(*(F.sum(c).alias(c) for c in COUNTED), F.max("rated").alias("rated"))
    earlier_hours = Window.partitionBy("customer_id").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = hours.select("customer_id", "hour", *(F.sum(c).over(earlier_hours).alias(f"past_{c}") for c in COUNTED),
                         F.max("rated").over(earlier_hours).alias("past_rated"))
    same_hour = Window.partitionBy("customer_id", "hour").orderBy("moment").rowsBetween(Window.unboundedPreceding, -1)
    within = moments.withColumns({f"before_{c}": F.sum(c).over(same_hour) for c in COUNTED} | {"before_rated": F.max("rated").over(same_hour)})

    def known(name: str):
        return F.col(f"now_{name}") + F.coalesce(f"before_{name}", F.lit(0)) + F.coalesce(f"past_{name}", F.lit(0))

    history = within.join(hours, ["customer_id", "hour"]).select(
        "customer_id", F.col("moment").alias("complaint_date"), known("complaints").alias("prior_complaints"),
        (known("followed") - known("resolved")).alias("prior_open"), known("resolved").alias("prior_resolved"),
        known("escalations").alias("prior_escalations"),
        F.when(known("timed") > 0, known("days") / known("timed")).alias("prior_avg_resolution_days"),
        F.greatest("now_rated", "before_rated", "past_rated")["score"].alias("last_score"),
    )
    own = clean.select("complaint_id", "customer_id", "complaint_date", "escalation_flag")
    return own.join(history, ["customer_id", "complaint_date"]).select(
        "complaint_id", "customer_id", "complaint_date", "prior_complaints", "prior_open", "prior_resolved",
        "prior_escalations", "prior_avg_resolution_days", "last_score", "escalation_flag")
