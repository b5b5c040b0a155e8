"""Per-batch feed semantics computed over the whole delivered history.

Delivery batches are processed in ascending ``batch_id``.  Results that depend
on that order (a watermark that advances after each batch, a complaint's state
after each batch) are derived with windows over per-batch summaries, which hold
one row per batch, and per-complaint windows, which hold one row per delivery
of that complaint.  Re-running the job on the same feed gives the same answer,
so a restart cannot double count.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from complaintlake.sources.feed import with_parsed_timestamps

IN_PROGRESS = "In Progress"
LATE_COLUMNS = ["batch_id", "complaint_id", "complaint_date", "received_at", "watermark"]


@dataclass
class HourlyIntake:
    counts: DataFrame
    late_rows: DataFrame


def with_watermark(feed: DataFrame, delay_days: int = 2, seen_before: dt.datetime | None = None) -> DataFrame:
    """Valid feed rows with the ``watermark`` in force when their batch starts, and whether they are ``late``.

    The watermark is (latest complaint_date seen in earlier batches) -
    ``delay_days``; none for the first batch.  ``seen_before`` is the latest
    complaint_date of batches before those in ``feed``.
    """
    rows = with_parsed_timestamps(feed, ["complaint_date"]).filter(F.col("quarantine_reason").isNull())
    per_batch = rows.groupBy("batch_id").agg(F.max("complaint_date").alias("_batch_max"))
    earlier = Window.orderBy("batch_id").rowsBetween(Window.unboundedPreceding, -1)
    marks = per_batch.select(
        F.col("batch_id").alias("_b"),
        (F.greatest(F.max("_batch_max").over(earlier), F.lit(seen_before).cast("timestamp_ntz")) - F.expr(f"interval {delay_days} days")).alias("watermark"),
    )
    tagged = rows.join(marks, rows["batch_id"] == marks["_b"], "left")
    return tagged.withColumn("late", F.coalesce(F.col("complaint_date") < F.col("watermark"), F.lit(False)))


def hourly_counts(kept: DataFrame) -> DataFrame:
    """Distinct complaints per event-time hour."""
    return kept.groupBy(F.window("complaint_date", "1 hour").alias("w")).agg(F.count_distinct("complaint_id").alias("complaints")).select(
        F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "complaints"
    )


def hourly_intake(feed: DataFrame, delay_days: int = 2) -> HourlyIntake:
    """Distinct complaints per event-time hour; rows older than their batch's watermark are late."""
    tagged = with_watermark(feed, delay_days)
    return HourlyIntake(counts=hourly_counts(tagged.filter("NOT late")), late_rows=tagged.filter("late").select(*LATE_COLUMNS))


def open_backlog(feed: DataFrame, sla_days: int = 5) -> DataFrame:
    """After each batch: complaints in progress, those past the SLA, and those resolved in the batch.

    A complaint's state after batch b is its delivered row with the greatest
    received_at among batches <= b, and holds until the next change.  Open
    complaints are counted per complaint day and batch, so the rows spread over
    the batches grow with the calendar and not with the complaints.  Days before
    a batch's cut-off are overdue as a whole; only complaints of the cut-off day
    are compared one by one.
    """
    rows = with_parsed_timestamps(feed, ["complaint_date"]).filter(F.col("quarantine_reason").isNull())
    batches = feed.groupBy("batch_id").agg(F.max("received_at").alias("batch_time"))
    cutoff = F.col("batch_time") - F.expr(f"interval {sla_days} days")
    seq = batches.select(
        "batch_id", F.row_number().over(Window.orderBy("batch_id")).alias("seq"), F.count(F.lit(1)).over(Window.partitionBy()).alias("last_seq"),
        cutoff.alias("cutoff"), F.to_date(cutoff).alias("cutoff_day"),
    )

    best_in_batch = rows.groupBy("complaint_id", "batch_id").agg(
        F.max_by(F.struct("received_at", "resolution_status", "complaint_date"), "received_at").alias("v")
    )
    per_complaint = Window.partitionBy("complaint_id").orderBy("batch_id")
    running = best_in_batch.withColumn(
        "state", F.max("v").over(per_complaint.rowsBetween(Window.unboundedPreceding, 0))
    ).join(seq.select("batch_id", "seq", "last_seq"), "batch_id")
    order = Window.partitionBy("complaint_id").orderBy("seq")
    spells = running.select(
        "seq", "last_seq",
        (F.col("state.resolution_status") == IN_PROGRESS).alias("is_open"),
        F.col("state.complaint_date").alias("complaint_date"),
        F.lead("seq").over(order).alias("next_seq"),
        F.lag(F.col("state.resolution_status") == IN_PROGRESS).over(order).alias("was_open"),
    )
    opened = spells.filter("is_open").withColumn("day", F.to_date("complaint_date"))
    changes = opened.select("day", "last_seq", "seq", F.lit(1).alias("change")).unionByName(
        opened.filter("next_seq IS NOT NULL").select("day", "last_seq", F.col("next_seq").alias("seq"), F.lit(-1).alias("change"))
    ).groupBy("day", "last_seq", "seq").agg(F.sum("change").alias("change"))
    per_day = Window.partitionBy("day").orderBy("seq")
    levels = changes.select(
        "day", "seq", F.sum("change").over(per_day).alias("open"),
        F.coalesce(F.lead("seq").over(per_day) - 1, F.col("last_seq").cast("int")).alias("until"),
    )
    open_counts = levels.select("day", "open", F.explode(F.sequence("seq", "until")).alias("seq")).join(seq, "seq").groupBy("seq").agg(
        F.sum("open").alias("open_complaints"),
        F.sum(F.when(F.col("day") < F.col("cutoff_day"), F.col("open")).otherwise(0)).alias("overdue_days"),
    )
    marks = seq.select(F.col("seq").alias("at"), "cutoff", "cutoff_day")
    holds = (F.col("at") >= F.col("seq")) & (F.col("next_seq").isNull() | (F.col("at") < F.col("next_seq")))
    on_cutoff_day = opened.join(marks, F.col("day") == F.col("cutoff_day")).filter(holds & (F.col("complaint_date") < F.col("cutoff")))
    on_cutoff_day = on_cutoff_day.groupBy(F.col("at").alias("seq")).agg(F.count(F.lit(1)).alias("overdue_rest"))
    resolved = spells.filter(F.col("was_open") & ~F.col("is_open")).groupBy("seq").agg(
        F.count(F.lit(1)).alias("resolved_in_batch")
    )
    return (
        seq.join(open_counts, "seq", "left")
        .join(on_cutoff_day, "seq", "left")
        .join(resolved, "seq", "left")
        .select(
            "batch_id",
            F.coalesce("open_complaints", F.lit(0)).cast("long").alias("open_complaints"),
            (F.coalesce("overdue_days", F.lit(0)) + F.coalesce("overdue_rest", F.lit(0))).cast("long").alias("overdue"),
            F.coalesce("resolved_in_batch", F.lit(0)).cast("long").alias("resolved_in_batch"),
        )
        .orderBy("batch_id")
    )
