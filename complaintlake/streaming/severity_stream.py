"""Severity alerts: the complaints whose severity is new or changes with a delivery.

A complaint's severity follows from its own newest version and from its repeat
flag: whether its customer complained in the 90 days before.  So a delivery can
change a complaint in two ways, by a newer version or by an earlier complaint of
the same customer that arrives late.  Each micro-batch therefore grades only the
delivered complaints and their customers' complaints of the following 90 days.

State is the newest version of each complaint.  A micro-batch adds what it was
delivered and commits it with its changes in one marker, so one that is repeated
after a restart finds its marker and adds nothing.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from complaintlake.functions.numeric import elapsed_seconds
from complaintlake.operators.cleaning import REPEAT_WINDOW_DAYS, normalize_categories, resolution_sla, severity
from complaintlake.plans.warehouse_load import path_exists, read_markers, write_text
from complaintlake.sources.feed import latest_versions, with_parsed_timestamps
from complaintlake.sources.schemas import FEED_SCHEMA

GRADED = "complaint_id string, customer_id string, complaint_date timestamp_ntz, received_at timestamp_ntz, batch_id long, first_level string, repeat_level string"
CHANGES = "batch_id long, complaint_id string, customer_id string, previous_severity string, severity_level string"
# So many deltas of state are read together before they are written as one.
MOST_DELTAS = 16


def graded_versions(feed: DataFrame) -> DataFrame:
    """Each batch's newest valid version of a complaint, with its severity if it is the customer's first and if it is a repeat."""
    valid = with_parsed_timestamps(feed, ["complaint_date", "resolution_date"]).where("quarantine_reason IS NULL")
    rows = valid.transform(normalize_categories).transform(resolution_sla)
    for name, flag in (("first_level", 0), ("repeat_level", 1)):
        rows = rows.withColumn("repeat_complaint_flag", F.lit(flag)).transform(severity).withColumnRenamed("severity_level", name)
    names = [part.split()[0] for part in GRADED.split(", ")]
    newest = F.max_by(F.struct(*(c for c in names if c not in ("complaint_id", "batch_id"))), "received_at")
    return rows.groupBy("complaint_id", "batch_id").agg(newest.alias("_newest")).select("complaint_id", "batch_id", "_newest.*").select(*names)


def _versions(graded: DataFrame) -> DataFrame:
    """The versions that were ever a complaint's newest, each with the batches ``since`` and ``until`` (null: still) which it was.

    ``stay`` numbers the spans in which a complaint keeps its customer and date.
    """
    order = Window.partitionBy("complaint_id").orderBy("batch_id")
    newest_before = F.max("received_at").over(order.rowsBetween(Window.unboundedPreceding, -1))
    newer = graded.withColumn("_before", newest_before).where("_before IS NULL OR received_at > _before")
    key = F.struct("customer_id", "complaint_date")
    moved = newer.withColumn("_moved", (~key.eqNullSafe(F.lag(key).over(order))).cast("int"))
    return moved.select("*", F.col("batch_id").alias("since"), F.lead("batch_id").over(order).alias("until"), F.sum("_moved").over(order).alias("stay")).drop("_before", "_moved", "batch_id", "received_at")


def _repeats(stays: DataFrame, days: int) -> DataFrame:
    """``stays`` with the batch ``repeat_since`` which the customer has an earlier complaint at most ``days`` days older.

    ``brief`` lists spans of batches in which an earlier complaint was there only
    for a time, because a correction moved it to another customer or date.
    Complaints are compared within a day of a customer, then by days, so a
    customer with very many complaints is spread over days.
    """
    day = F.datediff("complaint_date", F.lit("1970-01-01").cast("date"))
    rows = stays.withColumn("day", day).withColumn("lasting", F.when(F.col("until").isNull(), F.col("since")))
    same_day = Window.partitionBy("customer_id", "day").orderBy("complaint_date", "complaint_id").rowsBetween(Window.unboundedPreceding, -1)
    days_before = Window.partitionBy("customer_id").orderBy("day").rangeBetween(-days, -1)
    daily = rows.groupBy("customer_id", "day").agg(F.min("lasting").alias("lasting")).select("customer_id", "day", F.min("lasting").over(days_before).alias("_days"))
    rows = rows.withColumn("_own_day", F.min("lasting").over(same_day)).join(daily, ["customer_id", "day"])
    rows = rows.withColumn("_near", F.least("_own_day", "_days"))

    other = lambda frame, *more: frame.select(F.col("customer_id").alias("_customer"), F.col("complaint_date").alias("_date"), F.col("complaint_id").alias("_id"), *more)
    near = (F.col("customer_id") == F.col("_customer")) & (elapsed_seconds("_date", "complaint_date") < (days + 1) * 86400)
    # On the first day of the period only the later hours count; few complaints depend on them.
    unsure = rows.where("_near IS NULL OR _near > since").select("customer_id", "complaint_date", "complaint_id", "stay", "day")
    edge = unsure.join(other(rows.where("lasting IS NOT NULL"), "lasting", (F.col("day") + days + 1).alias("_day")), near & (F.col("day") == F.col("_day")))
    edge = edge.groupBy("complaint_id", "stay").agg(F.min("lasting").alias("_edge"))
    earlier = F.struct("_date", "_id") < F.struct(F.col("complaint_date").alias("_date"), F.col("complaint_id").alias("_id"))
    gone = other(rows.where("until IS NOT NULL"), F.struct("since", "until").alias("_span"))
    brief = rows.select("customer_id", "complaint_date", "complaint_id", "stay").join(gone, near & earlier)
    brief = brief.groupBy("complaint_id", "stay").agg(F.collect_set("_span").alias("brief"))
    joined = rows.join(edge, ["complaint_id", "stay"], "left").join(brief, ["complaint_id", "stay"], "left")
    return joined.select("complaint_id", "stay", F.least("_near", "_edge").alias("repeat_since"), F.coalesce("brief", F.array()).alias("brief"))


def severity_changes(graded: DataFrame, days: int = REPEAT_WINDOW_DAYS) -> DataFrame:
    """One row per batch and complaint whose severity is new or differs from that after the batch before."""
    versions = _versions(graded)
    last = F.when(F.max(F.col("until").isNull()), F.lit(None)).otherwise(F.max("until"))
    stays = versions.groupBy("complaint_id", "stay", "customer_id", "complaint_date").agg(F.min("since").alias("since"), last.alias("until"))
    rows = versions.join(_repeats(stays, days), ["complaint_id", "stay"])

    def during(batch: Column) -> Column:
        return (batch >= F.col("since")) & (F.col("until").isNull() | (batch < F.col("until")))

    turns = F.concat(F.array("since", "repeat_since"), F.transform("brief", lambda x: x["since"]), F.transform("brief", lambda x: x["until"]))
    at = rows.withColumn("batch_id", F.explode(F.array_distinct(F.filter(turns, lambda b: b.isNotNull() & during(b)))))
    repeated = F.coalesce(F.col("batch_id") >= F.col("repeat_since"), F.lit(False)) | F.exists("brief", lambda x: (x["since"] <= F.col("batch_id")) & (F.col("batch_id") < x["until"]))
    level = at.withColumn("severity_level", F.when(repeated, F.col("repeat_level")).otherwise(F.col("first_level")))
    before = F.lag("severity_level").over(Window.partitionBy("complaint_id").orderBy("batch_id"))
    changed = level.withColumn("previous_severity", before).where("previous_severity IS NULL OR previous_severity <> severity_level")
    return changed.select("batch_id", "complaint_id", "customer_id", "previous_severity", "severity_level")


def _neighbours(known: DataFrame, delivered: DataFrame, days: int = REPEAT_WINDOW_DAYS) -> DataFrame:
    """The known complaints that the delivered ones may change, and those that decide about them."""
    again = known.join(delivered.select("complaint_id").distinct(), "complaint_id", "left_semi")
    span = F.expr(f"INTERVAL {days + 1} DAYS")
    dates = delivered.select("customer_id", "complaint_date").unionByName(again.select("customer_id", "complaint_date"))
    touched = dates.groupBy(F.col("customer_id").alias("_customer")).agg((F.min("complaint_date") - span).alias("_from"), (F.max("complaint_date") + span).alias("_to"))
    return known.join(touched, (F.col("customer_id") == F.col("_customer")) & F.col("complaint_date").between(F.col("_from"), F.col("_to")), "left_semi")


def _severity_epoch(spark: SparkSession, target: str, batch: DataFrame, epoch_id: int) -> None:
    marker = f"{target}/_commits/{epoch_id:012d}"
    if path_exists(spark, marker) or batch.isEmpty():
        return
    attempt = f"epoch={epoch_id:012d}-{uuid.uuid4().hex}"
    changes, state = f"{target}/changes/{attempt}", f"{target}/state/{attempt}"
    graded_versions(batch).write.parquet(state)
    delivered = spark.read.schema(GRADED).parquet(state)
    committed = read_markers(spark, f"{target}/_commits")
    last, states = (committed[-1]["last_batch"], committed[-1]["states"]) if committed else (None, [])
    if states:
        known = latest_versions(spark.read.schema(GRADED).parquet(*states))
        # What is known stands for one batch before the delivered ones.
        rows = _neighbours(known, delivered).withColumn("batch_id", F.lit(last).cast("long")).unionByName(delivered)
        severity_changes(rows).where(F.col("batch_id") > last).write.parquet(changes)
    else:
        severity_changes(delivered).write.parquet(changes)
    states = [*states, state]
    if len(states) > MOST_DELTAS:
        latest_versions(spark.read.schema(GRADED).parquet(*states)).write.parquet(f"{state}-all")
        states = [f"{state}-all"]
    newest = batch.agg(F.max("batch_id")).first()[0]
    write_text(spark, marker, json.dumps({"changes": changes, "states": states, "last_batch": newest}))


def start_severity_stream(spark: SparkSession, landing_dir: str, target: str, checkpoint: str):
    """Grade all delivered feed files not yet handled; later files must hold later batches."""
    return (
        spark.readStream.schema(FEED_SCHEMA).parquet(landing_dir)
        .writeStream.foreachBatch(lambda df, epoch: _severity_epoch(spark, target, df, epoch))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def committed_changes(spark: SparkSession, target: str) -> DataFrame:
    """The changes of every committed batch."""
    paths = [marker["changes"] for marker in read_markers(spark, f"{target}/_commits")]
    return spark.read.schema(CHANGES).parquet(*paths) if paths else spark.createDataFrame([], CHANGES)
