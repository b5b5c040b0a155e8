"""Open complaints after each delivery batch, as a stream that keeps every complaint's state.

Each micro-batch holds whole delivery batches.  It starts from the state that
the one before it committed (each complaint's newest version), counts the open
complaints after each of its batches, and commits the counts with the new state
in one marker.  A micro-batch repeated after a restart finds its marker.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from complaintlake.plans.warehouse_load import path_exists, read_markers, write_text
from complaintlake.sources.feed import latest_versions, with_parsed_timestamps
from complaintlake.sources.schemas import FEED_SCHEMA
from complaintlake.streaming.replay import open_backlog

STATE_COLUMNS = ["complaint_id", "complaint_date", "resolution_status", "received_at", "batch_id"]


def _backlog_epoch(spark: SparkSession, target: str, batch: DataFrame, epoch_id: int) -> None:
    marker = f"{target}/_commits/{epoch_id:012d}"
    if path_exists(spark, marker) or batch.isEmpty():
        return
    attempt = f"epoch={epoch_id:012d}-{uuid.uuid4().hex}"
    counts, state = f"{target}/counts/{attempt}", f"{target}/state/{attempt}"
    rows, last = batch.select(*STATE_COLUMNS), None
    committed = read_markers(spark, f"{target}/_commits")
    if committed:
        last = committed[-1]["last_batch"]
        # The state stands for one batch before those of this micro-batch.
        rows = rows.unionByName(spark.read.parquet(committed[-1]["state"]).withColumn("batch_id", F.lit(last).cast("long")))
    backlog = open_backlog(rows)
    (backlog if last is None else backlog.filter(F.col("batch_id") > last)).write.parquet(counts)
    valid = with_parsed_timestamps(rows, ["complaint_date"]).filter("quarantine_reason IS NULL")
    latest_versions(valid).withColumn("complaint_date", F.col("complaint_date_text")).select(*STATE_COLUMNS).write.parquet(state)
    newest = batch.agg(F.max("batch_id")).first()[0]
    write_text(spark, marker, json.dumps({"counts": counts, "state": state, "last_batch": newest}))


def start_backlog_stream(spark: SparkSession, landing_dir: str, target: str, checkpoint: str):
    """Start the count over all delivered feed files not yet handled; later files must hold later batches."""
    return (
        spark.readStream.schema(FEED_SCHEMA).parquet(landing_dir)
        .writeStream.foreachBatch(lambda df, epoch: _backlog_epoch(spark, target, df, epoch))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def backlog_counts(spark: SparkSession, target: str) -> DataFrame:
    """``batch_id, open_complaints, overdue, resolved_in_batch`` of every committed batch."""
    paths = [marker["counts"] for marker in read_markers(spark, f"{target}/_commits")]
    if not paths:
        return spark.createDataFrame([], "batch_id long, open_complaints long, overdue long, resolved_in_batch long")
    return spark.read.parquet(*paths)
