"""Streaming count of new complaints per event-time hour under a watermark.

Each micro-batch holds whole delivery batches, handled by ``foreachBatch`` in
ascending order:

- the watermark advances after each batch; the latest ``complaint_date`` seen
  is carried to the next micro-batch in the commit marker;
- rows older than the watermark are late and go to the ``late_rows`` side table;
- the other rows are appended to the ``kept`` deltas.

The hourly counts are distinct complaint ids per hour window over the committed
deltas, so a re-delivered complaint counts once.  A micro-batch repeated after a
restart finds its commit marker and writes nothing.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from complaintlake.plans.warehouse_load import path_exists, read_markers, write_text
from complaintlake.sources.schemas import FEED_SCHEMA
from complaintlake.streaming import replay


def _intake_epoch(spark: SparkSession, target: str, batch: DataFrame, epoch_id: int, delay_days: int) -> None:
    marker = f"{target}/_commits/{epoch_id:012d}"
    if path_exists(spark, marker):
        return
    committed = read_markers(spark, f"{target}/_commits")
    latest = committed[-1]["latest"] if committed else None
    seen = dt.datetime.fromisoformat(latest) if latest else None
    attempt = f"epoch={epoch_id:012d}-{uuid.uuid4().hex}"
    rows, kept, late = (f"{target}/{part}/{attempt}" for part in ("rows", "kept", "late_rows"))
    replay.with_watermark(batch, delay_days, seen).select(*replay.LATE_COLUMNS, "late").write.parquet(rows)
    tagged = spark.read.parquet(rows)
    tagged.filter("late").drop("late").write.parquet(late)
    tagged.filter("NOT late").select("complaint_id", "complaint_date").write.parquet(kept)
    newest = max(filter(None, (seen, tagged.agg(F.max("complaint_date")).first()[0])), default=None)
    write_text(spark, marker, json.dumps({"latest": newest and newest.isoformat(), "kept": kept, "late": late}))


def start_intake_stream(spark: SparkSession, landing_dir: str, target: str, checkpoint: str, delay_days: int = 2):
    """Start the count over all delivered feed files not yet handled; later files must hold later batches."""
    return (
        spark.readStream.schema(FEED_SCHEMA).parquet(landing_dir)
        .writeStream.foreachBatch(lambda df, epoch: _intake_epoch(spark, target, df, epoch, delay_days))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def _committed(spark: SparkSession, target: str, kind: str, schema: str) -> DataFrame:
    paths = [marker[kind] for marker in read_markers(spark, f"{target}/_commits")]
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def hourly_counts(spark: SparkSession, target: str) -> DataFrame:
    """Distinct complaints per hour window over the committed kept rows."""
    return replay.hourly_counts(_committed(spark, target, "kept", "complaint_id string, complaint_date timestamp_ntz"))


def late_rows(spark: SparkSession, target: str) -> DataFrame:
    """The rows dropped as late, with the watermark that dropped them."""
    schema = "batch_id long, complaint_id string, complaint_date timestamp_ntz, received_at timestamp_ntz, watermark timestamp_ntz"
    return _committed(spark, target, "late", schema)
