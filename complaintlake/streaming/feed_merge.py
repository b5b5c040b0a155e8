"""Upsert delivery batches of the complaint feed into a current-complaints table.

A Structured Streaming query reads delivered feed files from a landing folder.
``foreachBatch`` parses each micro-batch, writes its quarantined rows to a side
table, and appends the batch's valid rows as a delta under ``<target>/deltas``,
then writes a commit marker for the epoch.  A replayed epoch finds its marker
and writes nothing, so a restart neither loses nor double-counts rows; the
query's checkpoint records which files were committed.

The current table is the newest ``received_at`` per complaint over the
committed deltas.  Because the newest delivery wins, an older version arriving
late never replaces a newer one, and a repeated row changes nothing.
``compact`` folds the committed deltas into a snapshot, so reads start from
the snapshot and only the deltas committed after it.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from complaintlake.plans.warehouse_load import path_exists, read_markers, write_text
from complaintlake.sources.feed import latest_versions, with_parsed_timestamps
from complaintlake.sources.schemas import FEED_SCHEMA, RAW_COLUMNS

VERSION_COLUMNS = RAW_COLUMNS + ["received_at", "batch_id"]


def _write_epoch(spark: SparkSession, target: str, batch: DataFrame, epoch_id: int) -> None:
    marker = f"{target}/_commits/{epoch_id:012d}"
    if path_exists(spark, marker):
        return
    attempt = uuid.uuid4().hex
    parsed = with_parsed_timestamps(batch)
    parsed.filter(F.col("quarantine_reason").isNotNull()).select(
        "complaint_id", "batch_id", "received_at", F.col("complaint_date_text").alias("complaint_date"), "quarantine_reason"
    ).write.parquet(f"{target}/quarantine/epoch={epoch_id:012d}-{attempt}")
    delta_path = f"{target}/deltas/epoch={epoch_id:012d}-{attempt}"
    latest_versions(parsed.filter(F.col("quarantine_reason").isNull())).select(*VERSION_COLUMNS).write.parquet(delta_path)
    write_text(spark, marker, json.dumps({"delta": delta_path}))


def committed_deltas(spark: SparkSession, target: str) -> list[str]:
    """Paths of the committed deltas, oldest epoch first."""
    return [marker["delta"] for marker in read_markers(spark, f"{target}/_commits")]


def _latest_snapshot(spark: SparkSession, target: str) -> dict | None:
    snapshots = read_markers(spark, f"{target}/_snapshots")
    return snapshots[-1] if snapshots else None


def _versions(spark: SparkSession, target: str) -> DataFrame | None:
    """The newest snapshot plus the deltas committed after it."""
    deltas = committed_deltas(spark, target)
    snap = _latest_snapshot(spark, target)
    paths = deltas
    if snap is not None:
        paths = [snap["path"]] + deltas[snap["deltas"]:]
    return spark.read.parquet(*paths) if paths else None


def current_state(spark: SparkSession, target: str) -> DataFrame:
    """One row per complaint: the newest delivered version across the snapshot and the committed deltas."""
    versions = _versions(spark, target)
    if versions is None:
        return spark.createDataFrame([], FEED_SCHEMA).select(*RAW_COLUMNS)
    return latest_versions(versions).select(*RAW_COLUMNS)


def compact(spark: SparkSession, target: str) -> str | None:
    """Fold the committed deltas into a new snapshot of newest versions; later reads start from it.

    The snapshot keeps ``received_at`` and ``batch_id`` so later deltas still
    merge by delivery time.  Nothing is deleted; older snapshots and deltas
    stay until a retention job removes them.
    """
    deltas = committed_deltas(spark, target)
    versions = _versions(spark, target)
    if versions is None:
        return None
    path = f"{target}/snapshots/{len(deltas):012d}-{uuid.uuid4().hex}"
    latest_versions(versions).select(*VERSION_COLUMNS).write.parquet(path)
    write_text(spark, f"{target}/_snapshots/{len(deltas):012d}-{uuid.uuid4().hex}",
               json.dumps({"path": path, "deltas": len(deltas)}))
    return path


def merge_feed_stream(spark: SparkSession, landing_dir: str, target: str, checkpoint: str,
                      files_per_trigger: int = 1):
    """Start the streaming merge of ``landing_dir`` into ``target``; returns the running query.

    Files are taken oldest first, ``files_per_trigger`` per micro-batch.
    """
    stream = (
        spark.readStream.schema(FEED_SCHEMA)
        .option("maxFilesPerTrigger", files_per_trigger)
        .parquet(landing_dir)
    )
    return (
        stream.writeStream.foreachBatch(lambda df, epoch: _write_epoch(spark, target, df, epoch))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def deliver_in_order(spark: SparkSession, feed: DataFrame, landing_dir: str, deliveries: int = 8) -> Iterator[int]:
    """Land a stored feed as successive deliveries of consecutive batches; yields after each one.

    The feed is divided once by ranges of ``batch_id``.  A range lands when the
    caller asks for it, so whoever merges between two of them sees the batches in
    their order.
    """
    bounds = feed.approxQuantile("batch_id", [i / deliveries for i in range(1, deliveries)], 0.01)
    number = sum((F.coalesce(F.col("batch_id") > bound, F.lit(False)).cast("int") for bound in bounds), F.lit(0))
    divided = f"{landing_dir}-divided"
    feed.withColumn("delivery", number).write.partitionBy("delivery").parquet(divided)
    for delivery in range(deliveries):
        part = spark.read.parquet(divided).where(F.col("delivery") == delivery).drop("delivery")
        part.write.mode("append").parquet(landing_dir)
        yield delivery
