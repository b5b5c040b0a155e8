"""Shared stages of the jobs: the current complaints, the clean table and the star.

The stages are materialised once per version of the input: the warehouse load
writes the current complaints, the clean table and the six star tables under
the shared folder (``spark.checkpoint.dir``), keyed by a fingerprint of the
feed files.  Every job reads those Parquet tables, so reports scan stored,
pruned columns instead of re-running the cleaning shuffles, and a lost executor
costs a re-read rather than a recomputation of the lineage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from complaintlake.operators.warehouse import Star
from complaintlake.plans.warehouse_load import PublishedRun, load_warehouse
from complaintlake.session import shared_dir
from complaintlake.sources.feed import FeedLoad, load_feed, read_feed


def warehouse_root(spark: SparkSession) -> str:
    return f"{shared_dir(spark).rstrip('/')}/warehouse"


def warehouse_run(spark: SparkSession, data_dir: str) -> PublishedRun:
    """The load of the feed in ``data_dir``: built on first use, found by its fingerprint afterwards."""
    return load_warehouse(spark, read_feed(spark, data_dir), warehouse_root(spark))


def feed_load(spark: SparkSession, data_dir: str) -> FeedLoad:
    """The feed parsed and split into current complaints and quarantine, as a lazy plan."""
    return load_feed(read_feed(spark, data_dir))


def current(spark: SparkSession, data_dir: str) -> DataFrame:
    return warehouse_run(spark, data_dir).read(spark, "current_complaints")


def clean(spark: SparkSession, data_dir: str) -> DataFrame:
    return warehouse_run(spark, data_dir).read(spark, "clean_complaints")


def star(spark: SparkSession, data_dir: str) -> Star:
    """The star with all values as delivered, which the reports and the constraint check read."""
    return warehouse_run(spark, data_dir).delivered_star(spark)
