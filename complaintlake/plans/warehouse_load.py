"""The nightly warehouse load: feed to clean table to validated star schema.

Tables are written under ``<root>/runs/<run_id>/``; the constraint check runs
on those staged tables, and only a clean check publishes the run by writing
``<root>/published/<run_id>`` and a pointer under ``<root>/latest``, so a failed
load never replaces the tables in use and nothing is deleted.  The run id is a
fingerprint of the input files and of ``LOAD_VERSION``, so a rerun on the same
input finds its run, and only the pointer may change.

Impossible customer ages and tenures don't block a load: the published customer
dimension has null in their place, and ``customer_quarantine`` keeps them.
"""

from __future__ import annotations

import hashlib
import json
import logging
import time
import uuid
from dataclasses import dataclass, replace
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from complaintlake.operators.cleaning import clean_complaints, satisfaction_medians, with_repeat_flags
from complaintlake.operators.sequence import frequent_keys
from complaintlake.operators.warehouse import (
    FACT_COLUMNS,
    TABLE_NAMES,
    Star,
    build_star,
    constraint_violations,
    fact_complaints,
    quarantined_values,
    with_quarantined,
    without_quarantined,
)
from complaintlake.sources.feed import load_feed
from complaintlake.sources.schemas import RAW_COLUMNS

# Raise this when cleaning or the star changes, so that stored tables are built anew.
LOAD_VERSION = 4

# Up to so many input files are looked up one by one; more are listed by a Spark job.
FILES_ASKED_FOR = 64

# A task writes up to so many months of the fact side by side; only beyond that it sorts its rows by month.
OPEN_MONTHS = 120


class ConstraintViolation(RuntimeError):
    """The staged star schema broke a constraint; the published tables were left in place."""


def _hadoop_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _hadoop_fs(spark, path)
    return bool(fs.exists(hpath))


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a small file (fails if it exists) through the cluster file system."""
    fs, hpath = _hadoop_fs(spark, path)
    out = fs.create(hpath, False)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_text(spark: SparkSession, path: str) -> str:
    return "\n".join(r.value for r in spark.read.text(path).collect())


def read_markers(spark: SparkSession, folder: str) -> list[dict]:
    """The JSON marker files of ``folder`` in the order of their names, read in one job."""
    if not path_exists(spark, folder):
        return []
    fs, hpath = _hadoop_fs(spark, folder)
    names = [status.getPath().toString() for status in fs.listStatus(hpath)]
    rows = spark.read.text(names).select("_metadata.file_name", "value").collect() if names else []
    return [json.loads(row.value) for row in sorted(rows)]


def input_fingerprint(spark: SparkSession, df: DataFrame, version: int = LOAD_VERSION) -> str:
    """A hash of the load's version and the input files' paths, sizes and modification times.

    No file is read.
    """
    total = None
    paths = [unquote(f) for f in df.inputFiles()]
    if len(paths) <= FILES_ASKED_FOR:
        statuses = [(path, fs.getFileStatus(hpath)) for path in sorted(paths) for fs, hpath in [_hadoop_fs(spark, path)]]
        total = [(path, status.getLen(), status.getModificationTime()) for path, status in statuses]
    else:
        files = spark.read.format("binaryFile").load(paths)
        entry = F.xxhash64("path", "length", "modificationTime").cast("decimal(20,0)")
        total = tuple(files.agg(F.count(F.lit(1)), F.sum(entry)).first())
    return hashlib.sha256(f"{version}|{total}".encode("utf-8")).hexdigest()[:24]


@dataclass
class PublishedRun:
    """A load's table locations; ``published`` is false when the constraint check rejected it."""

    run_id: str
    paths: dict[str, str]
    published: bool = True
    violations: str = ""

    def read(self, spark: SparkSession, name: str) -> DataFrame:
        df = spark.read.parquet(self.paths[name])
        if name == "fact_complaints":
            return df.select(*FACT_COLUMNS)
        if name == "current_complaints":
            return df.select(*RAW_COLUMNS)
        return df

    def star(self, spark: SparkSession) -> Star:
        """The six tables as published."""
        return Star(**{name: self.read(spark, name) for name in TABLE_NAMES})

    def delivered_star(self, spark: SparkSession) -> Star:
        """The six tables with the customers' values as delivered, quarantined ones included."""
        customers = with_quarantined(self.read(spark, "dim_customer"), self.read(spark, "customer_quarantine"))
        return replace(self.star(spark), dim_customer=customers)

    def create_views(self, spark: SparkSession) -> None:
        """Let SQL of this session name the six tables.

        A load's files never change, so the views go on showing this load when
        another one is published; call this again to move on to it.
        """
        for name in TABLE_NAMES:
            self.read(spark, name).createOrReplaceTempView(name)


def latest_name(spark: SparkSession, root: str) -> str | None:
    """What the newest pointer under ``root`` names; a pointer is an empty file called ``<time>-<name>-<unique>``."""
    if not path_exists(spark, f"{root}/latest"):
        return None
    fs, hpath = _hadoop_fs(spark, f"{root}/latest")
    names = [status.getPath().getName() for status in fs.listStatus(hpath)]
    return max(names).split("-")[1] if names else None


def point_to(spark: SparkSession, root: str, name: str) -> None:
    """Make ``name`` (without hyphens) the latest one under ``root``."""
    if latest_name(spark, root) != name:
        write_text(spark, f"{root}/latest/{time.time_ns():020d}-{name}-{uuid.uuid4().hex}", "")


def _publish(spark: SparkSession, root: str, run: PublishedRun) -> PublishedRun:
    point_to(spark, root, run.run_id)
    return run


def latest_published(spark: SparkSession, root: str) -> PublishedRun | None:
    """The published run of the input that was loaded last."""
    run_id = latest_name(spark, root)
    if run_id is None:
        return None
    return PublishedRun(run_id, json.loads(read_text(spark, f"{root}/published/{run_id}"))["paths"])


def write_by_month(spark: SparkSession, fact: DataFrame, path: str) -> None:
    """Write the fact in a folder per complaint month, without moving or sorting its rows.

    Each task adds one file to every month that it has rows of.
    """
    setting = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(setting)
    spark.conf.set(setting, OPEN_MONTHS)
    try:
        by_month = fact.withColumn("complaint_month", F.date_format("complaint_date", "yyyy-MM"))
        by_month.write.partitionBy("complaint_month").parquet(path)
    finally:
        spark.conf.set(setting, before)


def load_warehouse(spark: SparkSession, feed: DataFrame, root: str, strict: bool = False) -> PublishedRun:
    """Run the full refresh for ``feed`` into ``root``.

    Returns the published run, or, when the staged tables break a constraint,
    the rejected run with ``published=False`` and the violations; the tables in
    use stay as they were.  With ``strict`` a rejection raises
    ``ConstraintViolation`` instead.
    """
    run_id = input_fingerprint(spark, feed)
    marker = f"{root}/published/{run_id}"
    if path_exists(spark, marker):
        return _publish(spark, root, PublishedRun(run_id, json.loads(read_text(spark, marker))["paths"]))
    rejected = f"{root}/rejected/{run_id}"
    if path_exists(spark, rejected):
        info = json.loads(read_text(spark, rejected))
        return _finish_rejected(PublishedRun(run_id, info["paths"], False, info["violations"]), strict)

    run_dir = f"{root}/runs/{run_id}-{uuid.uuid4().hex}"
    names = ["quarantine", "current_complaints", "satisfaction_medians", "clean_complaints", "customer_quarantine", *TABLE_NAMES]
    paths = {name: f"{run_dir}/{name}" for name in names}

    loaded = load_feed(feed)
    loaded.quarantine.write.parquet(paths["quarantine"])
    with_repeat_flags(loaded.current, frequent_keys(feed, "customer_id")).write.parquet(paths["current_complaints"])
    current = spark.read.parquet(paths["current_complaints"])
    satisfaction_medians(current).write.parquet(paths["satisfaction_medians"])
    medians = spark.read.parquet(paths["satisfaction_medians"])
    clean_complaints(current, medians).write.parquet(paths["clean_complaints"])
    clean = spark.read.parquet(paths["clean_complaints"])

    star = build_star(clean)
    star.dim_customer.write.parquet(f"{run_dir}/delivered_customers")
    customers = spark.read.parquet(f"{run_dir}/delivered_customers")
    quarantined_values(customers).write.parquet(paths["customer_quarantine"])
    star = replace(star, dim_customer=without_quarantined(customers))
    for name, table in star.tables().items():
        if name != "fact_complaints":
            table.write.parquet(paths[name])
    stored = {name: spark.read.parquet(paths[name]) for name in ["dim_product", "dim_channel", "dim_geography"]}
    fact = fact_complaints(clean, stored["dim_product"], stored["dim_channel"], stored["dim_geography"])
    write_by_month(spark, fact, paths["fact_complaints"])

    staged = PublishedRun(run_id, paths)
    check_path = f"{run_dir}/constraint_check"
    constraint_violations(staged.star(spark)).write.parquet(check_path)
    failures = spark.read.parquet(check_path).filter(F.col("violations") > 0).collect()
    if failures:
        detail = ", ".join(f"{r.table_name}.{r.rule}={r.violations}" for r in failures)
        if not _create_marker(spark, rejected, {"run_id": run_id, "paths": paths, "violations": detail}):
            info = json.loads(read_text(spark, rejected))
            return _finish_rejected(PublishedRun(run_id, info["paths"], False, info["violations"]), strict)
        return _finish_rejected(PublishedRun(run_id, paths, False, detail), strict)
    if not _create_marker(spark, marker, {"run_id": run_id, "paths": paths}):
        staged = PublishedRun(run_id, json.loads(read_text(spark, marker))["paths"])
    return _publish(spark, root, staged)


def _create_marker(spark: SparkSession, path: str, info: dict) -> bool:
    """Create a marker file; false when a concurrent load of the same input created it first."""
    try:
        write_text(spark, path, json.dumps(info))
        return True
    except Exception:
        if path_exists(spark, path):
            return False
        raise


def _finish_rejected(run: PublishedRun, strict: bool) -> PublishedRun:
    if strict:
        raise ConstraintViolation(f"load {run.run_id} not published: {run.violations}")
    logging.getLogger(__name__).warning("load %s not published: %s", run.run_id, run.violations)
    return run
