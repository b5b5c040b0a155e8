"""From raw documents to packed training sequences.

Each stage takes ``(spark, docs, data_dir)`` and works on what the stage before
it kept.  ``run`` stores each result, so a stage that fails can be run again
without those before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from complaintlake.llm import exact_copies, near_copies, packing, quality, secret_scan
from complaintlake.llm.stages import stored
from complaintlake.llm.tables import documents
from complaintlake.session import table_path


def keep_good_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the quality classifier, fitted to the labelled ones, rejects."""
    labels = spark.read.parquet(table_path(data_dir, "labels"))
    return docs.where(quality.quality_score(quality.train_quality(docs, labels)) >= 0.5)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each text."""
    return exact_copies.mark_copies(spark, exact_copies.with_digest(docs)).where("kept").select(*docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    dropped = near_copies.near_copies(spark, docs).where("NOT kept").select(F.col("doc_id").alias("__copy"))
    return docs.join(dropped, F.col("doc_id") == F.col("__copy"), "left_anti")


def redact(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace secrets in the texts; every document stays."""
    return secret_scan.redact_secrets(spark, docs)


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Place the documents' tokens in training sequences."""
    return packing.pack_corpus(spark, docs)


STAGES = [
    ("quality", keep_good_texts),
    ("exact_copies", drop_exact_copies),
    ("near_copies", drop_near_copies),
    ("secrets", redact),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = documents(spark, data_dir)
    for name, stage in STAGES:
        docs = stored(spark, stage(spark, docs, data_dir), f"corpus-{name}")
    return docs
