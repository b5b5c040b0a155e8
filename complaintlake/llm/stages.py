"""Stored intermediate results and safe text columns shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from complaintlake.session import new_run_dir


def stored(spark: SparkSession, frame: DataFrame, purpose: str) -> DataFrame:
    """``frame`` written once to the shared folder and read back.

    This cuts the lineage: work after it does not repeat the work before it,
    and a lost executor only costs a re-read, because every machine sees the
    shared folder.
    """
    path = new_run_dir(spark, purpose)
    frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)


def text_or_empty(column: str | Column) -> Column:
    """The text as valid UTF-8, with null read as the empty text."""
    column = F.col(column) if isinstance(column, str) else column
    return F.coalesce(F.make_valid_utf8(column), F.lit(""))
