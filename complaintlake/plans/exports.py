"""CSV exports of the clean table, each replacing the one before.

An export is written to a folder of its own, and then a pointer names it as the
current one.  Readers so see either the whole old export or the whole new one;
older folders stay until a retention job removes them.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from complaintlake.plans.warehouse_load import latest_name, point_to
from complaintlake.sources.csv_files import write_complaints_csv


def replace_export(spark: SparkSession, clean: DataFrame, root: str) -> str:
    """Write ``clean`` as the current export under ``root``; returns its folder."""
    name = uuid.uuid4().hex
    write_complaints_csv(clean, f"{root}/exports/{name}")
    point_to(spark, root, name)
    return f"{root}/exports/{name}"


def current_export(spark: SparkSession, root: str) -> str | None:
    """The folder of the newest complete export, or null before the first one."""
    name = latest_name(spark, root)
    return name and f"{root}/exports/{name}"
