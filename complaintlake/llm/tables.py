"""Where the corpus tables and vocabulary files lie."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from complaintlake.session import table_path


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, "documents"))


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """A vocabulary file in ``folder``, or in the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
