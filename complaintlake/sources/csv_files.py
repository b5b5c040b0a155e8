"""Headed CSV files of complaint records: read with a declared schema, write to a new folder.

Reading follows the usual CSV quoting (a doubled quote inside a quoted field is
one quote) and treats the listed tokens as missing values.  Records spanning
several lines need ``multi_line=True``, which stops Spark from splitting a file
across tasks, so it is off by default.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from complaintlake.sources.csv_exports import NULL_TOKENS
from complaintlake.sources.schemas import RAW_TEXT_SCHEMA

TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss"

# A file with line breaks in its texts is read by one task, so a part file holds at most so many records.
RECORDS_PER_FILE = 250_000


def _records(spark: SparkSession, path: str, schema: StructType, multi_line: bool) -> DataFrame:
    """All records, with ``malformed_record`` holding the text of those that do not fit ``schema``.

    Spark checks only the columns that a query reads, so the last filter, which
    is always true, reads them all.
    """
    records = (
        spark.read.schema(StructType([*schema.fields, StructField("malformed_record", StringType())]))
        .option("columnNameOfCorruptRecord", "malformed_record")
        .option("columnPruning", False)
        .option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("multiLine", multi_line)
        .option("mode", "PERMISSIVE")
        .csv(path)
    )
    return records.filter(F.xxhash64(*(f.name for f in schema.fields)) % 2 < 2)


def read_complaints_csv(spark: SparkSession, path: str, schema: StructType = RAW_TEXT_SCHEMA,
                        multi_line: bool = False) -> DataFrame:
    """Sound complaint records from headed CSV files; empty fields and the null tokens are missing.

    Records with too many or too few fields, or a value that does not fit its
    column, are in ``malformed_csv_records``.
    """
    df = _records(spark, path, schema, multi_line).filter(F.col("malformed_record").isNull()).drop("malformed_record")
    text_cols = [f.name for f in schema.fields if f.dataType.simpleString() == "string"]
    return df.withColumns({c: F.when(~F.col(c).isin(NULL_TOKENS), F.col(c)) for c in text_cols})


def malformed_csv_records(spark: SparkSession, path: str, schema: StructType = RAW_TEXT_SCHEMA,
                          multi_line: bool = False) -> DataFrame:
    """``file, record`` of every record that ``read_complaints_csv`` leaves out."""
    df = _records(spark, path, schema, multi_line).select("*", F.col("_metadata.file_name").alias("file"))
    return df.filter(F.col("malformed_record").isNotNull()).select("file", F.col("malformed_record").alias("record"))


def write_complaints_csv(df: DataFrame, path: str, records_per_file: int = RECORDS_PER_FILE) -> None:
    """Write ``df`` as headed CSV part files into ``path``, which must not exist yet.

    Timestamps are written as ``yyyy-MM-dd HH:mm:ss``, missing values as empty
    fields and empty texts as two double quotes.  White space around texts stays.
    """
    (
        df.write.mode("errorifexists")
        .option("maxRecordsPerFile", records_per_file)
        .option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("emptyValue", '""')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("timestampNTZFormat", TIMESTAMP_FORMAT)
        .option("timestampFormat", TIMESTAMP_FORMAT)
        .csv(path)
    )


def read_exported_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The rows that ``write_complaints_csv`` wrote, unchanged; a value that does not fit ``schema`` fails the job.

    Texts may hold line breaks, so a file is read by one task.  A missing value
    is told from an empty text by a character that no text holds.
    """
    return (
        spark.read.schema(schema)
        .option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("multiLine", True)
        .option("lineSep", "\n")
        .option("nullValue", "\uffff")
        .option("emptyValue", "")
        .option("timestampNTZFormat", TIMESTAMP_FORMAT)
        .option("mode", "FAILFAST")
        .csv(path)
    )
