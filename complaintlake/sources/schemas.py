"""Declared schemas of the input tables and of the raw complaint record."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# The 22 columns of a raw complaint record, in delivery order.
RAW_COLUMNS = [
    "complaint_id", "customer_id", "complaint_date", "product", "sub_product", "issue", "sub_issue",
    "complaint_channel", "customer_age", "customer_segment", "geography", "account_tenure_months",
    "transaction_frequency", "monthly_spend", "complaint_text", "response_date", "resolution_date",
    "resolution_status", "resolution_type", "escalation_flag", "satisfaction_score", "agent_team",
]

TIMESTAMP_COLUMNS = ["complaint_date", "response_date", "resolution_date"]
INT_COLUMNS = ["customer_age", "account_tenure_months", "transaction_frequency", "escalation_flag"]
DOUBLE_COLUMNS = ["monthly_spend", "satisfaction_score"]


def _raw_type(name: str, timestamps_as_text: bool):
    if name in TIMESTAMP_COLUMNS:
        return StringType() if timestamps_as_text else TimestampNTZType()
    if name in INT_COLUMNS:
        return IntegerType()
    if name in DOUBLE_COLUMNS:
        return DoubleType()
    return StringType()


# A raw complaint with its timestamps still as delivered text.
RAW_TEXT_SCHEMA = StructType([StructField(c, _raw_type(c, True)) for c in RAW_COLUMNS])

# A raw complaint with parsed timestamps (the current-complaint record).
RAW_SCHEMA = StructType([StructField(c, _raw_type(c, False)) for c in RAW_COLUMNS])

# The delivered feed: raw text record plus delivery metadata.
FEED_SCHEMA = StructType(
    RAW_TEXT_SCHEMA.fields
    + [StructField("received_at", TimestampNTZType()), StructField("batch_id", LongType())]
)

CSV_EXPORT_SCHEMA = StructType(
    [
        StructField("line_id", LongType()),
        StructField("export_file", StringType()),
        StructField("line_no", IntegerType()),
        StructField("line", StringType()),
    ]
)

SELECTION_SCHEMA = StructType(
    [
        StructField("selection_id", LongType()),
        StructField("analyst", StringType()),
        StructField("created_at", TimestampNTZType()),
        StructField("start_date", DateType()),
        StructField("end_date", DateType()),
        StructField("products", ArrayType(StringType())),
        StructField("channels", ArrayType(StringType())),
        StructField("segments", ArrayType(StringType())),
        StructField("severities", ArrayType(StringType())),
    ]
)

STOP_WORD_SCHEMA = StructType([StructField("word", StringType())])

# The clean complaint: raw record plus four derived columns.
CLEAN_COLUMNS = RAW_COLUMNS + [
    "resolution_time_days", "sla_breach_flag", "repeat_complaint_flag", "severity_level",
]
