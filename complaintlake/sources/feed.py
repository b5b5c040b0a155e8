"""The complaint feed: typed read, timestamp parsing, quarantine and current versions.

The feed delivers each complaint one or more times (exact repeats, re-sends,
corrections of an ``In Progress`` record).  The latest ``received_at`` holds a
complaint's current state.  Rows whose ``complaint_date`` does not parse as
``yyyy-MM-dd HH:mm:ss`` are quarantined with a reason instead of failing the
load.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from complaintlake.session import table_path
from complaintlake.sources.schemas import (
    CSV_EXPORT_SCHEMA,
    FEED_SCHEMA,
    RAW_COLUMNS,
    SELECTION_SCHEMA,
    STOP_WORD_SCHEMA,
    TIMESTAMP_COLUMNS,
)

# Exactly 'yyyy-MM-dd HH:mm:ss' with in-range clock fields.
TIMESTAMP_TEXT = r"^(\d{4})-(\d{2})-(\d{2}) ([01]\d|2[0-3]):([0-5]\d):([0-5]\d)\z"


def parse_timestamp(col: Column | str) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss`` text into timestamp_ntz; null when it does not parse.

    Independent of the session time zone and of ANSI mode: the text is checked
    against the pattern once, the fields are cut at their fixed positions and
    assembled with ``try_make_timestamp_ntz``, which rejects impossible dates
    such as February 30.
    """
    c = F.col(col) if isinstance(col, str) else col
    positions = [(1, 4), (6, 2), (9, 2), (12, 2), (15, 2), (18, 2)]
    fields = [F.substring(c, start, length).cast("int") for start, length in positions]
    return F.when(c.rlike(TIMESTAMP_TEXT), F.try_make_timestamp_ntz(*fields))


def read_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The delivered complaint feed with its declared schema."""
    return spark.read.schema(FEED_SCHEMA).parquet(table_path(data_dir, "complaint_feed"))


def read_csv_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema(CSV_EXPORT_SCHEMA).parquet(table_path(data_dir, "csv_exports"))


def read_selections(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema(SELECTION_SCHEMA).parquet(table_path(data_dir, "dashboard_selections"))


def read_stop_words(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema(STOP_WORD_SCHEMA).parquet(table_path(data_dir, "stop_words"))


def with_parsed_timestamps(feed: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Replace timestamp text columns by parsed values and add the quarantine reason.

    ``quarantine_reason`` is null for a valid row.  Only ``complaint_date``
    decides validity; an unparseable response or resolution date becomes null.
    ``columns`` limits which timestamp columns are parsed (default: all three).
    """
    reason = (
        F.when(F.col("complaint_date").isNull(), F.lit("complaint_date is null"))
        .when(parse_timestamp("complaint_date").isNull(), F.lit("complaint_date is not yyyy-MM-dd HH:mm:ss"))
    )
    out = feed.withColumn("quarantine_reason", reason).withColumn("complaint_date_text", F.col("complaint_date"))
    return out.withColumns({c: parse_timestamp(c) for c in (columns or TIMESTAMP_COLUMNS)})


def latest_versions(rows: DataFrame, key: str = "complaint_id", order: list[Column] | None = None) -> DataFrame:
    """Keep one row per ``key``: the greatest ``received_at`` (or the given order, descending first).

    The rows are first brought together by ``key`` and then sorted.  Otherwise
    Spark would also sort each scanned file's rows to drop old versions early;
    there are few of those, and whole rows of a large file don't fit in memory.
    Complaint ids carry few versions, so the key is not skewed.
    """
    ordering = order if order is not None else [F.col("received_at").desc()]
    w = Window.partitionBy(key).orderBy(*ordering)
    return rows.repartition(key).withColumn("_version_rank", F.row_number().over(w)).filter("_version_rank = 1").drop("_version_rank")


@dataclass
class FeedLoad:
    """A parsed feed split into current complaints and quarantined rows."""

    parsed: DataFrame
    current: DataFrame
    quarantine: DataFrame

    def report(self) -> DataFrame:
        """Load counts as (metric, value) rows.

        rows_read, rows_quarantined, rows_repeated (exact copies of a delivery),
        rows_superseded (older versions replaced by a later delivery) and
        current_complaints.
        """
        totals = self.parsed.agg(
            F.count(F.lit(1)).alias("rows_read"),
            F.count_if(F.col("quarantine_reason").isNotNull()).alias("rows_quarantined"),
        )
        valid = self.parsed.filter(F.col("quarantine_reason").isNull())
        per_key = valid.groupBy("complaint_id", "received_at").agg(F.count(F.lit(1)).alias("copies"))
        per_id = per_key.groupBy("complaint_id").agg(
            F.sum(F.col("copies") - 1).alias("repeated"), (F.count(F.lit(1)) - 1).alias("superseded")
        )
        dup = per_id.agg(
            F.coalesce(F.sum("repeated"), F.lit(0)).cast("long").alias("rows_repeated"),
            F.coalesce(F.sum("superseded"), F.lit(0)).cast("long").alias("rows_superseded"),
            F.count(F.lit(1)).alias("current_complaints"),
        )

        def long_form(df: DataFrame) -> DataFrame:
            cols = df.columns
            pairs = ", ".join(f"'{c}', `{c}`" for c in cols)
            return df.selectExpr(f"stack({len(cols)}, {pairs}) as (metric, value)")

        return long_form(totals).unionByName(long_form(dup))


def load_feed(feed: DataFrame) -> FeedLoad:
    """Parse a delivered feed and derive the current complaints and the quarantine.

    Timestamps are parsed before the shuffle that picks each complaint's latest
    delivery, since they take less room than their texts.
    """
    parsed = with_parsed_timestamps(feed)
    valid = parsed.filter(F.col("quarantine_reason").isNull())
    current = latest_versions(valid).select(*RAW_COLUMNS)
    quarantine = parsed.filter(F.col("quarantine_reason").isNotNull()).select(
        "complaint_id", "batch_id", "received_at",
        F.col("complaint_date_text").alias("complaint_date"), "quarantine_reason",
    )
    return FeedLoad(parsed=parsed, current=current, quarantine=quarantine)


def current_complaints(feed: DataFrame) -> DataFrame:
    """One row per complaint: its latest valid delivery, 22 raw columns with parsed timestamps."""
    return load_feed(feed).current
