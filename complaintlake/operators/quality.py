"""Data-quality and operational audits of the raw feed and the clean table."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from complaintlake.functions.numeric import elapsed_seconds, round_half_away
from complaintlake.operators.cleaning import normalize_categories
from complaintlake.operators.sequence import with_previous
from complaintlake.sources.feed import parse_timestamp
from complaintlake.sources.schemas import RAW_COLUMNS

KNOWN_CHANNELS = ["Mobile App", "Web Portal", "Phone / Contact Center", "Branch", "Written / Mail"]
LATE_AFTER_DAYS = 2


def column_profile(df: DataFrame) -> DataFrame:
    """Per column: rows, nulls, blanks (text only), distinct non-null values, text length range.

    All columns are profiled in one pass: each row is unpivoted into
    (column, text value) pairs, and the per-column aggregates combine
    map-side.  Values are told apart by their text, or by its SHA-256 if that is
    shorter, so narratives stay out of the shuffle.
    """
    text_cols = {f.name for f in df.schema.fields if isinstance(f.dataType, StringType)}
    pairs = F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("v"), F.lit(c in text_cols).alias("is_text"))
        for c in df.columns
    ])
    long = df.select(F.explode(pairs).alias("p")).select("p.*")
    blank = F.col("is_text") & F.col("v").isNotNull() & F.col("v").rlike(r"(?U)^[\s\x{1c}-\x{1f}]*$")
    length = F.when(F.col("is_text"), F.length("v"))
    # The mark makes a digest longer than any value that stands for itself.
    identity = F.when(F.length("v") > 64, F.concat(F.lit("#"), F.sha2("v", 256))).otherwise(F.col("v"))
    profile = long.groupBy("column_name").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("v").isNull()).alias("nulls"),
        F.count_if(blank).alias("blanks"),
        F.count_distinct(identity).alias("distinct_values"),
        F.min(length).cast("int").alias("min_length"),
        F.max(length).cast("int").alias("max_length"),
    )
    order = F.create_map(*[x for i, c in enumerate(df.columns) for x in (F.lit(c), F.lit(i))])
    return profile.orderBy(order[F.col("column_name")])


def channel_spelling_audit(current: DataFrame) -> DataFrame:
    """Each raw channel spelling, its cleaned value, row count and whether the cleaned value is a known channel."""
    raw = current.select(F.col("complaint_channel").alias("raw_channel"), "complaint_channel", "product", "issue")
    cleaned = normalize_categories(raw)
    return (
        cleaned.groupBy("raw_channel", F.col("complaint_channel").alias("cleaned_channel"))
        .agg(F.count(F.lit(1)).alias("complaints"))
        .withColumn("is_known", F.coalesce(F.col("cleaned_channel").isin(KNOWN_CHANNELS), F.lit(False)))
    )


def feed_delivery_audit(feed: DataFrame) -> DataFrame:
    """Per delivery batch: rows, exact repeats, re-sent and corrected records, late and quarantined rows.

    ``feed`` is the feed as delivered (timestamps as text).  A distinct row is
    re-sent when an earlier batch delivered the same complaint with identical
    values in the 22 complaint columns, and a correction when an earlier batch
    delivered it with some different value.  Both come from per-version
    aggregates (each version's first batch, and the first batches of the two
    earliest versions of each complaint), so deliveries are never paired.  A
    version is known by the SHA-256 of its values, which keeps narratives out of
    the shuffles.
    """
    digest = F.sha2(F.to_json(F.struct(*RAW_COLUMNS)), 256)
    version = F.struct("complaint_id", digest.alias("digest"))
    distinct_rows = feed.select("batch_id", "received_at", version.alias("_version")).distinct()
    firsts = distinct_rows.groupBy("_version").agg(F.min("batch_id").alias("_first")).withColumn(
        "complaint_id", F.col("_version.complaint_id")
    )
    order = Window.partitionBy("complaint_id").orderBy("_first", "_version")
    earliest = (
        firsts.withColumn("_r", F.row_number().over(order))
        .filter("_r <= 2")
        .groupBy("complaint_id")
        .agg(
            F.max(F.when(F.col("_r") == 1, F.struct("_first", "_version"))).alias("_v1"),
            F.max(F.when(F.col("_r") == 2, F.struct("_first", "_version"))).alias("_v2"),
        )
    )
    per_row = distinct_rows.join(firsts.drop("complaint_id"), "_version").withColumn(
        "complaint_id", F.col("_version.complaint_id")
    ).join(earliest, "complaint_id", "left")
    other_first = F.when(F.col("_v1._version") != F.col("_version"), F.col("_v1._first")).otherwise(F.col("_v2._first"))
    flags = per_row.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("_distinct_rows"),
        F.count_if(F.col("_first") < F.col("batch_id")).alias("resent"),
        F.count_if(other_first < F.col("batch_id")).alias("corrections"),
    )
    complaint_time = parse_timestamp("complaint_date")
    late = F.col("received_at") > complaint_time + F.expr(f"interval {LATE_AFTER_DAYS} days")
    basics = feed.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(complaint_time.isNotNull() & late).alias("late_rows"),
        F.count_if(complaint_time.isNull()).alias("quarantined"),
        F.min("received_at").alias("first_received"),
        F.max("received_at").alias("last_received"),
    )
    return basics.join(flags, "batch_id", "left").select(
        "batch_id", "rows", (F.col("rows") - F.col("_distinct_rows")).alias("exact_repeats"),
        "resent", "corrections", "late_rows", "quarantined", "first_received", "last_received",
    ).orderBy("batch_id")


def customer_repeat_gaps(clean: DataFrame, window_days: int = 90) -> DataFrame:
    """Per customer with two or more complaints: gap distribution between consecutive complaints (days, 2 places)."""
    rows = clean.select("customer_id", "complaint_id", "complaint_date")
    paired = with_previous(rows, "customer_id", "complaint_date", "complaint_id", ["complaint_date"], prefix="_prev_")
    seconds = elapsed_seconds("_prev_complaint_date", "complaint_date")
    gaps = paired.withColumn("_gap_s", seconds)
    return (
        gaps.groupBy("customer_id")
        .agg(
            F.count(F.lit(1)).alias("complaints"),
            round_half_away(F.min("_gap_s") / 86400.0, 2).alias("min_gap_days"),
            round_half_away(F.avg("_gap_s") / 86400.0, 2).alias("avg_gap_days"),
            round_half_away(F.max("_gap_s") / 86400.0, 2).alias("max_gap_days"),
            F.count_if(F.floor(F.col("_gap_s") / 86400) <= window_days).alias("gaps_within_90"),
        )
        .filter(F.col("complaints") >= 2)
    )


def approx_monthly_customers(clean: DataFrame, relative_sd: float = 0.01) -> DataFrame:
    """Per (month, product): exact complaints and a HyperLogLog++ estimate of distinct customers."""
    return clean.groupBy(F.date_format("complaint_date", "yyyy-MM").alias("year_month"), "product").agg(
        F.count(F.lit(1)).alias("complaints"),
        F.greatest(F.approx_count_distinct("customer_id", relative_sd), F.lit(1)).cast("long").alias("approx_customers"),
    )


def approx_spend_quantiles(dim_customer: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per segment: exact customers and approximate spend quartiles and 90th percentile (values from the data)."""
    rows = dim_customer.filter(F.col("monthly_spend").isNotNull())
    q = F.percentile_approx("monthly_spend", [0.25, 0.5, 0.75, 0.9], accuracy)
    return rows.groupBy("customer_segment").agg(F.count(F.lit(1)).alias("customers"), q.alias("_q")).select(
        "customer_segment", "customers",
        F.col("_q")[0].alias("p25"), F.col("_q")[1].alias("p50"), F.col("_q")[2].alias("p75"), F.col("_q")[3].alias("p90"),
    )
