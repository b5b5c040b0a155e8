"""Previous-row lookup per key that stays balanced when one key is huge.

A plain ``lag`` over ``Window.partitionBy(key)`` sends every row of a key to
one task; a single business customer may file a third of all complaints.  Here
the rows of frequent keys are windowed per (key, time bucket), so a hot key
spreads over as many tasks as it has buckets; any other key is one bucket.  The
first row of each bucket takes its predecessor from the last row of the key's
previous non-empty bucket, found by a second window over the per-(key, bucket)
summary, which holds frequent keys only and whose size per key is bounded by the
calendar rather than by the row count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from complaintlake.functions.numeric import epoch_seconds

# A key with a larger share of the rows is divided into time buckets.
FREQUENT_SHARE = 0.001

# The bucket of all rows of any other key.
UNDIVIDED = -(1 << 62)


def frequent_keys(df: DataFrame, key: str, share: float = FREQUENT_SHARE) -> DataFrame:
    """``_frequent``: the values of ``key`` that more than ``share`` of the rows have, and at most 1 / ``share`` others."""
    return df.stat.freqItems([key], share).select(F.explode(f"{key}_freqItems").alias("_frequent")).where("_frequent IS NOT NULL")


def in_buckets(df: DataFrame, key: str, time_col: str, frequent: DataFrame | None = None, bucket_seconds: int = 3600) -> DataFrame:
    """Add ``_bucket``: the time bucket of a row whose key is frequent or null, else ``UNDIVIDED``.

    ``frequent`` is a result of ``frequent_keys``, found in ``df`` if absent.
    The functions below keep a ``_bucket`` that they are given, so that several
    of them in a row move the rows between tasks once.
    """
    frequent = frequent_keys(df, key) if frequent is None else frequent
    marked = df.join(F.broadcast(frequent), df[key] == frequent["_frequent"], "left")
    divided = F.col("_frequent").isNotNull() | F.col(key).isNull()
    bucket = F.when(divided, F.floor(epoch_seconds(time_col) / F.lit(bucket_seconds))).otherwise(F.lit(UNDIVIDED))
    return marked.withColumn("_bucket", bucket).drop("_frequent")


def with_previous(
    df: DataFrame,
    key: str,
    time_col: str,
    tiebreak: str,
    carry: list[str],
    prefix: str = "prev_",
    bucket_seconds: int = 3600,
    frequent: DataFrame | None = None,
) -> DataFrame:
    """Add ``<prefix><c>`` for each ``c`` in ``carry``: the values of the row just before.

    Rows are ordered per ``key`` by (``time_col``, ``tiebreak``); the first row
    of a key gets nulls.  ``time_col`` must be a non-null timestamp and
    (``time_col``, ``tiebreak``) unique within a key.
    """
    # The latest time of a bucket is the same for tied rows, so the tiebreak travels only with other values.
    fields = [time_col] if set(carry) == {time_col} else list(dict.fromkeys([time_col, tiebreak] + carry))
    row = F.struct(*[F.col(c) for c in fields])
    keyed = df if "_bucket" in df.columns else in_buckets(df, key, time_col, frequent, bucket_seconds)
    inner = Window.partitionBy(key, "_bucket").orderBy(time_col, tiebreak)
    with_inner = keyed.withColumn("_prev_row", F.lag(row).over(inner))

    last_per_bucket = keyed.where(F.col("_bucket") != UNDIVIDED).groupBy(key, "_bucket").agg(F.max(row).alias("_last_row"))
    across = Window.partitionBy(key).orderBy("_bucket")
    carried = last_per_bucket.select(
        F.col(key).alias("_key"),
        F.col("_bucket").alias("_bucket_r"),
        F.lag("_last_row").over(across).alias("_prev_bucket_row"),
    )
    joined = with_inner.join(
        carried,
        (with_inner[key] == carried["_key"]) & (with_inner["_bucket"] == carried["_bucket_r"]),
        "left",
    )
    prev = F.coalesce(F.col("_prev_row"), F.col("_prev_bucket_row"))
    out = joined.withColumns({f"{prefix}{c}": prev.getField(c) for c in carry})
    own = [] if "_bucket" in df.columns else ["_bucket"]
    return out.drop(*own, "_prev_row", "_key", "_bucket_r", "_prev_bucket_row")


def with_running_total(df: DataFrame, key: str, time_col: str, tiebreak: str, amount: str, name: str, bucket_seconds: int = 3600) -> DataFrame:
    """Replace ``amount`` by ``name``: its sum over the key's rows up to and including this one.

    Rows are ordered and divided as in ``with_previous``: each row adds up its
    own bucket, and the totals of the buckets before it come from the summary.
    Rows without a key are left out.
    """
    keyed = (df if "_bucket" in df.columns else in_buckets(df, key, time_col, bucket_seconds=bucket_seconds)).where(F.col(key).isNotNull())
    earlier = Window.partitionBy(key).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    before = keyed.where(F.col("_bucket") != UNDIVIDED).groupBy(key, "_bucket").agg(F.sum(amount).alias("_total")).select(
        key, "_bucket", F.sum("_total").over(earlier).alias("_before")
    )
    upto = Window.partitionBy(key, "_bucket").orderBy(time_col, tiebreak).rowsBetween(Window.unboundedPreceding, 0)
    inner = keyed.withColumn("_within", F.sum(amount).over(upto))
    total = F.coalesce("_before", F.lit(0)) + F.col("_within")
    own = [] if "_bucket" in df.columns else ["_bucket"]
    return inner.join(before, [key, "_bucket"], "left").withColumn(name, total).drop(*own, "_before", "_within", amount)
