"""Feed delivery audit against a batch-by-batch simulation of the delivered feed."""

import datetime as dt
import os
import re

import pandas as pd

from complaintlake.operators.quality import feed_delivery_audit
from complaintlake.sources.feed import read_feed
from complaintlake.sources.schemas import RAW_COLUMNS

_TEXT = re.compile(r"^\d{4}-\d{2}-\d{2} ([01]\d|2[0-3]):[0-5]\d:[0-5]\d$")


def _parse(s):
    if s is None or not _TEXT.match(s):
        return None
    try:
        return dt.datetime.strptime(s, "%Y-%m-%d %H:%M:%S")
    except ValueError:
        return None


def _plain(v):
    return None if v is None or (isinstance(v, float) and v != v) else v


def _simulate(path):
    feed = pd.read_parquet(path)
    feed = feed.astype(object).where(feed.notna(), None)
    seen = {}
    out = {}
    for batch, rows in feed.sort_values("batch_id").groupby("batch_id", sort=True):
        full = [tuple(_plain(v) for v in r) for r in rows[RAW_COLUMNS + ["received_at", "batch_id"]].itertuples(index=False)]
        distinct = set(full)
        resent = corrections = 0
        for row in distinct:
            version = row[: len(RAW_COLUMNS)]
            earlier = seen.get(version[0], set())
            resent += version in earlier
            corrections += any(v != version for v in earlier)
        late = quarantined = 0
        for _, r in rows.iterrows():
            when = _parse(r["complaint_date"])
            if when is None:
                quarantined += 1
            elif r["received_at"] > when + dt.timedelta(days=2):
                late += 1
        out[batch] = (len(full), len(full) - len(distinct), resent, corrections, late, quarantined)
        for row in distinct:
            seen.setdefault(row[0], set()).add(row[: len(RAW_COLUMNS)])
    return out


def test_delivery_audit_matches_simulation(spark, small_dir):
    want = _simulate(os.path.join(small_dir, "complaint_feed.parquet"))
    got = {
        r["batch_id"]: (r["rows"], r["exact_repeats"], r["resent"], r["corrections"], r["late_rows"], r["quarantined"])
        for r in feed_delivery_audit(read_feed(spark, small_dir)).collect()
    }
    assert got == want
