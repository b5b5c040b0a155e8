"""Per-batch replays against a direct batch-by-batch simulation of the feed."""

import datetime as dt
import os
import re

import pandas as pd

from complaintlake.sources.feed import read_feed
from complaintlake.streaming import replay

_TEXT = re.compile(r"^\d{4}-\d{2}-\d{2} ([01]\d|2[0-3]):[0-5]\d:[0-5]\d$")


def _parse(s):
    if s is None or not _TEXT.match(s):
        return None
    try:
        return dt.datetime.strptime(s, "%Y-%m-%d %H:%M:%S")
    except ValueError:
        return None


def _simulate(path):
    feed = pd.read_parquet(path)
    feed["cd"] = feed["complaint_date"].map(_parse)
    seen_max, hours, state, backlog = None, {}, {}, {}
    for batch, rows in feed.sort_values("batch_id").groupby("batch_id", sort=True):
        valid = rows[rows["cd"].notna()]
        mark = None if seen_max is None else seen_max - dt.timedelta(days=2)
        for _, r in valid.iterrows():
            if mark is None or r["cd"] >= mark:
                hours.setdefault(r["cd"].replace(minute=0, second=0), set()).add(r["complaint_id"])
        if len(valid):
            seen_max = valid["cd"].max() if seen_max is None else max(seen_max, valid["cd"].max())
        before = {k: v[1] for k, v in state.items()}
        for _, r in valid.iterrows():
            if r["complaint_id"] not in state or r["received_at"] > state[r["complaint_id"]][0]:
                state[r["complaint_id"]] = (r["received_at"], r["resolution_status"], r["cd"])
        clock = rows["received_at"].max()
        open_ids = [k for k, v in state.items() if v[1] == "In Progress"]
        overdue = sum(1 for k in open_ids if state[k][2] < clock - dt.timedelta(days=5))
        resolved = sum(1 for k, v in state.items() if before.get(k) == "In Progress" and v[1] != "In Progress")
        backlog[batch] = (len(open_ids), overdue, resolved)
    return {k: len(v) for k, v in hours.items()}, backlog


def test_replays_match_simulation(spark, small_dir):
    hours, backlog = _simulate(os.path.join(small_dir, "complaint_feed.parquet"))
    feed = read_feed(spark, small_dir)
    got_hours = {r["window_start"]: r["complaints"] for r in replay.hourly_intake(feed).counts.collect()}
    assert got_hours == hours
    got_backlog = {r["batch_id"]: (r["open_complaints"], r["overdue"], r["resolved_in_batch"]) for r in replay.open_backlog(feed).collect()}
    assert got_backlog == backlog
