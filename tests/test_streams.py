"""Structured Streaming runners against the whole-history replays on made-up delivery batches."""

import datetime as dt
import os
import time
from urllib.parse import urlparse

from complaintlake.plans import jobs
from complaintlake.session import new_run_dir
from complaintlake.sources.feed import read_feed
from complaintlake.sources.schemas import FEED_SCHEMA
from complaintlake.streaming import backlog_stream, feed_merge, intake_stream, replay
from tests.helpers import BASE


def _batches():
    # Made-up deliveries: a late row, a re-delivery and a correction across batches.
    t = dt.datetime(2024, 5, 1, 10, 0)
    rows = {
        1: [("A", t, "In Progress", t + dt.timedelta(hours=1)), ("B", t + dt.timedelta(hours=2), "In Progress", t + dt.timedelta(hours=3))],
        2: [("A", t, "Closed with Explanation", t + dt.timedelta(days=1)), ("C", t + dt.timedelta(days=5), "In Progress", t + dt.timedelta(days=5, hours=1))],
        3: [("D", t + dt.timedelta(days=1), "In Progress", t + dt.timedelta(days=6)), ("B", t + dt.timedelta(hours=2), "In Progress", t + dt.timedelta(hours=3))],
        4: [("E", t + dt.timedelta(days=5, hours=3), "In Progress", t + dt.timedelta(days=6, hours=1)), ("A", t, "In Progress", t + dt.timedelta(hours=1))],
    }
    out = {}
    for b, items in rows.items():
        out[b] = []
        for cid, when, status, received in items:
            rec = {**BASE, "complaint_id": cid, "customer_id": "C" + cid, "complaint_date": when.strftime("%Y-%m-%d %H:%M:%S"),
                   "resolution_status": status}
            out[b].append(tuple(rec.get(f.name) for f in FEED_SCHEMA.fields[:-2]) + (received, b))
    return out


def _land(spark, landing):
    batches = _batches()
    for b, rows in sorted(batches.items()):
        path = f"{landing}/batch={b:04d}"
        spark.createDataFrame(rows, FEED_SCHEMA).coalesce(1).write.parquet(path)
        stamp = time.time() - 1000 + b * 10
        local = urlparse(path).path
        for name in os.listdir(local):
            os.utime(os.path.join(local, name), (stamp, stamp))
    return spark.createDataFrame([r for rows in batches.values() for r in rows], FEED_SCHEMA)


def test_intake_stream_equals_replay(spark):
    run = new_run_dir(spark, "intake-stream-test")
    feed = _land(spark, f"{run}/landing")
    query = intake_stream.start_intake_stream(spark, f"{run}/landing", f"{run}/target", f"{run}/checkpoint")
    query.awaitTermination()
    got = sorted(map(tuple, intake_stream.hourly_counts(spark, f"{run}/target").collect()))
    want = sorted(map(tuple, replay.hourly_intake(feed).counts.collect()))
    assert got == want
    late = sorted(r["complaint_id"] for r in intake_stream.late_rows(spark, f"{run}/target").collect())
    assert late == ["A", "B", "D"]
    assert late == sorted(r["complaint_id"] for r in replay.hourly_intake(feed).late_rows.collect())
    again = intake_stream.start_intake_stream(spark, f"{run}/landing", f"{run}/target", f"{run}/checkpoint")
    again.awaitTermination()
    assert sorted(map(tuple, intake_stream.hourly_counts(spark, f"{run}/target").collect())) == got


def test_merge_stream_keeps_newest_delivery(spark):
    run = new_run_dir(spark, "merge-stream-test")
    _land(spark, f"{run}/landing")
    query = feed_merge.merge_feed_stream(spark, f"{run}/landing", f"{run}/target", f"{run}/checkpoint")
    query.awaitTermination()
    state = {r["complaint_id"]: r["resolution_status"] for r in feed_merge.current_state(spark, f"{run}/target").collect()}
    assert state == {"A": "Closed with Explanation", "B": "In Progress", "C": "In Progress", "D": "In Progress",
                     "E": "In Progress"}


def test_compaction_keeps_current_state(spark):
    run = new_run_dir(spark, "merge-compact-test")
    _land(spark, f"{run}/landing")
    feed_merge.merge_feed_stream(spark, f"{run}/landing", f"{run}/target", f"{run}/checkpoint", files_per_trigger=2).awaitTermination()
    before = sorted(map(tuple, feed_merge.current_state(spark, f"{run}/target").collect()), key=str)
    assert feed_merge.compact(spark, f"{run}/target") is not None
    after = sorted(map(tuple, feed_merge.current_state(spark, f"{run}/target").collect()), key=str)
    assert before == after


def test_merge_resumes_after_half_of_the_deliveries(spark):
    run = new_run_dir(spark, "merge-resume-test")
    feed = spark.createDataFrame([r for rows in _batches().values() for r in rows], FEED_SCHEMA)
    paths = f"{run}/landing", f"{run}/target", f"{run}/checkpoint"
    states = []
    for _ in feed_merge.deliver_in_order(spark, feed, paths[0], deliveries=2):
        feed_merge.merge_feed_stream(spark, *paths, files_per_trigger=100).awaitTermination()
        states.append({r["complaint_id"]: r["resolution_status"] for r in feed_merge.current_state(spark, paths[1]).collect()})
    assert states[0] == {"A": "Closed with Explanation", "B": "In Progress", "C": "In Progress"}
    assert states[1] == {**states[0], "D": "In Progress", "E": "In Progress"}
    assert len(feed_merge.committed_deltas(spark, paths[1])) == 2


def test_intake_and_backlog_resume_after_half_of_the_deliveries(spark):
    run = new_run_dir(spark, "stream-resume-test")
    feed = spark.createDataFrame([r for rows in _batches().values() for r in rows], FEED_SCHEMA)
    want = sorted(map(tuple, replay.open_backlog(feed).collect()))
    for done in feed_merge.deliver_in_order(spark, feed, f"{run}/landing", deliveries=2):
        intake_stream.start_intake_stream(spark, f"{run}/landing", f"{run}/intake", f"{run}/intake-progress").awaitTermination()
        backlog_stream.start_backlog_stream(spark, f"{run}/landing", f"{run}/backlog", f"{run}/backlog-progress").awaitTermination()
        got = sorted(map(tuple, backlog_stream.backlog_counts(spark, f"{run}/backlog").collect()))
        assert got == want[: 2 * (done + 1)]
    replayed = replay.hourly_intake(feed)
    assert sorted(map(tuple, intake_stream.hourly_counts(spark, f"{run}/intake").collect())) == sorted(map(tuple, replayed.counts.collect()))
    assert sorted(map(tuple, intake_stream.late_rows(spark, f"{run}/intake").collect())) == sorted(map(tuple, replayed.late_rows.collect()))


def test_stream_jobs_equal_the_replay_of_the_whole_feed(spark, small_dir):
    feed = read_feed(spark, small_dir)
    assert sorted(map(tuple, jobs.open_complaint_backlog(spark, small_dir).collect())) == sorted(map(tuple, replay.open_backlog(feed).collect()))
    assert sorted(map(tuple, jobs.hourly_intake_stream(spark, small_dir).collect())) == sorted(map(tuple, replay.hourly_intake(feed).counts.collect()))


def test_compacted_merge_holds_the_current_complaints(spark, small_dir):
    merged = jobs.incremental_feed_merge_snapshot(spark, small_dir)
    assert merged.columns[-2:] == ["received_at", "batch_id"]
    assert sorted(map(tuple, merged.drop("received_at", "batch_id").collect()), key=str) == sorted(map(tuple, jobs.current_complaints(spark, small_dir).collect()), key=str)
