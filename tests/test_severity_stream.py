"""Severity changes against a recomputation of all severities after every batch."""

import datetime as dt

import numpy as np
from pyspark.sql import functions as F

from complaintlake.operators.cleaning import SEVERITY_LEVELS
from complaintlake.plans import jobs
from complaintlake.session import new_run_dir
from complaintlake.sources.schemas import FEED_SCHEMA
from complaintlake.streaming import feed_merge, severity_stream
from tests.helpers import BASE


def _made_up_feed():
    """Made-up complaints of few customers: late ones, corrections, moves to another customer or date, repeats."""
    random, start, rows = np.random.default_rng(6), dt.datetime(2024, 1, 1), []
    for batch in range(1, 25):
        for _ in range(12):
            number = int(random.integers(0, 110))
            own = np.random.default_rng(number + 1000 * int(random.random() < 0.1))
            when = start + dt.timedelta(days=int(own.integers(0, 700)), hours=int(own.integers(0, 3)))
            done = when + dt.timedelta(days=int(random.integers(0, 9))) if random.random() < 0.7 else None
            record = {**BASE, "complaint_id": f"X{number:03d}", "customer_id": f"C{own.integers(0, 6)}", "complaint_date": str(when),
                      "resolution_date": done and str(done), "escalation_flag": int(random.random() < 0.2)}
            received = start + dt.timedelta(days=batch - int(random.integers(0, 3)), seconds=len(rows))
            rows.append(tuple(record.get(f.name) for f in FEED_SCHEMA.fields[:-2]) + (received, batch))
    return rows + rows[::7]


def _recomputed(rows):
    names = [f.name for f in FEED_SCHEMA.fields]
    rows = [dict(zip(names, row)) for row in rows]
    time = lambda text: text and dt.datetime.fromisoformat(text)
    level, changes = {}, []
    for batch in sorted({r["batch_id"] for r in rows}):
        newest = {}
        for r in sorted((r for r in rows if r["batch_id"] <= batch), key=lambda r: r["received_at"]):
            newest[r["complaint_id"]] = r
        previous = {}
        for r in sorted(newest.values(), key=lambda r: (r["complaint_date"], r["complaint_id"])):
            when, before = time(r["complaint_date"]), previous.get(r["customer_id"])
            previous[r["customer_id"]] = when
            days = r["resolution_date"] and (time(r["resolution_date"]) - when).days
            if r["escalation_flag"]:
                own = "CRITICAL" if days and days > 5 else "HIGH"
            elif before and (when - before).days <= 90:
                own = "HIGH"
            else:
                own = "MEDIUM" if days and days > 4 else "LOW"
            if level.get(r["complaint_id"]) != own:
                changes.append((batch, r["complaint_id"], r["customer_id"], level.get(r["complaint_id"]), own))
            level[r["complaint_id"]] = own
    return sorted(changes, key=str)


def test_equals_recomputation_in_one_and_in_many_steps(spark):
    rows = _made_up_feed()
    want = _recomputed(rows)
    assert {change[4] for change in want} == set(SEVERITY_LEVELS) and len(want) > 150
    feed = spark.createDataFrame(rows, FEED_SCHEMA)
    found = lambda frame: sorted(map(tuple, frame.collect()), key=str)
    assert found(severity_stream.severity_changes(severity_stream.graded_versions(feed))) == want
    run = new_run_dir(spark, "severity-test")
    paths = f"{run}/landing", f"{run}/target", f"{run}/checkpoint"
    for _ in feed_merge.deliver_in_order(spark, feed, paths[0], deliveries=4):
        severity_stream.start_severity_stream(spark, *paths).awaitTermination()
    assert found(severity_stream.committed_changes(spark, paths[1])) == want
    # A new query without the old one's progress sees the same files again.
    severity_stream.start_severity_stream(spark, *paths[:2], f"{run}/lost-checkpoint").awaitTermination()
    assert found(severity_stream.committed_changes(spark, paths[1])) == want


def test_last_severities_are_those_of_the_clean_table(spark, small_dir):
    changes = jobs.severity_change_stream(spark, small_dir)
    last = changes.groupBy("complaint_id").agg(F.max_by("severity_level", "batch_id").alias("severity_level"))
    clean = jobs.clean_complaints(spark, small_dir).select("complaint_id", "severity_level")
    assert sorted(map(tuple, last.collect())) == sorted(map(tuple, clean.collect()))
