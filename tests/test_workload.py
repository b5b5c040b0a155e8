"""Customer histories, caseload, spike drivers, restatement and the CSV export against plain Python over the same rows."""

import datetime as dt
import os
from collections import Counter, defaultdict

import pytest

from complaintlake.operators import active_customers
from complaintlake.operators.cleaning import clean_complaints
from complaintlake.plans import jobs
from complaintlake.plans.exports import current_export, replace_export
from complaintlake.session import new_run_dir
from complaintlake.sources.csv_files import read_exported_csv, write_complaints_csv
from complaintlake.sources.feed import load_feed, read_feed
from tests.helpers import raw_rows

DAY = dt.timedelta(days=1)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.fixture(scope="module")
def clean(spark, folder):
    return [r.asDict() for r in jobs.clean_complaints(spark, folder).collect()]


def _by_customer(clean):
    found = defaultdict(list)
    for row in sorted(clean, key=lambda r: (r["complaint_date"], r["complaint_id"])):
        found[row["customer_id"]].append(row)
    return found


def _sorted(frame):
    return sorted(map(tuple, frame.collect()), key=str)


def test_customer_sequence_stats(spark, folder, clean):
    want = []
    for customer, rows in _by_customer(clean).items():
        hours = Counter(r["complaint_date"].replace(minute=0, second=0) for r in rows)
        hour, most = min(hours.items(), key=lambda x: (-x[1], x[0]))
        want.append((customer, len(rows), rows[0]["complaint_date"], rows[-1]["complaint_date"], hour, most))
    assert _sorted(jobs.customer_sequence_stats(spark, folder)) == sorted(want, key=str)


def test_complaint_episodes(spark, folder, clean):
    want = []
    for customer, rows in _by_customer(clean).items():
        episodes = []
        for row in rows:
            if row["repeat_complaint_flag"] == 0:
                episodes.append([])
            episodes[-1].append(row)
        for number, own in enumerate(episodes, 1):
            want.append((customer, number, own[0]["complaint_date"], own[-1]["complaint_date"], len(own),
                         len({r["issue"] for r in own} - {None}), sum(r["escalation_flag"] or 0 for r in own),
                         sum(r["resolution_status"] == "In Progress" for r in own)))
    assert _sorted(jobs.complaint_episodes(spark, folder)) == sorted(want, key=str)


def test_customer_profile_history(spark, folder, clean):
    want = []
    for customer, rows in _by_customer(clean).items():
        versions = []
        for row in rows:
            profile = (row["customer_segment"], row["geography"])
            if not versions or versions[-1][0] != profile:
                versions.append([profile, row["complaint_date"], 0])
            versions[-1][2] += 1
        for number, (profile, since, count) in enumerate(versions, 1):
            until = versions[number][1] if number < len(versions) else None
            want.append((customer, number, *profile, since, until, until is None, count))
    assert _sorted(jobs.customer_profile_history(spark, folder)) == sorted(want, key=str)


def test_team_daily_caseload(spark, folder, clean):
    rows = [r for r in clean if r["resolution_date"] or r["resolution_status"] == "In Progress"]
    first, last = (pick(r["complaint_date"].date() for r in rows) for pick in (min, max))
    teams, want = defaultdict(list), []
    for row in rows:
        teams[row["agent_team"]].append(row)
    for number in range((last - first).days + 1):
        day = first + number * DAY
        end = dt.datetime.combine(day + DAY, dt.time())
        for team, own in teams.items():
            still = [r for r in own if r["complaint_date"] < end and not (r["resolution_date"] and r["resolution_date"] < end)]
            want.append((day, team, sum(r["complaint_date"].date() == day for r in own),
                         sum(bool(r["resolution_date"]) and r["resolution_date"].date() == day for r in own),
                         len(still), sum(r["complaint_date"] < end - 5 * DAY for r in still)))
    assert _sorted(jobs.team_daily_caseload(spark, folder)) == sorted(want, key=str)


def test_spike_drivers(spark, folder, clean):
    spikes = {r["day"]: r for r in jobs.daily_spikes(spark, folder).collect() if r["is_spike"]}
    first = min(r["complaint_date"] for r in clean).date()
    counts = defaultdict(Counter)
    for row in clean:
        counts[row["complaint_date"].date()][row["product"], row["issue"]] += 1
    want = {}
    for day in spikes:
        window = [day - n * DAY for n in range(14) if day - n * DAY >= first]
        for pair in set().union(*(counts[d] for d in window)):
            want[day, *pair] = (counts[day][pair], sum(counts[d][pair] for d in window) / len(window))
    got = {tuple(r)[:3]: r for r in jobs.spike_drivers(spark, folder).collect()}
    assert got.keys() == want.keys() and got
    for key, (count, mean) in want.items():
        assert got[key]["complaints"] == count and got[key]["baseline"] == pytest.approx(mean)
        assert got[key]["excess"] == pytest.approx(count - mean, abs=0.00501)


def test_monthly_restatement_cleans_each_month_as_of_its_close(spark, small_dir):
    got = {r["year_month"]: r for r in jobs.monthly_restatement(spark, small_dir).collect()}
    feed = read_feed(spark, small_dir)
    for month, close in (("2024-03", "2024-04-02"), ("2024-12", "2025-01-02")):
        seen = clean_complaints(load_feed(feed.where(f"received_at < timestamp_ntz'{close} 00:00:00'")).current)
        for view, rows in (("at_close", seen), ("now", jobs.clean_complaints(spark, small_dir))):
            own = [r for r in rows.collect() if r["complaint_date"].strftime("%Y-%m") == month]
            days = [r["resolution_time_days"] for r in own if r["resolution_time_days"] is not None]
            assert got[month][f"complaints_{view}"] == len(own) > 0
            assert got[month][f"open_{view}"] == sum(r["resolution_status"] == "In Progress" for r in own)
            assert got[month][f"sla_breaches_{view}"] == sum(r["sla_breach_flag"] for r in own)
            assert got[month][f"avg_resolution_days_{view}"] == pytest.approx(sum(days) / len(days))


def test_csv_export_returns_every_row_unchanged(spark, folder, clean):
    assert _sorted(jobs.clean_csv_export(spark, folder)) == sorted((tuple(r.values()) for r in clean), key=str)


def test_csv_export_keeps_awkward_texts(spark):
    # Texts made up to hold what CSV files often damage.
    texts = ["", " ", '"', '""', "a,b", "line\nbreak", "line\r\nbreak", "\r", "\\", '\\"', "ends in \\", "NA", "None", "null", " \t both sides ", "é😀", "#", None, "x" * 200_000]
    frame = raw_rows(spark, [{"complaint_id": f"X{i}", "complaint_text": text} for i, text in enumerate(texts)])
    path = new_run_dir(spark, "csv-export-test")
    write_complaints_csv(frame, path)
    got = {r["complaint_id"]: r["complaint_text"] for r in read_exported_csv(spark, path, frame.schema).collect()}
    assert got == {f"X{i}": text for i, text in enumerate(texts)}


def test_csv_export_is_divided_into_files_of_limited_size(spark):
    frame = raw_rows(spark, [{"complaint_id": f"X{i}"} for i in range(5)]).coalesce(1)
    path = new_run_dir(spark, "csv-export-test")
    write_complaints_csv(frame, path, records_per_file=2)
    back = read_exported_csv(spark, path, frame.schema)
    assert len(back.inputFiles()) == 3
    assert _sorted(back) == _sorted(frame)


def test_time_to_resolution(spark, folder, clean):
    as_of = max(r["received_at"] for r in read_feed(spark, folder).select("received_at").collect())
    groups = defaultdict(list)
    for row in clean:
        if row["resolution_date"] or row["resolution_status"] == "In Progress":
            lasted = (row["resolution_date"] or as_of) - row["complaint_date"]
            if lasted >= dt.timedelta():
                groups[row["product"], row["agent_team"]].append((lasted.days, bool(row["resolution_date"])))
    want = {}
    for group, rows in groups.items():
        share = 1.0
        for day in sorted({days for days, resolved in rows if resolved}):
            at_risk, resolved = sum(days >= day for days, _ in rows), sum(row == (day, True) for row in rows)
            share *= 1 - resolved / at_risk
            want[*group, day] = (at_risk, resolved, pytest.approx(share))
    got = {tuple(r)[:3]: tuple(r)[3:] for r in jobs.time_to_resolution(spark, folder).collect()}
    assert got == want and got


def test_intake_history(spark, folder, clean):
    scores = {r["complaint_id"]: r["satisfaction_score"] for r in jobs.current_complaints(spark, folder).collect()}
    got = {r["complaint_id"]: r for r in jobs.intake_history(spark, folder).collect()}
    assert len(got) == len(clean)
    for rows in _by_customer(clean).values():
        for row in rows[-60:]:
            now = row["complaint_date"]
            prior = [r for r in rows if r["complaint_date"] < now]
            resolved = [r for r in prior if r["resolution_date"] and r["resolution_date"] <= now]
            still = [r for r in prior if (r["resolution_date"] and r["resolution_date"] > now) or (not r["resolution_date"] and r["resolution_status"] == "In Progress")]
            days = [r["resolution_time_days"] for r in resolved if r["resolution_time_days"] is not None]
            rated = [(r["resolution_date"], r["complaint_id"]) for r in resolved if scores[r["complaint_id"]] is not None]
            own = got[row["complaint_id"]]
            assert tuple(own)[1:7] == (row["customer_id"], now, len(prior), len(still), len(resolved), sum(r["escalation_flag"] for r in resolved))
            assert own["prior_avg_resolution_days"] == (pytest.approx(sum(days) / len(days)) if days else None)
            assert own["last_score"] == (scores[max(rated)[1]] if rated else None)


def test_active_complainants_within_the_allowed_error(spark, folder, clean):
    seen = defaultdict(set)
    for row in clean:
        for product in (row["product"], None):
            seen[row["complaint_date"].date(), product].add(row["customer_id"])
    first, last = min(day for day, _ in seen), max(day for day, _ in seen)
    rows = jobs.active_complainants(spark, folder).collect()
    assert len(rows) == len({(r["day"], r["product"]) for r in rows}) == ((last - first).days + 1) * len({p for _, p in seen})
    for days in (7, 30, 90):
        close = 0
        for row in rows:
            exact = len(set().union(*(seen.get((row["day"] - n * DAY, row["product"]), ()) for n in range(days))))
            error = abs(row[f"customers_{days}d"] - exact)
            assert error <= max(2, 0.2 * exact)
            close += error <= max(1, 0.05 * exact)
        assert close >= 0.95 * len(rows)


def test_any_period_is_answered_from_the_summaries(spark):
    start = dt.datetime(2024, 1, 1, 12)
    rows = [{"complaint_id": f"X{i}", "customer_id": f"C{i}", "complaint_date": start + i * DAY} for i in range(0, 400, 2)]
    summaries = active_customers.customer_summaries(raw_rows(spark, rows)).cache()
    found = {r["day"]: r for r in active_customers.active_customers(summaries.where("product IS NULL"), [1, 300]).collect()}
    assert len(found) == 399
    assert (found[dt.date(2024, 1, 2)]["customers_1d"], found[dt.date(2024, 1, 3)]["customers_1d"]) == (0, 1)
    assert found[start.date() + 350 * DAY]["customers_300d"] == pytest.approx(150, rel=0.05)
    between = active_customers.customers_between(summaries, dt.date(2024, 1, 2), dt.date(2024, 1, 11)).collect()
    assert {r["product"]: r["customers"] for r in between} == {None: 5, "Credit Card": 5}
    assert active_customers.customer_summaries(raw_rows(spark, [])).count() == 0


def test_a_new_csv_export_replaces_the_one_before(spark):
    root = new_run_dir(spark, "csv-replace-test")
    assert current_export(spark, root) is None
    for number in (3, 2):
        frame = raw_rows(spark, [{"complaint_id": f"X{i}"} for i in range(number)])
        assert replace_export(spark, frame, root) == current_export(spark, root)
        assert read_exported_csv(spark, current_export(spark, root), frame.schema).count() == number
