import datetime as dt

from complaintlake.operators import explore
from complaintlake.operators.cleaning import clean_complaints
from tests.helpers import raw_rows


def test_calendar_gaps(spark):
    t = dt.datetime
    rows = [
        {"complaint_id": "a", "customer_id": "a", "complaint_date": t(2024, 1, 3, 9)},
        {"complaint_id": "b", "customer_id": "b", "complaint_date": t(2024, 1, 20, 9), "escalation_flag": 1},
        {"complaint_id": "c", "customer_id": "c", "complaint_date": t(2024, 3, 1, 9)},
        {"complaint_id": "d", "customer_id": "d", "complaint_date": t(2024, 3, 2, 9)},
        {"complaint_id": "e", "customer_id": "e", "complaint_date": t(2024, 3, 3, 9)},
    ]
    clean = clean_complaints(raw_rows(spark, rows))
    series = [tuple(r) for r in explore.monthly_series(clean).collect()]
    assert series == [(dt.date(2024, 1, 31), 2, 50.0), (dt.date(2024, 2, 29), 0, None), (dt.date(2024, 3, 31), 3, 0.0)]


def test_empty_list_selects_nothing(spark):
    clean = clean_complaints(raw_rows(spark, [{"complaint_id": "a"}]))
    sel = spark.createDataFrame(
        [(1, dt.date(2024, 1, 1), None, [], ["Mobile App"], ["Mass Market"], ["LOW"]),
         (2, dt.date(2024, 1, 1), None, ["Credit Card"], ["Mobile App"], ["Mass Market"], ["LOW"])],
        "selection_id long, start_date date, end_date date, products array<string>, channels array<string>, "
        "segments array<string>, severities array<string>",
    )
    matches = [tuple(r) for r in explore.selection_matches(clean, sel).collect()]
    assert matches == [(2, "a")]
    kpis = {r["selection_id"]: r for r in explore.selection_kpis(clean, sel).collect()}
    assert kpis[1]["complaints"] == 0 and kpis[1]["avg_resolution_days"] == 0.0
    assert kpis[2]["complaints"] == 1


def test_constant_daily_counts_have_no_spikes(spark):
    rows = [{"complaint_id": f"k{i}", "customer_id": f"k{i}", "complaint_date": dt.datetime(2024, 1, 1 + i, 9)} for i in range(20)]
    spikes = explore.daily_spikes(clean_complaints(raw_rows(spark, rows))).collect()
    assert spikes[0]["z_score"] == 0.0 and spikes[0]["rolling_std"] == 1.0
    assert all(r["z_score"] is None for r in spikes[1:])
    assert sum(r["is_spike"] for r in spikes) == 0


def test_dashboard_refresh_panels(spark, small_dir):
    from complaintlake.plans import jobs

    rows = jobs.dashboard_refresh(spark, small_dir).collect()
    sections = {r["section"] for r in rows}
    assert {"kpi", "distribution", "sentiment", "daily_spikes", "insight"} <= sections
    kpi = {r["metric"]: r["value"] for r in rows if r["section"] == "kpi"}
    assert kpi["total_complaints"] >= 0
    assert sum(1 for r in rows if r["section"] == "insight") == 8


def test_grid_takes_any_channel_name(spark):
    from complaintlake.operators.explore import team_channel_pivot

    rows = spark.createDataFrame([("A", "St. Mail", 2.0), ("A", "St. Mail", 4.0), ("B", "`x`", None)], "agent_team string, complaint_channel string, resolution_time_days double")
    assert {tuple(r) for r in team_channel_pivot(rows).collect()} == {("A", "St. Mail", 3.0), ("A", "`x`", 0.0), ("B", "St. Mail", 0.0), ("B", "`x`", 0.0)}


def test_long_selections_are_not_sent_to_the_driver(spark):
    """Matches equal a plain comparison, and the join with the complaints doesn't collect the selections' days."""
    days = [dt.datetime(2024, 1, 1 + i, 9) for i in range(5)]
    clean = clean_complaints(raw_rows(spark, [{"complaint_id": f"d{i}", "customer_id": f"d{i}", "complaint_date": d} for i, d in enumerate(days)]))
    every = (["Credit Card", "Credit Card", "Loan"], ["Mobile App"], ["Mass Market"], ["LOW", "HIGH"])
    saved = [(1, dt.date(2024, 1, 2), dt.date(2024, 1, 3), *every), (2, dt.date(2024, 1, 5), None, *every),
             (3, dt.date(2024, 1, 4), dt.date(2024, 1, 1), *every), (4, dt.date(1900, 1, 1), dt.date(2900, 1, 1), *every)]
    selections = spark.createDataFrame(saved, "selection_id long, start_date date, end_date date, products array<string>, channels array<string>, segments array<string>, severities array<string>")
    found = explore.selection_matches(clean, selections)
    assert sorted(tuple(r) for r in found.collect()) == [(1, "d1"), (1, "d2"), (2, "d4"), *((4, f"d{i}") for i in range(5))]
    assert "sequence(" not in found._jdf.queryExecution().optimizedPlan().toString()
