import datetime as dt

from pyspark.sql import functions as F

from complaintlake.operators.cleaning import clean_complaints, satisfaction_medians
from complaintlake.operators.sequence import with_previous
from complaintlake.sources.feed import load_feed, parse_timestamp
from tests.helpers import raw_rows

T0 = dt.datetime(2024, 1, 1, 0, 30, 0)


def by_id(df):
    return {r["complaint_id"]: r for r in df.collect()}


def test_channel_and_category_normalisation(spark):
    df = raw_rows(spark, [
        {"complaint_id": "a", "complaint_channel": "\tphone / contact center", "product": "  Credit Card "},
        {"complaint_id": "b", "complaint_channel": "web/app ", "issue": " Fee Dispute\t"},
        {"complaint_id": "c", "complaint_channel": "MOBILE APP  "},
    ])
    out = by_id(clean_complaints(df))
    assert out["a"]["complaint_channel"] == "Phone / Contact Center"
    assert out["a"]["product"] == "Credit Card"
    assert out["b"]["complaint_channel"] == "Web/App"
    assert out["b"]["issue"] == "Fee Dispute"
    assert out["c"]["complaint_channel"] == "Mobile App"


def test_satisfaction_imputation(spark):
    df = raw_rows(spark, [
        {"complaint_id": "1", "resolution_status": "S", "satisfaction_score": 2.0},
        {"complaint_id": "2", "resolution_status": "S", "satisfaction_score": 3.0},
        {"complaint_id": "3", "resolution_status": "S", "satisfaction_score": None},
        {"complaint_id": "4", "resolution_status": "Only nulls", "satisfaction_score": None},
        {"complaint_id": "5", "resolution_status": None, "satisfaction_score": None},
    ])
    out = by_id(clean_complaints(df))
    assert out["3"]["satisfaction_score"] == 2.5
    assert out["4"]["satisfaction_score"] == 3.0
    assert out["5"]["satisfaction_score"] == 3.0
    medians = {r["resolution_status"]: r for r in satisfaction_medians(df).collect()}
    assert medians["S"]["median_score"] == 2.5 and medians["S"]["missing_rows"] == 1
    assert medians["Only nulls"]["median_score"] is None
    assert None not in medians


def test_resolution_time_and_sla(spark):
    d = dt.timedelta
    cases = [
        ("a", T0 + d(days=1, hours=3)),
        ("b", T0 + d(days=5, minutes=5)),
        ("c", T0 + d(days=5, hours=1)),
        ("d", None),
        ("e", T0 + d(hours=3)),
    ]
    df = raw_rows(spark, [
        {"complaint_id": k, "customer_id": k, "complaint_date": T0, "resolution_date": v} for k, v in cases
    ])
    out = by_id(clean_complaints(df))
    assert (out["a"]["resolution_time_days"], out["a"]["sla_breach_flag"]) == (1.12, 0)
    assert (out["b"]["resolution_time_days"], out["b"]["sla_breach_flag"]) == (5.0, 0)
    assert (out["c"]["resolution_time_days"], out["c"]["sla_breach_flag"]) == (5.04, 1)
    assert (out["d"]["resolution_time_days"], out["d"]["sla_breach_flag"]) == (None, 0)
    assert out["e"]["resolution_time_days"] == 0.12


def test_repeat_flag_boundaries(spark):
    d = dt.timedelta
    df = raw_rows(spark, [
        {"complaint_id": "a1", "customer_id": "A", "complaint_date": T0},
        {"complaint_id": "a2", "customer_id": "A", "complaint_date": T0 + d(days=90, hours=23, minutes=40)},
        {"complaint_id": "b1", "customer_id": "B", "complaint_date": T0},
        {"complaint_id": "b2", "customer_id": "B", "complaint_date": T0 + d(days=91)},
        {"complaint_id": "c1", "customer_id": "C", "complaint_date": T0},
        {"complaint_id": "c0", "customer_id": "C", "complaint_date": T0},
    ])
    out = by_id(clean_complaints(df))
    assert out["a1"]["repeat_complaint_flag"] == 0
    assert out["a2"]["repeat_complaint_flag"] == 1
    assert out["b2"]["repeat_complaint_flag"] == 0
    assert out["c0"]["repeat_complaint_flag"] == 0
    assert out["c1"]["repeat_complaint_flag"] == 1


def test_severity_rules(spark):
    d = dt.timedelta
    rows = [
        {"complaint_id": "crit", "escalation_flag": 1, "resolution_date": T0 + d(days=6)},
        {"complaint_id": "fraud", "issue": "Fraud & Unauthorized Transaction", "resolution_date": T0 + d(days=1)},
        {"complaint_id": "med", "resolution_date": T0 + d(days=6)},
        {"complaint_id": "low", "resolution_date": T0 + d(days=4)},
        {"complaint_id": "open", "resolution_date": None},
    ]
    df = raw_rows(spark, [{**r, "customer_id": r["complaint_id"], "complaint_date": T0} for r in rows])
    out = by_id(clean_complaints(df))
    assert [out[k]["severity_level"] for k in ["crit", "fraud", "med", "low", "open"]] == [
        "CRITICAL", "HIGH", "MEDIUM", "LOW", "LOW"
    ]


def test_timestamp_parsing_rejects_other_forms(spark):
    df = spark.createDataFrame(
        [("2024-02-29 10:00:00",), ("2024-02-30 10:00:00",), ("15/12/2025 21:03",), ("2024-1-05 10:00:00",), (None,)],
        "s string",
    )
    got = [r[0] for r in df.select(parse_timestamp("s")).collect()]
    assert got == [dt.datetime(2024, 2, 29, 10, 0), None, None, None, None]


def test_latest_delivery_wins_and_quarantine(spark, small_dir):
    from complaintlake.sources.feed import read_feed

    load = load_feed(read_feed(spark, small_dir))
    current = load.current
    assert current.count() == current.select("complaint_id").distinct().count()
    report = {r["metric"]: r["value"] for r in load.report().collect()}
    assert report["rows_read"] == read_feed(spark, small_dir).count()
    assert report["rows_quarantined"] == load.quarantine.count()
    assert report["current_complaints"] == current.count()


def test_previous_row_matches_plain_lag_with_a_hot_key(spark):
    # Made-up rows: one customer holds most complaints, spread over many hours.
    base = dt.datetime(2024, 1, 1)
    rows = []
    for i in range(600):
        cust = "HOT" if i % 5 else f"c{i % 7}"
        rows.append((f"id{i:04d}", cust, base + dt.timedelta(minutes=37 * (i * 7919 % 600))))
    rows.append(("dup-b", "HOT", base))
    rows.append(("dup-a", "HOT", base))
    df = spark.createDataFrame(rows, "complaint_id string, customer_id string, complaint_date timestamp_ntz")
    from pyspark.sql import Window

    w = Window.partitionBy("customer_id").orderBy("complaint_date", "complaint_id")
    expected = df.withColumn("p", F.lag("complaint_id").over(w)).select("complaint_id", "p").collect()
    for bucket in (60, 3600, 86400):
        got = with_previous(df, "customer_id", "complaint_date", "complaint_id", ["complaint_id"], bucket_seconds=bucket)
        got = got.select("complaint_id", F.col("prev_complaint_id").alias("p")).collect()
        assert sorted(map(tuple, got)) == sorted(map(tuple, expected))


def test_only_frequent_keys_are_divided_and_totals_match_plain_windows(spark):
    # Made-up rows: one customer files half of all complaints, each other one files two.
    from pyspark.sql import Window

    from complaintlake.operators.sequence import UNDIVIDED, frequent_keys, in_buckets, with_running_total

    base = dt.datetime(2024, 1, 1)
    rows = [(f"id{i:04d}", "HOT" if i % 2 else f"c{i % 1000:03d}", base + dt.timedelta(minutes=37 * (i * 7919 % 2000)), i % 3) for i in range(2000)]
    df = spark.createDataFrame(rows, "complaint_id string, customer_id string, complaint_date timestamp_ntz, amount int")
    order = Window.partitionBy("customer_id").orderBy("complaint_date", "complaint_id")
    expected = df.select("complaint_id", F.lag("complaint_id").over(order), F.sum("amount").over(order)).collect()

    bucketed = in_buckets(df, "customer_id", "complaint_date", frequent_keys(df, "customer_id", 0.1))
    buckets = {(r[0] == "HOT", r[1] == UNDIVIDED) for r in bucketed.select("customer_id", "_bucket").collect()}
    assert (True, False) in buckets and (False, True) in buckets and (True, True) not in buckets
    got = with_previous(bucketed, "customer_id", "complaint_date", "complaint_id", ["complaint_id"])
    got = with_running_total(got, "customer_id", "complaint_date", "complaint_id", "amount", "total")
    assert sorted(map(str, got.select("complaint_id", "prev_complaint_id", "total").collect())) == sorted(
        f"Row(complaint_id={a!r}, prev_complaint_id={b!r}, total={c})" for a, b, c in expected)


def test_clean_is_independent_of_partitioning(spark, small_dir):
    from complaintlake.sources.feed import read_feed

    feed = read_feed(spark, small_dir)
    a = clean_complaints(load_feed(feed).current)
    b = clean_complaints(load_feed(feed.repartition(13, "customer_id")).current)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_clean_does_not_depend_on_session_time_zone(spark, small_dir):
    from complaintlake.sources.feed import read_feed

    feed = read_feed(spark, small_dir)
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        utc = clean_complaints(load_feed(feed).current).collect()
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        eastern = clean_complaints(load_feed(feed).current).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert sorted(map(tuple, utc), key=str) == sorted(map(tuple, eastern), key=str)


def test_elapsed_seconds_across_daylight_saving_change(spark):
    from complaintlake.functions.numeric import elapsed_seconds

    df = spark.createDataFrame(
        [(dt.datetime(2024, 3, 9, 12, 0), dt.datetime(2024, 3, 11, 12, 0))], "a timestamp_ntz, b timestamp_ntz"
    )
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        assert df.select(elapsed_seconds("a", "b")).first()[0] == 2 * 86400
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_clean_table_from_flagged_complaints_moves_no_row(spark, tmp_path):
    """Stored repeat flags give the same clean table, without a shuffle of whole complaints by customer."""
    from complaintlake.operators.cleaning import satisfaction_medians, with_repeat_flags
    from complaintlake.sources.schemas import RAW_COLUMNS

    start = dt.datetime(2024, 1, 1, 9)
    rows = [{"complaint_id": f"r{i}", "customer_id": f"C{i % 3}", "complaint_date": start + dt.timedelta(days=31 * i)} for i in range(9)]
    rows.append({"complaint_id": "r9", "customer_id": "C0", "complaint_date": start})
    raw = raw_rows(spark, rows)
    with_repeat_flags(raw).write.parquet(f"{tmp_path}/flagged")
    satisfaction_medians(raw).write.parquet(f"{tmp_path}/medians")
    flagged, medians = spark.read.parquet(f"{tmp_path}/flagged"), spark.read.parquet(f"{tmp_path}/medians")
    clean = clean_complaints(flagged, medians)
    assert "hashpartitioning" not in clean._jdf.queryExecution().executedPlan().toString()
    assert sorted(clean.collect()) == sorted(clean_complaints(raw.select(*RAW_COLUMNS)).collect())
    assert {r["complaint_id"] for r in clean.where("repeat_complaint_flag = 1").collect()} == {"r9"}
