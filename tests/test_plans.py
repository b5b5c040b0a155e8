"""Plan shape: no Python UDFs in the hot path, pruned scans, and skew-safe customer windows."""

from complaintlake.plans import jobs


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_reports_stay_in_the_jvm(spark, small_dir):
    for name in ["monthly_trends", "top_customers_by_complaints", "complaint_sentiment", "kpi_summary"]:
        plan = _plan(getattr(jobs, name)(spark, small_dir))
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan, name


def test_feed_scan_reads_only_needed_columns(spark, small_dir):
    plan = _plan(jobs.satisfaction_medians(spark, small_dir))
    assert "complaint_text" not in plan.split("ReadSchema")[1].split("\n")[0]


def test_customer_window_is_split_by_time_bucket(spark, small_dir):
    from complaintlake.operators.cleaning import clean_complaints
    from complaintlake.sources.feed import load_feed, read_feed

    plan = _plan(clean_complaints(load_feed(read_feed(spark, small_dir)).current))
    assert "_bucket" in plan
    assert "BatchEvalPython" not in plan


def test_latest_versions_are_sorted_only_after_rows_are_brought_together(spark, small_dir):
    from complaintlake.sources.feed import load_feed, read_feed

    plan = _plan(load_feed(read_feed(spark, small_dir)).current)
    assert plan.count("Exchange") == 1
    assert "Sort" in plan.split("Exchange")[0] and "Sort" not in plan.split("Exchange")[1]
