import datetime as dt

import pytest

from pyspark.sql import functions as F

from complaintlake.operators.warehouse import Star, constraint_violations
from complaintlake.plans import jobs, tables
from complaintlake.plans.warehouse_load import latest_published, load_warehouse
from complaintlake.session import new_run_dir
from complaintlake.sources.feed import read_feed


def test_star_is_clean_and_fact_keeps_every_row(spark, small_dir):
    star = tables.star(spark, small_dir)
    bad = constraint_violations(star).filter(F.col("violations") > 0).collect()
    assert bad == []
    assert star.fact_complaints.count() == tables.clean(spark, small_dir).count()


def test_planted_violations_are_counted(spark, small_dir):
    star = tables.star(spark, small_dir)
    customers = star.dim_customer.withColumn(
        "customer_age", F.when(F.col("customer_id") == F.lit(star.dim_customer.first()["customer_id"]), 17).otherwise(F.col("customer_age"))
    )
    extra = star.fact_complaints.limit(1).withColumn("complaint_id", F.lit("NEW")).withColumn("product_id", F.lit(99999))
    planted = Star(customers, star.dim_product, star.dim_channel, star.dim_geography, star.dim_date,
                   star.fact_complaints.unionByName(extra))
    found = {(r[0], r[1]): r[2] for r in constraint_violations(planted).collect()}
    assert found[("dim_customer", "age_at_least_18")] == 1
    assert found[("fact_complaints", "fk_product")] == 1


def test_dim_date_fields(spark):
    df = spark.createDataFrame([("x", dt.datetime(2024, 3, 31, 12, 0))], "complaint_id string, complaint_date timestamp_ntz")
    from complaintlake.operators.warehouse import dim_date

    r = dim_date(df).first()
    assert (r["quarter"], r["month_name"], r["day_of_week"], r["day_name"], r["is_weekend"]) == (1, "March", 7, "Sunday", 1)


def test_load_is_idempotent(spark, small_dir):
    root = new_run_dir(spark, "warehouse-test")
    first = load_warehouse(spark, read_feed(spark, small_dir), root)
    second = load_warehouse(spark, read_feed(spark, small_dir), root)
    assert first.run_id == second.run_id and first.paths == second.paths
    assert latest_published(spark, root).run_id == first.run_id
    fact = first.read(spark, "fact_complaints")
    assert fact.count() == tables.clean(spark, small_dir).count()


def test_rejected_load_is_reported_and_not_published(spark):

    from complaintlake.plans.warehouse_load import ConstraintViolation

    t0 = dt.datetime(2024, 1, 1, 9, 0)
    root = new_run_dir(spark, "warehouse-reject-test")
    feed_dir = new_run_dir(spark, "feed-with-minor")
    from tests.helpers import BASE
    from complaintlake.sources.schemas import FEED_SCHEMA

    row = {**BASE, "complaint_date": t0.strftime("%Y-%m-%d %H:%M:%S"), "customer_segment": None}
    values = [tuple(row.get(f.name) for f in FEED_SCHEMA.fields[:-2]) + (t0, 1)]
    spark.createDataFrame(values, FEED_SCHEMA).write.parquet(feed_dir)
    feed = spark.read.schema(FEED_SCHEMA).parquet(feed_dir)
    run = load_warehouse(spark, feed, root)
    assert run.published is False and "segment_not_null=1" in run.violations
    assert latest_published(spark, root) is None
    with pytest.raises(ConstraintViolation):
        load_warehouse(spark, feed, root, strict=True)


def _made_up_feed(spark, complaint_id, age=40):
    """A delivered feed of one made-up complaint."""
    from complaintlake.sources.schemas import FEED_SCHEMA
    from tests.helpers import BASE

    path = new_run_dir(spark, "one-row-feed")
    row = {**BASE, "complaint_id": complaint_id, "complaint_date": "2024-01-01 09:00:00", "customer_age": age}
    values = [tuple(row.get(f.name) for f in FEED_SCHEMA.fields[:-2]) + (dt.datetime(2024, 1, 2), 1)]
    spark.createDataFrame(values, FEED_SCHEMA).write.parquet(path)
    return spark.read.schema(FEED_SCHEMA).parquet(path)


def test_latest_load_is_the_input_loaded_last(spark):
    root = new_run_dir(spark, "warehouse-order-test")
    a, b = _made_up_feed(spark, "A"), _made_up_feed(spark, "B")
    runs = [load_warehouse(spark, feed, root).run_id for feed in (a, b, a)]
    assert runs[0] == runs[2] != runs[1]
    assert latest_published(spark, root).run_id == runs[0]


def test_load_succeeds_after_interrupted_attempts(spark, monkeypatch):

    from complaintlake.plans import warehouse_load

    root, feed = new_run_dir(spark, "warehouse-retry-test"), _made_up_feed(spark, "A")

    def stop(*args):
        raise RuntimeError("interrupted")

    with monkeypatch.context() as patch:
        patch.setattr(warehouse_load, "build_star", stop)
        for _ in range(3):
            with pytest.raises(RuntimeError, match="interrupted"):
                load_warehouse(spark, feed, root)
    assert load_warehouse(spark, feed, root).read(spark, "fact_complaints").count() == 1


def test_fingerprint_follows_the_load_version(spark):
    from complaintlake.plans.warehouse_load import input_fingerprint

    feed = _made_up_feed(spark, "A")
    assert input_fingerprint(spark, feed) == input_fingerprint(spark, feed)
    assert input_fingerprint(spark, feed, version=1) != input_fingerprint(spark, feed, version=2)


def test_impossible_customer_values_are_set_aside(spark):
    root = new_run_dir(spark, "warehouse-quarantine-test")
    young, adult = (load_warehouse(spark, _made_up_feed(spark, name, age), root) for name, age in (("A", 17), ("B", 18)))
    assert young.published and adult.published
    assert [tuple(r) for r in young.read(spark, "customer_quarantine").collect()] == [("C1", "customer_age", 17)]
    assert adult.read(spark, "customer_quarantine").count() == 0
    assert young.star(spark).dim_customer.first()["customer_age"] is None
    assert young.delivered_star(spark).dim_customer.first()["customer_age"] == 17
    assert young.delivered_star(spark).dim_customer.columns == adult.star(spark).dim_customer.columns


def test_views_stay_with_one_load(spark):
    root = new_run_dir(spark, "warehouse-views-test")
    load_warehouse(spark, _made_up_feed(spark, "A"), root).create_views(spark)
    shown = lambda: spark.sql("SELECT complaint_id, region_name, channel_name, product_name, customer_age, year FROM fact_complaints JOIN dim_geography USING (geography_id) JOIN dim_channel USING (channel_id) JOIN dim_product USING (product_id) JOIN dim_customer USING (customer_id) JOIN dim_date ON full_date = date(complaint_date)").collect()
    later = load_warehouse(spark, _made_up_feed(spark, "B"), root)
    assert [tuple(r) for r in shown()] == [("A", "West", "Mobile App", "Credit Card", 40, 2024)]
    later.create_views(spark)
    assert [r["complaint_id"] for r in shown()] == ["B"]


def test_summary_cube(spark, small_dir):
    """Every subtotal against a plain count over the clean complaints."""
    from itertools import product

    customers = {r["customer_id"]: r["customer_segment"] for r in jobs.dim_customer(spark, small_dir).collect()}
    groups = {}
    for r in jobs.clean_complaints(spark, small_dir).collect():
        values = (f"{r['complaint_date']:%Y-%m}", r["product"], r["complaint_channel"], r["geography"], customers[r["customer_id"]])
        for kept in product((True, False), repeat=5):
            groups.setdefault(tuple(v if keep else None for v, keep in zip(values, kept)), []).append(r)
    found = {tuple(r)[:5]: tuple(r)[5:] for r in jobs.warehouse_summary_cube(spark, small_dir).collect()}
    assert found.keys() == groups.keys()
    for key, rows in groups.items():
        days = [r["resolution_time_days"] for r in rows if r["resolution_time_days"] is not None]
        own = (len(rows), len({r["customer_id"] for r in rows}), sum(r["escalation_flag"] for r in rows), sum(r["sla_breach_flag"] for r in rows))
        assert found[key][:4] == own
        assert found[key][4] == (pytest.approx(sum(days) / len(days)) if days else None)


def test_summary_cube_multiplies_sums_only(spark, small_dir):
    """No complaint or customer row is copied for each of the cube's 32 subsets before it is counted."""
    plan = jobs.warehouse_summary_cube(spark, small_dir)._jdf.queryExecution().optimizedPlan().toString()
    grouped = [line for line in plan.splitlines() if "Aggregate [" in line and "spark_grouping_id" in line]
    assert grouped and not any("customer_id" in line for line in grouped)
