import datetime as dt

import pytest
from pyspark.sql import functions as F

from complaintlake.functions.distributions import t_quantile
from complaintlake.operators import statistics


def test_anova_closed_form(spark):
    rows = [(g, float(v)) for g, vals in {"A": [1, 2, 3], "B": [2, 3, 4], "C": [3, 4, 5]}.items() for v in vals]
    df = spark.createDataFrame(rows, "complaint_channel string, resolution_time_days double")
    r = statistics.anova(df).first()
    assert r["f_statistic"] == 3.0
    assert r["p_value"] == pytest.approx(0.125, abs=1e-9)
    assert (r["df_between"], r["df_within"]) == (2, 6)
    assert r["is_significant"] is False


def test_anova_single_group_is_null(spark):
    df = spark.createDataFrame([("A", 1.0), ("A", 2.0)], "complaint_channel string, resolution_time_days double")
    r = statistics.anova(df).first()
    assert r["f_statistic"] is None and r["p_value"] is None


def test_chi_square_with_yates(spark):
    rows = [("i1", 0)] * 20 + [("i1", 1)] * 10 + [("i2", 0)] * 10 + [("i2", 1)] * 20
    df = spark.createDataFrame(rows, "issue string, escalation_flag int")
    table = statistics.contingency(df)
    assert table.count() == 4
    r = statistics.chi_square(table).first()
    assert r["statistic"] == 5.4
    assert r["degrees_of_freedom"] == 1
    assert r["p_value"] == pytest.approx(0.020137, abs=1e-6)


def test_contingency_fills_empty_cells(spark):
    df = spark.createDataFrame([("a", 0), ("a", 1), ("b", 0)], "issue string, escalation_flag int")
    cells = {(r[0], r[1]): r[2] for r in statistics.contingency(df).collect()}
    assert cells == {("a", 0): 1, ("a", 1): 1, ("b", 0): 1, ("b", 1): 0}


def test_correlation_constant_column_is_null(spark):
    df = spark.createDataFrame([(1.0, 5.0), (2.0, 5.0), (3.0, 5.0)], "x double, y double")
    cells = {(r[0], r[1]): r[2] for r in statistics.correlation_matrix(df, ["x", "y"]).collect()}
    assert cells[("x", "x")] == 1.0
    assert cells[("x", "y")] is None and cells[("y", "x")] is None and cells[("y", "y")] is None


def test_correlation_matches_pearson(spark):
    import numpy as np

    rng = np.random.default_rng(3)
    x = rng.normal(size=200)
    y = 0.5 * x + rng.normal(size=200)
    df = spark.createDataFrame([(float(a), float(b)) for a, b in zip(x, y)], "x double, y double")
    cells = {(r[0], r[1]): r[2] for r in statistics.correlation_matrix(df, ["x", "y"]).collect()}
    assert cells[("x", "y")] == pytest.approx(round(float(np.corrcoef(x, y)[0, 1]), 4), abs=1e-12)
    assert len(cells) == 4


def test_t_quantile(spark):
    df = spark.createDataFrame([(10,), (1000,)], "n int")
    got = [r[0] for r in df.select(t_quantile(0.975, F.col("n") - 1)).collect()]
    assert got[0] == pytest.approx(2.262157, abs=1e-6)
    assert got[1] == pytest.approx(1.962341, abs=1e-6)


def test_mean_and_proportion_intervals(spark):
    df = spark.createDataFrame([(float(v), v % 2) for v in [1, 2, 3, 4, 5]], "satisfaction_score double, escalation_flag int")
    m = statistics.mean_interval(df).first()
    assert m["mean"] == 3.0
    assert m["ci_low"] == pytest.approx(1.037, abs=1e-9) and m["ci_high"] == pytest.approx(4.963, abs=1e-9)
    p = statistics.proportion_interval(df).first()
    assert (p["n"], p["rate_pct"], p["ci_low_pct"], p["ci_high_pct"]) == (5, 60.0, 17.06, 102.94)


def test_correlation_pair_without_complete_rows_is_present_and_null(spark):
    df = spark.createDataFrame([(None, 1.0), (None, 2.0), (None, 4.0)], "x double, y double")
    cells = {(r[0], r[1]): r[2] for r in statistics.correlation_matrix(df, ["x", "y"]).collect()}
    assert len(cells) == 4
    assert cells[("x", "y")] is None and cells[("x", "x")] is None and cells[("y", "y")] == 1.0
