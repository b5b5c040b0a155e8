"""Risk scores and the logistic model against Newton's method in numpy."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from complaintlake.operators.escalation_risk import escalation_risk_queue, fit_risk_model, score_risk
from complaintlake.plans import tables


def _solve(features, labels):
    """Intercept and weights at the optimum of the balanced, L2-penalised log-loss."""
    rows = np.column_stack([np.ones(len(features)), features])
    balance = np.where(labels == 1, len(labels) / (2 * labels.sum()), len(labels) / (2 * (1 - labels).sum()))
    penalty = np.diag([0.0] + [1.0] * features.shape[1])
    weights = np.zeros(rows.shape[1])
    for _ in range(50):
        chance = 1 / (1 + np.exp(-rows @ weights))
        slope = rows.T @ (balance * (chance - labels)) + penalty @ weights
        curve = (rows * (balance * chance * (1 - chance))[:, None]).T @ rows + penalty
        weights -= np.linalg.solve(curve, slope)
    return weights


def _scaled(values, train):
    deviation = values[train].std(axis=0)
    return np.where(deviation > 0, (values - values[train].mean(axis=0)) / np.where(deviation > 0, deviation, 1), 0)


def test_many_levels_and_rows_without_a_model(spark):
    rows = spark.range(20_000).select(
        (F.col("id") % 7 == 0).cast("int").alias("escalation_flag"), F.when(F.col("id") % 5 > 0, F.col("id") % 3).alias("age"),
        F.concat(F.lit("p"), F.col("id") % 10_000).alias("product"))
    model = fit_risk_model(rows, ["age"], ["product"])
    assert len(model.levels) == 9_999
    scored = score_risk(rows.limit(50).unionByName(spark.createDataFrame([(0, None, "new")], rows.schema)), model)
    assert scored.where("probability > 0 AND probability < 1 AND top_factor IS NOT NULL").count() == 51
    assert fit_risk_model(rows.where("escalation_flag = 0"), ["age"], ["product"]) is None
    assert score_risk(rows, None).where("probability IS NULL").count() == 20_000
