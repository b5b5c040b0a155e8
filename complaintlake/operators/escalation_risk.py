"""Escalation risk of open complaints, learned from closed ones, with the main reason for each score.

The model is a class-weighted logistic regression on standardized features that
are known at intake.  Category levels stay sparse while it is fitted: they are
divided by their deviation only, and the intercept takes up the shift by their
mean, which leaves the optimum the same.  A fitted model is a few numbers per
feature, so open complaints are scored by plain column expressions.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
from pyspark import StorageLevel
from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import ElementwiseProduct, OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.linalg import Vectors
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, functions as F

from complaintlake.operators.escalation import CATEGORICAL_FEATURES, NUMERIC_FEATURES, class_weights

OPEN_STATUS = "In Progress"
# How long a complaint takes is unknown while it is open.
INTAKE_FEATURES = [name for name in NUMERIC_FEATURES if name != "resolution_time_days"]


@dataclass(frozen=True)
class Level:
    """A category level's part of the log-odds in rows that have it and in rows that don't."""

    column: str
    value: str
    present: float
    absent: float

    @property
    def feature(self) -> str:
        return f"{self.column}_{self.value}"


@dataclass(frozen=True)
class RiskModel:
    """Mean, deviation and weight of each numeric feature, the category levels, and the intercept."""

    numeric: dict[str, tuple[float, float, float]]
    levels: list[Level]
    intercept: float


def _standardized(name: str, mean: float, deviation: float) -> Column:
    """The feature in deviations from its mean; 0 where it is null or constant."""
    return F.coalesce((F.col(name) - mean) / deviation, F.lit(0.0)) if deviation else F.lit(0.0)


def fit_risk_model(closed: DataFrame, numeric: list[str] = INTAKE_FEATURES, categorical: list[str] = CATEGORICAL_FEATURES) -> RiskModel | None:
    """Learn from closed complaints; None where they are all escalated or none is.

    Null numbers count as the mean.  The alphabetically first level of a category
    is the one that the others are compared with.  Minimises the sum of balanced
    class weights times log-loss plus half the squared norm of the weights.
    """
    rows = closed.select(F.col("escalation_flag").alias("label"), *(F.col(c).cast("double") for c in numeric), *categorical)
    rows = rows.join(F.broadcast(class_weights(rows)), "label").persist(StorageLevel.MEMORY_AND_DISK)
    measures = [measure(c).alias(f"{name}_{c}") for c in numeric for name, measure in (("avg", F.avg), ("var", F.var_pop), ("count", F.count))]
    totals = rows.agg(F.count("*").alias("rows"), F.count_distinct("label").alias("labels"), *measures).first()
    if totals["labels"] < 2:
        rows.unpersist()
        return None
    # Nulls count as the mean, so they add rows but no deviation.
    scales = {c: (totals[f"avg_{c}"] or 0.0, math.sqrt((totals[f"var_{c}"] or 0.0) * totals[f"count_{c}"] / totals["rows"])) for c in numeric}
    centred = rows.select("label", "w", *categorical, *(_standardized(c, *scales[c]).alias(f"z_{c}") for c in numeric))

    places, flags = [f"i_{c}" for c in categorical], [f"f_{c}" for c in categorical]
    indexer = StringIndexer(inputCols=categorical, outputCols=places, handleInvalid="keep", stringOrderType="alphabetAsc")
    encoded = Pipeline(stages=[indexer, OneHotEncoder(inputCols=places, outputCols=flags), VectorAssembler(inputCols=flags, outputCol="flags")]).fit(centred)
    labels = [(column, value) for column, values in zip(categorical, encoded.stages[0].labelsArray) for value in values]
    vectors = encoded.transform(centred)
    shares = np.array(vectors.select(Summarizer.mean(F.col("flags")).alias("shares")).first()["shares"].toArray())
    deviations = np.sqrt(shares * (1 - shares))
    firsts = {(column, values[0]) for column, values in zip(categorical, encoded.stages[0].labelsArray) if values}
    used = np.array([label not in firsts for label in labels], dtype=bool) & (deviations > 0)
    factors = np.where(used, 1 / np.where(used, deviations, 1), 0)

    scaled = ElementwiseProduct(scalingVec=Vectors.dense(factors), inputCol="flags", outputCol="levels").transform(vectors)
    features = VectorAssembler(inputCols=[*(f"z_{c}" for c in numeric), "levels"], outputCol="features").transform(scaled)
    solver = LogisticRegression(weightCol="w", regParam=1 / totals["rows"], standardization=False, maxIter=1000, tol=1e-10)
    fitted = solver.fit(features.select("features", "label", "w"))
    rows.unpersist()
    weights = fitted.coefficients.toArray()
    effects = weights[len(numeric) :] * factors
    levels = [Level(*label, effect * (1 - share), -effect * share) for label, effect, share, own in zip(labels, effects, shares, used) if own]
    # The solver saw levels without their mean, so its intercept lacks the shift.
    intercept = fitted.intercept + float(effects @ shares)
    return RiskModel({c: (*scales[c], float(w)) for c, w in zip(numeric, weights)}, [Level(x.column, x.value, float(x.present), float(x.absent)) for x in levels], intercept)


def score_risk(complaints: DataFrame, model: RiskModel | None) -> DataFrame:
    """``complaints`` with ``probability``, and the feature that raises it most (``top_factor``, ``top_contribution``).

    A contribution is a feature's weight times its standardized value.  A level
    that training did not see counts as none of the known ones.  Without a
    model all three are null.
    """
    if model is None:
        return complaints.withColumns({"probability": F.lit(None).cast("double"), "top_factor": F.lit(None).cast("string"), "top_contribution": F.lit(None).cast("double")})
    part = lambda value, name: F.struct(value.alias("contribution"), name.alias("factor"))
    parts = [part(_standardized(c, mean, deviation) * weight, F.lit(c)) for c, (mean, deviation, weight) in model.numeric.items()]
    spark, rows, categories = complaints.sparkSession, complaints, sorted({level.column for level in model.levels})
    change = F.lit(0.0)
    for column in categories:
        own = [(x.value, x.feature, x.present, x.present - x.absent) for x in model.levels if x.column == column]
        known = spark.createDataFrame(own, f"`_v_{column}` string, `_f_{column}` string, `_p_{column}` double, `_d_{column}` double")
        rows = rows.join(F.broadcast(known), F.col(column) == F.col(f"_v_{column}"), "left")
        parts.append(F.when(F.col(f"_f_{column}").isNotNull(), part(F.col(f"_p_{column}"), F.col(f"_f_{column}"))))
        change = change + F.coalesce(f"_d_{column}", F.lit(0.0))
    # A complaint has at most one level of each category, so one of these is absent from it.
    absent = sorted(model.levels, key=lambda x: -x.absent)[: len(categories) + 1]
    has = lambda x: F.coalesce(F.col(f"_f_{x.column}") == x.feature, F.lit(False))
    parts += [F.when(~has(x), part(F.lit(x.absent), F.lit(x.feature))) for x in absent]
    log_odds = sum((_standardized(c, mean, deviation) * weight for c, (mean, deviation, weight) in model.numeric.items()), F.lit(model.intercept + sum(x.absent for x in model.levels)) + change)
    top = F.array_max(F.array_compact(F.array(*parts)))
    scored = rows.withColumns({"probability": 1 / (1 + F.exp(-log_odds)), "_top": top})
    return scored.select(*complaints.columns, "probability", F.col("_top.factor").alias("top_factor"), F.col("_top.contribution").alias("top_contribution"))


def escalation_risk_queue(clean: DataFrame) -> DataFrame:
    """Every open complaint that isn't escalated yet, with its risk and the main reason."""
    is_open = F.col("resolution_status").eqNullSafe(OPEN_STATUS)
    scored = score_risk(clean.where(is_open & (F.col("escalation_flag") == 0)), fit_risk_model(clean.where(~is_open)))
    return scored.select("complaint_id", "customer_id", "complaint_date", "agent_team", "probability", "top_factor", "top_contribution")
