"""Distribution tails evaluated inside the JVM with Apache Commons Math (bundled with Spark).

``reflect`` calls a static method per row; the operators apply these only to
their final aggregated row, so the plans stay lazy and no value leaves Spark.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_BETA = "org.apache.commons.math3.special.Beta"
_GAMMA = "org.apache.commons.math3.special.Gamma"
_ERF = "org.apache.commons.math3.special.Erf"


def _reflect(cls: str, method: str, *args: Column) -> Column:
    return F.reflect(F.lit(cls), F.lit(method), *[a.cast("double") for a in args]).cast("double")


def regularized_beta(x: Column, a: Column, b: Column) -> Column:
    return _reflect(_BETA, "regularizedBeta", x, a, b)


def f_upper_tail(f: Column, d1: Column, d2: Column) -> Column:
    """P(F(d1, d2) > f)."""
    return regularized_beta(d2 / (d2 + d1 * f), d2 / 2.0, d1 / 2.0)


def chi_square_upper_tail(x: Column, dof: Column) -> Column:
    """P(chi2(dof) > x)."""
    return _reflect(_GAMMA, "regularizedGammaQ", dof / 2.0, x / 2.0)


def normal_two_sided(z: Column) -> Column:
    """P(|N(0, 1)| > |z|) = erfc(|z| / sqrt(2))."""
    return _reflect(_ERF, "erfc", F.abs(z) / F.lit(2.0**0.5))


def t_quantile(prob: float, dof: Column, iterations: int = 80) -> Column:
    """Quantile of Student's t at ``prob`` (> 0.5) for ``dof`` degrees of freedom.

    Bisection on the upper tail 0.5 * I(dof / (dof + t^2); dof / 2, 1/2),
    run as an array ``aggregate`` so it stays one expression on the row.
    """
    tail = 1.0 - prob
    d = dof.cast("double")

    def step(acc, _i):
        mid = (acc["lo"] + acc["hi"]) / 2.0
        upper = regularized_beta(d / (d + mid * mid), d / 2.0, F.lit(0.5)) * 0.5
        go_right = upper > F.lit(tail)
        return F.struct(
            F.when(go_right, mid).otherwise(acc["lo"]).alias("lo"),
            F.when(go_right, acc["hi"]).otherwise(mid).alias("hi"),
        )

    start = F.struct(F.lit(0.0).alias("lo"), F.lit(1.0e4).alias("hi"))
    found = F.aggregate(F.sequence(F.lit(1), F.lit(iterations)), start, step)
    return F.when(d > 0, (found["lo"] + found["hi"]) / 2.0)
