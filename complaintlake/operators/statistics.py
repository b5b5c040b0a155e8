"""Hypothesis tests and intervals over the clean complaint table.

Each test reduces the table to a few sufficient statistics on Spark (group
counts, means, variances, co-moments); only the last arithmetic and the
distribution tail run on the aggregated rows, whose number is bounded by the
category domains involved.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from complaintlake.operators.explore import value_grid
from complaintlake.functions.distributions import chi_square_upper_tail, f_upper_tail, t_quantile
from complaintlake.functions.numeric import round_half_away

SIGNIFICANCE = 0.05

CORRELATION_VARIABLES = [
    "monthly_spend", "account_tenure_months", "transaction_frequency", "resolution_time_days",
    "satisfaction_score", "escalation_flag", "repeat_complaint_flag",
]


def anova(clean: DataFrame, value: str = "resolution_time_days", group: str = "complaint_channel") -> DataFrame:
    """One-way ANOVA of ``value`` across non-null ``group`` values; F to 4 places, F-distribution p-value."""
    rows = clean.filter(F.col(value).isNotNull() & F.col(group).isNotNull())
    groups = rows.groupBy(group).agg(
        F.count(F.lit(1)).alias("n"), F.avg(value).alias("m"), F.var_pop(value).alias("v")
    )
    everything = Window.partitionBy()
    grand_mean = F.sum(F.col("n") * F.col("m")).over(everything) / F.sum("n").over(everything)
    ss = groups.withColumn("_gm", grand_mean).agg(
        F.count(F.lit(1)).alias("k"),
        F.sum("n").alias("n_total"),
        F.sum(F.col("n") * (F.col("m") - F.col("_gm")) ** 2).alias("ssb"),
        F.sum(F.col("n") * F.col("v")).alias("ssw"),
    )
    k = F.col("k")
    n = F.col("n_total")
    valid = (k >= 2) & (F.col("ssw") > 0) & (n > k)
    f_stat = F.when(valid, (F.col("ssb") / (k - 1)) / (F.col("ssw") / (n - k)))
    p = F.when(valid, f_upper_tail(f_stat, (k - 1).cast("double"), (n - k).cast("double")))
    return ss.select(
        round_half_away(f_stat, 4).alias("f_statistic"),
        p.alias("p_value"),
        (p < SIGNIFICANCE).alias("is_significant"),
        (k - 1).cast("int").alias("df_between"),
        (n - k).cast("long").alias("df_within"),
    )


def contingency(clean: DataFrame, row: str = "issue", col: str = "escalation_flag") -> DataFrame:
    """Counts over the cross product of distinct non-null ``row`` values and distinct ``col`` values, zero cells included."""
    grid = value_grid(clean.filter(F.col(row).isNotNull()), row, col, F.count(F.lit(1)))
    return grid.select(row, col, F.coalesce("_value", F.lit(0)).cast("long").alias("complaints"))


def chi_square(table: DataFrame, row: str = "issue", col: str = "escalation_flag", value: str = "complaints") -> DataFrame:
    """Chi-square independence test on a long contingency table; Yates' correction at one degree of freedom."""
    everything = Window.partitionBy()
    t = (
        table.withColumn("_rt", F.sum(value).over(Window.partitionBy(row)))
        .withColumn("_ct", F.sum(value).over(Window.partitionBy(col)))
        .withColumn("_n", F.sum(value).over(everything))
        .withColumn("_r", F.size(F.collect_set(row).over(everything)))
        .withColumn("_c", F.size(F.collect_set(F.coalesce(F.col(col).cast("string"), F.lit("\u0000"))).over(everything)))
    )
    t = t.withColumn("_e", F.col("_rt") * F.col("_ct") / F.col("_n")).withColumn(
        "_dof", (F.col("_r") - 1) * (F.col("_c") - 1)
    )
    diff = F.abs(F.col(value) - F.col("_e"))
    diff = F.when(F.col("_dof") == 1, F.greatest(diff - 0.5, F.lit(0.0))).otherwise(diff)
    stats = t.agg(
        F.sum(F.try_divide(diff * diff, F.col("_e"))).alias("_stat"),
        F.first("_dof").alias("_dof"),
    )
    p = chi_square_upper_tail(F.col("_stat"), F.col("_dof"))
    return stats.select(
        round_half_away("_stat", 4).alias("statistic"),
        p.alias("p_value"),
        F.col("_dof").cast("int").alias("degrees_of_freedom"),
        (p < SIGNIFICANCE).alias("is_significant"),
    )


def correlation_matrix(clean: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Pearson r (4 places) for every ordered pair over rows where both are non-null, in long form.

    Each row is unpivoted into one (x, y) pair per unordered variable pair;
    grouping by the pair computes the co-moments with a handful of
    aggregates that combine map-side.  A pair with zero variance or fewer
    than two rows is null; the diagonal is 1.0 unless null.
    """
    cols = columns or CORRELATION_VARIABLES
    pairs = [
        F.struct(F.lit(x).alias("var_x"), F.lit(y).alias("var_y"),
                 F.col(x).cast("double").alias("x"), F.col(y).cast("double").alias("y"))
        for i, x in enumerate(cols) for y in cols[i:]
    ]
    long = clean.select(F.explode(F.array(*pairs)).alias("p")).select("p.*").filter(
        F.col("x").isNotNull() & F.col("y").isNotNull()
    )
    moments = long.groupBy("var_x", "var_y").agg(
        F.count(F.lit(1)).alias("n"),
        F.regr_sxy("y", "x").alias("sxy"),
        F.regr_sxx("y", "x").alias("sxx"),
        F.regr_syy("y", "x").alias("syy"),
    )
    ok = (F.col("n") >= 2) & (F.col("sxx") > 0) & (F.col("syy") > 0)
    r = F.least(F.greatest(F.col("sxy") / F.sqrt(F.col("sxx") * F.col("syy")), F.lit(-1.0)), F.lit(1.0))
    value = F.when(F.col("var_x") == F.col("var_y"), F.lit(1.0)).otherwise(r)
    upper = moments.select("var_x", "var_y", round_half_away(F.when(ok, value), 4).alias("correlation"))
    lower = upper.filter(F.col("var_x") != F.col("var_y")).select(
        F.col("var_y").alias("var_x"), F.col("var_x").alias("var_y"), "correlation"
    )
    # Every ordered pair appears, also one without a row where both values are present.
    grid = clean.sparkSession.createDataFrame([(x, y) for x in cols for y in cols], "var_x string, var_y string")
    return grid.join(upper.unionByName(lower), ["var_x", "var_y"], "left")


def mean_interval(clean: DataFrame, column: str = "satisfaction_score", level: float = 0.95) -> DataFrame:
    """Mean with its t interval mean +- t((1+level)/2, n-1) s / sqrt(n); 3 places; null interval when n < 2."""
    s = clean.agg(
        F.count(column).alias("n"), F.avg(column).alias("_m"), F.stddev_samp(column).alias("_s")
    )
    t = t_quantile((1 + level) / 2, F.col("n") - 1)
    half = F.when(F.col("n") >= 2, t * F.col("_s") / F.sqrt(F.col("n")))
    return s.select(
        "n",
        round_half_away("_m", 3).alias("mean"),
        round_half_away(F.col("_m") - half, 3).alias("ci_low"),
        round_half_away(F.col("_m") + half, 3).alias("ci_high"),
    )


def proportion_interval(clean: DataFrame, flag: str = "escalation_flag", z: float = 1.96) -> DataFrame:
    """Rate in percent with its Wald interval, not clipped; 2 places."""
    s = clean.agg(F.count(F.lit(1)).alias("n"), F.avg(flag).alias("_p"))
    half = F.lit(z) * F.sqrt(F.col("_p") * (1 - F.col("_p")) / F.col("n"))
    return s.select(
        "n",
        round_half_away(F.col("_p") * 100, 2).alias("rate_pct"),
        round_half_away((F.col("_p") - half) * 100, 2).alias("ci_low_pct"),
        round_half_away((F.col("_p") + half) * 100, 2).alias("ci_high_pct"),
    )
