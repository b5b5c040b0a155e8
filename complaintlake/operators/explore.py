"""Dashboard datasets over the clean complaint table.

These are the numbers behind the dashboard's cards and charts: headline KPIs,
per-product and per-channel summaries, filter domains, saved-selection
filtering, calendar-complete series, frequency tables, the team by channel
matrix, box-plot statistics, SLA breakdowns and daily spikes.  Null group keys
are left out, as the dashboard does.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from complaintlake.functions.numeric import pct, round_half_away
from complaintlake.operators.cleaning import SEVERITY_LEVELS
from complaintlake.operators.selection_counts import distinct_customers, exact_medians
from complaintlake.session import shared_dir


def r2(c: Column | str) -> Column:
    return round_half_away(c, 2)


def _headline_aggregates(prefix_names: dict[str, str]) -> list[Column]:
    """count, distinct customers, escalation %, mean and median duration, breach %, score, repeat %."""
    exprs = {
        "count": F.count(F.lit(1)),
        "customers": F.count_distinct("customer_id"),
        "escalation": r2(F.avg("escalation_flag") * 100),
        "avg_res": r2(F.avg("resolution_time_days")),
        "median_res": r2(F.median("resolution_time_days")),
        "breach": r2(F.avg("sla_breach_flag") * 100),
        "score": r2(F.avg("satisfaction_score")),
        "repeat": r2(F.avg("repeat_complaint_flag") * 100),
    }
    return [exprs[k].alias(v) for k, v in prefix_names.items()]


KPI_NAMES = {
    "count": "total_complaints",
    "customers": "unique_customers",
    "escalation": "escalation_rate_pct",
    "avg_res": "avg_resolution_days",
    "median_res": "median_resolution_days",
    "breach": "sla_breach_rate_pct",
    "score": "avg_satisfaction",
    "repeat": "repeat_rate_pct",
}


def kpi_summary(clean: DataFrame) -> DataFrame:
    """One row of headline KPIs over the whole clean table, 2 places."""
    return clean.agg(*_headline_aggregates(KPI_NAMES))


def product_summary(clean: DataFrame) -> DataFrame:
    """Per non-null product: complaints, escalations, mean duration, mean score, escalation %; unrounded."""
    return (
        clean.filter(F.col("product").isNotNull())
        .groupBy("product")
        .agg(
            F.count(F.lit(1)).alias("complaints"),
            F.sum("escalation_flag").cast("long").alias("escalations"),
            F.avg("resolution_time_days").alias("avg_resolution_days"),
            F.avg("satisfaction_score").alias("avg_satisfaction"),
        )
        .withColumn("escalation_rate_pct", pct(F.col("escalations"), F.col("complaints")))
    )


def channel_summary(clean: DataFrame) -> DataFrame:
    """Per non-null cleaned channel: complaints, escalations, mean duration, escalation %; unrounded."""
    return (
        clean.filter(F.col("complaint_channel").isNotNull())
        .groupBy("complaint_channel")
        .agg(
            F.count(F.lit(1)).alias("complaints"),
            F.sum("escalation_flag").cast("long").alias("escalations"),
            F.avg("resolution_time_days").alias("avg_resolution_days"),
        )
        .withColumn("escalation_rate_pct", pct(F.col("escalations"), F.col("complaints")))
    )


def filter_domains(clean: DataFrame) -> DataFrame:
    """(domain, value) rows: distinct products, channels and segments, first and last day, the severities."""
    members = clean.select(
        F.explode(
            F.array(
                F.struct(F.lit("product").alias("domain"), F.col("product").alias("value")),
                F.struct(F.lit("channel").alias("domain"), F.col("complaint_channel").alias("value")),
                F.struct(F.lit("segment").alias("domain"), F.col("customer_segment").alias("value")),
            )
        ).alias("m")
    ).select("m.*").filter(F.col("value").isNotNull()).distinct()
    days = clean.agg(
        F.date_format(F.min("complaint_date"), "yyyy-MM-dd").alias("first_day"),
        F.date_format(F.max("complaint_date"), "yyyy-MM-dd").alias("last_day"),
    ).selectExpr("stack(2, 'first_day', first_day, 'last_day', last_day) as (domain, value)").filter(
        F.col("value").isNotNull()
    )
    severities = clean.sparkSession.createDataFrame([("severity", s) for s in SEVERITY_LEVELS], "domain string, value string")
    return members.unionByName(days).unionByName(severities)


# What a saved selection looks at besides the day, with the list that each column is compared to.
SELECTABLE = {"product": "products", "complaint_channel": "channels", "customer_segment": "segments", "severity_level": "severities"}


def selections_by_day(clean: DataFrame, selections: DataFrame) -> DataFrame:
    """``_day``, the four selectable categories and ``_selections``: the ids that select complaints of that day and kind.

    Selections are compared with the few kinds of complaint (combinations of the
    four categories), not with complaints, and never spelled out day by day: each
    kind keeps a list of its selections with their dates, which every day filters.
    A null end date selects only the start day; an empty list selects nothing.
    """
    days = clean.select(F.to_date("complaint_date").alias("_day"), *SELECTABLE).distinct()
    kinds = clean.select(*SELECTABLE).distinct()
    listed = [F.array_contains(values, F.col(c)) for c, values in SELECTABLE.items() if c != "product"]
    wanted = selections.select("*", F.explode(F.array_distinct("products")).alias("_product"))
    wanted = wanted.join(F.broadcast(kinds), F.col("_product") == F.col("product")).filter(listed[0] & listed[1] & listed[2])
    span = F.struct(F.col("start_date").alias("first"), F.coalesce("end_date", "start_date").alias("last"), "selection_id")
    wanted = wanted.groupBy(*SELECTABLE).agg(F.collect_list(span).alias("_spans"))
    on_day = F.filter("_spans", lambda s: F.col("_day").between(s["first"], s["last"]))
    # Few rows with long lists look small when compressed; they aren't sent to every task either.
    return days.join(wanted.hint("merge"), list(SELECTABLE)).select("_day", *SELECTABLE, F.transform(on_day, lambda s: s["selection_id"]).alias("_selections"))


def matched_rows(clean: DataFrame, selections: DataFrame) -> DataFrame:
    """Clean complaints with the ``selection_id`` of every saved selection that selects them."""
    rows = clean.withColumn("_day", F.to_date("complaint_date"))
    # The lists outgrow what their plan expects, so they aren't sent to every task.
    joined = rows.join(selections_by_day(clean, selections).hint("merge"), ["_day", *SELECTABLE])
    return joined.select(*clean.columns, F.explode("_selections").alias("selection_id"))


def selection_matches(clean: DataFrame, selections: DataFrame) -> DataFrame:
    """(selection_id, complaint_id) for every clean complaint a saved selection selects."""
    rows = clean.select("complaint_id", "complaint_date", *SELECTABLE)
    return matched_rows(rows, selections).select("selection_id", "complaint_id")


def _numbered_selections(kinds: DataFrame, selections: DataFrame) -> DataFrame:
    """``selection_id``, its ``first`` and ``last`` day as numbers and the numbers of the ``kinds`` of complaint that it selects."""
    listed = [F.array_contains(values, F.col(c)) for c, values in SELECTABLE.items()]
    wanted = selections.join(F.broadcast(kinds), listed[0] & listed[1] & listed[2] & listed[3])
    days = [F.unix_date("start_date").alias("first"), F.unix_date(F.coalesce("end_date", "start_date")).alias("last")]
    return wanted.groupBy("selection_id", *days).agg(F.collect_list("kind").alias("kinds"))


def selection_kpis(clean: DataFrame, selections: DataFrame) -> DataFrame:
    """Headline KPIs per saved selection; a selection with no match reports 0 and 0.0.

    Complaints are summed per day and kind before selections are matched with
    them; distinct customers and medians, which have no such sums, are found by
    ``selection_counts``.
    """
    shared_dir(clean.sparkSession)
    rows = clean.withColumn("complaint_date", F.to_date("complaint_date"))
    kinds = clean.select(*SELECTABLE).distinct().dropna()
    kinds = kinds.withColumn("kind", F.row_number().over(Window.orderBy(*SELECTABLE))).checkpoint()
    numbered = _numbered_selections(kinds, selections).checkpoint()
    complaints = rows.join(F.broadcast(kinds), list(SELECTABLE)).withColumn("day", F.unix_date("complaint_date"))
    customers = distinct_customers(complaints.select("customer_id", "day", "kind"), numbered, kinds.count())
    medians = exact_medians(complaints.select(F.col("resolution_time_days").alias("value"), "day", "kind"), numbered, kinds.count())

    means = {"escalation_pct": "escalation_flag", "avg_resolution_days": "resolution_time_days", "sla_breach_pct": "sla_breach_flag",
             "avg_satisfaction": "satisfaction_score", "repeat_pct": "repeat_complaint_flag"}
    sums = [F.sum(c).alias(f"sum_{c}") for c in means.values()] + [F.count(c).alias(f"n_{c}") for c in means.values()]
    cells = rows.groupBy("complaint_date", *SELECTABLE).agg(F.count(F.lit(1)).alias("complaints"), *sums)
    mean = {name: F.try_divide(F.sum(f"sum_{c}"), F.sum(f"n_{c}")) * (100 if name.endswith("_pct") else 1) for name, c in means.items()}
    totals = matched_rows(cells, selections).groupBy("selection_id").agg(F.sum("complaints").alias("complaints"), *(r2(m).alias(name) for name, m in mean.items()))

    out = selections.select("selection_id")
    for figures in (totals, customers, medians.select("selection_id", r2("median").alias("median_resolution_days"))):
        out = out.join(figures, "selection_id", "left")
    rates = ["escalation_pct", "avg_resolution_days", "median_resolution_days", "sla_breach_pct", "avg_satisfaction", "repeat_pct"]
    return out.select(
        "selection_id",
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ("complaints", "customers")],
        *[F.coalesce(F.col(c), F.lit(0.0)).alias(c) for c in rates],
    )


def monthly_series(clean: DataFrame) -> DataFrame:
    """Calendar-complete months from the first to the last complaint; empty months have 0 and null rate."""
    months = clean.groupBy(F.trunc("complaint_date", "month").alias("_month")).agg(
        F.count(F.lit(1)).alias("complaints"), (F.avg("escalation_flag") * 100).alias("escalation_rate_pct")
    )
    calendar = months.agg(F.min("_month").alias("lo"), F.max("_month").alias("hi")).select(
        F.explode(F.sequence("lo", "hi", F.expr("interval 1 month"))).alias("_month")
    )
    return (
        calendar.join(months, "_month", "left")
        .select(
            F.last_day("_month").alias("month_end"),
            F.coalesce("complaints", F.lit(0)).cast("long").alias("complaints"),
            "escalation_rate_pct",
        )
        .orderBy("month_end")
    )


def value_counts(clean: DataFrame) -> DataFrame:
    """Frequency and share (2 places) of each product, cleaned channel and severity; nulls left out."""
    dims = {"product": "product", "channel": "complaint_channel", "severity": "severity_level"}
    long = clean.select(
        F.explode(
            F.array(*[F.struct(F.lit(d).alias("dimension"), F.col(c).alias("value")) for d, c in dims.items()])
        ).alias("d")
    ).select("d.*").filter(F.col("value").isNotNull())
    counts = long.groupBy("dimension", "value").agg(F.count(F.lit(1)).alias("complaints"))
    total = F.sum("complaints").over(Window.partitionBy("dimension"))
    return counts.withColumn("share_pct", r2(pct(F.col("complaints"), total))).orderBy(
        "dimension", F.desc("complaints"), "value"
    )


def value_grid(rows: DataFrame, across: str, down: str, value: Column) -> DataFrame:
    """``value`` for each pair of distinct ``across`` and ``down`` values; null where no row has the pair.

    The distinct values of ``down`` travel as one row, so any text may be a value.
    """
    cells = rows.groupBy(across, down).agg(value.alias("_value"))
    margin = cells.agg(F.collect_set(F.struct(down)).alias("_down"))
    grid = cells.select(across).distinct().join(F.broadcast(margin)).select(across, F.explode("_down").alias("_d")).select(across, f"_d.{down}")
    same = grid[across].eqNullSafe(cells[across]) & grid[down].eqNullSafe(cells[down])
    return grid.join(cells, same, "left").select(grid[across], grid[down], "_value")


def team_channel_pivot(clean: DataFrame) -> DataFrame:
    """Team by channel matrix of mean resolution days in long form; absent cells are 0.0."""
    rows = clean.filter(F.col("agent_team").isNotNull() & F.col("complaint_channel").isNotNull())
    grid = value_grid(rows, "agent_team", "complaint_channel", F.avg("resolution_time_days"))
    return grid.select("agent_team", "complaint_channel", F.coalesce("_value", F.lit(0.0)).alias("avg_resolution_days"))


def resolution_spread(clean: DataFrame) -> DataFrame:
    """Box-plot statistics of resolution days per product (linear-interpolated quartiles, 1.5 IQR whiskers)."""
    values = clean.filter(F.col("product").isNotNull() & F.col("resolution_time_days").isNotNull()).select(
        "product", F.col("resolution_time_days").alias("v")
    )
    quartiles = values.groupBy("product").agg(
        F.count(F.lit(1)).alias("n"), F.percentile("v", [0.25, 0.5, 0.75]).alias("_q")
    ).select(
        F.col("product").alias("_product"),
        "n",
        F.col("_q")[0].alias("q1"),
        F.col("_q")[1].alias("median"),
        F.col("_q")[2].alias("q3"),
    ).withColumn("iqr", F.col("q3") - F.col("q1"))
    lo = F.col("q1") - F.lit(1.5) * F.col("iqr")
    hi = F.col("q3") + F.lit(1.5) * F.col("iqr")
    fenced = values.join(quartiles, values["product"] == quartiles["_product"])
    whiskers = fenced.groupBy("product").agg(
        F.min(F.when(F.col("v") >= lo, F.col("v"))).alias("lower_whisker"),
        F.max(F.when(F.col("v") <= hi, F.col("v"))).alias("upper_whisker"),
        F.count_if((F.col("v") < lo) | (F.col("v") > hi)).alias("outliers"),
    )
    return quartiles.join(whiskers, quartiles["_product"] == whiskers["product"]).select(
        "product", "n", "q1", "median", "q3", "lower_whisker", "upper_whisker", "outliers"
    )


def sla_breakdown(clean: DataFrame) -> DataFrame:
    """Handled, breaches and breach % (2 places) per non-null product and team."""
    return (
        clean.filter(F.col("product").isNotNull() & F.col("agent_team").isNotNull())
        .groupBy("product", "agent_team")
        .agg(F.count(F.lit(1)).alias("handled"), F.sum("sla_breach_flag").cast("long").alias("breaches"))
        .withColumn("breach_pct", r2(pct(F.col("breaches"), F.col("handled"))))
    )


def daily_counts_filled(clean: DataFrame) -> DataFrame:
    """Complaints per calendar day from the first complaint day to the last, 0 on empty days."""
    daily = clean.groupBy(F.to_date("complaint_date").alias("day")).agg(F.count(F.lit(1)).alias("complaints"))
    calendar = daily.agg(F.min("day").alias("lo"), F.max("day").alias("hi")).select(
        F.explode(F.sequence("lo", "hi")).alias("day")
    )
    return calendar.join(daily, "day", "left").select(
        "day", F.coalesce("complaints", F.lit(0)).cast("long").alias("complaints")
    )


def daily_spikes(clean: DataFrame, window_days: int = 14, z_threshold: float = 2.0) -> DataFrame:
    """Trailing ``window_days`` mean and sample deviation of gap-filled daily counts; flags z >= threshold.

    The window runs over one row per calendar day.  The first day's deviation
    is 1.0; a zero deviation gives a null z-score and no flag.
    """
    w = Window.orderBy("day").rowsBetween(-(window_days - 1), 0)
    daily = daily_counts_filled(clean)
    stats = daily.withColumn("rolling_mean", F.avg("complaints").over(w)).withColumn(
        "rolling_std", F.coalesce(F.stddev_samp("complaints").over(w), F.lit(1.0))
    )
    z = F.try_divide(F.col("complaints") - F.col("rolling_mean"), F.col("rolling_std"))
    z = F.when(F.col("rolling_std") == 0, F.lit(None).cast("double")).otherwise(z)
    return (
        stats.withColumn("z_score", z)
        .withColumn("is_spike", F.when(F.col("z_score") >= F.lit(z_threshold), 1).otherwise(0))
        .orderBy("day")
    )
