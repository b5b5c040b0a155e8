"""The warehouse reports, read from the star schema.

Doubles are rounded half away from zero to 2 places; a rate is
sum(flag) / count * 100; averages skip nulls.  Product names are joined to the
fact from their small dimension; the larger customer dimension is joined to
aggregates where a report allows it.  Every limit and ranking has a unique
tie-breaker so results are deterministic.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from complaintlake.functions.numeric import elapsed_seconds, pct, round_half_away
from complaintlake.operators.sequence import with_previous
from complaintlake.operators.warehouse import Star


# Subtotals over all 32 subsets of five dimensions; null stands for all values of a
# dimension.  Complaints are summed at the finest level, and the cube multiplies only
# those sums.  Distinct customers don't add up: each customer's few combinations are
# gathered once, and their distinct parts are counted where they lie, so that neither
# complaints nor customers are shuffled once per subset.
SUMMARY_CUBE = """
WITH named AS (
  SELECT date_format(complaint_date, 'yyyy-MM') AS year_month, product_name, channel_name, region_name, customer_segment, customer_id,
         escalation_flag, sla_breach_flag, resolution_time_days
  FROM fact_complaints
  JOIN dim_product USING (product_id)
  JOIN dim_channel USING (channel_id)
  JOIN dim_geography USING (geography_id)
  JOIN dim_customer USING (customer_id)
), finest AS (
  SELECT year_month, product_name, channel_name, region_name, customer_segment, count(*) AS complaints, sum(escalation_flag) AS escalations,
         sum(sla_breach_flag) AS sla_breaches, sum(resolution_time_days) AS days, count(resolution_time_days) AS timed
  FROM named
  GROUP BY year_month, product_name, channel_name, region_name, customer_segment
), per_customer AS (
  SELECT customer_segment, collect_set(struct(year_month AS m, product_name AS p, channel_name AS c, region_name AS r)) AS seen
  FROM named
  GROUP BY customer_id, customer_segment
), subsets AS (
  SELECT customer_segment, subset, explode(array_distinct(transform(seen, s -> struct(
           if(subset & 1 > 0, s.m, NULL) AS year_month, if(subset & 2 > 0, s.p, NULL) AS product_name,
           if(subset & 4 > 0, s.c, NULL) AS channel_name, if(subset & 8 > 0, s.r, NULL) AS region_name)))) AS part
  FROM per_customer LATERAL VIEW explode(sequence(0, 15)) AS subset
), counted AS (
  SELECT subset, part.year_month, part.product_name, part.channel_name, part.region_name, customer_segment, count(*) AS customers
  FROM subsets
  GROUP BY subset, part.year_month, part.product_name, part.channel_name, part.region_name, customer_segment
), figures AS (
  SELECT year_month, product_name, channel_name, region_name, customer_segment, sum(complaints) AS complaints, 0 AS customers,
         sum(escalations) AS escalations, sum(sla_breaches) AS sla_breaches, sum(days) AS days, sum(timed) AS timed
  FROM finest
  GROUP BY CUBE (year_month, product_name, channel_name, region_name, customer_segment)
  HAVING complaints > 0
  UNION ALL
  SELECT year_month, product_name, channel_name, region_name, customer_segment, 0, sum(customers), 0, 0, NULL, 0
  FROM counted
  GROUP BY subset, year_month, product_name, channel_name, region_name, ROLLUP (customer_segment)
)
SELECT year_month, product_name, channel_name, region_name, customer_segment, sum(complaints) AS complaints, sum(customers) AS customers,
       sum(escalations) AS escalations, sum(sla_breaches) AS sla_breaches, try_divide(sum(days), sum(timed)) AS avg_resolution_days
FROM figures
GROUP BY year_month, product_name, channel_name, region_name, customer_segment
"""


def r2(c: Column | str) -> Column:
    return round_half_away(c, 2)


def _rate(flag: str) -> Column:
    return pct(F.sum(flag), F.count(F.lit(1)))


def _with_products(star: Star) -> DataFrame:
    return star.fact_complaints.join(star.dim_product, "product_id")


def monthly_trends(star: Star) -> DataFrame:
    """Volume, distinct customers, growth over the previous observed month, duration and escalation rate."""
    monthly = (
        star.fact_complaints.groupBy(F.date_format("complaint_date", "yyyy-MM").alias("year_month"))
        .agg(
            F.count(F.lit(1)).alias("total_complaints"),
            F.count_distinct("customer_id").alias("unique_customers"),
            F.avg("resolution_time_days").alias("_avg_res"),
            _rate("escalation_flag").alias("_esc"),
        )
    )
    prev = F.lag("total_complaints").over(Window.orderBy("year_month"))
    return (
        monthly.withColumn("prev_month_complaints", prev)
        .select(
            "year_month",
            "total_complaints",
            "unique_customers",
            "prev_month_complaints",
            r2(pct(F.col("total_complaints") - F.col("prev_month_complaints"), F.col("prev_month_complaints"))).alias(
                "mom_growth_pct"
            ),
            r2("_avg_res").alias("avg_resolution_days"),
            r2("_esc").alias("escalation_rate_pct"),
        )
        .orderBy("year_month")
    )


def product_complaint_rates(star: Star) -> DataFrame:
    """Volume, impacted customers, duration, breaches and rates per product and sub-product."""
    return (
        _with_products(star)
        .groupBy("product_name", "sub_product_name")
        .agg(
            F.count(F.lit(1)).alias("total_complaints"),
            F.count_distinct("customer_id").alias("impacted_customers"),
            r2(F.avg("resolution_time_days")).alias("avg_resolution_time_days"),
            F.sum("sla_breach_flag").cast("long").alias("total_sla_breaches"),
            r2(_rate("sla_breach_flag")).alias("sla_breach_pct"),
            r2(_rate("escalation_flag")).alias("escalation_rate_pct"),
            r2(F.avg("satisfaction_score")).alias("avg_satisfaction_csat"),
        )
        .orderBy(F.desc("total_complaints"), "product_name", "sub_product_name")
    )


def top_complaint_categories(star: Star, k: int = 15) -> DataFrame:
    """The ``k`` most frequent (issue, sub-issue) pairs with their share of all complaints."""
    grouped = (
        _with_products(star)
        .groupBy("issue_category", "sub_issue")
        .agg(
            F.count(F.lit(1)).alias("complaint_count"),
            F.sum("escalation_flag").cast("long").alias("total_escalations"),
            r2(F.avg("resolution_time_days")).alias("avg_resolution_days"),
            r2(F.avg("satisfaction_score")).alias("avg_csat"),
        )
    )
    total = F.sum("complaint_count").over(Window.partitionBy())
    return (
        grouped.withColumn("_total", total)
        .select(
            "issue_category",
            "sub_issue",
            "complaint_count",
            r2(pct(F.col("complaint_count"), F.col("_total"))).alias("share_of_total_pct"),
            "total_escalations",
            "avg_resolution_days",
            "avg_csat",
        )
        .orderBy(F.desc("complaint_count"), "issue_category", "sub_issue")
        .limit(k)
    )


def _customer_totals(star: Star) -> DataFrame:
    return star.fact_complaints.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("complaints"),
        F.sum("repeat_complaint_flag").cast("long").alias("repeats"),
        F.sum("escalation_flag").cast("long").alias("escalations"),
        F.sum("sla_breach_flag").cast("long").alias("breaches"),
        F.avg("resolution_time_days").alias("avg_res"),
        F.avg("satisfaction_score").alias("avg_score"),
    )


def top_customers_by_complaints(star: Star, k: int = 20) -> DataFrame:
    """The ``k`` customers with most complaints, then highest spend, with profile and totals."""
    totals = _customer_totals(star)
    return (
        totals.join(star.dim_customer, "customer_id")
        .select(
            "customer_id",
            "customer_segment",
            "account_tenure_months",
            "monthly_spend",
            F.col("complaints").alias("total_complaints_filed"),
            F.col("repeats").alias("repeat_complaint_count"),
            F.col("escalations").alias("total_escalations"),
            r2("avg_res").alias("avg_resolution_time_days"),
            r2("avg_score").alias("avg_csat_score"),
        )
        .orderBy(F.desc("total_complaints_filed"), F.desc_nulls_last("monthly_spend"), "customer_id")
        .limit(k)
    )


def repeat_complainants(star: Star, min_complaints: int = 2) -> DataFrame:
    """Customers with ``min_complaints`` or more; one row per region they complained from, with full totals."""
    totals = _customer_totals(star).filter(F.col("complaints") >= min_complaints)
    regions = star.fact_complaints.select("customer_id", "geography_id").distinct().join(
        star.dim_geography, "geography_id"
    )
    return (
        totals.join(regions, "customer_id")
        .join(star.dim_customer, "customer_id")
        .select(
            "customer_id",
            F.col("region_name").alias("geography_region"),
            "customer_segment",
            "account_tenure_months",
            "monthly_spend",
            F.col("complaints").alias("complaint_count"),
            F.col("escalations").alias("total_escalated_complaints"),
            F.col("breaches").alias("total_sla_breaches"),
            r2("avg_res").alias("avg_resolution_days"),
            r2("avg_score").alias("avg_csat_score"),
        )
    )


def category_rank_by_product(star: Star, k: int = 3) -> DataFrame:
    """Top ``k`` issues per product by count; ties broken by issue name, never shared."""
    grouped = (
        _with_products(star)
        .groupBy("product_name", "issue_category")
        .agg(
            F.count(F.lit(1)).alias("complaint_count"),
            F.sum("escalation_flag").cast("long").alias("total_escalations"),
            r2(F.avg("resolution_time_days")).alias("avg_resolution_days"),
        )
    )
    rank = F.row_number().over(
        Window.partitionBy("product_name").orderBy(F.desc("complaint_count"), "issue_category")
    )
    return (
        grouped.withColumn("category_rank", rank.cast("int"))
        .filter(F.col("category_rank") <= k)
        .select("product_name", "category_rank", "issue_category", "complaint_count", "total_escalations",
                "avg_resolution_days")
        .orderBy("product_name", "category_rank")
    )


def resolution_performance(star: Star) -> DataFrame:
    """Volume, duration, breaches, escalations and satisfaction per team and channel."""
    return (
        star.fact_complaints.join(star.dim_channel, "channel_id")
        .groupBy("agent_team", "channel_name")
        .agg(
            F.count(F.lit(1)).alias("total_handled"),
            r2(F.avg("resolution_time_days")).alias("avg_resolution_time_days"),
            F.sum("sla_breach_flag").cast("long").alias("sla_breaches"),
            r2(_rate("sla_breach_flag")).alias("sla_breach_rate_pct"),
            F.sum("escalation_flag").cast("long").alias("escalations"),
            r2(_rate("escalation_flag")).alias("escalation_rate_pct"),
            r2(F.avg("satisfaction_score")).alias("average_csat"),
        )
        .orderBy(F.desc("total_handled"), "agent_team", "channel_name")
    )


def monthly_performance_shifts(star: Star) -> DataFrame:
    """Month-over-month change in (already rounded) mean duration and in escalations."""
    monthly = star.fact_complaints.groupBy(F.date_format("complaint_date", "yyyy-MM").alias("year_month")).agg(
        F.count(F.lit(1)).alias("total_complaints"),
        r2(F.avg("resolution_time_days")).alias("avg_res_days"),
        F.sum("escalation_flag").cast("long").alias("escalations"),
    )
    w = Window.orderBy("year_month")
    return (
        monthly.withColumn("prev_month_avg_res_days", F.lag("avg_res_days").over(w))
        .withColumn("prev_month_escalations", F.lag("escalations").over(w))
        .select(
            "year_month",
            "total_complaints",
            "avg_res_days",
            "prev_month_avg_res_days",
            r2(F.col("avg_res_days") - F.col("prev_month_avg_res_days")).alias("res_time_change_days"),
            "escalations",
            "prev_month_escalations",
            (F.col("escalations") - F.col("prev_month_escalations")).alias("escalation_count_change"),
        )
        .orderBy("year_month")
    )


def behavioral_segment(spend: Column, avg_score: Column, complaints: Column, escalations: Column,
                       tenure: Column) -> Column:
    """Rule-based customer label; first match wins and a null comparison fails."""
    return (
        F.when((spend >= 5000) & (avg_score <= 2.5), "High-Value Dissatisfied (At-Risk)")
        .when(complaints >= 3, "Frequent Complainant")
        .when((escalations >= 1) & (spend >= 3000), "Escalated Premium Customer")
        .when(tenure <= 12, "New Customer Onboarding Issue")
        .otherwise("Standard Low-Risk Complainant")
    )


def customer_rule_segments(star: Star, k: int = 25) -> DataFrame:
    """Label every customer by behaviour rules; return the ``k`` with the highest spend."""
    totals = _customer_totals(star)
    labelled = totals.join(star.dim_customer, "customer_id").withColumn(
        "behavioral_segment",
        behavioral_segment(
            F.col("monthly_spend"), F.col("avg_score"), F.col("complaints"), F.col("escalations"),
            F.col("account_tenure_months"),
        ),
    )
    return (
        labelled.select(
            "customer_id",
            "customer_segment",
            "monthly_spend",
            "account_tenure_months",
            F.col("complaints").alias("complaint_count"),
            F.col("escalations").alias("escalation_count"),
            r2("avg_score").alias("avg_csat"),
            "behavioral_segment",
        )
        .orderBy(F.desc_nulls_last("monthly_spend"), F.desc("complaint_count"), "customer_id")
        .limit(k)
    )


def consecutive_complaints(star: Star, max_days: float = 60.0, k: int = 20) -> DataFrame:
    """A customer's consecutive complaints at most ``max_days`` apart; the ``k`` closest pairs."""
    fact = star.fact_complaints.select("complaint_id", "customer_id", "complaint_date", "product_id")
    paired = with_previous(fact, "customer_id", "complaint_date", "complaint_id", ["complaint_id", "complaint_date"])
    gap = elapsed_seconds("prev_complaint_date", "complaint_date") / F.lit(86400.0)
    close = paired.withColumn("_gap", gap).filter(F.col("_gap") <= F.lit(max_days))
    return (
        close.join(star.dim_product, "product_id")
        .select(
            "complaint_id",
            "customer_id",
            "complaint_date",
            "prev_complaint_id",
            "prev_complaint_date",
            round_half_away("_gap", 1).alias("days_between_complaints"),
            "product_name",
            "issue_category",
        )
        .orderBy("days_between_complaints", "complaint_id")
        .limit(k)
    )


def severity_summary(star: Star) -> DataFrame:
    """Count, share and outcomes per severity level, ordered CRITICAL, HIGH, MEDIUM, LOW (others first)."""
    grouped = star.fact_complaints.groupBy("severity_level").agg(
        F.count(F.lit(1)).alias("total_complaints"),
        F.avg("resolution_time_days").alias("_avg_res"),
        F.sum("escalation_flag").cast("long").alias("total_escalations"),
        F.sum("sla_breach_flag").cast("long").alias("total_sla_breaches"),
        F.avg("satisfaction_score").alias("_avg_score"),
    )
    total = F.sum("total_complaints").over(Window.partitionBy())
    order = (
        F.when(F.col("severity_level") == "CRITICAL", 1)
        .when(F.col("severity_level") == "HIGH", 2)
        .when(F.col("severity_level") == "MEDIUM", 3)
        .when(F.col("severity_level") == "LOW", 4)
        .otherwise(0)
    )
    return (
        grouped.withColumn("_total", total)
        .select(
            "severity_level",
            "total_complaints",
            r2(pct(F.col("total_complaints"), F.col("_total"))).alias("percentage_of_total"),
            r2("_avg_res").alias("avg_resolution_days"),
            "total_escalations",
            "total_sla_breaches",
            r2("_avg_score").alias("avg_csat"),
        )
        .orderBy(order, "severity_level")
    )


def volume_anomalies(star: Star, half_width: int = 14, threshold: float = 1.8) -> DataFrame:
    """Days whose count is far from the centred rolling mean over observed days.

    The rolling frame is ``half_width`` observed days on each side with the
    population variance; it runs over one row per day, bounded by the
    calendar.
    """
    daily = star.fact_complaints.groupBy(F.to_date("complaint_date").alias("comp_date")).agg(
        F.count(F.lit(1)).alias("daily_count")
    )
    w = Window.orderBy("comp_date").rowsBetween(-half_width, half_width)
    stats = daily.withColumn("_mean", F.avg("daily_count").over(w)).withColumn(
        "_var", F.var_pop("daily_count").over(w)
    )
    std = F.sqrt(F.when(F.col("_var") <= 0, F.lit(0.001)).otherwise(F.col("_var")))
    scored = stats.withColumn("_std", std).withColumn("_z", (F.col("daily_count") - F.col("_mean")) / F.col("_std"))
    z = r2("_z")
    return (
        scored.select(
            "comp_date",
            "daily_count",
            r2("_mean").alias("rolling_mean_30d"),
            r2("_std").alias("rolling_std"),
            z.alias("z_score"),
        )
        .filter(F.abs(F.col("z_score")) >= F.lit(threshold))
        .withColumn(
            "anomaly_flag",
            F.when(F.col("z_score") >= 2, "ANOMALY_HIGH_SPIKE").when(F.col("z_score") <= -2, "ANOMALY_LOW_DROP")
            .otherwise("NORMAL"),
        )
        .orderBy("comp_date")
    )
