"""How many different customers complained in any period, from stored summaries.

Distinct customers of several days can't be added up, so each day and product
keeps a sketch of its customers; sketches of overlapping days may be merged as
often as needed.  Next to the one of the day itself, a row holds the sketches of
the last 2, 4, 8, ... days.  Two of them cover a period of any length up to
twice the longest one, and few more cover a longer one.  Their number and size
depend on the calendar and the products, not on how many complaints there are.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Days that the stored sketches of a row cover.
SPANS = [2**n for n in range(7)]
# 2**13 registers of one byte: estimates are off by 1.2 % on average.
REGISTERS_LOG2 = 13


def _merged(first: Column, second: Column) -> Column:
    """The sketch of both periods; a null sketch is a period without complaints."""
    return F.coalesce(F.hll_union(first, second), first, second)


def customer_summaries(clean: DataFrame) -> DataFrame:
    """``day, product, last_1, last_2, last_4, ...``: sketches of the customers of the last so many days.

    There is a row for every calendar day between the first and the last
    complaint and every product, and one with null product for all complaints.
    """
    rows = clean.select(F.to_date("complaint_date").alias("day"), "product", "customer_id")
    # A product's name is never null here, so that null can stand for all of them.
    daily = rows.groupBy("day", "product").agg(F.hll_sketch_agg("customer_id", F.lit(REGISTERS_LOG2)).alias("last_1"))
    every = daily.groupBy("day").agg(F.hll_union_agg("last_1").alias("last_1")).withColumn("product", F.lit(None).cast("string"))
    daily = daily.where("product IS NOT NULL").unionByName(every)
    calendar = rows.agg(F.min("day").alias("first"), F.max("day").alias("last"), F.collect_set("product").alias("products")).where("first IS NOT NULL")
    products = F.concat("products", F.array(F.lit(None).cast("string")))
    grid = calendar.select(F.explode(F.sequence("first", "last")).alias("day"), products.alias("products")).select("day", F.explode("products").alias("product"))
    summaries = grid.join(daily.select(F.col("day").alias("_day"), F.col("product").alias("_product"), "last_1"),
                          (F.col("day") == F.col("_day")) & F.col("product").eqNullSafe(F.col("_product")), "left")
    in_order = Window.partitionBy("product").orderBy("day")
    for half in SPANS[:-1]:
        earlier = F.lag(f"last_{half}", half).over(in_order)
        summaries = summaries.withColumn("_earlier", earlier).withColumn(f"last_{2 * half}", _merged(F.col(f"last_{half}"), F.col("_earlier")))
    return summaries.select("day", "product", *(f"last_{span}" for span in SPANS))


def active_customers(summaries: DataFrame, periods: list[int]) -> DataFrame:
    """``day, product, customers_<n>d``: about how many customers complained in the ``n`` days that end with each day."""
    in_order = Window.partitionBy("product").orderBy("day")
    found = summaries
    for days in periods:
        span = max(s for s in SPANS if s <= days)
        steps = [*range(0, days - span, span), days - span]
        parts = F.array_compact(F.array(*(F.lag(f"last_{span}", step).over(in_order) for step in steps)))
        merged = F.reduce("_parts", F.lit(None).cast("binary"), _merged)
        found = found.withColumn("_parts", parts).withColumn(f"customers_{days}d", F.coalesce(F.hll_sketch_estimate(merged), F.lit(0)))
    return found.select("day", "product", *(f"customers_{days}d" for days in periods))


def customers_between(summaries: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """``product, customers``: about how many customers complained from ``first`` to ``last``, both included."""
    merged = summaries.where(F.col("day").between(first, last)).groupBy("product").agg(F.hll_union_agg("last_1").alias("customers"))
    return merged.select("product", F.coalesce(F.hll_sketch_estimate("customers"), F.lit(0)).alias("customers"))
