"""Star-schema build over the clean complaint table and its constraint check.

Dimensions carry surrogate ids numbered by first appearance in the order
(customer_id, complaint_date, complaint_id).  Each dimension is a grouped
aggregate, so only one row per member reaches the numbering window.  The fact
replaces names by ids with null-safe left joins: a row whose member is missing
keeps a null id and is reported by the constraint check instead of vanishing.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

FACT_COLUMNS = [
    "complaint_id", "customer_id", "product_id", "channel_id", "geography_id", "complaint_date",
    "response_date", "resolution_date", "resolution_time_days", "sla_breach_flag", "resolution_status",
    "resolution_type", "escalation_flag", "repeat_complaint_flag", "satisfaction_score", "agent_team",
    "complaint_text", "severity_level",
]

CUSTOMER_ATTRIBUTES = [
    "customer_segment", "customer_age", "account_tenure_months", "transaction_frequency", "monthly_spend",
]

# The lowest value that a customer attribute may have in the published customer dimension.
LOWEST_VALUES = {"customer_age": 18, "account_tenure_months": 0}

TABLE_NAMES = ["dim_customer", "dim_product", "dim_channel", "dim_geography", "dim_date", "fact_complaints"]


@dataclass
class Star:
    """The six warehouse tables."""

    dim_customer: DataFrame
    dim_product: DataFrame
    dim_channel: DataFrame
    dim_geography: DataFrame
    dim_date: DataFrame
    fact_complaints: DataFrame

    def tables(self) -> dict[str, DataFrame]:
        return {name: getattr(self, name) for name in TABLE_NAMES}


def dim_customer(clean: DataFrame) -> DataFrame:
    """One row per customer; attributes taken together from the earliest complaint."""
    first = F.min_by(F.struct(*CUSTOMER_ATTRIBUTES), F.struct("complaint_date", "complaint_id"))
    return clean.groupBy("customer_id").agg(first.alias("_first")).select("customer_id", "_first.*")


def quarantined_values(customers: DataFrame) -> DataFrame:
    """``customer_id, column_name, value`` of each attribute below its lowest allowed value."""
    low = [F.when(F.col(c) < lowest, F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value"))) for c, lowest in LOWEST_VALUES.items()]
    return customers.select("customer_id", F.inline(F.array_compact(F.array(*low))))


def without_quarantined(customers: DataFrame) -> DataFrame:
    """The customer dimension with null in place of each quarantined value; every customer stays."""
    return customers.withColumns({c: F.when(F.col(c) >= lowest, F.col(c)) for c, lowest in LOWEST_VALUES.items()})


def with_quarantined(customers: DataFrame, quarantined: DataFrame) -> DataFrame:
    """The customer dimension as delivered: quarantined values are put back in their places."""
    back = [F.max(F.when(F.col("column_name") == c, F.col("value"))).alias(f"_{c}") for c in LOWEST_VALUES]
    values = quarantined.groupBy(F.col("customer_id").alias("_customer")).agg(*back)
    joined = customers.join(values, customers["customer_id"].eqNullSafe(values["_customer"]), "left")
    return joined.withColumns({c: F.coalesce(c, f"_{c}") for c in LOWEST_VALUES}).select(*customers.columns)


def _numbered_dimension(clean: DataFrame, sources: list[str], names: list[str], id_col: str) -> DataFrame:
    """Distinct members of ``sources`` renamed to ``names``, ids 1..n by first appearance.

    The numbering window is global, but it runs over one row per dimension
    member after a partial-then-final aggregate.
    """
    first = F.min(F.struct("customer_id", "complaint_date", "complaint_id")).alias("_first")
    members = clean.groupBy(*sources).agg(first)
    numbered = members.withColumn(id_col, F.row_number().over(Window.orderBy("_first")).cast("int"))
    return numbered.select(id_col, *[F.col(s).alias(n) for s, n in zip(sources, names)])


def dim_product(clean: DataFrame) -> DataFrame:
    return _numbered_dimension(
        clean,
        ["product", "sub_product", "issue", "sub_issue"],
        ["product_name", "sub_product_name", "issue_category", "sub_issue"],
        "product_id",
    )


def dim_channel(clean: DataFrame) -> DataFrame:
    return _numbered_dimension(clean, ["complaint_channel"], ["channel_name"], "channel_id")


def dim_geography(clean: DataFrame) -> DataFrame:
    return _numbered_dimension(clean, ["geography"], ["region_name"], "geography_id")


def dim_date(clean: DataFrame) -> DataFrame:
    """One row per calendar day with at least one complaint (Monday = 1 .. Sunday = 7)."""
    days = clean.select(F.to_date("complaint_date").alias("full_date")).distinct()
    dow = F.weekday("full_date") + 1
    return days.select(
        F.date_format("full_date", "yyyy-MM-dd").alias("date_key"),
        "full_date",
        F.year("full_date").alias("year"),
        F.quarter("full_date").alias("quarter"),
        F.month("full_date").alias("month"),
        F.date_format("full_date", "MMMM").alias("month_name"),
        F.dayofmonth("full_date").alias("day_of_month"),
        dow.alias("day_of_week"),
        F.date_format("full_date", "EEEE").alias("day_name"),
        F.when(dow >= 6, 1).otherwise(0).alias("is_weekend"),
    )


def fact_complaints(clean: DataFrame, product: DataFrame, channel: DataFrame, geography: DataFrame) -> DataFrame:
    """Clean complaints with product, channel and geography names replaced by surrogate ids."""
    p = product.select(
        "product_id",
        F.col("product_name").alias("_p1"),
        F.col("sub_product_name").alias("_p2"),
        F.col("issue_category").alias("_p3"),
        F.col("sub_issue").alias("_p4"),
    )
    c = channel.select("channel_id", F.col("channel_name").alias("_c1"))
    g = geography.select("geography_id", F.col("region_name").alias("_g1"))
    joined = (
        clean.join(
            p,
            clean["product"].eqNullSafe(p["_p1"])
            & clean["sub_product"].eqNullSafe(p["_p2"])
            & clean["issue"].eqNullSafe(p["_p3"])
            & clean["sub_issue"].eqNullSafe(p["_p4"]),
            "left",
        )
        .join(c, clean["complaint_channel"].eqNullSafe(c["_c1"]), "left")
        .join(g, clean["geography"].eqNullSafe(g["_g1"]), "left")
    )
    return joined.select(*FACT_COLUMNS)


def build_star(clean: DataFrame) -> Star:
    product = dim_product(clean)
    channel = dim_channel(clean)
    geography = dim_geography(clean)
    return Star(
        dim_customer=dim_customer(clean),
        dim_product=product,
        dim_channel=channel,
        dim_geography=geography,
        dim_date=dim_date(clean),
        fact_complaints=fact_complaints(clean, product, channel, geography),
    )


def _rules(table: str, df: DataFrame, exprs: dict[str, F.Column]) -> DataFrame:
    """One aggregate pass over ``df`` turned into (table_name, rule, violations) rows."""
    row = df.agg(*[e.cast("long").alias(name) for name, e in exprs.items()])
    pairs = ", ".join(f"'{name}', `{name}`" for name in exprs)
    return row.selectExpr(f"stack({len(exprs)}, {pairs}) as (rule, violations)").select(
        F.lit(table).alias("table_name"), "rule", "violations"
    )


def _primary_key(col: str) -> F.Column:
    """Null keys plus surplus repeats of a key."""
    return F.count(F.lit(1)) - F.count_distinct(F.col(col))


def _flag_bad(col: str) -> F.Column:
    return F.col(col).isNotNull() & ~F.col(col).isin(0, 1)


def constraint_violations(star: Star) -> DataFrame:
    """Violation counts of the star schema's key, uniqueness, not-null, range and reference rules.

    Every table gets ``primary_key``; a null passes range and flag rules.  The
    fact's four reference rules are counted in one pass over the fact left
    joined to each dimension's key.
    """
    parts = [
        _rules(
            "dim_customer",
            star.dim_customer,
            {
                "primary_key": _primary_key("customer_id"),
                "segment_not_null": F.count_if(F.col("customer_segment").isNull()),
                "age_at_least_18": F.count_if(F.col("customer_age") < 18),
                "tenure_not_negative": F.count_if(F.col("account_tenure_months") < 0),
            },
        ),
        _rules(
            "dim_product",
            star.dim_product,
            {
                "primary_key": _primary_key("product_id"),
                "names_not_null": F.count_if(
                    F.col("product_name").isNull()
                    | F.col("sub_product_name").isNull()
                    | F.col("issue_category").isNull()
                    | F.col("sub_issue").isNull()
                ),
            },
        ),
        _rules(
            "dim_channel",
            star.dim_channel,
            {
                "primary_key": _primary_key("channel_id"),
                "unique_name": F.count("channel_name") - F.count_distinct("channel_name"),
            },
        ),
        _rules(
            "dim_geography",
            star.dim_geography,
            {
                "primary_key": _primary_key("geography_id"),
                "unique_name": F.count("region_name") - F.count_distinct("region_name"),
            },
        ),
        _rules("dim_date", star.dim_date, {"primary_key": _primary_key("date_key")}),
    ]

    fact = star.fact_complaints
    refs = {
        "fk_customer": ("customer_id", star.dim_customer),
        "fk_product": ("product_id", star.dim_product),
        "fk_channel": ("channel_id", star.dim_channel),
        "fk_geography": ("geography_id", star.dim_geography),
    }
    checked = fact
    fk_exprs = {}
    for rule, (col, dim) in refs.items():
        present = dim.select(F.col(col).alias(f"_{rule}_key")).distinct().withColumn(f"_{rule}_hit", F.lit(True))
        checked = checked.join(present, checked[col] == present[f"_{rule}_key"], "left")
        fk_exprs[rule] = F.count_if(F.col(col).isNotNull() & F.col(f"_{rule}_hit").isNull())
    parts.append(
        _rules(
            "fact_complaints",
            checked,
            {
                "primary_key": _primary_key("complaint_id"),
                "customer_not_null": F.count_if(F.col("customer_id").isNull()),
                "flags_zero_or_one": F.count_if(
                    _flag_bad("sla_breach_flag") | _flag_bad("escalation_flag") | _flag_bad("repeat_complaint_flag")
                ),
                **fk_exprs,
            },
        )
    )
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
