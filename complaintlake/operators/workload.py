"""Where complaint work builds up: open caseload per team, what drives spikes, and months restated after their close; and how long complaints stay open."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from complaintlake.functions.numeric import elapsed_seconds, round_half_away
from complaintlake.operators.cleaning import resolution_sla
from complaintlake.operators.explore import daily_spikes
from complaintlake.sources.feed import parse_timestamp, with_parsed_timestamps

IN_PROGRESS = "In Progress"


def team_daily_caseload(clean: DataFrame, sla_days: int = 5) -> DataFrame:
    """Per day and team: complaints opened and resolved, and those open and overdue at the day's end.

    A complaint is open from its day to the day before its resolution, and
    overdue from ``sla_days`` days later, so both counts are running sums of
    daily changes.  Complaints that ended at an unknown time are left out.
    """
    known = F.col("resolution_date").isNotNull() | F.col("resolution_status").eqNullSafe(IN_PROGRESS)
    spans = clean.filter(known).groupBy(
        "agent_team", F.to_date("complaint_date").alias("made"), F.to_date("resolution_date").alias("ended")
    ).agg(F.count(F.lit(1)).alias("n"))

    def change(day, opened=0, resolved=0, still_open=0, overdue=0):
        values = {"opened": opened, "resolved": resolved, "open_change": still_open, "overdue_change": overdue}
        return F.struct(day.alias("day"), *((F.lit(v) * F.col("n")).alias(k) for k, v in values.items()))

    late = F.date_add("made", sla_days)
    was_open = F.coalesce(F.col("ended") > F.col("made"), F.lit(True))
    was_late = F.coalesce(F.col("ended") > late, F.lit(True))
    changes = F.array(
        change(F.col("made"), opened=1),
        change(F.col("ended"), resolved=1),
        F.when(was_open, change(F.col("made"), still_open=1)),
        F.when(was_open, change(F.col("ended"), still_open=-1)),
        F.when(was_late, change(late, overdue=1)),
        F.when(was_late, change(F.col("ended"), overdue=-1)),
    )
    measures = ["opened", "resolved", "open_change", "overdue_change"]
    daily = spans.select("agent_team", F.explode(changes).alias("c")).filter("c.day IS NOT NULL").groupBy(
        "agent_team", F.col("c.day").alias("day")
    ).agg(*(F.sum(f"c.{m}").alias(m) for m in measures))

    # One row per team, so the window over all of them is small.
    teams = spans.groupBy("agent_team").agg(F.min("made").alias("lo"), F.max("made").alias("hi"))
    everyone = Window.partitionBy()
    grid = teams.select("agent_team", F.min("lo").over(everyone).alias("lo"), F.max("hi").over(everyone).alias("hi")).select(
        F.col("agent_team").alias("team"), F.explode(F.sequence("lo", "hi")).alias("date")
    )
    filled = grid.join(daily, F.col("team").eqNullSafe(F.col("agent_team")) & (F.col("date") == F.col("day")), "left")
    upto = Window.partitionBy("team").orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    count = lambda column: F.coalesce(column, F.lit(0)).cast("long")
    return filled.select(
        F.col("date").alias("day"), F.col("team").alias("agent_team"), count(F.col("opened")).alias("opened"), count(F.col("resolved")).alias("resolved"),
        count(F.sum("open_change").over(upto)).alias("open_at_end"), count(F.sum("overdue_change").over(upto)).alias("overdue_at_end"),
    )


def spike_drivers(clean: DataFrame, window_days: int = 14) -> DataFrame:
    """For each spike day, every product and issue of its trailing window: its count, usual count and the excess."""
    spikes = daily_spikes(clean, window_days).agg(
        F.min("day").alias("first"), F.collect_list(F.when(F.col("is_spike") == 1, F.col("day"))).alias("days")
    ).select("first", F.explode("days").alias("spike"))
    begin = F.greatest("first", F.date_sub("spike", window_days - 1))
    windows = spikes.select(
        "spike", (F.datediff("spike", begin) + 1).alias("length"), F.explode(F.sequence(begin, F.col("spike"))).alias("day")
    )
    counts = clean.groupBy(F.to_date("complaint_date").alias("day"), "product", "issue").agg(F.count(F.lit(1)).alias("n"))
    on_day = F.when(F.col("day") == F.col("spike"), F.col("n")).otherwise(0)
    drivers = windows.join(counts, "day").groupBy("spike", "product", "issue").agg(
        F.sum(on_day).alias("complaints"), (F.sum("n") / F.max("length")).alias("baseline")
    )
    return drivers.select(
        F.col("spike").alias("day"), "product", "issue", "complaints", "baseline",
        round_half_away(F.col("complaints") - F.col("baseline"), 2).alias("excess"),
    )


def monthly_restatement(feed: DataFrame, clean: DataFrame) -> DataFrame:
    """Each month's figures as known at its close and now.

    A month closes at the end of the first day after it.  A delivered version
    counts at the close of its own month if it came before that close and its
    successor did not, so one pass over the versions serves all months.
    """
    valid = with_parsed_timestamps(feed.select("complaint_id", "received_at", "complaint_date", "resolution_date", "resolution_status"), ["complaint_date"])
    versions = valid.filter(F.col("quarantine_reason").isNull()).dropDuplicates(["complaint_id", "received_at"])
    following = F.lead("received_at").over(Window.partitionBy("complaint_id").orderBy("received_at"))
    month = F.to_date(F.date_format("complaint_date", "yyyy-MM-01"))
    close = F.date_add(F.add_months(month, 1), 1).cast("timestamp_ntz")
    known = versions.withColumns({"close": close, "following": following}).filter(
        (F.col("received_at") < F.col("close")) & (F.col("following").isNull() | (F.col("following") >= F.col("close")))
    )
    at_close = resolution_sla(known.withColumn("resolution_date", parse_timestamp("resolution_date")))

    def figures(rows: DataFrame, view: str) -> DataFrame:
        return rows.groupBy(F.date_format("complaint_date", "yyyy-MM").alias("year_month")).agg(
            F.count(F.lit(1)).alias(f"complaints_{view}"),
            F.count_if(F.col("resolution_status") == IN_PROGRESS).alias(f"open_{view}"),
            F.sum("sla_breach_flag").alias(f"sla_breaches_{view}"),
            F.avg("resolution_time_days").alias(f"avg_resolution_days_{view}"),
        )

    both = figures(at_close, "at_close").join(figures(clean, "now"), "year_month", "full")
    views = ("at_close", "now")
    counts = [F.coalesce(f"{m}_{v}", F.lit(0)).cast("long").alias(f"{m}_{v}") for m in ("complaints", "open", "sla_breaches") for v in views]
    return both.select("year_month", *counts, *(f"avg_resolution_days_{v}" for v in views))


def time_to_resolution(feed: DataFrame, clean: DataFrame) -> DataFrame:
    """Per product and team, the share of complaints still open after so many whole days (Kaplan-Meier).

    A complaint in progress counts as open up to the newest delivery, and then
    leaves the count without having been resolved.  Complaints that ended at an
    unknown time, or before they were made, are left out.
    """
    as_of = feed.agg(F.max("received_at").alias("as_of"), F.lit(True).alias("known"))
    known = F.col("resolution_date").isNotNull() | F.col("resolution_status").eqNullSafe(IN_PROGRESS)
    rows = clean.withColumn("known", known).join(F.broadcast(as_of), "known").withColumn("end", F.coalesce("resolution_date", "as_of"))
    days = F.floor(elapsed_seconds("complaint_date", "end") / 86400).cast("int")
    lasted = rows.where("end >= complaint_date").groupBy("product", "agent_team", days.alias("days_open")).agg(
        F.count(F.lit(1)).alias("n"), F.count("resolution_date").alias("resolved")
    )
    group = Window.partitionBy("product", "agent_team")
    at_risk = F.sum("n").over(group.orderBy(F.desc("days_open")))
    curve = lasted.withColumn("at_risk", at_risk).where("resolved > 0")
    share = F.product(1 - F.col("resolved") / F.col("at_risk")).over(group.orderBy("days_open"))
    return curve.select("product", "agent_team", "days_open", "at_risk", "resolved", share.alias("share_open"))
