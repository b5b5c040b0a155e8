"""Rounding and safe arithmetic as Spark column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_away(col: Column | str, places: int) -> Column:
    """Round half away from zero to ``places`` decimals.

    A tiny epsilon absorbs the representation error of doubles such as 2.675
    (stored as 2.67499...), so the result equals rounding the decimal text of
    the value, independent of summation order.
    """
    c = F.col(col) if isinstance(col, str) else col
    scale = float(10**places)
    return F.signum(c) * F.floor(F.abs(c) * F.lit(scale) + F.lit(0.5 + 1e-9)) / F.lit(scale)


def seconds_to_days_half_even(seconds: Column) -> Column:
    """Exact half-to-even rounding of ``seconds / 86400`` to 2 decimals.

    Works on the integer numerator (hundredths of a day are multiples of 864
    seconds), so ties such as 3 hours = 0.125 days round to 0.12 exactly as
    banker's rounding of the true quotient does.
    """
    rem = F.pmod(seconds, F.lit(864))
    quo = (seconds - rem).cast("long") / F.lit(864)
    quo = quo.cast("long")
    twice = rem * 2
    bumped = (
        F.when(twice > 864, quo + 1)
        .when((twice == 864) & (F.pmod(quo, F.lit(2)) == 1), quo + 1)
        .otherwise(quo)
    )
    return bumped.cast("double") / F.lit(100.0)


def pct(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator * 100, null when the denominator is zero."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double")) * F.lit(100.0)


def epoch_seconds(ts: Column | str) -> Column:
    """Whole seconds of a timestamp_ntz since 1970-01-01 00:00:00, independent of the session time zone.

    Built from the calendar date and clock fields, which a zone-less
    timestamp carries as written, so no time-zone conversion takes place.
    """
    t = F.col(ts) if isinstance(ts, str) else ts
    days = F.unix_date(F.to_date(t)).cast("long")
    return days * 86400 + F.hour(t) * 3600 + F.minute(t) * 60 + F.second(t).cast("long")


def elapsed_seconds(start: Column | str, end: Column | str) -> Column:
    """Whole seconds from ``start`` to ``end`` (timestamp_ntz), null if either is null."""
    return epoch_seconds(end) - epoch_seconds(start)
