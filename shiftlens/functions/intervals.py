"""Fixed-width intervals of the day (15 minutes by default) and their labels.

An interval index is ``floor(epoch_micros / width)``. Widths must divide a day, so
interval boundaries fall on the same clock times every day and start at midnight.
Labels are computed from integers, independent of the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from shiftlens.functions.columns import ColumnOrName, as_column
from shiftlens.functions.timeparse import MICROS_PER_SECOND, SECONDS_PER_DAY, epoch_micros, epoch_start

# English weekday names, Sunday first, matching Spark's dayofweek numbering 1..7.
WEEKDAY_NAMES = ["Sunday", "Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday"]


def interval_width_micros(minutes: int) -> int:
    if minutes <= 0 or (24 * 60) % minutes:
        raise ValueError(f"interval width must divide a day, got {minutes} minutes")
    return minutes * 60 * MICROS_PER_SECOND


def interval_index(ts: ColumnOrName, minutes: int = 15) -> Column:
    """Index of the interval that contains ``ts``, counted from 1970-01-01 00:00."""
    width = interval_width_micros(minutes)
    us = epoch_micros(ts)
    return ((us - F.pmod(us, F.lit(width))) / F.lit(width)).cast("long")


def interval_start(index: ColumnOrName, minutes: int = 15) -> Column:
    """Start timestamp of an interval index."""
    width = interval_width_micros(minutes)
    return F.timestamp_add("MICROSECOND", as_column(index) * F.lit(width), epoch_start())


def floor_to_interval(ts: ColumnOrName, minutes: int = 15) -> Column:
    """Start of the interval that contains ``ts``."""
    width = interval_width_micros(minutes)
    c = as_column(ts)
    return F.timestamp_add("MICROSECOND", -F.pmod(epoch_micros(c), F.lit(width)), c)


def slot_of_day(index: ColumnOrName, minutes: int = 15) -> Column:
    """Position of an interval within its day, 0 at midnight."""
    return F.pmod(as_column(index), F.lit(24 * 60 // minutes))


def interval_fraction(index: ColumnOrName, minutes: int = 15, places: int = 5) -> Column:
    """Interval start as a fraction of the day, rounded to ``places`` decimals."""
    per_day = 24 * 60 // minutes
    return F.round(slot_of_day(index, minutes).cast("double") / F.lit(float(per_day)), places)


def interval_clock_label(index: ColumnOrName, minutes: int = 15) -> Column:
    """Interval start as a 12-hour clock label such as ``9:15:00 AM``."""
    minute_of_day = slot_of_day(index, minutes) * F.lit(minutes)
    hour24 = (minute_of_day / 60).cast("long")
    hour12 = F.pmod(hour24 + F.lit(11), F.lit(12)) + F.lit(1)
    return F.concat(
        hour12.cast("string"),
        F.lit(":"),
        F.lpad(F.pmod(minute_of_day, F.lit(60)).cast("string"), 2, "0"),
        F.lit(":00 "),
        F.when(hour24 < 12, F.lit("AM")).otherwise(F.lit("PM")),
    )


def us_date_text(ts: ColumnOrName) -> Column:
    """Calendar date of a timestamp as ``MM/dd/yyyy`` text."""
    d = F.to_date(as_column(ts))
    return F.concat_ws(
        "/",
        F.lpad(F.month(d).cast("string"), 2, "0"),
        F.lpad(F.dayofmonth(d).cast("string"), 2, "0"),
        F.lpad(F.year(d).cast("string"), 4, "0"),
    )


def weekday_name(ts: ColumnOrName) -> Column:
    """English name of the weekday of a date or timestamp."""
    names = F.array(*[F.lit(n) for n in WEEKDAY_NAMES])
    return F.element_at(names, F.dayofweek(F.to_date(as_column(ts))))


def minutes_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """``end - start`` in fractional minutes, unrounded; negative when ``end`` is earlier."""
    return F.timestamp_diff("MICROSECOND", as_column(start), as_column(end)) / F.lit(60.0 * MICROS_PER_SECOND)


__all__ = [
    "SECONDS_PER_DAY",
    "WEEKDAY_NAMES",
    "floor_to_interval",
    "interval_clock_label",
    "interval_fraction",
    "interval_index",
    "interval_start",
    "interval_width_micros",
    "minutes_between",
    "slot_of_day",
    "us_date_text",
    "weekday_name",
]
