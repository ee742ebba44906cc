"""Parsing and calendar arithmetic for the text times that workforce exports carry.

Every function returns a native Spark ``Column``; nothing here runs Python per row.
Results never depend on ``spark.sql.session.timeZone``: zone-less text becomes a
``TIMESTAMP_NTZ`` built from its fields, and clock and calendar labels are derived
from integer arithmetic instead of ``date_format`` (which goes through the session zone).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from shiftlens.functions.columns import ColumnOrName, as_column

# Month-first timestamp text: MM-dd-yyyy HH:mm:ss.f with a 1 to 9 digit fraction.
MONTH_FIRST_TIMESTAMP = (
    r"^(0[1-9]|1[0-2])-(0[1-9]|[12][0-9]|3[01])-[0-9]{4} "
    r"([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\.[0-9]{1,9}\z"
)
# Month-first date text: MM-dd-yyyy.
MONTH_FIRST_DATE = r"^(0[1-9]|1[0-2])-(0[1-9]|[12][0-9]|3[01])-[0-9]{4}$"
# ISO date text: yyyy-MM-dd.
ISO_DATE = r"^[0-9]{4}-(0[1-9]|1[0-2])-(0[1-9]|[12][0-9]|3[01])$"

MICROS_PER_SECOND = 1_000_000
SECONDS_PER_DAY = 86_400


def epoch_start() -> Column:
    """1970-01-01 00:00 as a zone-less timestamp."""
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def parse_timestamp(col: ColumnOrName) -> Column:
    """Month-first timestamp text to ``TIMESTAMP_NTZ``; anything else gives NULL.

    Digits past microseconds are cut, not rounded. Impossible dates such as
    February 30 give NULL rather than an error.
    """
    c = as_column(col)
    # Casting ISO text is far cheaper than building a timestamp from seven parsed fields.
    iso = F.concat(F.substring(c, 7, 4), F.lit("-"), F.substring(c, 1, 5), F.lit(" "), F.substring(c, 12, 15))
    return F.when(c.rlike(MONTH_FIRST_TIMESTAMP), iso.try_cast("timestamp_ntz"))


def parse_month_first_date(col: ColumnOrName) -> Column:
    """``MM-dd-yyyy`` text to ``DATE``; anything else gives NULL."""
    c = as_column(col)
    return F.when(c.rlike(MONTH_FIRST_DATE), F.try_to_date(c, "MM-dd-yyyy"))


def parse_iso_date(col: ColumnOrName) -> Column:
    """``yyyy-MM-dd`` text to ``DATE``; anything else, partial dates included, gives NULL."""
    c = as_column(col)
    return F.when(c.rlike(ISO_DATE), F.try_to_date(c, "yyyy-MM-dd"))


def epoch_micros(ts: ColumnOrName) -> Column:
    """Microseconds since 1970-01-01 00:00 of a zone-less timestamp."""
    return F.timestamp_diff("MICROSECOND", epoch_start(), as_column(ts))


def add_seconds(ts: ColumnOrName, seconds: ColumnOrName) -> Column:
    """A zone-less timestamp moved by a whole number of seconds."""
    return F.timestamp_add("SECOND", as_column(seconds), as_column(ts))


def seconds_of_day(ts: ColumnOrName) -> Column:
    """Whole seconds since midnight; the fraction is dropped."""
    us = epoch_micros(ts)
    return (F.pmod(us, F.lit(SECONDS_PER_DAY * MICROS_PER_SECOND)) / MICROS_PER_SECOND).cast("long")


def format_clock(seconds: ColumnOrName) -> Column:
    """Seconds since midnight as ``HH:mm:ss`` text."""
    s = as_column(seconds)
    return F.concat_ws(
        ":",
        F.lpad((s / 3600).cast("long").cast("string"), 2, "0"),
        F.lpad((F.pmod(s, F.lit(3600)) / 60).cast("long").cast("string"), 2, "0"),
        F.lpad(F.pmod(s, F.lit(60)).cast("string"), 2, "0"),
    )


def shift_clock(seconds: ColumnOrName, hours: float) -> Column:
    """Moves a time of day by a fixed number of hours, wrapping around midnight.

    The offset is applied to the clock only, as a fixed amount: daylight saving is
    ignored and the calendar day does not move.
    """
    shift = int(round(hours * 3600))
    return F.pmod(as_column(seconds) + F.lit(shift), F.lit(SECONDS_PER_DAY))


def local_date(ts: ColumnOrName, zone: str) -> Column:
    """Calendar date in ``zone`` of a UTC wall-clock timestamp, daylight saving included."""
    return F.to_date(F.convert_timezone(F.lit("UTC"), F.lit(zone), as_column(ts)))


def month_start(day: ColumnOrName) -> Column:
    """First day of the month of a date."""
    return F.trunc(as_column(day), "month")


def week_start(day: ColumnOrName) -> Column:
    """Monday that starts the week of a date or timestamp."""
    return F.trunc(F.to_date(as_column(day)), "week")


def months_back_cutoff(as_of: ColumnOrName, months: int) -> Column:
    """First day of ``as_of``'s month, moved back ``months`` calendar months."""
    return F.add_months(month_start(as_of), -months)


def weeks_back_cutoff(as_of: ColumnOrName, weeks: int) -> Column:
    """Monday of the week that contains ``as_of`` minus ``weeks`` weeks."""
    return week_start(F.date_sub(F.to_date(as_column(as_of)), 7 * weeks))


def days_back_cutoff(as_of: ColumnOrName, days: int) -> Column:
    """``as_of`` minus ``days`` days."""
    return F.date_sub(F.to_date(as_column(as_of)), days)
