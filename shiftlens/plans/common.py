"""Shared pieces of the report plans: run dates and the parsed activity events."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shiftlens.functions.columns import date_literal
from shiftlens.functions.timeparse import parse_timestamp
from shiftlens.operators.latest import newest_activity_captures

AsOf = str | date | Column | None


def resolve_as_of(as_of: AsOf, latest_date: Column, source: DataFrame) -> Column:
    """The run date of a report as a ``DATE`` column.

    An explicit ``as_of`` is a literal, so Catalyst folds the cutoff built from it
    and pushes it into the scan. ``None`` means "as of the latest date in the data":
    a scalar subquery over ``source`` computes it inside the same plan, with no
    round trip through the driver. Dates after today are mistakes and don't count, so
    one wrongly dated row can't move the cutoff past all others.
    """
    if as_of is None:
        return source.select(F.max(F.when(latest_date <= F.current_date(), latest_date))).scalar()
    return date_literal(as_of)


def parsed_activity(activity: DataFrame, newest: bool = True) -> DataFrame:
    """Activity events with ``start`` (parsed start time) and ``start_date``; unreadable starts drop.

    With ``newest`` each event keeps only its newest capture. All captures of an event
    share its exact start text, so unreadable events are dropped before the shuffle.
    """
    events = (
        activity.withColumn("start", parse_timestamp("start_time"))
        .filter(F.col("start").isNotNull())
        .withColumn("start_date", F.to_date("start"))
    )
    return newest_activity_captures(events) if newest else events
