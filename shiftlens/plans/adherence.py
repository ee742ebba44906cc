"""Adherence and occupancy reports.

The adherence report resolves the newest capture per employee-day with a window,
totals activity per employee-day *before* any join (a login holding a large share
of events collapses to one row per day in the partial aggregate), then attaches
usernames and the day's roster row.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftlens.functions.numeric import percent
from shiftlens.functions.timeparse import months_back_cutoff, parse_month_first_date, parse_timestamp
from shiftlens.operators.latest import newest_activity_captures, newest_adherence
from shiftlens.operators.lookup import attach_username, enrich_with_roster
from shiftlens.plans.common import AsOf, parsed_activity, resolve_as_of
from shiftlens.sources.schemas import ROSTER_ATTRIBUTES
from shiftlens.sources.tables import Tables

# Activity labels whose time the adherence report totals, and their output columns.
OCCUPANCY_LABELS = (("In Service", "in_service"), ("Ready", "ready"), ("After Call Work", "after_call_work"))


def label_total(label: str, value: str = "duration") -> Column:
    """Sum of ``value`` over rows labelled ``label``, to which all other rows add 0.

    So a label without known values gives 0 beside rows of other labels, and NULL if there are none.
    """
    return F.sum(F.when(F.col("activity") == label, F.col(value)).otherwise(0))


def daily_label_totals(
    events: DataFrame,
    labels: Sequence[tuple[str, str]] = OCCUPANCY_LABELS,
    total=None,
) -> DataFrame:
    """One row per ``employee_id, start_date`` with a column per label.

    ``total(label)`` builds each column's aggregate; by default ``label_total``.
    """
    wanted = events.filter(F.col("activity").isin([label for label, _ in labels]))
    aggs = [(total or label_total)(label).alias(name) for label, name in labels]
    return wanted.groupBy("employee_id", "start_date").agg(*aggs)


def with_record_date(adherence: DataFrame) -> DataFrame:
    """Adds ``record_date`` parsed from the month-first ``day`` text; unreadable days drop."""
    return adherence.withColumn("record_date", parse_month_first_date("day")).filter(F.col("record_date").isNotNull())


def adherence_occupancy(
    adherence: DataFrame,
    employees: DataFrame,
    activity: DataFrame,
    roster: DataFrame,
    as_of: AsOf = None,
    months: int = 13,
    dedupe_activity: bool = False,
    labels: Sequence[tuple[str, str]] = OCCUPANCY_LABELS,
) -> DataFrame:
    """Newest adherence per employee-day with roster attributes and time per activity state.

    Keeps days from the first of ``as_of``'s month minus ``months`` months (``as_of``
    defaults to the latest adherence day). Activity counts on the day it starts; by
    default every capture counts, and ``dedupe_activity=True`` counts each event once,
    from its newest capture. A day without labelled activity gets NULL totals. Each
    matching roster row gives one output row; a day missing from the roster drops.
    """
    days = with_record_date(adherence)
    run_date = resolve_as_of(as_of, F.col("record_date"), days)
    cutoff = months_back_cutoff(run_date, months)
    latest = newest_adherence(days.filter(F.col("record_date") >= cutoff))

    events = (
        activity.filter(F.col("activity").isin([label for label, _ in labels]))
        .withColumn("start_date", F.to_date(parse_timestamp("start_time")))
        .filter(F.col("start_date") >= cutoff)
    )
    if dedupe_activity:
        events = newest_activity_captures(events)
    totals = daily_label_totals(events, labels).withColumnRenamed("start_date", "record_date")

    joined = latest.join(totals, ["employee_id", "record_date"], "left")
    named = attach_username(joined, employees)
    rostered = enrich_with_roster(named, roster, "username", "record_date", ROSTER_ATTRIBUTES)
    return rostered.select(
        "first_name",
        "last_name",
        "record_date",
        "in_adherence",
        "non_adherence",
        *ROSTER_ATTRIBUTES,
        *[name for _, name in labels],
    ).orderBy(F.col("record_date").desc(), "last_name", "first_name")


def adherence_percentage(adherence: DataFrame) -> DataFrame:
    """Schedule adherence percentage per employee and day from the newest capture.

    ``100 x in_adherence / (in_adherence + non_adherence)``; NULL if either is NULL
    or their sum is 0.
    """
    latest = newest_adherence(with_record_date(adherence))
    return latest.select(
        "employee_id",
        "record_date",
        "in_adherence",
        "non_adherence",
        percent(F.col("in_adherence"), F.col("in_adherence") + F.col("non_adherence")).alias("adherence_pct"),
    )


def team_daily_adherence(adherence: DataFrame, employees: DataFrame, roster: DataFrame) -> DataFrame:
    """Adherence per roster team and day from each employee's newest capture.

    Employee-days attach to the roster row of their username and day (a missing day
    drops, a repeated one counts twice). ``adherence_pct`` is
    ``100 x sum(in_adherence) / sum(in_adherence + non_adherence)`` over employee-days
    with both measures, NULL when that sum is 0; ``employees`` counts distinct ids.
    """
    latest = newest_adherence(with_record_date(adherence))
    named = attach_username(latest, employees)
    rostered = enrich_with_roster(named, roster, "username", "record_date", ["team_name"])
    both = F.col("in_adherence").isNotNull() & F.col("non_adherence").isNotNull()
    total_in = F.sum(F.when(both, F.col("in_adherence")))
    total = F.sum(F.when(both, F.col("in_adherence") + F.col("non_adherence")))
    return (
        rostered.groupBy("record_date", "team_name")
        .agg(
            F.count_distinct("employee_id").alias("employees"),
            F.coalesce(total_in, F.lit(0).cast("long")).alias("in_adherence"),
            F.coalesce(total - total_in, F.lit(0).cast("long")).alias("non_adherence"),
            percent(total_in, total).alias("adherence_pct"),
        )
        .orderBy("record_date", "team_name")
    )


def occupancy_percentage(activity: DataFrame, labels: Sequence[tuple[str, str]] = OCCUPANCY_LABELS) -> DataFrame:
    """Busy share of in-service, ready and after-call-work time per employee and UTC start day.

    Uses the newest capture of each event. Totals count non-NULL durations (0 if
    none); occupancy is ``100 x (in_service + after_call_work) / (all three)``, NULL if
    that sum is 0.
    """
    events = parsed_activity(activity)

    def non_null_total(label: str) -> Column:
        return F.coalesce(F.sum(F.when(F.col("activity") == label, F.col("duration"))), F.lit(0).cast("long"))

    totals = daily_label_totals(events, labels, total=non_null_total)
    busy = F.col("in_service") + F.col("after_call_work")
    return totals.select(
        "employee_id",
        "start_date",
        "in_service",
        "ready",
        "after_call_work",
        percent(busy, busy + F.col("ready")).alias("occupancy_pct"),
    )


def adherence_occupancy_job(spark: SparkSession, tables_dir: str, as_of: AsOf = None, months: int = 13) -> DataFrame:
    t = Tables(spark, tables_dir)
    return adherence_occupancy(t.adherence, t.employee_info, t.activity_log, t.operations_info, as_of, months)


def adherence_occupancy_deduped_job(spark: SparkSession, tables_dir: str, as_of: AsOf = None, months: int = 13) -> DataFrame:
    t = Tables(spark, tables_dir)
    return adherence_occupancy(
        t.adherence, t.employee_info, t.activity_log, t.operations_info, as_of, months, dedupe_activity=True
    )


def adherence_percentage_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return adherence_percentage(Tables(spark, tables_dir).adherence)


def team_daily_adherence_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return team_daily_adherence(t.adherence, t.employee_info, t.operations_info)


def occupancy_percentage_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return occupancy_percentage(Tables(spark, tables_dir).activity_log)
