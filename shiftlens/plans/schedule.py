"""Published schedule reports over ``planned_activity``.

A day's segments form one schedule version; re-publishing creates a newer version.
The newest version is kept whole with a ``rank`` window per (employee, day), planned
with a per-key group limit on both sides of the shuffle. Day totals are computed per
employee-day before the directory and roster joins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shiftlens.functions.columns import date_literal
from shiftlens.functions.intervals import minutes_between
from shiftlens.functions.timeparse import format_clock, parse_iso_date, parse_timestamp, seconds_of_day, shift_clock
from shiftlens.operators.latest import latest_version_rows
from shiftlens.operators.lookup import attach_username, enrich_with_roster
from shiftlens.plans.common import parsed_activity
from shiftlens.sources.tables import Tables

# Segments that do not count as scheduled work.
UNAPPROVED_REMOTE = "Remote Work - Unapproved"
AGENT_ROSTER_ATTRIBUTES = ["supervisor_name", "team_name", "department", "organization", "employment_status", "role_function"]


def is_work() -> Column:
    """True for segments that count as scheduled work."""
    return F.col("activity").isNotNull() & (F.col("activity") != UNAPPROVED_REMOTE)


def schedule_segments(planned: DataFrame) -> DataFrame:
    """Segments, repeated ones too, with parsed ``start_time``/``end_time``, ``work_date`` and ``version``.

    Rows whose start, end or version text is unreadable drop.
    """
    return (
        planned.select(
            "employee_id",
            "activity",
            parse_timestamp("start_time").alias("start_time"),
            parse_timestamp("end_time").alias("end_time"),
            parse_iso_date("period").alias("version"),
        )
        .filter(F.col("start_time").isNotNull() & F.col("end_time").isNotNull() & F.col("version").isNotNull())
        .withColumn("work_date", F.to_date("start_time"))
    )


def latest_schedule_version(planned: DataFrame, start=None, end=None, keep_repeats: bool = False) -> DataFrame:
    """Every segment of the newest schedule version per employee and work day.

    Older versions never fill in. ``start``/``end`` optionally bound the work days
    (inclusive); the bound is applied before the window since the day is part of the key.
    ``keep_repeats`` leaves repeated rows in, which saves a shuffle where they don't matter.
    """
    segments = schedule_segments(planned if keep_repeats else planned.distinct())
    if start is not None:
        segments = segments.filter(F.col("work_date") >= date_literal(start))
    if end is not None:
        segments = segments.filter(F.col("work_date") <= date_literal(end))
    return latest_version_rows(segments, ["employee_id", "work_date"], "version").select(
        "employee_id", "activity", "start_time", "end_time", "work_date", "version"
    )


def scheduled_work(planned: DataFrame, start=None, end=None) -> DataFrame:
    """Newest-version segments that count as work: unapproved remote work and NULL activity removed."""
    newest = latest_schedule_version(planned, start, end, keep_repeats=True)
    return newest.filter(is_work())


def daily_schedule(
    planned: DataFrame,
    employees: DataFrame,
    roster: DataFrame,
    start="2025-06-01",
    end="2025-06-30",
    organization: str = "ExampleCorp",
    offset_hours: float = -7,
    overnight: bool = False,
) -> DataFrame:
    """Earliest scheduled start and latest scheduled end per employee-day, with roster attributes.

    By default both ends are compared as clock text, so an end after midnight loses
    to any later-looking clock; ``overnight=True`` compares full timestamps instead.
    Both clocks move by ``offset_hours`` with wrap-around at midnight; ``work_date``
    does not move. Only roster rows of ``organization`` are kept.
    """
    work = scheduled_work(planned, start, end)
    if overnight:
        day = work.groupBy("employee_id", "work_date").agg(
            seconds_of_day(F.min("start_time")).alias("_start_s"), seconds_of_day(F.max("end_time")).alias("_end_s")
        )
    else:
        day = work.groupBy("employee_id", "work_date").agg(
            F.min(seconds_of_day("start_time")).alias("_start_s"), F.max(seconds_of_day("end_time")).alias("_end_s")
        )
    clocks = day.select(
        "employee_id",
        "work_date",
        format_clock(shift_clock("_start_s", offset_hours)).alias("scheduled_start"),
        format_clock(shift_clock("_end_s", offset_hours)).alias("scheduled_end"),
    )
    named = attach_username(clocks, employees)
    org_roster = roster.filter(F.col("organization") == organization)
    rostered = enrich_with_roster(named, org_roster, "username", "work_date", AGENT_ROSTER_ATTRIBUTES)
    return rostered.select(
        "work_date", "scheduled_start", "scheduled_end", "username", *AGENT_ROSTER_ATTRIBUTES
    ).orderBy("work_date", "team_name", "username")


def schedule_changes(planned: DataFrame) -> DataFrame:
    """What each re-published version changed for an employee's day, against the version before it.

    A version's times span its work segments and are NULL if it has none. ``changed`` is
    false only if both versions hold the same set of work segments. ``notice_days`` is
    negative for a version published after the day. The day's oldest version has no row.
    """
    segment = F.struct("activity", "start_time", "end_time")
    versions = schedule_segments(planned).groupBy("employee_id", "work_date", "version").agg(
        F.min(F.when(is_work(), F.col("start_time"))).alias("planned_start"),
        F.max(F.when(is_work(), F.col("end_time"))).alias("planned_end"),
        F.sort_array(F.collect_set(F.when(is_work(), segment))).alias("_segments"),
    )
    by_version = Window.partitionBy("employee_id", "work_date").orderBy("version")
    before = {name: F.lag(name).over(by_version) for name in ("version", "planned_start", "planned_end", "_segments")}
    return versions.select(
        "employee_id",
        "work_date",
        "version",
        "planned_start",
        "planned_end",
        before["version"].alias("prev_version"),
        before["planned_start"].alias("prev_start"),
        before["planned_end"].alias("prev_end"),
        (F.col("_segments") != before["_segments"]).alias("changed"),
        F.date_diff("work_date", "version").alias("notice_days"),
    ).filter(F.col("prev_version").isNotNull())


def schedule_start_lateness(planned: DataFrame, activity: DataFrame) -> DataFrame:
    """Minutes between each employee-day's first scheduled start and first actual activity start.

    Actual starts come from newest activity captures on the same UTC date; negative
    when early, NULL without activity.
    """
    planned_days = scheduled_work(planned).groupBy("employee_id", "work_date").agg(
        F.min("start_time").alias("planned_start")
    )
    actual_days = (
        parsed_activity(activity)
        .groupBy("employee_id", F.col("start_date").alias("work_date"))
        .agg(F.min("start").alias("actual_start"))
    )
    return (
        planned_days.join(actual_days, ["employee_id", "work_date"], "left")
        .withColumn("late_minutes", minutes_between("planned_start", "actual_start"))
        .select("employee_id", "work_date", "planned_start", "actual_start", "late_minutes")
    )


def daily_schedule_job(
    spark: SparkSession,
    tables_dir: str,
    start="2025-06-01",
    end="2025-06-30",
    organization: str = "ExampleCorp",
    offset_hours: float = -7,
) -> DataFrame:
    t = Tables(spark, tables_dir)
    return daily_schedule(t.planned_activity, t.employee_info, t.agent_info, start, end, organization, offset_hours)


def daily_schedule_overnight_job(
    spark: SparkSession,
    tables_dir: str,
    start="2025-06-01",
    end="2025-06-30",
    organization: str = "ExampleCorp",
    offset_hours: float = -7,
) -> DataFrame:
    t = Tables(spark, tables_dir)
    return daily_schedule(t.planned_activity, t.employee_info, t.agent_info, start, end, organization, offset_hours, True)


def schedule_changes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return schedule_changes(Tables(spark, tables_dir).planned_activity)


def latest_schedule_version_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return latest_schedule_version(Tables(spark, tables_dir).planned_activity)


def schedule_start_lateness_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return schedule_start_lateness(t.planned_activity, t.activity_log)
