"""Productive hours delivered per work group, by local (America/Denver) day.

Plan shape: newest capture per event (window on the event key) -> local date ->
partial aggregate per (employee, local day, activity) -> username -> roster
row of that day -> work group pairs -> final aggregate per day. Aggregating before
the joins means a login that holds a large share of all events reaches the roster
join as one row per day and activity, so the join has no hot key.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftlens.functions.numeric import percent, round_half_up_ratio
from shiftlens.functions.timeparse import days_back_cutoff, local_date
from shiftlens.operators.latest import newest_activity_captures
from shiftlens.operators.groups import grouped_activities, grouped_pair_flags, tag_work_groups, work_group_pairs
from shiftlens.operators.lookup import attach_username, enrich_with_roster
from shiftlens.plans.common import AsOf, parsed_activity, resolve_as_of
from shiftlens.sources.tables import Tables

LOCAL_ZONE = "America/Denver"
# Work groups reported as columns of the daily delivery report, in column order.
REPORT_GROUPS = (
    "Credit",
    "Support",
    "Inbound",
    "Outbound",
    "Messaging",
    "Processing",
    "Verification",
    "Automation",
    "Chat Inbound",
    "Chat Messaging",
)


def hours_column(group_name: str) -> str:
    """Output column of a work group: lower-cased, spaces as underscores, suffixed ``_hours``."""
    return group_name.lower().replace(" ", "_") + "_hours"


def local_events(
    activity: DataFrame, zone: str = LOCAL_ZONE, since: Column | None = None, groups: DataFrame | None = None
) -> DataFrame:
    """Newest activity events with ``activity_date``, the start's calendar date in ``zone``.

    ``since`` keeps events whose UTC start date is on or after it, and ``groups`` those with
    an activity that some work group lists. Both are part of an event's identity, so they
    apply before the newest-capture window and spare its shuffle.
    """
    if groups is not None:
        activity = grouped_activities(activity, groups)
    events = parsed_activity(activity, newest=False)
    if since is not None:
        events = events.filter(F.col("start_date") >= since)
    return newest_activity_captures(events).withColumn("activity_date", local_date("start", zone))


def daily_activity_rollup(events: DataFrame) -> DataFrame:
    """Partial totals per employee, local day and activity: ``seconds`` (NULL if all NULL) and ``events``."""
    return events.groupBy("employee_id", "activity_date", "activity").agg(
        F.sum("duration").alias("seconds"), F.count(F.lit(1)).alias("events")
    )


def rostered_rollup(events: DataFrame, employees: DataFrame, roster: DataFrame) -> DataFrame:
    """Daily activity totals with the roster ``team_name`` of each employee's local day.

    Employees absent from the directory drop; a day missing from the roster drops; a
    day listed twice counts twice.
    """
    named = attach_username(daily_activity_rollup(events), employees)
    return enrich_with_roster(named, roster, "username", "activity_date", ["team_name"])


def delivery_hours(
    activity: DataFrame,
    employees: DataFrame,
    roster: DataFrame,
    groups: DataFrame,
    as_of: AsOf = None,
    days: int = 30,
    zone: str = LOCAL_ZONE,
    report_groups: Sequence[str] = REPORT_GROUPS,
) -> DataFrame:
    """Productive hours per local day, one column per work group, oldest day first.

    Keeps events whose UTC start date is on or after ``as_of`` minus ``days`` days
    (``as_of`` defaults to the latest start date), so the first local day may be
    partial. Hours are summed seconds / 3600, rounded half up to 2 places; 0.0 when the
    group has no known durations that day, but NULL if no other group has events either. Days
    without any grouped event have no row.
    """
    starts = parsed_activity(activity, newest=False)
    run_date = resolve_as_of(as_of, F.col("start_date"), starts)
    events = local_events(activity, zone, days_back_cutoff(run_date, days), groups)
    tagged = tag_work_groups(rostered_rollup(events, employees, roster), groups)

    def group_hours(name: str) -> Column:
        seconds = F.sum(F.when(F.col("group_name") == name, F.col("seconds")).otherwise(0))
        return round_half_up_ratio(seconds, F.lit(3600)).alias(hours_column(name))

    return (
        tagged.groupBy("activity_date")
        .agg(*[group_hours(g) for g in report_groups])
        .orderBy("activity_date")
    )


def team_delivery_hours(
    activity: DataFrame, employees: DataFrame, roster: DataFrame, groups: DataFrame, zone: str = LOCAL_ZONE
) -> DataFrame:
    """Productive hours and event count per local day, work group and team, over all days."""
    tagged = tag_work_groups(rostered_rollup(local_events(activity, zone, groups=groups), employees, roster), groups)
    return (
        tagged.groupBy("activity_date", "group_name", "team_name")
        .agg(
            round_half_up_ratio(F.sum("seconds"), F.lit(3600)).alias("hours"),
            F.sum("events").alias("events"),
        )
        .orderBy("activity_date", "group_name", "team_name")
    )


def tagged_activity(
    activity: DataFrame, employees: DataFrame, roster: DataFrame, groups: DataFrame, zone: str = LOCAL_ZONE
) -> DataFrame:
    """Newest activity events with local day, roster team and every work group listing them.

    Event-level output, so nothing is aggregated before the roster join; adaptive
    execution splits a hot (email, day) partition of the join.
    """
    named = attach_username(local_events(activity, zone, groups=groups), employees)
    rostered = enrich_with_roster(named, roster, "username", "activity_date", ["team_name"])
    return tag_work_groups(rostered, groups).select(
        "employee_id", "activity", "start_time", "activity_date", "team_name", "group_name", "duration"
    )


def activity_group_coverage(
    activity: DataFrame, employees: DataFrame, roster: DataFrame, groups: DataFrame, zone: str = LOCAL_ZONE
) -> DataFrame:
    """Share of newest activity seconds per local day and roster team that falls in a work group.

    A NULL team is its own row. ``grouped_seconds`` counts each event once even if
    several groups list its (team, activity) pair.
    """
    rolled = rostered_rollup(local_events(activity, zone), employees, roster)
    pairs = grouped_pair_flags(groups).select(
        F.col("team_name").alias("_pair_team"), F.col("activity").alias("_pair_activity"), F.lit(True).alias("_listed")
    )
    flagged = rolled.join(
        pairs,
        (F.col("team_name") == F.col("_pair_team")) & (F.col("activity") == F.col("_pair_activity")),
        "left",
    )
    return (
        flagged.groupBy("activity_date", "team_name")
        .agg(
            F.coalesce(F.sum("seconds"), F.lit(0).cast("long")).alias("total_seconds"),
            F.coalesce(F.sum(F.when(F.col("_listed"), F.col("seconds"))), F.lit(0).cast("long")).alias(
                "grouped_seconds"
            ),
        )
        .withColumn("share_pct", percent(F.col("grouped_seconds"), F.col("total_seconds")))
        .orderBy("activity_date", "team_name")
    )


def delivery_hours_job(
    spark: SparkSession, tables_dir: str, as_of: AsOf = None, days: int = 30, report_groups: Sequence[str] = REPORT_GROUPS
) -> DataFrame:
    t = Tables(spark, tables_dir)
    return delivery_hours(
        t.activity_log, t.employee_info, t.operations_info, t.activity_groups, as_of, days, report_groups=report_groups
    )


def team_delivery_hours_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return team_delivery_hours(t.activity_log, t.employee_info, t.operations_info, t.activity_groups)


def tagged_activity_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return tagged_activity(t.activity_log, t.employee_info, t.operations_info, t.activity_groups)


def activity_group_coverage_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return activity_group_coverage(t.activity_log, t.employee_info, t.operations_info, t.activity_groups)


def work_group_pairs_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return work_group_pairs(Tables(spark, tables_dir).activity_groups)
