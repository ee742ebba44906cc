"""Next week's staffing: the agents that forecast calls need against the agents who are scheduled."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftlens.functions.columns import date_literal
from shiftlens.functions.timeparse import parse_iso_date
from shiftlens.plans.attendance import PRODUCTION, schedule_adherence_intervals
from shiftlens.plans.forecast import staffing_requirement
from shiftlens.plans.organization import employee_roster
from shiftlens.sources.tables import Tables

DAYS = 7


def scheduled_agents(
    planned: DataFrame,
    activity_map: DataFrame,
    employees: DataFrame,
    roster: DataFrame,
    team_departments: DataFrame,
    as_of: str | date,
    minutes: int = 15,
) -> DataFrame:
    """Agents planned for production per interval and call department, as published before ``as_of``.

    A person belongs to the department that their team answers, by the newest roster row before
    ``as_of``. People without one are left out.
    """
    day = date_literal(as_of)
    published = planned.filter(parse_iso_date("period") < day)
    nothing_done = published.sparkSession.createDataFrame([], "employee_id BIGINT, activity STRING, start_time STRING, duration BIGINT, period TIMESTAMP_NTZ")
    work = schedule_adherence_intervals(published, nothing_done, activity_map, minutes).filter(F.col("activity") == PRODUCTION)
    snapshots = employee_roster(employees, roster.filter(F.col("record_date") < day))
    teams = snapshots.groupBy("employee_id").agg(F.max_by("team_name", "roster_date").alias("team_name"))
    placed = work.join(teams.join(team_departments, "team_name"), "employee_id")
    return placed.groupBy("interval_start", "department").agg((F.sum("planned_minutes") / minutes).alias("scheduled_agents"))


def staffing_gap(
    calls: DataFrame,
    skill_map: DataFrame,
    planned: DataFrame,
    activity_map: DataFrame,
    employees: DataFrame,
    roster: DataFrame,
    team_departments: DataFrame,
    as_of: str | date,
    minutes: int = 15,
) -> DataFrame:
    """Required and scheduled agents per interval and department for the seven days from ``as_of`` on.

    Nothing dated ``as_of`` or later is looked at, so a past week's gap can be worked out again. A
    negative ``gap`` means that agents are missing.
    """
    first = date_literal(as_of).cast("timestamp_ntz")
    known = calls.filter(F.col("call_timestamp") < first)
    # The forecast covers whole weeks, and the seven days may reach into a second one.
    ahead = staffing_requirement(known, skill_map, as_of, minutes=minutes)
    week = ahead.filter((F.col("interval_start") >= first) & (F.col("interval_start") < F.timestamp_add("DAY", F.lit(DAYS), first)))
    scheduled = scheduled_agents(planned, activity_map, employees, roster, team_departments, as_of, minutes)
    return (
        week.join(scheduled, ["interval_start", "department"], "left")
        .select(
            "interval_start",
            "department",
            "forecast_calls",
            F.coalesce("avg_handle_time", F.lit(0.0)).alias("forecast_handle_time"),
            F.coalesce("agents_required", F.lit(0)).cast("long").alias("required_agents"),
            F.coalesce("scheduled_agents", F.lit(0.0)).alias("scheduled_agents"),
        )
        .withColumn("gap", F.col("scheduled_agents") - F.col("required_agents"))
    )


def staffing_gap_job(spark: SparkSession, tables_dir: str, as_of: str | date = "2025-06-02") -> DataFrame:
    t = Tables(spark, tables_dir)
    return staffing_gap(
        t.call_center_logs, t.skill_map, t.planned_activity, t.activity_map, t.employee_info, t.operations_info, t.team_departments, as_of
    )
