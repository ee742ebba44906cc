"""Directory and roster reports: canonical usernames, roster gaps, duplicates, history
and unknown employee ids.

Fact tables are aggregated to one row per employee (and day) before they meet the
directory or roster, so join inputs stay proportional to employees x days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shiftlens.operators.latest import canonical_username
from shiftlens.operators.ordered import consecutive_runs
from shiftlens.plans.common import parsed_activity
from shiftlens.sources.schemas import ROSTER_ATTRIBUTES
from shiftlens.sources.tables import Tables


def roster_gaps(activity: DataFrame, employees: DataFrame, roster: DataFrame) -> DataFrame:
    """Employee-days with newest activity but no roster row for the employee's username that day.

    Employees without a username drop. ``events`` counts the day's events.
    """
    daily = parsed_activity(activity).groupBy("employee_id", "start_date").agg(F.count(F.lit(1)).alias("events"))
    users = canonical_username(employees).filter(F.col("username").isNotNull())
    named = daily.join(users, "employee_id")
    listed = roster.select(F.col("email").alias("_email"), F.col("record_date").alias("_day")).distinct()
    missing = named.join(
        listed,
        (F.col("username") == F.col("_email")) & (F.col("start_date") == F.col("_day")),
        "left_anti",
    )
    return missing.select("employee_id", "username", "start_date", "events")


def roster_duplicates(roster: DataFrame) -> DataFrame:
    """Roster days listed more than once for one exact email, with row and distinct team counts."""
    return (
        roster.groupBy("email", "record_date")
        .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("team_name").alias("teams"))
        .filter(F.col("rows") >= 2)
        .orderBy("email", "record_date")
    )


def roster_history(roster: DataFrame, attributes: list[str] | None = None) -> DataFrame:
    """Validity ranges per email: maximal runs of consecutive days with identical attributes.

    NULL attributes compare equal. A day with several distinct attribute rows for an
    email is left out and breaks the run. Each email's days are numbered by a window
    per (email, attributes), which is bounded by the calendar, not by data volume.
    """
    attrs = attributes or ROSTER_ATTRIBUTES
    days = roster.select("email", "record_date", *attrs).distinct()
    per_day = Window.partitionBy("email", "record_date")
    single = days.withColumn("_versions", F.count(F.lit(1)).over(per_day)).filter(F.col("_versions") == 1)
    runs = consecutive_runs(single, ["email", *attrs], "record_date")
    return (
        runs.groupBy("email", "run_id", *attrs)
        .agg(F.min("record_date").alias("valid_from"), F.max("record_date").alias("valid_to"))
        .select("email", "valid_from", "valid_to", *attrs)
    )


def unknown_employees(
    employees: DataFrame, activity: DataFrame, adherence: DataFrame, planned: DataFrame
) -> DataFrame:
    """Employee ids present in a fact table but absent from the directory, with row counts per table."""
    counts = None
    for name, facts in (("activity_log", activity), ("adherence", adherence), ("planned_activity", planned)):
        per_id = facts.groupBy("employee_id").agg(F.count(F.lit(1)).alias("rows"))
        tagged = per_id.select(F.lit(name).alias("table_name"), "employee_id", "rows")
        counts = tagged if counts is None else counts.unionByName(tagged)
    known = employees.select("employee_id").distinct()
    return (
        counts.join(known, "employee_id", "left_anti")
        .select("table_name", "employee_id", "rows")
        .orderBy("table_name", "employee_id")
    )


def canonical_username_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return canonical_username(Tables(spark, tables_dir).employee_info).orderBy("employee_id")


def roster_gaps_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return roster_gaps(t.activity_log, t.employee_info, t.operations_info)


def roster_duplicates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return roster_duplicates(Tables(spark, tables_dir).operations_info)


def roster_history_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return roster_history(Tables(spark, tables_dir).operations_info)


def unknown_employees_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return unknown_employees(t.employee_info, t.activity_log, t.adherence, t.planned_activity)
