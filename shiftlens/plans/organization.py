"""Who belonged where on each day, and what companies, departments and teams delivered.

Reports that join the roster of the exact day lose the days without a snapshot. Here the newest
snapshot on or before the day holds, and emails match logins whatever their case.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shiftlens.functions.columns import ColumnOrName, as_column
from shiftlens.functions.numeric import percent
from shiftlens.functions.timeparse import local_date, month_start, parse_month_first_date, parse_timestamp, week_start
from shiftlens.operators.groups import grouped_activities, grouped_pair_flags, tag_work_groups
from shiftlens.operators.latest import as_of_join
from shiftlens.operators.lookup import attach_username, enrich_with_roster
from shiftlens.operators.similar import close_pairs
from shiftlens.plans.adherence import adherence_percentage
from shiftlens.plans.delivery import LOCAL_ZONE, daily_activity_rollup, local_events
from shiftlens.plans.queue import with_department
from shiftlens.sources.tables import Tables

#: Roster attributes in the order that decides between several rows of one day.
ATTRIBUTES = ("team_name", "department", "company_name", "supervisor_name")
LEVELS = ("total", "company", "department", "team")
#: A month's hours are closed when this day of the next month begins.
CLOSING_DAY = 4


def login_key(login: ColumnOrName) -> Column:
    """A login as it is compared: in lower case, without spaces around it."""
    return F.trim(F.lower(as_column(login)))


def employee_roster(employees: DataFrame, roster: DataFrame) -> DataFrame:
    """One roster row per employee and snapshot day (``employee_id, roster_date`` and the attributes).

    All logins of an employee count. Of several rows of a day, the one with the greatest attributes is kept.
    """
    greatest = F.max(F.struct(*ATTRIBUTES)).alias("_row")
    snapshots = roster.groupBy(login_key("email").alias("_login"), F.col("record_date").alias("roster_date")).agg(greatest)
    logins = employees.select("employee_id", login_key("username").alias("_login")).distinct()
    held = snapshots.join(logins, "_login").groupBy("employee_id", "roster_date").agg(F.max("_row").alias("_row"))
    return held.select("employee_id", "roster_date", "_row.*")


def employee_day_roster(
    adherence: DataFrame, activity: DataFrame, employees: DataFrame, roster: DataFrame, zone: str = LOCAL_ZONE
) -> DataFrame:
    """Every employee-day with adherence or activity, and the roster attributes in force on it.

    ``roster_date`` tells how old they are. Days before the first snapshot, and people without any,
    stay with NULL attributes.
    """
    worked = activity.select("employee_id", local_date(parse_timestamp("start_time"), zone).alias("work_date"))
    rated = adherence.select("employee_id", parse_month_first_date("day").alias("work_date"))
    days = worked.distinct().unionByName(rated).filter(F.col("work_date").isNotNull()).distinct()
    return _with_roster(days, "work_date", employees, roster).select(
        "employee_id", "work_date", "roster_date", "supervisor_name", "team_name", "department", "company_name"
    )


def _with_roster(days: DataFrame, day: str, employees: DataFrame, roster: DataFrame) -> DataFrame:
    found = as_of_join(days, employee_roster(employees, roster), "employee_id", day, "roster_date", "_roster")
    return found.select("*", "_roster.*").drop("_roster")


def organization_adherence(adherence: DataFrame, employees: DataFrame, roster: DataFrame) -> DataFrame:
    """Monthly adherence and headcount on four levels: all, per company, per department and per team.

    People count once on each level, however often they change teams. ``adherence_pct`` covers the
    days on which both measures are known.
    """
    known = F.col("in_adherence").isNotNull() & F.col("non_adherence").isNotNull()
    days = _with_roster(adherence_percentage(adherence), "record_date", employees, roster)
    # One row per person and team first, so that counting people on each level moves few rows.
    people = days.groupBy(month_start("record_date").alias("month"), "company_name", "department", "team_name", "employee_id").agg(
        F.count("*").alias("days"),
        F.sum(F.when(known, F.col("in_adherence"))).alias("kept"),
        F.sum(F.when(known, F.col("in_adherence") + F.col("non_adherence"))).alias("planned"),
    )
    columns = ["month", "company_name", "department", "team_name"]
    sets = [[F.col(c) for c in columns[: size + 1]] for size in range(len(LEVELS))]
    # The grouping id has a one for each column left out: 7, 3, 1 and 0.
    level = F.array_position(F.array(*[F.lit(2**size - 1) for size in (3, 2, 1, 0)]), F.grouping_id().cast("int")).cast("int")
    return (
        people.groupingSets(sets, *columns)
        .agg(
            F.element_at(F.array(*map(F.lit, LEVELS)), level).alias("level"),
            F.count_distinct("employee_id").alias("employees"),
            F.sum("days").alias("employee_days"),
            percent(F.sum("kept"), F.sum("planned")).alias("adherence_pct"),
        )
        .select("month", "level", "company_name", "department", "team_name", "employees", "employee_days", "adherence_pct")
    )


def monthly_delivery_close(
    activity: DataFrame, employees: DataFrame, roster: DataFrame, groups: DataFrame, zone: str = LOCAL_ZONE
) -> DataFrame:
    """Delivered hours per local day and work group as known when the month was closed, and as known now.

    Both states come from one pass over the captures: the newest of all, and the newest of those stored
    before the close. ``late_events`` had no capture by then.
    """
    captures = grouped_activities(activity, groups).withColumn("activity_date", local_date(parse_timestamp("start_time"), zone))
    closes = F.date_add(F.add_months(month_start("activity_date"), 1), CLOSING_DAY - 1).cast("timestamp_ntz")
    capture = F.struct("period", "duration")
    events = (
        captures.filter(F.col("activity_date").isNotNull())
        .groupBy("employee_id", "activity", "start_time", "activity_date")
        .agg(F.max(capture).alias("_now"), F.max(F.when(F.col("period") < closes, capture)).alias("_closed"))
    )
    days = events.groupBy("employee_id", "activity_date", "activity").agg(
        F.sum("_closed.duration").alias("closed"),
        F.sum("_now.duration").alias("current"),
        F.count_if(F.col("_closed").isNull()).alias("late"),
    )
    rostered = enrich_with_roster(attach_username(days, employees), roster, "username", "activity_date", ["team_name"])

    def hours(seconds: str) -> Column:
        return F.coalesce(F.sum(seconds), F.lit(0)) / F.lit(3600.0)

    return (
        tag_work_groups(rostered, groups)
        .groupBy("activity_date", "group_name")
        .agg(hours("closed").alias("closed_hours"), hours("current").alias("current_hours"), F.sum("late").alias("late_events"))
        .withColumn("adjustment_hours", F.col("current_hours") - F.col("closed_hours"))
        .select("activity_date", "group_name", "closed_hours", "current_hours", "adjustment_hours", "late_events")
    )


def department_utilization(
    calls: DataFrame,
    skill_map: DataFrame,
    activity: DataFrame,
    employees: DataFrame,
    roster: DataFrame,
    groups: DataFrame,
    team_departments: DataFrame,
    zone: str = LOCAL_ZONE,
) -> DataFrame:
    """Hours that each department's calls took against the productive hours of its teams, per local week.

    An event counts once for a department, also if the roster lists its day twice. A week with only one
    of both sides stays, with 0 for the other.
    """
    handled = (
        with_department(calls, skill_map)
        .groupBy(week_start(local_date("call_timestamp", zone)).alias("week_start"), "department")
        .agg(F.count("*").alias("calls"), (F.coalesce(F.sum("handle_time"), F.lit(0)) / F.lit(3600.0)).alias("handled_hours"))
    )
    days = attach_username(daily_activity_rollup(local_events(activity, zone, groups=groups)), employees)
    rostered = enrich_with_roster(days, roster, "username", "activity_date", ["team_name"])
    productive = rostered.join(grouped_pair_flags(groups), ["team_name", "activity"], "left_semi")
    productive = productive.join(team_departments.select("team_name", "department"), "team_name")
    delivered = (
        productive.dropDuplicates(["employee_id", "activity_date", "activity", "department"])
        .groupBy(week_start("activity_date").alias("week_start"), "department")
        .agg((F.coalesce(F.sum("seconds"), F.lit(0)) / F.lit(3600.0)).alias("productive_hours"), F.count_distinct("employee_id").alias("agents"))
    )
    both = handled.join(delivered, ["week_start", "department"], "full").fillna(0)
    return both.select(
        "week_start",
        "department",
        "calls",
        "handled_hours",
        "productive_hours",
        "agents",
        percent("handled_hours", "productive_hours").alias("utilization_pct"),
    )


def roster_login_matches(employees: DataFrame, *rosters: DataFrame) -> DataFrame:
    """The directory logins closest to each roster email that equals none exactly.

    Emails and logins are compared in lower case and without spaces around them, and at most two
    typing errors apart. All logins at the smallest distance are proposed; ``ambiguous`` tells that they
    belong to several employees. An email without a proposal keeps one row.
    """
    emails = rosters[0].select("email")
    for other in rosters[1:]:
        emails = emails.unionByName(other.select("email"))
    logins = employees.select("employee_id", "username").distinct()
    unknown = emails.groupBy("email").agg(F.count("*").alias("roster_rows"))
    unknown = unknown.join(logins, F.col("email") == F.col("username"), "left_anti").withColumn("_email", login_key("email"))
    keyed = logins.withColumn("_login", login_key("username"))
    same = unknown.join(keyed, F.col("_email") == F.col("_login"), "left_semi")
    # Only emails without a login that differs in case or spaces alone are searched for errors.
    searched = unknown.join(keyed, F.col("_email") == F.col("_login"), "left_anti")
    pairs = close_pairs(searched, keyed, "_email", "_login")
    exact = same.select("_email", F.col("_email").alias("_login"), F.lit(0).alias("distance")).distinct()
    closest = Window.partitionBy("_email")
    nearest = exact.unionByName(pairs).withColumn("_least", F.min("distance").over(closest)).filter("distance = _least")
    proposed = nearest.join(keyed, "_login").groupBy("_email", "username", "distance").agg(
        F.min("employee_id").alias("_first"), F.max("employee_id").alias("_last")
    )
    found = unknown.join(proposed, "_email", "left")
    email = Window.partitionBy("email")
    several = F.min("_first").over(email) != F.max("_last").over(email)
    return found.select("email", "username", "distance", "roster_rows", F.coalesce(several, F.lit(False)).alias("ambiguous"))


def roster_login_matches_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return roster_login_matches(t.employee_info, t.operations_info, t.agent_info)


def employee_day_roster_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return employee_day_roster(t.adherence, t.activity_log, t.employee_info, t.operations_info)


def organization_adherence_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return organization_adherence(t.adherence, t.employee_info, t.operations_info)


def monthly_delivery_close_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return monthly_delivery_close(t.activity_log, t.employee_info, t.operations_info, t.activity_groups)


def department_utilization_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return department_utilization(
        t.call_center_logs, t.skill_map, t.activity_log, t.employee_info, t.operations_info, t.activity_groups, t.team_departments
    )
