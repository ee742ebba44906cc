"""Planned against actual work: per interval, team and week, and each employee's day state by state.

Time that several rows of one side cover counts once. Spans are first cut into intervals
or days, so what one task sorts is bounded by an interval or a day of one employee, also
for a login that many people share.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shiftlens.functions.intervals import interval_start, interval_width_micros
from shiftlens.functions.numeric import percent
from shiftlens.functions.timeparse import MICROS_PER_SECOND, epoch_micros, epoch_start, local_date, week_start
from shiftlens.operators.groups import grouped_pair_flags
from shiftlens.operators.intervals import covered_time, overlapping_pairs
from shiftlens.operators.latest import canonical_username
from shiftlens.operators.lookup import attach_username, lookup
from shiftlens.plans.adherence import adherence_percentage, occupancy_percentage
from shiftlens.plans.common import parsed_activity
from shiftlens.plans.delivery import LOCAL_ZONE
from shiftlens.plans.schedule import schedule_start_lateness, scheduled_work
from shiftlens.sources.tables import Tables

MICROS_PER_HOUR = 3600 * MICROS_PER_SECOND
#: The category of activities that count as staffing an interval.
PRODUCTION = "Production"


def _planned_spans(planned: DataFrame) -> DataFrame:
    """Newest scheduled work as ``employee_id, activity, start, from_us, to_us``."""
    return scheduled_work(planned).select(
        "employee_id",
        "activity",
        F.col("start_time").alias("start"),
        epoch_micros("start_time").alias("from_us"),
        epoch_micros("end_time").alias("to_us"),
    )


def _actual_spans(activity: DataFrame) -> DataFrame:
    """Newest events of a known length as ``employee_id, activity, start, from_us, to_us``."""
    begins = epoch_micros("start")
    return parsed_activity(activity).filter(F.col("duration") >= 0).select(
        "employee_id",
        "activity",
        "start",
        begins.alias("from_us"),
        (begins + F.col("duration") * MICROS_PER_SECOND).alias("to_us"),
    )


def _cut(spans: DataFrame, minutes: int) -> DataFrame:
    """One row per interval that a span covers a part of: ``slot`` and the part as ``lo`` to ``hi``."""
    width = interval_width_micros(minutes)
    first, last = F.expr(f"floor(from_us / {width}D)"), F.expr(f"floor((to_us - 1) / {width}D)")
    return (
        spans.filter(F.col("to_us") > F.col("from_us"))
        .withColumn("slot", F.explode(F.sequence(first.cast("long"), last.cast("long"))))
        .withColumn("lo", F.greatest("from_us", F.col("slot") * width))
        .withColumn("hi", F.least("to_us", (F.col("slot") + 1) * width))
    )


def _covered_by_side(planned: DataFrame, activity: DataFrame, activity_map: DataFrame, minutes: int) -> DataFrame:
    """``employee_id, slot, activity, planned_us, actual_us`` with activities as their categories."""
    spans = _planned_spans(planned).withColumn("is_plan", F.lit(True)).unionByName(
        _actual_spans(activity).withColumn("is_plan", F.lit(False))
    )
    named = lookup(spans, "activity", activity_map, "activity", "category", "_category", default=None)
    common = named.withColumn("activity", F.coalesce("_category", "activity"))
    # Dealt out once by what all later steps group by; each of them would otherwise shuffle the pieces again.
    pieces = _cut(common, minutes).select("employee_id", "slot", "activity", "is_plan", "lo", "hi").repartition("employee_id", "slot", "activity")
    covered = covered_time(pieces, ["employee_id", "slot", "activity", "is_plan"], "lo", "hi", "_us")

    def side(is_side: Column) -> Column:
        return F.coalesce(F.sum(F.when(is_side, F.col("_us"))), F.lit(0).cast("long"))

    return covered.groupBy("employee_id", "slot", "activity").agg(
        side(F.col("is_plan")).alias("planned_us"), side(~F.col("is_plan")).alias("actual_us")
    )


def schedule_adherence_intervals(
    planned: DataFrame, activity: DataFrame, activity_map: DataFrame, minutes: int = 15
) -> DataFrame:
    """Planned and actual minutes per employee, interval and activity (NULL its own activity).

    Schedule labels and agent states meet under the category that ``activity_map`` gives
    them; an unlisted label stands for itself.
    """
    per_minute = F.lit(60.0 * MICROS_PER_SECOND)
    return _covered_by_side(planned, activity, activity_map, minutes).select(
        "employee_id",
        interval_start("slot", minutes).alias("interval_start"),
        "activity",
        (F.col("planned_us") / per_minute).alias("planned_minutes"),
        (F.col("actual_us") / per_minute).alias("actual_minutes"),
    )


def planned_actual_pairs(planned: DataFrame, activity: DataFrame, activity_map: DataFrame) -> DataFrame:
    """Each scheduled segment with every activity that ran during it, and whether that was as planned.

    ``followed`` compares the common categories. A segment without any activity gives one row. Events
    that overlap each other each give theirs.
    """
    begins = epoch_micros("start")
    events = parsed_activity(activity).select(
        "employee_id", "activity", "start_time", begins.alias("lo"), (begins + F.col("duration") * MICROS_PER_SECOND).alias("hi")
    )
    segments = scheduled_work(planned).select(
        "employee_id", "activity", "start_time", "end_time", epoch_micros("start_time").alias("lo"), epoch_micros("end_time").alias("hi")
    )

    def with_category(spans: DataFrame) -> DataFrame:
        named = lookup(spans, "activity", activity_map, "activity", "category", "_listed", default=None)
        return named.withColumn("category", F.coalesce("_listed", "activity")).drop("_listed")

    pairs = overlapping_pairs(with_category(segments.distinct()), with_category(events), "employee_id", MICROS_PER_HOUR)
    shared = F.least("left.hi", "right.hi") - F.greatest("left.lo", "right.lo")
    return pairs.select(
        F.col("left.employee_id").alias("employee_id"),
        F.col("left.activity").alias("planned_activity"),
        F.col("left.start_time").alias("planned_start"),
        F.col("left.end_time").alias("planned_end"),
        F.col("right.activity").alias("activity"),
        F.col("right.start_time").alias("start_time"),
        F.when(F.col("right").isNull(), 0.0).otherwise(shared / F.lit(float(MICROS_PER_SECOND))).alias("overlap_seconds"),
        F.coalesce(F.col("left.category") == F.col("right.category"), F.lit(False)).alias("followed"),
    )


def planned_actual_pairs_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return planned_actual_pairs(t.planned_activity, t.activity_log, t.activity_map)


def _daily_teams(roster: DataFrame) -> DataFrame:
    """``username, day, team_name``: each team that the roster lists for a person's day, once.

    Joins with it sort and merge, as its rows are far larger in memory than their files suggest.
    """
    teams = roster.select(F.col("email").alias("username"), F.col("record_date").alias("day"), "team_name").distinct()
    return teams.hint("merge")


def interval_staffing(
    planned: DataFrame,
    activity: DataFrame,
    activity_map: DataFrame,
    employees: DataFrame,
    roster: DataFrame,
    minutes: int = 15,
    zone: str = LOCAL_ZONE,
) -> DataFrame:
    """Planned and actual agents in production per interval and roster team.

    An agent counts by the share of the interval covered, in every team the roster lists
    for the local day; without one, under the NULL team.
    """
    production = _covered_by_side(planned, activity, activity_map, minutes).filter(F.col("activity") == PRODUCTION)
    dated = production.withColumn("interval_start", interval_start("slot", minutes)).withColumn(
        "day", local_date("interval_start", zone)
    )
    named = dated.join(canonical_username(employees), "employee_id", "left")
    width = F.lit(float(interval_width_micros(minutes)))
    return (
        named.join(_daily_teams(roster), ["username", "day"], "left")
        .groupBy("interval_start", "team_name")
        .agg(
            (F.sum("planned_us") / width).alias("planned_agents"),
            (F.sum("actual_us") / width).alias("actual_agents"),
        )
        .orderBy("interval_start", "team_name")
    )


def weekly_agent_scorecard(adherence: DataFrame, activity: DataFrame, planned: DataFrame) -> DataFrame:
    """Adherence, occupancy, scheduled days, absences and late starts per employee and week.

    Percentages weigh days by their seconds. An absent day has a schedule and no activity;
    a late one starts after its schedule does.
    """
    both = F.col("in_adherence").isNotNull() & F.col("non_adherence").isNotNull()
    lateness = schedule_start_lateness(planned, activity)
    one = F.lit(1).cast("long")
    sides = [
        adherence_percentage(adherence).select(
            "employee_id",
            week_start("record_date").alias("week_start"),
            F.when(both, F.col("in_adherence")).alias("adherent"),
            F.when(both, F.col("in_adherence") + F.col("non_adherence")).alias("adherence_total"),
        ),
        occupancy_percentage(activity).select(
            "employee_id",
            week_start("start_date").alias("week_start"),
            (F.col("in_service") + F.col("after_call_work")).alias("busy"),
            (F.col("in_service") + F.col("ready") + F.col("after_call_work")).alias("occupancy_total"),
        ),
        lateness.select(
            "employee_id",
            week_start("work_date").alias("week_start"),
            one.alias("scheduled"),
            F.when(F.col("actual_start").isNull(), one).alias("absent"),
            F.when(F.col("late_minutes") > 0, one).alias("late"),
        ),
    ]
    days = sides[0]
    for side in sides[1:]:
        days = days.unionByName(side, allowMissingColumns=True)

    def count(name: str) -> Column:
        return F.coalesce(F.sum(name), F.lit(0).cast("long"))

    return days.groupBy("employee_id", "week_start").agg(
        percent(F.sum("adherent"), F.sum("adherence_total")).alias("adherence_pct"),
        percent(F.sum("busy"), F.sum("occupancy_total")).alias("occupancy_pct"),
        count("scheduled").alias("scheduled_days"),
        count("absent").alias("absent_days"),
        count("late").alias("late_days"),
    )


def weekly_shrinkage(
    planned: DataFrame,
    activity: DataFrame,
    employees: DataFrame,
    roster: DataFrame,
    groups: DataFrame,
    zone: str = LOCAL_ZONE,
) -> DataFrame:
    """Share of each team's scheduled time per week that was not spent on an activity of its work groups.

    Both sides take the local date of their start and go to every team of that day's roster.
    Totals per employee and day are made before the joins, so a shared login joins as few rows.
    """
    employee_day = ["employee_id", "day"]
    segments = _planned_spans(planned).filter(F.col("to_us") > F.col("from_us")).withColumn("day", local_date("start", zone))
    scheduled = covered_time(segments, employee_day, "from_us", "to_us", "scheduled_us")
    events = _actual_spans(activity).withColumn("day", local_date("start", zone))
    worked = events.groupBy(*employee_day, "activity").agg(F.sum(F.col("to_us") - F.col("from_us")).alias("productive_us"))

    teams = _daily_teams(roster)
    grouped_teams = groups.select(F.explode("team_names").alias("team_name")).distinct()
    scheduled = attach_username(scheduled, employees).join(teams, ["username", "day"]).join(grouped_teams, "team_name", "left_semi")
    worked = attach_username(worked, employees).join(teams, ["username", "day"]).join(
        grouped_pair_flags(groups), ["team_name", "activity"], "left_semi"
    )
    sides = scheduled.select("day", "team_name", "scheduled_us").unionByName(
        worked.select("day", "team_name", "productive_us"), allowMissingColumns=True
    )

    def total(name: str) -> Column:
        return F.coalesce(F.sum(name), F.lit(0).cast("long")).alias(name)

    weeks = sides.groupBy(week_start("day").alias("week_start"), "team_name").agg(total("scheduled_us"), total("productive_us"))
    return weeks.select(
        "week_start",
        "team_name",
        (F.col("scheduled_us") / F.lit(float(MICROS_PER_HOUR))).alias("scheduled_hours"),
        (F.col("productive_us") / F.lit(float(MICROS_PER_HOUR))).alias("productive_hours"),
        percent(F.col("scheduled_us") - F.col("productive_us"), F.col("scheduled_us")).alias("shrinkage_pct"),
    ).orderBy("week_start", "team_name")


def agent_state_timeline(activity: DataFrame, zone: str = LOCAL_ZONE, minutes: int = 15) -> DataFrame:
    """Seconds per employee, local day and state between first login and last logout, and the rest.

    An event belongs to the local date of its start. Where events overlap, the one that
    started last holds the time (ties: the longest, then the greatest activity). Time without
    an event is one row with ``accounted`` false. Days are settled in blocks of ``minutes``.
    """
    events = _actual_spans(activity).withColumn("work_date", local_date("start", zone))
    event = F.struct("from_us", "to_us", "activity", "lo", "hi")
    blocks = _cut(events, minutes).groupBy("employee_id", "work_date", "slot").agg(
        F.min("from_us").alias("login"),
        F.max("to_us").alias("logout"),
        F.sort_array(F.collect_list(event), asc=False).alias("events"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list(F.array("lo", "hi"))))).alias("cuts"),
    )
    # Between two neighbouring cuts nothing starts or ends, so the first event there holds all of it.
    holder = "filter(events, e -> e.lo <= cuts[i] AND e.hi >= cuts[i + 1])"
    pieces = F.expr(
        f"transform(sequence(0, size(cuts) - 2), i -> struct({holder} AS held, cuts[i + 1] - cuts[i] AS us))"
    )
    held = (
        blocks.select("employee_id", "work_date", "login", "logout", F.explode(pieces).alias("piece"))
        .filter(F.size("piece.held") > 0)
        .groupBy("employee_id", "work_date", F.col("piece.held")[0]["activity"].alias("activity"))
        .agg(F.min("login").alias("login"), F.max("logout").alias("logout"), F.sum("piece.us").alias("us"))
    )
    day = Window.partitionBy("employee_id", "work_date")
    whole = held.select(
        "employee_id",
        "work_date",
        "activity",
        "us",
        F.min("login").over(day).alias("login"),
        F.max("logout").over(day).alias("logout"),
        F.sum("us").over(day).alias("covered"),
        F.row_number().over(day.orderBy("activity")).alias("position"),
    )
    own = "struct(true AS accounted, activity, us)"
    rest = "struct(false AS accounted, CAST(NULL AS STRING) AS activity, logout - login - covered AS us)"
    rows = F.expr(f"IF(position = 1 AND logout - login > covered, array({own}, {rest}), array({own}))")
    return whole.withColumn("row", F.explode(rows)).select(
        "employee_id",
        "work_date",
        "row.accounted",
        "row.activity",
        (F.col("row.us") / F.lit(float(MICROS_PER_SECOND))).alias("seconds"),
        F.timestamp_add("MICROSECOND", F.col("login"), epoch_start()).alias("first_login"),
        F.timestamp_add("MICROSECOND", F.col("logout"), epoch_start()).alias("last_logout"),
    )


def schedule_adherence_intervals_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return schedule_adherence_intervals(t.planned_activity, t.activity_log, t.activity_map)


def interval_staffing_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return interval_staffing(t.planned_activity, t.activity_log, t.activity_map, t.employee_info, t.operations_info)


def weekly_agent_scorecard_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return weekly_agent_scorecard(t.adherence, t.activity_log, t.planned_activity)


def weekly_shrinkage_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return weekly_shrinkage(t.planned_activity, t.activity_log, t.employee_info, t.operations_info, t.activity_groups)


def agent_state_timeline_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return agent_state_timeline(Tables(spark, tables_dir).activity_log)
