"""Reports over agent state events (``activity_log``), the largest input.

Each event is captured repeatedly; most reports first keep its newest capture with a
window keyed by (employee, activity, start text), a key with no hot values. Where a
report groups by employee, partial aggregation collapses a login that holds a large
share of events before the shuffle; the session report does so per half-hour.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shiftlens.functions.numeric import percent
from shiftlens.functions.timeparse import MICROS_PER_SECOND, add_seconds, parse_timestamp
from shiftlens.operators.intervals import split_duration
from shiftlens.operators.ordered import sessions
from shiftlens.plans.common import parsed_activity
from shiftlens.sources.tables import Tables

EVENT_KEY = ["employee_id", "activity", "start_time"]
LATE_CAPTURE_HOURS = 7 * 24
SESSION_GAP_SECONDS = 30 * 60


def employee_daily_activity_totals(activity: DataFrame) -> DataFrame:
    """Seconds and event count per employee, UTC start date and activity label (NULL its own label).

    Uses newest captures; a whole event counts on its start date. ``seconds`` is NULL
    when every duration of the group is NULL.
    """
    return (
        parsed_activity(activity)
        .groupBy("employee_id", "start_date", "activity")
        .agg(F.sum("duration").alias("seconds"), F.count(F.lit(1)).alias("events"))
    )


def agent_day_summary(activity: DataFrame) -> DataFrame:
    """First start, last end, logged seconds and event count per employee and UTC start day.

    An event ends ``duration`` seconds after its start, a NULL duration counting as 0.
    """
    events = parsed_activity(activity).withColumn(
        "end", add_seconds("start", F.coalesce(F.col("duration"), F.lit(0)))
    )
    return (
        events.groupBy("employee_id", "start_date")
        .agg(
            F.min("start").alias("first_start"),
            F.max("end").alias("last_end"),
            F.coalesce(F.sum("duration"), F.lit(0).cast("long")).alias("logged_seconds"),
            F.count(F.lit(1)).alias("events"),
        )
    )


def activity_intervals(activity: DataFrame, minutes: int = 15) -> DataFrame:
    """Newest activity events split into the intervals they overlap, with minutes per piece."""
    pieces = split_duration(parsed_activity(activity), "start", "duration", minutes)
    return pieces.select("employee_id", "activity", "start_time", "interval_start", "minutes")


def interval_occupancy(activity: DataFrame, minutes: int = 15) -> DataFrame:
    """Agent minutes and distinct agents per interval and activity (NULL its own activity).

    Overlaps are summed as whole microseconds, so totals do not depend on the order
    in which partial sums are combined.
    """
    pieces = split_duration(parsed_activity(activity), "start", "duration", minutes, micros_col="_us")
    return (
        pieces.groupBy("interval_start", "activity")
        .agg(
            (F.sum("_us") / F.lit(60.0 * MICROS_PER_SECOND)).alias("minutes"),
            F.count_distinct("employee_id").alias("agents"),
        )
        .orderBy("interval_start", "activity")
    )


def shift_sessions(activity: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Work sessions per employee: newest events stitched while gaps stay within ``gap_seconds``.

    Events ordered by start join the current session while they start at most
    ``gap_seconds`` after the latest end so far. Events without a duration drop.
    """
    events = (
        parsed_activity(activity)
        .filter(F.col("duration").isNotNull())
        .withColumn("end", add_seconds("start", "duration"))
    )
    stitched = sessions(events, "employee_id", "start", "end", gap_seconds, "duration")
    return stitched.select(
        "employee_id", "session_start", "session_end", "events", F.col("duration").alias("seconds")
    )


def late_captures(activity: DataFrame, threshold_hours: int = LATE_CAPTURE_HOURS) -> DataFrame:
    """Distinct captures stored more than ``threshold_hours`` after their event ended.

    ``lag_hours`` is capture time minus (start + duration), in hours.
    """
    start = parse_timestamp("start_time")
    end = add_seconds(start, F.col("duration"))
    lag = F.timestamp_diff("MICROSECOND", end, F.col("period")) / F.lit(3600.0 * MICROS_PER_SECOND)
    return (
        activity.filter(start.isNotNull() & F.col("duration").isNotNull())
        .withColumn("lag_hours", lag)
        .filter(F.col("lag_hours") > threshold_hours)
        .distinct()
    )


def recapture_changes(activity: DataFrame) -> DataFrame:
    """Events captured more than once, with their first and last captured durations.

    Exact repeated rows count once. The first capture has the least ``period`` and the
    last the greatest; ties go to the greatest duration, NULL lowest. ``changed`` is
    true when the two durations differ or either is NULL.
    """
    distinct_rows = activity.distinct()
    no_duration = F.col("duration").isNull().cast("int")
    first_order = F.struct(F.col("period"), no_duration, -F.col("duration"))
    last_order = F.struct(F.col("period"), F.col("duration"))
    per_event = distinct_rows.groupBy(*EVENT_KEY).agg(
        F.count(F.lit(1)).alias("captures"),
        F.min_by("duration", first_order).alias("first_duration"),
        F.max_by("duration", last_order).alias("last_duration"),
    )
    changed = (
        (F.col("first_duration") != F.col("last_duration"))
        | F.col("first_duration").isNull()
        | F.col("last_duration").isNull()
    )
    return per_event.filter(F.col("captures") >= 2).withColumn("changed", changed)


def top_activity_accounts(activity: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` employee ids with the most activity rows and their share of all rows.

    Ties at the cut go to the smaller id. Counting is a partial aggregate per id; the
    total is a scalar subquery over those counts (the same shuffle, reused); only the
    ``top`` rows reach the final ranking.
    """
    counts = activity.groupBy("employee_id").agg(F.count(F.lit(1)).alias("rows"))
    total = counts.select(F.sum("rows")).scalar()
    leaders = counts.orderBy(F.col("rows").desc(), F.col("employee_id").asc()).limit(top)
    ranking = Window.orderBy(F.col("rows").desc(), F.col("employee_id").asc())
    return leaders.select(
        F.row_number().over(ranking).cast("long").alias("rank"),
        "employee_id",
        "rows",
        percent(F.col("rows"), total).alias("share_pct"),
    ).orderBy("rank")


def approx_daily_active_agents(activity: DataFrame, relative_error: float = 0.01) -> DataFrame:
    """Approximate distinct employees and exact row count per UTC start date (every capture).

    ``approx_count_distinct`` merges HyperLogLog++ sketches, so no per-employee state is
    shuffled.
    """
    return (
        activity.withColumn("start_date", F.to_date(parse_timestamp("start_time")))
        .filter(F.col("start_date").isNotNull())
        .groupBy("start_date")
        .agg(
            F.approx_count_distinct("employee_id", relative_error).alias("agents"),
            F.count(F.lit(1)).alias("rows"),
        )
        .orderBy("start_date")
    )


def employee_daily_activity_totals_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return employee_daily_activity_totals(Tables(spark, tables_dir).activity_log)


def agent_day_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return agent_day_summary(Tables(spark, tables_dir).activity_log)


def activity_intervals_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return activity_intervals(Tables(spark, tables_dir).activity_log)


def interval_occupancy_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return interval_occupancy(Tables(spark, tables_dir).activity_log)


def shift_sessions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return shift_sessions(Tables(spark, tables_dir).activity_log)


def late_captures_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return late_captures(Tables(spark, tables_dir).activity_log)


def recapture_changes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return recapture_changes(Tables(spark, tables_dir).activity_log)


def top_activity_accounts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_activity_accounts(Tables(spark, tables_dir).activity_log)


def approx_daily_active_agents_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_daily_active_agents(Tables(spark, tables_dir).activity_log)
