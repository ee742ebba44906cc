"""Inbound queue reports over ``call_center_logs``.

Every report maps each call's skill to a department through ``skill_map`` (exact
text; NULL and unlisted skills become ``Other``) with a broadcast lookup, then runs
one grouped aggregation whose partial phase runs before the shuffle. Group keys are
time buckets and departments, so the shuffled data is already aggregated; a skill
holding a large share of calls does not create a hot task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shiftlens.functions.intervals import floor_to_interval
from shiftlens.functions.numeric import percent
from shiftlens.functions.timeparse import (
    MICROS_PER_SECOND,
    SECONDS_PER_DAY,
    epoch_micros,
    epoch_start,
    week_start,
    weeks_back_cutoff,
)
from shiftlens.operators.lookup import lookup
from shiftlens.plans.common import AsOf, resolve_as_of
from shiftlens.sources.tables import Tables

SERVICE_THRESHOLD_SECONDS = 30


def with_department(calls: DataFrame, skill_map: DataFrame) -> DataFrame:
    """Adds ``department`` from ``skill_map``; NULL or unlisted skills give ``Other``."""
    return lookup(calls, "skill", skill_map, "skill", "department", "department", "Other")


def service_level(threshold: int = SERVICE_THRESHOLD_SECONDS) -> Column:
    """100 x calls answered within ``threshold`` seconds / calls with a handle time.

    Numerator and denominator use different columns, so the value can exceed 100;
    NULL when no call has a handle time.
    """
    return percent(F.count_if(F.col("speed_of_answer") <= threshold), F.count("handle_time"))


def abandon_rate(threshold: int = SERVICE_THRESHOLD_SECONDS) -> Column:
    """100 x calls abandoned after waiting at least ``threshold`` seconds / all calls."""
    return percent(F.count_if(F.col("time_to_abandon") >= threshold), F.count(F.lit(1)))


def queue_metrics(threshold: int = SERVICE_THRESHOLD_SECONDS) -> list[Column]:
    """Service level, volume, mean handle time and abandon rate, unrounded."""
    return [
        service_level(threshold).alias("service_level"),
        F.count(F.lit(1)).alias("total_calls"),
        F.avg("handle_time").alias("avg_handle_time"),
        abandon_rate(threshold).alias("abandon_rate"),
    ]


def weekly_queue_metrics(
    calls: DataFrame,
    skill_map: DataFrame,
    as_of: AsOf = None,
    weeks: int = 13,
    threshold: int = SERVICE_THRESHOLD_SECONDS,
) -> DataFrame:
    """Queue metrics per week (Monday start) and department, newest week first.

    Keeps calls from the Monday of the week containing ``as_of`` minus ``weeks``
    weeks, with no upper bound. ``as_of`` defaults to the latest call date.
    """
    run_date = resolve_as_of(as_of, F.to_date("call_timestamp"), calls)
    cutoff = weeks_back_cutoff(run_date, weeks).cast("timestamp_ntz")
    recent = calls.filter(F.col("call_timestamp") >= cutoff)
    return (
        with_department(recent, skill_map)
        .groupBy(week_start("call_timestamp").alias("week_start"), "department")
        .agg(*queue_metrics(threshold))
        .orderBy(F.col("week_start").desc(), "department")
    )


def daily_queue_metrics(calls: DataFrame, skill_map: DataFrame, threshold: int = SERVICE_THRESHOLD_SECONDS) -> DataFrame:
    """Queue metrics per UTC call date and department, over all dates."""
    return (
        with_department(calls, skill_map)
        .groupBy(F.to_date("call_timestamp").alias("call_date"), "department")
        .agg(*queue_metrics(threshold))
        .orderBy("call_date", "department")
    )


def interval_call_volume(calls: DataFrame, skill_map: DataFrame, minutes: int = 15) -> DataFrame:
    """Offered, answered and abandoned calls and mean handle time per interval and department."""
    return (
        with_department(calls, skill_map)
        .groupBy(floor_to_interval("call_timestamp", minutes).alias("interval_start"), "department")
        .agg(
            F.count(F.lit(1)).alias("offered"),
            F.count("speed_of_answer").alias("answered"),
            F.count("time_to_abandon").alias("abandoned"),
            F.avg("handle_time").alias("avg_handle_time"),
        )
        .orderBy("interval_start", "department")
    )


def interval_queue_metrics(
    calls: DataFrame, skill_map: DataFrame, minutes: int = 15, threshold: int = SERVICE_THRESHOLD_SECONDS
) -> DataFrame:
    """Queue metrics per 15-minute interval and department, to set against staffing by interval."""
    return (
        with_department(calls, skill_map)
        .groupBy(floor_to_interval("call_timestamp", minutes).alias("interval_start"), "department")
        .agg(*queue_metrics(threshold))
        .orderBy("interval_start", "department")
    )


def weekly_volume_change(calls: DataFrame, skill_map: DataFrame) -> DataFrame:
    """Calls per department and week with the change against the previous calendar week.

    Each department gets every week from its first to its last week with calls;
    weeks without calls count 0. The filled series is small (departments x weeks),
    so the previous week is read with a ``lag`` window partitioned by department.
    """
    counts = (
        with_department(calls, skill_map)
        .groupBy("department", week_start("call_timestamp").alias("week_start"))
        .agg(F.count(F.lit(1)).alias("calls"))
    )
    weeks = counts.groupBy("department").agg(
        F.explode(F.sequence(F.min("week_start"), F.max("week_start"), F.expr("INTERVAL 7 DAYS"))).alias("week_start")
    )
    filled = weeks.join(counts, ["department", "week_start"], "left").withColumn(
        "calls", F.coalesce(F.col("calls"), F.lit(0).cast("long"))
    )
    previous = F.lag("calls").over(Window.partitionBy("department").orderBy("week_start"))
    return (
        filled.withColumn("prev_calls", previous)
        .withColumn("change_pct", percent(F.col("calls") - F.col("prev_calls"), F.col("prev_calls")))
        .select("department", "week_start", "calls", "prev_calls", "change_pct")
        .orderBy("department", "week_start")
    )


def skill_departments(calls: DataFrame, skill_map: DataFrame) -> DataFrame:
    """Department and call count of every distinct skill value (NULL included)."""
    counts = calls.groupBy("skill").agg(F.count(F.lit(1)).alias("calls"))
    return with_department(counts, skill_map).select("skill", "department", "calls").orderBy("skill")


def unmapped_skills(calls: DataFrame, skill_map: DataFrame) -> DataFrame:
    """Skill values (NULL included) that no department lists, with call counts and first and last call."""
    counts = calls.groupBy("skill").agg(
        F.count(F.lit(1)).alias("calls"),
        F.min("call_timestamp").alias("first_call"),
        F.max("call_timestamp").alias("last_call"),
    )
    listed = skill_map.select(F.col("skill").alias("_listed")).distinct()
    return (
        counts.join(listed, F.col("skill") == F.col("_listed"), "left_anti")
        .select("skill", "calls", "first_call", "last_call")
        .orderBy("skill")
    )


def approx_handle_time_quantiles(calls: DataFrame, skill_map: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile handle time per week and department.

    ``percentile_approx`` keeps a mergeable sketch per group, so the partial
    aggregate runs before the shuffle; rank error is at most count / ``accuracy``.
    """
    handled = with_department(calls.filter(F.col("handle_time").isNotNull()), skill_map)
    q = F.percentile_approx("handle_time", [0.5, 0.9], accuracy)
    return (
        handled.groupBy(week_start("call_timestamp").alias("week_start"), "department")
        .agg(F.count(F.lit(1)).alias("calls"), q.alias("_q"))
        .select("week_start", "department", "calls", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"))
        .orderBy("week_start", "department")
    )


def approx_answer_time_quantiles(calls: DataFrame, skill_map: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate answer-time quartiles per department over all answered calls."""
    answered = with_department(calls.filter(F.col("speed_of_answer").isNotNull()), skill_map)
    q = F.percentile_approx("speed_of_answer", [0.25, 0.5, 0.75], accuracy)
    return (
        answered.groupBy("department")
        .agg(F.count(F.lit(1)).alias("answered"), q.alias("_q"))
        .select(
            "department",
            "answered",
            F.col("_q")[0].alias("p25"),
            F.col("_q")[1].alias("p50"),
            F.col("_q")[2].alias("p75"),
        )
        .orderBy("department")
    )


# Jobs: read the input tables under ``tables_dir`` and build the report.


def weekly_queue_metrics_job(
    spark: SparkSession, tables_dir: str, as_of: AsOf = None, weeks: int = 13, threshold: int = SERVICE_THRESHOLD_SECONDS
) -> DataFrame:
    t = Tables(spark, tables_dir)
    return weekly_queue_metrics(t.call_center_logs, t.skill_map, as_of, weeks, threshold)


def daily_queue_metrics_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return daily_queue_metrics(t.call_center_logs, t.skill_map)


def interval_call_volume_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return interval_call_volume(t.call_center_logs, t.skill_map)


def interval_queue_metrics_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return interval_queue_metrics(t.call_center_logs, t.skill_map)


def weekly_volume_change_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return weekly_volume_change(t.call_center_logs, t.skill_map)


def skill_departments_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return skill_departments(t.call_center_logs, t.skill_map)


def unmapped_skills_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return unmapped_skills(t.call_center_logs, t.skill_map)


def approx_handle_time_quantiles_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return approx_handle_time_quantiles(t.call_center_logs, t.skill_map)


def approx_answer_time_quantiles_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return approx_answer_time_quantiles(t.call_center_logs, t.skill_map)


def peak_concurrent_calls(calls: DataFrame, skill_map: DataFrame) -> DataFrame:
    """Most calls in progress at one moment per UTC date and department, and the first such moment.

    A call lasts for its waiting, handling and abandoning seconds. Repeated rows count once.
    Starts and ends become +1 and -1 and are summed per moment; hours are counted through
    side by side, each from what the hours before it left open.
    """
    known = [F.greatest(F.coalesce(c, F.lit(0)), F.lit(0)) for c in ("speed_of_answer", "handle_time", "time_to_abandon")]
    begins = epoch_micros("call_timestamp")
    spans = (
        with_department(calls.distinct(), skill_map)
        .select("department", begins.alias("begins"), (begins + sum(known[1:], known[0]) * MICROS_PER_SECOND).alias("ends"))
        .filter(F.col("ends") > F.col("begins"))
    )
    day_us, hour_us = SECONDS_PER_DAY * MICROS_PER_SECOND, 3600 * MICROS_PER_SECOND
    # A call that lasts past midnight is looked at again there, without a change in number.
    moments = F.expr(
        "concat(array(struct(begins AS at, 1L AS change), struct(ends AS at, -1L AS change)), "
        f"transform(sequence(CAST(floor(begins / {day_us}D) AS BIGINT), CAST(floor((ends - 1) / {day_us}D) AS BIGINT)), "
        f"d -> struct(greatest(d * {day_us}, begins) AS at, 0L AS change)))"
    )
    changes = (
        spans.select("department", F.explode(moments).alias("_moment"))
        .groupBy("department", F.col("_moment.at").alias("at"))
        .agg(F.sum("_moment.change").alias("change"))
        .withColumn("hour", F.floor(F.col("at") / F.lit(float(hour_us))))
    )
    earlier = Window.partitionBy("department").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = changes.groupBy("department", "hour").agg(F.sum("change").alias("_net"))
    carried = hours.select("department", "hour", F.coalesce(F.sum("_net").over(earlier), F.lit(0)).alias("open"))
    so_far = Window.partitionBy("department", "hour").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    counted = (
        changes.withColumn("_within", F.sum("change").over(so_far))
        .join(carried, ["department", "hour"])
        .withColumn("calls", F.col("open") + F.col("_within"))
        .withColumn("moment", F.timestamp_add("MICROSECOND", F.col("at"), epoch_start()))
    )
    return (
        counted.groupBy(F.to_date("moment").alias("call_date"), "department")
        .agg(F.max("calls").alias("peak_calls"), F.max_by("moment", F.struct("calls", -F.col("at"))).alias("peak_at"))
        .filter(F.col("peak_calls") > 0)
        .orderBy("call_date", "department")
    )


def peak_concurrent_calls_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return peak_concurrent_calls(t.call_center_logs, t.skill_map)


def _middle(values: Column) -> Column:
    """Median of an array of numbers, the mean of the middle two if their number is even."""
    ordered, size = F.array_sort(values), F.size(values)
    return (F.get(ordered, F.floor((size - 1) / 2).cast("int")) + F.get(ordered, F.floor(size / 2).cast("int"))) / 2


def unusual_weeks(
    calls: DataFrame, skill_map: DataFrame, weeks: int = 8, least_weeks: int = 4, spreads: float = 4.5
) -> DataFrame:
    """Calls and mean handle time per department and week, and whether they left their usual range.

    The usual range is the median of the ``weeks`` weeks before, give or take ``spreads`` times the median
    distance from it, so that single odd weeks don't widen it. It takes ``least_weeks`` known values.
    The table's first and last week are incomplete and don't count.
    """
    times = with_department(calls, skill_map).groupBy("department", week_start("call_timestamp").alias("week_start")).agg(
        F.avg("handle_time").alias("avg_handle_time")
    )
    ends = [calls.select(week_start(end("call_timestamp"))).scalar() for end in (F.min, F.max)]
    complete = ~F.col("week_start").isin(*ends)
    filled = weekly_volume_change(calls, skill_map).join(times, ["department", "week_start"], "left")
    metrics = F.create_map(
        F.lit("calls"), F.col("calls").cast("double"), F.lit("avg_handle_time"), F.col("avg_handle_time")
    )
    values = filled.filter(complete).select("department", "week_start", F.explode(metrics).alias("metric", "value"))
    # Every department has all weeks from its first to its last, so rows before are calendar weeks before.
    before = Window.partitionBy("department", "metric").orderBy("week_start").rowsBetween(-weeks, -1)
    known = values.withColumn("_before", F.collect_list("value").over(before))
    enough = F.size("_before") >= least_weeks
    based = known.withColumn("baseline", F.when(enough, _middle(F.col("_before"))))
    distances = F.transform("_before", lambda value: F.abs(value - F.col("baseline")))
    return based.withColumn("spread", F.when(enough, _middle(distances))).select(
        "department",
        "week_start",
        "metric",
        "value",
        "baseline",
        "spread",
        (F.abs(F.col("value") - F.col("baseline")) > spreads * F.col("spread")).alias("unusual"),
    )


def unusual_weeks_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return unusual_weeks(t.call_center_logs, t.skill_map)
