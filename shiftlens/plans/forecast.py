"""Call volume forecast and staffing requirement per 15-minute interval and department.

The forecast is a same-interval average: the offered calls of each (department, weekday,
interval of day) averaged over all past weeks, weeks without calls counting as 0 and older
weeks counting less, projected onto the coming weeks together with that interval's mean
handle time.

Staffing applies the Erlang C queueing model to each forecast interval: traffic is
``calls x handle time / interval length`` Erlangs, and the requirement is the least
number of agents whose expected service level (share of calls answered within the
answer-time target) reaches the target. The search runs inside a native
``aggregate`` over a bounded candidate sequence: because ``C(N) <= 1``, any
``N >= A + (AHT / T) ln(1 / (1 - target))`` already meets the target, so the range
always contains the answer.
"""

from __future__ import annotations

import math
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftlens.functions.intervals import floor_to_interval, interval_width_micros
from shiftlens.functions.timeparse import epoch_micros, week_start
from shiftlens.plans.common import AsOf, resolve_as_of
from shiftlens.plans.queue import SERVICE_THRESHOLD_SECONDS, with_department
from shiftlens.sources.tables import Tables

HALF_LIFE_WEEKS = 4.0
HORIZON_WEEKS = 2
SERVICE_LEVEL_TARGET = 0.8
BACKTEST_CUTOFF = "2025-06-02"


def call_volume_forecast(
    calls: DataFrame,
    skill_map: DataFrame,
    as_of: AsOf = None,
    half_life_weeks: float = HALF_LIFE_WEEKS,
    horizon_weeks: int = HORIZON_WEEKS,
    minutes: int = 15,
) -> DataFrame:
    """Forecast offered calls per department and interval for the weeks starting with ``as_of``'s week.

    History is every call before the Monday of ``as_of``'s week (``as_of`` defaults to the
    latest call date); a week counts half as much as one ``half_life_weeks`` later. Every
    interval of the week is forecast for every department, with 0 calls where there never
    were any. An interval without a known handle time takes its department's mean.
    """
    width = interval_width_micros(minutes)
    run_date = resolve_as_of(as_of, F.to_date("call_timestamp"), calls)
    base = week_start(run_date)
    past = with_department(calls.filter(F.col("call_timestamp") < base.cast("timestamp_ntz")), skill_map)
    week_of_call = week_start("call_timestamp")
    fade = 0.5 ** (1 / half_life_weeks)
    weeks_ago = F.floor(F.date_diff(base, week_of_call) / 7)
    # Position of the interval within its week, 0 at Monday 00:00.
    slot = (
        (epoch_micros(floor_to_interval("call_timestamp", minutes)) - epoch_micros(week_of_call.cast("timestamp_ntz")))
        / F.lit(width)
    ).cast("long")
    weight = F.pow(F.lit(fade), weeks_ago)
    profile = past.groupBy("department", slot.alias("week_slot")).agg(
        F.sum(weight).alias("_calls"),
        F.sum(F.col("handle_time") * weight).alias("_handled"),
        F.sum(F.when(F.col("handle_time").isNotNull(), weight)).alias("_answered"),
        F.max(weeks_ago).alias("_weeks"),
    )
    departments = profile.groupBy("department").agg(
        (F.sum("_handled") / F.sum("_answered")).alias("_usual_handle_time"), F.max("_weeks").alias("history_weeks")
    )
    slots = F.sequence(F.lit(0).cast("long"), F.lit(7 * 24 * 60 // minutes - 1).cast("long"))
    whole_week = departments.withColumn("week_slot", F.explode(slots)).join(profile, ["department", "week_slot"], "left")
    # What all weeks since the department's first call weigh together.
    all_weeks = F.lit(fade) * (1 - F.pow(F.lit(fade), "history_weeks")) / F.lit(1 - fade)
    ahead = whole_week.withColumn("_week", F.explode(F.sequence(F.lit(0), F.lit(horizon_weeks - 1))))
    start = F.timestamp_add(
        "MICROSECOND",
        F.col("_week").cast("long") * F.lit(7 * 24 * 3600 * 1_000_000) + F.col("week_slot") * F.lit(width),
        base.cast("timestamp_ntz"),
    )
    return ahead.select(
        "department",
        start.alias("interval_start"),
        (F.coalesce("_calls", F.lit(0.0)) / all_weeks).alias("forecast_calls"),
        F.coalesce(F.col("_handled") / F.col("_answered"), "_usual_handle_time").alias("avg_handle_time"),
        "history_weeks",
    ).orderBy("department", "interval_start")


def forecast_backtest(
    calls: DataFrame, skill_map: DataFrame, cutoff: str | date = BACKTEST_CUTOFF, days: int = 28
) -> DataFrame:
    """Forecast and actual calls per department and day for the ``days`` dates from ``cutoff`` on.

    The forecast learns only from calls before ``cutoff``'s week. Every department called
    before then has a row for every date; a date without calls has 0 actual calls.
    """
    first = date.fromisoformat(str(cutoff))
    last = first + timedelta(days=days - 1)
    weeks = (first.weekday() + days + 6) // 7
    call_date = F.to_date("interval_start").alias("call_date")
    expected = (
        call_volume_forecast(calls, skill_map, first, horizon_weeks=weeks)
        .groupBy("department", call_date)
        .agg(F.sum("forecast_calls").alias("forecast_calls"))
        .filter(F.col("call_date").between(F.lit(first), F.lit(last)))
    )
    tested = calls.filter(F.to_date("call_timestamp").between(F.lit(first), F.lit(last)))
    actual = (
        with_department(tested, skill_map)
        .groupBy("department", F.to_date("call_timestamp").alias("call_date"))
        .agg(F.count(F.lit(1)).alias("actual_calls"))
    )
    return (
        expected.join(actual, ["department", "call_date"], "left")
        .select(
            "department",
            "call_date",
            F.coalesce("actual_calls", F.lit(0).cast("long")).alias("actual_calls"),
            "forecast_calls",
        )
        .orderBy("department", "call_date")
    )


def erlang_c_agents(
    traffic: str,
    handle_seconds: str,
    target: float = SERVICE_LEVEL_TARGET,
    answer_seconds: int = SERVICE_THRESHOLD_SECONDS,
):
    """``(agents, service_level)``: least agents meeting the service-level target under Erlang C.

    ``traffic`` is offered load in Erlangs and ``handle_seconds`` the mean handle time.
    Zero traffic needs 0 agents; NULL or non-positive handle time gives NULL.
    """
    a = F.col(traffic)
    aht = F.col(handle_seconds)
    bound = F.ceil(a + aht / F.lit(float(answer_seconds)) * F.lit(math.log(1.0 / (1.0 - target)))) + F.lit(1)
    candidates = F.sequence(F.lit(1).cast("long"), F.greatest(bound.cast("long"), F.lit(1).cast("long")))
    init = F.struct(
        F.lit(1.0).alias("b"),
        F.lit(None).cast("long").alias("n"),
        F.lit(None).cast("double").alias("sl"),
    )

    def step(acc, k):
        kd = k.cast("double")
        b = a * acc["b"] / (kd + a * acc["b"])
        c = kd * b / (kd - a * (F.lit(1.0) - b))
        sl = F.lit(1.0) - c * F.exp(-(kd - a) * F.lit(float(answer_seconds)) / aht)
        meets = acc["n"].isNull() & (kd > a) & (sl >= F.lit(target))
        return F.struct(
            b.alias("b"),
            F.when(meets, k).otherwise(acc["n"]).alias("n"),
            F.when(meets, sl).otherwise(acc["sl"]).alias("sl"),
        )

    search = F.aggregate(candidates, init, step)
    valid = aht.isNotNull() & (aht > 0) & a.isNotNull()
    agents = F.when(~valid, F.lit(None).cast("long")).when(a <= 0, F.lit(0).cast("long")).otherwise(search["n"])
    level = F.when(~valid, F.lit(None).cast("double")).when(a <= 0, F.lit(1.0)).otherwise(search["sl"])
    return agents, level


def staffing_requirement(
    calls: DataFrame,
    skill_map: DataFrame,
    as_of: AsOf = None,
    target: float = SERVICE_LEVEL_TARGET,
    answer_seconds: int = SERVICE_THRESHOLD_SECONDS,
    shrinkage: float = 0.0,
    half_life_weeks: float = HALF_LIFE_WEEKS,
    horizon_weeks: int = HORIZON_WEEKS,
    minutes: int = 15,
) -> DataFrame:
    """Agents needed per forecast interval and department to meet the service-level target.

    ``agents_scheduled`` grosses the requirement up for ``shrinkage`` (the share of paid
    time agents are unavailable). ``occupancy`` is traffic / required agents.
    """
    if not 0.0 < target < 1.0:
        raise ValueError("target must lie strictly between 0 and 1")
    if not 0.0 <= shrinkage < 1.0:
        raise ValueError("shrinkage must lie in [0, 1)")
    forecast = call_volume_forecast(calls, skill_map, as_of, half_life_weeks, horizon_weeks, minutes)
    loaded = forecast.withColumn(
        "traffic_erlangs", F.col("forecast_calls") * F.col("avg_handle_time") / F.lit(minutes * 60.0)
    )
    agents, level = erlang_c_agents("traffic_erlangs", "avg_handle_time", target, answer_seconds)
    staffed = loaded.withColumn("agents_required", agents).withColumn("expected_service_level", level)
    return staffed.select(
        "department",
        "interval_start",
        "forecast_calls",
        "avg_handle_time",
        "traffic_erlangs",
        "agents_required",
        F.ceil(F.col("agents_required") / F.lit(1.0 - shrinkage)).cast("long").alias("agents_scheduled"),
        "expected_service_level",
        F.try_divide(F.col("traffic_erlangs"), F.col("agents_required").cast("double")).alias("occupancy"),
    ).orderBy("department", "interval_start")


def call_volume_forecast_job(spark: SparkSession, tables_dir: str, as_of: AsOf = None) -> DataFrame:
    t = Tables(spark, tables_dir)
    return call_volume_forecast(t.call_center_logs, t.skill_map, as_of)


def staffing_requirement_job(spark: SparkSession, tables_dir: str, as_of: AsOf = None) -> DataFrame:
    t = Tables(spark, tables_dir)
    return staffing_requirement(t.call_center_logs, t.skill_map, as_of)


def forecast_backtest_job(spark: SparkSession, tables_dir: str, cutoff: str | date = BACKTEST_CUTOFF) -> DataFrame:
    t = Tables(spark, tables_dir)
    return forecast_backtest(t.call_center_logs, t.skill_map, cutoff)
