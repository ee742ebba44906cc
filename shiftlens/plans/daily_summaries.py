"""Typical handle times and active agents over any run of days, from small daily summaries.

Each day is summed up once: sketches of the handle times per department and of the agents at work.
Sketches of several days merge into that of the whole run, so a window costs a few kilobytes a day,
not a scan of its calls, and a reloaded day replaces only its own summaries.
"""

from __future__ import annotations

from datetime import date
from typing import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftlens.functions.timeparse import parse_timestamp
from shiftlens.plans.queue import with_department
from shiftlens.sources.tables import Tables
from shiftlens.sources.versions import read_days, replace_days
from shiftlens.sources.workspace import run_dir

WINDOW_DAYS = 28
#: Ranks are off by less than 1% and numbers of agents by some 1% with these sizes.
_QUANTILE_SKETCH_SIZE, _COUNT_SKETCH_LOG_SIZE = 400, 14


def summarize_days(
    calls: DataFrame, skill_map: DataFrame, activity: DataFrame, folder: str, days: Sequence[date] | None = None
) -> None:
    """Write the summaries of ``days`` (all days of the input if left out) to ``folder``, in place of earlier ones."""
    by_day = with_department(calls, skill_map).groupBy(F.to_date("call_timestamp").alias("day"), "department").agg(
        F.count("handle_time").alias("calls"),
        F.kll_sketch_agg_bigint("handle_time", _QUANTILE_SKETCH_SIZE).alias("handle_times"),
    )
    started = activity.select("employee_id", F.to_date(parse_timestamp("start_time")).alias("day")).filter("day is not null")
    at_work = started.groupBy("day").agg(F.hll_sketch_agg("employee_id", _COUNT_SKETCH_LOG_SIZE).alias("agents"))
    for name, summaries in (("calls", by_day), ("agents", at_work)):
        # The calendar bounds how many days there are.
        given = summaries if days is None else summaries.filter(F.col("day").isin(list(days)))
        given = given.checkpoint(eager=True)
        replaced = [row[0] for row in given.select("day").distinct().collect()] if days is None else days
        replace_days(given, f"{folder}/{name}", "day", replaced)


def rolling_metrics(spark: SparkSession, folder: str, window_days: int = WINDOW_DAYS) -> DataFrame:
    """Handled calls, median and 90th percentile of their handle time per department and window, from the summaries.

    Windows end on every date from the first to the last call. Rows with a NULL department are for all
    calls, and they alone have ``active_agents``.
    """
    calls = read_days(spark, f"{folder}/calls", "day")
    dates = F.sequence(calls.select(F.min("day")).scalar(), calls.select(F.max("day")).scalar())
    everywhere = calls.select("department").distinct().unionByName(spark.createDataFrame([(None,)], "department string"))
    windows = everywhere.select("department", F.explode(dates).alias("window_end"))

    reached = F.explode(F.sequence("day", F.date_add("day", window_days - 1))).alias("window_end")
    twice = calls.withColumn("department", F.explode(F.array("department", F.lit(None))))
    merged = twice.filter("calls > 0").select("*", reached).groupBy("window_end", "department").agg(
        F.sum("calls").alias("calls"), F.kll_merge_agg_bigint("handle_times").alias("_times")
    )
    agents = read_days(spark, f"{folder}/agents", "day").select("*", reached).groupBy("window_end").agg(
        F.hll_sketch_estimate(F.hll_union_agg("agents")).alias("_agents")
    )
    on_all = F.col("w.department").eqNullSafe(F.col("m.department")) & (F.col("w.window_end") == F.col("m.window_end"))
    found = windows.alias("w").join(merged.alias("m"), on_all, "left").select("w.*", "m.calls", "m._times")
    return found.join(agents, "window_end", "left").select(
        "window_end",
        "department",
        F.coalesce("calls", F.lit(0)).alias("calls"),
        *[F.kll_sketch_get_quantile_bigint("_times", F.lit(rank)).alias(name) for rank, name in ((0.5, "p50"), (0.9, "p90"))],
        F.when(F.col("department").isNull(), F.coalesce("_agents", F.lit(0))).alias("active_agents"),
    )


def rolling_month_metrics_job(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Summarize all days under ``folder`` and answer every 28-day window from there."""
    t = Tables(spark, tables_dir)
    base = folder or run_dir(spark, "rolling_month_metrics")
    summarize_days(t.call_center_logs, t.skill_map, t.activity_log, base)
    return rolling_metrics(spark, base)
