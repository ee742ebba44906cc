"""Reports rebuilt for past reporting dates, with every parameter taken from one settings file.

``report_backfill.json`` beside this module is an example and the default.
"""

from __future__ import annotations

import json
import os
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftlens.functions.columns import date_literal
from shiftlens.functions.timeparse import parse_iso_date
from shiftlens.plans.adherence import adherence_occupancy
from shiftlens.plans.campaigns import campaign_outcomes
from shiftlens.plans.delivery import REPORT_GROUPS, delivery_hours, hours_column
from shiftlens.plans.exports import interval_report
from shiftlens.plans.queue import weekly_queue_metrics
from shiftlens.plans.refresh import RUN_DATE, read_report
from shiftlens.sources.tables import Tables
from shiftlens.sources.versions import replace_days
from shiftlens.sources.workspace import run_dir

DEFAULT_SETTINGS = os.path.join(os.path.dirname(os.path.abspath(__file__)), "report_backfill.json")


def read_settings(spark: SparkSession, path: str | None = None) -> dict:
    """The settings file at ``path``, anywhere Spark can read; the example if left out."""
    if path is None:
        with open(DEFAULT_SETTINGS, encoding="utf-8") as file:
            return json.load(file)
    return json.loads(spark.read.text(path, wholetext=True).first()[0])


def past_reports(t: Tables, settings: dict, as_of: str | date) -> dict[str, tuple[DataFrame, Column]]:
    """The five reports as of a past date, each with the column whose sum checks it.

    Rows and calls dated ``as_of`` or later are left out.
    """
    day = date_literal(as_of)
    added = settings["work_groups"]
    groups = t.activity_groups
    if added:
        rows = [(group["group_name"], group["team_names"], group["activities"]) for group in added]
        groups = groups.unionByName(t.spark.createDataFrame(rows, groups.schema))
    names = [*REPORT_GROUPS, *[group["group_name"] for group in added]]
    threshold, minutes = settings["answer_threshold_seconds"], settings["interval_minutes"]

    adherence = adherence_occupancy(t.adherence, t.employee_info, t.activity_log, t.operations_info, as_of, settings["adherence_months"])
    delivery = delivery_hours(
        t.activity_log, t.employee_info, t.operations_info, groups, as_of, settings["delivery_days"], report_groups=names
    )
    results = t.call_results.filter(parse_iso_date("call_date") < day)
    calls = t.call_center_logs.filter(F.col("call_timestamp") < day.cast("timestamp_ntz"))
    intervals = interval_report(t.report_export, minutes, skip_rows=settings["export_preamble_rows"])
    all_hours = [F.coalesce(hours_column(name), F.lit(0.0)) for name in names]
    return {
        "adherence_occupancy": (adherence.filter(F.col("record_date") < day), F.col("in_adherence")),
        "delivery_hours": (delivery.filter(F.col("activity_date") < day), sum(all_hours[1:], all_hours[0])),
        "campaign_outcomes": (campaign_outcomes(results, t.outcome_map, as_of, settings["campaign_months"]), F.col("call_count")),
        "weekly_queue_metrics": (weekly_queue_metrics(calls, t.skill_map, as_of, settings["queue_weeks"], threshold), F.col("service_level")),
        "interval_report": (intervals.filter(F.to_date("date", "MM/dd/yyyy") < day), F.col("duration_minutes")),
    }


def report_backfill(
    spark: SparkSession, tables_dir: str, settings: str | None = None, folder: str | None = None
) -> DataFrame:
    """Writes the reports of every date in the settings file under ``folder``, with a row count and control total each.

    A report's table keeps all dates, and a rerun replaces only the dates it is for. ``plans.refresh.read_report``
    reads them. Without ``folder`` a new one is made.
    """
    given, base = read_settings(spark, settings), folder or run_dir(spark, "report_backfill")
    checks = []
    for as_of in given["as_of"]:
        run_date = date.fromisoformat(as_of)
        for name, (report, control) in past_reports(Tables(spark, tables_dir), given, as_of).items():
            replace_days(report.withColumn(RUN_DATE, F.lit(run_date)), f"{base}/{name}", RUN_DATE, [run_date])
            count, total = read_report(spark, base, name, as_of).agg(F.count("*"), F.sum(control.cast("double"))).first()
            checks.append((run_date, name, count, total or 0.0))
    return spark.createDataFrame(checks, "as_of DATE, report STRING, row_count BIGINT, control_total DOUBLE")
