"""All reports of one reporting date, each written as its own table."""

from __future__ import annotations

from datetime import date
from typing import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftlens.functions.classify import CAMPAIGN_RULES, Rule
from shiftlens.plans.adherence import adherence_occupancy_job
from shiftlens.plans.campaigns import campaign_outcomes_job
from shiftlens.plans.delivery import delivery_hours_job
from shiftlens.plans.exports import interval_report_job
from shiftlens.plans.queue import weekly_queue_metrics_job
from shiftlens.plans.schedule import daily_schedule_job
from shiftlens.sources.versions import read_days, replace_days
from shiftlens.sources.workspace import run_dir

#: The column that keeps the runs of different dates apart in a report's table.
RUN_DATE = "report_as_of"


def refresh_reports(
    spark: SparkSession,
    tables_dir: str,
    as_of: str | date = "2025-06-15",
    start: str | date = "2025-05-01",
    end: str | date = "2025-05-31",
    organization: str = "ExampleCorp",
    offset_hours: float = -7,
    campaign_rules: Sequence[Rule] = CAMPAIGN_RULES,
    folder: str | None = None,
) -> DataFrame:
    """Writes the six reports for ``as_of`` under ``folder`` and returns ``report, row_count``.

    ``start`` to ``end``, ``organization`` and ``offset_hours`` are the daily schedule's. A
    report's new table takes the place of an earlier one for the same date in one step; those
    of other dates stay. ``read_report`` reads them. Without ``folder`` a new one is made.
    """
    reports = {
        "adherence_occupancy": adherence_occupancy_job(spark, tables_dir, as_of),
        "daily_schedule": daily_schedule_job(spark, tables_dir, start, end, organization, offset_hours),
        "delivery_hours": delivery_hours_job(spark, tables_dir, as_of),
        "campaign_outcomes": campaign_outcomes_job(spark, tables_dir, as_of, campaign_rules),
        "weekly_queue_metrics": weekly_queue_metrics_job(spark, tables_dir, as_of),
        "interval_report": interval_report_job(spark, tables_dir),
    }
    base = folder or run_dir(spark, "refresh_reports")
    run_date = date.fromisoformat(str(as_of))
    counts = []
    for name, report in reports.items():
        replace_days(report.withColumn(RUN_DATE, F.lit(run_date)), f"{base}/{name}", RUN_DATE, [run_date])
        counts.append((name, read_report(spark, base, name, run_date).count()))
    return spark.createDataFrame(counts, "report STRING, row_count BIGINT")


def read_report(spark: SparkSession, folder: str, report: str, as_of: str | date) -> DataFrame:
    """A report as last written under ``folder`` for ``as_of``, with the report's own columns."""
    return read_days(spark, f"{folder}/{report}", RUN_DATE, [date.fromisoformat(str(as_of))]).drop(RUN_DATE)
