"""Report parameters, from the command line to the written tables."""

import os

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from shiftlens.__main__ import build_parser, campaign_rule, job_parameters
from shiftlens.catalog import JOBS
from shiftlens.plans.refresh import read_report, refresh_reports
from shiftlens.plans.schedule import daily_schedule_job
from shiftlens.sources.sinks import write_partitioned
from shiftlens.sources.workspace import run_dir


def parameters(*argv):
    parser = build_parser()
    return job_parameters(parser, parser.parse_args(list(argv)))


def test_schedule_of_another_month_from_the_command_line(spark, tables_root):
    given = parameters("daily_schedule", "in", "--start", "2025-05-01", "--end", "2025-05-31")
    days = {str(r[0])[:7] for r in daily_schedule_job(spark, os.path.join(tables_root, "sf0.001"), **given).select("work_date").collect()}
    assert days == {"2025-05"}


def test_lookbacks_groups_and_intervals_from_the_command_line(spark, tables_root):
    tables = os.path.join(tables_root, "sf0.001")

    def run(job, *options):
        return JOBS[job](spark, tables, **parameters(job, "in", *options))

    weeks = [row[0] for row in run("weekly_queue_metrics", "--as-of", "2025-06-30", "--weeks", "1").select("week_start").distinct().collect()]
    assert sorted(map(str, weeks)) == ["2025-06-23", "2025-06-30"]
    strict, lenient = (run("weekly_queue_metrics", "--threshold", seconds).collect() for seconds in ("0", "100000"))
    assert len(strict) == len(lenient) and strict != lenient
    hours = run("delivery_hours", "--as-of", "2025-06-15", "--days", "2", "--report-group", "Support", "--report-group", "Night Desk")
    assert hours.columns == ["activity_date", "support_hours", "night_desk_hours"]
    assert {str(row[0]) >= "2025-06-12" for row in hours.collect()} == {True}
    usual, hourly = run("interval_report"), run("interval_report", "--minutes", "60")
    assert hourly.count() < usual.count()
    minutes = [report.agg(F.sum("duration_minutes")).first()[0] for report in (usual, hourly)]
    assert minutes[0] == pytest.approx(minutes[1])


def test_an_existing_output_is_left_alone(spark):
    path = f"{run_dir(spark, 'output-test')}/table"
    table = spark.createDataFrame([(1, "a")], "n INT, day STRING")
    write_partitioned(table, path, "day")
    with pytest.raises(AnalysisException):
        write_partitioned(table.limit(0), path, "day")
    assert spark.read.parquet(path).count() == 1


def test_parameters_a_job_lacks_are_refused():
    with pytest.raises(SystemExit):
        parameters("roster_gaps", "in", "--as-of", "2025-05-01")


def test_reports_are_replaced_by_a_rerun_and_kept_for_other_dates(spark, tables_root):
    tables, folder = os.path.join(tables_root, "sf0.001"), run_dir(spark, "refresh-test")
    first = refresh_reports(spark, tables, folder=folder).collect()
    assert refresh_reports(spark, tables, folder=folder).collect() == first and len(first) == 6
    rules = [campaign_rule("%MANUAL%=By hand"), campaign_rule("%=Rest")]
    refresh_reports(spark, tables, as_of="2025-05-15", campaign_rules=rules, folder=folder)
    assert read_report(spark, folder, "campaign_outcomes", "2025-06-15").count() == dict(map(tuple, first))["campaign_outcomes"]
    groups = read_report(spark, folder, "campaign_outcomes", "2025-05-15").select("campaign_group").distinct()
    assert {r[0] for r in groups.collect()} == {"By hand", "Rest"}
