"""Staffing gaps and rebuilt reports. Rows are made up for the tests, but for the backfill's tables."""

import json
import math
import os
from datetime import timedelta

import duckdb
from pyspark.sql import functions as F

from helpers import d, mapping, table, ts
from shiftlens.plans.backfill import read_settings, report_backfill
from shiftlens.plans.refresh import read_report
from shiftlens.plans.staffing import staffing_gap
from shiftlens.sources.workspace import run_dir


def answered_in_time(agents, traffic, handle_time, seconds=30):
    """Share of calls answered within ``seconds`` by the Erlang C formula."""
    if agents <= traffic:
        return 0.0
    busy = traffic**agents / math.factorial(agents) * agents / (agents - traffic)
    waiting = busy / (sum(traffic**k / math.factorial(k) for k in range(agents)) + busy)
    return 1 - waiting * math.exp(-(agents - traffic) * seconds / handle_time)


def test_gap_of_the_coming_week_ignores_later_knowledge(spark):
    monday, maps = ts("2025-06-02 00:00:00"), [mapping(spark, name) for name in ("skill_map", "activity_map", "team_departments")]
    team = maps[2].filter("department = 'Other'").unionByName(spark.createDataFrame([("T", "Other")], maps[2].schema)).orderBy(F.desc("team_name")).first()
    teams = spark.createDataFrame([(team.team_name, "Other"), ("U", "Nobody calls")], maps[2].schema)
    calls = [(i, monday - timedelta(weeks=1) + timedelta(hours=9, seconds=i), None, 1, 300, None) for i in range(40)]
    calls += [(99, monday + timedelta(hours=9), None, 1, 9000, None)]
    label = maps[1].filter("category = 'Production'").first().activity

    def planned(employee, start, end, published):
        return (employee, label, f"06-02-2025 {start}:00.000", f"06-02-2025 {end}:00.000", published)

    segments = [planned(1, "09:00", "09:20", "2025-05-30"), planned(1, "11:00", "12:00", "2025-06-02"), planned(2, "09:00", "10:00", "2025-05-30")]
    staff = table(spark, "employee_info", [(1, "Ann@x"), (2, "bob@x")])
    roster = [("ann@x", "2025-05-20", team.team_name), ("ann@x", "2025-06-02", "U"), ("bob@x", "2025-05-20", "U")]
    listed = table(spark, "operations_info", [(e, d(day), None, name, None, None, None, None) for e, day, name in roster])
    found = staffing_gap(table(spark, "call_center_logs", calls), maps[0], table(spark, "planned_activity", segments), maps[1], staff, listed, teams, "2025-06-02")
    rows = found.orderBy("interval_start").collect()
    assert len(rows) == 7 * 96 and {row.department for row in rows} == {"Other"}
    assert (rows[0].interval_start, rows[-1].interval_start) == (monday, monday + timedelta(days=7, minutes=-15))
    busy = {row.interval_start.strftime("%d %H:%M"): row for row in rows if row.forecast_calls or row.scheduled_agents}
    assert set(busy) == {"02 09:00", "02 09:15"}
    first, second = busy["02 09:00"], busy["02 09:15"]
    assert (first.scheduled_agents, round(second.scheduled_agents, 9), second.required_agents) == (1.0, round(1 / 3, 9), 0)
    traffic = first.forecast_calls * first.forecast_handle_time / 900
    assert answered_in_time(first.required_agents, traffic, first.forecast_handle_time) >= 0.8
    assert answered_in_time(first.required_agents - 1, traffic, first.forecast_handle_time) < 0.8
    assert first.gap == 1 - first.required_agents


def test_backfill_follows_its_settings_and_a_rerun_replaces_its_date(spark, tables_root):
    tables, folder = os.path.join(tables_root, "sf0.001"), run_dir(spark, "backfill-test")
    settings = read_settings(spark)
    first = {(row.as_of, row.report): row for row in report_backfill(spark, tables, folder=folder).collect()}
    assert len(first) == 15
    calls = duckdb.sql(f"""
        WITH calls AS (SELECT date_trunc('week', call_timestamp) AS week, coalesce(department, 'Other') AS department, * EXCLUDE department
            FROM '{tables}/call_center_logs.parquet' LEFT JOIN '{tables}/skill_map.parquet' USING (skill)
            WHERE call_timestamp < DATE '2025-06-01' AND call_timestamp >= DATE '2025-04-28')
        SELECT count(*), sum(level) FROM (SELECT 100 * count(*) FILTER (WHERE speed_of_answer <= 20) / nullif(count(handle_time), 0) AS level
            FROM calls GROUP BY week, department)""").fetchall()[0]
    queue = first[d("2025-06-01"), "weekly_queue_metrics"]
    assert queue.row_count == calls[0] and math.isclose(queue.control_total, calls[1])
    assert "specialists_hours" in read_report(spark, folder, "delivery_hours", "2025-06-01").columns
    # Days on or after the reporting date are left out.
    latest = read_report(spark, folder, "adherence_occupancy", "2025-06-01").agg(F.max("record_date")).first()[0]
    assert latest < d("2025-06-01")

    changed = os.path.join(run_dir(spark, "backfill-settings").removeprefix("file://"), "settings.json")
    os.makedirs(os.path.dirname(changed))
    with open(changed, "w", encoding="utf-8") as file:
        json.dump({**settings, "as_of": ["2025-06-01"], "queue_weeks": 1}, file)
    again = {row.report: row for row in report_backfill(spark, tables, changed, folder).collect()}
    assert set(again) == {report for _, report in first} and again["weekly_queue_metrics"].row_count < queue.row_count
    assert again["interval_report"].control_total == first[d("2025-06-01"), "interval_report"].control_total
    assert read_report(spark, folder, "weekly_queue_metrics", "2025-06-01").count() == again["weekly_queue_metrics"].row_count
    assert read_report(spark, folder, "weekly_queue_metrics", "2025-07-01").count() == first[d("2025-07-01"), "weekly_queue_metrics"].row_count
