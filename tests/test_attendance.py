"""Planned against actual work, hand-worked. All rows are made up for the tests."""

from datetime import date

from helpers import mapping, plan_text, rows_of, table, ts
from shiftlens.plans.attendance import (
    agent_state_timeline,
    schedule_adherence_intervals,
    weekly_agent_scorecard,
    weekly_shrinkage,
)
from shiftlens.plans.forecast import forecast_backtest

CAPTURED = ts("2025-06-03 00:00:00")


def event(employee, activity, clock, seconds, day="06-02-2025"):
    return (employee, activity, f"{day} {clock}.000", seconds, CAPTURED)


def test_latest_started_event_holds_the_time_and_the_rest_is_unaccounted(spark):
    events = [
        event(1, "Ready", "15:00:00", 3600),
        event(1, "Call", "15:10:00", 600),
        event(1, None, "16:30:00", 60),
        event(1, None, "16:30:00", 60),
    ]
    got = rows_of(agent_state_timeline(table(spark, "activity_log", events)), "accounted", "activity", "seconds")
    assert sorted(got, key=str) == [(False, None, 1800.0), (True, "Call", 600.0), (True, "Ready", 3000.0), (True, None, 60.0)]


def test_scorecard_weighs_days_by_seconds_and_counts_absences(spark):
    adherence = [
        (1, "A", "B", "06-02-2025", 90, 10, CAPTURED),
        (1, "A", "B", "06-03-2025", 100, 200, CAPTURED),
        (1, "A", "B", "06-04-2025", None, 5, CAPTURED),
    ]
    activity = [event(1, "In Service", "09:05:00", 300), event(1, "Ready", "10:00:00", 100)]
    planned = [
        (1, "Phone", "06-02-2025 09:00:00.000", "06-02-2025 17:00:00.000", "2025-06-01"),
        (1, "Phone", "06-03-2025 09:00:00.000", "06-03-2025 17:00:00.000", "2025-06-01"),
    ]
    card = weekly_agent_scorecard(
        table(spark, "adherence", adherence), table(spark, "activity_log", activity), table(spark, "planned_activity", planned)
    )
    assert [tuple(r) for r in card.collect()] == [(1, date(2025, 6, 2), 47.5, 75.0, 2, 1, 1)]


def test_later_calls_change_no_forecast(spark):
    past = [(n, ts(f"2025-05-{10 + n % 20} 10:00:00"), None, 10, 100, None) for n in range(40)]
    later = [(100 + n, ts(f"2025-06-{2 + n:02d} 10:00:00"), None, 10, 100, None) for n in range(9)]
    skills = mapping(spark, "skill_map")
    alone = forecast_backtest(table(spark, "call_center_logs", past), skills)
    tested = forecast_backtest(table(spark, "call_center_logs", past + later), skills)
    columns = ("department", "call_date", "forecast_calls")
    assert rows_of(alone, *columns) == rows_of(tested, *columns) and alone.count() == 28
    assert sum(r["actual_calls"] for r in tested.collect()) == 9


def test_interval_pieces_are_shuffled_once(spark):
    planned, activity = table(spark, "planned_activity", []), table(spark, "activity_log", [event(1, "Ready", "15:00:00", 3600)])
    plan = plan_text(schedule_adherence_intervals(planned, activity, mapping(spark, "activity_map")))
    assert len([line for line in plan.splitlines() if line.startswith("Arguments: hashpartitioning(") and "slot" in line]) == 1


def test_shrinkage_never_broadcasts_the_roster(spark):
    planned = [(1, "Phone", "06-02-2025 15:00:00.000", "06-02-2025 16:00:00.000", "2025-06-01")]
    tables = [table(spark, "employee_info", [(1, "a@x")]), table(spark, "operations_info", [("a@x", date(2025, 6, 2), *[None] * 6)])]
    activity = table(spark, "activity_log", [event(1, "Ready", "15:00:00", 3600)])
    plan = plan_text(weekly_shrinkage(table(spark, "planned_activity", planned), activity, *tables, mapping(spark, "activity_groups")))
    joins = [line for line in plan.splitlines() if line.startswith("Left keys") and "username" in line]
    assert len(joins) == 2 and len([line for line in plan.splitlines() if ") SortMergeJoin" in line]) >= 2
