"""Hand-worked cases for roster, capture, delivery and volume reports. All rows are made up for the tests."""

from helpers import d, mapping, rows_of, table, ts
from shiftlens.plans.activity import late_captures, recapture_changes, top_activity_accounts
from shiftlens.plans.adherence import adherence_occupancy, team_daily_adherence
from shiftlens.plans.delivery import activity_group_coverage, delivery_hours, tagged_activity, team_delivery_hours
from shiftlens.plans.exports import export_rejects
from shiftlens.plans.queue import interval_queue_metrics, weekly_volume_change
from shiftlens.plans.roster import roster_duplicates, roster_gaps, roster_history, unknown_employees
from shiftlens.plans.schedule import schedule_changes, schedule_start_lateness

NOON = "06-02-2025 18:00:00.000"  # noon in Denver
CAPTURED = ts("2025-06-03 00:00:00")


def roster(spark, *rows):
    # (email, day, team)
    return table(spark, "operations_info", [(e, d(day), None, team, None, None, None, None) for e, day, team in rows])


def staff(spark):
    return table(spark, "employee_info", [(1, "ann"), (1, "abe"), (2, "bob")])


def test_roster_history_breaks_on_gaps_changes_and_ambiguous_days(spark):
    days = [("ann", "2025-06-01", "A"), ("ann", "2025-06-02", "A"), ("ann", "2025-06-02", "A"), ("ann", "2025-06-04", "A"),
            ("ann", "2025-06-05", "B"), ("ann", "2025-06-06", "A"), ("ann", "2025-06-06", "B")]
    got = rows_of(roster_history(roster(spark, *days)), "valid_from", "valid_to", "team_name")
    assert sorted(got) == [(d("2025-06-01"), d("2025-06-02"), "A"), (d("2025-06-04"), d("2025-06-04"), "A"),
                           (d("2025-06-05"), d("2025-06-05"), "B")]
    assert rows_of(roster_duplicates(roster(spark, *days)), "record_date", "rows", "teams") == [
        (d("2025-06-02"), 2, 1), (d("2025-06-06"), 2, 2)]


def test_people_missing_from_roster_or_directory(spark):
    activity = table(spark, "activity_log", [(1, "Ready", NOON, 60, CAPTURED), (2, "Ready", NOON, 60, CAPTURED),
                                             (2, "Break", NOON, 60, CAPTURED), (9, "Ready", NOON, 60, CAPTURED)])
    listed = roster(spark, ("ann", "2025-06-02", None), ("bob", "2025-06-03", "A"))
    assert [tuple(r) for r in roster_gaps(activity, staff(spark), listed).collect()] == [(2, "bob", d("2025-06-02"), 2)]
    unknown = unknown_employees(staff(spark), activity, table(spark, "adherence", []), table(spark, "planned_activity", []))
    assert [tuple(r) for r in unknown.collect()] == [("activity_log", 9, 1)]
    assert [tuple(r) for r in top_activity_accounts(activity, 2).collect()] == [(1, 2, 2, 50.0), (2, 1, 1, 25.0)]


def test_captures_that_changed_or_came_late(spark):
    rows = [(1, "Ready", NOON, 60, ts("2025-06-03 00:00:00")), (1, "Ready", NOON, 90, ts("2025-06-12 18:01:30")),
            (1, "Break", NOON, 60, CAPTURED), (1, "Break", NOON, 60, CAPTURED)]
    activity = table(spark, "activity_log", rows)
    assert rows_of(recapture_changes(activity), "activity", "captures", "first_duration", "last_duration", "changed") == [
        ("Ready", 2, 60, 90, True)]
    assert rows_of(late_captures(activity), "activity", "duration", "lag_hours") == [("Ready", 90, 240.0)]


def test_delivery_counts_listed_activities_of_the_days_team(spark):
    activity = table(spark, "activity_log", [(1, "Ringing", NOON, 1800, CAPTURED), (1, "Lunch", NOON, 1800, CAPTURED),
                                             (1, "Ringing", "06-03-2025 05:00:00.000", 900, CAPTURED)])
    groups = table(spark, "activity_groups", [("G", ["A", "A"], ["Ringing"]), ("H", ["A", "B"], ["Ringing", "Other"])])
    inputs = (activity, staff(spark), roster(spark, ("ann", "2025-06-02", "A")), groups)
    # 05:00 UTC is still the evening before in Denver.
    assert [tuple(r) for r in team_delivery_hours(*inputs).collect()] == [
        (d("2025-06-02"), "G", "A", 0.75, 2), (d("2025-06-02"), "H", "A", 0.75, 2)]
    assert sorted(rows_of(tagged_activity(*inputs), "group_name", "duration")) == [("G", 900), ("G", 1800), ("H", 900), ("H", 1800)]
    assert rows_of(activity_group_coverage(*inputs), "total_seconds", "grouped_seconds", "share_pct") == [(4500, 2700, 60.0)]


def test_team_adherence_weighs_employees_by_seconds(spark):
    adherence = table(spark, "adherence", [(1, "A", "A", "06-02-2025", 10, 10, CAPTURED), (2, "B", "B", "06-02-2025", 80, 0, CAPTURED)])
    listed = roster(spark, ("ann", "2025-06-02", "A"), ("bob", "2025-06-02", "A"))
    assert [tuple(r) for r in team_daily_adherence(adherence, staff(spark), listed).collect()] == [
        (d("2025-06-02"), "A", 2, 90, 10, 90.0)]


def test_volume_by_week_and_interval(spark):
    times = ["2025-06-02 10:00:00", "2025-06-02 10:14:59", "2025-06-16 10:15:00"]
    calls = table(spark, "call_center_logs", [(i, ts(t), None, 10, 60, None) for i, t in enumerate(times)])
    skills = mapping(spark, "skill_map")
    assert rows_of(weekly_volume_change(calls, skills), "week_start", "calls", "prev_calls", "change_pct") == [
        (d("2025-06-02"), 2, None, None), (d("2025-06-09"), 0, 2, -100.0), (d("2025-06-16"), 1, 0, None)]
    assert rows_of(interval_queue_metrics(calls, skills), "interval_start", "total_calls", "service_level") == [
        (ts("2025-06-02 10:00:00"), 2, 100.0), (ts("2025-06-16 10:15:00"), 1, 100.0)]


def test_schedule_lateness_and_changes_between_versions(spark):
    def shift(start, version, activity="Phone"):
        return (1, activity, f"06-02-2025 {start}:00.000", "06-02-2025 17:00:00.000", version)

    planned = table(spark, "planned_activity", [shift("08:00", "2025-05-30"), shift("08:00", "2025-05-31"),
                                                shift("09:00", "2025-06-03"), shift("07:00", "2025-06-03", None)])
    activity = table(spark, "activity_log", [(1, "Ready", "06-02-2025 09:10:30.000", 60, CAPTURED)])
    assert rows_of(schedule_start_lateness(planned, activity), "planned_start", "late_minutes") == [(ts("2025-06-02 09:00:00"), 10.5)]
    got = rows_of(schedule_changes(planned), "version", "prev_start", "changed", "notice_days")
    assert sorted(got) == [(d("2025-05-31"), ts("2025-06-02 08:00:00"), False, 2), (d("2025-06-03"), ts("2025-06-02 08:00:00"), True, -1)]


def test_rejects_name_the_first_unreadable_cell(spark):
    def line(number, label, start, end):
        cells = {"c2": label, "c4": start, "c8": end}
        return ("a.csv", number, *[cells.get(f"c{i}") for i in range(13)])

    export = table(spark, "report_export", [line(8, "Ann", "ID: 1", None), line(9, "Ready", "soon", None), line(10, "Ready", NOON, ""),
                                            line(11, "Ready", NOON, NOON), line(12, " ", None, None), line(13, "Total", "x", "y")])
    assert sorted(rows_of(export_rejects(export), "row_no", "reason")) == [(9, "start"), (10, "end")]


def test_states_and_groups_without_known_durations_total_zero_beside_others(spark):
    # Day 2 has a state of unknown length beside another, day 3 has nothing else.
    captures = [(1, "Ready", NOON, None, CAPTURED), (1, "In Service", NOON, 60, CAPTURED), (1, "Ready", "06-03-2025 18:00:00.000", None, CAPTURED)]
    activity = table(spark, "activity_log", captures)
    days = table(spark, "adherence", [(1, "A", "B", f"06-0{day}-2025", 1, 1, CAPTURED) for day in (2, 3, 4)])
    listed = roster(spark, *[("ann", f"2025-06-0{day}", "A") for day in (2, 3, 4)])
    for dedupe in (False, True):
        report = adherence_occupancy(days, staff(spark), activity, listed, "2025-06-04", dedupe_activity=dedupe)
        assert sorted(rows_of(report, "record_date", "in_service", "ready", "after_call_work")) == [
            (d("2025-06-02"), 60, 0, 0), (d("2025-06-03"), 0, None, 0), (d("2025-06-04"), None, None, None)]
    groups = table(spark, "activity_groups", [("Credit", ["A"], ["Ready"]), ("Support", ["A"], ["In Service"])])
    hours = delivery_hours(activity, staff(spark), listed, groups, "2025-06-04", report_groups=["Credit", "Support", "Inbound"])
    assert [tuple(row) for row in hours.collect()] == [(d("2025-06-02"), 0.0, 0.02, 0.0), (d("2025-06-03"), None, 0.0, 0.0)]
