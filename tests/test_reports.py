"""Hand-worked cases for the six reports. All rows here are made up for the tests."""

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from helpers import d, mapping, rows_of, table, ts
from shiftlens.plans.adherence import adherence_occupancy
from shiftlens.plans.campaigns import campaign_groups, campaign_outcomes
from shiftlens.plans.delivery import delivery_hours
from shiftlens.plans.exports import interval_report
from shiftlens.plans.queue import weekly_queue_metrics
from shiftlens.plans.schedule import daily_schedule

AS_OF = "2025-06-30"


# Weekly queue metrics


def calls(spark, rows):
    # (timestamp, skill, answer, handle, abandon)
    return table(spark, "call_center_logs", [(i, ts(t), s, a, h, x) for i, (t, s, a, h, x) in enumerate(rows)])


def test_queue_metrics_count_thresholds_inclusively(spark):
    day = "2025-06-02 10:00:00"
    df = calls(spark, [(day, "Member Support", 30, 100, None), (day, "Member Support", 31, 200, None),
                       (day, "Member Support", None, None, 30), (day, "Member Support", None, None, 29)])
    out = weekly_queue_metrics(df, mapping(spark, "skill_map"), AS_OF)
    assert rows_of(out, "service_level", "total_calls", "avg_handle_time", "abandon_rate") == [(50.0, 4, 150.0, 25.0)]


def test_service_level_is_not_capped_and_can_be_null(spark):
    day = "2025-06-02 10:00:00"
    df = calls(spark, [(day, "Member Support", 5, None, None), (day, "Member Support", 5, 60, None),
                       (day, "Fraud Prevention", None, None, 40)])
    out = {r["department"]: r for r in weekly_queue_metrics(df, mapping(spark, "skill_map"), AS_OF).collect()}
    assert out["Inbound Support"]["service_level"] == 200.0
    fraud = out["Fraud"]
    assert (fraud["service_level"], fraud["avg_handle_time"], fraud["abandon_rate"]) == (None, None, 100.0)


def test_queue_lookback_starts_on_a_monday_and_has_no_upper_bound(spark):
    df = calls(spark, [(t, None, 10, 10, None) for t in
                       ["2025-03-30 12:00:00", "2025-03-31 12:00:00", "2025-06-08 12:00:00", "2025-07-09 12:00:00"]])
    out = weekly_queue_metrics(df, mapping(spark, "skill_map"), AS_OF)
    assert rows_of(out, "week_start", "department") == [
        (d("2025-07-07"), "Other"), (d("2025-06-02"), "Other"), (d("2025-03-31"), "Other")]


def test_queue_as_of_defaults_to_latest_call(spark):
    df = calls(spark, [("2025-01-01 12:00:00", None, 1, 1, None), ("2025-06-30 12:00:00", None, 1, 1, None)])
    out = weekly_queue_metrics(df, mapping(spark, "skill_map"))
    assert rows_of(out, "week_start") == [(d("2025-06-30"),)]


# Campaign outcomes


def results(spark, rows):
    # (date, campaign, code, total, wrap)
    return table(spark, "call_results", [(i, *r) for i, r in enumerate(rows)])


def test_campaign_rules_use_like_and_exact_batch_names(spark):
    df = results(spark, [("2025-06-02", n, "Busy", 1000, 0) for n in
                         ["lead-tracking", "Funnel_manual", "my funnel", "morning_batch", None]])
    groups = dict(rows_of(campaign_groups(df), "campaign_name", "campaign_group"))
    assert groups == {"lead-tracking": "Lead_Tracking", "Funnel_manual": "Funnel_Accounts", "my funnel": "Other",
                      "morning_batch": "Other", None: "Other"}


def test_outcome_shares_drop_transfers_and_null_codes(spark):
    codes = ["Busy", "No Answer", "Unlisted", "Operator Transfer", None]
    df = results(spark, [("2025-06-02", "Morning_Batch", c, 1000, 100) for c in codes])
    out = campaign_outcomes(df, mapping(spark, "outcome_map"), AS_OF)
    assert sorted(rows_of(out, "termination_bucket", "call_count", "pct_of_campaign_calls")) == [
        ("Other", 1, 33.33), ("Unreachable", 2, 66.67)]


def test_outcome_means_are_per_call_and_need_both_durations(spark):
    df = results(spark, [("2025-06-02", "Noon_Batch", "Busy", 1000, 200), ("2025-06-02", "Noon_Batch", "Busy", 2000, 400),
                         ("2025-06-02", "Noon_Batch", "Busy", 9000, None)])
    out = campaign_outcomes(df, mapping(spark, "outcome_map"), AS_OF)
    assert rows_of(out, "call_count", "avg_total_seconds", "avg_wrap_seconds", "avg_effective_duration_seconds") == [
        (2, 1500.0, 300.0, 1800.0)]
    seconds = campaign_outcomes(df, mapping(spark, "outcome_map"), AS_OF, divisor=1000)
    assert rows_of(seconds, "avg_total_seconds", "avg_wrap_seconds") == [(1.5, 0.3)]


def test_outcome_lookback_starts_three_months_back(spark):
    df = results(spark, [("2025-02-28", "Noon_Batch", "Busy", 1, 1), ("2025-03-01", "Noon_Batch", "Busy", 1, 1),
                         ("not a date", "Noon_Batch", "Busy", 1, 1)])
    out = campaign_outcomes(df, mapping(spark, "outcome_map"), AS_OF)
    assert rows_of(out, "call_count") == [(1,)]


# Adherence and occupancy

ROSTER_ROW = ("Sup", "Team_A1", "Service", "ExampleCorp", "Active", "Agent")


def test_latest_capture_wins_and_greatest_username_is_used(spark):
    adherence = table(spark, "adherence", [
        (1, "Ann", "Lee", "06-02-2025", 100, 5, ts("2025-06-03 01:00:00")),
        (1, "Ann", "Lee", "06-02-2025", 200, 5, ts("2025-06-10 01:00:00")),
    ])
    employees = table(spark, "employee_info", [(1, "a@example.com"), (1, "b@example.com")])
    roster = table(spark, "operations_info", [
        ("a@example.com", d("2025-06-02"), "Sup A", *ROSTER_ROW[1:]),
        ("b@example.com", d("2025-06-02"), "Sup B", *ROSTER_ROW[1:]),
    ])
    activity = table(spark, "activity_log", [])
    out = adherence_occupancy(adherence, employees, activity, roster, AS_OF)
    assert rows_of(out, "in_adherence", "supervisor_name", "in_service") == [(200, "Sup B", None)]


def test_every_capture_counts_unless_deduplicated(spark):
    adherence = table(spark, "adherence", [
        (1, "Ann", "Lee", "06-02-2025", 1, 1, ts("2025-06-03 01:00:00")),
        (1, "Ann", "Lee", "06-03-2025", 1, 1, ts("2025-06-04 01:00:00")),
    ])
    employees = table(spark, "employee_info", [(1, "a@example.com")])
    roster = table(spark, "operations_info", [("a@example.com", d(x), *ROSTER_ROW) for x in ["2025-06-02", "2025-06-03"]])
    activity = table(spark, "activity_log", [
        (1, "Ready", "06-02-2025 10:00:00.000", 60, ts("2025-06-02 11:00:00")),
        (1, "Ready", "06-02-2025 10:00:00.000", 60, ts("2025-06-02 12:00:00")),
        (1, "Break", "06-03-2025 10:00:00.000", 60, ts("2025-06-03 12:00:00")),
    ])
    out = adherence_occupancy(adherence, employees, activity, roster, AS_OF)
    by_day = {r["record_date"]: (r["in_service"], r["ready"], r["after_call_work"]) for r in out.collect()}
    assert by_day == {d("2025-06-02"): (0, 120, 0), d("2025-06-03"): (None, None, None)}
    deduped = adherence_occupancy(adherence, employees, activity, roster, AS_OF, dedupe_activity=True)
    assert {r["record_date"]: r["ready"] for r in deduped.collect()}[d("2025-06-02")] == 60


def test_roster_days_drop_or_repeat_facts(spark):
    adherence = table(spark, "adherence", [
        (1, "Ann", "Lee", "06-02-2025", 1, 1, ts("2025-06-03 01:00:00")),
        (1, "Ann", "Lee", "06-03-2025", 1, 1, ts("2025-06-04 01:00:00")),
    ])
    employees = table(spark, "employee_info", [(1, "a@example.com")])
    roster = table(spark, "operations_info", [("a@example.com", d("2025-06-03"), *ROSTER_ROW)] * 2)
    out = adherence_occupancy(adherence, employees, table(spark, "activity_log", []), roster, AS_OF)
    assert rows_of(out, "record_date") == [(d("2025-06-03"),), (d("2025-06-03"),)]


# Delivery hours


def delivery_inputs(spark, activity_rows, roster_rows):
    activity = table(spark, "activity_log", activity_rows)
    employees = table(spark, "employee_info", [(1, "a@example.com"), (2, "b@example.com")])
    roster = table(spark, "operations_info", roster_rows)
    return activity, employees, roster, mapping(spark, "activity_groups")


def test_newest_capture_and_exact_half_up_rounding(spark):
    acts = [(1, "Ready", "06-02-2025 18:00:00.000", 1800, ts("2025-06-02 19:00:00")),
            (1, "Ready", "06-02-2025 18:00:00.000", 3618, ts("2025-06-02 20:00:00"))]
    inputs = delivery_inputs(spark, acts, [("a@example.com", d("2025-06-02"), "S", "Team_A1", "X", "Co", "Active", "Agent")])
    row = delivery_hours(*inputs, as_of=AS_OF).collect()[0].asDict()
    assert row.pop("activity_date") == d("2025-06-02")
    assert row.pop("support_hours") == 1.01
    assert set(row.values()) == {0.0}


def test_lookback_on_utc_date_grouping_on_denver_date(spark):
    acts = [(1, "Ready", "05-30-2025 23:00:00.000", 3600, ts("2025-06-01 00:00:00")),
            (1, "Ready", "05-31-2025 05:59:00.000", 3600, ts("2025-06-01 00:00:00"))]
    roster = [("a@example.com", d(x), "S", "Team_A1", "X", "Co", "Active", "Agent") for x in ["2025-05-30", "2025-05-31"]]
    out = delivery_hours(*delivery_inputs(spark, acts, roster), as_of=AS_OF)
    assert rows_of(out, "activity_date", "support_hours") == [(d("2025-05-30"), 1.0)]


def test_team_decides_which_group_counts_an_activity(spark):
    acts = [(1, "Back Office", "06-02-2025 18:00:00.000", 3600, ts("2025-06-02 19:00:00")),
            (2, "Back Office", "06-02-2025 18:00:00.000", 3600, ts("2025-06-02 19:00:00"))]
    roster = [("a@example.com", d("2025-06-02"), "S", "Team_A1", "X", "Co", "Active", "Agent"),
              ("b@example.com", d("2025-06-02"), "S", "Team_F1", "X", "Co", "Active", "Agent")]
    out = delivery_hours(*delivery_inputs(spark, acts, roster), as_of=AS_OF)
    assert rows_of(out, "verification_hours", "support_hours") == [(1.0, 0.0)]


# Daily schedule

AGENT = ("S", "Team_A1", "X", "ExampleCorp", "Active", "Agent")


def schedule_inputs(spark, segments, roster_days=("2025-06-02",)):
    planned = table(spark, "planned_activity", [(1, *s) for s in segments])
    employees = table(spark, "employee_info", [(1, "a@example.com")])
    roster = table(spark, "agent_info", [("a@example.com", d(x), *AGENT) for x in roster_days])
    return planned, employees, roster


def seg(activity, start, end, version):
    return (activity, f"06-02-2025 {start}:00.000", end if " " in end else f"06-02-2025 {end}:00.000", version)


def test_newest_version_is_kept_whole(spark):
    segments = [seg("Phone", "13:00", "23:00", "2025-05-01"), seg("Phone", "15:00", "19:00", "2025-05-20"),
                seg("Phone", "19:30", "22:00", "2025-05-20")]
    out = daily_schedule(*schedule_inputs(spark, segments))
    assert rows_of(out, "scheduled_start", "scheduled_end") == [("08:00:00", "15:00:00")]


def test_unapproved_newest_bad_version_and_missing_roster_give_no_rows(spark):
    segments = [
        seg("Phone", "09:00", "17:00", "2025-05-01"),
        seg("Remote Work - Unapproved", "09:00", "17:00", "2025-05-02"),
        ("Phone", "06-03-2025 09:00:00.000", "06-03-2025 17:00:00.000", "bad"),
        ("Phone", "06-04-2025 09:00:00.000", "06-04-2025 17:00:00.000", "2025-05-01"),
    ]
    out = daily_schedule(*schedule_inputs(spark, segments, ("2025-06-02", "2025-06-03")))
    assert out.count() == 0


def test_clock_text_comparison_and_overnight_option(spark):
    segments = [seg("Phone", "20:00", "23:00", "2025-05-01"), seg("Phone", "23:00", "06-03-2025 02:00:00.000", "2025-05-01")]
    inputs = schedule_inputs(spark, segments)
    assert rows_of(daily_schedule(*inputs), "scheduled_start", "scheduled_end") == [("13:00:00", "16:00:00")]
    assert rows_of(daily_schedule(*inputs, overnight=True), "scheduled_end") == [("19:00:00",)]


def test_offset_wraps_without_moving_the_day(spark):
    out = daily_schedule(*schedule_inputs(spark, [seg("Phone", "03:00", "06:00", "2025-05-01")]))
    assert rows_of(out, "work_date", "scheduled_start", "scheduled_end") == [(d("2025-06-02"), "20:00:00", "23:00:00")]


# Interval report


def export_rows(spark, details, source="s1.csv"):
    """Header rows 1-7, then the given (label, start, end) rows from row 8."""
    rows = [(source, n, *([None] * 13)) for n in range(1, 8)]
    for i, (label, start, end) in enumerate(details):
        cells = [None] * 13
        cells[2], cells[4], cells[8] = label, start, end
        rows.append((source, 8 + i, *cells))
    return rows


def report(spark, details, **kw):
    df = table(spark, "report_export", export_rows(spark, [("Agent 1", "ID: 1", None)] + details))
    return interval_report(df, **kw).orderBy("row_no", "piece")


def t(hm, day="06-02-2025"):
    return f"{day} {hm}:00.000"


def test_span_inside_one_interval(spark):
    out = report(spark, [("Phone", t("09:02"), t("09:10"))])
    assert rows_of(out, "name", "date", "day_of_week", "interval_fraction", "interval_label", "duration_minutes") == [
        ("Agent 1", "06/02/2025", "Monday", 0.375, "9:00:00 AM", 8.0)]


def test_span_split_at_boundaries(spark):
    assert [r[0] for r in rows_of(report(spark, [("Phone", t("09:07"), t("09:20"))]), "duration_minutes")] == [8.0, 5.0]
    out = report(spark, [("Phone", t("09:07"), t("09:52"))])
    assert rows_of(out, "duration_minutes", "interval_fraction") == [
        (8.0, 0.375), (15.0, 0.38542), (15.0, 0.39583), (7.0, 0.40625)]


def test_end_on_boundary_adds_empty_piece_unless_removed(spark):
    out = report(spark, [("Phone", t("09:00"), t("09:15")), ("Phone", t("09:05"), t("09:05"))])
    assert rows_of(out, "row_no", "duration_minutes") == [(9, 15.0), (9, 0.0), (10, 0.0)]
    nonempty = report(spark, [("Phone", t("09:00"), t("09:15")), ("Phone", t("09:05"), t("09:05"))], keep_empty=False)
    assert rows_of(nonempty, "row_no", "duration_minutes") == [(9, 15.0)]


def test_pieces_after_midnight_take_the_next_date(spark):
    out = report(spark, [("Phone", t("23:50"), t("00:10", "06-03-2025"))])
    assert rows_of(out, "day_of_week", "interval_fraction", "duration_minutes") == [
        ("Monday", 0.98958, 10.0), ("Tuesday", 0.0, 10.0)]
    assert rows_of(out, "interval_label") == [("11:45:00 PM",), ("12:00:00 AM",)]


def test_reversed_span_stays_one_negative_piece(spark):
    out = report(spark, [("Phone", t("09:20"), t("09:10")), ("Phone", t("10:00"), t("09:10"))])
    assert rows_of(out, "duration_minutes", "interval_fraction") == [(-10.0, 0.38542), (-50.0, 0.41667)]


def test_names_follow_markers_within_a_source(spark):
    details = [("Phone", t("09:00"), t("09:05")), ("Agent 1", "ID: 1", None), ("Phone", t("09:00"), t("09:05")),
               ("Agent 2", "id: 2", None), ("Phone", t("09:00"), t("09:05"))]
    rows = export_rows(spark, details) + export_rows(spark, [("Phone", t("09:00"), t("09:05"))], source="s2.csv")
    out = interval_report(table(spark, "report_export", rows)).orderBy("source_id", "row_no")
    assert rows_of(out, "source_id", "name") == [
        ("s1.csv", None), ("s1.csv", "Agent 1"), ("s1.csv", "Agent 2"), ("s2.csv", None)]


def test_source_ends_at_first_blank_label_and_bad_times_drop(spark):
    details = [("Phone", "n/a", t("09:05")), ("Phone", t("09:00"), "  "), ("Phone", t("09:00"), t("09:05")),
               ("   ", None, None), ("Phone", t("10:00"), t("10:05"))]
    out = report(spark, details)
    assert rows_of(out, "row_no", "duration_minutes") == [(11, 5.0)]


def test_marker_blocks_are_exact_across_block_boundaries(spark):
    from shiftlens.operators.ordered import fill_down

    rows = [("s", n, f"m{n}" if n % 7 == 0 else None) for n in range(1, 60)]
    df = spark.createDataFrame(rows, "source_id string, row_no long, v string")
    out = fill_down(df, F.col("v"), "source_id", "row_no", "name", block_rows=4).orderBy("row_no")
    expected, current = [], None
    for _, n, v in rows:
        current = v or current
        expected.append(current)
    assert [r["name"] for r in out.collect()] == expected
