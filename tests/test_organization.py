"""Rosters in force, organisation levels, month closes, login matching, daily summaries and streamed sessions.

All rows are made up for the tests.
"""

import math
import os
import random
from datetime import timedelta

from pyspark.sql import functions as F

from helpers import d, mapping, plan_text, rows_of, table, ts
from shiftlens.operators.intervals import overlapping_pairs
from shiftlens.operators.similar import _forms, close_pairs
from shiftlens.plans.daily_summaries import rolling_metrics, summarize_days
from shiftlens.plans.organization import (
    department_utilization,
    employee_day_roster,
    monthly_delivery_close,
    organization_adherence,
    roster_login_matches,
)
from shiftlens.plans.queue import unusual_weeks
from shiftlens.sources.schemas import schema_of
from shiftlens.sources.workspace import run_dir
from shiftlens.streaming.merge import read_state
from shiftlens.streaming.streams import run_to_end
from shiftlens.streaming.work_sessions import late_state, read_work_sessions, start_work_sessions

CAPTURED = ts("2025-06-03 00:00:00")


def snapshots(spark, *rows):
    # (email, day, team, company)
    return table(spark, "operations_info", [(e, d(day), None, team, "Care", company, None, None) for e, day, team, company in rows])


def staff(spark):
    return table(spark, "employee_info", [(1, "Ann@x "), (1, "ann.old@x"), (2, "bob@x"), (3, "cy@x")])


def rated(spark, *rows):
    return table(spark, "adherence", [(e, None, None, day, kept, lost, CAPTURED) for e, day, kept, lost in rows])


def test_newest_earlier_snapshot_holds_over_all_logins(spark):
    listed = snapshots(spark, ("ann@X", "2025-06-01", "A", "P"), (" ANN.old@x", "2025-06-03", "B", "P"), ("ann@x", "2025-06-03", "C", None),
                       ("ann@x", "2025-06-09", "Z", "P"), ("bob@x", "2025-06-05", "A", "P"))
    days = rated(spark, (1, "06-02-2025", 1, 1), (1, "06-08-2025", 1, 1), (2, "06-04-2025", 1, 1), (9, "06-04-2025", 1, 1), (1, "bad", 1, 1))
    # 03:00 UTC is still June 2 in Denver, a day that is there already.
    activity = table(spark, "activity_log", [(1, "Ready", "06-03-2025 03:00:00.000", 60, CAPTURED)])
    found = rows_of(employee_day_roster(days, activity, staff(spark), listed), "employee_id", "work_date", "roster_date", "team_name")
    assert sorted(found, key=str) == [(1, d("2025-06-02"), d("2025-06-01"), "A"), (1, d("2025-06-08"), d("2025-06-03"), "C"),
                                      (2, d("2025-06-04"), None, None), (9, d("2025-06-04"), None, None)]


def test_people_count_once_on_every_level(spark):
    listed = snapshots(spark, ("ann@x", "2025-06-01", "A", "P"), ("ann@x", "2025-06-05", "B", "P"), ("bob@x", "2025-06-01", "A", "Q"))
    days = rated(spark, (1, "06-02-2025", 3, 1), (1, "06-06-2025", 1, 3), (2, "06-02-2025", 5, None), (3, "06-02-2025", 0, 0))
    found = {tuple(row)[1:5]: tuple(row)[5:] for row in organization_adherence(days, staff(spark), listed).collect()}
    assert found == {
        ("total", None, None, None): (3, 4, 50.0),
        ("company", "P", None, None): (1, 2, 50.0), ("company", "Q", None, None): (1, 1, None), ("company", None, None, None): (1, 1, None),
        ("department", "P", "Care", None): (1, 2, 50.0), ("department", "Q", "Care", None): (1, 1, None), ("department", None, None, None): (1, 1, None),
        ("team", "P", "Care", "A"): (1, 1, 75.0), ("team", "P", "Care", "B"): (1, 1, 25.0), ("team", "Q", "Care", "A"): (1, 1, None), ("team", None, None, None): (1, 1, None),
    }


def test_closed_month_keeps_what_was_known_then(spark):
    def capture(start, seconds, stored):
        return (2, "Ready", start, seconds, ts(stored))

    day = "06-02-2025 18:00:00.000"
    rows = [capture(day, 3600, "2025-06-03 00:00:00"), capture(day, 7200, "2025-07-04 00:00:00"),
            capture("06-02-2025 20:00:00.000", 1800, "2025-07-20 00:00:00"), capture("06-02-2025 21:00:00.000", None, "2025-07-03 23:59:59")]
    groups = table(spark, "activity_groups", [("G", ["A"], ["Ready", "Ready"])])
    listed = snapshots(spark, ("bob@x", "2025-06-02", "A", "P"))
    found = monthly_delivery_close(table(spark, "activity_log", rows), staff(spark), listed, groups)
    assert [tuple(row) for row in found.collect()] == [(d("2025-06-02"), "G", 1.0, 2.5, 1.5, 1)]


def test_utilization_keeps_weeks_with_one_side(spark):
    calls = table(spark, "call_center_logs", [(1, ts("2025-06-02 03:00:00"), "zz", 1, 1800, None), (2, ts("2025-06-02 12:00:00"), "zz", 1, None, None)])
    activity = table(spark, "activity_log", [(2, "Ready", "06-02-2025 18:00:00.000", 7200, CAPTURED)])
    listed = snapshots(spark, ("bob@x", "2025-06-02", "A", "P"), ("bob@x", "2025-06-02", "B", "P"))
    groups = table(spark, "activity_groups", [("G", ["A", "B"], ["Ready"])])
    teams = table(spark, "team_departments", [("A", "Other"), ("B", "Other")])
    found = department_utilization(calls, mapping(spark, "skill_map"), activity, staff(spark), listed, groups, teams)
    # 03:00 UTC on Monday is Sunday evening in Denver.
    assert sorted(map(tuple, found.collect())) == [(d("2025-05-26"), "Other", 1, 0.5, 0.0, 0, None), (d("2025-06-02"), "Other", 1, 0.0, 2.0, 1, 0.0)]


def test_logins_are_proposed_by_distance(spark):
    listed = snapshots(spark, ("ANN@x", "2025-06-01", None, None), ("bobb@x", "2025-06-01", None, None), ("bobb@x", "2025-06-02", None, None),
                       ("bob@x", "2025-06-01", None, None), ("someone@else", "2025-06-01", None, None), ("cb@x", "2025-06-01", None, None))
    found = roster_login_matches(staff(spark), listed)
    assert sorted(map(tuple, found.collect()), key=str) == [
        ("ANN@x", "Ann@x ", 0, 1, False), ("bobb@x", "bob@x", 1, 2, False), ("cb@x", "cy@x", 1, 1, False), ("someone@else", None, None, 1, False)]


def test_close_pairs_equal_a_comparison_of_all(spark):
    chance = random.Random(3)
    words = sorted({"".join(chance.choices("abé", k=chance.randint(0, 7))) for _ in range(150)})
    left, right = (spark.createDataFrame([(word,) for word in words], f"{name} string") for name in ("a", "b"))
    expected = left.crossJoin(right).withColumn("distance", F.levenshtein("a", "b")).filter("distance <= 2")
    assert sorted(close_pairs(left, right, "a", "b").collect()) == sorted(expected.collect())


def test_texts_with_many_forms_are_never_sent_to_every_executor(spark):
    frames = [spark.createDataFrame([(f"{name}@example.test",) for name in ("ann", "bob")], f"{side} string") for side in ("a", "b")]
    pairs = close_pairs(*frames, "a", "b")
    assert pairs.count() == 2
    assert "BroadcastHashJoin" not in plan_text(pairs)
    forms = _forms(frames[0], "a", 2)
    assert forms.rdd.getNumPartitions() == int(spark.conf.get("spark.sql.shuffle.partitions"))


def test_spans_of_a_shared_key_meet_once(spark):
    chance = random.Random(5)

    def spans(count):
        starts = [chance.randrange(500) for _ in range(count)]
        return sorted({(chance.choice("ab"), start, start + chance.choice([0, 1, 7, 30, 200])) for start in starts})

    left, right = spans(80), spans(120)
    frames = [spark.createDataFrame(rows, "k string, lo long, hi long") for rows in (left, right)]
    found = {(tuple(row.left), row.right and tuple(row.right)) for row in overlapping_pairs(*frames, "k", 20).collect()}
    expected = set()
    for a in left:
        partners = {b for b in right if a[0] == b[0] and min(a[2], b[2]) > max(a[1], b[1])}
        if a[2] > a[1]:
            expected |= {(a, b) for b in partners or {None}}
    assert found == expected


def test_weeks_out_of_range_are_flagged(spark):
    calls, monday = [], ts("2025-03-03 12:00:00")
    for week, count in enumerate([1, 10, 12, 11, 9, 10, 30, 11, 1]):
        calls += [(i, monday + timedelta(weeks=week), None, 1, 100, None) for i in range(count)]
    found = unusual_weeks(table(spark, "call_center_logs", calls), mapping(spark, "skill_map")).filter("metric = 'calls'").orderBy("week_start")
    assert [tuple(row) for row in found.select("value", "baseline", "spread", "unusual").collect()] == [
        (10.0, None, None, None), (12.0, None, None, None), (11.0, None, None, None), (9.0, None, None, None),
        (10.0, 10.5, 1.0, False), (30.0, 10.0, 1.0, True), (11.0, 10.5, 1.0, False)]


def test_windows_come_from_summaries_and_a_reload_replaces_its_day(spark):
    chance, noon = random.Random(7), ts("2025-06-01 12:00:00")
    skills = mapping(spark, "skill_map")
    skill = skills.orderBy("skill").first()
    calls = [(i, noon + timedelta(days=chance.randrange(40)), chance.choice([skill.skill, "zz"]), 1, chance.choice([None, int(chance.expovariate(0.01))]), None)
             for i in range(6000)]
    events = [(chance.randrange(900), "Ready", f"06-{day:02d}-2025 12:00:00.000", 1, CAPTURED) for day in range(1, 31) for _ in range(200)]
    folder = run_dir(spark, "summaries-test")
    summarize_days(table(spark, "call_center_logs", calls), skills, table(spark, "activity_log", events), folder)

    reloaded = (noon + timedelta(days=3)).date()
    calls = [call for call in calls if call[1].date() != reloaded] + [(1, noon + timedelta(days=3), "zz", 1, 5000, None)]
    summarize_days(table(spark, "call_center_logs", calls), skills, table(spark, "activity_log", events), folder, [reloaded])

    found = rolling_metrics(spark, folder).collect()
    assert len(found) == len({call[1].date() for call in calls}) * 3
    for row in found:
        first = row.window_end - timedelta(days=27)
        departments = {skill.skill: skill.department, "zz": "Other"}
        times = sorted(c[4] for c in calls if c[4] is not None and first <= c[1].date() <= row.window_end
                       and row.department in (None, departments[c[2]]))
        assert row.calls == len(times)
        for share, value in ((0.5, row.p50), (0.9, row.p90)):
            wanted, slack = math.ceil(share * len(times)), 1 + 0.02 * len(times)
            ranks = [i for i, time in enumerate(times, 1) if time == value]
            assert ranks and min(ranks) - slack <= wanted <= max(ranks) + slack
        agents = {e[0] for e in events if first <= d(f"2025-06-{e[2][3:5]}") <= row.window_end}
        assert row.active_agents is None if row.department else abs(row.active_agents - len(agents)) <= 0.05 * len(agents)


def test_streamed_sessions_resume_and_set_late_captures_aside(spark):
    base = run_dir(spark, "sessions-test")
    source = os.path.join(base, "in")

    def arrive(*rows):
        captures = [(1, "Ready", f"06-02-2025 {start}:00.000", seconds, ts(stored)) for start, seconds, stored in rows]
        table(spark, "activity_log", captures).coalesce(1).write.mode("append").parquet(source)
        run_to_end(start_work_sessions(spark.readStream.schema(schema_of("activity_log")).parquet(source), base))
        return [tuple(str(time)[11:16] for time in row[1:]) for row in sorted(read_work_sessions(spark, base).collect())]

    soon, late = "2025-06-03 00:00:00", "2025-07-03 00:00:00"
    assert arrive(("08:00", 600, soon), ("09:30", 600, soon), ("09:30", None, soon), ("08:20", 9000, late)) == [("08:00", "08:10"), ("09:30", "09:40")]
    # A capture between both joins them; a shorter correction shrinks nothing.
    assert arrive(("08:41", 1800, soon), ("09:30", 60, soon), ("08:20", 9000, late)) == [("08:00", "08:10"), ("08:41", "09:40")]
    assert arrive(("08:12", 1, soon)) == [("08:00", "09:40")]
    assert rows_of(read_state(spark, f"{base}/late", late_state()), "start_time", "duration") == [("06-02-2025 08:20:00.000", 9000)]
