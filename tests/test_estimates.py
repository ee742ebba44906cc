"""Approximate aggregates, the forecast and the staffing model, checked against exact
computations on the test tables and against a direct Erlang C evaluation."""

import math
import os

import duckdb
import pytest

from helpers import mapping, table, ts
from shiftlens.catalog import JOBS
from shiftlens.plans.forecast import call_volume_forecast, erlang_c_agents


@pytest.fixture(scope="module")
def odd(tables_root):
    return os.path.join(tables_root, "odd")


def exact_values(tables, sql):
    con = duckdb.connect()
    for name in ("call_center_logs", "skill_map", "activity_log"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{os.path.join(tables, name + '.parquet')}')")
    return con.sql(sql).fetchall()


def within_rank(values, estimate, q, tolerance=0.01):
    values = sorted(values)
    n = len(values)
    target = q * n
    lo = sum(1 for v in values if v < estimate)
    hi = sum(1 for v in values if v <= estimate)
    return lo - tolerance * n <= target <= hi + tolerance * n


def test_answer_time_quartiles_are_within_one_percent_in_rank(spark, odd):
    got = JOBS["approx_answer_time_quantiles"](spark, odd).collect()
    rows = exact_values(odd, """
        SELECT COALESCE(m.department, 'Other'), c.speed_of_answer FROM call_center_logs c
        LEFT JOIN skill_map m ON c.skill = m.skill WHERE c.speed_of_answer IS NOT NULL""")
    by_dept = {}
    for dept, v in rows:
        by_dept.setdefault(dept, []).append(v)
    assert {r["department"] for r in got} == set(by_dept)
    for r in got:
        values = by_dept[r["department"]]
        assert r["answered"] == len(values)
        for q, col in ((0.25, "p25"), (0.5, "p50"), (0.75, "p75")):
            assert within_rank(values, r[col], q)


def test_handle_time_quantiles_are_within_one_percent_in_rank(spark, odd):
    got = JOBS["approx_handle_time_quantiles"](spark, odd).collect()
    rows = exact_values(odd, """
        SELECT CAST(date_trunc('week', c.call_timestamp) AS DATE), COALESCE(m.department, 'Other'), c.handle_time
        FROM call_center_logs c LEFT JOIN skill_map m ON c.skill = m.skill WHERE c.handle_time IS NOT NULL""")
    groups = {}
    for week, dept, v in rows:
        groups.setdefault((week, dept), []).append(v)
    assert len(got) == len(groups)
    for r in got:
        values = groups[(r["week_start"], r["department"])]
        assert r["calls"] == len(values)
        assert within_rank(values, r["p50"], 0.5) and within_rank(values, r["p90"], 0.9)


def test_daily_active_agents_within_five_percent(spark, odd):
    got = {r["start_date"]: (r["agents"], r["rows"]) for r in JOBS["approx_daily_active_agents"](spark, odd).collect()}
    exact = exact_values(odd, """
        SELECT CAST(strptime(substr(start_time, 1, 10), '%m-%d-%Y') AS DATE), count(DISTINCT employee_id), count(*)
        FROM activity_log GROUP BY 1""")
    assert len(got) == len(exact)
    for day, agents, rows in exact:
        estimate, counted = got[day]
        assert counted == rows
        assert abs(estimate - agents) <= 0.05 * agents


def erlang_c_service_level(n, a, aht, t):
    b = 1.0
    for k in range(1, n + 1):
        b = a * b / (k + a * b)
    c = n * b / (n - a * (1 - b))
    return 1 - c * math.exp(-(n - a) * t / aht)


@pytest.mark.parametrize("a,aht", [(0.3, 240.0), (2.5, 300.0), (11.7, 420.0), (48.0, 600.0), (150.0, 180.0)])
def test_erlang_c_gives_least_agents_meeting_target(spark, a, aht):
    df = spark.createDataFrame([(a, aht)], "traffic double, aht double")
    agents, level = erlang_c_agents("traffic", "aht", 0.8, 30)
    n, sl = df.select(agents, level).first()
    assert sl >= 0.8 and abs(sl - erlang_c_service_level(n, a, aht, 30)) < 1e-9
    smaller = n - 1
    assert smaller <= a or erlang_c_service_level(smaller, a, aht, 30) < 0.8


def test_forecast_averages_same_interval_over_all_weeks(spark):
    # Made-up calls: of the four past weeks the first and third have calls at Monday 09:00-09:15. A week
    # counts half as much as the next one, so they weigh 1/16 and 1/4 of 1/2 + 1/4 + 1/8 + 1/16. One call is dated 2099.
    rows = [(1, ts("2025-06-02 09:05:00"), "Member Support", 5, 100, None),
            (2, ts("2025-06-02 09:10:00"), "Member Support", 5, 300, None),
            (3, ts("2025-06-16 09:01:00"), "Member Support", 5, 300, None),
            (4, ts("2025-06-17 10:00:00"), "Member Support", None, None, 9),
            (5, ts("2025-06-30 12:00:00"), "Member Support", 5, 200, None),
            (6, ts("2099-01-01 12:00:00"), "Member Support", 5, 200, None)]
    calls = table(spark, "call_center_logs", rows)
    out = call_volume_forecast(calls, mapping(spark, "skill_map"), half_life_weeks=1, horizon_weeks=2).collect()
    assert len(out) == 2 * 7 * 96
    known = {r["interval_start"]: (r["forecast_calls"], r["avg_handle_time"]) for r in out if r["forecast_calls"]}
    mean = (100 / 16 + 300 / 16 + 300 / 4) / (1 / 16 + 1 / 16 + 1 / 4)
    monday, tuesday = pytest.approx((6 / 15, mean)), pytest.approx((4 / 15, mean))
    assert known == {ts("2025-06-30 09:00:00"): monday, ts("2025-07-07 09:00:00"): monday,
                     ts("2025-07-01 10:00:00"): tuesday, ts("2025-07-08 10:00:00"): tuesday}
    assert {r["avg_handle_time"] for r in out} == {out[0]["avg_handle_time"]}


def test_staffing_requirement_runs_on_the_tables(spark, odd):
    out = JOBS["staffing_requirement"](spark, odd)
    rows = out.collect()
    assert rows and len(rows) == len({r["department"] for r in rows}) * 2 * 7 * 96
    assert all(r["agents_required"] >= 0 for r in rows)
    assert all(r["expected_service_level"] is None or r["expected_service_level"] >= 0.8 for r in rows)
