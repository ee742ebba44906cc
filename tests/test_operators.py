"""Operators checked against brute-force Python versions on generated rows."""

from datetime import date, datetime, timedelta
from fractions import Fraction

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from helpers import plan_text
from shiftlens.functions.numeric import round_half_up_ratio
from shiftlens.functions.timeparse import parse_timestamp
from shiftlens.operators.intervals import split_duration, split_into_intervals
from shiftlens.operators.latest import latest_record, latest_version_rows, newest_first
from shiftlens.operators.lookup import enrich_with_roster
from shiftlens.operators.ordered import consecutive_runs, fill_down, first_row_where, sessions

BASE = datetime(2025, 6, 2, 0, 0, 0)
SETTINGS = settings(max_examples=15, deadline=None)


def half_up(n: int, d: int, places: int) -> float:
    q = Fraction(n, d) * 10**places
    sign = -1 if q < 0 else 1
    q = abs(q)
    whole = int(q)
    if q - whole >= Fraction(1, 2):
        whole += 1
    return sign * whole / 10**places


@SETTINGS
@given(st.lists(st.tuples(st.integers(-10**9, 10**9), st.integers(1, 10**6)), min_size=1, max_size=30))
def test_round_half_up_is_exact(spark, pairs):
    df = spark.createDataFrame(pairs, "n long, d long")
    got = [r[0] for r in df.select(round_half_up_ratio("n", "d", 2)).collect()]
    assert got == [half_up(n, d, 2) for n, d in pairs]


def test_round_half_up_ties(spark):
    df = spark.createDataFrame([(3618, 3600), (1005, 1000), (-1005, 1000), (1, 0)], "n long, d long")
    assert [r[0] for r in df.select(round_half_up_ratio("n", "d", 2)).collect()] == [1.01, 1.01, -1.01, None]


def test_parse_timestamp_accepts_only_the_month_first_form(spark):
    texts = ["06-02-2025 09:07:00.000", "06-02-2025 09:07:00.1234567", "06-02-2025 09:07:00", "02-30-2025 09:07:00.000",
             "6-2-2025 09:07:00.000", "n/a", None, " 06-02-2025 09:07:00.000", "06-02-2025 24:00:00.000"]
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    got = [r[0] for r in df.select(parse_timestamp("s")).collect()]
    assert got == [datetime(2025, 6, 2, 9, 7), datetime(2025, 6, 2, 9, 7, 0, 123456)] + [None] * 7


def test_parse_timestamp_ignores_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/Denver")
    try:
        df = spark.createDataFrame([("03-09-2025 02:30:00.000",)], "s string")
        assert df.select(parse_timestamp("s")).first()[0] == datetime(2025, 3, 9, 2, 30)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


@SETTINGS
@given(st.lists(st.tuples(st.integers(0, 3), st.integers(0, 5), st.integers(0, 50)), min_size=1, max_size=40))
def test_latest_record_keeps_one_greatest_row_and_is_idempotent(spark, rows):
    df = spark.createDataFrame(rows, "k long, v long, w long")
    once = latest_record(df, ["k"], newest_first("v", "w"))
    got = sorted(tuple(r) for r in once.collect())
    expected = sorted(max((r for r in rows if r[0] == k), key=lambda r: (r[1], r[2])) for k in {r[0] for r in rows})
    assert got == expected
    assert sorted(tuple(r) for r in latest_record(once, ["k"], newest_first("v", "w")).collect()) == got


@SETTINGS
@given(st.lists(st.tuples(st.integers(0, 3), st.one_of(st.none(), st.integers(0, 3)), st.integers(0, 9)), max_size=40))
def test_latest_version_rows_keeps_whole_newest_version(spark, rows):
    df = spark.createDataFrame(rows, "k long, version long, x long")
    got = sorted(tuple(r) for r in latest_version_rows(df, ["k"], "version").collect())
    newest = {}
    for k, v, _ in rows:
        if v is not None:
            newest[k] = max(newest.get(k, v), v)
    assert got == sorted(r for r in rows if r[1] is not None and r[1] == newest[r[0]])


span_strategy = st.tuples(st.integers(0, 2 * 24 * 60), st.integers(-40, 200))


@SETTINGS
@given(st.lists(span_strategy, min_size=1, max_size=20))
def test_split_into_intervals_matches_brute_force(spark, spans):
    rows = [(i, BASE + timedelta(minutes=s), BASE + timedelta(minutes=s + n)) for i, (s, n) in enumerate(spans)]
    df = spark.createDataFrame(rows, "id long, s timestamp_ntz, e timestamp_ntz")
    out = split_into_intervals(df, "s", "e").select("id", "piece", "piece_start", "piece_end")
    got = sorted(tuple(r) for r in out.collect())
    expected = []
    q = timedelta(minutes=15)
    for i, s, e in rows:
        ks, ke = (s - BASE) // q, (e - BASE) // q
        if ke > ks:
            for p in range(ke - ks + 1):
                lo = s if p == 0 else BASE + (ks + p) * q
                hi = e if p == ke - ks else BASE + (ks + p + 1) * q
                expected.append((i, p, lo, hi))
        else:
            expected.append((i, 0, s, e))
    assert got == sorted(expected)


@SETTINGS
@given(st.lists(st.tuples(st.integers(0, 3 * 24 * 60 * 60), st.integers(0, 4000)), min_size=1, max_size=20))
def test_split_duration_pieces_are_contiguous_and_sum_to_length(spark, spans):
    rows = [(i, BASE + timedelta(seconds=s), n) for i, (s, n) in enumerate(spans)]
    df = spark.createDataFrame(rows, "id long, s timestamp_ntz, n long")
    out = split_duration(df, "s", "n").groupBy("id").agg(
        F.sum("minutes").alias("m"), F.count(F.lit(1)).alias("pieces"), F.min("interval_start").alias("first")
    )
    for r in out.collect():
        _, s, n = rows[r["id"]]
        assert abs(r["m"] - n / 60) < 1e-9
        first = BASE + ((s - BASE) // timedelta(minutes=15)) * timedelta(minutes=15)
        assert r["first"] == first
        end = s + timedelta(seconds=n)
        last_instant = end - timedelta(microseconds=1) if n > 0 else s
        assert r["pieces"] == (last_instant - first) // timedelta(minutes=15) + 1


def brute_sessions(events, gap):
    out = {}
    for emp in {e[0] for e in events}:
        rows = sorted((e for e in events if e[0] == emp), key=lambda e: (e[1], e[2], e[3]))
        current, latest = None, None
        for _, s, e, _ in rows:
            if latest is None or s > latest + timedelta(seconds=gap):
                current = [s, e, 0]
                out.setdefault(emp, []).append(current)
            current[1] = max(current[1], e)
            current[2] += 1
            latest = e if latest is None else max(latest, e)
    return sorted((emp, s, e, n) for emp, ss in out.items() for s, e, n in ss)


@SETTINGS
@given(st.lists(st.tuples(st.integers(0, 2), st.integers(0, 20 * 3600), st.integers(0, 5400)), min_size=1, max_size=40))
def test_sessions_match_brute_force_(spark, spans):
    events = [(emp, BASE + timedelta(seconds=s), BASE + timedelta(seconds=s + n), i) for i, (emp, s, n) in enumerate(spans)]
    df = spark.createDataFrame([(*e, e[2] > e[1] and 1 or 0) for e in events], "emp long, s timestamp_ntz, e timestamp_ntz, i long, one long")
    out = sessions(df, "emp", "s", "e", 1800, "one")
    got = sorted((r["emp"], r["session_start"], r["session_end"], r["events"]) for r in out.collect())
    assert got == brute_sessions(events, 1800)


def test_consecutive_runs_break_on_gaps(spark):
    from datetime import date

    days = [date(2025, 6, d) for d in (1, 2, 3, 5, 6)]
    df = spark.createDataFrame([("a", x) for x in days], "k string, day date")
    runs = consecutive_runs(df, ["k"], "day").groupBy("run_id").agg(F.min("day"), F.max("day")).collect()
    assert sorted((r[1], r[2]) for r in runs) == [(days[0], days[2]), (days[3], days[4])]


def brute_fill_down(rows):
    carried, out = {}, []
    for group, order, value in sorted(rows, key=lambda r: (r[0], r[1])):
        if value is not None:
            carried[group] = value
        out.append((group, order, carried.get(group)))
    return sorted(out)


@SETTINGS
@given(
    st.lists(
        st.tuples(st.sampled_from(["a", "b", "c"]), st.one_of(st.none(), st.sampled_from(["x", "y", "z"]))),
        min_size=1,
        max_size=60,
    )
)
def test_fill_down_matches_brute_force_across_blocks(spark, cells):
    # Line numbers are dense per group, as in an export; blocks of 4 lines force carries across blocks.
    lines, rows = {}, []
    for group, value in cells:
        lines[group] = lines.get(group, 0) + 1
        rows.append((group, lines[group], value))
    df = spark.createDataFrame(rows, "g string, n long, v string")
    out = fill_down(df, F.col("v"), "g", "n", "filled", block_rows=4)
    assert sorted((r["g"], r["n"], r["filled"]) for r in out.collect()) == brute_fill_down(rows)


def test_fill_down_carries_over_empty_blocks_and_leaves_leading_rows_null(spark):
    rows = [("a", 1, None), ("a", 2, "first"), *[("a", n, None) for n in range(3, 40)], ("a", 40, "second"), ("b", 5, None)]
    df = spark.createDataFrame(rows, "g string, n long, v string")
    out = fill_down(df, F.col("v"), "g", "n", "filled", block_rows=3)
    assert sorted((r["g"], r["n"], r["filled"]) for r in out.collect()) == brute_fill_down(rows)


def test_first_row_where_gives_smallest_matching_order_per_group(spark):
    df = spark.createDataFrame([("a", 5, True), ("a", 2, False), ("a", 7, True), ("b", 1, False)], "g string, n long, hit boolean")
    got = sorted(tuple(r) for r in first_row_where(df, "g", "n", F.col("hit"), "first_hit").collect())
    assert got == [("a", 5)]


def test_fill_down_ends_each_group_before_its_first_closing_row(spark):
    rows = [("a", n, "x" if n == 2 else None, n in (9, 12)) for n in range(1, 15)] + [("b", 1, "y", False), ("b", 2, None, False)]
    df = spark.createDataFrame(rows, "g string, n long, v string, last boolean")
    out = fill_down(df, F.col("v"), "g", "n", "filled", block_rows=3, until=F.col("last"))
    expected = [("a", 1, None), *[("a", n, "x") for n in range(2, 9)], ("b", 1, "y"), ("b", 2, "y")]
    assert sorted((r["g"], r["n"], r["filled"]) for r in out.collect()) == expected


def test_roster_joins_sort_and_merge_however_small_the_files_are(spark):
    facts = spark.createDataFrame([("a@x", date(2025, 6, 2))], "username string, day date")
    roster = spark.createDataFrame([("a@x", date(2025, 6, 2), "Team_A1")], "email string, record_date date, team_name string")
    joined = enrich_with_roster(facts, roster, "username", "day", ["team_name"])
    assert "SortMergeJoin" in plan_text(joined) and "BroadcastHashJoin" not in plan_text(joined)
    assert [tuple(r) for r in joined.collect()] == [("a@x", date(2025, 6, 2), "Team_A1")]


def test_parse_timestamp_refuses_a_line_end_after_the_fraction(spark):
    df = spark.createDataFrame([("06-02-2025 09:07:00.000\n",), ("06-02-2025 09:07:00.123456\n",)], "s string")
    assert [r[0] for r in df.select(parse_timestamp("s")).collect()] == [None, None]
