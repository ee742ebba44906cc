"""Readers, writers, loaders and keyed merges. Rows are made up for the tests."""

import contextlib
import io
import os
import uuid
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from helpers import d, table, ts
from shiftlens.sources import versions
from shiftlens.sources.ingest import ingest_activity_log, ingest_adherence, load_roster_snapshots, read_ingested
from shiftlens.sources.workspace import run_dir, shared_dir
from shiftlens.streaming.merge import activity_state, adherence_captures, adherence_state, merge_batches


def local_path(path: str) -> str:
    return path[len("file:"):] if path.startswith("file:") else path


def test_ingest_quarantines_unreadable_starts_and_collapses_repeats(spark):
    base = run_dir(spark, "ingest-test")
    rows = [
        (1, "Ready", "06-02-2025 10:00:00.000", 60, ts("2025-06-02 11:00:00")),
        (1, "Ready", "06-02-2025 10:00:00.000", 60, ts("2025-06-02 11:00:00")),
        (1, "Ready", "06-02-2025 10:00:00.000000", 60, ts("2025-06-02 11:00:00")),
        (2, None, "n/a", None, ts("2025-06-02 11:00:00")),
    ]
    result = ingest_activity_log(table(spark, "activity_log", rows), f"{base}/table", f"{base}/bad")
    clean = read_ingested(spark, result, ["start_time", "duration"])
    assert clean.count() == 2
    assert clean.select("start_time").distinct().first()[0] == datetime(2025, 6, 2, 10, 0)
    assert [r["start_time"] for r in spark.read.parquet(result.quarantine).collect()] == ["n/a"]
    later = (1, "Ready", "06-05-2025 10:00:00.000", 60, ts("2025-06-05 11:00:00"))
    again = ingest_activity_log(table(spark, "activity_log", [rows[0], later]), f"{base}/table", f"{base}/bad")
    assert read_ingested(spark, again, ["start_time"]).count() == 2
    # Days that a rerun has no rows for are empty.
    last = ingest_activity_log(table(spark, "activity_log", [later]), f"{base}/table", f"{base}/bad")
    assert [row[0] for row in read_ingested(spark, last, ["start_date"]).collect()] == [d("2025-06-05")]


def test_a_stopped_load_keeps_the_old_table(spark, monkeypatch):
    base = run_dir(spark, "ingest-stop")
    row = (1, "Ready", "06-02-2025 10:00:00.000", 60, ts("2025-06-02 11:00:00"))
    loaded = ingest_activity_log(table(spark, "activity_log", [row]), f"{base}/table", f"{base}/bad")

    def stop(*given):
        raise KeyboardInterrupt

    monkeypatch.setattr(versions, "publish_version", stop)
    with pytest.raises(KeyboardInterrupt):
        ingest_activity_log(table(spark, "activity_log", [(2, *row[1:])]), f"{base}/table", f"{base}/bad")
    assert [r[0] for r in read_ingested(spark, loaded, ["employee_id"]).collect()] == [1]


def test_roster_reload_replaces_only_its_days(spark):
    out = f"{run_dir(spark, 'roster-test')}/table"
    day1 = ("a@example.com", d("2025-06-01"), "S", "Team_A1", "X", "Co", "Active", "Agent")
    day2 = ("a@example.com", d("2025-06-02"), "S", "Team_A1", "X", "Co", "Active", "Agent")
    load_roster_snapshots(table(spark, "operations_info", [day1, day2, day2]), out)
    moved = ("a@example.com", d("2025-06-02"), "S", "Team_B1", "X", "Co", "Active", "Agent")
    loaded = load_roster_snapshots(table(spark, "operations_info", [moved]), out)
    rows = sorted(map(tuple, read_ingested(spark, loaded, ["record_date", "team_name"]).collect()))
    assert rows == [(d("2025-06-01"), "Team_A1"), (d("2025-06-02"), "Team_B1")]


def test_merges_in_any_order_and_repeated_give_one_load(spark):
    rows = [
        (1, "Ready", "06-02-2025 10:00:00.000", 60, ts("2025-06-02 11:00:00")),
        (1, "Ready", "06-02-2025 10:00:00.000", 90, ts("2025-06-03 11:00:00")),
        (1, "Ready", "06-02-2025 10:00:00.000", None, ts("2025-06-03 11:00:00")),
        (1, None, "06-03-2025 10:00:00.000", 10, ts("2025-06-03 11:00:00")),
        (2, "Break", "bad", 5, ts("2025-06-01 11:00:00")),
        (2, "Break", "bad", 7, ts("2025-06-04 11:00:00")),
    ]
    activity = table(spark, "activity_log", rows)
    one_load = merge_batches(spark, [activity], f"{run_dir(spark, 'merge-a')}/t", activity_state())
    early = activity.filter(F.col("period") < ts("2025-06-03 00:00:00"))
    late = activity.filter(F.col("period") >= ts("2025-06-03 00:00:00"))
    batched = merge_batches(spark, [late, early, late, early], f"{run_dir(spark, 'merge-b')}/t", activity_state())
    expected = sorted(map(tuple, one_load.collect()), key=str)
    assert sorted(map(tuple, batched.collect()), key=str) == expected
    assert len(expected) == 3
    assert (1, "Ready", "06-02-2025 10:00:00.000", 90, ts("2025-06-03 11:00:00")) in expected


def test_adherence_merge_breaks_ties_by_measures(spark):
    rows = [
        (1, "Ann", "Lee", "06-02-2025", 10, 5, ts("2025-06-03 01:00:00")),
        (1, "Ann", "Lee", "06-02-2025", 20, 5, ts("2025-06-03 01:00:00")),
        (1, "Ann", "Lee", "bad", 99, 5, ts("2025-06-09 01:00:00")),
    ]
    captures = adherence_captures(table(spark, "adherence", rows))
    state = merge_batches(spark, [captures, captures], f"{run_dir(spark, 'merge-adh')}/t", adherence_state())
    assert [(r["record_date"], r["in_adherence"]) for r in state.collect()] == [(d("2025-06-02"), 20)]


def test_work_folder_comes_from_the_session(spark):
    assert shared_dir(spark) == spark.conf.get("spark.checkpoint.dir").rstrip("/")
    assert run_dir(spark, "x") != run_dir(spark, "x")
    assert uuid


def test_deduplicated_write_combines_copies_before_the_shuffle_and_rebalances_by_value(spark):
    from shiftlens.sources.sinks import rebalance_for_write, write_partitioned

    # One row repeated many times and one day holding most rows, next to small days.
    hot = [(d("2025-06-01"), 1, "x")] * 500
    busy_day = [(d("2025-06-01"), i, "y") for i in range(300)]
    quiet_days = [(d(f"2025-06-{day:02d}"), i % 3, None) for day in range(2, 9) for i in range(5)]
    rows = hot + busy_day + quiet_days
    df = spark.createDataFrame(rows, "day DATE, n INT, tag STRING")
    out = rebalance_for_write(df.dropDuplicates(), "day")
    buffer = io.StringIO()
    with contextlib.redirect_stdout(buffer):
        out.explain(mode="formatted")
    plan = buffer.getvalue()
    assert "REBALANCE_PARTITIONS_BY_COL" in plan
    tree = plan.split("\n\n")[0]
    below_first_shuffle = tree[tree.rindex("Exchange"):]
    assert "HashAggregate" in below_first_shuffle, "copies are combined before the first shuffle"
    path = f"{run_dir(spark, 'dedup-write-test')}/table"
    write_partitioned(out, path, "day")
    written = sorted(tuple(r) for r in spark.read.parquet(path).select("day", "n", "tag").collect())
    assert written == sorted(set(rows))


def test_load_without_valid_rows_is_an_empty_table(spark):
    base = run_dir(spark, "no-valid-rows")
    raw = table(spark, "adherence", [(1, "A", "B", "no date", 1, 2, None)])
    loaded = ingest_adherence(raw, f"{base}/table", f"{base}/bad")
    assert read_ingested(spark, loaded, ["employee_id", "record_date"]).collect() == []
