"""Streams restart from their checkpoints and converge to the batch results."""

import re

import pytest
from pyspark.sql import functions as F

from helpers import d, mapping, plan_text, table, ts
from shiftlens.plans.queue import weekly_queue_metrics
from shiftlens.sources import versions
from shiftlens.sources.tables import read_table
from shiftlens.sources.workspace import run_dir
from shiftlens.streaming.merge import activity_state, merge_batches, read_state
from shiftlens.streaming.streams import (
    read_counters,
    run_to_end,
    start_counter_stream,
    start_upsert,
    stream_activity_latest,
    stream_adherence_latest,
    stream_delivery_hours,
    stream_interval_call_volume,
    stream_weekly_queue_metrics,
    upsert_activity_captures_job,
)
from shiftlens.streaming.work_sessions import stream_work_sessions, work_spans
from shiftlens.sources.schemas import schema_of
from shiftlens.functions.timeparse import week_start


def write_file(df, folder):
    df.coalesce(1).write.mode("append").parquet(folder)


def test_upsert_stream_resumes_after_stop_without_double_counting(spark):
    base = run_dir(spark, "stream-test")
    source, target, checkpoint = f"{base}/in", f"{base}/state", f"{base}/ck"
    first = [(1, "Ready", "06-02-2025 10:00:00.000", 60, ts("2025-06-02 11:00:00")),
             (2, "Break", "06-02-2025 10:00:00.000", 30, ts("2025-06-02 11:00:00"))]
    later = [(1, "Ready", "06-02-2025 10:00:00.000", 95, ts("2025-06-05 11:00:00")),
             (1, "Ready", "06-02-2025 10:00:00.000", 40, ts("2025-06-01 11:00:00"))]
    write_file(table(spark, "activity_log", first), source)
    stream = lambda: spark.readStream.schema(schema_of("activity_log")).parquet(source)
    run_to_end(start_upsert(stream(), target, activity_state(), checkpoint))
    write_file(table(spark, "activity_log", later), source)
    run_to_end(start_upsert(stream(), target, activity_state(), checkpoint))
    got = sorted(tuple(r) for r in read_state(spark, target, activity_state()).collect())
    batch = merge_batches(spark, [table(spark, "activity_log", first + later)], f"{base}/batch", activity_state())
    assert got == sorted(tuple(r) for r in batch.collect())
    assert (1, "Ready", "06-02-2025 10:00:00.000", 95, ts("2025-06-05 11:00:00")) in got


def test_counter_stream_counts_late_calls_in_their_week(spark):
    base = run_dir(spark, "counter-test")
    source = f"{base}/in"
    calls = [(1, ts("2025-06-09 10:00:00"), "Member Support", 10, 100, None),
             (2, ts("2025-06-02 10:00:00"), "Member Support", 40, 100, None),
             (3, ts("2025-06-02 11:00:00"), None, None, None, 35)]
    skill_map = mapping(spark, "skill_map")
    for row in calls:
        write_file(table(spark, "call_center_logs", [row]), source)
    stream = spark.readStream.schema(schema_of("call_center_logs")).option("maxFilesPerTrigger", 1).parquet(source)
    run_to_end(start_counter_stream(stream, skill_map, week_start("call_timestamp"), "week_start", f"{base}/state", f"{base}/ck"))
    state = read_counters(spark, f"{base}/state", "week_start")
    got = {(r["week_start"], r["department"]): r["total_calls"] for r in state.collect()}
    batch = weekly_queue_metrics(table(spark, "call_center_logs", calls), skill_map, "2025-06-09", weeks=52)
    assert got == {(r["week_start"], r["department"]): r["total_calls"] for r in batch.collect()}


def test_a_merge_stopped_before_publishing_changes_nothing(spark, monkeypatch):
    target = f"{run_dir(spark, 'merge-stop')}/t"
    first = table(spark, "activity_log", [(1, "Ready", "06-02-2025 10:00:00.000", 60, ts("2025-06-02 11:00:00"))])
    later = table(spark, "activity_log", [(1, "Ready", "06-02-2025 10:00:00.000", 95, ts("2025-06-03 11:00:00"))])
    merge_batches(spark, [first], target, activity_state())

    def stop(*args):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch:
        patch.setattr(versions, "publish_version", stop)
        with pytest.raises(RuntimeError):
            merge_batches(spark, [later], target, activity_state())
    assert [r["duration"] for r in read_state(spark, target, activity_state()).collect()] == [60]
    assert [r["duration"] for r in merge_batches(spark, [later], target, activity_state()).collect()] == [95]


def test_merges_read_only_the_days_they_touch(spark):
    target = f"{run_dir(spark, 'merge-days')}/t"
    rows = [(1, "Ready", f"06-0{day}-2025 10:00:00.000", 60, ts("2025-06-09 11:00:00")) for day in range(1, 6)]
    merge_batches(spark, [table(spark, "activity_log", rows)], target, activity_state())
    day = read_state(spark, target, activity_state(), [d("2025-06-03")])
    assert day.count() == 1
    assert re.search(r"PartitionFilters: \[[^\n]*start_date", plan_text(day))


@pytest.mark.parametrize("job", [upsert_activity_captures_job, stream_delivery_hours])
def test_jobs_go_on_in_their_folder_and_end_like_one_full_load(spark, tables_root, job):
    whole = f"{tables_root}/sf0.001"
    base = run_dir(spark, "resume")
    for name in ("employee_info", "operations_info", "activity_groups"):
        read_table(spark, whole, name).write.parquet(f"{base}/in/{name}.parquet")
    captures = read_table(spark, whole, "activity_log")
    for part in (F.col("employee_id") % 2 == 0, F.col("employee_id") % 2 != 0):
        write_file(captures.filter(part), f"{base}/in/activity_log.parquet")
        resumed = job(spark, f"{base}/in", folder=f"{base}/out")
    full = job(spark, whole)
    assert sorted(map(str, resumed.collect())) == sorted(map(str, full.collect()))


CALLS = ("call_center_logs", [(i, ts(f"2025-06-0{i} 10:00:00"), "Member Support", 10, 100, None) for i in range(1, 4)])
CAPTURES = ("activity_log", [(i, "Ready", f"06-0{i}-2025 10:00:00.000", 60, ts("2025-06-04 11:00:00")) for i in range(1, 4)])
RATED = ("adherence", [(i, None, None, f"06-0{i}-2025", 60, 40, ts("2025-06-04 11:00:00")) for i in range(1, 4)])


@pytest.mark.parametrize("job, source, target", [
    (stream_activity_latest, CAPTURES, "state"),
    (stream_delivery_hours, CAPTURES, "hours"),
    (stream_work_sessions, CAPTURES, "spans"),
    (stream_interval_call_volume, CALLS, "state"),
    (stream_weekly_queue_metrics, CALLS, "state"),
    (stream_adherence_latest, RATED, "state"),
])
def test_many_small_files_are_merged_in_one_batch(spark, tables_root, job, source, target):
    base, (name, rows) = run_dir(spark, "small-files"), source
    for small in ("employee_info", "operations_info", "activity_groups", "skill_map"):
        read_table(spark, f"{tables_root}/sf0.001", small).write.parquet(f"{base}/in/{small}.parquet")
    for row in rows:
        write_file(table(spark, name, [row]), f"{base}/in/{name}.parquet")
    job(spark, f"{base}/in", folder=f"{base}/out")
    assert spark.read.parquet(f"{base}/out/{target}/commits").count() == 1


def test_a_stream_with_state_writes_each_day_to_one_file(spark):
    base = run_dir(spark, "counter-files")
    calls = [(i, ts(f"2025-06-02 {i:02d}:00:00"), "Member Support", 10, 100, None) for i in range(24)]
    write_file(table(spark, "call_center_logs", calls), f"{base}/in/call_center_logs.parquet")
    mapping(spark, "skill_map").write.parquet(f"{base}/in/skill_map.parquet")
    stream_interval_call_volume(spark, f"{base}/in", folder=f"{base}/out")
    assert len(spark.read.parquet(f"{base}/out/state/data").inputFiles()) == 1


def test_captures_without_an_end_neither_open_nor_extend_a_span(spark):
    rows = [(1, 5, ts("2025-06-02 10:00:00"), None), (1, 5, ts("2025-06-02 10:05:00"), ts("2025-06-02 10:06:00")), (2, 5, ts("2025-06-02 10:00:00"), None)]
    spans = spark.createDataFrame(rows, "employee_id long, slot long, first_start timestamp_ntz, last_end timestamp_ntz")
    kept = work_spans().newest(spans.withColumn("start_date", F.to_date("first_start")))
    assert [(r["employee_id"], r["first_start"]) for r in kept.collect()] == [(1, ts("2025-06-02 10:05:00"))]
