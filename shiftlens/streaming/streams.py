"""Structured Streaming jobs that keep current-state tables and reports up to date.

Sources are Parquet folders read as file streams. Each micro-batch is merged by key
(``foreachBatch``) into a table kept by day, so progress is checkpointed by
the stream and a restart resumes from the last committed batch; because merges are
idempotent and order-free, a batch replayed after a failure changes nothing.

Queue reports use stateful streaming aggregation in ``update`` mode: the state holds
additive counters per group (week or interval, and department), late calls update
their own group, and every emitted group row replaces the stored one.
"""

from __future__ import annotations

import os
from datetime import date, timedelta
from typing import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shiftlens.functions.intervals import floor_to_interval
from shiftlens.functions.numeric import percent, round_half_up_ratio
from shiftlens.functions.timeparse import local_date, parse_timestamp, week_start
from shiftlens.operators.groups import grouped_activities, tag_work_groups
from shiftlens.plans.common import parsed_activity
from shiftlens.plans.delivery import LOCAL_ZONE, rostered_rollup
from shiftlens.plans.queue import SERVICE_THRESHOLD_SECONDS, with_department
from shiftlens.sources.schemas import schema_of
from shiftlens.sources.tables import Tables, table_path
from shiftlens.sources.versions import read_days, replace_days
from shiftlens.sources.workspace import run_dir
from shiftlens.streaming.merge import (
    KeyedTable,
    activity_state,
    adherence_captures,
    adherence_state,
    merge_batch,
    read_state,
)

#: Input read per batch. Every batch costs some jobs and rewrites the days it touches, so their number
#: follows the amount of new data and not how many files it came in.
BATCH_BYTES = 4 * 1024**3


def table_stream(spark: SparkSession, tables_dir: str, name: str, batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """Input table ``name`` as a file stream with its declared schema, in batches of about ``batch_bytes`` of whole files."""
    path = table_path(tables_dir, name)
    reader = spark.readStream.schema(schema_of(name)).option("maxBytesPerTrigger", batch_bytes)
    if os.path.isfile(path):
        return reader.option("pathGlobFilter", os.path.basename(path)).parquet(os.path.dirname(path))
    return reader.parquet(path)


def start_upsert(source: DataFrame, target: str, table: KeyedTable, checkpoint: str) -> StreamingQuery:
    """Starts a stream that merges every micro-batch of ``source`` into the keyed table at ``target``."""

    def merge(batch: DataFrame, batch_id: int) -> None:
        merge_batch(batch.sparkSession, batch, target, table)

    return (
        source.writeStream.foreachBatch(merge)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def run_to_end(query: StreamingQuery) -> None:
    """Waits until an ``availableNow`` stream has consumed everything, re-raising its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _counters(threshold: int) -> list:
    return [
        F.count(F.lit(1)).alias("total_calls"),
        F.count_if(F.col("speed_of_answer") <= threshold).alias("answered_in_threshold"),
        F.count("handle_time").alias("handled"),
        F.sum("handle_time").alias("handle_sum"),
        F.count_if(F.col("time_to_abandon") >= threshold).alias("abandoned_after_threshold"),
        F.count("speed_of_answer").alias("answered"),
        F.count("time_to_abandon").alias("abandoned"),
    ]


COUNTER_COLUMNS = (
    "total_calls",
    "answered_in_threshold",
    "handled",
    "handle_sum",
    "abandoned_after_threshold",
    "answered",
    "abandoned",
)


def _group_state(keys: tuple[str, ...], partition_col: str) -> KeyedTable:
    return KeyedTable(
        keys=keys,
        order=("_batch",),
        partition_col="_part",
        partition_expr=F.to_date(F.col(partition_col)),
        columns=(*keys, *COUNTER_COLUMNS, "_batch"),
    )


def read_counters(spark: SparkSession, target: str, bucket_name: str) -> DataFrame:
    """The call counters that a counter stream keeps at ``target``."""
    return read_state(spark, target, _group_state((bucket_name, "department"), bucket_name))


def start_counter_stream(
    calls: DataFrame, skill_map: DataFrame, bucket, bucket_name: str, target: str, checkpoint: str,
    threshold: int = SERVICE_THRESHOLD_SECONDS,
) -> StreamingQuery:
    """Streams call counters per (time bucket, department) into a keyed table."""
    grouped = (
        with_department(calls, skill_map)
        .groupBy(bucket.alias(bucket_name), "department")
        .agg(*_counters(threshold))
    )
    table = _group_state((bucket_name, "department"), bucket_name)

    def merge(batch: DataFrame, batch_id: int) -> None:
        merge_batch(batch.sparkSession, batch.withColumn("_batch", F.lit(batch_id).cast("long")), target, table)

    return (
        grouped.writeStream.outputMode("update")
        .foreachBatch(merge)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def _merged_table(
    source: DataFrame, table: KeyedTable, name: str, folder: str | None
) -> DataFrame:
    """Merges everything new in ``source`` into the table under ``folder`` and returns the table."""
    spark = source.sparkSession
    base = folder or run_dir(spark, name)
    run_to_end(start_upsert(source, f"{base}/state", table, f"{base}/checkpoint"))
    return read_state(spark, f"{base}/state", table)


def upsert_activity_captures_job(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Merges new capture files into the state of each activity event.

    ``folder`` keeps the table and the progress: run again on it, the job goes on after the
    last committed batch. Without it each run starts anew.
    """
    source = table_stream(spark, tables_dir, "activity_log")
    return _merged_table(source, activity_state(), "upsert_activity_captures", folder)


def upsert_adherence_captures_job(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Merges new adherence files into one row per employee and day; ``folder`` as above."""
    source = adherence_captures(table_stream(spark, tables_dir, "adherence"))
    return _merged_table(source, adherence_state(), "upsert_adherence_captures", folder)


def stream_activity_latest(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Streams activity captures into the current state of each event.

    Like every job here it resumes where it stopped if given the same ``folder`` again.
    """
    return _merged_table(table_stream(spark, tables_dir, "activity_log"), activity_state(), "stream_activity_latest", folder)


def stream_adherence_latest(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Streams adherence captures into the current capture per employee and day."""
    source = adherence_captures(table_stream(spark, tables_dir, "adherence"))
    return _merged_table(source, adherence_state(), "stream_adherence_latest", folder)


def _call_counters(spark: SparkSession, tables_dir: str, bucket, bucket_name: str, base: str) -> DataFrame:
    """Runs the call stream to its end and returns the counters per time bucket and department."""
    calls = table_stream(spark, tables_dir, "call_center_logs")
    skill_map = Tables(spark, tables_dir).skill_map
    run_to_end(start_counter_stream(calls, skill_map, bucket, bucket_name, f"{base}/state", f"{base}/checkpoint"))
    return read_counters(spark, f"{base}/state", bucket_name)


def stream_weekly_queue_metrics(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Weekly queue metrics per department kept current from the call stream, over every week."""
    base = folder or run_dir(spark, "stream_weekly_queue_metrics")
    state = _call_counters(spark, tables_dir, week_start("call_timestamp"), "week_start", base)
    return state.select(
        "week_start",
        "department",
        percent(F.col("answered_in_threshold"), F.col("handled")).alias("service_level"),
        "total_calls",
        (F.col("handle_sum") / F.col("handled")).alias("avg_handle_time"),
        percent(F.col("abandoned_after_threshold"), F.col("total_calls")).alias("abandon_rate"),
    ).orderBy(F.col("week_start").desc(), "department")


def stream_interval_call_volume(
    spark: SparkSession, tables_dir: str, minutes: int = 15, folder: str | None = None
) -> DataFrame:
    """Interval call volume per department kept current from the call stream."""
    base = folder or run_dir(spark, "stream_interval_call_volume")
    state = _call_counters(spark, tables_dir, floor_to_interval("call_timestamp", minutes), "interval_start", base)
    return state.select(
        "interval_start",
        "department",
        F.col("total_calls").alias("offered"),
        "answered",
        "abandoned",
        (F.col("handle_sum") / F.col("handled")).alias("avg_handle_time"),
    ).orderBy("interval_start", "department")


def refresh_delivery_hours(
    spark: SparkSession,
    batch: DataFrame,
    state: str,
    hours: str,
    employees: DataFrame,
    roster: DataFrame,
    groups: DataFrame,
    zone: str = LOCAL_ZONE,
) -> None:
    """Merges a batch of captures into the event state, then recomputes the local days it touched.

    An event's local day is its UTC date or a day beside it, and can hold events of the UTC dates
    around it, so exactly those days of the state are read again; the local days' group totals
    are replaced whole.
    """
    table = activity_state()
    merged = [day for day in merge_batch(spark, batch, state, table) if day is not None]

    def around(days: Iterable[date]) -> list[date]:
        return sorted({day + timedelta(days=shift) for day in days for shift in (-1, 0, 1)})

    touched = around(merged)
    held = grouped_activities(read_state(spark, state, table, around(touched)), groups)
    events = parsed_activity(held, newest=False).withColumn("activity_date", local_date("start", zone))
    tagged = tag_work_groups(rostered_rollup(events, employees, roster), groups)
    day_hours = tagged.groupBy("activity_date", "group_name").agg(
        round_half_up_ratio(F.sum("seconds"), F.lit(3600)).alias("hours")
    )
    # A join, as a filter would move down to the events and read each one's start time again.
    days = spark.createDataFrame([(day,) for day in touched], "activity_date DATE")
    day_hours = day_hours.join(F.broadcast(days), "activity_date", "left_semi")
    replace_days(day_hours, hours, "activity_date", touched)


def start_delivery_hours(
    source: DataFrame, employees: DataFrame, roster: DataFrame, groups: DataFrame, base: str
) -> StreamingQuery:
    """Starts a stream that keeps event state, delivery hours and its progress under ``base``."""

    def refresh(batch: DataFrame, batch_id: int) -> None:
        refresh_delivery_hours(batch.sparkSession, batch, f"{base}/state", f"{base}/hours", employees, roster, groups)

    return (
        source.writeStream.foreachBatch(refresh)
        .option("checkpointLocation", f"{base}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )


def stream_delivery_hours(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Delivery hours per local day and work group kept current as activity captures stream in."""
    base = folder or run_dir(spark, "stream_delivery_hours")
    t = Tables(spark, tables_dir)
    source = table_stream(spark, tables_dir, "activity_log")
    run_to_end(start_delivery_hours(source, t.employee_info, t.operations_info, t.activity_groups, base))
    hours = read_days(spark, f"{base}/hours", "activity_date")
    return hours.select("activity_date", "group_name", "hours").orderBy("activity_date", "group_name")
