"""Keyed merges of captures into a current-state table.

A merge keeps, per key, the newest row by an ordering (for example greatest capture
time, then greatest duration). The target is kept by a date derived from the key, so a
batch only reads and rewrites the days it touches:

1. resolve the batch to one row per key and write it beside the table, by day;
2. if the table has none of its days yet, publish it as it is;
3. else resolve it together with the table's rows of the touched days to one row per key,
   and write and publish those.

Publishing is one step, so a merge that stops halfway changes nothing.

The result does not depend on how captures are split into batches, on batch order,
or on a batch being applied twice, so a stream restarted from its last committed
offset converges to the same table.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date
from typing import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftlens.functions.timeparse import parse_month_first_date, parse_timestamp
from shiftlens.operators.latest import ADHERENCE_ORDER, latest_record, newest_first
from shiftlens.sources.versions import publish_version, read_days, read_version, replace_days, write_version


@dataclass(frozen=True)
class KeyedTable:
    """How a current-state table is keyed, ordered and partitioned."""

    keys: tuple[str, ...]
    order: tuple[str, ...]
    partition_col: str
    partition_expr: Column
    columns: tuple[str, ...]

    def newest(self, df: DataFrame) -> DataFrame:
        return latest_record(df, list(self.keys), newest_first(*self.order))

    @property
    def stored_columns(self) -> list[str]:
        """Columns as stored: the declared ones plus the partition column."""
        extra = [] if self.partition_col in self.columns else [self.partition_col]
        return [*self.columns, *extra]


def activity_state() -> KeyedTable:
    """Activity events keyed by employee, activity and exact start text; newest capture wins."""
    return KeyedTable(
        keys=("employee_id", "activity", "start_time"),
        order=("period", "duration"),
        partition_col="start_date",
        partition_expr=F.to_date(parse_timestamp("start_time")),
        columns=("employee_id", "activity", "start_time", "duration", "period"),
    )


def adherence_state() -> KeyedTable:
    """Adherence keyed by employee and day; newest capture wins, ties by measures then names."""
    return KeyedTable(
        keys=("employee_id", "record_date"),
        order=ADHERENCE_ORDER,
        partition_col="record_date",
        partition_expr=F.col("record_date"),
        columns=("employee_id", "first_name", "last_name", "record_date", "in_adherence", "non_adherence", "period"),
    )


def adherence_captures(adherence: DataFrame) -> DataFrame:
    """Adherence rows with ``record_date`` read from ``day``; unreadable days are skipped."""
    return (
        adherence.withColumn("record_date", parse_month_first_date("day"))
        .filter(F.col("record_date").isNotNull())
        .select(*adherence_state().columns)
    )


def merge_batch(spark: SparkSession, batch: DataFrame, target: str, table: KeyedTable) -> list[date | None]:
    """Merges ``batch`` into the keyed table at ``target`` (created on first use) and returns the days it touched."""
    day = table.partition_col
    staged = table.newest(batch.select(*table.columns).withColumn(day, table.partition_expr)).select(*table.stored_columns)
    version = write_version(staged, target, day)
    written = read_version(spark, target, version, staged.schema)
    # The calendar bounds how many days there are.
    touched = [row[0] for row in written.select(day).distinct().collect()]
    current = read_days(spark, target, day, touched) if touched else None
    if current is None or current.isEmpty():
        publish_version(spark, target, version, touched, staged.schema)
    else:
        replace_days(table.newest(current.unionByName(written)), target, day, touched)
    return touched


def read_state(spark: SparkSession, target: str, table: KeyedTable, days: Sequence[date] | None = None) -> DataFrame:
    """The current rows of a keyed table, in its declared column order; of ``days`` only if given."""
    return read_days(spark, target, table.partition_col, days).select(*table.columns)


def merge_batches(spark: SparkSession, batches: Sequence[DataFrame], target: str, table: KeyedTable) -> DataFrame:
    """Merges each batch in turn and returns the resulting table."""
    for batch in batches:
        merge_batch(spark, batch, target, table)
    return read_state(spark, target, table)


def upsert_activity_captures(spark: SparkSession, captures: DataFrame, target: str) -> DataFrame:
    """Merges activity captures into the event state table at ``target`` and returns it."""
    return merge_batches(spark, [captures], target, activity_state())


def upsert_adherence_captures(spark: SparkSession, adherence: DataFrame, target: str) -> DataFrame:
    """Merges adherence captures into the per employee-day state table at ``target`` and returns it."""
    return merge_batches(spark, [adherence_captures(adherence)], target, adherence_state())
