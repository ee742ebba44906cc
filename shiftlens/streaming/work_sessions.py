"""Work sessions kept current while activity captures stream in.

What a session needs of its captures is little: per employee and half hour, the first start and the
latest end. These spans merge in any order and as often as one likes, so the stored table is right after
every batch, replayed ones included, and is small however many captures there are. Sessions that last
for days are put together from the spans when they are read.

A capture stored long after its event ended changes no session; it goes to a table of its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shiftlens.functions.timeparse import MICROS_PER_SECOND, add_seconds, epoch_micros, parse_timestamp
from shiftlens.operators.ordered import sessions
from shiftlens.plans.activity import LATE_CAPTURE_HOURS
from shiftlens.sources.workspace import run_dir
from shiftlens.streaming.merge import KeyedTable, merge_batch, read_state
from shiftlens.streaming.streams import run_to_end, table_stream

#: A longer pause ends a session.
PAUSE_SECONDS = 1800


class SpanTable(KeyedTable):
    """Rows of one key become a single span from the first start to the latest end; rows without an end don't count."""

    def newest(self, df: DataFrame) -> DataFrame:
        first = F.min(F.when(F.col("last_end").isNotNull(), F.col("first_start")))
        spans = df.groupBy(*self.keys, self.partition_col).agg(first.alias("first_start"), F.max("last_end").alias("last_end"))
        return spans.filter(F.col("last_end").isNotNull())


def work_spans() -> SpanTable:
    """Spans per employee and half hour of their start."""
    columns = ("employee_id", "slot", "first_start", "last_end")
    return SpanTable(("employee_id", "slot"), (), "start_date", F.to_date("first_start"), columns)


def late_state() -> KeyedTable:
    """Each late capture once."""
    columns = ("employee_id", "activity", "start_time", "duration", "period")
    return KeyedTable(columns, ("period",), "start_date", F.to_date(parse_timestamp("start_time")), columns)


def start_work_sessions(source: DataFrame, base: str, late_hours: int = LATE_CAPTURE_HOURS) -> StreamingQuery:
    """Starts a stream of captures that keeps spans, late captures and its progress under ``base``.

    Captures with an unreadable start or an unknown or negative duration are left out.
    """

    def merge(batch: DataFrame, batch_id: int) -> None:
        timed = batch.withColumn("first_start", parse_timestamp("start_time"))
        end = add_seconds("first_start", "duration")
        known = F.col("duration") >= 0
        is_late = F.coalesce(F.col("period") > F.timestamp_add("HOUR", F.lit(late_hours), end), F.lit(False))
        slot = F.floor(epoch_micros("first_start") / F.lit(float(PAUSE_SECONDS * MICROS_PER_SECOND)))
        # Captures that don't count lose their end instead of being filtered out: a filter would read each start time again.
        spans = timed.withColumn("slot", slot).withColumn("last_end", F.when(known & ~is_late, end))
        merge_batch(batch.sparkSession, spans, f"{base}/spans", work_spans())
        merge_batch(batch.sparkSession, timed.filter(known & is_late), f"{base}/late", late_state())

    return (
        source.writeStream.foreachBatch(merge)
        .option("checkpointLocation", f"{base}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )


def read_work_sessions(spark: SparkSession, base: str) -> DataFrame:
    """All sessions as of the last batch (``employee_id, session_start, session_end``)."""
    spans = read_state(spark, f"{base}/spans", work_spans()).withColumn("spans", F.lit(1))
    found = sessions(spans, "employee_id", "first_start", "last_end", PAUSE_SECONDS, "spans")
    return found.select("employee_id", "session_start", "session_end")


def stream_work_sessions(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Work sessions after streaming in the whole activity log; late captures are in ``late`` under the folder."""
    base = folder or run_dir(spark, "stream_work_sessions")
    run_to_end(start_work_sessions(table_stream(spark, tables_dir, "activity_log"), base))
    return read_work_sessions(spark, base)
