"""Order-dependent operators that stay parallel inside one huge group.

A plain window over a whole group (one export file, one employee) runs in a single
task, and one group may hold a large share of all rows. These operators instead
work in fixed-size blocks of the ordering key: each block is processed by a window of
bounded size, a per-block summary (one row per block) carries state forward across
blocks, and the carried state is joined back. Every task then handles at most one
block, whatever the size of the group.

The join back and the in-block windows are keyed by the same (group, block) columns,
so the rows are shuffled once and both reuse that partitioning; only the per-block
summaries, one row per block, move in extra shuffles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shiftlens.functions.timeparse import MICROS_PER_SECOND, epoch_micros

# Rows per block of an ordering key: bounds the rows one task sorts for an in-block window.
BLOCK_ROWS = 65_536


def fill_down(
    df: DataFrame,
    value: Column,
    by: str,
    order: str,
    out: str,
    block_rows: int = BLOCK_ROWS,
    until: Column | None = None,
) -> DataFrame:
    """Adds ``out``: the last non-NULL ``value`` at or before each row within its ``by`` group.

    ``order`` is an integral column that orders rows inside a group (a line number).
    Rows before the group's first non-NULL value get NULL. With ``until`` a group ends before
    its first row that meets it; that row and all later ones drop.
    """
    keys = [by, "_fill_block"]
    base = (
        df.withColumn("_fill_value", value)
        .withColumn("_fill_ends", F.lit(False) if until is None else until)
        .withColumn("_fill_block", F.floor(F.col(order) / F.lit(block_rows)).cast("long"))
    )
    summary = base.groupBy(*keys).agg(
        F.max_by("_fill_value", F.when(F.col("_fill_value").isNotNull(), F.col(order))).alias("_fill_last"),
        F.min(F.when(F.col("_fill_ends"), F.col(order))).alias("_fill_end"),
    )
    group = Window.partitionBy(by)
    earlier = group.orderBy("_fill_block").rowsBetween(Window.unboundedPreceding, -1)
    carried = summary.select(
        *keys,
        F.last("_fill_last", ignorenulls=True).over(earlier).alias("_fill_carried"),
        F.min("_fill_end").over(group).alias("_fill_end"),
    )
    in_block = Window.partitionBy(*keys).orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    filled = base.withColumn("_fill_local", F.last("_fill_value", ignorenulls=True).over(in_block))
    return (
        filled.join(carried, keys, "left")
        .filter(F.col("_fill_end").isNull() | (F.col(order) < F.col("_fill_end")))
        .withColumn(out, F.coalesce("_fill_local", "_fill_carried"))
        .drop("_fill_value", "_fill_ends", "_fill_block", "_fill_local", "_fill_carried", "_fill_end")
    )


def first_row_where(df: DataFrame, by: str, order: str, cond: Column, out: str) -> DataFrame:
    """``by, out``: the smallest ``order`` value per group among rows meeting ``cond``.

    A grouped ``min`` with partial aggregation; groups without such a row are absent.
    """
    return df.filter(cond).groupBy(by).agg(F.min(order).alias(out))


def sessions(df: DataFrame, by: str, start: str, end: str, gap_seconds: int, total: str) -> DataFrame:
    """One row per session: ``by, session_start, session_end, events`` and the sum of ``total``.

    Rows ordered by ``start`` join the current session while ``start`` is at most
    ``gap_seconds`` after the latest ``end`` seen so far in the group; otherwise they
    open a new session. An ``end`` before its ``start`` counts as the ``start``.

    Rows of one group that start within the same ``gap_seconds`` always share a session, so
    they are summed up first, before the shuffle; only these sums, bounded by the calendar,
    are put in order.
    """
    slot = F.floor(epoch_micros(start) / F.lit(float(gap_seconds * MICROS_PER_SECOND)))
    slots = df.groupBy(by, slot.alias("_slot")).agg(
        F.min(start).alias("session_start"),
        F.max(F.greatest(start, end)).alias("session_end"),
        F.count(F.lit(1)).alias("events"),
        F.sum(total).alias(total),
    )
    ordered = Window.partitionBy(by).orderBy("_slot")
    latest_end = F.max("session_end").over(ordered.rowsBetween(Window.unboundedPreceding, -1))
    opens = latest_end.isNull() | (F.col("session_start") > F.timestamp_add("SECOND", F.lit(gap_seconds), latest_end))
    numbered = slots.withColumn("_opens", opens.cast("long")).withColumn("_session", F.sum("_opens").over(ordered))
    return numbered.groupBy(by, "_session").agg(
        F.min("session_start").alias("session_start"),
        F.max("session_end").alias("session_end"),
        F.sum("events").alias("events"),
        F.sum(total).alias(total),
    ).drop("_session")


def consecutive_runs(df: DataFrame, by: list[str], day: str, out: str = "run_id") -> DataFrame:
    """Adds ``out``: equal for rows of one ``by`` group on consecutive calendar days.

    Classic gaps-and-islands: ``day - row_number()`` is constant along a run of
    consecutive days. Each ``by`` group must hold at most one row per day.
    """
    window = Window.partitionBy(*by).orderBy(day)
    return df.withColumn(out, F.date_sub(F.col(day), F.row_number().over(window)))
