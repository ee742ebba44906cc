"""Splitting time spans into fixed intervals of the day.

A span becomes one row per interval it touches via ``explode(sequence(..))``, a
native generator; the number of pieces is proportional to the span's length, and
each row is split independently, so the work is spread evenly across tasks.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shiftlens.functions.intervals import interval_index, interval_start, minutes_between
from shiftlens.functions.timeparse import add_seconds


def split_into_intervals(
    df: DataFrame,
    start: str,
    end: str,
    minutes: int = 15,
    keep_empty: bool = True,
    piece: str = "piece",
    piece_start: str = "piece_start",
    piece_end: str = "piece_end",
) -> DataFrame:
    """Replaces each span by its pieces, copying the other columns.

    A span whose end lies in a later interval than its start gives one piece per
    interval from the start's to the end's, clipped to the span: the start to the
    next boundary, whole intervals, then the last boundary to the end. An end exactly
    on a boundary therefore adds a final zero-length piece. Any other span, including
    a reversed one, stays one piece from start to end. ``piece`` counts from 0.
    With ``keep_empty=False`` zero-length pieces are removed. Rows with a NULL start
    or end are dropped.
    """
    ks = interval_index(start, minutes)
    ke = interval_index(end, minutes)
    spans = (
        df.filter(F.col(start).isNotNull() & F.col(end).isNotNull())
        .withColumn("_ks", ks)
        .withColumn("_split", ke > F.col("_ks"))
        .withColumn("_last_piece", F.when(F.col("_split"), ke - F.col("_ks")).otherwise(F.lit(0)))
        .withColumn(piece, F.explode(F.sequence(F.lit(0).cast("long"), F.col("_last_piece"))))
    )
    first_piece = F.col(piece) == 0
    boundary_start = interval_start(F.col("_ks") + F.col(piece), minutes)
    boundary_end = interval_start(F.col("_ks") + F.col(piece) + F.lit(1), minutes)
    out = spans.withColumn(
        piece_start,
        F.when(F.col("_split") & ~first_piece, boundary_start).otherwise(F.col(start)),
    ).withColumn(
        piece_end,
        F.when(F.col("_split") & (F.col(piece) < F.col("_last_piece")), boundary_end).otherwise(F.col(end)),
    )
    if not keep_empty:
        out = out.filter(F.col(piece_start) != F.col(piece_end))
    return out.drop("_ks", "_split", "_last_piece")


def split_duration(
    df: DataFrame,
    start: str,
    seconds: str,
    minutes: int = 15,
    interval_col: str = "interval_start",
    minutes_col: str = "minutes",
    micros_col: str | None = None,
) -> DataFrame:
    """One row per interval that a span of ``seconds`` from ``start`` overlaps with positive length.

    ``minutes_col`` is the overlap in minutes, so a span's pieces sum to ``seconds / 60``.
    A zero-length span gives one piece of 0 minutes in its start's interval. NULL
    starts or lengths, and negative lengths, give no rows. ``micros_col``, if given,
    also keeps the overlap as whole microseconds, which sum exactly.
    """
    end = add_seconds(F.col(start), F.col(seconds))
    ks = interval_index(start, minutes)
    # Index of the interval holding the span's last instant: an end exactly on a boundary
    # does not reach into the next interval.
    last = interval_index(F.timestamp_add("MICROSECOND", F.lit(-1), end), minutes)
    spans = (
        df.filter(F.col(start).isNotNull() & F.col(seconds).isNotNull() & (F.col(seconds) >= 0))
        .withColumn("_span_end", end)
        .withColumn("_ks", ks)
        .withColumn("_ke", F.greatest(F.col("_ks"), last))
        .withColumn("_k", F.explode(F.sequence(F.col("_ks"), F.col("_ke"))))
    )
    lo = F.greatest(F.col(start), interval_start(F.col("_k"), minutes))
    hi = F.least(F.col("_span_end"), interval_start(F.col("_k") + F.lit(1), minutes))
    out = spans.withColumn(interval_col, interval_start(F.col("_k"), minutes)).withColumn(
        minutes_col, minutes_between(lo, hi)
    )
    if micros_col:
        out = out.withColumn(micros_col, F.timestamp_diff("MICROSECOND", lo, hi))
    return out.drop("_span_end", "_ks", "_ke", "_k")


def overlapping_pairs(left: DataFrame, right: DataFrame, by: str, bin_width: int) -> DataFrame:
    """Each ``left`` span with every ``right`` span of the same ``by`` that shares time with it, as structs ``left`` and ``right``.

    Spans run from ``lo`` to ``hi``, whole numbers. They meet in bins of ``bin_width``, so that a key with
    very many spans is spread over time, and a pair counts only in the first bin that both reach.
    A left span without a partner stays once, with a NULL ``right``. Left rows must be distinct.
    """

    def binned(spans: DataFrame, name: str) -> DataFrame:
        first, last = F.expr(f"CAST(floor(lo / {bin_width}D) AS BIGINT)"), F.expr(f"CAST(floor((hi - 1) / {bin_width}D) AS BIGINT)")
        wide = spans.filter(F.col("hi") > F.col("lo"))
        return wide.select(F.col(by).alias(f"_{name}_by"), F.explode(F.sequence(first, last)).alias(f"_{name}_bin"), F.struct(*spans.columns).alias(name))

    begin = F.greatest("left.lo", "right.lo")
    meets = (
        (F.col("_left_by") == F.col("_right_by"))
        & (F.col("_left_bin") == F.col("_right_bin"))
        & (begin < F.least("left.hi", "right.hi"))
        & (F.floor(begin / F.lit(float(bin_width))) == F.col("_left_bin"))
    )
    met = binned(left, "left").join(binned(right, "right"), meets, "left")
    # Bins without a partner give way to those with one; else the first of them stands for the span.
    order = Window.partitionBy("left").orderBy(F.col("right").isNull(), "_left_bin")
    place = F.row_number().over(order)
    return met.withColumn("_place", place).filter(F.col("right").isNotNull() | (F.col("_place") == 1)).select("left", "right")


def covered_time(spans: DataFrame, keys: Sequence[str], start: str, end: str, out: str) -> DataFrame:
    """``keys, out``: how much time at least one span of each key covers, overlaps counted once.

    ``start`` and ``end`` are whole numbers (microseconds, say). Spans that start together
    are first reduced to the longest, so repeated rows never reach the window. Keys should
    include a day or an interval, which bounds what one task sorts.
    """
    longest = spans.groupBy(*keys, start).agg(F.max(end).alias(end))
    earlier = Window.partitionBy(*keys).orderBy(start).rowsBetween(Window.unboundedPreceding, -1)
    fresh = F.col(end) - F.greatest(F.col(start), F.max(end).over(earlier))
    return longest.withColumn("_fresh", F.greatest(fresh, F.lit(0))).groupBy(*keys).agg(F.sum("_fresh").alias(out))
