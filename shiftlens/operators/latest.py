"""Resolving versioned facts: newest capture per key, newest version per key.

Both are window operators that Spark plans with a per-key ``WindowGroupLimit``
before and after the shuffle, so at most one row (or one version) per key and map
partition crosses the network. Keys are high-cardinality (they include a day or an
event start), so no single key concentrates the data.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shiftlens.functions.columns import ColumnOrName, as_column


def newest_first(*cols: ColumnOrName) -> list[Column]:
    """Descending sort keys with NULL ranked lowest, for use as ``latest_record`` order."""
    return [as_column(c).desc_nulls_last() for c in cols]


def latest_record(df: DataFrame, keys: Sequence[ColumnOrName], order: Sequence[Column]) -> DataFrame:
    """Keeps exactly one row per key: the first by ``order``.

    NULL key values form their own key. Give enough ``order`` columns to make the
    choice deterministic when versions tie.
    """
    window = Window.partitionBy(*[as_column(k) for k in keys]).orderBy(*order)
    return df.withColumn("_latest_rn", F.row_number().over(window)).filter(F.col("_latest_rn") == 1).drop("_latest_rn")


def latest_version_rows(df: DataFrame, keys: Sequence[ColumnOrName], version: ColumnOrName) -> DataFrame:
    """Keeps every row that carries the greatest ``version`` of its key.

    Rows with a NULL version are dropped first, so an unreadable version never wins
    and never blocks an older readable one. Older versions never fill in for rows
    the newest version lacks.
    """
    v = as_column(version)
    window = Window.partitionBy(*[as_column(k) for k in keys]).orderBy(v.desc())
    return (
        df.filter(v.isNotNull())
        .withColumn("_version_rank", F.rank().over(window))
        .filter(F.col("_version_rank") == 1)
        .drop("_version_rank")
    )


def canonical_value(df: DataFrame, key: str, value: str) -> DataFrame:
    """One value per key: the greatest non-NULL value by binary string order.

    A plain grouped ``max`` with partial aggregation, so repeated rows collapse on the
    map side before the shuffle.
    """
    return df.groupBy(key).agg(F.max(value).alias(value))


def canonical_username(employees: DataFrame) -> DataFrame:
    """``employee_id, username``: each employee's greatest username."""
    return canonical_value(employees.select("employee_id", "username"), "employee_id", "username")


def newest_activity_captures(activity: DataFrame) -> DataFrame:
    """Newest capture of each activity event.

    An event is keyed by ``employee_id``, ``activity`` and the exact ``start_time``
    text; the capture with the greatest ``period`` wins, ties going to the greatest
    ``duration`` (NULL lowest).
    """
    return latest_record(
        activity,
        ["employee_id", "activity", "start_time"],
        newest_first("period", "duration"),
    )


ADHERENCE_ORDER = ("period", "in_adherence", "non_adherence", "first_name", "last_name")


def newest_adherence(adherence: DataFrame, date_col: str = "record_date") -> DataFrame:
    """Newest adherence capture per employee and day.

    Greatest ``period`` wins; ties go to the greatest ``in_adherence``, then
    ``non_adherence``, then names, NULL lowest, which makes the choice deterministic.
    """
    return latest_record(adherence, ["employee_id", date_col], newest_first(*ADHERENCE_ORDER))


def as_of_join(facts: DataFrame, versions: DataFrame, by: str, at: str, since: str, out: str) -> DataFrame:
    """Adds ``out`` to each fact: the newest version of its ``by`` key that began on or before ``at``.

    ``out`` is a struct of the version's columns without the key, ``since`` among them, and NULL if the
    key has no such version. ``versions`` has one row per key and ``since``. Both sides are put in
    order of time together, so nothing is compared in pairs, and every fact stays.
    """
    columns = [c for c in versions.columns if c != by]
    held = versions.select(F.col(by).alias("_by"), F.col(since).alias("_at"), F.struct(*columns).alias("_version"))
    asked = facts.select(F.col(by).alias("_by"), F.col(at).alias("_at"), F.struct(*facts.columns).alias("_fact"))
    # A version that begins at the same time comes first.
    order = Window.partitionBy("_by").orderBy("_at", F.col("_fact").isNotNull()).rowsBetween(Window.unboundedPreceding, 0)
    newest = F.last("_version", ignorenulls=True).over(order)
    timeline = held.unionByName(asked, allowMissingColumns=True).withColumn(out, newest)
    return timeline.filter(F.col("_fact").isNotNull()).select("_fact.*", out)
