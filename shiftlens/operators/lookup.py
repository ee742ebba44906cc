"""Dimension joins: usernames, daily roster rows and small mapping tables.

Joins with mappings carry no hints: the planner broadcasts a side whose size, known from its files
or measured while running, is below its threshold, and else sorts and merges with adaptive skew
handling. The roster has a row per person and day, and its files are many times smaller than its
rows in memory, so its joins are told to sort and merge. Building a report starts no job of its own.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftlens.operators.latest import canonical_username


def lookup(
    df: DataFrame,
    col: str,
    mapping: DataFrame,
    key: str,
    value: str,
    out: str,
    default: str | None = "Other",
) -> DataFrame:
    """Adds ``out``: ``mapping.value`` where ``mapping.key`` equals ``df.col`` exactly, else ``default``.

    NULL never matches. The mapping must hold each key once; it is deduplicated by
    key defensively so a repeated entry cannot multiply rows.
    """
    m = mapping.select(F.col(key).alias("_lookup_key"), F.col(value).alias("_lookup_value")).dropDuplicates(
        ["_lookup_key"]
    )
    joined = df.join(m, F.col(col) == F.col("_lookup_key"), "left")
    return joined.withColumn(out, F.coalesce(F.col("_lookup_value"), F.lit(default))).drop(
        "_lookup_key", "_lookup_value"
    )


def attach_username(df: DataFrame, employees: DataFrame) -> DataFrame:
    """Adds each employee's greatest ``username``; employees absent from the directory drop."""
    users = canonical_username(employees).filter(F.col("username").isNotNull())
    return df.join(users, "employee_id", "inner")


def enrich_with_roster(
    df: DataFrame,
    roster: DataFrame,
    user_col: str,
    date_col: str,
    attributes: Sequence[str],
) -> DataFrame:
    """Attaches the roster row of the exact ``(email, record_date)`` day.

    Inner join: a day missing from the roster drops the fact, and a day listed twice
    repeats it. Email text must match exactly, case and spaces included.
    """
    r = roster.select(
        F.col("email").alias("_roster_email"),
        F.col("record_date").alias("_roster_date"),
        *[F.col(a) for a in attributes],
    ).hint("merge")
    joined = df.join(
        r,
        (F.col(user_col) == F.col("_roster_email")) & (F.col(date_col) == F.col("_roster_date")),
        "inner",
    )
    return joined.drop("_roster_email", "_roster_date")
