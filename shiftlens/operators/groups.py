"""Work group configuration: flattening and tagging events by (team, activity).

The configuration is a few rows, but one put together from settings has no size that the planner
knows. Joins with it are told to broadcast it: there are few teams and activities, so events
dealt by them would meet in a few large tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def work_group_pairs(groups: DataFrame) -> DataFrame:
    """``group_name, team_name, activity``: one row per group, listed team and listed activity.

    Two successive ``explode`` calls give the per-group cross product of its two
    arrays; repeated array elements give repeated rows.
    """
    return (
        groups.select("group_name", F.explode("team_names").alias("team_name"), "activities")
        .select("group_name", "team_name", F.explode("activities").alias("activity"))
    )


def grouped_activities(df: DataFrame, groups: DataFrame) -> DataFrame:
    """The rows whose ``activity`` some work group lists, for whatever team."""
    listed = groups.select(F.explode("activities").alias("activity")).distinct()
    return df.join(F.broadcast(listed), "activity", "left_semi")


def tag_work_groups(df: DataFrame, groups: DataFrame) -> DataFrame:
    """Adds ``group_name`` for every group listing the row's ``(team_name, activity)``.

    Rows matching no group drop; a pair listed by two groups counts in both, one that a
    group lists twice counts once.
    """
    pairs = work_group_pairs(groups).select(
        "group_name", F.col("team_name").alias("_pair_team"), F.col("activity").alias("_pair_activity")
    ).distinct()
    joined = df.join(
        F.broadcast(pairs),
        (F.col("team_name") == F.col("_pair_team")) & (F.col("activity") == F.col("_pair_activity")),
        "inner",
    )
    return joined.drop("_pair_team", "_pair_activity")


def grouped_pair_flags(groups: DataFrame) -> DataFrame:
    """Distinct ``(team_name, activity)`` pairs that some work group lists, for existence checks."""
    return work_group_pairs(groups).select("team_name", "activity").distinct()
