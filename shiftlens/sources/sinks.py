"""Writers for computed tables.

Partitioned Parquet writes go through a ``REBALANCE`` on the partition column: with
adaptive execution on, Spark splits a value that holds many rows into tasks of about
the advisory partition size and merges small values into one task, so every value is
written as a few files of a sensible size whatever the skew between values.

Every writer makes a new folder and fails if there is one already: nothing that exists is replaced.
Tables whose days are replaced are written by ``versions``.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def rebalance_for_write(df: DataFrame, partition_col: str) -> DataFrame:
    """Groups rows by ``partition_col`` for a partitioned write, splitting hot values across tasks.

    Without adaptive execution this is a plain hash repartition on ``partition_col``.
    """
    # Streams with state run without adaptive execution, where Spark ignores the hint.
    if df.sparkSession.conf.get("spark.sql.adaptive.enabled") == "false":
        return df.repartition(partition_col)
    return df.hint("rebalance", partition_col)


def write_partitioned(df: DataFrame, path: str, partition_col: str) -> None:
    """Writes Parquet partitioned by ``partition_col`` to the new folder ``path``."""
    df.sortWithinPartitions(partition_col).write.partitionBy(partition_col).parquet(path)


def write_csv_per_group(df: DataFrame, path: str, group_col: str, order: Sequence[Column | str]) -> None:
    """One headed CSV file per value of ``group_col`` (in folder ``<group_col>_file=<value>``), rows in ``order``.

    The files have all columns, ``group_col`` too: the folders are named after a copy of it.

    Each group goes to exactly one task, which writes its file sequentially: a file
    cannot be written in parallel, so the largest group bounds this step.
    """
    (
        df.withColumn(f"{group_col}_file", F.col(group_col))
        .repartition(group_col)
        .sortWithinPartitions(group_col, *order)
        .write.option("header", "true")
        .partitionBy(f"{group_col}_file")
        .csv(path)
    )
