"""Tables kept by day whose days are replaced in one step.

A table is a folder with two parts. ``data`` holds one folder of Parquet files per version,
partitioned by day; ``commits`` holds one row per version, which names the days that it
replaces. A version counts from the moment its row is there, and that row is a single
file: a run that stops before leaves the table as it was. Nothing is overwritten or
deleted, so readers are never disturbed; superseded versions stay until their owner
removes them. One writer at a time.
"""

from __future__ import annotations

import json
import uuid
from datetime import date
from typing import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shiftlens.sources.sinks import rebalance_for_write

COMMIT_SCHEMA = "sequence BIGINT, version STRING, days ARRAY<DATE>, table_schema STRING"


def _commits(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.schema(COMMIT_SCHEMA).parquet(f"{path}/commits")
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return None
        raise


def write_version(df: DataFrame, path: str, day: str) -> str:
    """Writes ``df``, partitioned by its date column ``day``, as a version that does not count yet."""
    version = f"v{uuid.uuid4().hex}"
    rows = rebalance_for_write(df, day).sortWithinPartitions(day)
    rows.write.partitionBy(day).parquet(f"{path}/data/table_version={version}")
    return version


def read_version(spark: SparkSession, path: str, version: str, schema: StructType) -> DataFrame:
    """The rows of one version, whether it counts or not."""
    return spark.read.schema(schema).parquet(f"{path}/data/table_version={version}")


def publish_version(spark: SparkSession, path: str, version: str, days: Sequence[date | None], schema: StructType) -> None:
    """Makes ``version`` the table's content for ``days``, also for those it has no rows for."""
    commits = _commits(spark, path)
    last = commits.agg(F.max("sequence")).first()[0] if commits is not None else None
    row = ((last or 0) + 1, version, list(days), schema.json())
    spark.createDataFrame([row], COMMIT_SCHEMA).coalesce(1).write.mode("append").parquet(f"{path}/commits")


def replace_days(df: DataFrame, path: str, day: str, days: Sequence[date | None]) -> None:
    """Replaces ``days`` of the table at ``path`` by the rows of ``df``, all at once."""
    publish_version(df.sparkSession, path, write_version(df, path, day), days, df.schema)


def replace_table(df: DataFrame, path: str, day: str) -> None:
    """Replaces the whole table at ``path`` by the rows of ``df``, all at once."""
    spark = df.sparkSession
    version, commits = write_version(df, path, day), _commits(spark, path)
    days = {row[0] for row in read_version(spark, path, version, df.schema).select(day).distinct().collect()}
    if commits is not None:
        days |= {row[0] for row in commits.select(F.explode("days")).distinct().collect()}
    publish_version(spark, path, version, list(days), df.schema)


def read_days(spark: SparkSession, path: str, day: str, days: Sequence[date | None] | None = None) -> DataFrame | None:
    """The table's rows, of ``days`` only if given; None if nothing was ever published.

    Which version holds which day is looked up first (one row per day), so the scan lists and
    reads only those folders.
    """
    commits = _commits(spark, path)
    newest = commits.orderBy(F.desc("sequence")).first() if commits is not None else None
    if newest is None:
        return None
    schema = StructType.fromJson(json.loads(newest["table_schema"]))
    placed = commits.select("sequence", "version", F.explode("days").alias("day"))
    held: dict[str, list[date | None]] = {}
    for row in placed.groupBy("day").agg(F.max_by("version", "sequence").alias("version")).collect():
        if days is None or row["day"] in days:
            held.setdefault(row["version"], []).append(row["day"])
    if not held:
        return spark.createDataFrame([], schema)
    wanted = F.lit(False)
    for version, its_days in held.items():
        is_held = F.col(day).isin([d for d in its_days if d is not None])
        if None in its_days:
            is_held = is_held | F.col(day).isNull()
        wanted = wanted | ((F.col("table_version") == version) & is_held)
    return (
        spark.read.schema(StructType([*schema.fields]).add("table_version", "string"))
        .option("basePath", f"{path}/data")
        .parquet(*[f"{path}/data/table_version={version}" for version in held])
        .filter(wanted)
        .select(*schema.names)
    )
