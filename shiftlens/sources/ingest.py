"""Ingestion: validate raw loads, parse their text fields and write clean partitioned tables.

Each loader applies the declared input schema, routes rows whose key text cannot be
read to a quarantine table unchanged, collapses exact repeated rows and writes the
rest as a table kept by day (``sources.versions``). A rerun replaces the table and a roster load
the days it contains, both in one step at the end: a load that stops halfway leaves the old table as it was.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shiftlens.functions.timeparse import parse_iso_date, parse_month_first_date, parse_timestamp, week_start
from shiftlens.operators.lookup import lookup
from shiftlens.sources.schemas import SCHEMAS, schema_of
from shiftlens.sources.tables import Tables
from shiftlens.sources.versions import read_days, replace_days, replace_table
from shiftlens.sources.workspace import run_dir


@dataclass(frozen=True)
class IngestResult:
    """What one load wrote: a table kept by ``day``, and a folder of its own for the rows it rejected."""

    table: str
    quarantine: str | None
    schema: StructType
    day: str


def conform(df: DataFrame, name: str) -> DataFrame:
    """Casts and orders columns to the declared schema of input ``name``; unknown columns fail."""
    schema = schema_of(name)
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def _split(df: DataFrame, valid: Column) -> tuple[DataFrame, DataFrame]:
    flagged = df.withColumn("_valid", F.coalesce(valid, F.lit(False)))
    return flagged.filter("_valid").drop("_valid"), flagged.filter(~F.col("_valid")).drop("_valid")


def _load(
    raw: DataFrame,
    name: str,
    valid: Column,
    derive: list[tuple[str, Column]],
    keep: list[str],
    partition_col: str,
    out: str,
    quarantine: str | None,
) -> IngestResult:
    conformed = conform(raw, name)
    good, bad = _split(conformed, valid)
    # Derived columns are functions of the raw row, so deduplicating raw and derived
    # columns together collapses exactly the repeated input rows.
    raw_cols = [f.name for f in schema_of(name).fields]
    derived = [c for c, _ in derive]
    staged = good.select(*raw_cols, *[expr.alias(f"_d_{c}") for c, expr in derive])
    final = staged.dropDuplicates().select(*[F.col(f"_d_{c}").alias(c) if c in derived else F.col(c) for c in keep])
    if quarantine is not None:
        quarantine = f"{quarantine}/{uuid.uuid4().hex}"
        bad.write.parquet(quarantine)
    replace_table(final, out, partition_col)
    return IngestResult(out, quarantine, final.schema, partition_col)


def ingest_activity_log(raw: DataFrame, out: str, quarantine: str) -> IngestResult:
    """Activity captures with ``start_time`` parsed and ``start_date`` added, partitioned by ``start_date``."""
    start = parse_timestamp("start_time")
    return _load(
        raw,
        "activity_log",
        start.isNotNull(),
        [("start_time", start), ("start_date", F.to_date(start))],
        ["employee_id", "activity", "start_time", "duration", "period", "start_date"],
        "start_date",
        out,
        quarantine,
    )


def ingest_adherence(raw: DataFrame, out: str, quarantine: str) -> IngestResult:
    """Adherence captures with ``day`` parsed into ``record_date``, partitioned by it."""
    day = parse_month_first_date("day")
    return _load(
        raw,
        "adherence",
        day.isNotNull(),
        [("record_date", day)],
        ["employee_id", "first_name", "last_name", "record_date", "in_adherence", "non_adherence", "period"],
        "record_date",
        out,
        quarantine,
    )


def ingest_planned_activity(raw: DataFrame, out: str, quarantine: str) -> IngestResult:
    """Schedule segments with parsed times, ``version`` and ``work_date``, partitioned by ``work_date``."""
    start, end, version = parse_timestamp("start_time"), parse_timestamp("end_time"), parse_iso_date("period")
    return _load(
        raw,
        "planned_activity",
        start.isNotNull() & end.isNotNull() & version.isNotNull(),
        [("start_time", start), ("end_time", end), ("version", version), ("work_date", F.to_date(start))],
        ["employee_id", "activity", "start_time", "end_time", "version", "work_date"],
        "work_date",
        out,
        quarantine,
    )


def ingest_call_results(raw: DataFrame, out: str, quarantine: str) -> IngestResult:
    """Outbound call results with ``call_date`` parsed, partitioned by it."""
    day = parse_iso_date("call_date")
    return _load(
        raw,
        "call_results",
        day.isNotNull(),
        [("call_date", day)],
        ["call_id", "call_date", "campaign_name", "termination_code", "total_duration_ms", "wrap_duration_ms"],
        "call_date",
        out,
        quarantine,
    )


def ingest_call_center_logs(raw: DataFrame, skill_map: DataFrame, out: str) -> IngestResult:
    """Queue calls with ``week_start`` and ``department`` attached, partitioned by ``week_start``."""
    conformed = conform(raw, "call_center_logs").withColumn("week_start", week_start("call_timestamp"))
    with_dept = lookup(conformed, "skill", skill_map, "skill", "department", "department", "Other")
    cols = [f.name for f in schema_of("call_center_logs").fields] + ["week_start", "department"]
    final = with_dept.select(*cols).dropDuplicates()
    replace_table(final, out, "week_start")
    return IngestResult(out, None, final.schema, "week_start")


def load_roster_snapshots(raw: DataFrame, out: str) -> IngestResult:
    """Distinct roster rows, partitioned by ``record_date``; a reload replaces only its days."""
    rows = conform(raw, "operations_info").dropDuplicates()
    # The calendar bounds how many days there are.
    days = [row[0] for row in rows.select("record_date").distinct().collect()]
    replace_days(rows, out, "record_date", days)
    return IngestResult(out, None, rows.schema, "record_date")


def read_ingested(spark: SparkSession, loaded: IngestResult, columns: list[str]) -> DataFrame:
    """Reads a table written by a loader with its columns in ``columns`` order; a load without valid rows is empty."""
    return read_days(spark, loaded.table, loaded.day).select(*columns)


# Jobs: load the input tables under ``tables_dir`` into new folders of the shared work folder.


def _job(spark: SparkSession, name: str, loader, raw: DataFrame, columns: list[str]) -> DataFrame:
    base = run_dir(spark, name)
    result = loader(raw, f"{base}/table", f"{base}/quarantine")
    return read_ingested(spark, result, columns)


def ingest_activity_log_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _job(
        spark, "ingest_activity_log", ingest_activity_log, Tables(spark, tables_dir).activity_log,
        ["employee_id", "activity", "start_time", "duration", "period", "start_date"],
    )


def ingest_adherence_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _job(
        spark, "ingest_adherence", ingest_adherence, Tables(spark, tables_dir).adherence,
        ["employee_id", "first_name", "last_name", "record_date", "in_adherence", "non_adherence", "period"],
    )


def ingest_planned_activity_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _job(
        spark, "ingest_planned_activity", ingest_planned_activity, Tables(spark, tables_dir).planned_activity,
        ["employee_id", "activity", "start_time", "end_time", "version", "work_date"],
    )


def ingest_call_results_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _job(
        spark, "ingest_call_results", ingest_call_results, Tables(spark, tables_dir).call_results,
        ["call_id", "call_date", "campaign_name", "termination_code", "total_duration_ms", "wrap_duration_ms"],
    )


def ingest_call_center_logs_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    out = f"{run_dir(spark, 'ingest_call_center_logs')}/table"
    loaded = ingest_call_center_logs(t.call_center_logs, t.skill_map, out)
    cols = [f.name for f in schema_of("call_center_logs").fields] + ["week_start", "department"]
    return read_ingested(spark, loaded, cols)


def load_roster_snapshots_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = f"{run_dir(spark, 'load_roster_snapshots')}/table"
    loaded = load_roster_snapshots(Tables(spark, tables_dir).operations_info, out)
    return read_ingested(spark, loaded, [f.name for f in schema_of("operations_info").fields])


__all__ = [
    "IngestResult",
    "SCHEMAS",
    "conform",
    "ingest_activity_log",
    "ingest_adherence",
    "ingest_call_center_logs",
    "ingest_call_results",
    "ingest_planned_activity",
    "load_roster_snapshots",
    "read_ingested",
]
