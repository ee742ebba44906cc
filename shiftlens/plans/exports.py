"""Raw activity export sheets: from hierarchical cell rows to an interval report.

An export is a sheet of cells: a preamble and a header, then per agent a marker row
(``ID: <id>`` in the start column) followed by that agent's detail rows, usually
closed by a blank row and footer lines. Rows arrive as ``(source_id, row_no, c0..c12)``.

Every step is distributed: the end of each source is a grouped ``min``; the agent
name is carried down from marker rows by a block-wise fill (no window ever spans a
whole source); spans are split into intervals with a native generator.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftlens.functions.intervals import (
    interval_clock_label,
    interval_fraction,
    interval_index,
    minutes_between,
    us_date_text,
    weekday_name,
)
from shiftlens.functions.timeparse import parse_timestamp
from shiftlens.operators.intervals import split_into_intervals
from shiftlens.operators.ordered import fill_down, first_row_where
from shiftlens.sources.sinks import rebalance_for_write, write_csv_per_group, write_partitioned
from shiftlens.sources.tables import Tables
from shiftlens.sources.workspace import run_dir

# Rows 1-6 are the preamble and row 7 the header.
HEADER_ROWS = 7
LABEL_CELL, START_CELL, END_CELL = "c2", "c4", "c8"


def is_blank(col: Column) -> Column:
    """NULL, empty or white-space-only text."""
    return col.isNull() | col.rlike(r"^\s*$")


def is_marker(start_cell: Column) -> Column:
    """A marker row: the start cell begins with ``ID:`` in any case."""
    return F.coalesce(F.lower(F.substring(start_cell, 1, 3)) == F.lit("id:"), F.lit(False))


def trim_export(export: DataFrame, skip_rows: int = HEADER_ROWS, label: str = LABEL_CELL) -> DataFrame:
    """Data rows of each source: after the header and before the first later blank label.

    Rows past that first blank label (footers and anything after them) are dropped.
    """
    rows = export.filter(F.col("row_no") > skip_rows)
    ends = first_row_where(rows, "source_id", "row_no", is_blank(F.col(label)), "_end_row")
    kept = rows.join(ends, "source_id", "left")
    return kept.filter(F.col("_end_row").isNull() | (F.col("row_no") < F.col("_end_row"))).drop("_end_row")


def named_rows(
    export: DataFrame,
    skip_rows: int = HEADER_ROWS,
    label: str = LABEL_CELL,
    start: str = START_CELL,
    end: str = END_CELL,
) -> DataFrame:
    """The rows of ``trim_export`` with ``name`` carried down from the latest marker row of the same source.

    Rows before a source's first marker get a NULL name. Adds ``is_marker``.
    """
    rows = export.filter(F.col("row_no") > skip_rows).withColumn("is_marker", is_marker(F.col(start)))
    marker_name = F.when(F.col("is_marker"), F.col(label))
    return fill_down(rows, marker_name, "source_id", "row_no", "name", until=is_blank(F.col(label)))


def export_detail_rows(
    export: DataFrame,
    skip_rows: int = HEADER_ROWS,
    label: str = LABEL_CELL,
    start: str = START_CELL,
    end: str = END_CELL,
) -> DataFrame:
    """Detail rows with parsed times and the agent name; markers and unreadable times drop."""
    rows = named_rows(export, skip_rows, label, start, end)
    return (
        rows.filter(~F.col("is_marker"))
        .select(
            "source_id",
            "row_no",
            "name",
            F.col(label).alias("activity"),
            parse_timestamp(start).alias("start_time"),
            parse_timestamp(end).alias("end_time"),
        )
        .filter(F.col("start_time").isNotNull() & F.col("end_time").isNotNull())
    )


def export_rejects(
    export: DataFrame,
    skip_rows: int = HEADER_ROWS,
    label: str = LABEL_CELL,
    start: str = START_CELL,
    end: str = END_CELL,
) -> DataFrame:
    """Detail rows that the interval report drops, with ``reason`` ``start`` or ``end``."""
    rows = trim_export(export, skip_rows, label).filter(~is_marker(F.col(start)))
    reason = (
        F.when(parse_timestamp(start).isNull(), F.lit("start"))
        .when(parse_timestamp(end).isNull(), F.lit("end"))
    )
    return (
        rows.withColumn("reason", reason)
        .filter(F.col("reason").isNotNull())
        .select(
            "source_id",
            "row_no",
            F.col(label).alias("label"),
            F.col(start).alias("start_text"),
            F.col(end).alias("end_text"),
            "reason",
        )
    )


def interval_report(
    export: DataFrame, minutes: int = 15, keep_empty: bool = True, skip_rows: int = HEADER_ROWS
) -> DataFrame:
    """One row per detail record and interval piece, with agent name and calendar labels.

    Labels come from each piece's own start, so pieces after midnight carry the next
    date. ``keep_empty=False`` drops zero-length pieces. The first ``skip_rows`` rows of each source are its preamble.
    """
    details = export_detail_rows(export, skip_rows)
    pieces = split_into_intervals(details, "start_time", "end_time", minutes, keep_empty)
    index = interval_index("piece_start", minutes)
    return pieces.select(
        "source_id",
        "row_no",
        "piece",
        "name",
        "activity",
        us_date_text("piece_start").alias("date"),
        weekday_name("piece_start").alias("day_of_week"),
        interval_fraction(index, minutes).alias("interval_fraction"),
        interval_clock_label(index, minutes).alias("interval_label"),
        minutes_between("piece_start", "piece_end").alias("duration_minutes"),
    )


def interval_report_job(spark: SparkSession, tables_dir: str, minutes: int = 15, skip_rows: int = HEADER_ROWS) -> DataFrame:
    report = interval_report(Tables(spark, tables_dir).report_export, minutes, skip_rows=skip_rows)
    return report.orderBy("source_id", "row_no", "piece")


def interval_report_nonempty_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return interval_report(Tables(spark, tables_dir).report_export, keep_empty=False).orderBy(
        "source_id", "row_no", "piece"
    )


def export_detail_rows_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return export_detail_rows(Tables(spark, tables_dir).report_export)


def export_rejects_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return export_rejects(Tables(spark, tables_dir).report_export)


REPORT_COLUMNS = [
    "source_id",
    "row_no",
    "piece",
    "name",
    "activity",
    "date",
    "day_of_week",
    "interval_fraction",
    "interval_label",
    "duration_minutes",
]


def write_interval_report(report: DataFrame, parquet_path: str, csv_path: str) -> None:
    """Writes the interval report twice: Parquet partitioned by ``date``, and one headed CSV per source.

    CSV rows are in row then piece order, in folder ``source_id_file=<source>``. The CSV
    files are written from the Parquet output, so the report is computed once. Neither
    path may exist yet.
    """
    write_partitioned(rebalance_for_write(report, "date"), parquet_path, "date")
    written = report.sparkSession.read.schema(report.schema).parquet(parquet_path)
    write_csv_per_group(written.select(*REPORT_COLUMNS), csv_path, "source_id", ["row_no", "piece"])


def write_interval_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    base = run_dir(spark, "write_interval_report")
    report = interval_report(Tables(spark, tables_dir).report_export)
    write_interval_report(report, f"{base}/parquet", f"{base}/csv")
    schema = ", ".join(
        [
            "source_id STRING, row_no BIGINT, piece BIGINT, name STRING, activity STRING",
            "day_of_week STRING, interval_fraction DOUBLE, interval_label STRING, duration_minutes DOUBLE, date STRING",
        ]
    )
    return spark.read.schema(schema).parquet(f"{base}/parquet").select(*REPORT_COLUMNS)
