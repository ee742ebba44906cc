"""Builders for small input tables in tests."""

from __future__ import annotations

import contextlib
import io
import os
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from shiftlens.sources.schemas import schema_of
from shiftlens.sources.tables import read_table


def table(spark: SparkSession, name: str, rows: list[tuple]) -> DataFrame:
    """A DataFrame of input table ``name`` with its declared schema."""
    return spark.createDataFrame(rows, schema_of(name))


def mapping(spark: SparkSession, name: str) -> DataFrame:
    """A fixed configuration table (skill_map, outcome_map, activity_groups) from the test data."""
    return read_table(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"), name)


def ts(text: str) -> datetime:
    return datetime.fromisoformat(text)


def d(text: str) -> date:
    return date.fromisoformat(text)


def rows_of(df: DataFrame, *cols: str) -> list[tuple]:
    return [tuple(r[c] for c in cols) for r in df.collect()]


def plan_text(df: DataFrame) -> str:
    """The formatted physical plan."""
    buffer = io.StringIO()
    with contextlib.redirect_stdout(buffer):
        df.explain(mode="formatted")
    return buffer.getvalue()
