"""Table scans with declared schemas.

A table is a Parquet file or folder named ``<name>.parquet`` (or ``<name>``) under a
base path. Scans are lazy; Catalyst pushes filters and column pruning into them.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from shiftlens.sources.schemas import SCHEMAS, schema_of


def table_path(base: str, name: str) -> str:
    """Location of table ``name`` under ``base``: ``<base>/<name>.parquet`` if present, else ``<base>/<name>``."""
    candidate = os.path.join(base, f"{name}.parquet")
    if "://" in base or os.path.exists(candidate):
        return candidate
    return os.path.join(base, name)


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Reads one input table with its declared schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(schema_of(name))
    return reader.parquet(table_path(base, name))


class Tables:
    """Lazy accessor for the input tables under one base path: ``Tables(spark, base).activity_log``."""

    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.base = base

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.base, name)
