"""Intermediate tables in the shared folder: they cut lineage, and outlive a lost executor."""

from __future__ import annotations

from pyspark.sql import DataFrame

from shiftlens.sources.workspace import run_dir


def written(table: DataFrame, name: str) -> DataFrame:
    """The same rows, computed once and read back from a new Parquet table under ``spark.checkpoint.dir``."""
    path = run_dir(table.sparkSession, name)
    table.write.parquet(path)
    return table.sparkSession.read.schema(table.schema).parquet(path)
