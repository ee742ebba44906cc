"""Where jobs put the tables and streaming checkpoints they write.

Jobs that write (ingestion, merges, streams) place their output under the shared
folder the cluster names in ``spark.checkpoint.dir``, in a fresh subfolder per run,
so executors on every node see the same files. Nothing is ever written to a
machine-local temporary folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared work folder, from ``spark.checkpoint.dir`` (or the context's checkpoint folder)."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    try:
        current = spark.sparkContext.getCheckpointDir()
    except Exception:
        current = None
    if current:
        return current.rstrip("/")
    raise RuntimeError(
        "spark.checkpoint.dir is not set: configure a shared folder for checkpoints and written tables"
    )


def run_dir(spark: SparkSession, name: str) -> str:
    """A new folder for one run of job ``name`` under the shared work folder."""
    return f"{shared_dir(spark)}/shiftlens/{name}-{uuid.uuid4().hex[:12]}"
