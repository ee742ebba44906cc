"""Session settings for running the jobs over large inputs.

Jobs never change the session themselves; call ``configure_for_scale`` (the command
line does) to apply settings that suit them: adaptive execution to coalesce small
shuffle partitions and split skewed join and write partitions at run time, and an initial shuffle
partition count sized from the input so each reducer gets about ``target_bytes``.

The map-side per-key limit that Spark adds below "newest row per key" windows is left
on: it costs a sort of each map partition, but it caps how many rows of any one key
reach a single reducer, so a key repeated millions of times cannot overload one task.
"""

from __future__ import annotations

import math

from pyspark.sql import SparkSession

TARGET_PARTITION_BYTES = 256 * 1024 * 1024

SCALE_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Partitioned writes rebalance on their partition column; this splits a hot value's partition.
    "spark.sql.adaptive.optimizeSkewsInRebalancePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(TARGET_PARTITION_BYTES),
    "spark.sql.files.maxPartitionBytes": str(TARGET_PARTITION_BYTES),
    "spark.sql.session.timeZone": "UTC",
}


def shuffle_partitions_for(
    input_bytes: int,
    target_bytes: int = TARGET_PARTITION_BYTES,
    minimum: int = 200,
) -> int:
    """Initial shuffle partitions so each holds about ``target_bytes`` of input; adaptive execution coalesces.

    There is no upper bound, so a reducer's share stays the same at every size. The jobs shuffle
    projected, partially aggregated rows; give the size of those, where known, for fewer partitions.
    """
    return max(minimum, math.ceil(input_bytes / target_bytes))


def configure_for_scale(spark: SparkSession, input_bytes: int | None = None) -> None:
    """Applies ``SCALE_SETTINGS`` and, given the input size, the initial shuffle partition count."""
    for key, value in SCALE_SETTINGS.items():
        spark.conf.set(key, value)
    if input_bytes is not None:
        spark.conf.set("spark.sql.shuffle.partitions", str(shuffle_partitions_for(input_bytes)))
