"""Spark settings the jobs are designed for, sized from the input volume.

The jobs never set session options themselves; a deployment applies these
(or its own) when it builds the session. Partition counts follow the data:
with adaptive execution on, the initial shuffle width is the input size
over the target partition size, and AQE coalesces small partitions and
splits skewed ones at run time.
"""

from __future__ import annotations

import math

# Target bytes per shuffle partition and per file split.
PARTITION_BYTES = 256 * 1024 * 1024


def recommended_conf(input_bytes: int, cores: int, partition_bytes: int = PARTITION_BYTES) -> dict[str, str]:
    """Session options for a run over about ``input_bytes`` of Parquet on ``cores`` cores."""
    width = max(cores, math.ceil(input_bytes / partition_bytes))
    return {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(width),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(partition_bytes),
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(partition_bytes),
        "spark.sql.shuffle.partitions": str(width),
        "spark.sql.files.maxPartitionBytes": str(min(partition_bytes, 128 * 1024 * 1024)),
        "spark.sql.autoBroadcastJoinThreshold": str(64 * 1024 * 1024),
        "spark.sql.parquet.filterPushdown": "true",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
    }


def apply(builder, input_bytes: int, cores: int):
    """Add :func:`recommended_conf` to a ``SparkSession.builder``."""
    for key, value in recommended_conf(input_bytes, cores).items():
        builder = builder.config(key, value)
    return builder
