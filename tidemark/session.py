"""Spark session settings the jobs are designed for, and the shared scratch area.

Jobs that iterate (identity resolution, repeated repair rounds) cut their lineage with
reliable checkpoints, and jobs that write intermediate tables put them under the folder
the cluster names in ``spark.checkpoint.dir``: a shared file system that survives the
loss of any executor. A machine-local temporary folder is never used.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings for large backfills: adaptive execution re-plans joins from measured sizes,
# coalesces small shuffle partitions and splits skewed join partitions (a hot customer or
# key can hold a large share of all rows).
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "128MB",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128MB",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.parquet.aggregatePushdown": "true",
    "spark.sql.parquet.int96RebaseModeInWrite": "CORRECTED",
    "spark.sql.parquet.datetimeRebaseModeInWrite": "CORRECTED",
}


class NoCheckpointDir(RuntimeError):
    """The session has no checkpoint directory (``spark.checkpoint.dir``)."""


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint directory."""
    d = spark.sparkContext.getCheckpointDir()
    if not d:
        d = spark.conf.get("spark.checkpoint.dir", None)
        if d:
            spark.sparkContext.setCheckpointDir(d)
            d = spark.sparkContext.getCheckpointDir()
    if not d:
        raise NoCheckpointDir(
            "set spark.checkpoint.dir to a shared folder; iterative jobs checkpoint there"
        )
    return d


def scratch_path(spark: SparkSession, label: str) -> str:
    """A fresh, unused path under the shared checkpoint directory."""
    return f"{checkpoint_dir(spark).rstrip('/')}/tidemark-{label}-{uuid.uuid4().hex}"


def apply_recommended_conf(spark: SparkSession) -> None:
    """Applies :data:`RECOMMENDED_CONF` to a running session."""
    for k, v in RECOMMENDED_CONF.items():
        spark.conf.set(k, v)
