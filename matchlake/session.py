"""Session helpers: shared storage for checkpoints, stored tables and models."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def shared_dir(spark: SparkSession) -> str | None:
    """The cluster's shared folder named by ``spark.checkpoint.dir``, if set."""
    return spark.conf.get(CHECKPOINT_CONF, None) or spark.sparkContext.getCheckpointDir()


def ensure_shared_dir(spark: SparkSession) -> str:
    """The shared folder; a session that names none gets one beside its own tables, in
    the warehouse, which every executor can reach."""
    current = shared_dir(spark)
    if not current:
        current = os.path.join(spark.conf.get("spark.sql.warehouse.dir"), "_work")
        spark.conf.set(CHECKPOINT_CONF, current)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(current)
    return current


def run_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder for one run under the shared folder."""
    return os.path.join(ensure_shared_dir(spark), f"{purpose}-{uuid.uuid4().hex[:12]}")


def materialize(df, purpose: str):
    """Write ``df`` once as Parquet in a fresh folder under the shared folder and read
    it back, cutting its lineage.  Unlike an unpersisted ``checkpoint()``, the plan
    runs once, and the files survive the loss of any executor.  The folder goes when
    the application ends."""
    path = run_dir(df.sparkSession, purpose)
    folder = df.sparkSession._jvm.org.apache.hadoop.fs.Path(path)
    files = folder.getFileSystem(df.sparkSession._jsc.hadoopConfiguration())
    df.write.mode("errorifexists").option("compression", "zstd").parquet(path)
    files.deleteOnExit(folder)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def scale_settings(input_bytes: int, target_partition_bytes: int = 256 * 1024 ** 2) -> dict[str, str]:
    """Session settings sized for an input of ``input_bytes``: enough shuffle
    partitions that each holds about ``target_partition_bytes`` (the event facts
    expand the match rows several-fold, hence the factor 4), adaptive execution with
    partition coalescing and skew-join splitting, and scan splits of the same size.
    Apply with ``SparkSession.builder.config(map=...)``."""
    partitions = max(8, -(-4 * input_bytes // target_partition_bytes))
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(target_partition_bytes),
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.files.maxPartitionBytes": str(target_partition_bytes),
    }
