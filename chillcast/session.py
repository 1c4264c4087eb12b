"""Spark session defaults and the shared working folder.

Jobs that must cut lineage or write intermediate tables use the folder named
by the session's checkpoint directory (``spark.checkpoint.dir`` or
``SparkContext.setCheckpointDir``), which on a cluster is a shared, durable
location. Nothing here falls back to a machine-local folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.storagelevel import StorageLevel

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
}


def build_session(master: str = "local[*]", app_name: str = "chillcast",
                  shuffle_partitions: int = 8, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs assume."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(DEFAULT_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint folder configured for this session, if any."""
    found = spark.sparkContext.getCheckpointDir()
    if found:
        return found
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        spark.sparkContext.setCheckpointDir(configured)
        return spark.sparkContext.getCheckpointDir()
    return None


def work_path(spark: SparkSession, name: str, required: bool = True) -> str | None:
    """A fresh sub-folder of the shared checkpoint folder for one job's tables.

    Without a configured folder this raises, or returns None when
    ``required`` is false so the caller can skip an optional write.
    """
    root = checkpoint_dir(spark)
    if root is None:
        if not required:
            return None
        raise RuntimeError(
            "no checkpoint directory is configured; set spark.checkpoint.dir "
            "to a shared folder before running jobs that write working tables")
    return f"{root.rstrip('/')}/chillcast-{name}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame) -> DataFrame:
    """Cut the lineage of a small, reused intermediate result.

    With a shared checkpoint folder the data is written there (reliable
    checkpoint), so a lost executor does not force a recomputation from the
    raw cells. Without one, it is persisted to memory and disk instead.
    """
    if checkpoint_dir(df.sparkSession) is not None:
        return df.checkpoint(eager=True)
    return df.persist(StorageLevel.MEMORY_AND_DISK)
