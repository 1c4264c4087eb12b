"""Reading the corpus tables, and splitting work without moving it through the driver."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chillcast.session import checkpoint_dir, work_path


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The table ``name`` of the data folder ``root``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` written to the shared checkpoint folder and read back from there.

    Raises when no such folder is configured: a result kept only by the
    executors would be lost with them.
    """
    if checkpoint_dir(df.sparkSession) is None:
        raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
    return df.checkpoint(eager=True)


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` stored by column in the shared checkpoint folder, which takes less room for large tables."""
    path = work_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
