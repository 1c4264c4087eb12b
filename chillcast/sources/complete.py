"""Tables and logs that readers see only when they are completely written.

Every write goes to a folder of its own, in which Spark leaves the file
``_SUCCESS`` after the last part. Readers skip folders without it, so a write
that stopped halfway changes nothing for them, and nothing stored is ever
changed or deleted by a later write.
"""

from __future__ import annotations

import uuid
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession


def _file_system(spark: SparkSession, path: str):
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, at = _file_system(spark, path)
    return fs.exists(at)


def names_in(spark: SparkSession, path: str) -> list[str]:
    """Sorted names of what a folder holds; none if there is no such folder."""
    fs, at = _file_system(spark, path)
    return sorted(f.getPath().getName() for f in fs.listStatus(at)) if fs.exists(at) else []


def complete_in(spark: SparkSession, path: str) -> list[str]:
    """Sorted names of the completely written folders in ``path``."""
    return [n for n in names_in(spark, path) if exists(spark, f"{path}/{n}/_SUCCESS")]


class Snapshots:
    """Versions of one table, numbered from 1; readers get the newest complete one."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def versions(self) -> list[int]:
        """The numbers of the complete versions."""
        return sorted(int(n.split("-")[1]) for n in complete_in(self.spark, self.path)
                      if n.startswith("version-"))

    def write(self, rows: DataFrame) -> int:
        """Store ``rows`` as the next version; fails if another writer has just taken its number."""
        taken = [int(n.split("-")[1]) for n in names_in(self.spark, self.path)
                 if n.startswith("version-")]
        version = max(taken, default=0) + 1
        rows.write.parquet(f"{self.path}/version-{version}")
        return version

    def read(self, version: int | None = None) -> DataFrame:
        """The given version, or the newest."""
        versions = self.versions()
        if version is None and versions:
            version = versions[-1]
        if version not in versions:
            raise LookupError(f"{self.path} has no complete version {version or ''}".rstrip())
        return self.spark.read.parquet(f"{self.path}/version-{version}")


class RunLog:
    """Rows logged by runs, each run once however often it is retried."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def _run(self, run_id: str) -> str:
        return f"{self.path}/run-{quote(run_id, safe='')}"

    def has(self, run_id: str) -> bool:
        return bool(complete_in(self.spark, self._run(run_id)))

    def append(self, run_id: str, rows: DataFrame) -> bool:
        """Log a run's rows, unless an earlier attempt has; tells whether they were written."""
        if self.has(run_id):
            return False
        rows.write.parquet(f"{self._run(run_id)}/attempt-{uuid.uuid4().hex}")
        return True

    def read(self) -> DataFrame | None:
        """The rows of all runs, or None before the first."""
        runs = [f"{self.path}/{n}" for n in names_in(self.spark, self.path) if n.startswith("run-")]
        # two attempts at once can both end; every reader then takes the same one
        done = [f"{run}/{attempts[0]}" for run in runs
                if (attempts := complete_in(self.spark, run))]
        return self.spark.read.parquet(*done) if done else None
