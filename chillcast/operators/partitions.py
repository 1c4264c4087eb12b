"""Dealing rows to tasks so that a task's memory doesn't grow with the table."""

from __future__ import annotations

from math import ceil

from pyspark.sql import DataFrame

#: Rows that one task groups or sorts; narrow rows take up to 1 KB each for that.
ROWS_PER_TASK = 500_000


def dealt(rows: DataFrame, *keys: str, size: int = ROWS_PER_TASK) -> DataFrame:
    """``rows`` partitioned by keys with few rows each, about ``size`` to a partition.

    Left to itself, Spark joins partitions until they have some size on disk, which for cells
    that compress well is millions of rows.
    """
    parts = ceil(rows.count() / size)
    if parts <= rows.sparkSession.sparkContext.defaultParallelism:
        return rows.repartition(*keys)
    return rows.repartition(parts, *keys)
