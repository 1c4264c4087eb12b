"""Joins against dimension-like tables with a checked broadcast.

A side is broadcast only after a bounded count proves it is small: the
count reads at most ``limit + 1`` rows, where the limit is the byte budget
divided by an estimate of the row width from the schema. Otherwise the join
is left to the planner (sort-merge or shuffle-hash, re-planned at run time by
adaptive execution). A list of (file_id, sheet) pairs thus stays broadcast up
to millions of files, while a wide side is never shipped whole to every
executor.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Bytes a broadcast side may take once deserialized on each executor.
DEFAULT_BROADCAST_BYTES = 256 * 1024 * 1024

_WIDTH = {T.LongType: 8, T.DoubleType: 8, T.TimestampType: 8, T.TimestampNTZType: 8,
          T.IntegerType: 4, T.FloatType: 4, T.DateType: 4, T.ShortType: 2, T.ByteType: 1,
          T.BooleanType: 1}
# Assumed width of a string or nested value (names and labels here are short).
_VARIABLE_WIDTH = 48


def row_width(schema: T.StructType) -> int:
    """Estimated bytes per row, with a fixed per-row overhead."""
    return 16 + sum(_WIDTH.get(type(f.dataType), _VARIABLE_WIDTH) for f in schema.fields)


def fits_broadcast(df: DataFrame, max_bytes: int = DEFAULT_BROADCAST_BYTES) -> bool:
    """True when the DataFrame provably fits the broadcast budget."""
    limit = max(1, max_bytes // row_width(df.schema))
    return df.limit(limit + 1).count() <= limit


def checked_broadcast(df: DataFrame, max_bytes: int = DEFAULT_BROADCAST_BYTES) -> DataFrame:
    """``broadcast(df)`` when its size is proven small, else ``df`` unchanged."""
    return F.broadcast(df) if fits_broadcast(df, max_bytes) else df


def join_dimension(fact: DataFrame, dim: DataFrame, on, how: str = "inner",
                   max_bytes: int = DEFAULT_BROADCAST_BYTES) -> DataFrame:
    """Join a large table to a dimension table, broadcasting it when proven small."""
    return fact.join(checked_broadcast(dim, max_bytes), on, how)
