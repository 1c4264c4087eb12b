"""Per-series window operators over a daily table.

Every operator partitions by the series keys and orders by day, so series
never mix. A series is one site at daily grain (hundreds of rows), so even a
site holding a third of all raw cells makes a small window partition. All
columns of one operator are computed in a single ``select`` that shares one
window specification, hence one sort.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.names import col as qcol


def series_window(keys: list[str], order: str = "day", descending: bool = False):
    o = F.col(order).desc() if descending else F.col(order).asc()
    return Window.partitionBy(*keys).orderBy(o)


def forward_fill(df: DataFrame, cols: list[str], keys: list[str], order: str = "day") -> DataFrame:
    """Nulls take the latest earlier non-null value of the same series, at any distance."""
    w = series_window(keys, order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return df.withColumns({c: F.last(qcol(c), ignorenulls=True).over(w) for c in cols})


def backward_fill(df: DataFrame, cols: list[str], keys: list[str], order: str = "day") -> DataFrame:
    """Nulls take the next later non-null value of the same series.

    Written as a forward fill over the reversed order: a frame that grows
    towards the start stays linear, while an unbounded-following frame is
    re-evaluated for every row.
    """
    w = series_window(keys, order, descending=True).rowsBetween(Window.unboundedPreceding,
                                                                 Window.currentRow)
    return df.withColumns({c: F.last(qcol(c), ignorenulls=True).over(w) for c in cols})


def lag_expr(c: Column, rows: int, keys: list[str], order: str = "day") -> Column:
    """The value ``rows`` rows earlier in the series (rows, not days)."""
    return F.lag(c, rows).over(series_window(keys, order))


def lead_expr(c: Column, rows: int, keys: list[str], order: str = "day") -> Column:
    return F.lead(c, rows).over(series_window(keys, order))


def rolling_mean_expr(c: Column, size: int, keys: list[str], order: str = "day") -> Column:
    """Mean over the row and the ``size - 1`` before it; null until the frame holds ``size`` values."""
    w = series_window(keys, order).rowsBetween(1 - size, Window.currentRow)
    return F.when(F.count(c).over(w) == size, F.avg(c).over(w))


def next_day_value(df: DataFrame, value: str, keys: list[str], order: str = "day",
                   calendar: bool = False, out: str = "target") -> DataFrame:
    """Add the series' next value as ``out``.

    By default the next row counts, whatever the gap; with ``calendar`` only a
    row dated exactly one day later does, so a gap leaves the label null.
    """
    nxt = lead_expr(F.col(value), 1, keys, order)
    if not calendar:
        return df.withColumn(out, nxt)
    nxt_day = lead_expr(F.col(order), 1, keys, order)
    return df.withColumn(out, F.when(nxt_day == F.date_add(F.col(order), 1), nxt))
