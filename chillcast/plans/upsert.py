"""Merging newly received workbooks into a stored daily closing table.

The stored table is the daily closing table of the files received before a
cutoff; the batch is every file received at or after it. Merging keeps the
winner rule (greatest file name, then row number, whole row), rewrites no
stored rows, and is idempotent, so the stored table ends
equal to the table built from all files at once, whatever the cutoff and
whether the batch is merged at once or file by file.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.joins import checked_broadcast
from ..session import work_path
from ..sources.tables import Tables
from ..streaming.closing_store import ClosingStore
from .daily import DAILY_CLOSING_VALUES_SQL

DEFAULT_CUTOFF = dt.datetime(2023, 7, 10, 0, 0, 0, tzinfo=dt.timezone.utc)


def cells_of_files(cells: DataFrame, files: DataFrame) -> DataFrame:
    return cells.join(checked_broadcast(files.select("file_id")), "file_id", "left_semi")


def upsert_files(store: ClosingStore, t: Tables, files: DataFrame, file_by_file: bool = False):
    """Merge the cells of the given workbooks into the store."""
    if not file_by_file:
        return store.merge_cells(cells_of_files(t.meter_cells, files), t.sheet_headers,
                                 t.workbooks)
    for row in files.select("file_id").orderBy("file_id").collect():
        one = files.filter(F.col("file_id") == row["file_id"])
        store.merge_cells(cells_of_files(t.meter_cells, one), t.sheet_headers, t.workbooks)
    return None


def upsert_daily_table(spark: SparkSession, root: str, cutoff: dt.datetime = DEFAULT_CUTOFF,
                       store_path: str | None = None, file_by_file: bool = False) -> DataFrame:
    """Build the stored table from files received before ``cutoff``, then merge the rest."""
    t = Tables(spark, root)
    store = ClosingStore(spark, store_path or work_path(spark, "daily-closing"))
    received = F.col("received_at") < F.lit(cutoff)
    upsert_files(store, t, t.workbooks.filter(received))
    upsert_files(store, t, t.workbooks.filter(~received), file_by_file=file_by_file)
    return store.table()


# DuckDB SQL stating the merged table: the daily closing values of all files.
UPSERT_DAILY_TABLE_SQL = DAILY_CLOSING_VALUES_SQL
