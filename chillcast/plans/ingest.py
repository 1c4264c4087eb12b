"""Ingest: decoded workbook cells to the readings table, plus rejects.

A workbook sheet is usable when its header has both a 'DIA' (day) and a
'HORA' (time) column and its file could be read. Cells of other sheets are
skipped; the skipped sheets and unreadable files are listed as rejects.

Readings carry one row per distinct cell. Loader retries repeat whole rows,
so removing repeats is a distinct on the cell key. Jobs that only need some
cells (closing rows, text cells) filter before that distinct, which is valid
because repeated rows are identical, and shrinks the one shuffle it needs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import cell_number, closing_filter, is_closing
from ..operators.joins import checked_broadcast, join_dimension
from ..operators.partitions import dealt
from ..sources.store import stored
from ..sources.tables import Tables

CELL_KEY = ["file_id", "sheet", "row_no", "metric"]

READINGS_COLUMNS = ["file_id", "site_id", "sheet", "row_no", "day", "hora", "metric",
                    "number", "is_closing"]


def unreadable_files(sheet_headers: DataFrame) -> DataFrame:
    """file_id of every file with a read error."""
    return sheet_headers.filter(F.col("read_error").isNotNull()).select("file_id").distinct()


def data_sheets(sheet_headers: DataFrame) -> DataFrame:
    """Distinct (file_id, sheet) whose header holds 'DIA' and 'HORA', from readable files."""
    keyed = (sheet_headers
             .filter(F.col("read_error").isNull() & F.col("sheet").isNotNull()
                     & F.coalesce(F.array_contains("header", "DIA"), F.lit(False))
                     & F.coalesce(F.array_contains("header", "HORA"), F.lit(False)))
             .select("file_id", "sheet").distinct())
    return keyed.join(unreadable_files(sheet_headers), "file_id", "left_anti")


def data_sheet_cells(meter_cells: DataFrame, sheet_headers: DataFrame) -> DataFrame:
    """Cells of data sheets (repeats not yet removed)."""
    return meter_cells.join(checked_broadcast(data_sheets(sheet_headers)), ["file_id", "sheet"],
                            "left_semi")


def with_reading_columns(cells: DataFrame) -> DataFrame:
    """Add day, number and is_closing to raw cells."""
    return (cells
            .withColumn("day", F.col("dia"))
            .withColumn("number", cell_number(F.col("value"), F.col("raw")))
            .withColumn("is_closing", is_closing(F.col("dia"), F.col("hora"))))


# Columns a cell carries through ingest; loaded_at only where a job needs it.
CELL_COLUMNS = ["file_id", "site_id", "sheet", "row_no", "dia", "hora", "metric", "raw", "value"]


def distinct_cells(cells: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per cell: repeated rows are identical copies, so a plain distinct
    over the needed columns removes them. Grouping on the columns themselves
    keeps it a hash aggregate (no per-group string buffers to sort)."""
    return cells.select(*(columns or CELL_COLUMNS)).distinct()


def readings(meter_cells: DataFrame, sheet_headers: DataFrame) -> DataFrame:
    """The readings table: one row per distinct data-sheet cell, with its number."""
    cells = distinct_cells(data_sheet_cells(meter_cells, sheet_headers))
    return with_reading_columns(cells).select(*READINGS_COLUMNS)


def closing_readings(meter_cells: DataFrame, sheet_headers: DataFrame) -> DataFrame:
    """Distinct cells of closing rows of data sheets, with numbers.

    The closing test runs before the distinct so only closing rows shuffle.
    """
    cells = data_sheet_cells(
        meter_cells.filter(closing_filter(F.col("dia"), F.col("hora"))), sheet_headers)
    # Hash-partition once by (site, day): the distinct, the winner window and
    # groups by measure have these among their keys, so all reuse this exchange.
    return with_reading_columns(distinct_cells(dealt(cells, "site_id", "dia")))


def rejects(sheet_headers: DataFrame, workbooks: DataFrame) -> DataFrame:
    """Sheets and files the ingest cannot use, with a reason.

    'unreadable' (detail = the read error) for rows with a read error;
    'no_day_or_time' for sheets whose header lacks 'DIA' or 'HORA'.
    """
    has_day = F.coalesce(F.array_contains("header", "DIA"), F.lit(False))
    has_time = F.coalesce(F.array_contains("header", "HORA"), F.lit(False))
    rejected = (sheet_headers
                .withColumn("reason",
                            F.when(F.col("read_error").isNotNull(), F.lit("unreadable"))
                            .when(~(has_day & has_time), F.lit("no_day_or_time")))
                .filter(F.col("reason").isNotNull())
                .select("file_id", "sheet", "reason",
                        F.when(F.col("reason") == "unreadable", F.col("read_error")).alias("detail"))
                .dropDuplicates(["file_id", "sheet", "reason", "detail"]))
    files = workbooks.select("file_id", "site_id", "file_name")
    return (join_dimension(rejected, files, "file_id", "left")
            .select("file_id", "site_id", "file_name", "sheet", "reason", "detail"))


def ingest_rejects(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Quarantine list of the ingest job, stored as the next version of ``rejects``."""
    t = Tables(spark, root)
    return stored(rejects(t.sheet_headers, t.workbooks), "rejects", store)


def ingest_workbook_cells(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """The readings table, stored as the next version of ``readings``."""
    t = Tables(spark, root)
    return stored(readings(t.meter_cells, t.sheet_headers), "readings", store)


# DuckDB SQL stating the readings table; tests compare the job with it. The
# fragment READINGS_CTE is reused by the SQL of the jobs built on readings.
READINGS_CTE = r"""
data_sheets AS (
  SELECT DISTINCT file_id, sheet FROM sheet_headers
  WHERE read_error IS NULL AND sheet IS NOT NULL
    AND coalesce(list_contains(header, 'DIA'), false)
    AND coalesce(list_contains(header, 'HORA'), false)
    AND file_id NOT IN (SELECT file_id FROM sheet_headers WHERE read_error IS NOT NULL)
),
cells AS (
  SELECT DISTINCT c.* FROM meter_cells c JOIN data_sheets d USING (file_id, sheet)
),
cell_text AS (
  SELECT *, trim(raw, ' ') AS t1,
         CASE WHEN contains(trim(raw, ' '), ',')
              THEN replace(replace(trim(raw, ' '), '.', ''), ',', '.')
              ELSE trim(raw, ' ') END AS t2,
         (contains(raw, '#VALUE!') OR contains(raw, '#DIV/0!') OR contains(raw, '#REF!')
          OR contains(raw, '#N/A') OR contains(raw, '#NAME?') OR contains(raw, '#NUM!')
          OR contains(raw, '#NULL!')) AS has_error
  FROM cells
),
readings AS (
  SELECT file_id, site_id, sheet, row_no, dia AS day, hora, metric, raw, value, loaded_at, dia,
         has_error,
         CASE WHEN value IS NOT NULL THEN value
              WHEN has_error THEN NULL
              WHEN regexp_full_match(t2, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
                THEN CAST(t2 AS DOUBLE) END AS number,
         (dia IS NOT NULL AND coalesce(contains(hora, '23:59'), false)) AS is_closing
  FROM cell_text
)
"""

INGEST_WORKBOOK_CELLS_SQL = "WITH " + READINGS_CTE + """
SELECT file_id, site_id, sheet, row_no, day, hora, metric, number, is_closing FROM readings
"""

INGEST_REJECTS_SQL = """
SELECT DISTINCT h.file_id, w.site_id, w.file_name, h.sheet,
       CASE WHEN h.read_error IS NOT NULL THEN 'unreadable' ELSE 'no_day_or_time' END AS reason,
       CASE WHEN h.read_error IS NOT NULL THEN h.read_error END AS detail
FROM sheet_headers h LEFT JOIN workbooks w USING (file_id)
WHERE h.read_error IS NOT NULL
   OR NOT (coalesce(list_contains(h.header, 'DIA'), false)
           AND coalesce(list_contains(h.header, 'HORA'), false))
"""
