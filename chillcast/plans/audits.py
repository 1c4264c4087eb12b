"""Source audits: what the raw cells look like before the daily table hides it.

Every audit filters as early as possible (closing rows, text cells, error
cells) so the one shuffle that removes loader repeats moves only the rows
the audit needs; the counts that follow are partially aggregated per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.calendar import month_start
from ..functions.fingerprint import fingerprint_columns
from ..functions.text import (CLOSING_MARKER, closing_filter, has_error_token, measure_name,
                              text_to_number)
from ..operators.partitions import dealt
from ..sources.store import stored
from ..sources.tables import METER_CELLS, Tables
from .daily import CLOSING_CTE, marked_closing
from .features import MODEL_ROWS_CTE, MODEL_TABLE_COLUMNS, model_table
from .ingest import (CELL_COLUMNS, CELL_KEY, READINGS_CTE, data_sheet_cells,
                     distinct_cells, readings, with_reading_columns)

LATE_SECONDS = 3 * 86400
P99 = 0.99


def _delay_days():
    """Whole days from the day's UTC midnight to the load time, rounded down."""
    seconds = F.unix_seconds(F.col("loaded_at")) - F.unix_date(F.col("dia")).cast("long") * 86400
    return F.floor(seconds / 86400).cast("int")


def missing_closing_days(spark: SparkSession, root: str) -> DataFrame:
    """Site sheets with readings on a day but no closing row for it."""
    t = Tables(spark, root)
    cells = (data_sheet_cells(t.meter_cells.filter(F.col("dia").isNotNull()), t.sheet_headers)
             .select("site_id", "sheet", "dia", "file_id", "row_no",
                     F.coalesce(F.col("hora").contains(CLOSING_MARKER), F.lit(False))
                     .alias("closing")))
    per_row = (cells.groupBy("site_id", "sheet", "dia", "file_id", "row_no")
               .agg(F.max("closing").alias("closing")))
    per_day = per_row.groupBy("site_id", "sheet", "dia").agg(
        F.count(F.lit(1)).alias("rows"), F.countDistinct("file_id").alias("files"),
        F.max("closing").alias("any_closing"))
    return (per_day.filter(~F.col("any_closing"))
            .select("site_id", "sheet", F.col("dia").alias("day"), "rows", "files"))


def overlap_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Closing values that overlapping workbooks report differently, and the kept value."""
    t = Tables(spark, root)
    cells = marked_closing(t.meter_cells, t.sheet_headers, t.workbooks)
    # sets, as several distinct counts would copy and shuffle every cell again
    groups = cells.groupBy("site_id", "day", "measure").agg(
        F.size(F.collect_set("file_id")).cast("long").alias("files"),
        F.size(F.collect_set(F.struct("file_id", "row_no"))).cast("long").alias("closing_rows"),
        F.min("value").alias("min_value"), F.max("value").alias("max_value"),
        F.max(F.when(F.col("won"), F.col("value"))).alias("kept_value"),
        F.max(F.col("value").isNull()).alias("_has_null"))
    differ = (F.col("min_value") != F.col("max_value")) | (
        F.col("_has_null") & F.col("min_value").isNotNull())
    return groups.filter((F.col("files") >= 2) & differ).drop("_has_null").select(
        "site_id", "day", "measure", "files", "closing_rows", "min_value", "max_value",
        "kept_value")


def duplicate_cells_report(spark: SparkSession, root: str) -> DataFrame:
    """Per workbook: loader repeats and days with more than one closing row."""
    t = Tables(spark, root)
    cells = t.meter_cells
    all_cols = [f.name for f in METER_CELLS.fields]
    repeats = (dealt(cells, *CELL_KEY, size=1_000_000).groupBy(*all_cols)
               .agg(F.count(F.lit(1)).alias("copies"))
               .groupBy("file_id").agg(F.sum(F.col("copies") - 1).alias("repeated_rows")))
    closing = cells.filter(closing_filter(F.col("dia"), F.col("hora")))
    doubled = (closing.select("file_id", "sheet", "dia", "row_no").distinct()
               .groupBy("file_id", "sheet", "dia").agg(F.count(F.lit(1)).alias("rows"))
               .filter(F.col("rows") >= 2)
               .groupBy("file_id").agg(F.count(F.lit(1)).alias("doubled_closing")))
    return (repeats.join(doubled, "file_id", "left")
            .select("file_id", F.col("repeated_rows").cast("long"),
                    F.coalesce(F.col("doubled_closing"), F.lit(0)).cast("long")
                    .alias("doubled_closing")))


def validate_cumulative_counters(spark: SparkSession, root: str) -> DataFrame:
    """Readings where a within-day counter goes down compared with its previous reading."""
    t = Tables(spark, root)
    cells = data_sheet_cells(t.meter_cells.filter(F.col("dia").isNotNull()), t.sheet_headers)
    # One exchange by the counter key serves both the repeat removal (a
    # superset of the key) and the per-counter window.
    cells = cells.repartition("file_id", "sheet", "metric", "dia")
    r = with_reading_columns(distinct_cells(cells)).filter(F.col("number").isNotNull())
    w = Window.partitionBy("file_id", "sheet", "metric", "day").orderBy("row_no")
    prev = r.withColumns({"previous_row_no": F.lag("row_no").over(w),
                          "previous_number": F.lag("number").over(w)})
    return (prev.filter(F.col("number") < F.col("previous_number"))
            .select("file_id", "sheet", "metric", "day", "row_no", "number", "previous_row_no",
                    "previous_number"))


def text_number_audit(spark: SparkSession, root: str) -> DataFrame:
    """Per site and measure: text cells that parse, hold errors, have commas, or are unusable."""
    t = Tables(spark, root)
    text = t.meter_cells.filter(F.col("value").isNull() & F.col("raw").isNotNull())
    cells = distinct_cells(data_sheet_cells(text, t.sheet_headers))
    raw = F.col("raw")
    agg = cells.groupBy("site_id", measure_name(F.col("sheet"), F.col("metric")).alias("measure")) \
        .agg(F.count(F.lit(1)).alias("text_cells"),
             F.count_if(has_error_token(raw)).alias("error_cells"),
             F.count_if(raw.contains(",")).alias("comma_cells"),
             F.count_if(text_to_number(raw).isNotNull()).alias("parsed_cells"))
    return agg.withColumn("unusable_cells",
                          F.col("text_cells") - F.col("error_cells") - F.col("parsed_cells"))


def workbook_quality_scorecard(spark: SparkSession, root: str) -> DataFrame:
    """Per delivered workbook: cells, blanks, text, errors, closing days, late cells, readability."""
    t = Tables(spark, root)
    cells = with_reading_columns(distinct_cells(data_sheet_cells(t.meter_cells, t.sheet_headers),
                                                CELL_COLUMNS + ["loaded_at"]))
    late = (F.unix_seconds(F.col("loaded_at"))
            - F.unix_date(F.col("dia")).cast("long") * 86400) >= LATE_SECONDS
    per_file = cells.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("cells"),
        F.count_if(F.col("value").isNull() & F.col("raw").isNull()).alias("blank_cells"),
        F.count_if(F.col("raw").isNotNull()).alias("text_cells"),
        F.count_if(has_error_token(F.col("raw"))).alias("error_cells"),
        F.count_distinct(F.when(F.col("is_closing"), F.struct("sheet", "day"))).alias("closing_days"),
        F.count_if(F.col("dia").isNotNull() & late).alias("late_cells"))
    unreadable = (t.sheet_headers.filter(F.col("read_error").isNotNull())
                  .select("file_id").distinct().withColumn("_bad", F.lit(True)))
    files = t.workbooks.select("file_id", "site_id")
    out = (files.join(per_file, "file_id", "left")
           .join(unreadable, "file_id", "left"))
    zero = F.lit(0).cast("long")
    return out.select("file_id", "site_id",
                      *[F.coalesce(F.col(c), zero).alias(c) for c in
                        ("cells", "blank_cells", "text_cells", "error_cells", "closing_days",
                         "late_cells")],
                      F.col("_bad").isNull().alias("readable"))


def late_arrivals_report(spark: SparkSession, root: str) -> DataFrame:
    """Per site and month: how many days after its day a reading reaches the table.

    p99 comes from an exact histogram of whole-day delays per group, which
    stays small (delays are bounded by the data's span) however many cells
    a group holds.
    """
    t = Tables(spark, root)
    cells = distinct_cells(data_sheet_cells(t.meter_cells.filter(F.col("dia").isNotNull()),
                                            t.sheet_headers), CELL_COLUMNS + ["loaded_at"])
    hist = (cells.select("site_id", month_start(F.col("dia")).alias("month"),
                         _delay_days().alias("delay"))
            .groupBy("site_id", "month", "delay").agg(F.count(F.lit(1)).alias("cnt")))
    w = Window.partitionBy("site_id", "month").orderBy("delay") \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    total = Window.partitionBy("site_id", "month")
    cum = hist.withColumns({"cum": F.sum("cnt").over(w), "total": F.sum("cnt").over(total)})
    return cum.groupBy("site_id", "month").agg(
        F.max("total").alias("cells"),
        F.sum(F.when(F.col("delay") >= 3, F.col("cnt")).otherwise(0)).alias("late_cells"),
        F.max("delay").alias("max_delay_days"),
        F.min(F.when(F.col("cum") >= F.lit(P99) * F.col("total"), F.col("delay")))
        .alias("p99_delay_days"))


def decimal_comma_parse(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct cell text with its parsed number and how many cells hold it."""
    t = Tables(spark, root)
    return (t.meter_cells.filter(F.col("raw").isNotNull())
            .groupBy("raw").agg(F.count(F.lit(1)).alias("cells"))
            .select("raw", text_to_number(F.col("raw")).alias("number"), "cells"))


def table_fingerprint(spark: SparkSession, root: str) -> DataFrame:
    """Order-independent row count and checksum of the raw cells table."""
    cells = Tables(spark, root).meter_cells
    return cells.agg(*fingerprint_columns(cells))


def dataset_manifest(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Per split of the model table: rows, sites, day range, width and fingerprint.

    Stored as the next version of ``manifest``, next to the dataset.
    """
    return stored(manifest_of(model_table(spark, root).model_table), "manifest", store)


def manifest_of(rows: DataFrame) -> DataFrame:
    fp = fingerprint_columns(rows, MODEL_TABLE_COLUMNS)
    manifest = rows.groupBy("split").agg(
        fp[0], F.countDistinct("site_id").alias("sites"),
        F.min("day").alias("first_day"), F.max("day").alias("last_day"),
        F.lit(len(MODEL_TABLE_COLUMNS)).alias("columns"), fp[1])
    return manifest.select("split", "rows", "sites", "first_day", "last_day", "columns",
                           "fingerprint")


class IncompleteData(ValueError):
    pass


def completeness_report(rows: DataFrame) -> DataFrame:
    cols = [c for c in MODEL_TABLE_COLUMNS if c not in ("site_id", "day", "split")]
    agg = rows.agg(F.count(F.lit(1)).alias("__n"),
                   *[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
    long = agg.unpivot(["__n"], cols, "column", "nulls")
    return long.select("column", F.col("nulls").cast("long"),
                       ((F.col("nulls") == F.col("__n")) & (F.col("__n") > 0)).alias("all_null"))


def assert_complete(report: DataFrame) -> None:
    bad = report.filter((F.col("nulls") > 0) & ~F.col("all_null")).collect()
    if bad:
        raise IncompleteData("missing values remain in: " +
                             ", ".join(f"{r['column']} ({r['nulls']})" for r in bad))


def completeness_check(spark: SparkSession, root: str) -> DataFrame:
    """Nulls per modelling column over train and test rows; fails on partial gaps."""
    rows = model_table(spark, root).model_table.filter(F.col("split").isin("train", "test"))
    report = completeness_report(rows)
    assert_complete(report)
    return report


# DuckDB SQL stating the audits; tests compare the jobs with them.
MISSING_CLOSING_DAYS_SQL = "WITH " + READINGS_CTE + """
SELECT site_id, sheet, day, count(DISTINCT (file_id, row_no)) AS rows,
       count(DISTINCT file_id) AS files
FROM readings WHERE day IS NOT NULL
GROUP BY site_id, sheet, day
HAVING NOT bool_or(is_closing)
"""

OVERLAP_CONFLICTS_SQL = "WITH " + CLOSING_CTE + """,
cand AS (
  SELECT site_id, day, sheet || '_' || metric AS measure, file_id, row_no, number
  FROM readings WHERE is_closing
),
grouped AS (
  SELECT site_id, day, measure, count(DISTINCT file_id) AS files,
         count(DISTINCT (file_id, row_no)) AS closing_rows,
         min(number) AS min_value, max(number) AS max_value,
         count(DISTINCT number) + max(CASE WHEN number IS NULL THEN 1 ELSE 0 END) AS kinds
  FROM cand GROUP BY site_id, day, measure
)
SELECT g.site_id, g.day, g.measure, g.files, g.closing_rows, g.min_value, g.max_value,
       c.value AS kept_value
FROM grouped g LEFT JOIN closing c USING (site_id, day, measure)
WHERE g.files >= 2 AND g.kinds > 1
"""

DUPLICATE_CELLS_REPORT_SQL = """
WITH repeats AS (
  SELECT file_id, sum(copies - 1) AS repeated_rows FROM (
    SELECT file_id, count(*) AS copies FROM meter_cells
    GROUP BY file_id, site_id, sheet, row_no, dia, hora, metric, raw, value, loaded_at)
  GROUP BY file_id
),
doubled AS (
  SELECT file_id, count(*) AS doubled_closing FROM (
    SELECT file_id, sheet, dia FROM meter_cells
    WHERE dia IS NOT NULL AND contains(hora, '23:59')
    GROUP BY file_id, sheet, dia HAVING count(DISTINCT row_no) >= 2)
  GROUP BY file_id
)
SELECT r.file_id, CAST(r.repeated_rows AS BIGINT) AS repeated_rows,
       coalesce(d.doubled_closing, 0) AS doubled_closing
FROM repeats r LEFT JOIN doubled d USING (file_id)
"""

VALIDATE_CUMULATIVE_COUNTERS_SQL = "WITH " + READINGS_CTE + """,
numbered AS (
  SELECT file_id, sheet, metric, day, row_no, number,
         lag(row_no) OVER w AS previous_row_no, lag(number) OVER w AS previous_number
  FROM readings WHERE day IS NOT NULL AND number IS NOT NULL
  WINDOW w AS (PARTITION BY file_id, sheet, metric, day ORDER BY row_no)
)
SELECT * FROM numbered WHERE number < previous_number
"""

TEXT_NUMBER_AUDIT_SQL = "WITH " + READINGS_CTE + """
SELECT site_id, sheet || '_' || metric AS measure, count(*) AS text_cells,
       count(*) FILTER (WHERE has_error) AS error_cells,
       count(*) FILTER (WHERE contains(raw, ',')) AS comma_cells,
       count(*) FILTER (WHERE number IS NOT NULL) AS parsed_cells,
       count(*) - count(*) FILTER (WHERE has_error)
         - count(*) FILTER (WHERE number IS NOT NULL) AS unusable_cells
FROM readings WHERE value IS NULL AND raw IS NOT NULL
GROUP BY site_id, sheet || '_' || metric
"""

WORKBOOK_QUALITY_SCORECARD_SQL = "WITH " + READINGS_CTE + """,
per_file AS (
  SELECT file_id, count(*) AS cells,
         count(*) FILTER (WHERE value IS NULL AND raw IS NULL) AS blank_cells,
         count(*) FILTER (WHERE raw IS NOT NULL) AS text_cells,
         count(*) FILTER (WHERE has_error) AS error_cells,
         count(DISTINCT (sheet, day)) FILTER (WHERE is_closing) AS closing_days,
         count(*) FILTER (WHERE dia IS NOT NULL AND epoch(loaded_at)
                          - epoch(CAST(dia AS TIMESTAMP)) >= 259200) AS late_cells
  FROM readings GROUP BY file_id
)
SELECT w.file_id, w.site_id, coalesce(p.cells, 0) AS cells,
       coalesce(p.blank_cells, 0) AS blank_cells, coalesce(p.text_cells, 0) AS text_cells,
       coalesce(p.error_cells, 0) AS error_cells, coalesce(p.closing_days, 0) AS closing_days,
       coalesce(p.late_cells, 0) AS late_cells,
       w.file_id NOT IN (SELECT file_id FROM sheet_headers WHERE read_error IS NOT NULL)
         AS readable
FROM workbooks w LEFT JOIN per_file p USING (file_id)
"""

LATE_ARRIVALS_REPORT_SQL = "WITH " + READINGS_CTE + """,
delays AS (
  SELECT site_id, date_trunc('month', dia)::DATE AS month,
         CAST(floor((epoch(loaded_at) - epoch(CAST(dia AS TIMESTAMP))) / 86400) AS INTEGER) AS d
  FROM readings WHERE dia IS NOT NULL
),
ranked AS (
  SELECT site_id, month, d, count(*) OVER (PARTITION BY site_id, month) AS n,
         count(*) OVER (PARTITION BY site_id, month ORDER BY d
                        RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum
  FROM delays
)
SELECT site_id, month, count(*) AS cells, count(*) FILTER (WHERE d >= 3) AS late_cells,
       max(d) AS max_delay_days, min(d) FILTER (WHERE cum >= 0.99 * n) AS p99_delay_days
FROM ranked GROUP BY site_id, month
"""

DECIMAL_COMMA_PARSE_SQL = r"""
WITH t AS (
  SELECT raw, count(*) AS cells FROM meter_cells WHERE raw IS NOT NULL GROUP BY raw
),
p AS (
  SELECT raw, cells,
         (contains(raw, '#VALUE!') OR contains(raw, '#DIV/0!') OR contains(raw, '#REF!')
          OR contains(raw, '#N/A') OR contains(raw, '#NAME?') OR contains(raw, '#NUM!')
          OR contains(raw, '#NULL!')) AS has_error,
         CASE WHEN contains(trim(raw, ' '), ',')
              THEN replace(replace(trim(raw, ' '), '.', ''), ',', '.')
              ELSE trim(raw, ' ') END AS t2
  FROM t
)
SELECT raw,
       CASE WHEN has_error THEN NULL
            WHEN regexp_full_match(t2, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
              THEN CAST(t2 AS DOUBLE) END AS number,
       cells
FROM p
"""

ERROR_CELL_COUNTS_SQL = "WITH " + READINGS_CTE + """,
tokens AS (SELECT * FROM (VALUES ('#VALUE!'), ('#DIV/0!'), ('#REF!'), ('#N/A'), ('#NAME?'),
                                 ('#NUM!'), ('#NULL!')) t(token))
SELECT r.sheet || '_' || r.metric AS measure, k.token, count(*) AS cells
FROM readings r JOIN tokens k ON contains(r.raw, k.token)
GROUP BY ALL
"""

TABLE_FINGERPRINT_SQL = r"""
WITH txt AS (
  SELECT concat_ws('|',
    coalesce(CAST(file_id AS VARCHAR), '\N'), coalesce(CAST(site_id AS VARCHAR), '\N'),
    coalesce(sheet, '\N'), coalesce(CAST(row_no AS VARCHAR), '\N'),
    coalesce(strftime(dia, '%Y-%m-%d'), '\N'), coalesce(hora, '\N'), coalesce(metric, '\N'),
    coalesce(raw, '\N'),
    coalesce(CASE WHEN round_even(value, 6) = 0 THEN '0.000000'
                  ELSE CAST(CAST(round_even(value, 6) AS DECIMAL(38, 6)) AS VARCHAR) END, '\N'),
    coalesce(strftime(loaded_at AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S.%f'), '\N')) AS t
  FROM meter_cells
)
SELECT count(*) AS rows,
       CAST(coalesce(sum(CAST(('0x' || substr(md5(t), 1, 15)) AS BIGINT)::HUGEINT), 0)
            AS VARCHAR) AS fingerprint
FROM txt
"""

COMPLETENESS_CHECK_SQL = "WITH " + MODEL_ROWS_CTE + """,
rows_tt AS (SELECT * FROM model_rows WHERE split IN ('train', 'test')),
counts AS (
  UNPIVOT (SELECT count(*) - count(y) AS y, count(*) - count(day_of_week) AS day_of_week,
                  count(*) - count(month) AS month, count(*) - count(is_weekend) AS is_weekend,
                  count(*) - count(lag_1) AS lag_1, count(*) - count(lag_7) AS lag_7,
                  count(*) - count(rolling_7) AS rolling_7,
                  count(*) - count(rolling_30) AS rolling_30,
                  count(*) - count(hl_total) AS hl_total,
                  count(*) - count(ee_frio_por_hl) AS ee_frio_por_hl,
                  count(*) - count(meta_frio_promedio) AS meta_frio_promedio,
                  count(*) - count(eficiencia_frio) AS eficiencia_frio,
                  count(*) - count(inter_resto_x_mycom7) AS inter_resto_x_mycom7,
                  count(*) - count(inter_agua_cond_x_frio) AS inter_agua_cond_x_frio,
                  count(*) - count(target) AS target
           FROM rows_tt)
  ON COLUMNS(*) INTO NAME "column" VALUE nulls
)
SELECT "column", nulls, nulls = (SELECT count(*) FROM rows_tt) AND nulls > 0 AS all_null
FROM counts
"""

DATASET_MANIFEST_SQL = "WITH " + MODEL_ROWS_CTE + r""",
txt AS (
  SELECT split, site_id, day, md5(concat_ws('|',
    CAST(site_id AS VARCHAR), strftime(day, '%Y-%m-%d'),
    """ + ", ".join(
        f"coalesce(CASE WHEN round_even({c}, 6) = 0 THEN '0.000000' ELSE "
        f"CAST(CAST(round_even({c}, 6) AS DECIMAL(38, 6)) AS VARCHAR) END, '\\N')"
        if c not in ("day_of_week", "month", "is_weekend") else
        f"coalesce(CAST({c} AS VARCHAR), '\\N')"
        for c in MODEL_TABLE_COLUMNS[2:-1]) + r""", split)) AS h
  FROM model_rows
)
SELECT split, count(*) AS rows, count(DISTINCT site_id) AS sites, min(day) AS first_day,
       max(day) AS last_day, 18 AS columns,
       CAST(sum(CAST(('0x' || substr(h, 1, 15)) AS BIGINT)::HUGEINT) AS VARCHAR) AS fingerprint
FROM txt GROUP BY split
"""
