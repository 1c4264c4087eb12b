"""Daily closing values and the daily site table.

Counters accumulate from midnight, so a day's total is the value on its
closing (23:59) row, never a sum of hourly rows. Workbooks overlap in time:
for each site, sheet and day the closing row of the file with the greatest
name wins, then the greatest row number, and the whole row wins, blanks
included.

Plan shape: closing cells are filtered in the scan, joined to the (broadcast,
size-checked) workbook names, and shuffled once by (site_id, day); the distinct
and the window that finds the winning row of a sheet have these among their
keys, so they reuse the partitioning.
Days are small groups, so a site holding a third of all cells does not make a
large task.

The daily table is built wide, one row per site-day and one column per
measure, by a pivot on (site_id, day); that replaces a chain of full outer
joins between sheets with one aggregation.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions import names as N
from ..functions.text import measure_name
from ..operators.joins import join_dimension
from ..session import materialize
from ..sources.store import stored
from ..sources.tables import Tables
from .ingest import READINGS_CTE, closing_readings

log = logging.getLogger(__name__)

CLOSING_COLUMNS = ["site_id", "day", "measure", "value", "file_id", "row_no"]



def marked_closing(meter_cells: DataFrame, sheet_headers: DataFrame, workbooks: DataFrame
                   ) -> DataFrame:
    """All closing cells; ``won`` marks those of the winning row of their (site_id, sheet, day)."""
    cells = closing_readings(meter_cells, sheet_headers)
    names = workbooks.select("file_id", "file_name")
    cells = join_dimension(cells, names, "file_id")
    order_key = F.struct("file_name", "row_no", "file_id")
    by_day = Window.partitionBy("site_id", "sheet", "day")
    best = cells.withColumn("_key", order_key).withColumn("_best", F.max("_key").over(by_day))
    return best.select("site_id", "sheet", "day",
                       measure_name(F.col("sheet"), F.col("metric")).alias("measure"),
                       F.col("number").alias("value"), "file_id", "row_no",
                       (F.col("_key") == F.col("_best")).alias("won"))


def closing_values_with_sheet(meter_cells: DataFrame, sheet_headers: DataFrame,
                              workbooks: DataFrame) -> DataFrame:
    """Winning closing cells per (site_id, sheet, day), keeping the sheet column."""
    return marked_closing(meter_cells, sheet_headers, workbooks).filter("won").drop("won")


def closing_values(meter_cells: DataFrame, sheet_headers: DataFrame,
                   workbooks: DataFrame) -> DataFrame:
    """One closing reading per (site_id, day, measure): the day's counter total."""
    return closing_values_with_sheet(meter_cells, sheet_headers, workbooks).select(*CLOSING_COLUMNS)


def daily_closing_values(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return closing_values(t.meter_cells, t.sheet_headers, t.workbooks)


def measure_names(closing: DataFrame) -> list[str]:
    """Sorted distinct measure names (a short list: one per meter column title)."""
    return sorted(r[0] for r in closing.select("measure").distinct().collect())


def pivot_daily(closing: DataFrame, measures: list[str]) -> DataFrame:
    """Wide daily table: one row per (site_id, day), one column per measure."""
    return (closing.groupBy("site_id", "day")
            .pivot("measure", measures)
            .agg(F.first("value")))


def area_total_columns(measures: list[str]) -> dict[str, list[str]]:
    """For each area with matching '(Kw)' meters: its total's name and inputs."""
    out = {}
    for area in N.AREAS:
        inputs = [m for m in measures if area in m and N.AREA_UNIT in m]
        if inputs:
            out[f"{area}_total"] = inputs
    return out


def add_area_totals(wide: DataFrame, measures: list[str]) -> tuple[DataFrame, list[str]]:
    """Add '{area}_total' columns: sum of the area's non-null meters, 0 when none."""
    totals = area_total_columns(measures)
    exprs = {}
    for total, inputs in totals.items():
        acc = F.lit(0.0)
        for m in inputs:
            acc = acc + F.coalesce(N.col(m), F.lit(0.0))
        exprs[total] = acc
    if exprs:
        wide = wide.withColumns(exprs)
    return wide, list(totals)


def unpivot_daily(wide: DataFrame, measures: list[str]) -> DataFrame:
    """Long daily table (site_id, day, measure, value); nulls are kept."""
    if not measures:
        return wide.select("site_id", "day", F.lit(None).cast("string").alias("measure"),
                           F.lit(None).cast("double").alias("value")).limit(0)
    return wide.unpivot(["site_id", "day"], [N.col(m) for m in measures], "measure", "value")


@dataclass
class DailyTable:
    """The daily site table in both layouts, with the measure-drop report."""

    wide: DataFrame
    measures: list[str]
    dropped: list[tuple[str, str, int]]  # measure, rule, site-days without it
    site_days: int
    area_totals: list[str] = field(default_factory=list)
    undropped: DataFrame | None = None   # wide, with the dropped measures

    @property
    def long(self) -> DataFrame:
        return unpivot_daily(self.wide, self.measures)


def build_daily(closing: DataFrame, max_missing: float = 0.5) -> DailyTable:
    """Closing totals per site-day and measure, area totals, dead and sparse measures dropped.

    A measure is dropped when it is 0 on every site-day (null or a missing
    row is not 0), then when it is null or missing on more than
    ``max_missing`` of all site-days. The refrigeration target is never dropped.
    """
    closing = materialize(closing)
    measures = measure_names(closing)
    wide = pivot_daily(closing, measures)
    wide, totals = add_area_totals(wide, measures)
    wide = materialize(wide)
    all_measures = measures + totals
    stats = wide.agg(
        F.count(F.lit(1)).alias("__n"),
        *[F.count_if(N.col(m) == 0).alias(f"z{i}") for i, m in enumerate(all_measures)],
        *[F.count(N.col(m)).alias(f"c{i}") for i, m in enumerate(all_measures)],
    ).first()
    n = stats["__n"]
    kept, dropped = [], []
    for i, m in enumerate(all_measures):
        if m == N.TARGET:
            kept.append(m)
        elif n > 0 and stats[f"z{i}"] == n:
            dropped.append((m, "all_zero", n - stats[f"c{i}"]))
        elif (n - stats[f"c{i}"]) > max_missing * n:
            dropped.append((m, "missing", n - stats[f"c{i}"]))
        else:
            kept.append(m)
    out = wide.select("site_id", "day", *[N.col(m) for m in kept])
    return DailyTable(wide=out, measures=kept, dropped=dropped, site_days=n, area_totals=totals,
                      undropped=wide)


def daily_table(spark: SparkSession, root: str) -> DailyTable:
    t = Tables(spark, root)
    return build_daily(closing_values(t.meter_cells, t.sheet_headers, t.workbooks))


def build_daily_table(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Long daily table: one row per site-day and kept measure.

    The table is stored in wide layout, as the next version of ``daily_table`` in the store, and
    read from there.
    """
    table = daily_table(spark, root)
    log.info("dropped measures: %s", table.dropped)
    return unpivot_daily(stored(table.wide, "daily_table", store), table.measures)


def export_daily_wide(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """The daily table in the wide layout that modelling reads, as stored."""
    return stored(daily_table(spark, root).wide, "daily_table", store)


def sheet_join_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Which sheets supplied a closing row for each site-day."""
    t = Tables(spark, root)
    winners = closing_values_with_sheet(t.meter_cells, t.sheet_headers, t.workbooks)
    return (winners.groupBy("site_id", "day")
            .agg(F.array_sort(F.collect_set("sheet")).alias("sheets"))
            .withColumn("n_sheets", F.size("sheets").cast("int")))


def dataset_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per sheet: sites, site-days, day range, measures and null values of the closing data."""
    t = Tables(spark, root)
    winners = closing_values_with_sheet(t.meter_cells, t.sheet_headers, t.workbooks)
    return (winners.groupBy("sheet").agg(
        F.countDistinct("site_id").alias("sites"),
        F.countDistinct("site_id", "day").alias("site_days"),
        F.min("day").alias("first_day"),
        F.max("day").alias("last_day"),
        F.countDistinct("measure").alias("measures"),
        F.count_if(F.col("value").isNull()).alias("null_values")))


def roles_of(measures: DataFrame) -> DataFrame:
    """Name-rule roles of each measure in a one-column DataFrame of names."""
    m = F.col("measure")
    return measures.select(
        "measure",
        (m == N.TARGET).alias("is_target"),
        N.production_expr(m).alias("is_production"),
        N.goal_expr(m).alias("is_goal"),
        N.area_expr(m).alias("area"),
        N.mycom7_expr(m).alias("is_mycom7"),
        N.agua_cond_expr(m).alias("is_agua_cond"),
        N.unnamed_expr(m).alias("is_unnamed"))


def measure_roles(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    closing = closing_values(t.meter_cells, t.sheet_headers, t.workbooks)
    return roles_of(closing.select("measure").distinct())


# DuckDB SQL stating the daily jobs; tests compare the jobs with it.
CLOSING_CTE = READINGS_CTE + r""",
ranked AS (
  SELECT r.*, w.file_name,
         rank() OVER (PARTITION BY r.site_id, r.sheet, r.day
                      ORDER BY w.file_name DESC, r.row_no DESC, r.file_id DESC) AS rk
  FROM readings r JOIN workbooks w USING (file_id)
  WHERE r.is_closing
),
closing AS (
  SELECT site_id, sheet, day, sheet || '_' || metric AS measure, number AS value, file_id, row_no
  FROM ranked WHERE rk = 1
)
"""

DAILY_CLOSING_VALUES_SQL = "WITH " + CLOSING_CTE + """
SELECT site_id, day, measure, value, file_id, row_no FROM closing
"""

DAILY_CTE = CLOSING_CTE + r""",
site_days AS (SELECT DISTINCT site_id, day FROM closing),
base_measures AS (SELECT DISTINCT measure FROM closing),
areas AS (SELECT * FROM (VALUES ('Elaboracion'), ('Envasado'), ('Bodega'), ('Cocina'),
                                ('Servicios')) t(area)),
present_areas AS (
  SELECT area FROM areas a
  WHERE EXISTS (SELECT 1 FROM base_measures m
                WHERE contains(m.measure, a.area) AND contains(m.measure, '(Kw)'))
),
totals AS (
  SELECT s.site_id, s.day, a.area || '_total' AS measure, coalesce(sum(c.value), 0.0) AS value
  FROM site_days s CROSS JOIN present_areas a
  LEFT JOIN closing c ON c.site_id = s.site_id AND c.day = s.day
       AND contains(c.measure, a.area) AND contains(c.measure, '(Kw)')
  GROUP BY ALL
),
all_measures AS (
  SELECT measure FROM base_measures UNION SELECT area || '_total' FROM present_areas
),
raw_dense AS (
  SELECT s.site_id, s.day, m.measure, coalesce(t.value, c.value) AS value
  FROM site_days s CROSS JOIN all_measures m
  LEFT JOIN closing c ON c.site_id = s.site_id AND c.day = s.day AND c.measure = m.measure
  LEFT JOIN totals t ON t.site_id = s.site_id AND t.day = s.day AND t.measure = m.measure
),
measure_stats AS (
  SELECT measure, count(*) AS n, count(value) AS nn, count(*) FILTER (WHERE value = 0) AS zeros
  FROM raw_dense GROUP BY measure
),
kept_measures AS (
  SELECT measure FROM measure_stats
  WHERE measure = 'Consolidado EE_Frio (Kw)'
     OR (zeros < n AND (n - nn) <= 0.5 * n)
),
daily AS (
  SELECT d.site_id, d.day, d.measure, d.value FROM raw_dense d JOIN kept_measures USING (measure)
)
"""

BUILD_DAILY_TABLE_SQL = "WITH " + DAILY_CTE + """
SELECT site_id, day, measure, value FROM daily
"""

SHEET_JOIN_COVERAGE_SQL = "WITH " + CLOSING_CTE + """
SELECT site_id, day, list_sort(list(DISTINCT sheet)) AS sheets,
       CAST(count(DISTINCT sheet) AS INTEGER) AS n_sheets
FROM closing GROUP BY site_id, day
"""

DATASET_SUMMARY_SQL = "WITH " + CLOSING_CTE + """
SELECT sheet, count(DISTINCT site_id) AS sites, count(DISTINCT (site_id, day)) AS site_days,
       min(day) AS first_day, max(day) AS last_day, count(DISTINCT measure) AS measures,
       count(*) FILTER (WHERE value IS NULL) AS null_values
FROM closing GROUP BY sheet
"""

MEASURE_ROLES_SQL = "WITH " + CLOSING_CTE + r"""
SELECT measure,
  measure = 'Consolidado EE_Frio (Kw)' AS is_target,
  contains(measure, 'Hl ') AND NOT contains(measure, 'Most') AS is_production,
  (contains(lower(measure), 'meta') OR contains(lower(measure), 'kpi')
   OR contains(lower(measure), 'objetivo'))
  AND (contains(lower(measure), 'frio') OR contains(lower(measure), 'ee')
       OR contains(lower(measure), 'planta')) AS is_goal,
  CASE WHEN NOT contains(measure, '(Kw)') THEN NULL
       WHEN contains(measure, 'Elaboracion') THEN 'Elaboracion'
       WHEN contains(measure, 'Envasado') THEN 'Envasado'
       WHEN contains(measure, 'Bodega') THEN 'Bodega'
       WHEN contains(measure, 'Cocina') THEN 'Cocina'
       WHEN contains(measure, 'Servicios') THEN 'Servicios' END AS area,
  contains(measure, 'Mycom 7') AS is_mycom7,
  contains(lower(measure), 'agua') AND contains(lower(measure), 'cond') AS is_agua_cond,
  contains(lower(measure), 'unnamed') AS is_unnamed
FROM (SELECT DISTINCT measure FROM closing)
"""
