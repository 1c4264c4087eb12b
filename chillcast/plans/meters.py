"""What the meters say within a day, and when they say nothing.

``hourly_consumption`` turns the counters, which add up from midnight, into
energy used between readings. ``meter_outages`` lists the days on which a meter
has no total, as stretches between the days that do, so no row is made for a
day that is missing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.text import measure_name
from ..operators.joins import join_dimension
from ..sources.tables import Tables
from .ingest import READINGS_CTE, closing_readings, readings

#: A time of day before 23:00, alone or after a date: hour, minute, seconds if there are any.
TIME = r"^(?:\d{4}-\d{2}-\d{2} )?([01]\d|2[0-2]):([0-5]\d)(?::([0-5]\d))?$"
SERIES = ["site_id", "day", "measure"]


def hourly_readings(meter_cells: DataFrame, sheet_headers: DataFrame, workbooks: DataFrame
                    ) -> DataFrame:
    """(site_id, day, measure, hour, reading): the last reading of each hour of energy counters.

    A day's readings come from one file, the one with the greatest name of those with a closing
    row. That row is the reading of hour 23.
    """
    cells = readings(meter_cells.where(F.lower("metric").contains("kw")), sheet_headers).where(
        "day is not null and number is not null")
    cells = join_dimension(cells, workbooks.select("file_id", "file_name"), "file_id").withColumns({
        "measure": measure_name(F.col("sheet"), F.col("metric")), "hora": F.trim("hora")})
    file = F.struct("file_name", "file_id")
    parts = [F.regexp_extract("hora", TIME, k) for k in (1, 2, 3)]
    hour = F.when(F.col("is_closing"), 23).when(parts[0] != "", parts[0].cast("int"))
    time = F.when(F.col("is_closing"), "").otherwise(F.concat(parts[1], F.when(
        parts[2] == "", "00").otherwise(parts[2])))
    chosen = F.max(F.when(F.col("is_closing"), file)).over(Window.partitionBy(*SERIES))
    return cells.withColumns({"hour": hour, "time": time, "file": file, "chosen": chosen}).where(
        "file = chosen and hour is not null").groupBy(*SERIES, "hour").agg(
        F.max_by("number", F.struct("time", "row_no")).alias("reading"))


def hourly_consumption(spark: SparkSession, root: str) -> DataFrame:
    """Energy used since the day's reading before, for every hour with a reading."""
    t = Tables(spark, root)
    earlier = Window.partitionBy(*SERIES).orderBy("hour")
    return hourly_readings(t.meter_cells, t.sheet_headers, t.workbooks).select(
        *SERIES, "hour", "reading",
        (F.col("reading") - F.coalesce(F.lag("reading").over(earlier), F.lit(0.0))).alias("consumption"),
        (F.col("hour") - F.coalesce(F.lag("hour").over(earlier), F.lit(-1))).alias("span_hours"))


def outages(closing: DataFrame) -> DataFrame:
    """Stretches of days without a number, from each meter's first good day to its site's last day.

    ``closing``: site_id, day, measure and number of all closing cells.
    """
    ends = closing.groupBy("site_id").agg(F.max("day").alias("end"))
    good = closing.where("number is not null").select("site_id", "measure", "day").distinct()
    following = F.lead("day").over(Window.partitionBy("site_id", "measure").orderBy("day"))
    gaps = join_dimension(good.withColumn("next", following), ends, "site_id").select(
        "site_id", "measure", F.date_add("day", 1).alias("first_day"),
        F.coalesce(F.date_sub("next", 1), "end").alias("last_day"),
        F.col("next").isNull().alias("ongoing"))
    return gaps.where("first_day <= last_day").select(
        "site_id", "measure", "first_day", "last_day",
        (F.datediff("last_day", "first_day") + 1).alias("days"), "ongoing")


def meter_outages(spark: SparkSession, root: str) -> DataFrame:
    """Every stretch of days on which a meter gave no daily total."""
    t = Tables(spark, root)
    return outages(closing_readings(t.meter_cells, t.sheet_headers).select(
        "site_id", "day", measure_name(F.col("sheet"), F.col("metric")).alias("measure"), "number"))


# DuckDB SQL stating both reports; tests compare the jobs with it.
HOURLY_CONSUMPTION_SQL = "WITH " + READINGS_CTE + r""",
energy AS (
  SELECT r.*, w.file_name, sheet || '_' || metric AS measure, trim(hora) AS clock
  FROM readings r JOIN workbooks w USING (file_id)
  WHERE day IS NOT NULL AND number IS NOT NULL AND contains(lower(metric), 'kw')
),
files AS (
  SELECT r.site_id, day, measure, arg_max(file_id, (file_name, file_id)) AS file_id
  FROM energy r WHERE is_closing GROUP BY ALL
),
timed AS (
  SELECT site_id, day, measure, row_no, number, is_closing, CASE WHEN is_closing THEN 23
    ELSE CAST(left(regexp_extract(clock, '([0-9:]+)$', 1), 2) AS INTEGER) END AS hour,
    CASE WHEN is_closing THEN '' ELSE rpad(regexp_extract(clock, '([0-9:]+)$', 1), 8, ':00') END AS time
  FROM energy JOIN files USING (site_id, day, measure, file_id)
  WHERE is_closing OR regexp_full_match(
    clock, '([0-9]{4}-[0-9]{2}-[0-9]{2} )?([01][0-9]|2[0-2]):[0-5][0-9](:[0-5][0-9])?')
),
hours AS (
  SELECT site_id, day, measure, hour, arg_max(number, (time, row_no)) AS reading
  FROM timed GROUP BY ALL
)
SELECT site_id, day, measure, hour, reading, reading - coalesce(lag(reading) OVER w, 0) AS consumption,
       hour - coalesce(lag(hour) OVER w, -1) AS span_hours
FROM hours WINDOW w AS (PARTITION BY site_id, day, measure ORDER BY hour)
"""

METER_OUTAGES_SQL = "WITH " + READINGS_CTE + """,
totals AS (SELECT *, sheet || '_' || metric AS measure FROM readings WHERE is_closing),
spans AS (
  SELECT site_id, measure, min(t.day) FILTER (WHERE number IS NOT NULL) AS start, any_value(e.ends) AS ends
  FROM totals t JOIN (SELECT site_id, max(day) AS ends FROM totals GROUP BY site_id) e USING (site_id)
  GROUP BY ALL
),
calendar AS (
  SELECT site_id, measure, ends, CAST(unnest(generate_series(start, ends, INTERVAL 1 DAY)) AS DATE) AS day
  FROM spans WHERE start IS NOT NULL
),
bad AS (
  SELECT c.*, day - CAST(row_number() OVER (PARTITION BY site_id, measure ORDER BY day) AS INTEGER) AS run
  FROM calendar c ANTI JOIN (SELECT site_id, measure, day FROM totals WHERE number IS NOT NULL) g
  USING (site_id, measure, day)
)
SELECT site_id, measure, min(day) AS first_day, max(day) AS last_day,
       CAST(count(*) AS INTEGER) AS days, max(day) = any_value(ends) AS ongoing
FROM bad GROUP BY site_id, measure, run
"""
