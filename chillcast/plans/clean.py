"""Cleaning the daily table for modelling.

1. Keep site-days whose refrigeration total is below the implausible limit
   (null and values at or above the limit go; negatives stay).
2. Drop measures null on more than 80% of the kept site-days, and
   blank-titled ('unnamed') measures. The target is never dropped.
3. Fill per site in day order: forward, then backward, then the measure's
   median over all kept site-days.

The fills are window functions partitioned by site; the drop decision and
the medians are single aggregates whose results (one number per measure)
are the only values that reach the driver.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions import names as N
from ..operators.quantiles import group_quantiles
from ..operators.windows import backward_fill, forward_fill, series_window
from ..session import materialize
from .daily import DAILY_CTE, DailyTable, daily_table, unpivot_daily

KEYS = ["site_id"]
log = logging.getLogger(__name__)


@dataclass
class KeptMeasures:
    """Which measures of a daily table are clean enough, over its plausible site-days."""

    rows: DataFrame                       # plausible site-days with the kept measures, not filled
    measures: list[str]
    dropped: list[tuple[str, str, int]]   # measure, rule, site-days without it
    observed: dict[str, int]              # site-days with each measure
    site_days: int
    removed_implausible: int


@dataclass
class CleanTable:
    wide: DataFrame
    measures: list[str]
    kept: KeptMeasures

    @property
    def long(self) -> DataFrame:
        return unpivot_daily(self.wide, self.measures)


def keep_measures(daily: DailyTable, limit: float = N.IMPLAUSIBLE_LIMIT,
                  max_missing: float = 0.8) -> KeptMeasures:
    """Drop implausible site-days, then sparse and blank-titled measures."""
    if N.TARGET not in daily.measures:
        raise ValueError(f"the daily table has no '{N.TARGET}' column to model")
    y = N.col(N.TARGET)
    stats = daily.wide.agg(
        F.count(F.lit(1)).alias("__all"),
        F.count_if(y < limit).alias("__n"),
        *[F.count_if((y < limit) & N.col(m).isNotNull()).alias(f"c{i}")
          for i, m in enumerate(daily.measures)]).first()
    n = stats["__n"]
    removed = stats["__all"] - n
    log.info("removed %d site-days at or above the %s limit or without a total", removed, limit)
    observed = {m: stats[f"c{i}"] for i, m in enumerate(daily.measures)}
    dropped = [(m, rule, n - seen) for m, seen in observed.items() if m != N.TARGET
               for rule, applies in (("missing", n - seen > max_missing * n),
                                     ("unnamed", N.is_unnamed(m))) if applies]
    gone = {m for m, _, _ in dropped}
    kept = [m for m in daily.measures if m not in gone]
    rows = daily.wide.filter(y < limit).select("site_id", "day", *[N.col(m) for m in kept])
    return KeptMeasures(rows, kept, dropped, observed, n, removed)


def clean_daily(daily: DailyTable, limit: float = N.IMPLAUSIBLE_LIMIT,
                max_missing: float = 0.8) -> CleanTable:
    found = keep_measures(daily, limit, max_missing)
    kept = found.measures
    table = backward_fill(forward_fill(found.rows, kept, KEYS), kept, KEYS)
    table = materialize(table)
    long = table.unpivot(["site_id", "day"], [N.col(m) for m in kept], "measure", "value")
    medians = {r["measure"]: r["q0"]
               for r in group_quantiles(long, "value", ["measure"], [0.5]).collect()}
    fills = {m: F.coalesce(N.col(m), F.lit(medians[m]).cast("double"))
             for m in kept if medians.get(m) is not None}
    if fills:
        table = table.withColumns(fills)
    return CleanTable(wide=table, measures=kept, kept=found)


def clean_table(spark: SparkSession, root: str) -> CleanTable:
    return clean_daily(daily_table(spark, root))


def clean_daily_measures(spark: SparkSession, root: str) -> DataFrame:
    """Long cleaned table: one row per kept site-day and kept measure."""
    return clean_table(spark, root).long


def daily_table_drop_report(spark: SparkSession, root: str) -> DataFrame:
    """Every measure that building or cleaning the daily table drops, with the rule that did it."""
    daily = daily_table(spark, root)
    clean = keep_measures(daily)
    rows = [(stage, rule, measure, table.site_days, without)
            for stage, table in (("build", daily), ("clean", clean))
            for measure, rule, without in table.dropped]
    return spark.createDataFrame(rows, "stage string, rule string, measure string, "
                                       "site_days bigint, null_days bigint")


def filled_values(kept: KeptMeasures) -> DataFrame:
    """Per site and measure: how many values were observed, and how the others are filled.

    The fills carry the day on which a value was observed, in the same order as ``clean_daily``:
    from an earlier day, else from a later one, else the median over all sites.
    """
    before, after = (series_window(KEYS, descending=back).rowsBetween(
        Window.unboundedPreceding, Window.currentRow) for back in (False, True))
    dated = kept.rows.select("site_id", "day", F.array(*(F.struct(
        F.lit(m).alias("measure"), N.col(m).isNotNull().alias("seen"),
        F.last(F.when(N.col(m).isNotNull(), F.col("day")), True).over(before).alias("earlier"),
        F.last(F.when(N.col(m).isNotNull(), F.col("day")), True).over(after).alias("later"),
        F.lit(kept.observed[m] > 0).alias("median")) for m in kept.measures)).alias("fills"))
    fill = dated.select("site_id", "day", F.explode("fills").alias("f")).select("site_id", "day", "f.*")
    carried = ~F.col("seen") & F.coalesce("earlier", "later").isNotNull()
    alone = ~F.col("seen") & ~carried
    return fill.groupBy("site_id", "measure").agg(
        F.count("*").alias("site_days"), F.count_if("seen").alias("observed"),
        F.count_if(carried & F.col("earlier").isNotNull()).alias("carried_forward"),
        F.count_if(carried & F.col("earlier").isNull()).alias("carried_back"),
        F.count_if(alone & F.col("median")).alias("from_median"),
        F.count_if(alone & ~F.col("median")).alias("still_null"),
        F.max(F.when(carried, F.abs(F.datediff("day", F.coalesce("earlier", "later"))))).alias(
            "max_age_days"))


def imputation_report(spark: SparkSession, root: str) -> DataFrame:
    """How much of the cleaned daily table was measured, and from how far the rest was carried."""
    return filled_values(keep_measures(daily_table(spark, root)))


# DuckDB SQL stating the cleaned table; tests compare the job with it.
CLEAN_CTE = DAILY_CTE + r""",
kept_days AS (
  SELECT site_id, day FROM daily
  WHERE measure = 'Consolidado EE_Frio (Kw)' AND value < 40000
),
clean_in AS (SELECT d.* FROM daily d JOIN kept_days USING (site_id, day)),
clean_stats AS (SELECT measure, count(*) AS n, count(value) AS nn FROM clean_in GROUP BY measure),
clean_measures AS (
  SELECT measure FROM clean_stats
  WHERE measure = 'Consolidado EE_Frio (Kw)'
     OR ((n - nn) <= 0.8 * n AND NOT contains(lower(measure), 'unnamed'))
),
filled_fwd AS (
  SELECT c.site_id, c.day, c.measure,
         coalesce(c.value, last_value(c.value IGNORE NULLS) OVER (
           PARTITION BY c.site_id, c.measure ORDER BY c.day
           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)) AS v1
  FROM clean_in c JOIN clean_measures USING (measure)
),
filled AS (
  SELECT site_id, day, measure,
         coalesce(v1, first_value(v1 IGNORE NULLS) OVER (
           PARTITION BY site_id, measure ORDER BY day
           ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)) AS v2
  FROM filled_fwd
),
medians AS (SELECT measure, quantile_cont(v2, 0.5) AS med FROM filled GROUP BY measure),
clean AS (
  SELECT f.site_id, f.day, f.measure, coalesce(f.v2, m.med) AS value
  FROM filled f JOIN medians m USING (measure)
)
"""

CLEAN_DAILY_MEASURES_SQL = "WITH " + CLEAN_CTE + """
SELECT site_id, day, measure, value FROM clean
"""
