"""Profiles of the daily table: the numbers behind the exploratory charts.

Each report is one or two aggregations over the long or wide daily table.
Where a report needs a few global numbers first (minimum, maximum, count,
standard deviation), they are fetched with one small aggregate and applied
as literals; fixed grids (histogram bins, density points) are generated with
``spark.range`` and are the only "small side" of a join.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions import names as N
from ..functions.calendar import day_of_week, month_start
from ..functions.stats import normal_density, normal_quantile, pearson
from ..functions.text import has_error_token, matching_error_tokens, measure_name
from ..operators.joins import join_dimension
from ..operators.linalg import vif_from_gram
from ..operators.moments import moment_matrices, pairwise_correlation
from ..operators.quantiles import fence_stats, global_positions
from ..sources.tables import Tables
from .clean import CLEAN_CTE, clean_daily
from .daily import DAILY_CTE, DailyTable, build_daily, closing_values
from .ingest import data_sheet_cells, distinct_cells

HIST_BINS = 30
SCATTER_BINS = 20
DENSITY_POINTS = 200
QQ_GRID = 1000
VIF_FLAG = 10.0
STRONG_R = 0.8


# ---------------------------------------------------------------- inputs

def _daily(spark: SparkSession, root: str) -> DailyTable:
    t = Tables(spark, root)
    return build_daily(closing_values(t.meter_cells, t.sheet_headers, t.workbooks))


def _clean_y(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned refrigeration totals of all sites: one column 'value'."""
    clean = clean_daily(_daily(spark, root))
    return clean.wide.select(N.col(N.TARGET).alias("value"))


# ---------------------------------------------------------------- column summaries

def numeric_ranges_of(long: DataFrame) -> DataFrame:
    v = F.col("value")
    return long.groupBy("measure").agg(
        F.count(v).alias("n"), F.min(v).alias("min"), F.max(v).alias("max"),
        F.avg(v).alias("mean"), F.stddev_samp(v).alias("sd"))


def numeric_ranges(spark: SparkSession, root: str) -> DataFrame:
    """Min, max, mean and sample sd of every daily measure, pooled over sites."""
    return numeric_ranges_of(_daily(spark, root).long)


def missing_report_of(long: DataFrame) -> DataFrame:
    """Nulls per measure (those with any) and a '*' grand total.

    The long table holds every site-day for every measure, so the row count
    of a measure is the number of site-days.
    """
    isnull = F.col("value").isNull()
    per = (long.groupBy("measure")
           .agg(F.count_if(isnull).alias("nulls"), F.count(F.lit(1)).alias("_rows"))
           .filter(F.col("nulls") > 0))
    total = long.agg(F.lit("*").alias("measure"), F.count_if(isnull).alias("nulls"),
                     F.count(F.lit(1)).alias("_rows"))
    return (per.unionByName(total)
            .select("measure", "nulls", (100.0 * F.col("nulls") / F.col("_rows")).alias("pct")))


def missing_report(spark: SparkSession, root: str) -> DataFrame:
    return missing_report_of(_daily(spark, root).long)


def top_missing_measures(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The k measures with the largest share of missing values."""
    rep = missing_report(spark, root).filter(F.col("measure") != "*")
    w = Window.orderBy(F.col("pct").desc(), F.col("measure").asc())
    return (rep.orderBy(F.col("pct").desc(), F.col("measure").asc()).limit(k)
            .withColumn("rank", F.row_number().over(w).cast("int"))
            .select("rank", "measure", "nulls", "pct"))


def missing_map(spark: SparkSession, root: str) -> DataFrame:
    """Null share per measure and calendar month."""
    long = _daily(spark, root).long
    return (long.groupBy("measure", month_start(F.col("day")).alias("month"))
            .agg(F.count(F.lit(1)).alias("site_days"),
                 F.avg(F.col("value").isNull().cast("double")).alias("null_share")))


def error_cell_counts(spark: SparkSession, root: str) -> DataFrame:
    """Cells holding each spreadsheet error token, per measure and token."""
    t = Tables(spark, root)
    cells = t.meter_cells.filter(has_error_token(F.col("raw")))
    cells = distinct_cells(data_sheet_cells(cells, t.sheet_headers))
    return (cells.select(measure_name(F.col("sheet"), F.col("metric")).alias("measure"),
                         F.explode(matching_error_tokens(F.col("raw"))).alias("token"))
            .filter(F.col("token").isNotNull())
            .groupBy("measure", "token").agg(F.count(F.lit(1)).alias("cells")))


# ---------------------------------------------------------------- outliers and box plots

def iqr_outlier_counts_of(long: DataFrame, approx: bool = False) -> DataFrame:
    stats = fence_stats(long, "value", ["measure"], approx=approx)
    return stats.select("measure", "n", "p25", "p75", "lower", "upper", "outliers")


def iqr_outlier_counts(spark: SparkSession, root: str) -> DataFrame:
    """Values outside the 1.5 IQR fences per daily measure (exact quartiles)."""
    return iqr_outlier_counts_of(_daily(spark, root).long)


def approx_iqr_outlier_counts(spark: SparkSession, root: str) -> DataFrame:
    """As iqr_outlier_counts, with quartiles from a bounded-memory sketch."""
    return iqr_outlier_counts_of(_daily(spark, root).long, approx=True)


def _seasonal_values(daily: DailyTable) -> DataFrame:
    raw = (daily.wide.select("day", N.col(N.TARGET).alias("value"))
           .filter(F.col("value").isNotNull()).withColumn("stage", F.lit("raw")))
    clean = (clean_daily(daily).wide.select("day", N.col(N.TARGET).alias("value"))
             .withColumn("stage", F.lit("clean")))
    both = raw.unionByName(clean)
    groupings = F.array(
        F.struct(F.lit("month").alias("grouping"), F.month("day").cast("int").alias("group_value")),
        F.struct(F.lit("weekday").alias("grouping"), day_of_week(F.col("day")).alias("group_value")))
    return both.select("stage", "value", F.inline(groupings))


def seasonal_box_stats_of(daily: DailyTable, approx: bool = False) -> DataFrame:
    stats = fence_stats(_seasonal_values(daily), "value", ["stage", "grouping", "group_value"],
                        approx=approx)
    return stats.select("stage", "grouping", "group_value", "n", "p25", "median", "p75",
                        "whisker_low", "whisker_high", "outliers")


def seasonal_box_stats(spark: SparkSession, root: str) -> DataFrame:
    """Box statistics of refrigeration energy by month and weekday, raw and clean."""
    return seasonal_box_stats_of(_daily(spark, root))


def approx_seasonal_box_stats(spark: SparkSession, root: str) -> DataFrame:
    return seasonal_box_stats_of(_daily(spark, root), approx=True)


def site_profile_report(spark: SparkSession, root: str) -> DataFrame:
    """Per site: coverage, missing days, range, spikes and IQR outliers of refrigeration."""
    t = Tables(spark, root)
    daily = _daily(spark, root)
    y = daily.wide.select("site_id", "day", N.col(N.TARGET).alias("value"))
    v = F.col("value")
    base = y.groupBy("site_id").agg(
        F.count(F.lit(1)).alias("site_days"),
        F.count_if(v.isNull()).alias("missing"),
        F.min("day").alias("first_day"), F.max("day").alias("last_day"),
        F.avg(v).alias("mean"), F.stddev_samp(v).alias("sd"),
        F.count_if(v >= N.IMPLAUSIBLE_LIMIT).alias("spikes"))
    fences = fence_stats(y, "value", ["site_id"]).select("site_id", "outliers")
    out = (base.join(fences, "site_id", "left")
           .withColumn("iqr_outliers", F.coalesce(F.col("outliers"), F.lit(0)).cast("long")))
    sites = t.sites.select("site_id", "site_code").dropDuplicates(["site_id"])
    return (join_dimension(out, sites, "site_id", "inner")
            .select("site_id", "site_code", "site_days", "missing", "first_day", "last_day",
                    "mean", "sd", "spikes", "iqr_outliers"))


# ---------------------------------------------------------------- correlation

def weekday_correlation(spark: SparkSession, root: str) -> DataFrame:
    """Per site: Pearson r between refrigeration energy and the weekday number."""
    y = (_daily(spark, root).wide
         .select("site_id", N.col(N.TARGET).alias("value"), day_of_week(F.col("day")).alias("wd"))
         .filter(F.col("value").isNotNull()))
    v, wd = F.col("value"), F.col("wd").cast("double")
    agg = y.groupBy("site_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.regr_sxy(v, wd).alias("sxy"), F.regr_sxx(v, wd).alias("sxx"),
        F.regr_syy(v, wd).alias("syy"))
    return agg.select("site_id", "n",
                      F.when(F.col("n") >= 2, pearson(F.col("sxy"), F.col("sxx"), F.col("syy")))
                      .alias("r"))


def correlation_matrix_of(daily: DailyTable) -> DataFrame:
    return pairwise_correlation(daily.wide, daily.measures)


def correlation_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Pearson r of every pair of daily measures on the site-days where both exist."""
    return correlation_matrix_of(_daily(spark, root))


def _target_correlations(daily: DailyTable) -> DataFrame:
    pairs = correlation_matrix_of(daily)
    with_y = pairs.filter(((F.col("a") == N.TARGET) | (F.col("b") == N.TARGET))
                          & F.col("r").isNotNull())
    return with_y.select(F.when(F.col("a") == N.TARGET, F.col("b")).otherwise(F.col("a"))
                         .alias("measure"), "r")


def top_correlations(spark: SparkSession, root: str, k: int = 15) -> DataFrame:
    """The k measures most correlated (in absolute value) with refrigeration energy."""
    corr = _target_correlations(_daily(spark, root))
    order = [F.abs(F.col("r")).desc(), F.col("measure").asc()]
    return (corr.orderBy(*order).limit(k)
            .withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
            .select("rank", "measure", "r"))


def approx_correlation_screen(spark: SparkSession, root: str, fraction: float = 0.2) -> DataFrame:
    """Correlation of measure pairs on a uniform sample of site-days, flagging strong pairs.

    A hash of site and day picks the sample, so the result doesn't depend on how
    the table is stored.
    """
    daily = _daily(spark, root)
    picked = F.pmod(F.xxhash64("site_id", "day"), F.lit(10_000)) < F.lit(round(fraction * 10_000))
    pairs = pairwise_correlation(daily.wide.filter(picked), daily.measures)
    return pairs.select("a", "b", "n", "r", F.lit(fraction).alias("sample_fraction"),
                        F.coalesce(F.abs(F.col("r")) >= STRONG_R, F.lit(False)).alias("strong"))


def variance_inflation(spark: SparkSession, root: str) -> DataFrame:
    """VIF of each complete cleaned measure, regressed on the others without intercept."""
    clean = clean_daily(_daily(spark, root))
    counts = clean.wide.agg(F.count(F.lit(1)).alias("__n"),
                            *[F.count(N.col(m)).alias(f"c{i}")
                              for i, m in enumerate(clean.measures)]).first()
    complete = [m for i, m in enumerate(clean.measures) if counts[f"c{i}"] == counts["__n"]]
    if not complete:
        return spark.createDataFrame([], "measure string, vif double, flagged boolean")
    _, _, gram, _ = moment_matrices(clean.wide, complete)
    vif = vif_from_gram(gram)
    rows = [(m, float(v), bool(v > VIF_FLAG)) for m, v in zip(complete, vif)]
    return spark.createDataFrame(rows, "measure string, vif double, flagged boolean")


# ---------------------------------------------------------------- distributions

def equal_width_bin(v: Column, lo: float, hi: float, bins: int) -> Column:
    """Bin number 1..bins of v on [lo, hi] with lower <= v < upper; the maximum goes last.

    The arithmetic guess is corrected against the bin edges as they are
    reported (lo + (b - 1) * width), so counts agree with the edges exactly.
    """
    if hi == lo:
        return F.lit(1)
    width = (hi - lo) / bins
    guess = F.least(F.greatest(F.floor((v - lo) / width) + 1, F.lit(1)), F.lit(bins))
    fixed = (F.when(v < F.lit(lo) + (guess - 1) * width, guess - 1)
             .when((v >= F.lit(lo) + guess * width) & (guess < bins), guess + 1)
             .otherwise(guess))
    return F.when(v >= hi, F.lit(bins)).otherwise(
        F.least(F.greatest(fixed, F.lit(1)), F.lit(bins))).cast("int")


def histogram_of(values: DataFrame, bins: int = HIST_BINS) -> DataFrame:
    spark = values.sparkSession
    v = F.col("value")
    s = values.filter(v.isNotNull()).agg(F.min(v).alias("lo"), F.max(v).alias("hi")).first()
    lo, hi = s["lo"], s["hi"]
    schema = "bin int, lower double, upper double, count long"
    if lo is None:
        return spark.createDataFrame([], schema)
    counts = (values.filter(v.isNotNull())
              .groupBy(equal_width_bin(v, lo, hi, bins).alias("bin"))
              .agg(F.count(F.lit(1)).alias("count")))
    if hi == lo:
        return counts.select("bin", F.lit(lo).alias("lower"), F.lit(hi).alias("upper"), "count")
    width = (hi - lo) / bins
    grid = spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
    return (grid.join(F.broadcast(counts), "bin", "left")
            .select("bin", (F.lit(lo) + (F.col("bin") - 1) * width).alias("lower"),
                    (F.lit(lo) + F.col("bin") * width).alias("upper"),
                    F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count")))


def value_histogram(spark: SparkSession, root: str) -> DataFrame:
    """30 equal-width bins of cleaned refrigeration energy, empty bins included."""
    return histogram_of(_clean_y(spark, root))


def _density_inputs(values: DataFrame):
    v = F.col("value")
    return values.filter(v.isNotNull()).agg(
        F.count(v).alias("n"), F.min(v).alias("lo"), F.max(v).alias("hi"),
        F.stddev_samp(v).alias("sd")).first()


def _density_grid(spark: SparkSession, lo: float, hi: float, points: int) -> DataFrame:
    step = (hi - lo) / (points - 1)
    return spark.range(points).select(F.col("id").cast("int").alias("point"),
                                      (F.lit(lo) + F.col("id") * step).alias("x"))


def kernel_density_of(values: DataFrame, points: int = DENSITY_POINTS) -> DataFrame:
    """Gaussian KDE with Scott's bandwidth sd * n^(-1/5) on a fixed grid.

    Each value contributes to every grid point: a fixed fan-out of
    ``points`` rows per value, partially aggregated per task before the
    shuffle of ``points`` sums.
    """
    spark = values.sparkSession
    s = _density_inputs(values)
    n, lo, hi, sd = s["n"], s["lo"], s["hi"], s["sd"]
    if not n:
        return spark.createDataFrame([], "point int, x double, density double")
    grid = _density_grid(spark, lo, hi, points)
    if sd is None or sd == 0 or n < 2:
        return grid.withColumn("density", F.lit(None).cast("double"))
    h = sd * n ** (-0.2)
    step = (hi - lo) / (points - 1)
    x = F.lit(lo) + F.col("point") * step
    contrib = (values.filter(F.col("value").isNotNull())
               .select("value", F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("point"))
               .groupBy("point")
               .agg(F.sum(normal_density((x - F.col("value")) / h)).alias("s")))
    return (grid.join(F.broadcast(contrib), "point", "left")
            .select("point", "x", (F.coalesce(F.col("s"), F.lit(0.0)) / (n * h)).alias("density")))


def approx_kernel_density_of(values: DataFrame, points: int = DENSITY_POINTS,
                             rel_error: float = 0.005) -> DataFrame:
    """KDE from linearly binned values, with error bounded relative to the peak.

    Values are spread over a fine grid by linear binning (each value splits
    its weight between the two nearest nodes), then the kernel runs over the
    nodes. Linear binning errs by at most (w^2 / 8) max|phi''| / h^3 per unit
    weight, and the peak density is at least 1 / (range + 10 h), which fixes
    the node spacing w for the requested bound.
    """
    spark = values.sparkSession
    s = _density_inputs(values)
    n, lo, hi, sd = s["n"], s["lo"], s["hi"], s["sd"]
    if not n:
        return spark.createDataFrame([], "point int, x double, density double")
    grid = _density_grid(spark, lo, hi, points)
    if sd is None or sd == 0 or n < 2:
        return grid.withColumn("density", F.lit(None).cast("double"))
    h = sd * n ** (-0.2)
    span = hi - lo
    phi2 = 1.0 / math.sqrt(2 * math.pi)
    w = h * math.sqrt(rel_error * 8.0 * h / (phi2 * (span + 10.0 * h)))
    nodes = max(1, int(math.ceil(span / w)))
    w = span / nodes
    pos = (F.col("value") - lo) / w
    k = F.least(F.floor(pos), F.lit(nodes - 1)).cast("long")
    frac = pos - k
    binned = (values.filter(F.col("value").isNotNull())
              .select(F.inline(F.array(F.struct(k.alias("node"), (1 - frac).alias("wt")),
                                       F.struct((k + 1).alias("node"), frac.alias("wt")))))
              .groupBy("node").agg(F.sum("wt").alias("wt")))
    step = (hi - lo) / (points - 1)
    x = F.lit(lo) + F.col("point") * step
    centre = F.lit(lo) + F.col("node") * w
    contrib = (binned.select("node", "wt", F.explode(F.sequence(F.lit(0), F.lit(points - 1)))
                             .alias("point"))
               .groupBy("point").agg(F.sum(F.col("wt") * normal_density((x - centre) / h)).alias("s")))
    return (grid.join(F.broadcast(contrib), "point", "left")
            .select("point", "x", (F.coalesce(F.col("s"), F.lit(0.0)) / (n * h)).alias("density")))


def kernel_density(spark: SparkSession, root: str) -> DataFrame:
    return kernel_density_of(_clean_y(spark, root))


def approx_kernel_density(spark: SparkSession, root: str) -> DataFrame:
    return approx_kernel_density_of(_clean_y(spark, root))


def qq_points_of(values: DataFrame) -> DataFrame:
    v = F.col("value")
    values = values.filter(v.isNotNull())
    s = values.agg(F.count(v).alias("n"), F.avg(v).alias("m"), F.stddev_samp(v).alias("sd")).first()
    n, m, sd = s["n"], s["m"], s["sd"]
    ranked = global_positions(values, "value")
    z = normal_quantile(F.col("i") / F.lit(float(n + 1)))
    return ranked.select(F.col("i").cast("long").alias("i"), "value", z.alias("z"),
                         (F.lit(m) + F.lit(sd) * z).alias("line"))


def qq_points(spark: SparkSession, root: str) -> DataFrame:
    """Normal QQ points of cleaned refrigeration energy, one per value."""
    return qq_points_of(_clean_y(spark, root))


def approx_qq_points_of(values: DataFrame, grid: int = QQ_GRID) -> DataFrame:
    v = F.col("value")
    probs = [k / (grid + 1) for k in range(1, grid + 1)]
    row = values.filter(v.isNotNull()).agg(
        F.avg(v).alias("m"), F.stddev_samp(v).alias("sd"),
        F.percentile_approx(v, probs, 20000).alias("q")).first()
    spark = values.sparkSession
    schema = "k int, p double, value double, z double, line double"
    if row["q"] is None:
        return spark.createDataFrame([], schema)
    m, sd = row["m"], row["sd"]
    qs = spark.createDataFrame([(k + 1, probs[k], float(row["q"][k])) for k in range(grid)],
                               "k int, p double, value double")
    z = normal_quantile(F.col("p"))
    return qs.select("k", "p", "value", z.alias("z"),
                     (F.lit(m) + F.lit(sd).cast("double") * z).alias("line"))


def approx_qq_points(spark: SparkSession, root: str) -> DataFrame:
    """QQ points on a fixed grid of 1000 probabilities from a quantile sketch."""
    return approx_qq_points_of(_clean_y(spark, root))


def scatter_bins_of(points: DataFrame, x: str, y: str, bins: int = SCATTER_BINS) -> DataFrame:
    """2-D equal-width bin counts of two columns over rows where both are present.

    The table behind a scatter chart at any size, e.g. residual against
    prediction for the holdout residuals.
    """
    pts = points.select(F.col(x).alias("x"), F.col(y).alias("y")).filter(
        F.col("x").isNotNull() & F.col("y").isNotNull())
    r = pts.agg(F.min("x"), F.max("x"), F.min("y"), F.max("y")).first()
    if r[0] is None:
        return pts.sparkSession.createDataFrame([], "x_bin int, y_bin int, count long")
    return (pts.groupBy(equal_width_bin(F.col("x"), r[0], r[1], bins).alias("x_bin"),
                        equal_width_bin(F.col("y"), r[2], r[3], bins).alias("y_bin"))
            .agg(F.count(F.lit(1)).alias("count")))


def scatter_bins(spark: SparkSession, root: str, bins: int = SCATTER_BINS) -> DataFrame:
    """2-D bin counts of refrigeration energy against its most correlated measure."""
    daily = _daily(spark, root)
    corr = _target_correlations(daily)
    best = corr.orderBy(F.abs(F.col("r")).desc(), F.col("measure").asc()).first()
    schema = "x_measure string, x_bin int, y_bin int, count long"
    if best is None:
        return spark.createDataFrame([], schema)
    xm = best["measure"]
    pts = daily.wide.select(N.col(xm).alias("x"), N.col(N.TARGET).alias("y"))
    return scatter_bins_of(pts, "x", "y", bins).select(F.lit(xm).alias("x_measure"), "x_bin",
                                                        "y_bin", "count")


def area_means_of(daily: DailyTable) -> DataFrame:
    """Means over all site-days, also of area totals that the daily table drops."""
    totals, wide = daily.area_totals, daily.undropped
    if not totals:
        return daily.wide.sparkSession.createDataFrame(
            [], "stage string, area string, mean double, rank int")
    y = N.col(N.TARGET) if N.TARGET in daily.measures else F.lit(None).cast("double")
    staged = wide.select(
        F.inline(F.array(F.struct(F.lit("raw").alias("stage"), F.lit(True).alias("keep")),
                         F.struct(F.lit("clean").alias("stage"),
                                  F.coalesce(y < N.IMPLAUSIBLE_LIMIT, F.lit(False)).alias("keep")))),
        *[N.col(c) for c in totals]).filter("keep")
    long = staged.unpivot(["stage"], [N.col(c) for c in totals], "total", "value")
    means = (long.groupBy("stage", "total").agg(F.avg("value").alias("mean"))
             .withColumn("area", F.regexp_replace("total", "_total$", "")))
    w = Window.partitionBy("stage").orderBy(F.col("mean").desc(), F.col("area").asc())
    return means.select("stage", "area", "mean", F.row_number().over(w).cast("int").alias("rank"))


def area_means(spark: SparkSession, root: str) -> DataFrame:
    """Mean daily energy of each plant area, raw and after removing implausible days."""
    return area_means_of(_daily(spark, root))


# DuckDB SQL stating the profiles; tests compare the jobs with them.
NUMERIC_RANGES_SQL = "WITH " + DAILY_CTE + """
SELECT measure, count(value) AS n, min(value) AS min, max(value) AS max, avg(value) AS mean,
       stddev_samp(value) AS sd
FROM daily GROUP BY measure
"""

MISSING_REPORT_SQL = "WITH " + DAILY_CTE + """
SELECT measure, count(*) FILTER (WHERE value IS NULL) AS nulls,
       100.0 * count(*) FILTER (WHERE value IS NULL) / count(*) AS pct
FROM daily GROUP BY measure HAVING count(*) FILTER (WHERE value IS NULL) > 0
UNION ALL
SELECT '*', count(*) FILTER (WHERE value IS NULL),
       100.0 * count(*) FILTER (WHERE value IS NULL) / count(*) FROM daily
"""

TOP_MISSING_MEASURES_SQL = "WITH " + DAILY_CTE + """,
rep AS (
  SELECT measure, count(*) FILTER (WHERE value IS NULL) AS nulls,
         100.0 * count(*) FILTER (WHERE value IS NULL) / count(*) AS pct
  FROM daily GROUP BY measure HAVING count(*) FILTER (WHERE value IS NULL) > 0
)
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY pct DESC, measure) AS INTEGER) AS rank,
         measure, nulls, pct FROM rep)
WHERE rank <= 10
"""

MISSING_MAP_SQL = "WITH " + DAILY_CTE + """
SELECT measure, date_trunc('month', day)::DATE AS month, count(*) AS site_days,
       avg(CASE WHEN value IS NULL THEN 1.0 ELSE 0.0 END) AS null_share
FROM daily GROUP BY measure, date_trunc('month', day)
"""

IQR_OUTLIER_COUNTS_SQL = "WITH " + DAILY_CTE + """,
q AS (
  SELECT measure, count(value) AS n, quantile_cont(value, 0.25) AS p25,
         quantile_cont(value, 0.75) AS p75
  FROM daily WHERE value IS NOT NULL GROUP BY measure
),
f AS (SELECT *, p25 - 1.5 * (p75 - p25) AS lower, p75 + 1.5 * (p75 - p25) AS upper FROM q)
SELECT f.measure, f.n, f.p25, f.p75, f.lower, f.upper,
       count(*) FILTER (WHERE d.value < f.lower OR d.value > f.upper) AS outliers
FROM f JOIN daily d ON d.measure = f.measure AND d.value IS NOT NULL
GROUP BY ALL
"""

SEASONAL_BOX_STATS_SQL = "WITH " + CLEAN_CTE + """,
vals AS (
  SELECT 'raw' AS stage, day, value FROM daily
  WHERE measure = 'Consolidado EE_Frio (Kw)' AND value IS NOT NULL
  UNION ALL
  SELECT 'clean', day, value FROM clean WHERE measure = 'Consolidado EE_Frio (Kw)'
),
grouped AS (
  SELECT stage, 'month' AS grouping, CAST(month(day) AS INTEGER) AS group_value, value FROM vals
  UNION ALL
  SELECT stage, 'weekday', CAST(isodow(day) - 1 AS INTEGER), value FROM vals
),
q AS (
  SELECT stage, grouping, group_value, count(*) AS n, quantile_cont(value, 0.25) AS p25,
         quantile_cont(value, 0.5) AS median, quantile_cont(value, 0.75) AS p75
  FROM grouped GROUP BY ALL
)
SELECT q.stage, q.grouping, q.group_value, q.n, q.p25, q.median, q.p75,
       min(g.value) FILTER (WHERE g.value >= q.p25 - 1.5 * (q.p75 - q.p25)) AS whisker_low,
       max(g.value) FILTER (WHERE g.value <= q.p75 + 1.5 * (q.p75 - q.p25)) AS whisker_high,
       count(*) FILTER (WHERE g.value < q.p25 - 1.5 * (q.p75 - q.p25)
                        OR g.value > q.p75 + 1.5 * (q.p75 - q.p25)) AS outliers
FROM q JOIN grouped g USING (stage, grouping, group_value)
GROUP BY q.stage, q.grouping, q.group_value, q.n, q.p25, q.median, q.p75
"""

WEEKDAY_CORRELATION_SQL = "WITH " + DAILY_CTE + """,
v AS (
  SELECT site_id, value AS y, CAST(isodow(day) - 1 AS DOUBLE) AS x FROM daily
  WHERE measure = 'Consolidado EE_Frio (Kw)' AND value IS NOT NULL
)
SELECT site_id, count(*) AS n,
       CASE WHEN count(*) >= 2 AND var_pop(x) > 0 AND var_pop(y) > 0 THEN corr(y, x) END AS r
FROM v GROUP BY site_id
"""

CORRELATION_MATRIX_SQL = "WITH " + DAILY_CTE + """,
pairs AS (
  SELECT a.measure AS a, b.measure AS b, a.value AS x, b.value AS y
  FROM daily a JOIN daily b ON a.site_id = b.site_id AND a.day = b.day AND a.measure < b.measure
  WHERE a.value IS NOT NULL AND b.value IS NOT NULL
),
stats AS (
  SELECT a, b, count(*) AS n, min(x) = max(x) OR min(y) = max(y) AS constant,
         corr(x, y) AS r FROM pairs GROUP BY a, b
),
names AS (SELECT DISTINCT measure FROM daily)
SELECT m1.measure AS a, m2.measure AS b, coalesce(s.n, 0) AS n,
       CASE WHEN s.n >= 2 AND NOT s.constant THEN s.r END AS r
FROM names m1 JOIN names m2 ON m1.measure < m2.measure
LEFT JOIN stats s ON s.a = m1.measure AND s.b = m2.measure
"""

TOP_CORRELATIONS_SQL = CORRELATION_MATRIX_SQL.replace("""
SELECT m1.measure AS a, m2.measure AS b, coalesce(s.n, 0) AS n,
       CASE WHEN s.n >= 2 AND NOT s.constant THEN s.r END AS r
FROM names m1 JOIN names m2 ON m1.measure < m2.measure
LEFT JOIN stats s ON s.a = m1.measure AND s.b = m2.measure
""", """,
with_y AS (
  SELECT CASE WHEN a = 'Consolidado EE_Frio (Kw)' THEN b ELSE a END AS measure, r
  FROM stats WHERE (a = 'Consolidado EE_Frio (Kw)' OR b = 'Consolidado EE_Frio (Kw)')
    AND n >= 2 AND NOT constant AND r IS NOT NULL
)
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY abs(r) DESC, measure) AS INTEGER) AS rank, measure, r
  FROM with_y)
WHERE rank <= 15
""")

SITE_PROFILE_REPORT_SQL = "WITH " + DAILY_CTE + """,
y AS (SELECT site_id, day, value FROM daily WHERE measure = 'Consolidado EE_Frio (Kw)'),
q AS (
  SELECT site_id, quantile_cont(value, 0.25) AS p25, quantile_cont(value, 0.75) AS p75
  FROM y WHERE value IS NOT NULL GROUP BY site_id
)
SELECT y.site_id, s.site_code, count(*) AS site_days,
       count(*) FILTER (WHERE y.value IS NULL) AS missing, min(y.day) AS first_day,
       max(y.day) AS last_day, avg(y.value) AS mean, stddev_samp(y.value) AS sd,
       count(*) FILTER (WHERE y.value >= 40000) AS spikes,
       count(*) FILTER (WHERE y.value < q.p25 - 1.5 * (q.p75 - q.p25)
                        OR y.value > q.p75 + 1.5 * (q.p75 - q.p25)) AS iqr_outliers
FROM y JOIN sites s USING (site_id) LEFT JOIN q USING (site_id)
GROUP BY y.site_id, s.site_code
"""

AREA_MEANS_SQL = "WITH " + DAILY_CTE + """,
y AS (SELECT site_id, day, value FROM raw_dense WHERE measure = 'Consolidado EE_Frio (Kw)'),
staged AS (
  SELECT 'raw' AS stage, t.measure, t.value FROM totals t
  UNION ALL
  SELECT 'clean', t.measure, t.value FROM totals t JOIN y USING (site_id, day)
  WHERE y.value < 40000
),
means AS (
  SELECT stage, regexp_replace(measure, '_total$', '') AS area, avg(value) AS mean
  FROM staged GROUP BY ALL
)
SELECT stage, area, mean,
       CAST(row_number() OVER (PARTITION BY stage ORDER BY mean DESC, area) AS INTEGER) AS rank
FROM means
"""

VALUE_HISTOGRAM_SQL = "WITH " + CLEAN_CTE + """,
v AS (SELECT value FROM clean WHERE measure = 'Consolidado EE_Frio (Kw)'),
r AS (SELECT min(value) AS lo, max(value) AS hi, (max(value) - min(value)) / 30 AS w FROM v),
bins AS (SELECT CAST(range + 1 AS INTEGER) AS bin FROM range(30))
SELECT b.bin, r.lo + (b.bin - 1) * r.w AS lower, r.lo + b.bin * r.w AS upper,
       (SELECT count(*) FROM v
        WHERE (v.value >= r.lo + (b.bin - 1) * r.w AND v.value < r.lo + b.bin * r.w)
           OR (b.bin = 30 AND v.value = r.hi)) AS count
FROM bins b, r
WHERE r.hi > r.lo
"""

KERNEL_DENSITY_SQL = "WITH " + CLEAN_CTE + """,
v AS (SELECT value FROM clean WHERE measure = 'Consolidado EE_Frio (Kw)'),
s AS (SELECT count(*) AS n, min(value) AS lo, max(value) AS hi, stddev_samp(value) AS sd,
             stddev_samp(value) * pow(count(*), -0.2) AS h FROM v),
grid AS (SELECT CAST(range AS INTEGER) AS point, s.lo + range * (s.hi - s.lo) / 199 AS x
         FROM range(200), s)
SELECT g.point, g.x,
       CASE WHEN s.sd > 0 AND s.n >= 2 THEN
         sum(exp(-0.5 * pow((g.x - v.value) / s.h, 2)) / sqrt(2 * pi())) / (s.n * s.h) END
         AS density
FROM grid g, s, v
GROUP BY g.point, g.x, s.sd, s.n, s.h
"""
