"""The next-day refrigeration model table.

From the cleaned daily table, per site in day order (gaps are not filled, so
lags and means count rows): calendar features, lags 1 and 7, trailing means
of 7 and 30 rows, production total and ratios, goal mean and efficiency,
interactions, and the label, the next row's refrigeration total. Rows
without full history or label are dropped and the rest split by date.

All window features share one window specification, so the whole table is
built with one sort per site partition.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import names as N
from ..functions.calendar import day_of_week, is_weekend, month_start
from ..operators.joins import join_dimension
from ..operators.windows import lag_expr, lead_expr, rolling_mean_expr
from ..sources.tables import Tables
from .clean import CLEAN_CTE, CleanTable, clean_table

KEYS = ["site_id"]
EPS = 1e-6
TRAIN_THROUGH = dt.date(2022, 12, 31)
TEST_YEAR = 2023

FEATURES = ["day_of_week", "month", "is_weekend", "lag_1", "lag_7", "rolling_7", "rolling_30",
            "hl_total", "ee_frio_por_hl", "meta_frio_promedio", "eficiencia_frio",
            "inter_resto_x_mycom7", "inter_agua_cond_x_frio"]

MODEL_TABLE_COLUMNS = ["site_id", "day", "y", *FEATURES, "target", "split"]

REQUIRED = ["lag_1", "lag_7", "rolling_7", "rolling_30"]


@dataclass
class ModelTable:
    """Model rows (all splits) with the kept measures alongside the features."""

    table: DataFrame
    measures: list[str]
    clean: CleanTable | None = field(default=None, repr=False)

    @property
    def model_table(self) -> DataFrame:
        return self.table.select(*MODEL_TABLE_COLUMNS)

    def split(self, *names: str) -> DataFrame:
        return self.table.filter(F.col("split").isin(*names))


def _sum_non_null(cols: list[str]):
    acc = F.lit(0.0)
    for c in cols:
        acc = acc + F.coalesce(N.col(c), F.lit(0.0))
    return acc


def split_expr(day, train_through: dt.date = TRAIN_THROUGH, test_year: int = TEST_YEAR):
    return (F.when(day <= F.lit(train_through), F.lit("train"))
            .when(F.year(day) == test_year, F.lit("test"))
            .otherwise(F.lit("unused")))


def add_features(clean_wide: DataFrame, measures: list[str], with_target: bool = True,
                 train_through: dt.date = TRAIN_THROUGH, test_year: int = TEST_YEAR) -> DataFrame:
    """Add model features (and the label) to a cleaned wide daily table."""
    y = N.col(N.TARGET)
    production = [m for m in measures if N.is_production(m)]
    goals = [m for m in measures if N.is_goal(m)]
    mycom = sorted(m for m in measures if N.is_mycom7(m))
    agua = sorted(m for m in measures if N.is_agua_cond(m))
    hl_total = _sum_non_null(production)
    if goals:
        non_null = sum((N.col(g).isNotNull().cast("int") for g in goals), F.lit(0))
        meta = F.try_divide(_sum_non_null(goals), non_null.cast("double"))
    else:
        meta = F.lit(None).cast("double")
    null = F.lit(None).cast("double")
    exprs = {
        "y": y,
        "day_of_week": day_of_week(F.col("day")),
        "month": F.month("day").cast("int"),
        "is_weekend": is_weekend(F.col("day")),
        "lag_1": lag_expr(y, 1, KEYS),
        "lag_7": lag_expr(y, 7, KEYS),
        "rolling_7": rolling_mean_expr(y, 7, KEYS),
        "rolling_30": rolling_mean_expr(y, 30, KEYS),
        "hl_total": hl_total,
        "meta_frio_promedio": meta,
        "inter_resto_x_mycom7": (N.col(N.RESTO_SERV) * N.col(mycom[0])
                                 if N.RESTO_SERV in measures and mycom else null),
        "inter_agua_cond_x_frio": N.col(agua[0]) * y if agua else null,
        "split": split_expr(F.col("day"), train_through, test_year),
    }
    if with_target:
        exprs["target"] = lead_expr(y, 1, KEYS)
    out = clean_wide.withColumns(exprs)
    out = out.withColumns({
        "ee_frio_por_hl": F.col("y") / (F.col("hl_total") + EPS),
        "eficiencia_frio": (F.col("meta_frio_promedio") / (F.col("y") + EPS) if goals
                            else F.col("y") / (F.col("hl_total") + EPS)),
    })
    required = REQUIRED + (["target"] if with_target else [])
    return out.na.drop(subset=required)


def model_table_from_clean(clean: CleanTable, with_target: bool = True) -> ModelTable:
    table = add_features(clean.wide, clean.measures, with_target=with_target)
    return ModelTable(table=table, measures=clean.measures, clean=clean)


def model_table(spark: SparkSession, root: str, with_target: bool = True) -> ModelTable:
    return model_table_from_clean(clean_table(spark, root), with_target)


def prepare_model_table(spark: SparkSession, root: str) -> DataFrame:
    """Model rows of every split: features, label and split name."""
    return model_table(spark, root).model_table


def monthly_energy_intensity(spark: SparkSession, root: str) -> DataFrame:
    """Monthly refrigeration energy, production and kW per hectolitre per site."""
    t = Tables(spark, root)
    rows = model_table(spark, root).model_table
    monthly = (rows.groupBy("site_id", month_start(F.col("day")).alias("month"))
               .agg(F.count(F.lit(1)).alias("days"),
                    F.sum("y").alias("frio_kw"),
                    F.sum("hl_total").alias("hl"))
               .withColumn("kw_per_hl", F.when(F.col("hl") != 0, F.col("frio_kw") / F.col("hl"))))
    kinds = t.sites.select("site_id", "kind")
    return (join_dimension(monthly, kinds, "site_id", "left")
            .select("site_id", "kind", "month", "days", "frio_kw", "hl", "kw_per_hl"))


def split_boundary_leakage(spark: SparkSession, root: str) -> DataFrame:
    """Per site: training rows whose label comes from a later split."""
    rows = model_table(spark, root).model_table.select("site_id", "day", "split")
    rows = rows.withColumns({"next_split": lead_expr(F.col("split"), 1, KEYS),
                             "next_day": lead_expr(F.col("day"), 1, KEYS)})
    train = F.col("split") == "train"
    per_site = (rows.groupBy("site_id").agg(
        F.count_if(train).alias("train_rows"),
        F.count_if(train & F.col("next_split").isNotNull()
                   & (F.col("next_split") != "train")).alias("leaking_rows"),
        F.max(F.when(train, F.col("day"))).alias("last_train_day"),
        F.max_by(F.col("next_day"), F.when(train, F.col("day"))).alias("label_day")))
    return per_site.filter(F.col("train_rows") > 0)


# DuckDB SQL stating the model table; tests compare the job with it.
MODEL_ROWS_CTE = CLEAN_CTE + r""",
roles AS (
  SELECT measure,
    contains(measure, 'Hl ') AND NOT contains(measure, 'Most') AS is_production,
    (contains(lower(measure), 'meta') OR contains(lower(measure), 'kpi')
     OR contains(lower(measure), 'objetivo'))
    AND (contains(lower(measure), 'frio') OR contains(lower(measure), 'ee')
         OR contains(lower(measure), 'planta')) AS is_goal
  FROM clean_measures
),
picks AS (
  SELECT (SELECT count(*) FROM roles WHERE is_goal) > 0 AS has_goals,
         (SELECT min(measure) FROM clean_measures WHERE contains(measure, 'Mycom 7')) AS mycom,
         (SELECT min(measure) FROM clean_measures
          WHERE contains(lower(measure), 'agua') AND contains(lower(measure), 'cond')) AS agua
),
per_day AS (
  SELECT c.site_id, c.day,
    max(c.value) FILTER (WHERE c.measure = 'Consolidado EE_Frio (Kw)') AS y,
    coalesce(sum(c.value) FILTER (WHERE r.is_production), 0.0) AS hl_total,
    avg(c.value) FILTER (WHERE r.is_goal) AS meta_frio_promedio,
    max(c.value) FILTER (WHERE c.measure = 'Consolidado EE_Resto Serv (Kw)') AS resto,
    max(c.value) FILTER (WHERE c.measure = (SELECT mycom FROM picks)) AS mycom_v,
    max(c.value) FILTER (WHERE c.measure = (SELECT agua FROM picks)) AS agua_v
  FROM clean c JOIN roles r USING (measure)
  GROUP BY c.site_id, c.day
),
featured AS (
  SELECT site_id, day, y,
    CAST(isodow(day) - 1 AS INTEGER) AS day_of_week,
    CAST(month(day) AS INTEGER) AS month,
    CAST(isodow(day) >= 6 AS INTEGER) AS is_weekend,
    lag(y, 1) OVER w AS lag_1,
    lag(y, 7) OVER w AS lag_7,
    CASE WHEN count(y) OVER (w ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) = 7
         THEN avg(y) OVER (w ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) END AS rolling_7,
    CASE WHEN count(y) OVER (w ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) = 30
         THEN avg(y) OVER (w ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) END AS rolling_30,
    hl_total,
    y / (hl_total + 1e-6) AS ee_frio_por_hl,
    CASE WHEN (SELECT has_goals FROM picks) THEN meta_frio_promedio END AS meta_frio_promedio,
    CASE WHEN (SELECT has_goals FROM picks) THEN meta_frio_promedio / (y + 1e-6)
         ELSE y / (hl_total + 1e-6) END AS eficiencia_frio,
    resto * mycom_v AS inter_resto_x_mycom7,
    agua_v * y AS inter_agua_cond_x_frio,
    lead(y, 1) OVER w AS target,
    CASE WHEN day <= DATE '2022-12-31' THEN 'train'
         WHEN year(day) = 2023 THEN 'test' ELSE 'unused' END AS split
  FROM per_day
  WINDOW w AS (PARTITION BY site_id ORDER BY day)
),
model_rows AS (
  SELECT * FROM featured
  WHERE lag_1 IS NOT NULL AND lag_7 IS NOT NULL AND rolling_7 IS NOT NULL
    AND rolling_30 IS NOT NULL AND target IS NOT NULL
)
"""

PREPARE_MODEL_TABLE_SQL = "WITH " + MODEL_ROWS_CTE + """
SELECT site_id, day, y, day_of_week, month, is_weekend, lag_1, lag_7, rolling_7, rolling_30,
       hl_total, ee_frio_por_hl, meta_frio_promedio, eficiencia_frio, inter_resto_x_mycom7,
       inter_agua_cond_x_frio, target, split
FROM model_rows
"""

MONTHLY_ENERGY_INTENSITY_SQL = "WITH " + MODEL_ROWS_CTE + """
SELECT m.site_id, s.kind, date_trunc('month', m.day)::DATE AS month, count(*) AS days,
       sum(m.y) AS frio_kw, sum(m.hl_total) AS hl,
       CASE WHEN sum(m.hl_total) <> 0 THEN sum(m.y) / sum(m.hl_total) END AS kw_per_hl
FROM model_rows m LEFT JOIN sites s USING (site_id)
GROUP BY m.site_id, s.kind, date_trunc('month', m.day)
"""

SPLIT_BOUNDARY_LEAKAGE_SQL = "WITH " + MODEL_ROWS_CTE + """,
nexts AS (
  SELECT site_id, day, split,
         lead(split) OVER (PARTITION BY site_id ORDER BY day) AS next_split,
         lead(day) OVER (PARTITION BY site_id ORDER BY day) AS next_day
  FROM model_rows
)
SELECT site_id,
       count(*) FILTER (WHERE split = 'train') AS train_rows,
       count(*) FILTER (WHERE split = 'train' AND next_split IS NOT NULL
                        AND next_split <> 'train') AS leaking_rows,
       max(day) FILTER (WHERE split = 'train') AS last_train_day,
       arg_max(next_day, day) FILTER (WHERE split = 'train') AS label_day
FROM nexts GROUP BY site_id
HAVING count(*) FILTER (WHERE split = 'train') > 0
"""
