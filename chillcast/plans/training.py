"""Feature selection, scaling, model fitting, comparison and publishing.

The model table is computed once per job and cut from its lineage
(checkpoint in the shared folder), because the fits below read it many
times. Linear fits need one moment pass each; tree ensembles iterate over a
persisted, assembled design.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import reduce

import numpy as np

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions import names as N
from ..operators import linalg
from ..operators.models import (LinearModel, centred_moments, fit_boosted, fit_forest, fit_lasso,
                                fit_ridge, forest_importances, regression_metrics)
from ..operators.scaler import RobustScaler, fit_robust_scaler
from ..session import materialize
from ..sources.complete import RunLog
from ..sources.store import ModelStore, store_path, stored
from ..sources.tables import Tables
from .clean import clean_daily
from .daily import DailyTable, daily_table
from .features import (FEATURES, MODEL_ROWS_CTE, MODEL_TABLE_COLUMNS, ModelTable, model_table,
                       model_table_from_clean)


KEYS = ["site_id", "day"]
CANDIDATES = ["Ridge", "Lasso", "RandomForest", "BoostedLeafwise", "BoostedDepthwise"]
ALPHA = 1.0
SELECT_K = 15


@dataclass
class Prepared:
    """A materialized model table with its fitted scaler."""

    table: ModelTable
    rows: DataFrame            # all splits, features and kept measures, materialized
    scaler: RobustScaler

    def design(self, *splits: str) -> DataFrame:
        """Scaled features of the given splits, keyed, with target and split."""
        part = self.rows.filter(F.col("split").isin(*splits))
        return self.scaler.transform(part, KEYS + ["target", "split"])


def prepare(spark: SparkSession, root: str, approx: bool = False) -> Prepared:
    mt = model_table(spark, root)
    rows = materialize(mt.table)
    scaler = fit_robust_scaler(rows.filter(F.col("split") == "train"), FEATURES, approx=approx)
    return Prepared(table=mt, rows=rows, scaler=scaler)


# ---------------------------------------------------------------- scaler and design

def fit_robust_scaler_query(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Robust scaler fitted on train rows, stored in the order of its features."""
    return stored(prepare(spark, root).scaler.to_frame(spark), "scaler", store).select(
        "feature", "center", "scale")


def approx_robust_scaler(spark: SparkSession, root: str) -> DataFrame:
    """Robust scaler from bounded-memory quantile sketches."""
    return prepare(spark, root, approx=True).scaler.to_frame(spark).select("feature", "center",
                                                                           "scale")


def scaled_long(prep: Prepared) -> DataFrame:
    design = prep.design("train", "test")
    feats = list(prep.scaler.features)
    return (design.unpivot(KEYS + ["split", "target"], [F.col(f) for f in feats], "feature",
                           "scaled")
            .select("site_id", "day", "split", "feature", "scaled", "target"))


def store_design(prep: Prepared, store: str) -> None:
    """Store the scaler and, each on its own, the scaled train and test sets, keyed by site and day."""
    stored(prep.scaler.to_frame(prep.rows.sparkSession), "scaler", store)
    for split in ("train", "test"):
        stored(prep.design(split), split, store)


def scale_model_table(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Scaled, keyed design of train and test rows, one row per row and feature."""
    prep = prepare(spark, root)
    store_design(prep, store_path(spark, store))
    return scaled_long(prep)


# ---------------------------------------------------------------- linear and tree fits

def coefficient_frame(spark: SparkSession, model: LinearModel) -> DataFrame:
    rows = [(f, float(c)) for f, c in zip(model.features, model.coefficients)]
    rows.append(("(intercept)", float(model.intercept)))
    return spark.createDataFrame(rows, "feature string, coefficient double")


def fit_ridge_query(spark: SparkSession, root: str) -> DataFrame:
    prep = prepare(spark, root)
    model = fit_ridge(prep.design("train"), list(prep.scaler.features), ALPHA)
    return coefficient_frame(spark, model)


def fit_lasso_query(spark: SparkSession, root: str) -> DataFrame:
    prep = prepare(spark, root)
    model = fit_lasso(prep.design("train"), list(prep.scaler.features), ALPHA)
    return coefficient_frame(spark, model)


def top_coefficients(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The k features with the largest absolute lasso coefficient."""
    prep = prepare(spark, root)
    model = fit_lasso(prep.design("train"), list(prep.scaler.features), ALPHA)
    ranked = sorted(zip(model.features, model.coefficients), key=lambda fc: (-abs(fc[1]), fc[0]))
    rows = [(r + 1, f, float(c)) for r, (f, c) in enumerate(ranked[:k])]
    return spark.createDataFrame(rows, "rank int, feature string, coefficient double")


def fit_candidate(prep: Prepared, name: str, splits: tuple[str, ...] = ("train",)):
    design = prep.design(*splits)
    feats = list(prep.scaler.features)
    if name == "Ridge":
        return fit_ridge(design, feats, ALPHA)
    if name == "Lasso":
        return fit_lasso(design, feats, ALPHA)
    if name not in ("RandomForest", "BoostedLeafwise", "BoostedDepthwise"):
        raise ValueError(f"unknown candidate {name}")
    design = design.persist()
    try:
        if name == "RandomForest":
            return fit_forest(design, feats)
        return fit_boosted(design, feats, "leafwise" if name == "BoostedLeafwise" else "depthwise")
    finally:
        design.unpersist()


def predictions(prep: Prepared, model, split: str = "test") -> DataFrame:
    return model.predict(prep.design(split), KEYS + ["target"])


def _tree_query(spark: SparkSession, root: str, name: str) -> DataFrame:
    prep = prepare(spark, root)
    return predictions(prep, fit_candidate(prep, name)).select("site_id", "day", "target",
                                                              "prediction")


def fit_random_forest(spark: SparkSession, root: str) -> DataFrame:
    return _tree_query(spark, root, "RandomForest")


def fit_boosted_leafwise(spark: SparkSession, root: str) -> DataFrame:
    return _tree_query(spark, root, "BoostedLeafwise")


def fit_boosted_depthwise(spark: SparkSession, root: str) -> DataFrame:
    return _tree_query(spark, root, "BoostedDepthwise")


# ---------------------------------------------------------------- comparison

@dataclass
class Comparison:
    prep: Prepared
    models: dict
    residuals: DataFrame       # model, site_id, day, target, prediction, residual
    metrics: DataFrame         # model, mae, rmse, r2, rank


def fit_candidates(prep: Prepared, candidates: list[str],
                   splits: tuple[str, ...] = ("train",)) -> dict:
    """Fit candidates concurrently: each fit submits its own Spark jobs, and the
    small jobs of one fit leave executor slots free for the others."""
    with ThreadPoolExecutor(max_workers=max(1, len(candidates))) as pool:
        futures = {name: pool.submit(fit_candidate, prep, name, splits) for name in candidates}
        return {name: f.result() for name, f in futures.items()}


def compare(prep: Prepared, candidates: list[str] = CANDIDATES) -> Comparison:
    models = fit_candidates(prep, candidates)
    scored = None
    for name, model in models.items():
        p = predictions(prep, model).withColumn("model", F.lit(name))
        scored = p if scored is None else scored.unionByName(p)
    scored = materialize(scored.withColumn("residual", F.col("target") - F.col("prediction")))
    metrics = regression_metrics(scored, ["model"])
    ranked = metrics.withColumn(
        "rank", F.row_number().over(Window.orderBy(F.col("mae").asc(), F.col("model").asc()))
        .cast("int"))
    return Comparison(prep, models, scored.select("model", "site_id", "day", "target",
                                                  "prediction", "residual"),
                      ranked.select("model", "mae", "rmse", "r2", "rank"))


RUN_LOG = ("run_id string, model string, params string, mae double, rmse double, r2 double, "
           "logged_at timestamp")


def open_store(spark: SparkSession, root: str, path: str | None = None) -> ModelStore:
    """The model store of the session, which begins with the registered versions."""
    t = Tables(spark, root)
    store = ModelStore(spark, store_path(spark, path))
    store.adopt(t.model_registry, t.model_terms)
    return store


def log_run(store: ModelStore, run_id: str, comp: Comparison) -> bool:
    """Add a comparison to the store's run log; a retried run is logged once."""
    now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    rows = [(run_id, r["model"], json.dumps(comp.models[r["model"]].params, sort_keys=True), r["mae"],
             r["rmse"], r["r2"], now) for r in comp.metrics.collect()]
    return RunLog(store.spark, f"{store.root}/runs").append(
        run_id, store.spark.createDataFrame(rows, RUN_LOG).coalesce(1))


def _metrics(row) -> dict:
    return {m: row[m] for m in ("mae", "rmse", "r2")}


def compare_models(spark: SparkSession, root: str, store: str | None = None,
                   run_id: str | None = None) -> DataFrame:
    """Five candidates scored on the test year and ranked by MAE.

    The run is logged under ``run_id``, and the winner published as the next version.
    """
    models = open_store(spark, root, store)
    comp = compare(prepare(spark, root))
    log_run(models, run_id or uuid.uuid4().hex, comp)
    best = comp.metrics.filter("rank = 1").first()
    models.save(models.next_versions(1)[0], comp.models[best["model"]], comp.prep.scaler,
                _metrics(best))
    return comp.metrics


def experiment_log(spark: SparkSession, root: str, run_ids: list[str], store: str | None = None
                   ) -> DataFrame:
    """Compares the candidates once for each run id not logged yet; returns the whole log."""
    models = open_store(spark, root, store)
    for run_id in run_ids:
        log = RunLog(spark, f"{models.root}/runs")
        if not log.has(run_id):
            log_run(models, run_id, compare(prepare(spark, root)))
    return log.read()


def holdout_residuals(spark: SparkSession, root: str) -> DataFrame:
    """Test-year residuals of every candidate fitted on train rows only."""
    return compare(prepare(spark, root)).residuals


def refit_winner(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Refit the winner on train plus test (scaler unchanged) and forecast unused days.

    The model is published with the metrics it had on the test year before the refit.
    """
    models = open_store(spark, root, store)
    prep = prepare(spark, root)
    best = compare(prep).metrics.filter(F.col("rank") == 1).first()
    model = fit_candidate(prep, best["model"], ("train", "test"))
    models.save(models.next_versions(1)[0], model, prep.scaler, _metrics(best))
    return predictions(prep, model, "unused").select("site_id", "day", "target", "prediction")


def publish_and_forecast(spark: SparkSession, root: str, store: str | None = None,
                         first_day: dt.date = dt.date(2023, 1, 1)) -> DataFrame:
    """Publish all five candidates, then forecast the day after every site-day with each of them.

    The best one gets the highest version, so that scoring picks it. Forecasts come from the saved
    models alone and are stored beside them, as the next version of ``candidate_forecasts``.
    """
    models = open_store(spark, root, store)
    comp = compare(prepare(spark, root))
    ranked = comp.metrics.orderBy(F.desc("rank")).collect()
    versions = dict(zip(models.next_versions(len(ranked)), ranked))
    for version, row in versions.items():
        models.save(version, comp.models[row["model"]], comp.prep.scaler, _metrics(row))
    rows = materialize(model_table_from_clean(comp.prep.table.clean, with_target=False).table.filter(
        F.col("day") >= F.lit(first_day)))
    scored = [models.load_model(version).predict(rows, KEYS).select(
        F.lit(row["model"]).alias("model"), F.lit(version).alias("version"), *KEYS,
        F.date_add("day", 1).alias("forecast_day"), "prediction") for version, row in versions.items()]
    return stored(reduce(DataFrame.unionByName, scored), "candidate_forecasts", models.root)


def train_final(spark: SparkSession, root: str, store_dir: str,
                version: str = "v1.0.0") -> DataFrame:
    """Fit the lasso on train rows, score the test year and publish ``version``."""
    store = ModelStore(spark, store_dir)
    if store.has_version(version):
        raise ValueError(f"model version {version} already exists")
    prep = prepare(spark, root)
    model = fit_candidate(prep, "Lasso")
    scored = predictions(prep, model)
    m = regression_metrics(scored.withColumn("model", F.lit("Lasso")), ["model"]).first()
    train_rows = prep.rows.filter(F.col("split") == "train").count()
    store.save(version, model, prep.scaler, _metrics(m))
    return spark.createDataFrame(
        [(version, "Lasso", m["mae"], m["rmse"], m["r2"], train_rows, m["n"])],
        "version string, model string, mae double, rmse double, r2 double, "
        "train_rows bigint, test_rows bigint")


def train_final_model(spark: SparkSession, root: str) -> DataFrame:
    """The shipped lasso, published as v1.0.0 in the session's model store."""
    return train_final(spark, root, store_path(spark))


# ---------------------------------------------------------------- feature selection

def selection_candidates(prep: Prepared) -> list[str]:
    """Model-table features plus kept measures other than the target, non-null on train."""
    base = [c for c in MODEL_TABLE_COLUMNS if c not in ("site_id", "day", "split", "y", "target")]
    measures = [m for m in prep.table.measures if m != N.TARGET]
    cands = base + [m for m in measures if m not in base]
    train = prep.rows.filter(F.col("split") == "train")
    counts = train.agg(*[F.count(N.col(c)).alias(f"c{k}") for k, c in enumerate(cands)]).first()
    return [c for k, c in enumerate(cands) if counts[f"c{k}"] > 0]


def forest_ranking(prep: Prepared, cands: list[str]) -> list[tuple[str, float, int]]:
    imp = forest_importances(prep.rows.filter(F.col("split") == "train"), cands, KEYS)
    order = sorted(zip(cands, imp), key=lambda fi: (-fi[1], fi[0]))
    return [(f, float(v), r + 1) for r, (f, v) in enumerate(order)]


def forest_importance_ranking(spark: SparkSession, root: str) -> DataFrame:
    """Candidates ranked by random-forest impurity importance on train rows."""
    prep = prepare(spark, root)
    ranking = forest_ranking(prep, selection_candidates(prep))
    return spark.createDataFrame(ranking, "feature string, importance double, rank int")


def eliminate(train: DataFrame, cands: list[str], label: str = "target",
              keep: int = SELECT_K) -> list[tuple[str, int | None, bool]]:
    """Drop the smallest absolute OLS coefficient (ties by name) until ``keep`` remain.

    One distributed moment pass over the training rows gives the centred
    X'X and X'y of all candidates; every round solves a sub-block of them
    (minimum-norm when singular), so the rows are read once.
    """
    n, _, _, cov, cross, _ = centred_moments(train, cands, label)
    alive = list(range(len(cands)))
    eliminated = {}
    rnd = 0
    while len(alive) > keep:
        rnd += 1
        idx = alive
        w = linalg.ols_min_norm(cov[np.ix_(idx, idx)], cross[idx])
        worst = min(range(len(idx)), key=lambda k: (abs(w[k]), cands[idx[k]]))
        eliminated[cands[idx[worst]]] = rnd
        alive = [i for k, i in enumerate(idx) if k != worst]
    return [(c, eliminated.get(c), c not in eliminated) for c in cands]


def recursive_elimination(prep: Prepared, cands: list[str], keep: int = SELECT_K):
    return eliminate(prep.rows.filter(F.col("split") == "train"), cands, "target", keep)


def recursive_feature_elimination(spark: SparkSession, root: str) -> DataFrame:
    prep = prepare(spark, root)
    rows = recursive_elimination(prep, selection_candidates(prep))
    return spark.createDataFrame(rows, "feature string, eliminated_round int, kept boolean")


def selected_features(prep: Prepared) -> list[tuple[int, str, bool, bool]]:
    cands = selection_candidates(prep)
    forest = {f for f, _, r in forest_ranking(prep, cands) if r <= SELECT_K}
    rfe = {f for f, _, kept in recursive_elimination(prep, cands) if kept}
    chosen = sorted((forest | rfe) - {N.TARGET})
    return [(k, f, f in forest, f in rfe) for k, f in enumerate(chosen)]


def select_features(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Union of the forest's top 15 and the elimination survivors, in name order.

    Their scaler is stored in that order, as the next version of ``selected_scaler``.
    """
    prep = prepare(spark, root)
    rows = selected_features(prep)
    scaler = fit_robust_scaler(prep.rows.filter("split = 'train'"), [f for _, f, _, _ in rows])
    stored(scaler.to_frame(spark), "selected_scaler", store)
    return spark.createDataFrame(
        rows, "position int, feature string, from_forest boolean, from_elimination boolean")


def train_selected_model(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Train the lasso on the selected features: one row per feature, with scaler and coefficient.

    The daily table is stored first and training reads what was stored. The model is published as
    the next version, with its ordered features, scaler and test-year metrics.
    """
    models = open_store(spark, root, store)
    wide = stored(daily_table(spark, root).wide, "daily_table", models.root)
    daily = DailyTable(wide, [c for c in wide.columns if c not in KEYS], [], wide.count())
    prepared = model_table_from_clean(clean_daily(daily))
    rows = materialize(prepared.table)
    train = rows.filter("split = 'train'")
    features = [f for _, f, _, _ in selected_features(Prepared(prepared, rows, RobustScaler((), (), ())))]
    prep = Prepared(prepared, rows, fit_robust_scaler(train, features))
    model = fit_lasso(prep.design("train"), features, ALPHA)
    measured = regression_metrics(predictions(prep, model).withColumn("model", F.lit("Lasso")), ["model"])
    version = models.next_versions(1)[0]
    models.save(version, model, prep.scaler, _metrics(measured.first()))
    saved, terms = models.load(version)
    return terms.select("position", "feature", "center", "scale", "coefficient",
                        F.lit(saved["intercept"]).alias("intercept"))


def prepare_dataset(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Run the preparation job and store everything modelling reads; returns the model table.

    Stored are the unscaled model table with its kept measures, the scaler fitted on train rows with
    its ordered features, the scaled train and test sets, and the manifest. Nothing is stored if a
    value is missing in train or test features.
    """
    from .audits import assert_complete, completeness_report, manifest_of
    prep = prepare(spark, root)
    assert_complete(completeness_report(prep.rows.filter(F.col("split").isin("train", "test"))))
    folder = store_path(spark, store)
    rows = stored(prep.rows, "model_table", folder)
    store_design(prep, folder)
    stored(manifest_of(rows.select(*MODEL_TABLE_COLUMNS)), "manifest", folder)
    return rows.select(*MODEL_TABLE_COLUMNS)


def _lasso_holdout(spark: SparkSession, root: str) -> DataFrame:
    prep = prepare(spark, root)
    model = fit_candidate(prep, "Lasso")
    return predictions(prep, model).withColumn("residual", F.col("target") - F.col("prediction"))


def lasso_residual_histogram(spark: SparkSession, root: str, bins: int = 30) -> DataFrame:
    """30 equal-width bins of the shipped lasso's test-year residuals (fitted on train only)."""
    from .profile import histogram_of
    return histogram_of(_lasso_holdout(spark, root).select(F.col("residual").alias("value")), bins)


def lasso_residual_scatter(spark: SparkSession, root: str, bins: int = 20) -> DataFrame:
    """2-D bin counts of the lasso's test-year residual against its prediction."""
    from .profile import scatter_bins_of
    return scatter_bins_of(_lasso_holdout(spark, root), "prediction", "residual", bins)


# DuckDB SQL stating the scaler and the scaled design; tests compare the jobs with it.
_FEATURE_LIST = ", ".join(f"'{f}'" for f in FEATURES)
SCALER_CTE = MODEL_ROWS_CTE + f""",
train_long AS (
  UNPIVOT (SELECT site_id, day, CAST(day_of_week AS DOUBLE) AS day_of_week,
                  CAST(month AS DOUBLE) AS month, CAST(is_weekend AS DOUBLE) AS is_weekend,
                  lag_1, lag_7, rolling_7, rolling_30, hl_total, ee_frio_por_hl,
                  meta_frio_promedio, eficiencia_frio, inter_resto_x_mycom7,
                  inter_agua_cond_x_frio
           FROM model_rows WHERE split = 'train')
  ON {_FEATURE_LIST.replace("'", "")} INTO NAME feature VALUE x
),
scaler AS (
  SELECT feature, quantile_cont(x, 0.5) AS center,
         CASE WHEN quantile_cont(x, 0.75) - quantile_cont(x, 0.25) = 0 THEN 1.0
              ELSE quantile_cont(x, 0.75) - quantile_cont(x, 0.25) END AS scale
  FROM train_long WHERE x IS NOT NULL GROUP BY feature
)
"""

FIT_ROBUST_SCALER_SQL = "WITH " + SCALER_CTE + """
SELECT feature, center, scale FROM scaler
"""

SCALE_MODEL_TABLE_SQL = "WITH " + SCALER_CTE + f""",
design_long AS (
  UNPIVOT (SELECT site_id, day, split, target, CAST(day_of_week AS DOUBLE) AS day_of_week,
                  CAST(month AS DOUBLE) AS month, CAST(is_weekend AS DOUBLE) AS is_weekend,
                  lag_1, lag_7, rolling_7, rolling_30, hl_total, ee_frio_por_hl,
                  meta_frio_promedio, eficiencia_frio, inter_resto_x_mycom7,
                  inter_agua_cond_x_frio
           FROM model_rows WHERE split IN ('train', 'test'))
  ON {_FEATURE_LIST.replace("'", "")} INTO NAME feature VALUE x
)
SELECT d.site_id, d.day, d.split, d.feature, (d.x - s.center) / s.scale AS scaled, d.target
FROM design_long d JOIN scaler s USING (feature)
"""
