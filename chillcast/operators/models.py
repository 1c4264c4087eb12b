"""Forecasting models over a keyed design DataFrame.

Linear models (ridge, lasso, least squares) are fitted from the centred
moment matrix of the design, which one distributed pass computes; the solve
is p x p on the driver and prediction is a plain column expression, so
scoring stays in generated code. Tree ensembles use MLlib, which grows trees
with distributed histogram aggregation.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from math import ceil

import numpy as np
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressor, RandomForestRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.names import col as qcol
from ..session import materialize
from . import linalg
from .moments import moment_matrices
from .partitions import ROWS_PER_TASK

LABEL = "target"


@dataclass
class LinearModel:
    name: str
    features: list[str]
    coefficients: list[float]
    intercept: float
    params: dict = field(default_factory=dict)

    def prediction(self, cols: dict[str, Column] | None = None) -> Column:
        cols = cols or {}
        acc = F.lit(self.intercept)
        for f, c in zip(self.features, self.coefficients):
            acc = acc + F.lit(c) * cols.get(f, qcol(f))
        return acc

    def predict(self, df: DataFrame, keep: list[str]) -> DataFrame:
        return df.select(*[qcol(c) for c in keep], self.prediction().alias("prediction"))


def centred_moments(design: DataFrame, features: list[str], label: str = LABEL):
    """n, means, centred X'X, X'y and y'y of complete design rows."""
    cols = features + [label]
    means_row = design.agg(*[F.avg(qcol(c)).alias(f"m{k}") for k, c in enumerate(cols)],
                           F.count(F.lit(1)).alias("n")).first()
    shift = np.array([means_row[f"m{k}"] or 0.0 for k in range(len(cols))], dtype=float)
    counts, sums, cross, _ = moment_matrices(design, cols, shift)
    n = counts[0, 0] if len(cols) else 0.0
    # Exact centring: subtract the residual mean of the shifted values.
    mean_z = np.diag(sums) / n
    cov = cross - n * np.outer(mean_z, mean_z)
    means = shift + mean_z
    p = len(features)
    return n, means[:p], means[p], cov[:p, :p], cov[:p, p], cov[p, p]


def fit_ridge(design: DataFrame, features: list[str], alpha: float = 1.0) -> LinearModel:
    """Minimise sum (y - x.w - b)^2 + alpha |w|^2; b is not penalised."""
    n, xm, ym, cov, cross, _ = centred_moments(design, features)
    w = linalg.ridge(cov, cross, alpha)
    return LinearModel("Ridge", features, [float(v) for v in w], float(ym - xm @ w),
                       {"alpha": alpha})


def fit_lasso(design: DataFrame, features: list[str], alpha: float = 1.0) -> LinearModel:
    """Minimise (1/2n) sum (y - x.w - b)^2 + alpha |w|_1; b is not penalised."""
    n, xm, ym, cov, cross, _ = centred_moments(design, features)
    w = linalg.lasso(cov, cross, n, alpha)
    return LinearModel("Lasso", features, [float(v) for v in w], float(ym - xm @ w),
                       {"alpha": alpha})


def _assembled(df: DataFrame, features: list[str]) -> DataFrame:
    """Positional aliases (names may hold dots) assembled into one vector column."""
    tmp = [f"f{k}" for k in range(len(features))]
    renamed = df.select("*", *[qcol(f).alias(t) for f, t in zip(features, tmp)])
    return VectorAssembler(inputCols=tmp, outputCol="features_vec").transform(renamed)


@dataclass
class TreeModel:
    name: str
    features: list[str]
    fitted: object
    params: dict = field(default_factory=dict)

    def predict(self, df: DataFrame, keep: list[str]) -> DataFrame:
        scored = self.fitted.transform(_assembled(df, self.features))
        return scored.select(*[qcol(c) for c in keep], F.col("prediction").cast("double"))

    def importances(self) -> list[float]:
        return [float(v) for v in self.fitted.featureImportances.toArray()]


# Cached node ids save walking the trees in each pass over the data. Every task
# holds the statistics of a batch of nodes (maxMemoryInMB) and as much again to merge them.
FOREST = {"numTrees": 300, "maxDepth": 10, "featureSubsetStrategy": "all", "bootstrap": True,
          "subsamplingRate": 1.0, "maxBins": 64, "seed": 42, "maxMemoryInMB": 256,
          "cacheNodeIds": True}
# Leaf-wise candidate: 100 rounds at rate 0.1, at most 31 leaves (depth 4 grows
# at most 16), at least 20 rows per leaf.
BOOSTED_LEAFWISE = {"maxIter": 100, "stepSize": 0.1, "maxDepth": 4, "minInstancesPerNode": 20,
                    "maxBins": 64, "seed": 42, "lossType": "squared"}
# Depth-wise candidate with common defaults: 100 rounds, rate 0.3, depth 6.
BOOSTED_DEPTHWISE = {"maxIter": 100, "stepSize": 0.3, "maxDepth": 6, "maxBins": 64, "seed": 42,
                     "lossType": "squared"}
SELECTION_FOREST = {"numTrees": 100, "maxDepth": 15, "featureSubsetStrategy": "all",
                    "bootstrap": True, "subsamplingRate": 1.0, "maxBins": 64, "seed": 42,
                    "maxMemoryInMB": 256, "cacheNodeIds": True}


def fit_forest(design: DataFrame, features: list[str], params: dict | None = None,
               name: str = "RandomForest") -> TreeModel:
    params = dict(params or FOREST)
    est = RandomForestRegressor(featuresCol="features_vec", labelCol=LABEL, **params)
    return TreeModel(name, features, est.fit(_assembled(design, features)), params)


#: Trees that ``forest_importances`` grows in one fit.
TREES_IN_A_FIT = 5


def forest_importances(design: DataFrame, features: list[str], keys: list[str],
                       params: dict | None = None) -> list[float]:
    """Importance of each feature in a random forest, whose trees are fitted a few at a time.

    Deep trees have far more node statistics than the design has rows, and every task holds and
    shuffles those of all nodes being grown. So the rows are kept in few tasks, sorted by
    ``keys``, and the fits run side by side.
    """
    params = dict(params or SELECTION_FOREST)
    parts = max(1, ceil(design.count() / ROWS_PER_TASK))
    rows = materialize(design.select(*[qcol(c) for c in [*keys, *features, LABEL]])
                       .coalesce(parts).sortWithinPartitions(*keys))

    def importances(first: int) -> np.ndarray:
        trees = min(TREES_IN_A_FIT, params["numTrees"] - first)
        # Spark adds the partition's number to the seed, so seeds are kept far apart
        own = params | {"numTrees": trees, "seed": params["seed"] + (first << 20)}
        return trees * np.array(fit_forest(rows, features, own).importances())

    cores = design.sparkSession.sparkContext.defaultParallelism
    with ThreadPoolExecutor(ceil(cores / parts)) as pool:
        total = sum(pool.map(importances, range(0, params["numTrees"], TREES_IN_A_FIT)))
    return [float(v) for v in total / (total.sum() or 1.0)]


def fit_boosted(design: DataFrame, features: list[str], preset: str = "leafwise") -> TreeModel:
    params = dict(BOOSTED_LEAFWISE if preset == "leafwise" else BOOSTED_DEPTHWISE)
    name = "BoostedLeafwise" if preset == "leafwise" else "BoostedDepthwise"
    est = GBTRegressor(featuresCol="features_vec", labelCol=LABEL, **params)
    return TreeModel(name, features, est.fit(_assembled(design, features)), params)


def regression_metrics(scored: DataFrame, by: list[str], label: str = LABEL,
                       prediction: str = "prediction") -> DataFrame:
    """MAE, RMSE and R2 (against the mean of the evaluated labels) per group."""
    e = F.col(label) - F.col(prediction)
    agg = scored.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n"), F.avg(F.abs(e)).alias("mae"),
        F.sqrt(F.avg(e * e)).alias("rmse"), F.sum(e * e).alias("_sse"),
        F.var_pop(F.col(label)).alias("_var"))
    sst = F.col("_var") * F.col("n")
    return agg.withColumn("r2", F.when(sst > 0, 1 - F.col("_sse") / sst)).drop("_sse", "_var")
