"""Robust feature scaling fitted on training rows only.

center = median and scale = p75 - p25 (linear interpolation; a scale of 0 is
read as 1). A scaled value is (x - center) / scale. The fit is one aggregate
over the training rows; applying it is a projection, so scaling stays inside
generated code and never needs the training rows again.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.names import col as qcol
from .quantiles import group_quantiles


@dataclass(frozen=True)
class RobustScaler:
    features: tuple[str, ...]
    centers: tuple[float, ...]
    scales: tuple[float, ...]

    def scaled(self, name: str, source: Column | None = None) -> Column:
        k = self.features.index(name)
        x = qcol(name) if source is None else source
        return (x - F.lit(self.centers[k])) / F.lit(self.scales[k])

    def transform(self, df: DataFrame, keep: list[str]) -> DataFrame:
        """``keep`` columns plus each feature replaced by its scaled value."""
        return df.select(*[qcol(c) for c in keep],
                         *[self.scaled(f).alias(f) for f in self.features])

    def to_frame(self, spark: SparkSession) -> DataFrame:
        rows = [(k, f, c, s) for k, (f, c, s) in
                enumerate(zip(self.features, self.centers, self.scales))]
        return spark.createDataFrame(rows, "position int, feature string, center double, scale double")


def fit_robust_scaler(train: DataFrame, features: list[str], approx: bool = False) -> RobustScaler:
    """Fit on ``train``; features null on every row are left out.

    The features are unpivoted to (feature, value) so every feature's
    quartiles come from one grouped quantile job: exact with bounded memory,
    or from sketches when ``approx`` is set.
    """
    if not features:
        return RobustScaler((), (), ())
    long = train.select(F.explode(F.array(*[
        F.struct(F.lit(f).alias("feature"), qcol(f).cast("double").alias("value"))
        for f in features])).alias("fv")).select("fv.feature", "fv.value")
    rows = {r["feature"]: r for r in
            group_quantiles(long, "value", ["feature"], [0.25, 0.5, 0.75], approx).collect()}
    kept, centers, scales = [], [], []
    for f in features:
        r = rows.get(f)
        if r is None or r["q1"] is None:
            continue
        spread = float(r["q2"]) - float(r["q0"])
        kept.append(f)
        centers.append(float(r["q1"]))
        scales.append(spread if spread != 0 else 1.0)
    return RobustScaler(tuple(kept), tuple(centers), tuple(scales))
