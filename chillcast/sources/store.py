"""A versioned model store that training publishes to and scoring reads from.

``{store}/registry``: one row per version (version, model, path, alpha,
intercept, holdout metrics, train time, ordered features). Each version has a
folder of its own with its terms, one row per feature with the scaler's center
and scale and, for linear models, the coefficient; tree models are saved there
with MLlib persistence. The registry row is written last, so a version is
either complete or unknown. An existing version is an error: published versions
never change. Versions registered elsewhere can be adopted as they are.
"""

from __future__ import annotations

import datetime as dt
import re
import uuid
from dataclasses import dataclass

from pyspark.ml.util import DefaultParamsReader
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.names import col as qcol
from ..operators.models import LinearModel, TreeModel
from ..operators.scaler import RobustScaler
from ..session import work_path
from .complete import Snapshots, exists
from .tables import MODEL_REGISTRY, MODEL_TERMS

#: Session setting that names the lasting folder of models, forecasts and prepared tables.
STORE_SETTING = "spark.chillcast.store"
SEMVER = r"^v(\d+)\.(\d+)\.(\d+)$"


class UnknownVersion(LookupError):
    pass


class VersionExists(ValueError):
    pass


def store_path(spark: SparkSession, path: str | None = None) -> str:
    """``path``, or else the folder that the session names, or else a new one for this run."""
    return (path or spark.conf.get(STORE_SETTING, None) or work_path(spark, "store")).rstrip("/")


def stored(rows: DataFrame, name: str, path: str | None = None) -> DataFrame:
    """``rows`` as the next version of the table ``name`` in the store, read back from there."""
    table = Snapshots(rows.sparkSession, f"{store_path(rows.sparkSession, path)}/{name}")
    return table.read(table.write(rows))


@dataclass
class SavedModel:
    """A version loaded from the store, of any kind, that scores unscaled rows."""

    version: str
    scaler: RobustScaler
    fitted: LinearModel | TreeModel

    def predict(self, rows: DataFrame, keep: list[str]) -> DataFrame:
        """``keep`` and the ``prediction``; absent and null inputs count as 0."""
        known = set(rows.columns)
        design = rows.select(*map(qcol, keep), *(
            self.scaler.scaled(f, F.coalesce(qcol(f).cast("double"), F.lit(0.0)) if f in known
                               else F.lit(0.0)).alias(f) for f in self.scaler.features))
        return self.fitted.predict(design, keep)


class ModelStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @property
    def registry_path(self) -> str:
        return f"{self.root}/registry"

    def registry(self) -> DataFrame:
        if not exists(self.spark, f"{self.registry_path}/_SUCCESS"):
            return self.spark.createDataFrame([], MODEL_REGISTRY)
        return self.spark.read.schema(MODEL_REGISTRY).parquet(self.registry_path)

    def has_version(self, version: str) -> bool:
        return self.registry().filter(F.col("version") == version).limit(1).count() > 0

    def adopt(self, registry: DataFrame, terms: DataFrame) -> None:
        """Begin the store with versions registered elsewhere; does nothing once it has any."""
        if not exists(self.spark, f"{self.registry_path}/_SUCCESS"):
            terms.write.mode("ignore").parquet(f"{self.root}/adopted_terms")
            registry.write.mode("append").parquet(self.registry_path)

    def next_versions(self, count: int) -> list[str]:
        """New version names, ascending, above every vX.Y.Z in the registry."""
        last = resolve_version(self.registry()).first()
        major, minor, _ = map(int, re.match(SEMVER, last["version"]).groups()) if last else (1, -1, 0)
        return [f"v{major}.{minor + 1 + k}.0" for k in range(count)]

    def save(self, version: str, model: LinearModel | TreeModel, scaler: RobustScaler,
             metrics: dict, train_date: dt.datetime | None = None) -> str:
        """Publish a fitted model with its scaler; fails when the version exists already."""
        if self.has_version(version):
            raise VersionExists(f"model version {version} already exists in {self.root}")
        path = f"{self.root}/models/{version}-{uuid.uuid4().hex[:12]}"
        linear = isinstance(model, LinearModel)
        if not linear:
            model.fitted.write().save(f"{path}/fitted")
        terms = [(version, k, f, float(c), float(s), float(w) if linear else None)
                 for k, (f, c, s, w) in enumerate(zip(
                     scaler.features, scaler.centers, scaler.scales,
                     model.coefficients if linear else scaler.features))]
        self.spark.createDataFrame(terms, MODEL_TERMS).write.parquet(f"{path}/terms")
        when = train_date or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        row = (version, model.name, path, model.params.get("alpha"),
               model.intercept if linear else None, metrics.get("mae"), metrics.get("rmse"),
               metrics.get("r2"), when, list(scaler.features))
        self.spark.createDataFrame([row], MODEL_REGISTRY).write.mode("append").parquet(
            self.registry_path)
        return path

    def load(self, version: str = "latest") -> tuple[dict, DataFrame]:
        """Registry row (as a dict) and terms of a version; 'latest' is the highest semver."""
        row = resolve_version(self.registry(), version).first()
        if row is None:
            raise UnknownVersion(f"model version {version} is not registered in {self.root}")
        own = row["path"].startswith(f"{self.root}/models/")
        terms = self.spark.read.schema(MODEL_TERMS).parquet(
            f"{row['path']}/terms" if own else f"{self.root}/adopted_terms")
        return row.asDict(), terms.filter(F.col("version") == row["version"]).dropDuplicates(
            ["position"]).orderBy("position")

    def load_model(self, version: str = "latest") -> SavedModel:
        """A version of any kind, ready to score.

        Adopted versions can be scored if they are linear: their terms are all there is of them.
        """
        row, terms = self.load(version)
        terms = terms.collect()
        features = [t["feature"] for t in terms]
        scaler = RobustScaler(tuple(features), tuple(t["center"] for t in terms),
                              tuple(t["scale"] or 1.0 for t in terms))
        if row["intercept"] is not None and terms:
            fitted = LinearModel(row["model"], features, [t["coefficient"] or 0.0 for t in terms],
                                 row["intercept"], {"alpha": row["alpha"]})
        elif exists(self.spark, f"{row['path']}/fitted"):
            fitted = TreeModel(row["model"], features, DefaultParamsReader.loadParamsInstance(
                f"{row['path']}/fitted", self.spark))
        else:
            raise ValueError(f"model {row['version']} ({row['model']}) was registered without a "
                             "saved model to score with")
        return SavedModel(row["version"], scaler, fitted)


def resolve_version(registry: DataFrame, requested: str = "latest") -> DataFrame:
    """The registry row of the requested version, or the highest vX.Y.Z for 'latest'.

    Only versions of the exact form 'v' + three dot-separated integers count
    as releases; a pre-release such as 'v1.10.0-rc1' is never 'latest'.
    """
    if requested != "latest":
        return registry.filter(F.col("version") == requested).limit(1)
    parts = [F.regexp_extract("version", SEMVER, k).cast("long") for k in (1, 2, 3)]
    releases = registry.filter(F.col("version").rlike(SEMVER))
    return (releases.withColumn("_order", F.struct(*parts))
            .orderBy(F.col("_order").desc()).limit(1).drop("_order"))
