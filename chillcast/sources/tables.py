"""Explicit schemas and readers for the raw input tables.

Reading with a fixed schema keeps the plan stable (no inference pass over the
files) and lets Parquet prune columns and push filters into the scan.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

SITES = T.StructType([
    T.StructField("site_id", T.LongType()),
    T.StructField("site_code", T.StringType()),
    T.StructField("site_name", T.StringType()),
    T.StructField("kind", T.StringType()),
    T.StructField("region", T.StringType()),
    T.StructField("timezone", T.StringType()),
    T.StructField("capacity_hl_day", T.DoubleType()),
    T.StructField("commissioned_on", T.DateType()),
])

WORKBOOKS = T.StructType([
    T.StructField("file_id", T.LongType()),
    T.StructField("site_id", T.LongType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("size_bytes", T.LongType()),
    T.StructField("period_from", T.DateType()),
    T.StructField("period_to", T.DateType()),
])

SHEET_HEADERS = T.StructType([
    T.StructField("file_id", T.LongType()),
    T.StructField("sheet", T.StringType()),
    T.StructField("position", T.IntegerType()),
    T.StructField("header", T.ArrayType(T.StringType())),
    T.StructField("read_error", T.StringType()),
])

METER_CELLS = T.StructType([
    T.StructField("file_id", T.LongType()),
    T.StructField("site_id", T.LongType()),
    T.StructField("sheet", T.StringType()),
    T.StructField("row_no", T.LongType()),
    T.StructField("dia", T.DateType()),
    T.StructField("hora", T.StringType()),
    T.StructField("metric", T.StringType()),
    T.StructField("raw", T.StringType()),
    T.StructField("value", T.DoubleType()),
    T.StructField("loaded_at", T.TimestampType()),
])

MODEL_REGISTRY = T.StructType([
    T.StructField("version", T.StringType()),
    T.StructField("model", T.StringType()),
    T.StructField("path", T.StringType()),
    T.StructField("alpha", T.DoubleType()),
    T.StructField("intercept", T.DoubleType()),
    T.StructField("mae_val", T.DoubleType()),
    T.StructField("rmse_val", T.DoubleType()),
    T.StructField("r2_val", T.DoubleType()),
    T.StructField("train_date", T.TimestampType()),
    T.StructField("features", T.ArrayType(T.StringType())),
])

MODEL_TERMS = T.StructType([
    T.StructField("version", T.StringType()),
    T.StructField("position", T.IntegerType()),
    T.StructField("feature", T.StringType()),
    T.StructField("center", T.DoubleType()),
    T.StructField("scale", T.DoubleType()),
    T.StructField("coefficient", T.DoubleType()),
])

SCHEMAS = {
    "sites": SITES,
    "workbooks": WORKBOOKS,
    "sheet_headers": SHEET_HEADERS,
    "meter_cells": METER_CELLS,
    "model_registry": MODEL_REGISTRY,
    "model_terms": MODEL_TERMS,
}


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read ``{root}/{name}.parquet`` with its fixed schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{root.rstrip('/')}/{name}.parquet")


@dataclass
class Tables:
    """The raw tables of one data folder, read lazily with fixed schemas."""

    spark: SparkSession
    root: str
    _cache: dict = field(default_factory=dict, repr=False)

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SCHEMAS:
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.root, name)
        return self._cache[name]
