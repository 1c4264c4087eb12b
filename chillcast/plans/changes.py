"""Where two versions of the daily closing table differ.

Each version is stored with a fingerprint for every site and month. Fingerprints
are sums over rows, so those of the groups add up to that of the table. Only
groups whose fingerprints differ are compared cell by cell.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.calendar import month_start
from ..functions.fingerprint import fingerprint_columns, value_text
from ..sources.store import store_path, stored
from ..sources.tables import Tables
from .daily import closing_values
from .upsert import DEFAULT_CUTOFF, cells_of_files

CELL = ["site_id", "day", "measure"]
GROUP = ["site_id", "month"]


def store_version(closing: DataFrame, folder: str) -> tuple[DataFrame, DataFrame]:
    """Store a version of the table and its fingerprints; returns both as stored, with ``month``."""
    rows = stored(closing.select(*CELL, "value"), "closing", folder).withColumn(
        "month", month_start(F.col("day")))
    found = rows.groupBy(*GROUP).agg(*fingerprint_columns(rows, [*CELL, "value"]))
    return rows, stored(found, "closing_fingerprints", folder)


def compare_versions(old: tuple[DataFrame, DataFrame], new: tuple[DataFrame, DataFrame]
                     ) -> tuple[DataFrame, DataFrame]:
    """(groups, cells): fingerprints and counts by site and month, and every cell that differs.

    ``old`` and ``new``: the rows and fingerprints of ``store_version``.
    """
    prints = old[1].select(*GROUP, *(F.col(c).alias(f"old_{c}") for c in ("rows", "fingerprint"))).join(
        new[1].select(*GROUP, *(F.col(c).alias(f"new_{c}") for c in ("rows", "fingerprint"))), GROUP,
        "full").na.fill(0, ["old_rows", "new_rows"]).na.fill("0", ["old_fingerprint", "new_fingerprint"])
    differing = prints.where("old_fingerprint <> new_fingerprint").select(*GROUP)
    sides = [rows.join(differing, GROUP, "left_semi").select(
        *GROUP, "day", "measure", F.col("value").alias(f"{name}_value"), F.lit(True).alias(f"in_{name}"))
        for name, (rows, _) in (("old", old), ("new", new))]
    both = sides[0].join(sides[1], [*GROUP, "day", "measure"], "full")
    text = [value_text(F.col(f"{n}_value"), both.schema[f"{n}_value"].dataType) for n in ("old", "new")]
    change = F.when(F.col("in_old").isNull(), "added").when(F.col("in_new").isNull(), "removed").when(
        ~text[0].eqNullSafe(text[1]), "changed")
    cells = both.withColumn("change", change).where("change is not null").select(
        *CELL, "month", "change", "old_value", "new_value")
    kinds = ("added", "removed", "changed")
    counts = cells.groupBy(*GROUP).agg(*(F.count_if(F.col("change") == k).alias(k) for k in kinds))
    return prints.join(counts, GROUP, "left").na.fill(0, list(kinds)).select(
        *GROUP, "old_rows", "new_rows", "old_fingerprint", "new_fingerprint", *kinds), cells


def locate_table_changes(spark: SparkSession, root: str, cutoff: dt.datetime = DEFAULT_CUTOFF,
                         store: str | None = None) -> DataFrame:
    """What files received since ``cutoff`` changed in the daily closing table, by site and month.

    The differing cells are stored as the next version of ``cell_changes``.
    """
    t = Tables(spark, root)
    folder = store_path(spark, store)
    before = cells_of_files(t.meter_cells, t.workbooks.where(F.col("received_at") < F.lit(cutoff)))
    versions = [store_version(closing_values(cells, t.sheet_headers, t.workbooks), folder)
                for cells in (before, t.meter_cells)]
    groups, cells = compare_versions(*versions)
    stored(cells, "cell_changes", folder)
    return groups
