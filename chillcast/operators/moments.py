"""Pairwise moment matrices of many columns in one pass.

Correlation of every pair of measures on the rows where both are present,
variance inflation, and least-squares fits all reduce to sums over rows of
products of two columns. Each task computes its partial sums for all pairs
with NumPy on Arrow batches (a few matrix products per batch), emits one row
per pair, and a small aggregate adds the partials. The work is linear in
rows; only the per-pair sums (m x m numbers) are shuffled.

Values are shifted by a per-column constant before summing (by default the
column minimum, a value present in the data), which keeps the centred sums
accurate and makes a constant column produce exact zeros. Per-pair minimum
and maximum are tracked as well, so "constant on the rows where both are
present" is detected exactly.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.names import col as qcol
from ..functions.stats import pearson

PAIR_SCHEMA = ("i int, j int, n double, si double, sj double, sii double, sjj double, "
               "sij double, min_i double, max_i double, min_j double, max_j double")


def _partials(m: int, shift: np.ndarray):
    iu, ju = np.triu_indices(m)

    def run(batches):
        n = np.zeros((m, m))
        s = np.zeros((m, m))
        ss = np.zeros((m, m))
        sp = np.zeros((m, m))
        mn = np.full((m, m), np.inf)
        mx = np.full((m, m), -np.inf)
        seen = False
        for pdf in batches:
            if len(pdf) == 0:
                continue
            seen = True
            x = pdf.to_numpy(dtype=float, na_value=np.nan)
            present = ~np.isnan(x)
            pf = present.astype(float)
            z = np.where(present, x - shift, 0.0)
            n += pf.T @ pf
            s += z.T @ pf            # s[i, j]: sum of z_i where j present (and i present)
            ss += (z * z).T @ pf
            sp += z.T @ z
            hi = np.where(present, x, -np.inf)
            lo = np.where(present, x, np.inf)
            for j in range(m):
                rows = present[:, j]
                if rows.any():
                    mn[:, j] = np.minimum(mn[:, j], lo[rows].min(axis=0))
                    mx[:, j] = np.maximum(mx[:, j], hi[rows].max(axis=0))
        if not seen:
            return
        yield pd.DataFrame({
            "i": iu.astype("int32"), "j": ju.astype("int32"), "n": n[iu, ju],
            "si": s[iu, ju], "sj": s[ju, iu], "sii": ss[iu, ju], "sjj": ss[ju, iu],
            "sij": sp[iu, ju], "min_i": mn[iu, ju], "max_i": mx[iu, ju],
            "min_j": mn[ju, iu], "max_j": mx[ju, iu]})

    return run


def column_minimums(df: DataFrame, cols: list[str]) -> np.ndarray:
    row = df.agg(*[F.min(qcol(c)).alias(f"c{k}") for k, c in enumerate(cols)]).first()
    return np.array([0.0 if row[f"c{k}"] is None else float(row[f"c{k}"])
                     for k in range(len(cols))])


def pair_sums(df: DataFrame, cols: list[str], shift: np.ndarray | None = None) -> DataFrame:
    """Per pair (i <= j) of columns: counts, shifted sums, products, min and max.

    Sums run over the rows where both columns are non-null.
    """
    m = len(cols)
    if shift is None:
        shift = column_minimums(df, cols)
    data = df.select(*[qcol(c).cast("double").alias(f"c{k}") for k, c in enumerate(cols)])
    partial = data.mapInPandas(_partials(m, np.asarray(shift, dtype=float)), PAIR_SCHEMA)
    return (partial.groupBy("i", "j").agg(
        F.sum("n").alias("n"), F.sum("si").alias("si"), F.sum("sj").alias("sj"),
        F.sum("sii").alias("sii"), F.sum("sjj").alias("sjj"), F.sum("sij").alias("sij"),
        F.min("min_i").alias("min_i"), F.max("max_i").alias("max_i"),
        F.min("min_j").alias("min_j"), F.max("max_j").alias("max_j")))


def centred(sums: DataFrame) -> dict[str, Column]:
    n = F.col("n")
    return {
        "sxx": F.col("sii") - F.col("si") * F.col("si") / n,
        "syy": F.col("sjj") - F.col("sj") * F.col("sj") / n,
        "sxy": F.col("sij") - F.col("si") * F.col("sj") / n,
    }


def pairwise_correlation(df: DataFrame, cols: list[str]) -> DataFrame:
    """Pearson r of every pair a < b (by name) on the rows where both are present.

    r is null when fewer than two rows pair up or either side is constant on them.
    """
    order = sorted(range(len(cols)), key=lambda k: cols[k])
    ordered = [cols[k] for k in order]
    sums = pair_sums(df, ordered).filter(F.col("i") < F.col("j"))
    names = F.array(*[F.lit(c) for c in ordered])
    c = centred(sums)
    constant = (F.col("min_i") == F.col("max_i")) | (F.col("min_j") == F.col("max_j"))
    r = F.when((F.col("n") >= 2) & ~constant, pearson(c["sxy"], c["sxx"], c["syy"]))
    return sums.select(
        F.element_at(names, F.col("i") + 1).alias("a"),
        F.element_at(names, F.col("j") + 1).alias("b"),
        F.col("n").cast("long").alias("n"),
        F.when(r.isNotNull(), F.least(F.greatest(r, F.lit(-1.0)), F.lit(1.0))).alias("r"))


def moment_matrices(df: DataFrame, cols: list[str], shift: np.ndarray | None = None):
    """Collect the pair sums of complete columns as dense m x m NumPy matrices.

    Returns (n, mean, cross) where cross[i, j] is the sum over rows of
    (x_i - shift_i)(x_j - shift_j) and mean[i] the column mean; only m*m
    numbers reach the driver.
    """
    m = len(cols)
    if shift is None:
        shift = np.zeros(m)
    rows = pair_sums(df, cols, shift).collect()
    n = np.zeros((m, m))
    s = np.zeros((m, m))
    sp = np.zeros((m, m))
    for r in rows:
        i, j = r["i"], r["j"]
        n[i, j] = n[j, i] = r["n"]
        s[i, j], s[j, i] = r["si"], r["sj"]
        sp[i, j] = sp[j, i] = r["sij"]
    return n, s, sp, np.asarray(shift, dtype=float)
