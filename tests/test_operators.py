"""Operators on small hand-built inputs with hand-computed answers."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from chillcast.operators import linalg
from chillcast.operators.moments import pairwise_correlation
from chillcast.operators.partitions import dealt
from chillcast.operators.quantiles import fence_stats, global_positions
from chillcast.operators.scaler import fit_robust_scaler
from chillcast.operators.windows import backward_fill, forward_fill, lead_expr, rolling_mean_expr
from chillcast.plans.profile import (approx_kernel_density_of, histogram_of, kernel_density_of,
                                     qq_points_of)
from helpers import day


def test_fills_forward_then_backward_per_series(spark):
    rows = [(1, day(d), v) for d, v in zip(range(1, 6), [None, 2.0, None, 5.0, None])]
    rows += [(2, day(1), None), (2, day(2), 9.0)]
    df = spark.createDataFrame(rows, "site_id bigint, day date, x double")
    out = backward_fill(forward_fill(df, ["x"], ["site_id"]), ["x"], ["site_id"])
    got = {(r.site_id, r.day.day): r.x for r in out.collect()}
    assert [got[(1, d)] for d in range(1, 6)] == [2.0, 2.0, 2.0, 5.0, 5.0]
    assert [got[(2, d)] for d in (1, 2)] == [9.0, 9.0]


def test_rolling_mean_needs_a_full_frame(spark):
    vals = [1.0, 2.0, 3.0, None, 5.0, 6.0, 7.0]
    df = spark.createDataFrame([(1, day(i + 1), v) for i, v in enumerate(vals)],
                               "site_id bigint, day date, x double")
    out = df.select("day", rolling_mean_expr(F.col("x"), 3, ["site_id"]).alias("m")).orderBy("day")
    assert [r.m for r in out.collect()] == [None, None, 2.0, None, None, None, 6.0]


def test_label_is_the_next_row_not_the_next_day(spark):
    df = spark.createDataFrame([(1, day(1), 10.0), (1, day(2), 20.0), (1, day(5), 50.0)],
                               "site_id bigint, day date, y double")
    out = df.select("day", lead_expr(F.col("y"), 1, ["site_id"]).alias("t")).orderBy("day")
    assert [r.t for r in out.collect()] == [20.0, 50.0, None]


def test_fences_and_whiskers(spark):
    df = spark.createDataFrame([("a", v) for v in [1.0, 2.0, 3.0, 10.0]] + [("b", None)],
                               "g string, value double")
    row = fence_stats(df, "value", ["g"]).first()
    assert (row.p25, row.median, row.p75) == (1.75, 2.5, 4.75)
    assert row.upper == pytest.approx(9.25)
    assert row.outliers == 1 and row.whisker_high == 3.0 and row.whisker_low == 1.0
    whole = fence_stats(df, "value", []).first()
    assert whole.outliers == 1 and whole.n == 4


def test_approximate_quartiles_are_values_within_rank_bound(spark):
    rng = np.random.default_rng(7)
    vals = rng.normal(100, 15, 20000)
    df = spark.createDataFrame([("a", float(v)) for v in vals], "g string, value double")
    row = fence_stats(df, "value", ["g"], approx=True).first()
    srt = np.sort(vals)
    for q, v in ((0.25, row.p25), (0.75, row.p75)):
        assert v in set(srt)
        rank = np.searchsorted(srt, v) + 1
        assert abs(rank - q * len(vals)) <= max(1, 0.001 * len(vals))


def test_pairwise_correlation_on_pairs_present(spark):
    df = spark.createDataFrame([(1.0, 2.0, 4.0), (2.0, 3.0, 4.0), (None, 5.0, 4.0), (7.0, 4.0, 4.0)],
                               "a double, b double, c double")
    got = {(r.a, r.b): (r.n, r.r) for r in pairwise_correlation(df, ["b", "a", "c"]).collect()}
    assert got[("a", "b")][0] == 3
    assert got[("a", "b")][1] == pytest.approx(0.933257, abs=1e-6)
    assert got[("a", "c")] == (3, None) and got[("b", "c")] == (4, None)


def test_pairwise_correlation_matches_pandas(spark):
    rng = np.random.default_rng(3)
    x = rng.normal(20000, 5000, (400, 4))
    x[:, 1] += 0.8 * x[:, 0]
    mask = rng.random(x.shape) < 0.2
    x[mask] = np.nan
    pdf = pd.DataFrame(x, columns=["w", "x", "y", "z"])
    df = spark.createDataFrame(pdf.astype(object).where(pdf.notna(), None))
    got = {(r.a, r.b): r.r for r in pairwise_correlation(df, list(pdf.columns)).collect()}
    ref = pdf.corr(min_periods=2)
    for (a, b), r in got.items():
        assert r == pytest.approx(ref.loc[a, b], rel=1e-9)


def test_robust_scaler(spark):
    df = spark.createDataFrame([(1.0, 5.0, None), (2.0, 5.0, None), (3.0, 5.0, None),
                                (10.0, 5.0, None)], "a double, b double, c double")
    sc = fit_robust_scaler(df, ["a", "b", "c"])
    assert sc.features == ("a", "b")
    assert (sc.centers, sc.scales) == ((2.5, 5.0), (3.0, 1.0))
    row = spark.createDataFrame([(10.0, 9.0)], "a double, b double").select(
        sc.scaled("a"), sc.scaled("b")).first()
    assert tuple(row) == (2.5, 4.0)


def test_ridge_and_lasso_closed_forms(spark):
    from chillcast.operators.models import fit_lasso, fit_ridge
    df = spark.createDataFrame([(-1.0, -3.0), (0.0, 0.0), (1.0, 3.0)], "x double, target double")
    assert fit_ridge(df, ["x"], 1.0).coefficients[0] == pytest.approx(2.0)
    lasso = fit_lasso(df, ["x"], 1.0)
    assert lasso.coefficients[0] == pytest.approx(1.5, rel=1e-9)
    assert lasso.intercept == pytest.approx(0.0, abs=1e-9)


def test_linear_fits_against_numpy(spark):
    from chillcast.operators.models import fit_lasso, fit_ridge
    rng = np.random.default_rng(11)
    n, p = 300, 5
    x = rng.normal(0, 1, (n, p)) * [1, 2, 0.5, 3, 1]
    y = 4 * x[:, 0] - 2 * x[:, 1] + 0.1 * x[:, 2] + rng.normal(0, 1, n) + 10
    cols = [f"f{k}" for k in range(p)]
    pdf = pd.DataFrame(x, columns=cols).assign(target=y)
    df = spark.createDataFrame(pdf)
    ridge = fit_ridge(df, cols, 1.0)
    xc, yc = x - x.mean(0), y - y.mean()
    w = np.linalg.solve(xc.T @ xc + np.eye(p), xc.T @ yc)
    assert np.allclose(ridge.coefficients, w, rtol=1e-9)
    alpha = 0.5
    lasso = fit_lasso(df, cols, alpha)
    wl = np.array(lasso.coefficients)
    grad = xc.T @ (yc - xc @ wl) / n
    for j in range(p):
        if wl[j] == 0:
            assert abs(grad[j]) <= alpha + 1e-9
        else:
            assert grad[j] == pytest.approx(alpha * np.sign(wl[j]), abs=1e-7)
    assert lasso.intercept == pytest.approx(y.mean() - x.mean(0) @ wl, rel=1e-9)


def test_regression_metrics(spark):
    from chillcast.operators.models import regression_metrics
    df = spark.createDataFrame([("m", 1.0, 1.0), ("m", 2.0, 2.0), ("m", 3.0, 5.0)],
                               "model string, target double, prediction double")
    r = regression_metrics(df, ["model"]).first()
    assert r.mae == pytest.approx(0.666667, abs=1e-6)
    assert r.rmse == pytest.approx(1.154701, abs=1e-6)
    assert r.r2 == pytest.approx(-1.0)


def test_vif_flags_exact_collinearity():
    rng = np.random.default_rng(5)
    a, b = rng.normal(size=200), rng.normal(size=200)
    x = np.column_stack([a, b, a + 2 * b])
    assert all(math.isinf(v) or v > 1e12 for v in linalg.vif_from_gram(x.T @ x))
    x2 = np.column_stack([a, b, rng.normal(size=200)])
    assert all(1 <= v < 1.2 for v in linalg.vif_from_gram(x2.T @ x2))


def test_min_norm_least_squares_on_singular_design():
    rng = np.random.default_rng(2)
    a = rng.normal(size=100)
    x = np.column_stack([a, a, rng.normal(size=100)])
    y = 3 * a + x[:, 2]
    xc, yc = x - x.mean(0), y - y.mean()
    w = linalg.ols_min_norm(xc.T @ xc, xc.T @ yc)
    assert np.allclose(w, np.linalg.pinv(xc) @ yc, atol=1e-8)


def test_global_positions_are_a_distributed_sort(spark):
    vals = [5.0, 1.0, 3.0, 3.0, 9.0, -2.0, 7.0, 3.0] * 50
    df = spark.createDataFrame([(v,) for v in vals], "value double").repartition(7)
    got = sorted((r.i, r.value) for r in global_positions(df, "value").collect())
    assert [i for i, _ in got] == list(range(1, len(vals) + 1))
    assert [v for _, v in got] == sorted(vals)


def test_qq_points(spark):
    vals = [4.0, 1.0, 2.0, 8.0]
    out = qq_points_of(spark.createDataFrame([(v,) for v in vals], "value double"))
    rows = sorted(out.collect(), key=lambda r: r.i)
    import statistics
    m, sd = statistics.mean(vals), statistics.stdev(vals)
    for r in rows:
        z = statistics.NormalDist().inv_cdf(r.i / 5)
        assert r.value == sorted(vals)[r.i - 1]
        assert r.z == pytest.approx(z) and r.line == pytest.approx(m + sd * z)


def test_histogram_edges_and_counts(spark):
    vals = [0.0, 1.0, 2.0, 3.0, 3.0, 10.0]
    out = histogram_of(spark.createDataFrame([(v,) for v in vals], "value double"), bins=5)
    rows = sorted(out.collect(), key=lambda r: r.bin)
    assert [r["count"] for r in rows] == [2, 3, 0, 0, 1]
    assert rows[0].lower == 0.0 and rows[-1].upper == 10.0
    const = histogram_of(spark.createDataFrame([(2.0,), (2.0,)], "value double")).collect()
    assert [(r.bin, r.lower, r.upper, r["count"]) for r in const] == [(1, 2.0, 2.0, 2)]


def test_approximate_density_within_bound(spark):
    rng = np.random.default_rng(9)
    vals = np.concatenate([rng.normal(0, 1, 3000), rng.normal(8, 0.5, 500), [40.0]])
    df = spark.createDataFrame([(float(v),) for v in vals], "value double")
    exact = {r.point: r.density for r in kernel_density_of(df).collect()}
    approx = {r.point: r.density for r in approx_kernel_density_of(df).collect()}
    peak = max(exact.values())
    assert max(abs(exact[k] - approx[k]) for k in exact) <= 0.01 * peak
    h = vals.std(ddof=1) * len(vals) ** -0.2
    x0 = vals.min()
    brute = np.exp(-0.5 * ((x0 - vals) / h) ** 2).sum() / (len(vals) * h * math.sqrt(2 * math.pi))
    assert exact[0] == pytest.approx(brute, rel=1e-9)


def test_calendar_label_needs_the_next_day(spark):
    from chillcast.operators.windows import next_day_value
    df = spark.createDataFrame([(1, day(1), 10.0), (1, day(2), 20.0), (1, day(5), 50.0)],
                               "site_id bigint, day date, y double")
    rows = next_day_value(df, "y", ["site_id"], calendar=True).orderBy("day").collect()
    assert [r.target for r in rows] == [20.0, None, None]
    rows = next_day_value(df, "y", ["site_id"]).orderBy("day").collect()
    assert [r.target for r in rows] == [20.0, 50.0, None]


def test_select_measures_by_name_rules():
    from chillcast.functions.names import select_measures
    names = ["Produccion_Hl Envasado L1", "Produccion_Hl Mosto Frio", "Consolidado KPI_EE Frio / Hl",
             "Totalizadores Energia_KW Mycom 7 Comp B", "Totalizadores Energia_KW Mycom 7 Comp A"]
    assert select_measures(names, all_of=("Hl ",), none_of=("Most",)) == [names[0]]
    assert select_measures(names, all_of=("mycom 7",), ignore_case=True, first=True) == [names[4]]
    assert select_measures(names, any_of=("kpi",), ignore_case=True) == [names[2]]


def test_scatter_bins_of_counts_every_point(spark):
    from chillcast.plans.profile import scatter_bins_of
    df = spark.createDataFrame([(float(i), float(i % 7)) for i in range(100)] + [(None, 1.0)],
                               "p double, r double")
    rows = scatter_bins_of(df, "p", "r", bins=10).collect()
    assert sum(r["count"] for r in rows) == 100
    assert {r.x_bin for r in rows} == set(range(1, 11))


def test_frame_round_trip(spark, tmp_path):
    from chillcast.sources.io import read_frame, write_frame
    df = spark.createDataFrame([(1, day(1), 2.5), (2, day(2), None)],
                               "site_id bigint, day date, x double")
    for fmt in ("parquet", "csv"):
        path = write_frame(df, str(tmp_path / fmt), fmt)
        back = read_frame(spark, path, fmt, schema=df.schema)
        assert sorted(back.collect()) == sorted(df.collect())


def test_broadcast_only_within_budget(spark):
    from chillcast.operators.joins import fits_broadcast, row_width
    df = spark.range(1000).selectExpr("id", "cast(id as string) as s")
    assert row_width(df.schema) == 16 + 8 + 48
    assert fits_broadcast(df, max_bytes=1000 * 72)
    assert not fits_broadcast(df, max_bytes=999 * 72)


@pytest.mark.parametrize("n", [7, 90_000])
def test_exact_quantiles_match_numpy(spark, n):
    from chillcast.operators import quantiles as Q
    rng = np.random.default_rng(n)
    vals = np.round(rng.normal(10, 3, n), 1)
    vals[: n // 3] = 0.0
    df = spark.createDataFrame([("g", float(v)) for v in vals] + [("h", 1.0), ("h", None)],
                               "g string, value double")
    probs = [0.0, 0.25, 0.5, 0.9, 1.0]
    got = {r.g: r for r in Q.exact_quantiles(df, "value", ["g"], probs).collect()}
    assert got["g"].n == n
    for k, q in enumerate(probs):
        assert got["g"][f"q{k}"] == pytest.approx(np.quantile(vals, q), rel=1e-12, abs=1e-12)
        assert got["h"][f"q{k}"] == 1.0
    whole = Q.exact_quantiles(df.filter("g = 'g'"), "value", [], probs).first()
    assert whole.q2 == pytest.approx(np.quantile(vals, 0.5))


def test_minimum_norm_in_original_units():
    rng = np.random.default_rng(0)
    a, r = rng.standard_normal((2, 50))
    x = np.column_stack([a, 10 * a, r])
    x -= x.mean(axis=0)
    y = 3 * x[:, 0] + x[:, 2]
    assert linalg.ols_min_norm(x.T @ x, x.T @ y) == pytest.approx(np.linalg.pinv(x) @ y)


def test_unfinished_lasso_fails():
    x = np.random.default_rng(1).standard_normal((30, 4)) + 1
    with pytest.raises(RuntimeError, match="converge"):
        linalg.lasso(x.T @ x, x.T @ x[:, 0], 30, 0.01, max_sweeps=1)


def test_dealt_rows_need_more_partitions_when_they_are_more(spark):
    parts = [dealt(spark.range(n), "id", size=10).rdd.getNumPartitions() for n in (200, 400)]
    assert parts == [20, 40]
