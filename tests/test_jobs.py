"""End-to-end jobs that write their outputs, on the smallest data folder."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from chillcast.plans import audits, daily, training, upsert
from chillcast.sources.complete import Snapshots
from chillcast.sources.store import ModelStore, UnknownVersion
from helpers import data_root


@pytest.fixture(scope="module")
def root():
    return f"{data_root()}/sf0.001"


def test_daily_table_is_stored_and_newer_versions_win(spark, root, tmp_path):
    first = daily.build_daily_table(spark, root, str(tmp_path))
    stored = Snapshots(spark, str(tmp_path / "daily_table"))
    assert stored.versions() == [1]
    assert stored.read().count() == first.select("site_id", "day").distinct().count()
    stored.write(stored.read().limit(3))
    # a write that stopped halfway: made up for the test, without the mark of a complete one
    (tmp_path / "daily_table" / "version-3").mkdir()
    assert stored.versions() == [1, 2] and stored.read().count() == 3
    assert stored.read(1).count() > 3 and stored.write(stored.read(1)) == 4
    with pytest.raises(LookupError):
        stored.read(3)


def test_preparation_stores_all_that_modelling_reads(spark, root, tmp_path):
    rows = training.prepare_dataset(spark, root, str(tmp_path))
    saved = {n: Snapshots(spark, str(tmp_path / n)).read()
             for n in ("model_table", "train", "test", "scaler", "manifest")}
    assert saved["model_table"].count() == rows.count()
    features = [r.feature for r in saved["scaler"].orderBy("position").collect()]
    for split in ("train", "test"):
        assert saved[split].count() == rows.filter(F.col("split") == split).count()
        assert set(saved[split].columns) == {"site_id", "day", "target", "split", *features}
    medians = saved["train"].agg(*[F.percentile(F.col(f), 0.5).alias(f) for f in features])
    assert all(abs(v) < 1e-9 for v in medians.first())
    assert {r.split for r in saved["manifest"].collect()} >= {"train", "test"}


def test_train_final_publishes_and_refuses_a_repeat(spark, root, tmp_path):
    store_dir = str(tmp_path / "store")
    out = training.train_final(spark, root, store_dir, "v2.0.0").first()
    assert out.model == "Lasso" and out.mae <= out.rmse
    reg, terms = ModelStore(spark, store_dir).load("v2.0.0")
    assert reg["model"] == "Lasso" and terms.count() == len(reg["features"])
    with pytest.raises(ValueError):
        training.train_final(spark, root, store_dir, "v2.0.0")
    with pytest.raises(UnknownVersion):
        ModelStore(spark, store_dir).load("v9.9.9")


def test_latest_version_rule(spark):
    reg = spark.createDataFrame([(v,) for v in ["v1.9.0", "v1.10.0", "v1.2.3", "v1.10.0-rc1",
                                                "v2.0"]], "version string")
    from chillcast.sources.store import resolve_version
    assert resolve_version(reg).first().version == "v1.10.0"
    assert resolve_version(reg, "v1.2.3").first().version == "v1.2.3"
    assert resolve_version(reg, "v3.0.0").first() is None


def test_upsert_equals_full_build_file_by_file(spark, root, tmp_path):
    import datetime as dt
    expected = sorted(tuple(r) for r in daily.daily_closing_values(spark, root).collect())
    cutoff = dt.datetime(2023, 1, 1, tzinfo=dt.timezone.utc)
    got = upsert.upsert_daily_table(spark, root, cutoff, str(tmp_path / "t"), file_by_file=True)
    assert sorted(tuple(r) for r in got.collect()) == expected


def test_lasso_residual_tables_cover_every_test_row(spark, root):
    hist = training.lasso_residual_histogram(spark, root).collect()
    scatter = training.lasso_residual_scatter(spark, root).collect()
    prep = training.prepare(spark, root)
    n = prep.rows.filter("split = 'test'").count()
    assert len(hist) == 30 and sum(r["count"] for r in hist) == n
    assert sum(r["count"] for r in scatter) == n


def test_correlation_screen_samples_site_days(spark, root):
    from chillcast.plans import profile
    exact = {(r.a, r.b): (r.n, r.r) for r in profile.correlation_matrix(spark, root).collect()}
    whole = profile.approx_correlation_screen(spark, root, fraction=1.0).collect()
    assert {(r.a, r.b): r.n for r in whole} == {k: n for k, (n, _) in exact.items()}
    sampled = profile.approx_correlation_screen(spark, root, fraction=0.5).collect()
    assert {r.sample_fraction for r in sampled} == {0.5}
    most = max(exact, key=lambda k: exact[k][0])
    found = {(r.a, r.b): r for r in sampled}[most]
    assert 0.4 < found.n / exact[most][0] < 0.6
    assert abs(found.r - exact[most][1]) < 0.2


def test_approximate_scaler_quantiles_respect_the_rank_bound(spark, root):
    import numpy as np
    prep = training.prepare(spark, root)
    approx = {r.feature: (r.center, r.scale)
              for r in training.approx_robust_scaler(spark, root).collect()}
    train = prep.rows.filter("split = 'train'").select(*approx).toPandas()
    for f, (center, _) in approx.items():
        vals = np.sort(train[f].dropna().to_numpy())
        lo = np.searchsorted(vals, center, side="left") + 1
        hi = np.searchsorted(vals, center, side="right")
        target = 0.5 * len(vals)
        assert center in set(vals)
        assert min(abs(lo - target), abs(hi - target), 0 if lo <= target <= hi else 1e9) \
            <= max(1, 0.001 * len(vals))


def test_conflicts_shuffle_the_closing_cells_once(spark, root):
    plan = audits.overlap_conflicts(spark, root)._jdf.queryExecution().executedPlan().toString()
    assert sum("Exchange hashpartitioning(" in line and "site_id" in line
               for line in plan.splitlines()) == 1


def test_repeated_cells_are_dealt_before_they_are_grouped(spark, root):
    """Grouped in the tasks that read them, they would take memory by the size of the files."""
    plan = audits.duplicate_cells_report(spark, root)._jdf.queryExecution().executedPlan().toString()
    steps = re.findall("HashAggregate|Exchange|Scan", plan)
    assert steps[:steps.index("Scan") + 1][-4:] == ["HashAggregate", "HashAggregate", "Exchange", "Scan"]
