"""Feature selection and tree models on a made-up design with a planted signal.

target = 300 a - 200 b + noise; the decoys c, d, e share the scale of a and b.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from chillcast.operators.models import (BOOSTED_LEAFWISE, FOREST, SELECTION_FOREST, fit_boosted, fit_forest,
                                        forest_importances, regression_metrics)
from chillcast.plans.training import eliminate

FEATURES = ["a", "b", "c", "d", "e"]


@pytest.fixture(scope="module")
def design(spark):
    rng = np.random.default_rng(42)
    n = 400
    x = rng.normal(50, 10, (n, len(FEATURES)))
    y = 300 * x[:, 0] - 200 * x[:, 1] + rng.normal(0, 300, n)
    pdf = pd.DataFrame(x, columns=FEATURES).assign(target=y, site_id=1,
                                                   day=pd.date_range("2022-01-01", periods=n).date)
    df = spark.createDataFrame(pdf)
    return df.filter("day < '2022-12-01'").cache(), df.filter("day >= '2022-12-01'").cache()


def _mean_mae(train, test):
    mean = train.agg({"target": "avg"}).first()[0]
    return test.selectExpr(f"avg(abs(target - {mean}))").first()[0]


def test_forest_importance_finds_the_signal(design):
    train, _ = design
    params = {"numTrees": 40, "maxDepth": 8, "featureSubsetStrategy": "all", "bootstrap": True,
              "seed": 42, "maxBins": 64}
    model = fit_forest(train, FEATURES, params)
    imp = dict(zip(FEATURES, model.importances()))
    assert sum(imp.values()) == pytest.approx(1.0, abs=1e-9)
    assert all(v >= 0 for v in imp.values())
    assert sorted(imp, key=imp.get, reverse=True)[:2] == ["a", "b"]
    again = dict(zip(FEATURES, fit_forest(train, FEATURES, params).importances()))
    assert again == imp


def test_forests_of_any_batch_size_are_the_same(design):
    train, _ = design
    params = {"numTrees": 10, "maxDepth": 8, "featureSubsetStrategy": "all", "seed": 42}
    small, large = (fit_forest(train, FEATURES, params | {"maxMemoryInMB": mb}).importances()
                    for mb in (1, 256))
    assert small == pytest.approx(large, abs=1e-9)
    # each of an executor's tasks holds the statistics of a batch, and merges those of the others
    assert all(p["maxMemoryInMB"] <= 256 for p in (FOREST, SELECTION_FOREST))


def test_importances_do_not_depend_on_how_rows_are_dealt(design):
    train, _ = design
    params = {"numTrees": 12, "maxDepth": 8, "featureSubsetStrategy": "all", "seed": 42}
    found, again = (forest_importances(rows, FEATURES, ["site_id", "day"], params)
                    for rows in (train, train.repartition(7, "a")))
    assert found == again
    assert sum(found) == pytest.approx(1.0, abs=1e-9) and min(found) >= 0
    assert sorted(found)[-2:] == [found[1], found[0]]
    # as many trees as one forest of the same size, so about the same importances
    assert found == pytest.approx(fit_forest(train, FEATURES, params).importances(), abs=0.05)


def test_elimination_keeps_the_signal(design):
    train, _ = design
    rows = {f: (r, kept) for f, r, kept in eliminate(train, FEATURES, "target", keep=2)}
    assert rows["a"] == (None, True) and rows["b"] == (None, True)
    assert sorted(r for r, _ in rows.values() if r is not None) == [1, 2, 3]
    untouched = eliminate(train, FEATURES, "target", keep=15)
    assert all(kept for _, _, kept in untouched)


def test_trees_beat_the_mean_and_stay_in_range(design):
    train, test = design
    forest = fit_forest(train, FEATURES, {"numTrees": 30, "maxDepth": 6, "seed": 42,
                                          "featureSubsetStrategy": "all"})
    boosted = fit_boosted(train, FEATURES, "leafwise")
    assert BOOSTED_LEAFWISE["maxDepth"] <= 4
    lo, hi = train.selectExpr("min(target)", "max(target)").first()
    baseline = _mean_mae(train, test)
    for model in (forest, boosted):
        scored = model.predict(test, ["site_id", "day", "target"])
        m = regression_metrics(scored.withColumn("model", scored.target * 0), ["model"]).first()
        assert m.mae < baseline and m.mae <= m.rmse and m.r2 <= 1
    preds = [r.prediction for r in forest.predict(test, ["target"]).collect()]
    assert all(lo <= p <= hi for p in preds)
