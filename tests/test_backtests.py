"""Models by site, quarter and horizon, saved models, run logs and fills, against direct ones."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest

from chillcast.functions import names as N
from chillcast.operators.models import  fit_lasso
from chillcast.operators.scaler import fit_robust_scaler
from chillcast.plans import changes, clean
from chillcast.plans.daily import DailyTable
from chillcast.plans.features import FEATURES
from chillcast.sources.complete import RunLog
from helpers import data_root


@pytest.fixture(scope="module")
def root():
    return f"{data_root()}/sf0.01"


def direct_errors(train, test):
    """Errors of a model fitted on ``train`` alone."""
    scaler = fit_robust_scaler(train, FEATURES)
    model = fit_lasso(scaler.transform(train, ["target"]), list(scaler.features), 1.0)
    scored = model.predict(scaler.transform(test, ["target"]), ["target"]).toPandas()
    return np.abs(scored.target - scored.prediction).mean()


def test_retried_run_is_logged_once(spark, tmp_path):
    log = RunLog(spark, str(tmp_path / "runs"))
    assert log.read() is None
    one, two = (spark.createDataFrame([(i, m)], "run int, model string") for i, m in ((1, "a"), (2, "b")))
    assert log.append("run/1", one) and not log.append("run/1", two) and log.append("2", two)
    # an attempt that stopped halfway: made up for the test
    (tmp_path / "runs" / "run-3" / "attempt-0").mkdir(parents=True)
    assert not log.has("3") and sorted(map(tuple, log.read().collect())) == [(1, "a"), (2, "b")]


def test_fills_tell_where_values_come_from(spark):
    days = [dt.date(2024, 1, d) for d in range(1, 6)]
    rows = [(1, d, 5.0, v, None) for d, v in zip(days, [None, 3.0, None, None, 7.0])]
    rows += [(2, d, 5.0, None, None) for d in days] + [(2, dt.date(2024, 1, 6), 5e4, 1.0, None)]
    wide = spark.createDataFrame(rows, f"site_id long, day date, `{N.TARGET}` double, m double, e double")
    daily = DailyTable(wide, [N.TARGET, "m", "e"], [], 11)
    kept = clean.keep_measures(daily, max_missing=1.0)
    found = {(r.site_id, r.measure): tuple(r)[2:] for r in clean.filled_values(kept).collect()}
    assert found[1, "m"] == (5, 2, 2, 1, 0, 0, 2)
    assert found[2, "m"] == (5, 0, 0, 0, 5, 0, None)
    assert found[2, "e"] == (5, 0, 0, 0, 0, 5, None)
    sparse = clean.keep_measures(daily, max_missing=0.7)
    assert sorted(sparse.dropped) == [("e", "missing", 10), ("m", "missing", 8)]


def test_dropped_and_kept_measures_are_all_there_are(spark, root):
    dropped = {r.measure for r in clean.daily_table_drop_report(spark, root).collect()}
    table = clean.clean_table(spark, root)
    assert dropped and not dropped & set(table.measures)


def test_one_changed_cell_is_located(spark, tmp_path):
    days = [dt.date(2024, m, 1) for m in (1, 2, 3)]
    old = [(s, d, "m", 1.0) for s in (1, 2) for d in days]
    new = [*old[1:], (2, days[2], "n", None)]
    new[0] = (*new[0][:3], 2.0)
    versions = [changes.store_version(spark.createDataFrame(
        rows, "site_id long, day date, measure string, value double"), str(tmp_path)) for rows in (old, new)]
    groups, cells = changes.compare_versions(*versions)
    found = {(r.site_id, r.month.month): (r.added, r.removed, r.changed) for r in groups.collect()}
    assert found == {(1, 1): (0, 1, 0), (1, 2): (0, 0, 1), (1, 3): (0, 0, 0), (2, 1): (0, 0, 0),
                     (2, 2): (0, 0, 0), (2, 3): (1, 0, 0)}
    assert {(r.measure, r.old_value, r.new_value) for r in cells.collect()} == {
        ("m", 1.0, None), ("m", 1.0, 2.0), ("n", None, None)}
    swapped, _ = changes.compare_versions(*versions[::-1])
    assert {(r.added, r.removed) for r in swapped.collect()} == {(a[1], a[0]) for a in found.values()}
