"""Builders of small input tables, DuckDB views over the test tables, and frame comparison."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import numpy as np
import pandas as pd

from chillcast.sources.tables import METER_CELLS, SHEET_HEADERS, WORKBOOKS

LOADED = dt.datetime(2024, 1, 1, 0, 0, 0)


def cells(spark, rows):
    """rows: (file_id, site_id, sheet, row_no, dia, hora, metric, raw, value[, loaded_at])."""
    full = [tuple(r) + ((LOADED,) if len(r) == 9 else ()) for r in rows]
    return spark.createDataFrame(full, METER_CELLS)


def headers(spark, rows):
    """rows: (file_id, sheet, position, header, read_error)."""
    return spark.createDataFrame(rows, SHEET_HEADERS)


def workbooks(spark, rows):
    """rows: (file_id, site_id, file_name)."""
    full = [(f, s, n, LOADED, 1, None, None) for f, s, n in rows]
    return spark.createDataFrame(full, WORKBOOKS)


def day(d: int) -> dt.date:
    return dt.date(2024, 1, d)


TABLES = ["sites", "workbooks", "sheet_headers", "meter_cells", "model_registry", "model_terms"]


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        raise RuntimeError("set TEST_DATA_DIR to the folder holding sf0.001, sf0.01 and sf0.1")
    return root


def duck(folder: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con.execute(sql).df()


def _norm(v):
    if v is None or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (np.ndarray, list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, pd.Timestamp):
        return v.date() if v == v.normalize() else v.to_pydatetime()
    if isinstance(v, np.generic):
        return v.item()
    return v


def assert_frames_match(actual: pd.DataFrame, expected: pd.DataFrame, key: list[str],
                        rel: float = 1e-9, abs_tol: float = 1e-9) -> None:
    """Same rows (by key) and values, floats within tolerance, nulls equal to NaN."""
    assert list(actual.columns) == list(expected.columns), (list(actual.columns),
                                                            list(expected.columns))
    assert len(actual) == len(expected), f"rows: {len(actual)} vs {len(expected)}"
    a = [tuple(_norm(v) for v in r) for r in actual.itertuples(index=False)]
    e = [tuple(_norm(v) for v in r) for r in expected.itertuples(index=False)]
    idx = [list(actual.columns).index(k) for k in key]

    def sort_key(r):
        return tuple((x is None, str(x)) for x in (r[i] for i in idx))

    a.sort(key=sort_key)
    e.sort(key=sort_key)
    for ra, re_ in zip(a, e):
        for col, x, y in zip(actual.columns, ra, re_):
            if isinstance(x, float) or isinstance(y, float):
                if x is None or y is None:
                    assert x is None and y is None, (col, ra, re_)
                elif math.isinf(x) or math.isinf(y):
                    assert x == y, (col, ra, re_)
                else:
                    assert math.isclose(x, y, rel_tol=rel, abs_tol=abs_tol), (col, ra, re_)
            else:
                assert x == y, (col, ra, re_)
