"""Column functions: cell text, closing rows, calendar, normal quantiles, fingerprints."""

from __future__ import annotations

import datetime as dt
import statistics

import pytest
from pyspark.sql import functions as F

from chillcast.functions.calendar import day_of_week, is_weekend
from chillcast.functions.fingerprint import fingerprint_columns
from chillcast.functions.text import cell_number, is_closing, text_to_number


def test_text_numbers(spark):
    cases = [("#DIV/0!", None), (" 12 ", 12.0), ("1,5", 1.5), ("1d", None), ("1e3", 1000.0),
             ("1.234,5", 1234.5), ("12.5", 12.5), ("0,0,0", None), ("n/d", None), ("-", None),
             ("—", None), (" 1234.56 ", 1234.56), ("1234,5", 1234.5), ("#N/A", None),
             ("x #VALUE! y", None), (".5", 0.5), ("+3", 3.0), ("inf", None), ("NaN", None),
             ("1_0", None), ("", None), (None, None)]
    df = spark.createDataFrame([(t,) for t, _ in cases], "raw string")
    got = [r[0] for r in df.select(text_to_number(F.col("raw"))).collect()]
    assert got == [v for _, v in cases]


def test_numeric_cell_wins_over_text(spark):
    df = spark.createDataFrame([(12.5, "99"), (None, "1.234,5"), (None, None)],
                               "value double, raw string")
    got = [r[0] for r in df.select(cell_number(F.col("value"), F.col("raw"))).collect()]
    assert got == [12.5, 1234.5, None]


def test_closing_marker_is_a_substring_match(spark):
    d = dt.date(2024, 1, 1)
    rows = [(d, " 23:59:00 "), (d, "23:00:00"), (d, "1900-01-01 23:59:00"), (d, "00:23:59"),
            (d, None), (None, "23:59")]
    df = spark.createDataFrame(rows, "dia date, hora string")
    got = [r[0] for r in df.select(is_closing(F.col("dia"), F.col("hora"))).collect()]
    assert got == [True, False, True, True, False, False]


def test_calendar(spark):
    df = spark.createDataFrame([(dt.date(2024, 1, 1),), (dt.date(2024, 1, 7),)], "d date")
    got = df.select(day_of_week(F.col("d")), is_weekend(F.col("d"))).collect()
    assert [tuple(r) for r in got] == [(0, 0), (6, 1)]


def test_fingerprint_ignores_order_and_partitioning(spark):
    rows = [(1, "a", 1.5, dt.date(2024, 1, 1)), (2, None, -0.0000001, None),
            (3, "c", 12345678.0, dt.date(2023, 5, 6)), (3, "c", 12345678.0, dt.date(2023, 5, 6))]
    schema = "k bigint, s string, x double, d date"
    a = spark.createDataFrame(rows, schema)
    b = spark.createDataFrame(list(reversed(rows)), schema).repartition(3)
    fa = a.agg(*fingerprint_columns(a)).first()
    fb = b.agg(*fingerprint_columns(b)).first()
    assert tuple(fa) == tuple(fb)
    assert fa["rows"] == 4
    changed = spark.createDataFrame([rows[0], rows[1], rows[2], (3, "c", 12345678.5, None)], schema)
    assert changed.agg(*fingerprint_columns(changed)).first()["fingerprint"] != fa["fingerprint"]


def test_fingerprint_row_text_rules(spark):
    import hashlib
    rows = [(7, None, -0.0000004, 2.0000005, dt.date(2024, 2, 29),
             dt.datetime(2024, 1, 2, 3, 4, 5, 678900))]
    df = spark.createDataFrame(rows, "k bigint, s string, x double, y double, d date, t timestamp")
    text = "7|\\N|0.000000|2.000000|2024-02-29|2024-01-02 03:04:05.678900"
    expected = int(hashlib.md5(text.encode()).hexdigest()[:15], 16)
    assert df.agg(*fingerprint_columns(df)).first()["fingerprint"] == str(expected)
