"""Closing-row resolution, the daily table, cleaning and merging, on made-up cells.

All cells below are invented for the tests: two sites, overlapping
workbooks, a sheet without a time column and an unreadable file.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from chillcast.functions import names as N
from chillcast.plans.clean import clean_daily
from chillcast.plans.daily import build_daily, closing_values
from chillcast.plans.ingest import readings, rejects
from chillcast.plans.profile import area_means_of
from helpers import cells, day, headers, workbooks

EE = "Consolidado EE"
KPI = "Consolidado KPI"


@pytest.fixture(scope="module")
def inputs(spark):
    hdr = headers(spark, [
        (1, EE, 1, ["DIA", "HORA", "Frio (Kw)", "Cocina (Kw)"], None),
        (1, KPI, 2, ["DIA", "HORA", "Meta EE Frio"], None),
        (1, "Notas", 3, ["Fecha registro", "Comentario"], None),
        (2, EE, 1, ["DIA", "HORA", "Frio (Kw)", "Cocina (Kw)"], None),
        (3, None, None, None, "File is not a zip file"),
    ])
    wb = workbooks(spark, [(1, 10, "Planta 2022_2023.xlsx"), (2, 10, "Planta 2023_2024.xlsx"),
                           (3, 10, "Planta (copia).xlsx")])
    rows = [
        # file 1, day 1: a partial reading, then the closing row
        (1, 10, EE, 2, day(1), "11:59:00", "Frio (Kw)", None, 500.0),
        (1, 10, EE, 3, day(1), "23:59:00", "Frio (Kw)", None, 1000.0),
        (1, 10, EE, 3, day(1), "23:59:00", "Cocina (Kw)", "1.234,5", None),
        (1, 10, EE, 3, day(1), "23:59:00", "Cocina (Kw)", "1.234,5", None),  # loader repeat
        # file 1, day 2: closing row twice; the later row wins whole, blank included
        (1, 10, EE, 4, day(2), "23:59", "Frio (Kw)", None, 1.0),
        (1, 10, EE, 4, day(2), "23:59", "Cocina (Kw)", None, 2.0),
        (1, 10, EE, 5, day(2), " 23:59:00 ", "Frio (Kw)", None, None),
        (1, 10, EE, 5, day(2), " 23:59:00 ", "Cocina (Kw)", None, 3.0),
        # file 1, KPI sheet on days 2 and 3 only
        (1, 10, KPI, 2, day(2), "1900-01-01 23:59:00", "Meta EE Frio", None, 2.5),
        (1, 10, KPI, 3, day(3), "23:59", "Meta EE Frio", "#DIV/0!", None),
        # file 1, a day without a closing row
        (1, 10, EE, 6, day(4), "12:59:00", "Frio (Kw)", None, 7.0),
        # file 2 has the greater name, so its closing row wins day 1
        (2, 10, EE, 2, day(1), "23:59", "Frio (Kw)", None, 45000.0),
        # a note row and a cell of the unreadable file
        (1, 10, "Notas", 2, None, None, "Comentario", "made-up note", None),
        (3, 10, EE, 2, day(1), "23:59", "Frio (Kw)", None, 1.0),
    ]
    return cells(spark, rows), hdr, wb


def test_readings_skip_notes_unreadable_files_and_repeats(spark, inputs):
    c, h, _ = inputs
    r = readings(c, h).collect()
    assert {x.sheet for x in r} == {EE, KPI}
    assert all(x.file_id != 3 for x in r)
    cocina = [x for x in r if x.metric == "Cocina (Kw)" and x.day == day(1)]
    assert len(cocina) == 1 and cocina[0].number == 1234.5


def test_rejects(spark, inputs):
    _, h, w = inputs
    got = {(r.file_id, r.sheet, r.reason, r.detail) for r in rejects(h, w).collect()}
    assert got == {(1, "Notas", "no_day_or_time", None),
                   (3, None, "unreadable", "File is not a zip file")}


def test_whole_winning_row_and_greatest_file_name(spark, inputs):
    c, h, w = inputs
    got = {(r.day.day, r.measure): (r.value, r.file_id, r.row_no)
           for r in closing_values(c, h, w).collect()}
    # day 1: file 2's name is greater, and its row has no Cocina cell
    assert got[(1, f"{EE}_Frio (Kw)")] == (45000.0, 2, 2)
    assert (1, f"{EE}_Cocina (Kw)") not in got
    # day 2: row 5 wins whole, so Frio is null even though row 4 had a value
    assert got[(2, f"{EE}_Frio (Kw)")] == (None, 1, 5)
    assert got[(2, f"{EE}_Cocina (Kw)")] == (3.0, 1, 5)
    assert got[(3, f"{KPI}_Meta EE Frio")] == (None, 1, 3)
    assert not any(d == 4 for d, _ in got)


def test_daily_table_is_an_outer_join_with_area_totals(spark, inputs):
    c, h, w = inputs
    daily = build_daily(closing_values(c, h, w), max_missing=1.0)
    rows = {(r.day.day): r for r in daily.wide.collect()}
    assert sorted(rows) == [1, 2, 3]
    assert rows[3][f"{EE}_Frio (Kw)"] is None and rows[3][f"{KPI}_Meta EE Frio"] is None
    assert rows[1][f"{KPI}_Meta EE Frio"] is None
    assert daily.area_totals == ["Cocina_total"]
    assert [rows[d]["Cocina_total"] for d in (1, 2, 3)] == [0.0, 3.0, 0.0]


def test_drop_rules(spark):
    data = [(1, day(d), float(d), 0.0, 0.0 if d < 6 else None,
             1.0 if d < 3 else None, 1.0 if d < 2 else None) for d in range(1, 11)]
    df = spark.createDataFrame(data, "site_id bigint, day date, y double, dead double, "
                                     "half_zero double, two double, one double")
    long = df.unpivot(["site_id", "day"], ["y", "dead", "half_zero", "two", "one"], "measure",
                      "value").withColumn("measure", F.when(F.col("measure") == "y", N.TARGET)
                                          .otherwise(F.col("measure")))
    daily = build_daily(long.withColumns({"file_id": F.lit(1), "row_no": F.lit(1)}), 0.5)
    assert {m: rule for m, rule, _ in daily.dropped} == {"dead": "all_zero", "two": "missing",
                                                         "one": "missing"}
    assert "half_zero" in daily.measures
    clean = clean_daily(build_daily(long.withColumns({"file_id": F.lit(1), "row_no": F.lit(1)}),
                                    1.0), max_missing=0.8)
    assert "two" in clean.measures and "one" not in clean.measures


def test_area_means_cover_totals_that_the_daily_table_drops(spark):
    values = [(1, day(d), m, v, 1, 1) for d, y in ((1, 100.0), (2, 50000.0)) for m, v in (
        (N.TARGET, y), ("EE_Cocina (Kw)", 10.0 * d), ("EE_Bodega (Kw)", 0.0))]
    daily = build_daily(spark.createDataFrame(
        values, "site_id bigint, day date, measure string, value double, file_id int, row_no int"))
    assert "Bodega_total" not in daily.measures
    assert sorted(tuple(r) for r in area_means_of(daily).collect()) == [
        ("clean", "Bodega", 0.0, 2), ("clean", "Cocina", 10.0, 1),
        ("raw", "Bodega", 0.0, 2), ("raw", "Cocina", 15.0, 1)]


def test_implausible_limit_and_median_fill(spark):
    rows = [(1, day(1), 39999.0, 1.0), (1, day(2), 40000.0, 5.0), (1, day(3), None, 5.0),
            (1, day(4), -5.0, 3.0), (2, day(1), 10.0, None), (2, day(2), 11.0, None)]
    df = spark.createDataFrame(rows, "site_id bigint, day date, y double, m double")
    long = (df.unpivot(["site_id", "day"], ["y", "m"], "measure", "value")
            .withColumn("measure", F.when(F.col("measure") == "y", N.TARGET)
                        .otherwise(F.col("measure")))
            .withColumns({"file_id": F.lit(1), "row_no": F.lit(1)}))
    clean = clean_daily(build_daily(long, 1.0))
    got = {(r.site_id, r.day.day): (r[N.TARGET], r.m) for r in clean.wide.collect()}
    assert clean.kept.removed_implausible == 2
    assert got == {(1, 1): (39999.0, 1.0), (1, 4): (-5.0, 3.0), (2, 1): (10.0, 2.0),
                   (2, 2): (11.0, 2.0)}


def _closing_rows(spark, store):
    return sorted(tuple(r) for r in store.table().collect())


def _shuffles_by_site(df):
    plan = df._jdf.queryExecution().executedPlan().toString().splitlines()
    return sum("Exchange hashpartitioning(" in line and "site_id" in line for line in plan)


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)
