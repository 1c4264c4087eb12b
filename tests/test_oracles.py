"""Each job against the DuckDB SQL that states its result, on two data folders.

The 'odd' folder holds nulls, repeated rows and repeated keys; sf0.001 is
the smallest regular folder.
"""

from __future__ import annotations

import pytest

from chillcast.plans import clean, daily, features, ingest
from helpers import assert_frames_match, data_root, duck

CASES = [
    ("ingest_workbook_cells", ingest.ingest_workbook_cells, ingest.INGEST_WORKBOOK_CELLS_SQL,
     ["file_id", "sheet", "row_no", "metric"]),
    ("ingest_rejects", ingest.ingest_rejects, ingest.INGEST_REJECTS_SQL, ["file_id", "sheet"]),
    ("daily_closing_values", daily.daily_closing_values, daily.DAILY_CLOSING_VALUES_SQL,
     ["site_id", "day", "measure"]),
    ("build_daily_table", daily.build_daily_table, daily.BUILD_DAILY_TABLE_SQL,
     ["site_id", "day", "measure"]),
    ("sheet_join_coverage", daily.sheet_join_coverage, daily.SHEET_JOIN_COVERAGE_SQL,
     ["site_id", "day"]),
    ("dataset_summary", daily.dataset_summary, daily.DATASET_SUMMARY_SQL, ["sheet"]),
    ("measure_roles", daily.measure_roles, daily.MEASURE_ROLES_SQL, ["measure"]),
    ("clean_daily_measures", clean.clean_daily_measures, clean.CLEAN_DAILY_MEASURES_SQL,
     ["site_id", "day", "measure"]),
    ("prepare_model_table", features.prepare_model_table, features.PREPARE_MODEL_TABLE_SQL,
     ["site_id", "day"]),
    ("monthly_energy_intensity", features.monthly_energy_intensity,
     features.MONTHLY_ENERGY_INTENSITY_SQL, ["site_id", "month"]),
    ("split_boundary_leakage", features.split_boundary_leakage,
     features.SPLIT_BOUNDARY_LEAKAGE_SQL, ["site_id"]),
]


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
@pytest.mark.parametrize("name,job,sql,key", CASES, ids=[c[0] for c in CASES])
def test_job_matches_sql(spark, folder, name, job, sql, key):
    root = f"{data_root()}/{folder}"
    actual = job(spark, root).toPandas()
    expected = duck(root, sql)
    assert_frames_match(actual, expected, key, rel=1e-7, abs_tol=1e-9)
