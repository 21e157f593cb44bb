"""Preset validation and preset runs against the single-period analyses."""

import datetime as dt
import os

import pytest

from basket.operators import cohorts, presets
from basket.schema import PRESET_SCHEMA
from basket.sources.tables import read_presets, read_purchases


@pytest.fixture(scope="module")
def tables(spark, small):
    return (
        read_purchases(spark, os.path.join(small, "purchase_history.parquet")),
        read_presets(spark, os.path.join(small, "report_presets.parquet")),
    )


def test_validation_rules(spark):
    d = dt.date
    rows = [
        (1, " ABC_XYZ ", d(2023, 1, 1), d(2023, 12, 31), " Month", None, "ok"),
        (2, "abc_xyz", d(2023, 1, 1), d(2023, 12, 31), "month", None, "same as 1"),
        (3, "sales_map", d(2023, 1, 1), d(2023, 12, 31), None, None, "unknown analysis"),
        (4, "rfm", d(2023, 1, 1), None, None, None, "open end"),
        (5, "rfm", d(2023, 12, 31), d(2023, 1, 1), None, None, "reversed"),
        (6, "abc_xyz", d(2023, 1, 1), d(2023, 12, 31), "fortnight", None, "bad scale"),
        (7, "abc_xyz", d(2023, 1, 1), d(2023, 12, 31), None, None, "no scale"),
        (8, "Cohort_LTV", d(2023, 1, 1), d(2023, 3, 31), "month", None, "scale ignored"),
    ]
    checked = {r.preset_id: r for r in presets.preset_validation(spark.createDataFrame(rows, PRESET_SCHEMA)).collect()}
    assert (checked[1].analysis, checked[1].scale, checked[1].valid) == ("abc_xyz", "month", True)
    assert checked[2].problem == "duplicate"
    assert checked[3].problem == "unknown_analysis"
    assert checked[4].problem == "missing_dates"
    assert checked[5].problem == "reversed_period"
    assert checked[6].problem == "unknown_scale"
    assert checked[7].problem == "unknown_scale"
    assert (checked[8].analysis, checked[8].scale, checked[8].valid) == ("cohort_ltv", None, True)


def _rows(rows, skip=0):
    """Rows as tuples, doubles rounded (sums in another order differ in the last bits)."""
    return sorted(tuple(round(v, 9) if isinstance(v, float) else v for v in tuple(r)[skip:]) for r in rows)


def _valid(presets_df, analysis):
    return presets.valid_presets(presets_df, analysis).collect()


def test_preset_cohorts_equal_single_runs(tables):
    purchases, presets_df = tables
    ltv = presets.preset_cohort_ltv(purchases, presets_df)
    for p in _valid(presets_df, "cohort_ltv"):
        single = cohorts.cohort_ltv(purchases, p.start_date, p.end_date, order=False)
        got = _rows(ltv.where(ltv.preset_id == p.preset_id).collect(), 1)
        assert got == _rows(single.collect()), p.preset_id
    act = presets.preset_cohort_activity(purchases, presets_df)
    for p in _valid(presets_df, "cohort_activity"):
        single = cohorts.cohort_activity(purchases, p.start_date, p.end_date, order=False)
        got = _rows(act.where(act.preset_id == p.preset_id).collect(), 1)
        assert got == _rows(single.collect()), p.preset_id


def test_dashboard_refresh_counts_rows_per_preset(spark, tables):
    import tempfile

    from basket.plans import dashboard

    purchases, presets_df = tables
    results = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    out = {r.preset_id: r for r in dashboard.dashboard_refresh(spark, purchases, presets_df, results).collect()}
    assert len(out) == presets_df.count()
    runs = {
        "abc_xyz": presets.preset_abc_xyz,
        "rfm": presets.preset_rfm,
        "cohort_ltv": presets.preset_cohort_ltv,
        "cohort_activity": presets.preset_cohort_activity,
    }
    expected = {}
    for run in runs.values():
        for r in run(purchases, presets_df).groupBy("preset_id").count().collect():
            expected[r.preset_id] = r["count"]
    for pid, row in out.items():
        assert row.result_rows == (expected.get(pid, 0) if row.valid else 0), pid
    assert any(not r.valid for r in out.values())
    # a second refresh replaces the result tables instead of appending
    dashboard.dashboard_refresh(spark, purchases, presets_df, results)
    written = spark.read.parquet(os.path.join(results, "rfm")).count()
    assert written == sum(v for k, v in expected.items() if out[k].analysis == "rfm")
