"""Each standard report against its reference SQL run by DuckDB over the same tables."""

import os

import pytest

from basket.plans import reference_sql, reports
from tests.compare import assert_same, duck
from tests.conftest import data_root

REPORTS = reference_sql.names()


@pytest.mark.parametrize("name", REPORTS)
def test_report_matches_reference_sql(spark, medium, name):
    result = getattr(reports, name)(spark, medium)
    expected = duck(medium, reference_sql.load(name))
    assert_same(result, expected)


@pytest.mark.parametrize("name", REPORTS)
def test_report_matches_reference_sql_on_odd_rows(spark, name):
    """The same on tables with nulls, repeated rows and repeated keys."""
    folder = os.path.join(data_root(), "odd")
    if not os.path.isdir(folder):
        pytest.skip("no odd tables")
    assert_same(getattr(reports, name)(spark, folder), duck(folder, reference_sql.load(name)))


def test_cohort_activity_salted_matches_reference_sql(spark, medium):
    from basket.operators import cohorts

    # A low threshold makes the wholesale account and other busy clients "hot".
    result = cohorts.cohort_activity(reports.purchases(spark, medium), reports.REPORT_START, reports.REPORT_END, hot_rows=100)
    assert_same(result, duck(medium, reference_sql.load("cohort_activity")))
