"""Plan properties that matter at scale: pushed filters, pruned columns, no Python in the plan."""

import contextlib
import io

import pytest

from basket.plans import reports


@pytest.fixture(autouse=True)
def full_metadata(spark):
    """Print scan metadata (pushed filters, read schema) in full."""
    previous = spark.conf.get("spark.sql.maxMetadataStringLength")
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    yield
    spark.conf.set("spark.sql.maxMetadataStringLength", previous)


def plan_text(df):
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


@pytest.mark.parametrize("name", ["cohort_ltv", "cohort_activity", "client_measures", "product_period_sales"])
def test_period_filter_reaches_the_scan(spark, small, name):
    text = plan_text(getattr(reports, name)(spark, small))
    assert "PushedFilters: [IsNotNull(purchase_datetime), GreaterThanOrEqual(purchase_datetime" in text
    assert "LessThan(purchase_datetime" in text


@pytest.mark.parametrize("name", ["cohort_ltv", "cohort_retention", "cohort_cumulative_ltv", "client_repeat_lines"])
def test_purchases_are_scanned_once(spark, small, name):
    assert plan_text(getattr(reports, name)(spark, small)).count("FileScan parquet") == 1


def test_columns_are_pruned(spark, small):
    text = plan_text(reports.cohort_ltv(spark, small))
    assert "ReadSchema: struct<client_id:int,total_price:decimal(10,2),purchase_datetime:timestamp_ntz>" in text


@pytest.mark.parametrize("name", ["abc_xyz", "rfm", "cohort_ltv", "load_audit", "history_without_replays"])
def test_no_python_in_plans(spark, small, name):
    text = plan_text(getattr(reports, name)(spark, small))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert node not in text
