"""Approximate and model-based queries against exact or brute-force answers."""

import datetime as dt
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from basket.operators import cohorts, history
from basket.sources.tables import read_purchases

START, END, AS_OF = "2023-01-01", "2024-12-31", "2025-01-01"


@pytest.fixture(scope="module")
def purchases(spark, medium):
    return read_purchases(spark, os.path.join(medium, "purchase_history.parquet"))


def positions(measures, measure, ascending):
    rows = measures.select("client_id", measure).collect()
    key = (lambda r: (r[1], r[0])) if ascending else (lambda r: (-r[1], r[0]))
    return {r[0]: i for i, r in enumerate(sorted(rows, key=key))}


def test_approx_cohort_ltv_within_two_percent(purchases):
    exact = {(r.cohort, r.month): r for r in cohorts.cohort_ltv(purchases, START, END).collect()}
    approx = {(r.cohort, r.month): r for r in cohorts.approx_cohort_ltv(purchases, START, END).collect()}
    assert set(exact) == set(approx)
    for key, e in exact.items():
        a = approx[key]
        assert a.revenue == e.revenue
        assert abs(a.unique_clients_count - e.unique_clients_count) <= 0.02 * e.unique_clients_count


def test_approx_daily_clients_within_two_percent(purchases):
    approx = {r.purchase_date: r for r in history.approx_daily_clients(purchases).collect()}
    exact = purchases.groupBy(F.to_date("purchase_datetime").alias("d")).agg(
        F.count(F.lit(1)).alias("lines"), F.count_distinct("client_id").alias("clients")
    )
    rows = exact.collect()
    assert len(rows) == len(approx)
    for r in rows:
        assert approx[r.d].lines == r.lines
        assert abs(approx[r.d].clients - r.clients) <= 0.02 * r.clients
