"""The four dashboard analyses on fifteen hand-built purchase lines with known answers.

The rows are made up for the test: revenue shares land exactly on 0.8 and
0.95, coefficients of variation exactly on 0.1 and 0.25, clients tie across
tile boundaries, and purchases sit on both edges of the period.
"""

import datetime as dt
from decimal import Decimal as D

import pytest

from basket.operators import cohorts
from basket.schema import FACT_SCHEMA

START, END = "2023-01-01", "2023-03-31"

ROWS = [
    (1, 1, "F", 1, 5, "60.00", "10.00", "250.00", "2023-01-01 00:00:00"),
    (2, 2, "M", 1, 5, "50.00", "0.00", "250.00", "2023-02-10 12:00:00"),
    (3, 1, "F", 2, 1, "90.00", "0.00", "90.00", "2023-01-01 18:30:00"),
    (4, 1, "F", 2, 1, "100.00", "0.00", "100.00", "2023-02-05 09:00:00"),
    (5, 3, "F", 2, 1, "120.00", "10.00", "110.00", "2023-03-31 23:59:59"),
    (6, 2, "M", 3, 1, "37.50", "0.00", "37.50", "2023-01-20 10:00:00"),
    (7, 3, "F", 3, 1, "50.00", "0.00", "50.00", "2023-02-14 11:00:00"),
    (8, 1, "F", 3, 1, "62.50", "0.00", "62.50", "2023-03-03 08:00:00"),
    (9, 4, None, 4, 1, "10.00", "0.00", "10.00", "2023-01-15 13:00:00"),
    (10, 4, None, 4, 1, "40.00", "0.00", "40.00", "2023-03-15 13:00:00"),
    (11, 2, "M", 5, 1, "5.00", "5.00", "0.00", "2023-01-20 10:05:00"),
    (12, 2, "M", 5, 1, "5.00", "5.00", "0.00", "2023-02-10 12:05:00"),
    (13, 5, "M", 6, 1, "900.05", "0.00", "900.05", "2023-02-28 20:00:00"),
    (14, 3, "F", 1, 1, "50.00", "0.00", "50.00", "2022-12-31 23:59:59"),
    (15, 5, "M", 6, 1, "900.00", "0.00", "900.00", "2023-04-01 00:00:00"),
]


@pytest.fixture(scope="module")
def purchases(spark):
    data = [
        (i, c, g, p, q, D(pr), D(di), D(t), dt.datetime.fromisoformat(ts), None)
        for i, c, g, p, q, pr, di, t, ts in ROWS
    ]
    return spark.createDataFrame(data, FACT_SCHEMA)


def test_cohort_activity(purchases):
    got = [tuple(r) for r in cohorts.cohort_activity(purchases, START, END).collect()]
    d = dt.date
    expected = {
        1: (d(2023, 1, 1), [d(2023, 1, 1), d(2023, 1, 1), d(2023, 2, 5), d(2023, 3, 3)]),
        2: (d(2023, 1, 20), [d(2023, 1, 20), d(2023, 1, 20), d(2023, 2, 10), d(2023, 2, 10)]),
        3: (d(2023, 2, 14), [d(2023, 2, 14), d(2023, 3, 31)]),
        4: (d(2023, 1, 15), [d(2023, 1, 15), d(2023, 3, 15)]),
        5: (d(2023, 2, 28), [d(2023, 2, 28)]),
    }
    flat = [(c, first, day) for c, (first, days) in expected.items() for day in days]
    assert got == flat


def test_cohort_ltv(purchases):
    ts = dt.datetime
    got = [tuple(r) for r in cohorts.cohort_ltv(purchases, START, END).collect()]
    assert got == [
        (ts(2023, 1, 1), ts(2023, 1, 1), D("387.50"), 3, D("129.17")),
        (ts(2023, 1, 1), ts(2023, 2, 1), D("350.00"), 2, D("175.00")),
        (ts(2023, 1, 1), ts(2023, 3, 1), D("102.50"), 2, D("51.25")),
        (ts(2023, 2, 1), ts(2023, 2, 1), D("950.05"), 2, D("475.03")),
        (ts(2023, 2, 1), ts(2023, 3, 1), D("110.00"), 1, D("110.00")),
    ]


def test_cohort_activity_with_hot_clients_split(purchases):
    # Every client with more than one line counts as hot here, so its lines are salted.
    plain = sorted(tuple(r) for r in cohorts.cohort_activity(purchases, START, END, order=False).collect())
    salted = sorted(tuple(r) for r in cohorts.cohort_activity(purchases, START, END, order=False, hot_rows=1).collect())
    assert salted == plain
