"""Feed operators against the plain-Python statement of the rules, plus crafted load cases."""

import datetime as dt
import decimal
import json
import os

import pytest

from basket.operators import feed
from basket.schema import FETCH_SCHEMA, RAW_FIELDS
from basket.sources.tables import read_fetches
from tests import feed_reference as ref
from tests.conftest import data_root

FEED_START = dt.date(2025, 1, 1)
FEED_END = dt.date(2025, 4, 1)
FOLDERS = ["sf0.01", "odd"]


def fetch_path(folder):
    path = os.path.join(data_root(), folder, "feed_fetches.parquet")
    if not os.path.exists(path):
        pytest.skip(f"no {folder} tables")
    return path


def same_text(spark_text, py_value):
    if py_value is None or spark_text is None:
        return spark_text is None and py_value is None
    if isinstance(py_value, (int, decimal.Decimal)) and not isinstance(py_value, bool):
        try:
            return decimal.Decimal(spark_text) == decimal.Decimal(py_value)
        except decimal.InvalidOperation:
            return False
    return spark_text == py_value


@pytest.mark.parametrize("folder", FOLDERS)
def test_answers_match_reference(spark, folder):
    path = fetch_path(folder)
    got = {(r.source_date, r.page): r for r in feed.feed_answers(read_fetches(spark, path)).collect()}
    want = ref.answers(ref.load_fetches(path))
    assert set(got) == set(want)
    for key, a in want.items():
        row = got[key]
        assert row.fetch_id == a["chosen"]["fetch_id"]
        assert row.attempts == a["attempts"]
        assert row.records == len(ref.parse_array(a["chosen"]["body"]))


@pytest.mark.parametrize("folder", FOLDERS)
def test_decode_type_and_check_match_reference(spark, folder):
    path = fetch_path(folder)
    checked = feed.check_records(feed.decode_feed(read_fetches(spark, path)))
    got = {(r.fetch_id, r.line_no): r for r in checked.collect()}
    want = ref.checked(ref.load_fetches(path))
    assert len(got) == len(want)
    for w in want:
        g = got[(w["fetch_id"], w["line_no"])]
        for name in RAW_FIELDS:
            assert same_text(g[name], w[name]), (name, g[name], w[name])
        for name, value in w["typed"].items():
            assert g[f"t_{name}"] == value, (name, g[f"t_{name}"], value, w)
        assert list(g.violations) == w["violations"], (g, w)


@pytest.mark.parametrize("folder", FOLDERS)
def test_audit_matches_reference(spark, folder):
    path = fetch_path(folder)
    fetches = read_fetches(spark, path)
    checked = feed.check_records(feed.decode_feed(fetches))
    got = {r.source_date: r.asDict() for r in feed.load_audit(fetches, checked, FEED_START, FEED_END).collect()}
    want = ref.audit(ref.load_fetches(path), FEED_START, FEED_END)
    assert set(got) == set(want)
    for day, counts in want.items():
        assert {k: got[day][k] for k in counts} == counts, day
        assert got[day]["accepted"] + got[day]["rejected"] == got[day]["fetched"]


def test_accepted_ids_unique_and_stable(spark):
    path = fetch_path("sf0.01")
    checked = feed.check_records(feed.decode_feed(read_fetches(spark, path)))
    a = feed.accepted_records(checked, dt.datetime(2025, 4, 1, 7, 0))
    b = feed.accepted_records(checked, dt.datetime(2025, 4, 2, 7, 0))
    ids_a = sorted(r.id for r in a.select("id").collect())
    ids_b = sorted(r.id for r in b.select("id").collect())
    assert ids_a == ids_b
    assert len(set(ids_a)) == len(ids_a)
    assert a.select("created_at").distinct().count() == 1


# Records made up for the tests below: one base record and variations of it.
BASE = {
    "client_id": 1,
    "gender": "F",
    "product_id": 7,
    "quantity": 2,
    "price_per_item": 10,
    "discount_per_item": 1,
    "total_price": 18,
    "purchase_datetime": "2023-01-15",
    "purchase_time_as_seconds_from_midnight": 3661,
}

CASES = [
    ({}, []),
    ({"purchase_time_as_seconds_from_midnight": 86405}, []),
    ({"discount_per_item": 10, "total_price": 0}, []),
    ({"price_per_item": "10.004"}, []),
    ({"price_per_item": "10.005", "total_price": "18.01"}, ["total_mismatch"]),
    ({"gender": "X"}, []),
    ({"gender": "MF"}, ["bad_gender"]),
    ({"gender": "M "}, []),
    ({"gender": None}, []),
    ({"discount_per_item": None}, []),
    ({"client_id": None}, ["bad_client_id"]),
    ({"client_id": "abc"}, ["bad_client_id"]),
    ({"client_id": 2147483648}, ["bad_client_id"]),
    ({"client_id": " 12 "}, []),
    ({"client_id": "１２３"}, ["bad_client_id"]),
    ({"quantity": 2.5}, ["bad_quantity"]),
    ({"quantity": "7.0"}, ["bad_quantity"]),
    ({"discount_per_item": "abc"}, ["bad_discount"]),
    ({"discount_per_item": "nan"}, ["bad_discount"]),
    ({"price_per_item": 100000000}, ["bad_price"]),
    ({"quantity": 0, "total_price": 0}, ["quantity_not_positive"]),
    ({"discount_per_item": -1, "total_price": 22}, ["negative_discount"]),
    ({"discount_per_item": 11, "total_price": -2}, ["negative_total", "discount_above_price"]),
    ({"total_price": "18.01"}, ["total_mismatch"]),
    ({"purchase_datetime": "2023-02-30"}, ["bad_purchase_datetime"]),
    ({"purchase_datetime": "15.01.2023"}, ["bad_purchase_datetime"]),
    ({"purchase_time_as_seconds_from_midnight": None}, ["bad_purchase_datetime"]),
    ({"promo_code": "PROMO-" * 50}, []),
]


def fetch_log(spark, bodies):
    rows = [
        (i + 1, dt.date(2023, 1, 15), 1, dt.datetime(2023, 1, 16, 7, 0, i), 200, 100, body)
        for i, body in enumerate(bodies)
    ]
    return spark.createDataFrame(rows, FETCH_SCHEMA)


def test_load_cases(spark):
    records = []
    for change, _ in CASES:
        rec = dict(BASE)
        rec.update(change)
        records.append(rec)
    records.append("not an object")
    records.append(BASE)
    body = json.dumps(records)
    checked = feed.check_records(feed.decode_feed(fetch_log(spark, [body])))
    rows = {r.line_no: r for r in checked.collect()}
    for i, (change, expected) in enumerate(CASES):
        assert list(rows[i].violations) == expected, (change, rows[i])
    non_object = rows[len(CASES)]
    assert all(non_object[name] is None for name in RAW_FIELDS)
    assert rows[0].t_purchase_datetime == dt.datetime(2023, 1, 15, 1, 1, 1)
    assert rows[1].t_purchase_datetime == dt.datetime(2023, 1, 16, 0, 0, 5)
    assert rows[3].t_price_per_item == decimal.Decimal("10.00")
    assert rows[len(CASES) + 1].violations == [] and rows[0].violations == []


def test_answers_are_decoded_and_values_converted_once(spark):
    decoded = feed.decode_feed(fetch_log(spark, [json.dumps([BASE])]))
    typed, checked = (df._jdf.queryExecution().optimizedPlan().toString() for df in (feed.typed_records(decoded), feed.check_records(decoded)))
    filters = [line for line in checked.splitlines() if "Filter" in line.split("(")[0]]
    assert not [line for line in filters if "from_json" in line]
    assert checked.count("gettimestamp(") == typed.count("gettimestamp(") > 0


def test_choice_of_answers_and_bad_bodies(spark):
    good = json.dumps([BASE, BASE])
    rows = [
        (1, dt.date(2023, 1, 15), 1, dt.datetime(2023, 1, 16, 7, 0), 502, 10, "<html>502</html>"),
        (2, dt.date(2023, 1, 15), 1, dt.datetime(2023, 1, 16, 7, 5), 200, 10, good[:-5]),
        (3, dt.date(2023, 1, 15), 1, dt.datetime(2023, 1, 16, 7, 10), 200, 10, good),
        (4, dt.date(2023, 1, 15), 2, dt.datetime(2023, 1, 16, 7, 10), None, None, None),
        (5, dt.date(2023, 1, 16), 1, dt.datetime(2023, 1, 17, 7, 0), 200, 10, "[]"),
        (6, dt.date(2023, 1, 16), 1, dt.datetime(2023, 1, 18, 7, 0), 200, 10, json.dumps([BASE])),
        (7, dt.date(2023, 1, 16), 1, dt.datetime(2023, 1, 18, 7, 0), 200, 10, "[]"),
    ]
    fetches = spark.createDataFrame(rows, FETCH_SCHEMA)
    answers = {(r.source_date, r.page): r for r in feed.feed_answers(fetches).collect()}
    assert answers[(dt.date(2023, 1, 15), 1)].fetch_id == 3
    assert answers[(dt.date(2023, 1, 15), 1)].attempts == 3
    assert (dt.date(2023, 1, 15), 2) not in answers
    # equal request times: the larger fetch id wins, even with fewer records
    assert answers[(dt.date(2023, 1, 16), 1)].fetch_id == 7
    assert answers[(dt.date(2023, 1, 16), 1)].records == 0
    decoded = feed.decode_feed(fetches)
    assert decoded.count() == 2
    audit = {r.source_date: r for r in feed.load_audit(fetches, feed.check_records(decoded), "2023-01-14", "2023-01-18").collect()}
    assert audit[dt.date(2023, 1, 14)].requests == 0
    assert audit[dt.date(2023, 1, 15)].failed_requests == 3
    assert audit[dt.date(2023, 1, 15)].pages_without_answer == 1
    assert audit[dt.date(2023, 1, 16)].fetched == 0
    missing = {r.source_date for r in feed.missing_feed_days(fetches, "2023-01-14", "2023-01-18").collect()}
    assert missing == {dt.date(2023, 1, 14), dt.date(2023, 1, 15), dt.date(2023, 1, 17)}


def test_schema_check_and_refetch_changes(spark):
    extra = dict(BASE, promo_code="X")
    lacking = {k: v for k, v in BASE.items() if k != "discount_per_item"}
    with_null = dict(BASE, gender=None)
    rows = [
        (1, dt.date(2023, 1, 15), 1, dt.datetime(2023, 1, 16, 7, 0), 200, 10, json.dumps([BASE, extra])),
        (2, dt.date(2023, 1, 15), 1, dt.datetime(2023, 1, 20, 7, 0), 200, 10, json.dumps([extra, lacking, with_null, extra])),
    ]
    fetches = spark.createDataFrame(rows, FETCH_SCHEMA)
    drift = {(r.fetch_id, r.field, r.kind): r.records for r in feed.feed_schema_check(fetches).collect()}
    assert drift == {(2, "promo_code", "undeclared"): 2, (2, "discount_per_item", "missing"): 1}
    change = feed.refetch_changes(fetches).collect()
    assert len(change) == 1
    c = change[0]
    assert (c.first_fetch_id, c.chosen_fetch_id, c.first_records, c.chosen_records) == (1, 2, 2, 4)
    # chosen: extra x2, lacking, with_null; first: BASE, extra
    assert (c.added, c.removed) == (3, 1)


@pytest.mark.parametrize("folder", FOLDERS)
def test_drift_refetches_and_late_records_match_reference(spark, folder):
    path = fetch_path(folder)
    fetches = read_fetches(spark, path)
    log = ref.load_fetches(path)
    drift = {(r.fetch_id, r.field, r.kind): r.records for r in feed.feed_schema_check(fetches).collect()}
    assert drift == ref.schema_drift(log)
    changes = {
        (r.source_date, r.page): (r.first_fetch_id, r.chosen_fetch_id, r.first_records, r.chosen_records, r.added, r.removed)
        for r in feed.refetch_changes(fetches).collect()
    }
    assert changes == ref.refetch_changes(log)
    accepted = feed.accepted_records(feed.check_records(feed.decode_feed(fetches)), dt.datetime(2025, 4, 1))
    late = {(r.source_date, r.purchase_date): r.records for r in feed.late_records(accepted).collect()}
    assert late == ref.late(log)
