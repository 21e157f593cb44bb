"""Batch loads: whole-day replacement, idempotence, resume, and the history tables."""

import datetime as dt
import json
import os
import tempfile

from pyspark.sql import functions as F

from basket.operators import feed, history
from basket.plans import loads
from basket.schema import FETCH_SCHEMA
from basket.sources.tables import read_fetches, read_purchases

# A made-up purchase record for the fetch logs built below.
RECORD = {
    "client_id": 1,
    "gender": "F",
    "product_id": 7,
    "quantity": 2,
    "price_per_item": 10,
    "discount_per_item": 1,
    "total_price": 18,
    "purchase_datetime": "2025-01-01",
    "purchase_time_as_seconds_from_midnight": 3661,
}


def fresh_dir():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def rows_of(df):
    return sorted(tuple(r) for r in df.drop("created_at").collect())


def fetch_log(spark, rows):
    return spark.createDataFrame(rows, FETCH_SCHEMA)


def test_backfill_is_idempotent_and_resumable(spark, medium):
    fetches = read_fetches(spark, os.path.join(medium, "feed_fetches.parquet"))
    warehouse = fresh_dir()
    at = dt.datetime(2025, 4, 1, 7)
    first = rows_of(loads.backfill_load(spark, fetches, warehouse, "2025-01-01", "2025-04-01", at, days_per_batch=45))
    again = rows_of(loads.backfill_load(spark, fetches, warehouse, "2025-01-01", "2025-04-01", at, days_per_batch=20))
    resumed = rows_of(
        loads.backfill_load(spark, fetches, warehouse, "2025-01-01", "2025-04-01", at, days_per_batch=45, resume=True)
    )
    assert first == again == resumed
    checked = feed.check_records(feed.decode_feed(fetches))
    expected = rows_of(feed.in_days(feed.accepted_records(checked, at), "2025-01-01", "2025-04-01"))
    assert first == expected
    audit = loads.read_loaded(spark, warehouse, "audit")
    assert audit.count() == 90
    quarantine = loads.read_loaded(spark, warehouse, "quarantine")
    assert quarantine.count() + len(first) == checked.count()


def test_reload_replaces_whole_days_and_clears_emptied_days(spark):
    warehouse = fresh_dir()
    day1, day2 = dt.date(2025, 1, 1), dt.date(2025, 1, 2)
    rec2 = dict(RECORD, purchase_datetime="2025-01-02", purchase_time_as_seconds_from_midnight=86405)
    log = fetch_log(
        spark,
        [
            (1, day1, 1, dt.datetime(2025, 1, 2, 7), 200, 5, json.dumps([RECORD, RECORD])),
            (2, day2, 1, dt.datetime(2025, 1, 3, 7), 200, 5, json.dumps([rec2])),
        ],
    )
    loads.backfill_load(spark, log, warehouse, day1, dt.date(2025, 1, 3))
    table = loads.read_loaded(spark, warehouse)
    assert sorted((r.source_date, r.purchase_datetime) for r in table.collect()) == [
        (day1, dt.datetime(2025, 1, 1, 1, 1, 1)),
        (day1, dt.datetime(2025, 1, 1, 1, 1, 1)),
        (day2, dt.datetime(2025, 1, 3, 0, 0, 5)),
    ]
    # Day 1 is fetched again and now answers []: the day ends empty; day 2 is untouched.
    refetch = log.unionByName(fetch_log(spark, [(3, day1, 1, dt.datetime(2025, 1, 9, 7), 200, 5, "[]")]))
    loads.backfill_load(spark, refetch, warehouse, day1, day2)
    table = loads.read_loaded(spark, warehouse)
    assert [(r.source_date, r.id) for r in table.collect()] == [(day2, table.first().id)]
    assert table.first().source_date == day2


def test_start_after_end_loads_nothing(spark):
    warehouse = fresh_dir()
    log = fetch_log(spark, [(1, dt.date(2025, 1, 1), 1, dt.datetime(2025, 1, 2, 7), 200, 5, json.dumps([RECORD]))])
    assert loads.backfill_load(spark, log, warehouse, "2025-01-05", "2025-01-01").count() == 0


def test_daily_load_takes_the_day_before(spark):
    warehouse = fresh_dir()
    day = dt.date(2025, 1, 1)
    log = fetch_log(spark, [(1, day, 1, dt.datetime(2025, 1, 2, 7), 200, 5, json.dumps([RECORD]))])
    out = loads.daily_load(spark, log, warehouse, "2025-01-02")
    assert [r.source_date for r in out.collect()] == [day]
    assert loads.daily_load(spark, log, warehouse, "2025-01-05").count() == 0
    audit = {r.source_date: r.requests for r in loads.read_loaded(spark, warehouse, "audit").collect()}
    assert audit == {day: 1, dt.date(2025, 1, 4): 0}


def test_history_migration_and_unified_ids(spark, small):
    warehouse = fresh_dir()
    legacy = read_purchases(spark, os.path.join(small, "purchase_history.parquet"))
    migrated = loads.migrate_history(spark, legacy, warehouse)
    assert migrated.count() == legacy.count()
    assert migrated.where(F.col("source_date") != F.to_date("purchase_datetime")).count() == 0
    fetches = read_fetches(spark, os.path.join(small, "feed_fetches.parquet"))
    loads.backfill_load(spark, fetches, warehouse, "2025-01-01", "2025-04-01")
    unified = loads.unified_purchases(spark, warehouse)
    total = unified.count()
    assert unified.select("id").distinct().count() == total
    assert unified.where(F.col("origin") == "history").count() == legacy.count()


def test_replays_are_dropped_but_repeat_purchases_kept(spark):
    from basket.schema import FACT_SCHEMA
    from decimal import Decimal as D

    # Made-up legacy rows: line A loaded twice (a replay), line B bought twice in one load.
    def row(i, client, created):
        return (i, client, "F", 1, 1, D("1.00"), None, D("1.00"), dt.datetime(2023, 1, 1, 10), created)

    first, second = dt.datetime(2023, 1, 2, 7), dt.datetime(2023, 3, 15, 11)
    data = [row(1, 1, first), row(2, 1, second), row(3, 2, first), row(4, 2, first), row(5, 3, None), row(6, 3, first)]
    df = spark.createDataFrame(data, FACT_SCHEMA)
    kept = sorted(r.id for r in history.history_without_replays(df).collect())
    assert kept == [1, 3, 4, 5]
    repeats = {r.client_id: (r.groups, r.extra_lines, r.loads) for r in history.client_repeat_lines(df).collect()}
    assert repeats == {1: (1, 1, 2), 2: (1, 1, 1), 3: (1, 1, 1)}


def test_fact_table_declared_with_comments(spark):
    from basket.sources.warehouse import create_purchases_table

    path = os.path.join(fresh_dir(), "purchases")
    create_purchases_table(spark, "purchases_with_comments", path)
    described = {r.col_name: r.comment for r in spark.sql("DESCRIBE TABLE purchases_with_comments").collect()}
    assert described["total_price"].startswith("Line total")
    assert "source_date" in described


def test_replays_with_hot_lines_split(spark, small):
    from basket.operators import history

    legacy = read_purchases(spark, os.path.join(small, "purchase_history.parquet"))
    plain = sorted(r.id for r in history.history_without_replays(legacy).collect())
    # Every line seen more than once counts as hot here.
    salted = sorted(r.id for r in history.history_without_replays(legacy, hot_rows=1).collect())
    assert salted == plain
