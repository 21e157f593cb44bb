"""Batch loads of the purchase feed: backfill a range of days, or the day before a run date.

A load is one Spark plan per batch of days: choose answers, decode, type and
check the records (one projection), then write three day-partitioned tables
under a warehouse folder:

* ``purchases``  - accepted fact rows (:data:`FACT_TABLE_SCHEMA`);
* ``quarantine`` - rejected records with raw values and reasons;
* ``audit``      - one row per day of the batch with request and record counts.

The checked records are cut from their lineage with ``checkpoint()`` (in
the folder named by ``spark.checkpoint.dir``) so that the three outputs do
not decode the bodies three times and a lost executor never forces a
re-read of the fetch log.  Every day is replaced as a whole, so running a
load twice, or again after a stop, gives the same rows and ids; with
``resume=True`` a restarted load skips batches whose audit rows already
carry the same ``loaded_at``.
"""

from __future__ import annotations

import datetime as dt
import os
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from basket.functions.dates import DateLike, as_date, local_timestamp
from basket.operators import feed
from basket.operators.history import history_migration
from basket.operators.history import unified_purchases as unify
from basket.plans.summaries import update_summaries
from basket.schema import FACT_SCHEMA, RAW_FIELDS
from basket.session import shared_dir
from basket.sources.feed_source import land_feed
from basket.sources.jdbc import check_login, replace_exported_days
from basket.sources.tables import read_fetches
from basket.sources.warehouse import replace_days

FACT_TABLE_SCHEMA = T.StructType(list(FACT_SCHEMA.fields) + [T.StructField("source_date", T.DateType(), False)])
QUARANTINE_SCHEMA = T.StructType(
    [
        T.StructField("page", T.IntegerType()),
        T.StructField("fetch_id", T.LongType()),
        T.StructField("line_no", T.IntegerType()),
        *[T.StructField(n, T.StringType()) for n in RAW_FIELDS],
        T.StructField("violations", T.ArrayType(T.StringType())),
        T.StructField("source_date", T.DateType()),
    ]
)
AUDIT_SCHEMA = T.StructType(
    [
        *[T.StructField(c, T.LongType()) for c in feed.AUDIT_COUNTS],
        T.StructField("loaded_at", T.TimestampNTZType()),
        T.StructField("source_date", T.DateType()),
    ]
)


def table_paths(warehouse: str) -> dict[str, str]:
    """Locations of the three tables a load writes under ``warehouse``."""
    return {name: os.path.join(warehouse, name) for name in ("purchases", "quarantine", "audit", "history")}


def read_loaded(spark: SparkSession, warehouse: str, table: str = "purchases") -> DataFrame:
    """Read one of the load tables (an empty frame before the first load)."""
    schema = {
        "purchases": FACT_TABLE_SCHEMA,
        "quarantine": QUARANTINE_SCHEMA,
        "audit": AUDIT_SCHEMA,
        "history": FACT_TABLE_SCHEMA,
    }[table]
    path = table_paths(warehouse)[table]
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException:
        return spark.createDataFrame([], schema)


def _batches(start: dt.date, end: dt.date, days_per_batch: int) -> list[tuple[dt.date, dt.date]]:
    out = []
    lo = start
    while lo < end:
        hi = min(end, lo + dt.timedelta(days=days_per_batch))
        out.append((lo, hi))
        lo = hi
    return out


def _done_days(spark: SparkSession, warehouse: str, loaded_at: dt.datetime, lo: dt.date, hi: dt.date) -> int:
    audit = read_loaded(spark, warehouse, "audit")
    return feed.in_days(audit, lo, hi).where(F.col("loaded_at") == local_timestamp(loaded_at)).count()


def _day_outcomes(fetches: DataFrame, lo: dt.date, hi: dt.date, loaded_at: dt.datetime) -> tuple[DataFrame, DataFrame]:
    """:func:`outcomes_of_days` for the source days ``[lo, hi)``."""
    fetches = feed.in_days(fetches, lo, hi)
    return outcomes_of_days(fetches, feed.date_spine(fetches, lo, hi), loaded_at)


def outcomes_of_days(fetches: DataFrame, days: DataFrame, loaded_at: dt.datetime) -> tuple[DataFrame, DataFrame]:
    """(checked records, audit rows) of ``days``, all of whose requests are ``fetches``; each body is validated and decoded once."""
    shared_dir(fetches.sparkSession)
    # One small row per requested page: validated once, used for the answer
    # choice and for the audit.
    pages = feed.page_outcomes(fetches).checkpoint(eager=True)
    answers = feed.answers_from_pages(pages)
    records = answers.agg(F.sum("records")).first()[0] or 0
    checked = feed.check_records(feed.decode_feed(fetches, answers, records)).checkpoint(eager=True)
    requests = feed.day_outcomes_from_pages(pages)
    audit = feed.audit_from(days, requests, feed.record_outcomes(checked))
    return checked, audit.withColumn("loaded_at", local_timestamp(loaded_at))


def write_audit(spark: SparkSession, fetches: DataFrame, warehouse: str, start: DateLike, end: DateLike) -> DataFrame:
    """Write the audit rows of the source days ``[start, end)`` without loading them; returns the counts per day."""
    lo, hi = as_date(start), as_date(end)
    _, audit = _day_outcomes(fetches, lo, hi, dt.datetime.now().replace(microsecond=0))
    replace_days(audit, table_paths(warehouse)["audit"], rows=max(0, (hi - lo).days))
    return feed.in_days(read_loaded(spark, warehouse, "audit"), lo, hi).select("source_date", *feed.AUDIT_COUNTS)


def write_quarantine(spark: SparkSession, fetches: DataFrame, warehouse: str) -> DataFrame:
    """Write the rejected records of every fetched day, replacing those days; returns the quarantine rows."""
    shared_dir(spark)
    rejected = feed.rejected_records(feed.check_records(feed.decode_feed(fetches))).checkpoint()
    clean = fetches.select("source_date").distinct().join(rejected, "source_date", "left_anti")
    days = [r.source_date for r in clean.collect()]  # one small row per day
    replace_days(rejected, table_paths(warehouse)["quarantine"], days, ["fetch_id", "line_no"])
    return read_loaded(spark, warehouse, "quarantine").select(*rejected.columns)


def load_days(
    spark: SparkSession,
    fetches: DataFrame,
    warehouse: str,
    start: DateLike,
    end: DateLike,
    loaded_at: dt.datetime,
) -> dict[str, int]:
    """Load the source days ``[start, end)`` of ``fetches`` into ``warehouse``; returns counts."""
    lo, hi = as_date(start), as_date(end)
    paths = table_paths(warehouse)
    checked, audit = _day_outcomes(fetches, lo, hi, loaded_at)
    # One small row per day of the batch: which days end without accepted or rejected rows.
    counts = audit.select("source_date", "accepted", "rejected").collect()
    no_accepted = [r.source_date for r in counts if r.accepted == 0]
    no_rejected = [r.source_date for r in counts if r.rejected == 0]
    accepted_rows = sum(r.accepted for r in counts)
    rejected_rows = sum(r.rejected for r in counts)
    replace_days(feed.accepted_records(checked, loaded_at), paths["purchases"], no_accepted, ["id"], accepted_rows)
    replace_days(feed.rejected_records(checked), paths["quarantine"], no_rejected, ["fetch_id", "line_no"], rejected_rows)
    update_summaries(read_loaded(spark, warehouse), warehouse, [r.source_date for r in counts])
    # The audit comes last: a day that has it is done.
    replace_days(audit, paths["audit"], rows=len(counts))
    return {
        "days": len(counts),
        "accepted": sum(r.accepted for r in counts),
        "rejected": sum(r.rejected for r in counts),
    }


def backfill_load(
    spark: SparkSession,
    fetches: DataFrame,
    warehouse: str,
    start: DateLike,
    end: DateLike,
    loaded_at: dt.datetime | None = None,
    days_per_batch: int = 31,
    resume: bool = False,
) -> DataFrame:
    """Load every source day in ``[start, end)`` (end exclusive; nothing when start >= end).

    Days are processed in batches of ``days_per_batch``; each batch replaces
    its days in all three tables.  ``loaded_at`` (default: now) stamps
    ``created_at``; pass the same value with ``resume=True`` to skip batches
    a stopped run already finished.  Returns the fact rows of the range.
    """
    lo, hi = as_date(start), as_date(end)
    loaded_at = loaded_at or dt.datetime.now().replace(microsecond=0)
    for b_lo, b_hi in _batches(lo, hi, days_per_batch):
        if resume and _done_days(spark, warehouse, loaded_at, b_lo, b_hi) == (b_hi - b_lo).days:
            continue
        load_days(spark, fetches, warehouse, b_lo, b_hi, loaded_at)
    return feed.in_days(read_loaded(spark, warehouse, "purchases"), lo, hi)


def fetch_and_backfill(
    spark: SparkSession,
    url: str,
    landing: str,
    warehouse: str,
    start: DateLike,
    end: DateLike,
    paged: bool = False,
    feed_options: Mapping[str, str] | None = None,
    days_per_batch: int = 31,
) -> DataFrame:
    """Request the days ``[start, end)`` from the feed at ``url`` and load them; returns their fact rows.

    The answers join the fetch log at ``landing``, and each page is loaded from
    the latest usable answer of all runs, so a failed request costs nothing
    that an earlier run had fetched.  ``paged`` is for feeds that split a day.
    """
    land_feed(spark, url, as_date(start), as_date(end), landing, paged, feed_options)
    return backfill_load(spark, read_fetches(spark, landing), warehouse, start, end, days_per_batch=days_per_batch)


def backfill_to_database(
    spark: SparkSession,
    url: str,
    landing: str,
    warehouse: str,
    start: DateLike,
    end: DateLike,
    database: str,
    table: str,
    properties: Mapping[str, str] | None = None,
    paged: bool = False,
    feed_options: Mapping[str, str] | None = None,
    days_per_batch: int = 31,
) -> DataFrame:
    """Request the days ``[start, end)``, load them, and put their rows into a database table.

    ``properties`` hold the login (``user``, ``password``) and the ``driver``; a
    refused login stops the job before it requests or changes anything.  The
    days are replaced in the fact table and, a batch at a time, in the
    database, so a run that is repeated or was stopped doubles and loses
    nothing; days without accepted rows end empty.  Returns the days' fact rows.
    """
    check_login(spark, database, properties)
    loaded = fetch_and_backfill(spark, url, landing, warehouse, start, end, paged, feed_options, days_per_batch)
    for lo, hi in _batches(as_date(start), as_date(end), days_per_batch):
        replace_exported_days(feed.in_days(loaded, lo, hi), database, table, lo, hi, properties)
    return loaded


def fetch_load_export_day(
    spark: SparkSession,
    url: str,
    landing: str,
    warehouse: str,
    run_date: DateLike,
    database: str,
    table: str,
    properties: Mapping[str, str] | None = None,
    paged: bool = False,
    feed_options: Mapping[str, str] | None = None,
) -> DataFrame:
    """The morning run: :func:`backfill_to_database` for the day before ``run_date``."""
    end = as_date(run_date)
    day = end - dt.timedelta(days=1)
    return backfill_to_database(spark, url, landing, warehouse, day, end, database, table, properties, paged, feed_options)


def daily_load(
    spark: SparkSession, fetches: DataFrame, warehouse: str, run_date: DateLike, loaded_at: dt.datetime | None = None
) -> DataFrame:
    """Load the day before ``run_date`` (given explicitly, never read from the clock)."""
    day = as_date(run_date) - dt.timedelta(days=1)
    return backfill_load(spark, fetches, warehouse, day, as_date(run_date), loaded_at)


def migrate_history(spark: SparkSession, legacy: DataFrame, warehouse: str) -> DataFrame:
    """Write the legacy rows into the warehouse's ``history`` table; returns them.

    The history table has the fact table's layout (source_date = purchase
    date, ids and load times kept) but is its own table: a legacy row that
    rolled over into a day the feed later loads must not be replaced by
    that day's load.  Each day is replaced as a whole, so the migration can
    be repeated.
    """
    path = table_paths(warehouse)["history"]
    replace_days(history_migration(legacy), path, cluster_by=["id"])
    return read_loaded(spark, warehouse, "history")


def unified_purchases(spark: SparkSession, warehouse: str) -> DataFrame:
    """The table the analyses read: migrated history plus all feed-loaded rows, with their origin."""
    return unify(read_loaded(spark, warehouse, "history"), read_loaded(spark, warehouse, "purchases"))
