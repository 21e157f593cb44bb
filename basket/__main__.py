"""Command line for the scheduled jobs: ``python -m basket <command> ...``.

Commands:

* ``fetch``     - request the feed days ``[start, end)`` and land the answers;
* ``update``    - both in one call: request the days ``[start, end)`` and load them;
* ``morning``   - the scheduled run in one call: request and load the day before
  ``--run-date`` and put its rows into a database table;
* ``export``    - the same for the days ``[start, end)``, as for the first load of all history;
* ``backfill``  - load the feed days ``[start, end)`` into a warehouse folder;
* ``daily``     - load the day before ``--run-date`` and refresh the dashboard
  results when ``--presets`` is given (the 07:00 job);
* ``stream``    - run the streaming load over a landing folder;
* ``migrate``   - move the legacy purchase table into the warehouse;
* ``refresh``   - rerun every dashboard preset over the warehouse;
* ``report``    - run one standard report over a folder of tables and write it.

Paths are whatever the cluster's file system accepts; ``spark.checkpoint.dir``
must be set to a shared folder (``--conf spark.checkpoint.dir=...`` to
spark-submit).
"""

from __future__ import annotations

import argparse
import datetime as dt
import os
import sys

from basket.plans import dashboard, loads, reports
from basket.session import build_session
from basket.sources.tables import read_fetches, read_presets, read_purchases


#: Environment variable with the database password, so that it shows in no process list.
PASSWORD = "BASKET_DATABASE_PASSWORD"


def _date(text: str) -> dt.date:
    return dt.date.fromisoformat(text)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="python -m basket", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)

    p = sub.add_parser("fetch", help="request the feed days [start, end) and land the answers")
    p.add_argument("--url", required=True, help="feed address (http(s)://... or file:///folder)")
    p.add_argument("--start", type=_date, required=True)
    p.add_argument("--end", type=_date, required=True)
    p.add_argument("--landing", required=True, help="fetch-log folder the loads read")
    p.add_argument("--paged", action="store_true")

    p = sub.add_parser("update", help="request the feed days [start, end) and load them into a warehouse")
    p.add_argument("--url", required=True)
    p.add_argument("--start", type=_date, required=True)
    p.add_argument("--end", type=_date, required=True)
    p.add_argument("--landing", required=True)
    p.add_argument("--warehouse", required=True)
    p.add_argument("--paged", action="store_true")

    for name, days in (("morning", "the day before --run-date"), ("export", "the days [start, end)")):
        p = sub.add_parser(name, help=f"request, load and export {days}")
        p.add_argument("--url", required=True)
        for option in ("--run-date",) if name == "morning" else ("--start", "--end"):
            p.add_argument(option, type=_date, required=True)
        p.add_argument("--landing", required=True)
        p.add_argument("--warehouse", required=True)
        p.add_argument("--database", required=True, help="JDBC address")
        p.add_argument("--table", required=True, help="database table; the days are replaced in it")
        p.add_argument("--driver", help="JDBC driver class")
        p.add_argument("--user", help=f"database user; the password is read from {PASSWORD}")
        p.add_argument("--paged", action="store_true")

    p = sub.add_parser("backfill", help="load the feed days [start, end)")
    p.add_argument("--fetches", required=True, help="fetch log table (Parquet)")
    p.add_argument("--warehouse", required=True)
    p.add_argument("--start", type=_date, required=True)
    p.add_argument("--end", type=_date, required=True)
    p.add_argument("--days-per-batch", type=int, default=31)
    p.add_argument("--loaded-at", type=dt.datetime.fromisoformat, help="load time to stamp (and to resume)")
    p.add_argument("--resume", action="store_true", help="skip batches a stopped run with the same --loaded-at finished")

    p = sub.add_parser("daily", help="load the day before --run-date")
    p.add_argument("--fetches", required=True)
    p.add_argument("--warehouse", required=True)
    p.add_argument("--run-date", type=_date, required=True)
    p.add_argument("--presets", help="preset table; when given, refresh the dashboard results after the load")

    p = sub.add_parser("stream", help="streaming load of landing fetch-log files")
    p.add_argument("--landing", required=True)
    p.add_argument("--warehouse", required=True)
    p.add_argument("--checkpoint", required=True)
    p.add_argument("--max-files-per-trigger", type=int)
    p.add_argument("--continuous", action="store_true", help="keep running instead of processing what has landed")

    p = sub.add_parser("migrate", help="move the legacy purchase table into the warehouse")
    p.add_argument("--legacy", required=True)
    p.add_argument("--warehouse", required=True)

    p = sub.add_parser("refresh", help="rerun all dashboard presets")
    p.add_argument("--warehouse", required=True)
    p.add_argument("--presets", required=True)

    p = sub.add_parser("report", help="run one standard report and write it as Parquet")
    p.add_argument("name", help="a function of basket.plans.reports, e.g. abc_xyz")
    p.add_argument("--tables", required=True, help="folder of <name>.parquet tables")
    p.add_argument("--out", required=True, help="new folder for the result")
    return parser


def _refresh(spark, warehouse: str, presets_path: str) -> None:
    purchases = loads.unified_purchases(spark, warehouse)
    out = dashboard.dashboard_refresh(spark, purchases, read_presets(spark, presets_path), os.path.join(warehouse, "results"))
    out.show(truncate=False)


def main(argv: list[str] | None = None) -> int:
    args = build_parser().parse_args(argv)
    spark = build_session(app_name=f"basket-{args.command}")
    if args.command == "fetch":
        from basket.sources.feed_source import land_feed

        land_feed(spark, args.url, args.start, args.end, args.landing, args.paged)
    elif args.command == "update":
        loads.fetch_and_backfill(spark, args.url, args.landing, args.warehouse, args.start, args.end, args.paged)
    elif args.command in ("morning", "export"):
        properties = {"driver": args.driver} if args.driver else {}
        if args.user:
            properties |= {"user": args.user, "password": os.environ.get(PASSWORD, "")}
        end = args.run_date if args.command == "morning" else args.end
        start = end - dt.timedelta(days=1) if args.command == "morning" else args.start
        loads.backfill_to_database(
            spark, args.url, args.landing, args.warehouse, start, end, args.database, args.table, properties, args.paged
        )
    elif args.command == "backfill":
        loads.backfill_load(
            spark,
            read_fetches(spark, args.fetches),
            args.warehouse,
            args.start,
            args.end,
            args.loaded_at,
            args.days_per_batch,
            args.resume,
        )
    elif args.command == "daily":
        loads.daily_load(spark, read_fetches(spark, args.fetches), args.warehouse, args.run_date)
        if args.presets:
            _refresh(spark, args.warehouse, args.presets)
    elif args.command == "stream":
        from basket.streaming import incremental

        query = incremental.start_incremental_load(
            spark, args.landing, args.warehouse, args.checkpoint, args.max_files_per_trigger, not args.continuous
        )
        query.awaitTermination()
    elif args.command == "migrate":
        loads.migrate_history(spark, read_purchases(spark, args.legacy), args.warehouse)
    elif args.command == "refresh":
        _refresh(spark, args.warehouse, args.presets)
    elif args.command == "report":
        query = getattr(reports, args.name, None)
        if query is None or args.name.startswith("_"):
            print(f"unknown report {args.name!r}", file=sys.stderr)
            return 2
        query(spark, args.tables).write.parquet(args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
