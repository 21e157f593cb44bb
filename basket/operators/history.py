"""The legacy purchase table: checks, replays, migration and point lookups.

The table was filled by a row-by-row loader with no idempotence: a day that
was loaded twice holds every line twice, with a new id and a later load time
(``created_at``).  Identical lines within one load, on the other hand, are
genuine repeat purchases.  The operators here tell the two apart, check the
rows against the fact table's rules, and move them into the new table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basket.functions.dates import local_timestamp
from basket.operators import skew
from basket.schema import FACT_COLUMNS, LINE_COLUMNS, MONEY_SUM

# Rules of the fact table, in the order violations are listed for legacy rows.
HISTORY_RULES = (
    "null_required",
    "bad_gender",
    "quantity_not_positive",
    "negative_price",
    "negative_discount",
    "negative_total",
    "discount_above_price",
    "total_mismatch",
)

REQUIRED = ("client_id", "product_id", "quantity", "price_per_item", "total_price", "purchase_datetime")


def load_date(col: str = "created_at") -> Column:
    """Calendar date of the load run that wrote a row."""
    return F.to_date(F.col(col))


def rows_by_load_day(purchases: DataFrame) -> DataFrame:
    """Rows and revenue per (purchase date, load date): days loaded twice show two load dates."""
    return purchases.groupBy(
        F.to_date("purchase_datetime").alias("purchase_date"), load_date().alias("load_date")
    ).agg(F.count(F.lit(1)).alias("rows"), F.sum("total_price").cast(MONEY_SUM).alias("revenue"))


def _line_loads(purchases: DataFrame) -> DataFrame:
    """One row per (identical line, load date): how many rows of that line that load wrote."""
    return purchases.groupBy(*LINE_COLUMNS, load_date().alias("load_date")).agg(F.count(F.lit(1)).alias("rows"))


def client_repeat_lines(purchases: DataFrame) -> DataFrame:
    """Clients whose identical purchase lines repeat, with the loads those copies came from.

    Lines are identical when all eight business columns are equal (NULLs
    equal).  Rows are first reduced to (line, load date) counts, so a line
    repeated a million times is one row per load, then to (client, load date).
    Columns: client_id, groups (lines seen two
    or more times), extra_lines (rows beyond the first of each), loads
    (distinct load dates among those rows).
    """
    line = Window.partitionBy(*LINE_COLUMNS)
    per_load = _line_loads(purchases).select(
        "client_id",
        "load_date",
        "rows",
        F.sum("rows").over(line).alias("_line_rows"),
        F.row_number().over(line.orderBy("load_date")).alias("_nth_load"),
    )
    per_client_load = per_load.where(F.col("_line_rows") >= 2).groupBy("client_id", "load_date").agg(
        F.count_if(F.col("_nth_load") == 1).alias("groups"), F.sum("rows").alias("rows")
    )
    return per_client_load.groupBy("client_id").agg(
        F.sum("groups").alias("groups"),
        (F.sum("rows") - F.sum("groups")).alias("extra_lines"),
        F.count("load_date").alias("loads"),
    )


def history_without_replays(purchases: DataFrame, hot_rows: int = skew.DEFAULT_HOT_ROWS) -> DataFrame:
    """The legacy rows without the copies written by reloading a day.

    Within each group of identical lines only rows from the group's earliest
    load are kept (all of them: identical lines within one load are real
    repeat purchases).  A row without a load time counts as the earliest
    load.  Only lines that several loads wrote can lose rows, so just these
    few are kept with their earliest load and joined back, as one struct key
    (struct equality treats NULL fields as equal, which is the NULL-safe match
    the lines need); one repeated more than ``hot_rows`` times is split over
    several tasks.
    """
    earliest = F.coalesce(load_date(), F.lit("0001-01-01").cast("date"))
    keyed = purchases.select(*FACT_COLUMNS, F.struct(*LINE_COLUMNS).alias("_line"), earliest.alias("_load"))
    loads = keyed.groupBy("_line").agg(
        F.min("_load").alias("_first_load"), F.max("_load").alias("_last_load"), F.count(F.lit(1)).alias("_rows")
    )
    replayed = loads.where(F.col("_last_load") > F.col("_first_load")).drop("_last_load")
    joined = skew.salted_join(keyed, replayed, ["_line"], "_rows", ["id"], hot_rows, "left")
    return joined.where(F.col("_first_load").isNull() | (F.col("_load") == F.col("_first_load"))).select(*FACT_COLUMNS)


def constraint_violations(df: DataFrame) -> Column:
    """Rules of the fact table a row breaks, in :data:`HISTORY_RULES` order."""
    q, p, d, t = (F.col(c) for c in ("quantity", "price_per_item", "discount_per_item", "total_price"))
    required_missing = F.lit(False)
    for c in REQUIRED:
        required_missing = required_missing | F.col(c).isNull()
    checks = [
        ("null_required", required_missing),
        ("bad_gender", F.coalesce(F.length(F.rtrim("gender")) > 1, F.lit(False))),
        ("quantity_not_positive", F.coalesce(q <= 0, F.lit(False))),
        ("negative_price", F.coalesce(p < 0, F.lit(False))),
        ("negative_discount", F.coalesce(d < 0, F.lit(False))),
        ("negative_total", F.coalesce(t < 0, F.lit(False))),
        ("discount_above_price", F.coalesce(d > p, F.lit(False))),
        ("total_mismatch", F.coalesce(t != (p - d) * q, F.lit(False))),
    ]
    assert tuple(n for n, _ in checks) == HISTORY_RULES
    return F.array_compact(F.array(*[F.when(c, F.lit(n)) for n, c in checks]))


def history_constraint_check(purchases: DataFrame) -> DataFrame:
    """id and violated rules of every legacy row breaking a rule (rows are reported, never dropped)."""
    checked = purchases.select("id", constraint_violations(purchases).alias("violations"))
    return checked.where(F.size("violations") > 0)


def history_migration(purchases: DataFrame) -> DataFrame:
    """Legacy rows as fact-table rows: all columns kept, source_date = purchase date."""
    return purchases.select(*FACT_COLUMNS, F.to_date("purchase_datetime").alias("source_date"))


def lookup_client(purchases: DataFrame, client_id: int) -> DataFrame:
    """All purchase lines of one client (a filter pushed into the scan)."""
    return purchases.where(F.col("client_id") == F.lit(client_id)).select(*FACT_COLUMNS)


def lookup_product(purchases: DataFrame, product_id: int) -> DataFrame:
    """All purchase lines of one product."""
    return purchases.where(F.col("product_id") == F.lit(product_id)).select(*FACT_COLUMNS)


def lookup_client_product(purchases: DataFrame, client_id: int, product_id: int) -> DataFrame:
    """All purchases of one product by one client."""
    return purchases.where(
        (F.col("client_id") == F.lit(client_id)) & (F.col("product_id") == F.lit(product_id))
    ).select(*FACT_COLUMNS)


def lookup_time_range(purchases: DataFrame, start, end) -> DataFrame:
    """Purchase lines with ``start <= purchase_datetime < end`` (timestamps, half-open)."""
    ts = F.col("purchase_datetime")
    return purchases.where(
        (ts >= local_timestamp(start)) & (ts < local_timestamp(end))
    ).select(*FACT_COLUMNS)


def approx_daily_clients(purchases: DataFrame, rsd: float | None = None) -> DataFrame:
    """Lines and distinct buying clients per purchase date, cheap at any size.

    By default the clients are counted by a two-level aggregation: lines
    collapse to (day, client) pairs map-side, so a wholesale account costs
    one pair per day and no task holds a day's set of ids; the count is then
    exact, which keeps every day within any error bound.  With ``rsd`` the
    count comes from a HyperLogLog++ sketch of that relative error instead
    (bounded memory per day, but small days can miss by one client).
    Columns: purchase_date, lines, clients.
    """
    day = F.to_date("purchase_datetime").alias("purchase_date")
    if rsd is not None:
        return purchases.groupBy(day).agg(
            F.count(F.lit(1)).alias("lines"), F.approx_count_distinct("client_id", rsd).alias("clients")
        )
    pairs = purchases.groupBy(day, "client_id").agg(F.count(F.lit(1)).alias("_lines"))
    return pairs.groupBy("purchase_date").agg(
        F.sum("_lines").cast("bigint").alias("lines"), F.count(F.lit(1)).alias("clients")
    )


def unified_purchases(history: DataFrame, loaded: DataFrame) -> DataFrame:
    """Migrated history rows followed by feed-loaded rows, tagged with their origin.

    No deduplication.  History keeps its ids; feed ids pack the load day
    into the high bits (see :func:`basket.operators.feed.record_id`), far
    above any id a sequence has handed out, so the two never collide.
    """
    cols = [*FACT_COLUMNS, "source_date"]
    return history.select(*cols, F.lit("history").alias("origin")).unionByName(
        loaded.select(*cols, F.lit("feed").alias("origin"))
    )


__all__: Sequence[str] = (
    "approx_daily_clients",
    "client_repeat_lines",
    "history_constraint_check",
    "history_migration",
    "history_without_replays",
    "lookup_client",
    "lookup_client_product",
    "lookup_product",
    "lookup_time_range",
    "rows_by_load_day",
    "unified_purchases",
)
