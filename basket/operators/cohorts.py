"""Cohort analyses: first purchases, monthly cohorts, activity, revenue and LTV.

A client's cohort is the month of its first purchase *within the period*
(earlier purchases are ignored, so long-standing clients can look new).

Purchase lines are reduced to one row per client and month before anything
is joined: the per-line join of the naive query (lines JOIN first purchases
ON client_id) is only needed for the line-level activity listing, where the
adaptive skew-join handling splits a wholesale account's lines over many
tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basket.functions.dates import DateLike, as_date, in_period, purchase_date
from basket.functions.money import ratio_money
from basket.operators import skew
from basket.schema import MONEY_SUM


def first_purchase_dates(rows: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Per client: the earliest purchase date among ``rows`` (column purchase_min_date)."""
    return rows.groupBy(*group_cols, "client_id").agg(F.min(purchase_date()).alias("purchase_min_date"))


def first_purchase_date(purchases: DataFrame, start: DateLike, end: DateLike) -> DataFrame:
    """Each client's first purchase date within ``[start, end]``."""
    return first_purchase_dates(purchases.where(in_period(start, end)))


def cohort_month(purchases: DataFrame, start: DateLike, end: DateLike) -> DataFrame:
    """Each client's acquisition month within ``[start, end]`` (cohort: timestamp at midnight)."""
    firsts = first_purchase_date(purchases, start, end)
    return firsts.select("client_id", F.trunc("purchase_min_date", "month").cast("timestamp_ntz").alias("cohort"))


def activity_from_rows(
    rows: DataFrame, group_cols: Sequence[str] = (), hot_rows: int = skew.DEFAULT_HOT_ROWS
) -> DataFrame:
    """Every line tagged with its client's first purchase date among ``rows``.

    The per-client first dates (with line counts) come from a map-side
    pre-aggregated grouping; the join back to the lines splits clients with
    more than ``hot_rows`` lines over several tasks (:mod:`basket.operators.skew`).
    """
    tagged = rows.select(
        *group_cols, "client_id", purchase_date().alias("purchase_date"), F.col("purchase_datetime").alias("_ts")
    )
    firsts = tagged.groupBy(*group_cols, "client_id").agg(
        F.min("purchase_date").alias("purchase_min_date"), F.count(F.lit(1)).alias("_lines")
    )
    joined = skew.salted_join(tagged, firsts, [*group_cols, "client_id"], "_lines", ["_ts", "purchase_date"], hot_rows)
    return joined.select(*group_cols, "client_id", "purchase_min_date", "purchase_date")


def cohort_activity(
    purchases: DataFrame, start: DateLike, end: DateLike, order: bool = True, hot_rows: int = skew.DEFAULT_HOT_ROWS
) -> DataFrame:
    """One row per purchase line of ``[start, end]``: client, first purchase date, purchase date.

    Repeated lines and reloaded days are kept (one output row per input row).
    Ordered by client and purchase date like the dashboard table; the sort
    is a range-partitioned shuffle, so pass ``order=False`` when the result
    is written rather than displayed.
    """
    out = activity_from_rows(purchases.where(in_period(start, end)), hot_rows=hot_rows)
    return out.orderBy("client_id", "purchase_date") if order else out


def client_month_revenue(rows: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Per client and calendar month: revenue, plus the client's cohort month.

    One row per (client, month): a wholesale account contributes one row per
    month however many lines it has.  The cohort is a minimum over these few
    rows per client, so the purchases are scanned once.
    """
    monthly = (
        rows.where(F.col("client_id").isNotNull())
        .withColumn("month", F.trunc(purchase_date(), "month"))
        .groupBy(*group_cols, "client_id", "month")
        .agg(F.sum("total_price").alias("revenue"))
    )
    return monthly.withColumn("cohort", F.min("month").over(Window.partitionBy(*group_cols, "client_id")))


def ltv_from_client_months(client_months: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Revenue, buying clients and revenue per buying client by (cohort, month)."""
    out = client_months.groupBy(*group_cols, "cohort", "month").agg(
        F.sum("revenue").cast(MONEY_SUM).alias("revenue"),
        F.count(F.lit(1)).alias("unique_clients_count"),
    )
    return out.select(
        *group_cols,
        F.col("cohort").cast("timestamp_ntz").alias("cohort"),
        F.col("month").cast("timestamp_ntz").alias("month"),
        "revenue",
        "unique_clients_count",
        ratio_money(F.col("revenue"), F.col("unique_clients_count")).alias("avg_revenue"),
    )


def cohort_month_revenue(purchases: DataFrame, start: DateLike, end: DateLike) -> DataFrame:
    """Revenue and distinct buying clients per acquisition cohort and calendar month.

    The distinct count is exact and needs no distinct aggregation: after the
    reduction to client-months each client appears once per month.
    """
    ltv = ltv_from_client_months(client_month_revenue(purchases.where(in_period(start, end))))
    return ltv.drop("avg_revenue")


def cohort_ltv(purchases: DataFrame, start: DateLike, end: DateLike, order: bool = True) -> DataFrame:
    """Revenue per buying client for each cohort and month, as the LTV chart shows it.

    Not cumulative: each month's revenue is divided by that month's buying
    clients, rounded to cents with halves away from zero.  Months without
    purchases are absent.  Columns: cohort, month (timestamps at midnight),
    revenue, unique_clients_count, avg_revenue.
    """
    out = ltv_from_client_months(client_month_revenue(purchases.where(in_period(start, end))))
    return out.orderBy("cohort", "month") if order else out


def approx_cohort_ltv(purchases: DataFrame, start: DateLike, end: DateLike, rsd: float | None = None) -> DataFrame:
    """:func:`cohort_ltv` for very large client bases, with bounded work per (cohort, month).

    Lines are reduced to client-months first; each client-month row is then
    one buying client, so by default the count is a plain row count - exact
    and as cheap as any sketch.  With ``rsd`` the clients are counted by a
    HyperLogLog++ sketch of that relative error instead (small cells can
    then miss by a client).  Revenue is always exact.
    """
    months = client_month_revenue(purchases.where(in_period(start, end)))
    clients = F.count(F.lit(1)) if rsd is None else F.approx_count_distinct("client_id", rsd)
    out = months.groupBy("cohort", "month").agg(
        F.sum("revenue").cast(MONEY_SUM).alias("revenue"),
        clients.alias("unique_clients_count"),
    )
    return out.select(
        F.col("cohort").cast("timestamp_ntz").alias("cohort"),
        F.col("month").cast("timestamp_ntz").alias("month"),
        "revenue",
        "unique_clients_count",
        ratio_money(F.col("revenue"), F.col("unique_clients_count")).alias("avg_revenue"),
    )


def cohort_sizes(purchases: DataFrame, start: DateLike, end: DateLike) -> DataFrame:
    """Clients gained by each monthly cohort and their revenue in the cohort month itself."""
    months = client_month_revenue(purchases.where(in_period(start, end)))
    return months.groupBy("cohort").agg(
        F.count_if(F.col("month") == F.col("cohort")).alias("clients"),
        F.sum(F.when(F.col("month") == F.col("cohort"), F.col("revenue"))).cast(MONEY_SUM).alias(
            "first_month_revenue"
        ),
    )


def cohort_retention(purchases: DataFrame, start: DateLike, end: DateLike) -> DataFrame:
    """Share of each monthly cohort buying in each following month (offset 0 is always 1).

    Columns: cohort (date), months_since, active_clients, cohort_size, retention.
    Offsets without buyers are absent.
    """
    months = client_month_revenue(purchases.where(in_period(start, end)))
    active = months.groupBy("cohort", "month").agg(F.count(F.lit(1)).alias("active_clients"))
    first_month = F.when(F.col("month") == F.col("cohort"), F.col("active_clients"))
    return active.withColumn("cohort_size", F.max(first_month).over(Window.partitionBy("cohort"))).select(
        "cohort",
        F.months_between("month", "cohort").cast("int").alias("months_since"),
        "active_clients",
        "cohort_size",
        (F.col("active_clients") / F.col("cohort_size")).alias("retention"),
    )


def cohort_cumulative_ltv(purchases: DataFrame, start: DateLike, end: DateLike) -> DataFrame:
    """Cumulative revenue per cohort client, month by month from acquisition to the end month.

    Months without purchases are filled in (the running revenue stays flat),
    so every cohort has a row for each month from its own to ``end``'s.
    The window runs per cohort over at most a few hundred months.
    Columns: cohort, month (dates), cumulative_revenue, cohort_size, ltv.
    """
    end_month = as_date(end).replace(day=1)
    months = client_month_revenue(purchases.where(in_period(start, end)))
    per_month = months.groupBy("cohort", "month").agg(F.sum("revenue").alias("revenue"), F.count(F.lit(1)).alias("clients"))
    per_cohort = per_month.groupBy("cohort").agg(
        F.max(F.when(F.col("month") == F.col("cohort"), F.col("clients"))).alias("cohort_size"),
        F.map_from_entries(F.collect_list(F.struct("month", "revenue"))).alias("_revenues"),
    )
    grid = per_cohort.withColumn(
        "month", F.explode(F.sequence(F.col("cohort"), F.lit(end_month), F.expr("INTERVAL 1 MONTH")))
    )
    running = Window.partitionBy("cohort").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    revenue = F.coalesce(F.try_element_at("_revenues", F.col("month")), F.lit(0))
    filled = grid.withColumn("_revenue", revenue).withColumn(
        "cumulative_revenue", F.sum("_revenue").over(running).cast(MONEY_SUM)
    )
    return filled.select(
        "cohort",
        "month",
        "cumulative_revenue",
        "cohort_size",
        ratio_money(F.col("cumulative_revenue"), F.col("cohort_size")).alias("ltv"),
    )

