"""Standard reports over a folder of tables, each a function of ``(spark, tables_dir)``.

``tables_dir`` holds one Parquet table per name (``purchase_history``,
``feed_fetches``, ``report_presets``).  Each report reads what it needs and
runs one analysis with the dashboard's standard parameters below; the
analyses themselves live in :mod:`basket.operators` and take any period.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession

from basket.functions.dates import in_period
from basket.operators import assortment, clients, cohorts, feed, history, products, recommending, returning, sales
from basket.operators import presets as preset_ops
from basket.operators import transitions, turnover
from basket.plans import dashboard, loads, summaries
from basket.schema import FACT_COLUMNS
from basket.session import job_dir, shared_dir
from basket.sources import layout
from basket.sources.tables import read_fetches, read_presets, read_purchases, table_path

# The standard reporting period of the bundled reports: two full years.
REPORT_START = dt.date(2023, 1, 1)
REPORT_END = dt.date(2024, 12, 31)
# Reference day for recency (the day after the period).
REPORT_AS_OF = dt.date(2025, 1, 1)
# Months whose trailing-year snapshots the history reports track.
TRACK_FIRST_MONTH = dt.date(2024, 1, 1)
TRACK_LAST_MONTH = dt.date(2024, 12, 1)
# The return forecast looks from here to the end of the period.
FORECAST_FROM = dt.date(2024, 10, 1)


def purchases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The purchase history table of ``tables_dir``."""
    return read_purchases(spark, table_path(tables_dir, "purchase_history"))


# --- purchases in a period -------------------------------------------------


def purchases_in_period(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Purchase lines of the standard period, all ten columns."""
    return purchases(spark, tables_dir).where(in_period(REPORT_START, REPORT_END)).select(*FACT_COLUMNS)


# --- products --------------------------------------------------------------


def product_period_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly sales per product over the standard period."""
    return products.product_period_sales(purchases(spark, tables_dir), REPORT_START, REPORT_END, "month")


def product_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per product totals and revenue variation over the standard period (monthly)."""
    return products.product_stats(purchases(spark, tables_dir), REPORT_START, REPORT_END, "month")


def _stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    sales = products.product_period_sales(purchases(spark, tables_dir), REPORT_START, REPORT_END, "month")
    shared_dir(spark)
    return products.stats_from_periods(sales).checkpoint()  # the ranking reads it more than once


def revenue_cumulative_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running revenue share from the best-selling product down (standard period)."""
    return products.revenue_cumulative_share(_stats(spark, tables_dir)).select(
        "product_id", "total_revenue", "cumulative_revenue", "revenue_share"
    )


def quantity_cumulative_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running share of units from the top product down (standard period)."""
    return products.quantity_cumulative_share(_stats(spark, tables_dir)).select(
        "product_id", "total_quantity", "cumulative_quantity", "quantity_share"
    )


def abc_xyz(spark: SparkSession, tables_dir: str) -> DataFrame:
    """ABC/XYZ classification of the standard period by month."""
    return products.abc_xyz(purchases(spark, tables_dir), REPORT_START, REPORT_END, "month")


def abc_xyz_by_scale(spark: SparkSession, tables_dir: str) -> DataFrame:
    """ABC/XYZ of the standard period at every scale."""
    return products.abc_xyz_by_scale(purchases(spark, tables_dir), REPORT_START, REPORT_END)


def abc_xyz_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products and revenue per ABC/XYZ cell (standard period, monthly)."""
    classes = products.abc_xyz(purchases(spark, tables_dir), REPORT_START, REPORT_END, "month", order=False)
    return products.abc_xyz_matrix(classes)


def abc_xyz_rolling(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trailing-year ABC/XYZ for every month of the tracked year."""
    return products.abc_xyz_rolling(purchases(spark, tables_dir), TRACK_FIRST_MONTH, TRACK_LAST_MONTH)


def product_demand_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Next month's units and revenue per product from the trend of the last twelve months."""
    return products.product_demand_forecast(purchases(spark, tables_dir), REPORT_END)


# --- clients ---------------------------------------------------------------


def client_measures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recency, frequency and spend per client (standard period)."""
    return clients.client_measures(purchases(spark, tables_dir), REPORT_START, REPORT_END, REPORT_AS_OF)


def rfm_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """RFM tiles with their measures (standard period)."""
    return clients.rfm_scores(purchases(spark, tables_dir), REPORT_START, REPORT_END, REPORT_AS_OF)


def rfm(spark: SparkSession, tables_dir: str) -> DataFrame:
    """RFM scores as the dashboard lists them (standard period)."""
    return clients.rfm(purchases(spark, tables_dir), REPORT_START, REPORT_END, REPORT_AS_OF)


def rfm_segment_sizes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clients and spend per RFM cell (standard period)."""
    scores = clients.rfm_scores(purchases(spark, tables_dir), REPORT_START, REPORT_END, REPORT_AS_OF)
    return clients.rfm_segment_sizes(scores)


def rfm_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trailing-year RFM snapshots for every month of the tracked year."""
    return clients.rfm_history(purchases(spark, tables_dir), TRACK_FIRST_MONTH, TRACK_LAST_MONTH)


def approx_rfm(spark: SparkSession, tables_dir: str) -> DataFrame:
    """RFM from approximate tile boundaries (standard period)."""
    return clients.approx_rfm(purchases(spark, tables_dir), REPORT_START, REPORT_END, REPORT_AS_OF)


def approx_client_spend_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate deciles of client spend (standard period)."""
    measures = clients.client_measures(purchases(spark, tables_dir), REPORT_START, REPORT_END, REPORT_AS_OF)
    return clients.approx_spend_quantiles(measures)


def rfm_kmeans_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Client segments from k-means on RFM measures (standard period)."""
    return clients.rfm_kmeans_segments(purchases(spark, tables_dir), REPORT_START, REPORT_END, REPORT_AS_OF)


# --- cohorts ---------------------------------------------------------------


def first_purchase_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First purchase date per client within the standard period."""
    return cohorts.first_purchase_date(purchases(spark, tables_dir), REPORT_START, REPORT_END)


def cohort_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Acquisition month per client within the standard period."""
    return cohorts.cohort_month(purchases(spark, tables_dir), REPORT_START, REPORT_END)


def cohort_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Purchase lines tagged with the client's first purchase date (standard period)."""
    return cohorts.cohort_activity(purchases(spark, tables_dir), REPORT_START, REPORT_END)


def cohort_month_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue and buying clients per cohort and month (standard period)."""
    return cohorts.cohort_month_revenue(purchases(spark, tables_dir), REPORT_START, REPORT_END)


def cohort_ltv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue per buying client per cohort and month (standard period)."""
    return cohorts.cohort_ltv(purchases(spark, tables_dir), REPORT_START, REPORT_END)


def approx_cohort_ltv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cohort LTV with sketched client counts (standard period)."""
    return cohorts.approx_cohort_ltv(purchases(spark, tables_dir), REPORT_START, REPORT_END)


def cohort_sizes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clients and first-month revenue per cohort (standard period)."""
    return cohorts.cohort_sizes(purchases(spark, tables_dir), REPORT_START, REPORT_END)


def cohort_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly retention per cohort (standard period)."""
    return cohorts.cohort_retention(purchases(spark, tables_dir), REPORT_START, REPORT_END)


def cohort_cumulative_ltv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cumulative revenue per cohort client, month by month (standard period)."""
    return cohorts.cohort_cumulative_ltv(purchases(spark, tables_dir), REPORT_START, REPORT_END)


def approx_daily_clients(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines and sketched distinct clients per purchase date over the whole history."""
    return history.approx_daily_clients(purchases(spark, tables_dir))


# --- feed ------------------------------------------------------------------

# The feed period of the bundled reports: source days 2025-01-01 .. 2025-03-31 (end exclusive).
FEED_START = dt.date(2025, 1, 1)
FEED_END = dt.date(2025, 4, 1)


def fetches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The feed's fetch log of ``tables_dir``."""
    return read_fetches(spark, table_path(tables_dir, "feed_fetches"))


def _checked(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feed.check_records(feed.decode_feed(fetches(spark, tables_dir)))


def feed_answers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The answer chosen for every day and page of the feed."""
    return feed.feed_answers(fetches(spark, tables_dir))


def decode_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw text rows of every record of the chosen answers."""
    return feed.decode_feed(fetches(spark, tables_dir))


def typed_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed records cast to the fact table's types."""
    return feed.typed_records(feed.decode_feed(fetches(spark, tables_dir)))


def record_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rules broken by every feed record."""
    return feed.record_violations(_checked(spark, tables_dir))


def accepted_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed records passing every rule, as fact rows (created_at: now)."""
    return feed.accepted_records(_checked(spark, tables_dir), dt.datetime.now().replace(microsecond=0))


def rejected_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed records breaking a rule, written to a fresh quarantine table with raw values and reasons."""
    return loads.write_quarantine(spark, fetches(spark, tables_dir), job_dir(spark, "quarantine"))


def load_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-day load outcome over the feed period, written to a fresh audit table."""
    return loads.write_audit(spark, fetches(spark, tables_dir), job_dir(spark, "audit"), FEED_START, FEED_END)


def missing_feed_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days of the feed period to request again."""
    return feed.missing_feed_days(fetches(spark, tables_dir), FEED_START, FEED_END)


def feed_schema_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Undeclared and missing fields in the chosen answers."""
    return feed.feed_schema_check(fetches(spark, tables_dir))


def late_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted records whose purchase date is not their requested day."""
    accepted = feed.accepted_records(_checked(spark, tables_dir), dt.datetime.now().replace(microsecond=0))
    return feed.late_records(accepted)


def refetch_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the chosen answer of a re-fetched page differs from its first usable answer."""
    return feed.refetch_changes(fetches(spark, tables_dir))


# --- legacy table ----------------------------------------------------------

# The wholesale account and a popular product: the keys the point lookups serve.
WHOLESALE_CLIENT = 1000000007
POPULAR_PRODUCT = 20000001
# The day the time-range lookup returns.
LOOKUP_FROM = dt.datetime(2024, 3, 1)
LOOKUP_TO = dt.datetime(2024, 3, 2)


def rows_by_load_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and revenue per purchase date and load date."""
    return history.rows_by_load_day(purchases(spark, tables_dir))


def client_repeat_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clients with repeated identical lines and the loads behind them."""
    return history.client_repeat_lines(purchases(spark, tables_dir))


def history_without_replays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The legacy table without copies from reloaded days."""
    return history.history_without_replays(purchases(spark, tables_dir))


def history_constraint_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Legacy rows breaking a rule of the fact table."""
    return history.history_constraint_check(purchases(spark, tables_dir))


def client_purchases_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All lines of the wholesale account."""
    return history.lookup_client(purchases(spark, tables_dir), WHOLESALE_CLIENT)


def product_purchases_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All lines of a popular product."""
    return history.lookup_product(purchases(spark, tables_dir), POPULAR_PRODUCT)


def client_product_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All purchases of the popular product by the wholesale account."""
    return history.lookup_client_product(purchases(spark, tables_dir), WHOLESALE_CLIENT, POPULAR_PRODUCT)


def time_range_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Purchase lines of one day by timestamp range."""
    return history.lookup_time_range(purchases(spark, tables_dir), LOOKUP_FROM, LOOKUP_TO)


# --- loads -----------------------------------------------------------------

# Run date of the bundled daily load (it loads the day before).
DAILY_RUN_DATE = dt.date(2025, 2, 10)


def backfill_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Backfill the feed period into a fresh warehouse under the shared folder; the loaded rows."""
    warehouse = job_dir(spark, "backfill")
    return loads.backfill_load(spark, fetches(spark, tables_dir), warehouse, FEED_START, FEED_END)


def daily_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the day before the bundled run date into a fresh warehouse; the loaded rows."""
    warehouse = job_dir(spark, "daily")
    return loads.daily_load(spark, fetches(spark, tables_dir), warehouse, DAILY_RUN_DATE)


def history_migration(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Migrate the legacy table into a fresh fact table; the migrated rows."""
    warehouse = job_dir(spark, "migration")
    return loads.migrate_history(spark, purchases(spark, tables_dir), warehouse)


def unified_purchases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Migrated history plus the backfilled feed, in one fresh fact table, with their origin."""
    warehouse = job_dir(spark, "unified")
    loads.migrate_history(spark, purchases(spark, tables_dir), warehouse)
    loads.backfill_load(spark, fetches(spark, tables_dir), warehouse, FEED_START, FEED_END)
    return loads.unified_purchases(spark, warehouse)


# --- presets and the dashboard ---------------------------------------------


def presets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The dashboard presets of ``tables_dir``."""
    return read_presets(spark, table_path(tables_dir, "report_presets"))


def unified(spark: SparkSession, tables_dir: str) -> DataFrame:
    """History plus the feed period's accepted records, as one purchases frame (nothing written)."""
    checked = feed.check_records(feed.decode_feed(feed.in_days(fetches(spark, tables_dir), FEED_START, FEED_END)))
    loaded = feed.accepted_records(checked, dt.datetime.now().replace(microsecond=0))
    return history.unified_purchases(history.history_migration(purchases(spark, tables_dir)), loaded)


def preset_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validity and first problem of every preset."""
    return preset_ops.preset_validation(presets(spark, tables_dir)).select(
        "preset_id", "analysis", "scale", "valid", "problem"
    )


def preset_abc_xyz(spark: SparkSession, tables_dir: str) -> DataFrame:
    """ABC/XYZ of every valid ABC/XYZ preset over history and feed."""
    return preset_ops.preset_abc_xyz(unified(spark, tables_dir), presets(spark, tables_dir))


def preset_rfm(spark: SparkSession, tables_dir: str) -> DataFrame:
    """RFM of every valid RFM preset over history and feed."""
    return preset_ops.preset_rfm(unified(spark, tables_dir), presets(spark, tables_dir))


def preset_cohort_ltv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cohort LTV of every valid cohort LTV preset over history and feed."""
    return preset_ops.preset_cohort_ltv(unified(spark, tables_dir), presets(spark, tables_dir))


def preset_cohort_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cohort activity of every valid cohort activity preset over history and feed."""
    return preset_ops.preset_cohort_activity(unified(spark, tables_dir), presets(spark, tables_dir))


def dashboard_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the feed period, migrate history, then refresh every dashboard result table."""
    warehouse = job_dir(spark, "dashboard")
    loads.migrate_history(spark, purchases(spark, tables_dir), warehouse)
    loads.backfill_load(spark, fetches(spark, tables_dir), warehouse, FEED_START, FEED_END)
    all_rows = loads.unified_purchases(spark, warehouse)
    return dashboard.dashboard_refresh(spark, all_rows, presets(spark, tables_dir), os.path.join(warehouse, "results"))


def cluster_purchases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rewrite the purchase history in the clustered layout (fresh folder) and read it back."""
    path = os.path.join(job_dir(spark, "clustered"), "purchases")
    layout.cluster_purchases(purchases(spark, tables_dir), path)
    return layout.read_clustered(spark, path)


def rfm_transitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clients moving between RFM cells month to month over the tracked year."""
    return transitions.rfm_transitions(purchases(spark, tables_dir), TRACK_FIRST_MONTH, TRACK_LAST_MONTH)


def abc_xyz_transitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products moving between ABC/XYZ classes month to month over the tracked year."""
    return transitions.abc_xyz_transitions(purchases(spark, tables_dir), TRACK_FIRST_MONTH, TRACK_LAST_MONTH)


def client_gender_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Buyers and revenue per month and normalised gender over the standard period."""
    return clients.gender_mix(purchases(spark, tables_dir), REPORT_START, REPORT_END)


def sales_dynamics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue, orders and buyers of every day, week, month, quarter and year of the standard period."""
    return sales.sales_dynamics(purchases(spark, tables_dir), REPORT_START, REPORT_END)


def revenue_bridge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per product, what the change in revenue from 2023 to 2024 is due to."""
    years = [(dt.date(year, 1, 1), dt.date(year, 12, 31)) for year in (REPORT_START.year, REPORT_END.year)]
    return sales.revenue_bridge(purchases(spark, tables_dir), *years)


def client_turnover(spark: SparkSession, tables_dir: str) -> DataFrame:
    """New, staying, returning and lost clients for every day of the standard period, over 7, 30 and 90 days."""
    return turnover.client_turnover(purchases(spark, tables_dir), REPORT_START, REPORT_END)


def segment_assortment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What the clients of each RFM cell buy of each ABC/XYZ class (standard period)."""
    return assortment.segment_assortment(purchases(spark, tables_dir), REPORT_START, REPORT_END)


def product_affinity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products that at least one client in a hundred bought both of (standard period)."""
    return assortment.product_affinity(purchases(spark, tables_dir), REPORT_START, REPORT_END)


def client_return_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely each client was to buy in the last quarter of the standard period, and whether it did."""
    return returning.client_return_forecast(purchases(spark, tables_dir), FORECAST_FROM, REPORT_END)


def client_recommendations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten products for each client that it hadn't bought by the last quarter of the standard period."""
    return recommending.client_recommendations(purchases(spark, tables_dir), FORECAST_FROM)


def _summarised(spark: SparkSession, tables_dir: str) -> str:
    """A fresh warehouse with the feed's days, whose summaries began after the first month and grew with the later loads."""
    warehouse = job_dir(spark, "summaries")
    first_loads = FEED_START + dt.timedelta(days=31)
    log = fetches(spark, tables_dir)
    summaries.write_summaries(loads.backfill_load(spark, log, warehouse, FEED_START, first_loads), warehouse)
    loads.backfill_load(spark, log, warehouse, first_loads, FEED_END)
    return warehouse


def classes_from_summaries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """ABC/XYZ classes of the feed period by week, from the summaries that its loads left."""
    days = summaries.read_summary(spark, _summarised(spark, tables_dir), "product_days")
    return products.abc_xyz(days, FEED_START, FEED_END - dt.timedelta(days=1), "week")


def buyers_by_period(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct clients of every day, week, month, quarter and year of the feed period, from the summaries that its loads left."""
    days = summaries.read_summary(spark, _summarised(spark, tables_dir), "buyer_days")
    return summaries.buyers_by_period(days, FEED_START, FEED_END - dt.timedelta(days=1))
