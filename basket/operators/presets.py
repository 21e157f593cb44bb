"""Dashboard presets: validate them, then run every valid preset of an analysis in one job.

A preset names an analysis, a period and (for ABC/XYZ) a scale.  Running
each preset as its own job would scan the purchases once per preset; here
the presets of one analysis share a single scan instead.  The presets are
expanded to one row per (preset, day) - a small table whose size is checked
before it is broadcast - and purchases, reduced first to one row per
product-day or client-day, are joined to it on the day.  Every later step
groups by ``preset_id`` as well, and the global rankings run per preset
(see :mod:`basket.operators.ranking`), so presets stay independent.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basket.functions.dates import in_period, purchase_date, scale_period_start
from basket.operators import clients, cohorts, products
from basket.schema import ANALYSES, SCALES
from basket.sources.tables import spread_for_growth, sums_by_day

# Upper bound on (preset, day) rows that may be broadcast: presets are a
# hand-made configuration table, so anything larger is a mistake.
MAX_PRESET_DAYS = 2_000_000


def _norm(col: str) -> Column:
    return F.lower(F.trim(F.col(col)))


def preset_validation(presets: DataFrame) -> DataFrame:
    """Normalise presets and name the first problem of each (NULL when valid).

    Problems, in order: unknown_analysis, missing_dates, reversed_period,
    unknown_scale (ABC/XYZ only; NULL counts as unknown), duplicate (same
    normalised analysis, dates, scale and as_of as a preset with a smaller
    id; the title is ignored).  Columns: preset_id, analysis, scale, valid,
    problem, plus start_date, end_date, as_of.
    """
    analysis = _norm("analysis")
    scale = F.when(analysis == "abc_xyz", _norm("scale"))
    normal = presets.select(
        "preset_id", analysis.alias("analysis"), scale.alias("scale"), "start_date", "end_date", "as_of"
    )
    same = Window.partitionBy(
        F.col("analysis"), F.col("start_date"), F.col("end_date"), F.col("scale"), F.col("as_of")
    )
    normal = normal.withColumn("_first_id", F.min("preset_id").over(same))
    problem = (
        F.when(~F.col("analysis").isin(*ANALYSES) | F.col("analysis").isNull(), F.lit("unknown_analysis"))
        .when(F.col("start_date").isNull() | F.col("end_date").isNull(), F.lit("missing_dates"))
        .when(F.col("end_date") < F.col("start_date"), F.lit("reversed_period"))
        .when(
            (F.col("analysis") == "abc_xyz") & (F.col("scale").isNull() | ~F.col("scale").isin(*SCALES)),
            F.lit("unknown_scale"),
        )
        .when(F.col("_first_id") < F.col("preset_id"), F.lit("duplicate"))
    )
    return normal.select(
        "preset_id",
        "analysis",
        "scale",
        problem.isNull().alias("valid"),
        problem.alias("problem"),
        "start_date",
        "end_date",
        "as_of",
    )


def valid_presets(presets: DataFrame, analysis: str) -> DataFrame:
    """The valid presets of one analysis."""
    checked = preset_validation(presets)
    return checked.where(F.col("valid") & (F.col("analysis") == analysis))


def preset_days(valid: DataFrame) -> DataFrame:
    """One row per (preset, day of its period), broadcast if the presets cover few enough."""
    days = valid.select(
        "preset_id", "scale", "as_of", F.explode(F.sequence("start_date", "end_date")).alias("purchase_date")
    )
    total = valid.agg(F.sum(F.datediff("end_date", "start_date") + 1).alias("n")).first()["n"] or 0
    return F.broadcast(days) if total <= MAX_PRESET_DAYS else days


def _within(purchases: DataFrame, days: DataFrame) -> DataFrame:
    """Purchases from the first to the last preset day; the filter reaches the scan."""
    first, last = days.agg(F.min("purchase_date"), F.max("purchase_date")).first()
    return purchases.where(in_period(first, last)) if first else purchases.limit(0)


def _in_presets(daily: DataFrame, days: DataFrame, rows: int, key: str) -> DataFrame:
    """Each day's rows (up to ``rows``) once for every preset with that day, those of a ``key`` in one partition."""
    return spread_for_growth(daily, rows, key).join(days, "purchase_date")


def preset_abc_xyz(purchases: DataFrame, presets: DataFrame) -> DataFrame:
    """ABC/XYZ rows of every valid abc_xyz preset, keyed by preset_id."""
    days = preset_days(valid_presets(presets, "abc_xyz"))
    purchases = _within(purchases, days)
    lines = purchases.count()
    rows = _in_presets(products.daily_product_sales(purchases, lines), days, lines, "product_id").withColumn(
        "period_start", scale_period_start(F.col("scale"), F.col("purchase_date"))
    )
    stats = products.stats_from_periods(products.sales_by_period(rows, "period_start", ["preset_id"]), ["preset_id"])
    return products.classify_products(stats, ["preset_id"])


def preset_rfm(purchases: DataFrame, presets: DataFrame) -> DataFrame:
    """RFM scores of every valid rfm preset, keyed by preset_id.

    A NULL as_of is harmless: recency shifts equally for every client.
    """
    days = preset_days(valid_presets(presets, "rfm"))
    purchases = _within(purchases, days)
    lines = purchases.count()
    rows = _in_presets(clients.daily_client_spend(purchases, lines=lines), days, lines, "client_id")
    # as_of depends on the preset alone, so grouping by it too changes nothing.
    as_of = F.coalesce(F.col("as_of"), F.current_date())
    measures = clients.measures_from_days(rows, as_of, ["preset_id", "as_of"])
    return clients.score_clients(measures, ["preset_id"]).select(
        "preset_id", "client_id", "first_order_date", "r", "f", "m"
    )


def preset_cohort_ltv(purchases: DataFrame, presets: DataFrame) -> DataFrame:
    """Cohort LTV rows of every valid cohort_ltv preset, keyed by preset_id."""
    days = preset_days(valid_presets(presets, "cohort_ltv"))
    purchases = _within(purchases, days)
    lines = purchases.count()
    daily = sums_by_day(purchases, lines, ["client_id"], {"total_price": F.sum("total_price")})
    rows = _in_presets(daily, days, lines, "client_id").withColumn("purchase_datetime", F.col("purchase_date").cast("timestamp_ntz"))
    return cohorts.ltv_from_client_months(cohorts.client_month_revenue(rows, ["preset_id"]), ["preset_id"])


def preset_cohort_activity(purchases: DataFrame, presets: DataFrame) -> DataFrame:
    """Cohort activity lines of every valid cohort_activity preset (one row per line and preset)."""
    days = preset_days(valid_presets(presets, "cohort_activity"))
    purchases = _within(purchases, days)
    # The time of day stays: it spreads the lines that a busy client has on one day.
    lines = purchases.select("client_id", "purchase_datetime", purchase_date().alias("purchase_date"))
    return cohorts.activity_from_rows(lines.join(days, "purchase_date"), ["preset_id"])
