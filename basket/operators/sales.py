"""Sales over time, at every period scale at once."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basket.functions.dates import DateLike, as_date, in_period, normalise_scale, period_start
from basket.functions.money import cents, divide_exactly, ratio_money
from basket.schema import MONEY_SUM, SCALES
from basket.sources.tables import spread_for_growth, sums_by_day


def calendar_periods(purchases: DataFrame, start: DateLike, end: DateLike, scales: Sequence[str]) -> DataFrame:
    """Every period that touches ``[start, end]``: scale and period_start."""
    days = purchases.sparkSession.range(1).select(
        F.explode(F.sequence(F.lit(as_date(start)), F.lit(as_date(end)))).alias("day")
    )
    starts = F.array(*[F.struct(F.lit(s).alias("scale"), period_start(s, F.col("day")).alias("period_start")) for s in scales])
    return days.select(F.inline(starts)).distinct()


def sales_dynamics(purchases: DataFrame, start: DateLike, end: DateLike, scales: Sequence[str] = SCALES) -> DataFrame:
    """Revenue, units, discounts, orders and buyers of every period of every scale, empty periods included.

    An order is a client's purchases of one day. A new buyer's first purchase
    date in ``[start, end]`` lies in the period. revenue_change compares with
    the preceding period and is null where that one has no revenue. Lines are
    reduced to client-days before anything else, so a wholesale account costs
    one row per day. Columns: scale, period_start, revenue, quantity, discount,
    orders, clients, new_clients, avg_order, revenue_change.
    """
    scales = [normalise_scale(s) for s in scales]
    lines = purchases.where(in_period(start, end))
    rows = lines.count()
    sums = {
        "revenue": F.sum("total_price"),
        "quantity": F.sum("quantity"),
        "discount": F.sum(F.coalesce(F.col("discount_per_item"), F.lit(0)) * F.col("quantity")),
    }
    orders = sums_by_day(lines, rows, ["client_id"], sums).withColumnRenamed("purchase_date", "day")
    orders = spread_for_growth(orders, rows, "client_id").withColumn(
        "is_first", F.col("day") == F.min("day").over(Window.partitionBy("client_id"))
    )
    starts = F.array(*[F.struct(F.lit(s).alias("scale"), period_start(s, F.col("day")).alias("period_start")) for s in scales])
    # First per client and period, so that distinct clients are a plain count.
    buyers = orders.select("*", F.inline(starts)).groupBy("client_id", "scale", "period_start").agg(
        *[F.sum(c).alias(c) for c in ("revenue", "quantity", "discount")],
        F.count("*").alias("orders"),
        F.max(F.col("is_first").cast("int")).alias("is_new"),
    )
    sold = buyers.groupBy("scale", "period_start").agg(
        *[F.sum(c).alias(c) for c in ("revenue", "quantity", "discount", "orders")],
        F.count("*").alias("clients"),
        F.sum("is_new").alias("new_clients"),
    )
    kinds = {"revenue": MONEY_SUM, "quantity": "bigint", "discount": MONEY_SUM, "orders": "bigint", "clients": "bigint", "new_clients": "bigint"}
    every = calendar_periods(purchases, start, end, scales).join(sold, ["scale", "period_start"], "left").select(
        "scale", "period_start", *[F.coalesce(F.col(c), F.lit(0)).cast(kind).alias(c) for c, kind in kinds.items()]
    )
    before = F.lag("revenue").over(Window.partitionBy("scale").orderBy("period_start")).cast("double")
    return every.select(
        "*",
        ratio_money(F.col("revenue"), F.nullif(F.col("orders"), F.lit(0))).alias("avg_order"),
        (F.col("revenue").cast("double") / F.nullif(before, F.lit(0.0)) - 1).alias("revenue_change"),
    )


def revenue_bridge(purchases: DataFrame, before: tuple[DateLike, DateLike], after: tuple[DateLike, DateLike]) -> DataFrame:
    """Why each product's revenue changed from one period to another (both ends of each inclusive).

    For products sold in both: volume_effect is what the change in units is
    worth at the earlier revenue a unit, price_effect what the change of the
    list price costs or earns on the later units, and discount_effect the rest.
    For products sold in one of them all of it is assortment_effect. The two
    quotients are rounded to cents, halves away from zero, so the four effects
    add up exactly. Columns: product_id, revenue_before, revenue_after,
    volume_effect, price_effect, discount_effect, assortment_effect.
    """
    periods = {"before": in_period(*before), "after": in_period(*after)}
    measures = {"units": F.col("quantity"), "list": cents(F.col("price_per_item")) * F.col("quantity"), "revenue": cents(F.col("total_price"))}
    sums = purchases.where(periods["before"] | periods["after"]).groupBy("product_id").agg(
        *[F.sum(F.when(inside, value).otherwise(0)).cast("decimal(38,0)").alias(f"{name}_{when}") for when, inside in periods.items() for name, value in measures.items()]
    )
    sold_in_both = (F.col("units_before") > 0) & (F.col("units_after") > 0)
    volume = divide_exactly((F.col("units_after") - F.col("units_before")) * F.col("revenue_before"), F.col("units_before"))
    price = divide_exactly(F.col("list_after") * F.col("units_before") - F.col("units_after") * F.col("list_before"), F.col("units_before"))
    change = F.col("revenue_after") - F.col("revenue_before")
    effects = sums.select("*", F.when(sold_in_both, volume).otherwise(0).alias("volume"), F.when(sold_in_both, price).otherwise(0).alias("price"))
    amounts = {
        "revenue_before": F.col("revenue_before"),
        "revenue_after": F.col("revenue_after"),
        "volume_effect": F.col("volume"),
        "price_effect": F.col("price"),
        "discount_effect": F.when(sold_in_both, change - F.col("volume") - F.col("price")).otherwise(0),
        "assortment_effect": F.when(sold_in_both, 0).otherwise(change),
    }
    return effects.select("product_id", *[(value.cast("decimal(20,0)") / 100).cast(MONEY_SUM).alias(name) for name, value in amounts.items()])
