"""How likely clients are to buy again, from how clients like them behaved a quarter earlier."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basket.functions.dates import DateLike, as_date, local_timestamp, purchase_date

QUARTER_MONTHS = 3
#: Clients that the rate of a broader group counts for in a narrower one.
PRIOR_CLIENTS = 20.0


def _habits(cutoff: Column, name: str) -> list[Column]:
    """Purchase days before a cutoff, and the last of them."""
    before = F.when(F.col("day") < cutoff, F.col("day"))
    return [F.count(before).alias(f"{name}_days"), F.max(before).alias(f"{name}_last")]


def _group(cutoff: Column, name: str) -> Column:
    """Clients alike in how often they bought and how long ago, both in steps of a half power of two."""
    steps = [F.floor(2 * F.log2(n.cast("double"))).cast("int") for n in (F.col(f"{name}_days"), F.datediff(cutoff, F.col(f"{name}_last")))]
    return F.struct(steps[0].alias("often"), steps[1].alias("ago"))


def client_return_forecast(purchases: DataFrame, cutoff: DateLike, end: DateLike) -> DataFrame:
    """Probability that each client with a purchase before ``cutoff`` buys from ``cutoff`` to ``end``.

    Learned from the quarter before ``cutoff``: of the clients who by its start
    had bought about as often and as recently, the share that bought in it. The
    share of a small group is drawn towards that of all clients who bought as
    recently, and this one towards that of all. Purchases from ``cutoff`` on
    change no probability. Columns: client_id, returned, probability.
    """
    now, last = F.lit(as_date(cutoff)), F.lit(as_date(end))
    earlier = F.add_months(now, -QUARTER_MONTHS)
    days = purchases.where(F.col("purchase_datetime") < local_timestamp(as_date(end)) + F.expr("INTERVAL 1 DAY"))
    clients = (
        days.select("client_id", purchase_date().alias("day"))
        .distinct()
        .groupBy("client_id")
        .agg(
            *_habits(earlier, "earlier"),
            *_habits(now, "now"),
            F.coalesce(F.max(F.col("day").between(now, last)), F.lit(False)).alias("returned"),
        )
        .where("now_days > 0")
    )
    # A client known at the earlier cutoff bought in the quarter if its last purchase before `cutoff` lies in it.
    came_back = (F.col("now_last") >= earlier).cast("int")
    known = clients.where("earlier_days > 0").select(_group(earlier, "earlier").alias("g"), came_back.alias("back"))
    groups = known.groupBy("g.ago", "g.often").agg(F.count("*").alias("n"), F.sum("back").alias("back"))
    recency = groups.groupBy("ago").agg(F.sum("n").alias("ago_n"), F.sum("back").alias("ago_back"))
    overall = groups.agg(((F.coalesce(F.sum("back"), F.lit(0)) + 1) / (F.coalesce(F.sum("n"), F.lit(0)) + 2)).alias("rate"))

    def drawn(back: str, n: str, broader: Column) -> Column:
        return (F.coalesce(F.col(back), F.lit(0)) + PRIOR_CLIENTS * broader) / (F.coalesce(F.col(n), F.lit(0)) + PRIOR_CLIENTS)

    # A few hundred groups at most: both sides are steps of a logarithm. `overall` is one row.
    rated = clients.select("client_id", "returned", F.inline(F.array(_group(now, "now"))))
    rated = rated.join(F.broadcast(groups), ["ago", "often"], "left").join(F.broadcast(recency), "ago", "left")
    rated = rated.withColumn("one", F.lit(1)).join(F.broadcast(overall.withColumn("one", F.lit(1))), "one")
    return rated.select("client_id", "returned", drawn("back", "n", drawn("ago_back", "ago_n", F.col("rate"))).alias("probability"))
