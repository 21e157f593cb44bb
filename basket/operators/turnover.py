"""The active client base day by day: who buys, who is new, stays, comes back or is lost."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basket.functions.dates import DateLike, as_date, purchase_date

COUNTS = ("active", "new_clients", "retained", "returned", "lost")


def client_turnover(purchases: DataFrame, start: DateLike, end: DateLike, window_days: Sequence[int] = (7, 30, 90)) -> DataFrame:
    """Per day of ``[start, end]`` and length W of a window: the clients that buy in the W days up to that day, and how they moved.

    Compared with the W days before: retained clients bought in both windows,
    lost ones only in the earlier; returned ones bought before both, but not in
    the earlier; new ones never before. All purchases count, also those before
    ``start``. Columns: day, window_days, active, new_clients, retained, returned, lost.

    No client is counted day by day. A purchase, together with the client's one
    before and one after, tells on which days the client enters and leaves each
    count; these changes are added up per day, then over the days.
    """
    days = purchases.select("client_id", purchase_date().alias("day")).distinct()
    by_client = Window.partitionBy("client_id").orderBy("day")
    visits = days.select("day", F.lag("day").over(by_client).alias("before"), F.lead("day").over(by_client).alias("after"))
    first, last = F.lit(as_date(start)), F.lit(as_date(end))
    length = F.col("window_days")
    visits = visits.withColumn("window_days", F.explode(F.array(*[F.lit(w) for w in window_days])))
    # Purchases no more than W days apart keep a client active without a break.
    begins = F.col("before").isNull() | (F.datediff("day", "before") > length)
    ends = F.col("after").isNull() | (F.datediff("after", "day") > length)
    soon_back = begins & (F.datediff("day", "before") < 2 * length)

    def change(applies: Column, from_day: str, windows_later: int, **counts: int) -> Column:
        """From a day on, so many more or fewer clients in some counts."""
        on = F.date_add(from_day, (windows_later * length).cast("int"))
        return F.when(applies, F.struct(F.greatest(on, first).alias("day"), *[F.lit(counts.get(c, 0)).alias(c) for c in ("active", "new", "retained", "earlier")]))

    changes = F.array(
        change(begins, "day", 0, active=1),
        change(begins, "day", 1, retained=1, earlier=1),
        change(ends, "day", 1, active=-1, retained=-1),
        change(ends, "day", 2, earlier=-1),
        change(soon_back, "day", 0, retained=1),
        change(soon_back, "before", 2, retained=-1),
        change(F.col("before").isNull(), "day", 0, new=1),
        change(F.col("before").isNull(), "day", 1, new=-1),
    )
    moves = visits.select("window_days", F.inline(F.array_compact(changes))).where(F.col("day") <= last)
    daily = moves.groupBy("window_days", "day").agg(*[F.sum(c).alias(c) for c in ("active", "new", "retained", "earlier")])
    lengths = F.array(*[F.lit(w) for w in window_days])
    spine = purchases.sparkSession.range(1).select(F.explode(F.sequence(first, last)).alias("day")).select("day", F.explode(lengths).alias("window_days"))
    # One row per calendar day and window length, whatever the number of clients.
    so_far = Window.partitionBy("window_days").orderBy("day")
    counts = spine.join(daily, ["window_days", "day"], "left").select(
        "day", "window_days", *[F.coalesce(F.sum(c).over(so_far), F.lit(0)).alias(c) for c in ("active", "new", "retained", "earlier")]
    )
    return counts.select(
        "day",
        "window_days",
        "active",
        F.col("new").alias("new_clients"),
        "retained",
        (F.col("active") - F.col("new") - F.col("retained")).alias("returned"),
        (F.col("earlier") - F.col("retained")).alias("lost"),
    )
