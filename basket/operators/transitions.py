"""How clients and products move between classes from one snapshot to the next.

Built on the snapshot reports (:func:`basket.operators.clients.rfm_history`,
:func:`basket.operators.products.abc_xyz_rolling`): each snapshot is joined
to the previous month's on the entity key (a full outer join of two
entity-level tables, so entities that appear or drop out are kept with a
NULL side), and the moves are counted per (from cell, to cell).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basket.functions.dates import DateLike
from basket.operators import clients, products
from basket.session import shared_dir
from basket.sources.tables import spread_for_growth


def class_transitions(snapshots: DataFrame, snapshot_col: str, key: str, classes: Sequence[str]) -> DataFrame:
    """Count entities per (snapshot, previous classes, current classes).

    ``snapshots`` has one row per (snapshot, key) with the class columns;
    snapshots are month ends.  For every snapshot but the first, the
    previous one is the month end before it.  Columns: snapshot, then
    ``from_<c>`` and ``to_<c>`` for each class column (NULL where the entity
    is absent from that snapshot), and ``entities``.
    """
    shared_dir(snapshots.sparkSession)
    snapshots = snapshots.checkpoint()  # read three times below
    first, last = snapshots.agg(F.min(snapshot_col), F.max(snapshot_col)).first()
    current = snapshots.select(
        F.col(snapshot_col).alias("_snap"), key, *[F.col(c).alias(f"to_{c}") for c in classes]
    )
    previous = snapshots.select(
        F.last_day(F.add_months(F.col(snapshot_col), 1)).alias("_snap"),
        key,
        *[F.col(c).alias(f"from_{c}") for c in classes],
    )
    # Rows of few bytes take many times the memory when they are sorted: the tasks of the join follow their number.
    rows = snapshots.count()
    current, previous = (spread_for_growth(side, rows, "_snap", key) for side in (current, previous))
    moves = current.join(previous, ["_snap", key], "full_outer").where(
        (F.col("_snap") > F.lit(first)) & (F.col("_snap") <= F.lit(last))
    )
    cells = [*[f"from_{c}" for c in classes], *[f"to_{c}" for c in classes]]
    return moves.groupBy(F.col("_snap").alias("snapshot"), *cells).agg(F.count(F.lit(1)).alias("entities"))


def rfm_transitions(purchases: DataFrame, first_month: DateLike, last_month: DateLike) -> DataFrame:
    """Clients moving between RFM cells from one monthly snapshot to the next."""
    history = clients.rfm_history(purchases, first_month, last_month)
    return class_transitions(history, "snapshot", "client_id", ["r", "f", "m"]).withColumnRenamed("entities", "clients")


def abc_xyz_transitions(purchases: DataFrame, first_month: DateLike, last_month: DateLike) -> DataFrame:
    """Products moving between revenue and stability classes from one rolling window to the next."""
    rolling = products.abc_xyz_rolling(purchases, first_month, last_month)
    return class_transitions(rolling, "window_end", "product_id", ["abc_total_price", "xyz_category"]).withColumnRenamed(
        "entities", "products"
    )
