"""Class transitions against a brute-force pairing of consecutive snapshots."""

import datetime as dt
import os

from basket.operators import transitions
from basket.sources import tables


def prev_month_end(d):
    return d.replace(day=1) - dt.timedelta(days=1)


def test_class_transitions_by_hand(spark):
    """Made-up snapshots: product 1 falls from A to B, 2 stays, 3 drops out, 4 appears."""
    january, february = dt.date(2024, 1, 31), dt.date(2024, 2, 29)
    rows = [(january, 1, "A", "X"), (january, 2, "C", "Z"), (january, 3, "B", "Y")]
    rows += [(february, 1, "B", "X"), (february, 2, "C", "Z"), (february, 4, "A", "Y")]
    snapshots = spark.createDataFrame(rows, "window_end date, product_id int, abc_total_price string, xyz_category string")
    moves = transitions.class_transitions(snapshots, "window_end", "product_id", ["abc_total_price", "xyz_category"])
    assert {tuple(r) for r in moves.collect()} == {
        (february, "A", "X", "B", "X", 1),
        (february, "C", "Z", "C", "Z", 1),
        (february, "B", "Y", None, None, 1),
        (february, None, None, "A", "Y", 1),
    }


def test_tasks_of_the_join_follow_the_rows(spark, monkeypatch):
    monkeypatch.setattr(tables, "ROWS_PER_TASK", 10)
    sides = []

    def spread(df, rows, *cols):
        sides.append(tables.spread_for_growth(df, rows, *cols))
        return sides[-1]

    monkeypatch.setattr(transitions, "spread_for_growth", spread, raising=False)
    rows = [(dt.date(2024, month, 31), client, month) for month in (7, 8) for client in range(100)]
    moves = transitions.class_transitions(spark.createDataFrame(rows, "snapshot date, client_id int, r int"), "snapshot", "client_id", ["r"])
    assert [tuple(row) for row in moves.collect()] == [(dt.date(2024, 8, 31), 7, 8, 100)]
    assert [side.rdd.getNumPartitions() for side in sides] == [20, 20]
