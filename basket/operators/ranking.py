"""Global orderings that scale: ranks, running sums, equal-count tiles.

A window with ``ORDER BY`` and no ``PARTITION BY`` (``SUM(x) OVER (ORDER BY
x DESC)``, ``NTILE(3) OVER (ORDER BY r)``) makes Spark move every row into a
single task.  The functions here compute the same values with a plan whose
largest task is bounded:

1. rows are range-partitioned on the full sort key, a task for every million,
   and written to the shared folder with the number of their partition, so that
   every branch of the plan sees the same buckets;
2. per-bucket counts and sums (one row per bucket) are prefix-summed and joined
   back;
3. a window partitioned by bucket finishes the ranks and running sums.

Because the partitions are cut along the full sort key (which must be a total
order, e.g. ending in a unique id), a value shared by a third of all rows still
spreads over many buckets.

Groups (``group_cols``) run several independent orderings in one pass, e.g.
one per preset or per snapshot; the number of groups is expected to be small.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basket.session import shared_dir

# (column name, ascending?)
OrderKey = tuple[str, bool]

DEFAULT_ROWS_PER_BUCKET = 1_000_000
# The tables of buckets and of independent orderings (presets, snapshots, scales) are broadcast up to so many rows.
MAX_GROUPS = 100_000


def _in_buckets(df: DataFrame, order: Sequence[OrderKey], rows: int, rows_per_bucket: int) -> DataFrame:
    """The rows with ``_bucket``: every key of a bucket sorts before those of the next."""
    buckets = math.ceil(rows / max(1, rows_per_bucket))
    if buckets <= 1:
        return df.withColumn("_bucket", F.lit(0))
    shared_dir(df.sparkSession)
    return df.repartitionByRange(buckets, *_sort_columns(order)).withColumn("_bucket", F.spark_partition_id()).checkpoint()


def _sort_columns(order: Sequence[OrderKey]) -> list[Column]:
    return [F.col(name).asc() if ascending else F.col(name).desc() for name, ascending in order]


def ordered_prefix(
    df: DataFrame,
    order: Sequence[OrderKey],
    sums: Mapping[str, Column] | None = None,
    group_cols: Sequence[str] = (),
    rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET,
    rows: int | None = None,
) -> DataFrame:
    """Rank and running sums of each row in ``order`` within its group.

    Adds ``_rank`` (1-based position in the group, in ``order``), ``_n`` (rows
    in the group), and for each ``name`` in ``sums``: ``name`` (the inclusive
    running sum up to this row) and ``_total_<name>`` (the group's total).
    ``order`` must be a total order: equal keys would get arbitrary ranks.

    ``rows`` (the number of input rows, or an upper bound) sizes the buckets;
    when it is not given the input is counted first.

    An input of one bucket is read more than once: pass a frame that is cheap to
    recompute, e.g. one derived from a checkpointed table (the callers
    checkpoint their per-product or per-client tables).
    """
    sums = dict(sums or {})
    group_cols = list(group_cols)
    whole = not group_cols
    if whole:
        # A single group: a constant key keeps one code path (and no cross join).
        df = df.withColumn("_whole", F.lit(0))
        group_cols = ["_whole"]
    full_order: list[OrderKey] = [(g, True) for g in group_cols] + list(order)
    if rows is None:
        rows = df.count()

    value_cols = {f"_v_{name}": expr for name, expr in sums.items()}
    valued = df.select("*", *[expr.alias(c) for c, expr in value_cols.items()])
    tagged = _in_buckets(valued, full_order, rows, rows_per_bucket)

    # One row per bucket: counts and sums, prefix-summed over buckets, plus
    # the totals over all buckets.
    per_bucket = tagged.groupBy("_bucket").agg(
        F.count(F.lit(1)).alias("_bn"), *[F.sum(c).alias(f"_bs{c}") for c in value_cols]
    )
    before = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    every = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    offsets = per_bucket.select(
        "_bucket",
        F.coalesce(F.sum("_bn").over(before), F.lit(0)).alias("_off_n"),
        *[F.coalesce(F.sum(f"_bs{c}").over(before), F.lit(0)).alias(f"_off{c}") for c in value_cols],
        F.sum("_bn").over(every).alias("_all_n"),
        *[F.sum(f"_bs{c}").over(every).alias(f"_all{c}") for c in value_cols],
    )
    few = math.ceil(rows / max(1, rows_per_bucket)) <= MAX_GROUPS
    joined = tagged.join(F.broadcast(offsets) if few else offsets, "_bucket")

    if whole:
        group_start_n = F.lit(0)
        group_start = {c: F.lit(0) for c in value_cols}
        group_n = F.col("_all_n")
        group_total = {c: F.col(f"_all{c}") for c in value_cols}
    else:
        # Offsets of each group inside the global order (one row per group),
        # counted before being broadcast, so no row is ever shuffled on the
        # group key.
        per_group = tagged.groupBy(*group_cols).agg(
            F.count(F.lit(1)).alias("_gn"), *[F.sum(c).alias(f"_gt{c}") for c in value_cols]
        )
        gw = Window.orderBy(*group_cols).rowsBetween(Window.unboundedPreceding, -1)
        groups = per_group.select(
            *group_cols,
            "_gn",
            F.coalesce(F.sum("_gn").over(gw), F.lit(0)).alias("_goff_n"),
            *[F.col(f"_gt{c}") for c in value_cols],
            *[F.coalesce(F.sum(f"_gt{c}").over(gw), F.lit(0)).alias(f"_goff{c}") for c in value_cols],
        )
        n_groups = per_group.count()
        joined = joined.join(F.broadcast(groups) if n_groups <= MAX_GROUPS else groups, group_cols)
        group_start_n = F.col("_goff_n")
        group_start = {c: F.col(f"_goff{c}") for c in value_cols}
        group_n = F.col("_gn")
        group_total = {c: F.col(f"_gt{c}") for c in value_cols}

    in_bucket = Window.partitionBy("_bucket").orderBy(*_sort_columns(full_order))
    running = in_bucket.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    out = joined.select(
        *df.columns,
        (F.col("_off_n") + F.row_number().over(in_bucket) - group_start_n).alias("_rank"),
        group_n.alias("_n"),
        *[
            (F.col(f"_off{c}") + F.sum(c).over(running) - group_start[c]).alias(name)
            for name, c in zip(sums, value_cols)
        ],
        *[group_total[c].alias(f"_total_{name}") for name, c in zip(sums, value_cols)],
    )
    return out.drop("_whole") if whole else out


def tile_of_rank(rank: Column, n: Column, tiles: int) -> Column:
    """``NTILE(tiles)`` from a 1-based rank among ``n`` rows.

    With ``q, m = divmod(n, tiles)`` the first ``m`` tiles hold ``q + 1`` rows
    and the others ``q``, numbered from 1 in order.
    """
    k = F.lit(tiles)
    q = F.floor(n / k).cast("long")
    m = n - q * k
    cut = m * (q + 1)
    first = F.floor((rank - 1) / (q + 1)).cast("long") + 1
    rest = m + F.floor((rank - 1 - cut) / F.greatest(q, F.lit(1))).cast("long") + 1
    return F.when(rank <= cut, first).otherwise(rest).cast("int")


def cumulative_by_value(
    df: DataFrame,
    value_col: str,
    out_col: str,
    group_cols: Sequence[str] = (),
    total_col: str | None = None,
    rows: int | None = None,
) -> DataFrame:
    """Add the sum of ``value_col`` over all rows whose value is >= the row's own.

    This is ``SUM(v) OVER (ORDER BY v DESC)`` with the default RANGE frame:
    tied rows share one cumulative value, which includes all of them.  Rows
    are first reduced to one per distinct value, so ties cost nothing and the
    ordering runs over distinct values only.  ``total_col`` (optional) gets
    the group's total of ``value_col``.  ``rows``, when known, is an upper
    bound on the rows of ``df`` (and so on its distinct values).
    """
    group_cols = list(group_cols)
    distinct = df.groupBy(*group_cols, value_col).agg(F.sum(value_col).alias("_tie_sum"))
    prefix = ordered_prefix(distinct, [(value_col, False)], {"_cum": F.col("_tie_sum")}, group_cols, rows=rows)
    cols = [*group_cols, value_col, F.col("_cum").alias(out_col)]
    if total_col:
        cols.append(F.col("_total__cum").alias(total_col))
    return df.join(prefix.select(*cols), [*group_cols, value_col])


def rank_within(
    df: DataFrame,
    order: Sequence[OrderKey],
    rank_col: str,
    count_col: str | None = None,
    group_cols: Sequence[str] = (),
    rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET,
    rows: int | None = None,
) -> DataFrame:
    """Add the 1-based position of each row in ``order`` (a total order) within its group."""
    out = ordered_prefix(df, order, None, group_cols, rows_per_bucket, rows)
    out = out.withColumnRenamed("_rank", rank_col)
    if count_col:
        return out.withColumnRenamed("_n", count_col)
    return out.drop("_n")
