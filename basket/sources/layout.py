"""A layout of the fact table that serves lookups by time, client, product and client with product.

The legacy table relied on four B-tree indexes.  The columnar equivalent is
a physical layout that lets the Parquet reader skip data:

* partitions by purchase month - a time-range lookup reads only the months
  it covers;
* inside a month, rows follow a space-filling curve over client, product and
  time: neighbours on the curve are close in all three, so each file and row
  group covers a narrow range of clients and of products alike, and min/max
  statistics skip most of them for a lookup of either;
* Parquet bloom filters on client_id and product_id for equality lookups
  whose value falls inside a row group's range but is absent from it.

Each dimension is cut where equally many rows lie between the cuts, so ids may
be spread in any way. The range partitioning splits on the curve and then on
the full key, so a wholesale account with a large share of all rows is spread
over many files and tasks instead of landing in one.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basket.schema import FACT_COLUMNS

CLUSTER_KEY = ("purchase_month", "curve", "client_id", "product_id", "purchase_datetime", "id")
#: Each dimension is cut into so many parts, a power of two.
PARTS = 64
DIMENSIONS = {"c": "client_id", "p": "product_id", "t": "day_of_month"}
#: Whose bits follow each other on the curve; the month says most about the time, so it comes in later.
CURVE = "cpcpcptcptcptcpt"


def _part(column: str, cuts: Sequence[int]) -> Column:
    """Number of cuts at or below a value, found by halving."""

    def search(low: int, high: int) -> str:
        if low == high:
            return str(low)
        middle = (low + high) // 2
        return f"CASE WHEN {column} < {cuts[middle]} THEN {search(low, middle)} ELSE {search(middle + 1, high)} END"

    return F.expr(search(0, len(cuts)))


def with_curve(df: DataFrame, cuts: Mapping[str, Sequence[int]]) -> DataFrame:
    """Add ``curve``, the place of a row on the curve, from up to ``PARTS - 1`` cuts of each dimension."""
    parts = df.select("*", *[_part(c, cuts[c]).alias(f"part_{d}") for d, c in DIMENSIONS.items()])
    position, highest = F.lit(0), PARTS.bit_length() - 1
    for i, d in enumerate(CURVE):
        bit = highest - 1 - CURVE[:i].count(d)
        position = position * 2 + F.shiftright(f"part_{d}", bit).bitwiseAND(1)
    return parts.withColumn("curve", position).drop(*[f"part_{d}" for d in DIMENSIONS])


def cluster_purchases(df: DataFrame, path: str, rows_per_file: int = 2_000_000) -> None:
    """Write ``df`` (fact rows) to ``path`` in the clustered layout; ``path`` must be new."""
    staged = df.select(*FACT_COLUMNS).withColumn("purchase_month", F.trunc(F.to_date("purchase_datetime"), "month"))
    staged = staged.withColumn("day_of_month", F.dayofmonth("purchase_datetime"))
    shares = [i / PARTS for i in range(1, PARTS)]
    found = staged.agg(F.count("*").alias("rows"), *[F.percentile_approx(c, shares, 2000).alias(c) for c in DIMENSIONS.values()]).first()
    # At least a task for each core, so that a hot client is spread at any size.
    files = max(df.sparkSession.sparkContext.defaultParallelism, math.ceil(found.rows / rows_per_file))
    placed = with_curve(staged, {c: sorted(set(found[c] or [])) for c in DIMENSIONS.values()})
    (
        placed.repartitionByRange(files, *CLUSTER_KEY)
        .sortWithinPartitions(*CLUSTER_KEY)
        .drop("curve", "day_of_month")
        .write.option("parquet.bloom.filter.enabled#client_id", "true")
        .option("parquet.bloom.filter.enabled#product_id", "true")
        .option("maxRecordsPerFile", rows_per_file)
        .partitionBy("purchase_month")
        .parquet(path)
    )


def read_clustered(spark: SparkSession, path: str) -> DataFrame:
    """The clustered table as fact rows (the partition column dropped)."""
    return spark.read.parquet(path).select(*FACT_COLUMNS)
