"""The clustered layout and the database export return exactly the input rows."""

import datetime as dt
import os
import tempfile
import uuid

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from basket.schema import FACT_COLUMNS
from basket.sources import layout
from basket.sources.tables import read_purchases

WHOLESALE = 1000000007


def rows_of(df):
    return sorted(tuple(r) for r in df.select(*FACT_COLUMNS).collect())


def test_clustered_layout_round_trip_and_spread(spark, medium):
    purchases = read_purchases(spark, os.path.join(medium, "purchase_history.parquet"))
    path = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "clustered")
    layout.cluster_purchases(purchases, path, rows_per_file=2_000)
    back = layout.read_clustered(spark, path)
    assert rows_of(back) == rows_of(purchases)
    hot_total = purchases.where(F.col("client_id") == WHOLESALE).count()
    files = [os.path.join(d, f) for d, _, fs in os.walk(path) for f in fs if f.endswith(".parquet")]
    hot_per_file = [
        pq.read_table(f, columns=["client_id"]).column("client_id").to_pylist().count(WHOLESALE) for f in files
    ]
    assert hot_total > 0 and max(hot_per_file) < hot_total
    assert len({os.path.basename(os.path.dirname(f)) for f in files}) > 12  # one folder per month


def test_lookups_of_products_and_clients_skip_most_files(spark):
    """Files are skipped by the smallest and largest value that their statistics name."""
    ids = spark.range(200_000).select(
        F.col("id"),
        (F.pmod(F.xxhash64("id"), F.lit(5000)) * 7).cast("int").alias("client_id"),
        F.lit("F").alias("gender"),
        F.pow(F.pmod(F.xxhash64("id", F.lit(1)), F.lit(3000)), F.lit(2)).cast("int").alias("product_id"),
        F.lit(1).alias("quantity"),
        *[F.lit(1).cast("decimal(10,2)").alias(c) for c in ("price_per_item", "discount_per_item", "total_price")],
        F.expr("timestamp_ntz'2024-03-01' + make_dt_interval(0, 0, cast(id % 44000 as int))").alias("purchase_datetime"),
        F.expr("timestamp_ntz'2024-04-01'").alias("created_at"),
    )
    path = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "clustered")
    layout.cluster_purchases(ids, path, rows_per_file=3_000)
    files = [os.path.join(d, f) for d, _, fs in os.walk(path) for f in fs if f.endswith(".parquet")]
    assert len(files) > 60
    for column, values in (("client_id", (7, 17_500, 34_993)), ("product_id", (4, 2_250_000, 8_994_001))):
        ranges = [(min(v), max(v)) for v in (pq.read_table(f, columns=[column]).column(0).to_pylist() for f in files)]
        for value in values:
            assert sum(low <= value <= high for low, high in ranges) < len(files) / 3, (column, value)
