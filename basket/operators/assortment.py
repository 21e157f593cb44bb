"""What is bought together, and by whom: segments against product classes, and product pairs."""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basket.functions.dates import DateLike, in_period
from basket.operators.clients import rfm
from basket.operators.products import abc_xyz
from basket.schema import MONEY_WIDE
from basket.session import shared_dir

#: Clients times products that a task holds as one matrix (4 bytes each).
MATRIX_CELLS = 1 << 24
#: Products whose pairs are counted at once.
TILE = 1024


def segment_assortment(purchases: DataFrame, start: DateLike, end: DateLike) -> DataFrame:
    """Purchases of ``[start, end]`` per RFM cell of the client and ABC/XYZ class of the product.

    Products without a class (active in too few months) count as 'none'.
    Columns: r, f, m, abc_total_price, xyz_category, clients, products,
    quantity, revenue.
    """
    bought = purchases.where(in_period(start, end)).groupBy("client_id", "product_id").agg(
        F.sum("quantity").alias("quantity"), F.sum("total_price").alias("revenue")
    )
    cells = rfm(purchases, start, end, order=False).select("client_id", "r", "f", "m")
    classes = abc_xyz(purchases, start, end, order=False).select("product_id", "abc_total_price", "xyz_category")
    placed = bought.join(cells, "client_id").join(classes, "product_id", "left")
    placed = placed.fillna("none", ["abc_total_price", "xyz_category"])
    return placed.groupBy("r", "f", "m", "abc_total_price", "xyz_category").agg(
        F.countDistinct("client_id").alias("clients"),
        F.countDistinct("product_id").alias("products"),
        F.sum("quantity").cast("bigint").alias("quantity"),
        F.sum("revenue").cast(MONEY_WIDE).alias("revenue"),
    )


def _count_pairs(baskets: DataFrame, products: list[int]) -> DataFrame:
    """Clients per pair of ``products`` (ascending), from one array of product ids per client.

    A task multiplies the client-product matrix of some thousand clients with
    itself, so it returns each pair once for all of them, not once per client.
    """
    ids = np.array(products, np.int64)
    at_once = max(1, MATRIX_CELLS // max(1, len(ids)))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, at_once):
                arrays = batch.column(0).slice(first, at_once)
                owner = np.repeat(np.arange(len(arrays)), pc.list_value_length(arrays).to_numpy(zero_copy_only=False))
                bought = np.zeros((len(arrays), len(ids)), np.float32)
                bought[owner, np.searchsorted(ids, arrays.flatten().to_numpy())] = 1
                for a in range(0, len(ids), TILE):
                    for b in range(a, len(ids), TILE):
                        both = bought[:, a : a + TILE].T @ bought[:, b : b + TILE]
                        i, j = np.nonzero(np.triu(both, 1) if a == b else both)
                        columns = [ids[a + i], ids[b + j], both[i, j].astype(np.int64)]
                        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["a", "b", "clients"])

    return baskets.mapInArrow(count, "a long, b long, clients long").groupBy("a", "b").agg(F.sum("clients").alias("clients"))


def product_affinity(purchases: DataFrame, start: DateLike, end: DateLike, min_support: str = "0.01") -> DataFrame:
    """Pairs of products that at least ``min_support`` of all clients of ``[start, end]`` bought both of.

    Both products of such a pair have that support themselves, so the others are
    dropped first. What is left is at most 1 / min_support times the products of
    an average client, however many rows there are: few enough for the driver.
    Each pair is returned in both directions. Columns: product_id,
    other_product_id, clients, confidence, lift.
    """
    shared_dir(purchases.sparkSession)
    bought = purchases.where(in_period(start, end)).select("client_id", "product_id").distinct().checkpoint()
    everyone = bought.select("client_id").distinct().count()
    share = Fraction(min_support)
    enough = F.col("clients") * share.denominator >= everyone * share.numerator
    frequent = bought.groupBy("product_id").agg(F.count("*").alias("clients")).where(enough).checkpoint()
    products = sorted(r.product_id for r in frequent.select("product_id").collect())
    baskets = bought.join(frequent, "product_id", "left_semi").groupBy("client_id").agg(F.collect_list("product_id").alias("products"))
    pairs = _count_pairs(baskets.select("products"), products).where(enough)
    directions = F.array(
        F.struct(F.col("a").alias("product_id"), F.col("b").alias("other_product_id")),
        F.struct(F.col("b").alias("product_id"), F.col("a").alias("other_product_id")),
    )
    own = frequent.select("product_id", F.col("clients").alias("own"))
    other = frequent.select(F.col("product_id").alias("other_product_id"), F.col("clients").alias("other"))
    both = pairs.select("clients", F.inline(directions)).join(own, "product_id").join(other, "other_product_id")
    return both.select(
        F.col("product_id").cast("int"),
        F.col("other_product_id").cast("int"),
        "clients",
        (F.col("clients") / F.col("own")).alias("confidence"),
        # One product of both counts, so that a pair has the same lift in both directions.
        (F.col("clients").cast("double") * everyone / (F.col("own") * F.col("other"))).alias("lift"),
    )
