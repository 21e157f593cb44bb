"""Products that clients haven't bought yet and are likely to want, learned from what all clients bought."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basket.functions.dates import DateLike, as_date, local_timestamp, purchase_date
from basket.session import shared_dir

#: Length of the vectors that describe a client's and a product's taste.
FACTORS = 8
#: How much a day of buying outweighs not having bought, and how strongly vectors are held back.
CONFIDENCE, RESTRAINT = 10.0, 1.0
#: Products scored in one pass over the clients; their vectors (about 20 MB) go to every task.
PRODUCTS_AT_ONCE = 1 << 19
#: Products with similar vectors are scored together, this many at most.
GROUP_PRODUCTS = 64
#: Clients times groups of products that a task compares at once (4 bytes each).
BOUNDS_AT_ONCE = 1 << 23

_CLIENT = "client_id int, features array<float>, bought array<int>, best array<long>"
_NONE = np.iinfo(np.int64).min


def _group(vectors: np.ndarray) -> list[np.ndarray]:
    """Places of similar vectors, halved along their widest dimension until a group is small; the longest vectors first."""
    groups, halves = [], [np.arange(len(vectors))]
    while halves:
        places = halves.pop()
        if len(places) <= GROUP_PRODUCTS:
            groups.append(np.sort(places))
            continue
        some, middle = vectors[places], len(places) // 2
        places = places[np.argpartition(some[:, np.argmax(np.ptp(some, axis=0))], middle)]
        halves += [places[:middle], places[middle:]]
    return sorted(groups, key=lambda places: -float(np.square(vectors[places]).sum(axis=1).max()))


def _ordered(scores: np.ndarray) -> np.ndarray:
    """Whole numbers in the order of the scores."""
    bits = scores.astype(np.float32).view(np.int32)
    return (bits ^ ((bits >> 31) & 0x7FFFFFFF)).astype(np.int64)


class _Products:
    """Vectors of some products, in groups with the range of their values in each dimension."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        groups = _group(vectors)
        order = np.concatenate(groups)
        self.ids, self.vectors = ids[order].astype(np.int64), vectors[order]
        self.ends = np.cumsum([len(g) for g in groups])
        self.low, self.high = (np.array([f(vectors[g], axis=0) for g in groups]) for f in (np.min, np.max))
        self.by_id = np.argsort(self.ids)

    def improve(self, best: np.ndarray, tastes: np.ndarray, owner: np.ndarray, bought: np.ndarray) -> np.ndarray:
        """The best lists of some clients after these products, without those in `bought`.

        A list holds a number for each product that is larger for a higher score
        and, of equal ones, for a smaller id. No product of a group can score
        above what the ranges of its values allow, so clients whose list is
        better throughout skip the group and miss nothing.
        """
        most = np.maximum(tastes, 0) @ self.high.T + np.minimum(tastes, 0) @ self.low.T
        most += 1e-5 * (np.abs(tastes) @ np.maximum(np.abs(self.low), np.abs(self.high)).T)  # more than rounding can add
        most = _ordered(most).astype(np.int32)
        sorted_ids = self.ids[self.by_id]
        found = np.minimum(np.searchsorted(sorted_ids, bought), len(sorted_ids) - 1)
        here = sorted_ids[found] == bought
        places, owner = self.by_id[found[here]], owner[here]
        by_place = np.argsort(places)
        places, owner = places[by_place], owner[by_place]
        worst = (best.min(axis=1) >> 32).astype(np.int32)
        start, row_of = 0, np.empty(len(best), np.int64)
        for group, end in enumerate(self.ends):
            rows = np.flatnonzero(most[:, group] >= worst)
            if len(rows):
                keys = (_ordered(tastes[rows] @ self.vectors[start:end].T) << 32) | (0x7FFFFFFF - self.ids[start:end])
                row_of.fill(-1)
                row_of[rows] = np.arange(len(rows))
                own = slice(*np.searchsorted(places, [start, end]))
                known = row_of[owner[own]]
                keys[known[known >= 0], places[own][known >= 0] - start] = _NONE
                count = best.shape[1]
                best[rows] = np.partition(np.hstack([best[rows], keys]), -count, axis=1)[:, -count:]
                worst[rows] = best[rows].min(axis=1) >> 32
            start = end
        return best


def _score(clients: DataFrame, ids: np.ndarray, vectors: np.ndarray) -> DataFrame:
    """The clients with these products considered for their best lists."""
    products = clients.sparkSession.sparkContext.broadcast(_Products(ids, vectors))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at_once = max(1, BOUNDS_AT_ONCE // len(products.value.ends))
        for batch in batches:
            for start in range(0, batch.num_rows, at_once):
                own, features, bought, lists = batch.slice(start, at_once).columns
                tastes, best = (c.flatten().to_numpy().reshape(len(own), -1) for c in (features, lists))
                owner = np.repeat(np.arange(len(own)), pc.list_value_length(bought).to_numpy(zero_copy_only=False))
                best = products.value.improve(best.copy(), tastes, owner, bought.flatten().to_numpy())
                offsets = pa.array(np.arange(0, best.size + 1, best.shape[1], dtype=np.int32))
                lists = pa.ListArray.from_arrays(offsets, pa.array(best.ravel()))
                yield pa.RecordBatch.from_arrays([own, features, bought, lists], names=["client_id", "features", "bought", "best"])

    return clients.mapInArrow(score, _CLIENT)


def client_recommendations(purchases: DataFrame, cutoff: DateLike, count: int = 10) -> DataFrame:
    """For every client with a purchase before ``cutoff``, the ``count`` products it is likeliest to want next.

    Clients and products get vectors by alternating least squares over the days
    on which each client bought each product, so a client is drawn to what
    clients with similar purchases bought. Candidates are all products sold
    before ``cutoff`` that the client itself hasn't bought; a client with fewer
    than ``count`` of them gets them all. Later purchases have no influence, and
    lines without a client or product are left out. Columns: client_id, rank
    (from 1), product_id.
    """
    spark = purchases.sparkSession
    shared_dir(spark)
    known = purchases.where(F.col("purchase_datetime") < local_timestamp(as_date(cutoff)))
    days = (
        known.where("client_id IS NOT NULL AND product_id IS NOT NULL")
        .groupBy("client_id", "product_id")
        .agg(F.countDistinct(purchase_date()).cast("float").alias("days"))
        .sortWithinPartitions("client_id", "product_id")
        .checkpoint()
    )
    if days.isEmpty():
        return spark.createDataFrame([], "client_id int, rank int, product_id int")
    learner = ALS(
        userCol="client_id",
        itemCol="product_id",
        ratingCol="days",
        implicitPrefs=True,
        rank=FACTORS,
        alpha=CONFIDENCE,
        regParam=RESTRAINT,
        maxIter=10,
        seed=1,
    )
    model = learner.fit(days)
    bought = days.groupBy("client_id").agg(F.collect_list("product_id").alias("bought"))
    nothing = F.array_repeat(F.lit(_NONE), count).alias("best")
    clients = model.userFactors.join(bought, F.col("id") == F.col("client_id")).select("client_id", "features", "bought", nothing).checkpoint()
    # Products are cut into ranges of ids that hold PRODUCTS_AT_ONCE of them at most.
    products = model.itemFactors.checkpoint()
    last = None
    while True:
        rest = products if last is None else products.where(F.col("id") > last)
        block = rest.orderBy("id").limit(PRODUCTS_AT_ONCE).toPandas()
        if block.empty:
            break
        last = int(block["id"].iloc[-1])
        clients = _score(clients, block["id"].to_numpy(np.int32), np.array(block["features"].tolist(), np.float32))
    found = F.sort_array(F.filter("best", lambda key: key > _NONE), asc=False)
    ranked = clients.select("client_id", F.posexplode(found).alias("place", "key"))
    product = F.lit(0x7FFFFFFF) - F.col("key").bitwiseAND(F.lit(0xFFFFFFFF))
    return ranked.select("client_id", (F.col("place") + 1).alias("rank"), product.cast("int").alias("product_id"))
