"""Recommendations: only new products, whole lists, better than chance, and blind to what came later."""

import datetime as dt
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from basket.operators import recommending
from basket.operators.recommending import client_recommendations
from basket.plans import reports

CUTOFF = dt.date(2024, 10, 1)


def _bought(purchases):
    """Distinct (client, product) pairs before the cutoff, and from it on."""
    rows = purchases.select("client_id", "product_id", (F.to_date("purchase_datetime") < CUTOFF).alias("before")).distinct().collect()
    return [{(r.client_id, r.product_id) for r in rows if r.before == side} for side in (True, False)]


def _lists(rows):
    lists = {}
    for r in sorted(rows, key=lambda r: (r.client_id, r.rank)):
        lists.setdefault(r.client_id, []).append(r.product_id)
        assert r.rank == len(lists[r.client_id])
    return lists


def test_lists_are_whole_new_and_hit(spark, medium):
    purchases = reports.purchases(spark, medium)
    before, later = _bought(purchases)
    lists = _lists(client_recommendations(purchases, CUTOFF).collect())
    own = Counter(client for client, _ in before)
    sold = Counter(product for _, product in before)
    assert lists.keys() == own.keys()
    for client, products in lists.items():
        assert len(set(products)) == len(products) == min(10, len(sold) - own[client])
        assert not any((client, p) in before or p not in sold for p in products)
    best = sorted(sold, key=lambda p: (-sold[p], p))
    popular = sum((c, p) in later for c in own for p in [p for p in best if (c, p) not in before][:10])
    hits = sum((c, p) in later for c, products in lists.items() for p in products)
    assert hits >= 0.6 * popular, (hits, popular)
    assert len({tuple(products) for products in lists.values()}) > len(lists) / 10


def test_later_purchases_change_nothing(spark, small):
    purchases = reports.purchases(spark, small)
    known = purchases.where(F.to_date("purchase_datetime") < CUTOFF)
    assert _lists(client_recommendations(purchases, CUTOFF).collect()) == _lists(client_recommendations(known, CUTOFF).collect())
    assert client_recommendations(purchases.limit(0), CUTOFF).collect() == []


def test_two_tastes_and_blocks_of_products(spark, monkeypatch):
    """Clients buy even or odd products, all but one each; the missing one comes first, also if products are scored in blocks."""
    rows = [(c, p, dt.datetime(2024, 1, 1 + p)) for c in range(40) for p in range(16) if p % 2 == c % 2 and p // 2 != c // 2 % 8]
    odd = [(None, 1, dt.datetime(2024, 1, 1)), (1, None, dt.datetime(2024, 1, 1)), (99, 3, dt.datetime(2024, 12, 1))]
    purchases = spark.createDataFrame(rows + odd, "client_id int, product_id int, purchase_datetime timestamp_ntz")
    whole = _lists(client_recommendations(purchases, CUTOFF).collect())
    assert {c: products[0] for c, products in whole.items()} == {c: c // 2 % 8 * 2 + c % 2 for c in range(40)}
    assert all(len(products) == 9 for products in whole.values())
    monkeypatch.setattr(recommending, "PRODUCTS_AT_ONCE", 5)
    blocks = _lists(client_recommendations(purchases, CUTOFF).collect())
    assert {c: products[0] for c, products in blocks.items()} == {c: products[0] for c, products in whole.items()}
    assert all(len(set(products)) == 9 for products in blocks.values())


def test_groups_of_products_are_skipped_without_loss(monkeypatch):
    """The best lists equal those from all scores, and most products aren't scored for most clients."""
    random = np.random.default_rng(1)
    tastes, vectors = (random.integers(-40, 41, (n, 4)).astype(np.float32) for n in (300, 20_000))
    ids = np.sort(random.choice(2**31 - 1, 20_000, replace=False))
    owner, places = np.repeat(np.arange(300), 50), random.integers(0, 20_000, 15_000)
    scores = tastes @ vectors.T
    scores[owner, places] = -np.inf
    expected = ids[np.argsort(-scores, axis=1, kind="stable")[:, :10]]
    scored, ordered = [], recommending._ordered
    monkeypatch.setattr(recommending, "_ordered", lambda scores: scored.append(scores.size) or ordered(scores))
    best = recommending._Products(ids, vectors).improve(np.full((300, 10), recommending._NONE), tastes, owner, ids[places])
    assert np.array_equal(0x7FFFFFFF - (np.sort(best, axis=1)[:, ::-1] & 0xFFFFFFFF), expected)
    assert sum(scored) < scores.size / 4
