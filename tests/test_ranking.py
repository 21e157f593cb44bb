"""The scalable orderings against brute force, with ties, groups and many buckets."""

import decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from basket.operators.ranking import _in_buckets, cumulative_by_value, ordered_prefix, rank_within, tile_of_rank


def brute_ntile(n, k):
    q, m = divmod(n, k)
    out = []
    for tile in range(1, k + 1):
        out += [tile] * (q + (1 if tile <= m else 0))
    return out


def test_tile_formula_equals_ntile(spark):
    rows = [(n, r) for n in range(1, 41) for r in range(1, n + 1)]
    df = spark.createDataFrame(rows, "n long, r long")
    for k in (3, 5):
        got = {(x.n, x.r): x.t for x in df.select("n", "r", tile_of_rank(df.r, df.n, k).alias("t")).collect()}
        for n in range(1, 41):
            assert [got[(n, r)] for r in range(1, n + 1)] == brute_ntile(n, k)


values = st.lists(st.tuples(st.integers(0, 3), st.integers(-5, 5)), min_size=1, max_size=60)


@settings(max_examples=15, deadline=None)
@given(values)
def test_rank_within_groups_many_buckets(spark, rows):
    # A third of the keys tie on purpose (small value range); ids make the order total.
    data = [(g, v, i) for i, (g, v) in enumerate(rows)]
    df = spark.createDataFrame(data, "g int, v int, id int")
    out = ordered_prefix(
        df, [("v", False), ("id", True)], {"run": df.v}, ["g"], rows_per_bucket=3
    ).collect()
    for g in {r[0] for r in data}:
        members = sorted((r for r in data if r[0] == g), key=lambda r: (-r[1], r[2]))
        expected = {}
        running = 0
        for pos, (_, v, i) in enumerate(members, start=1):
            running += v
            expected[i] = (pos, running, len(members), sum(m[1] for m in members))
        got = {r.id: (r._rank, r.run, r._n, r._total_run) for r in out if r.g == g}
        assert got == expected


@settings(max_examples=15, deadline=None)
@given(st.lists(st.integers(0, 6), min_size=1, max_size=50))
def test_cumulative_includes_ties(spark, vals):
    data = [(i, decimal.Decimal(v) / 4) for i, v in enumerate(vals)]
    df = spark.createDataFrame(data, "id int, v decimal(20,2)")
    out = {r.id: (r.cum, r.tot) for r in cumulative_by_value(df, "v", "cum", total_col="tot").collect()}
    total = sum(v for _, v in data)
    for i, v in data:
        assert out[i] == (sum(w for _, w in data if w >= v), total)


def test_rank_within_splits_a_hot_key_over_buckets(spark):
    # One value shared by half the rows still spreads over many buckets.
    data = [(i, 7 if i % 2 else i) for i in range(400)]
    df = spark.createDataFrame(data, "id int, v int")
    order = [("v", True), ("id", True)]
    buckets = _in_buckets(df, order, 400, rows_per_bucket=20)
    assert buckets.where("v = 7").select("_bucket").distinct().count() >= 3
    ranked = rank_within(df, order, "rk", "n", rows_per_bucket=20)
    got = sorted((r.v, r.id, r.rk) for r in ranked.collect())
    assert [r[2] for r in got] == list(range(1, 401))


def test_decimal_and_date_keys_over_many_buckets(spark):
    import datetime as dt

    data = [(i, decimal.Decimal(i % 17) / 4, dt.date(2024, 1, 1) + dt.timedelta(days=i % 11)) for i in range(300)]
    df = spark.createDataFrame(data, "id int, money decimal(20,2), day date")
    order = [("money", False), ("day", True), ("id", True)]
    got = {r.id: r.rk for r in rank_within(df, order, "rk", rows_per_bucket=10).collect()}
    expected = sorted(data, key=lambda r: (-r[1], r[2], r[0]))
    assert [got[r[0]] for r in expected] == list(range(1, 301))


def test_buckets_grow_with_the_rows(spark):
    """A thousand buckets and more: no task has to order more than its share."""
    df = spark.range(3000).withColumn("v", F.pmod(F.xxhash64("id"), F.lit(5)))
    ranked = ordered_prefix(df, [("v", True), ("id", False)], {"run": F.col("v")}, rows_per_bucket=2).collect()
    total = 0
    for place, row in enumerate(sorted(ranked, key=lambda r: (r.v, -r.id)), 1):
        total += row.v
        assert (row._rank, row.run) == (place, total)
