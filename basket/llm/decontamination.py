"""Find benchmark items inside documents, however long, by containment.

MinHash sketches of whole long documents can't show a short item, so only the
items are sketched, and the size of an item's sketch follows from its size
class: an item of n shingles of which a share t is in a document misses at most
(1 - t) * n of them there, so of its (1 - t) * n + 1 shingles with the smallest
hashes at least one is in the document. Documents that hold one are candidates;
their whole shingle sets decide. No item above the threshold is missed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basket.llm.joining import BROADCAST_ROWS, join_results
from basket.session import shared_dir


def _words(text: str) -> Column:
    """Lower-case words of letters and digits."""
    return F.array_remove(F.split(F.lower(F.col(text).cast("string")), r"[^\p{L}\p{N}]+"), "")


def _shingles(texts: DataFrame, n: int) -> DataFrame:
    """One row per place with n words from there on: all columns but words, and shingle (the n words)."""
    placed = texts.select("*", F.posexplode("words").alias("place", "word"))
    following = [F.get("words", F.col("place") + i) for i in range(1, n)]
    complete = F.col("place") <= F.size("words") - n
    return placed.where(complete).withColumn("shingle", F.struct("word", *[w.alias(f"word{i}") for i, w in enumerate(following, 1)]))


def _small(table: DataFrame) -> DataFrame:
    """Send a materialised table to every executor if it is small enough."""
    return F.broadcast(table) if table.count() <= BROADCAST_ROWS else table


def find_benchmark_items(docs: DataFrame, benchmark: DataFrame, threshold: float = 0.8, n: int = 5) -> DataFrame:
    """Items of which a document holds at least `threshold` of the distinct n-word shingles.

    One row per document and item: doc_id, item_id, containment. Words are runs
    of letters and digits, in any case. Items with fewer than n words, null and
    empty texts have no shingles and match nothing. Repeated documents or items
    give one row per pair of ids, with the highest containment. Other columns
    are ignored.
    """
    shared_dir(docs.sparkSession)
    texts = benchmark.select("item_id", F.xxhash64("item_id", "text").alias("item"), _words("text").alias("words"))
    items = _shingles(texts, n).select("item_id", "item", "shingle", F.xxhash64("shingle").alias("hashed")).distinct()
    whole = Window.partitionBy("item")
    items = items.withColumn("n", F.count("*").over(whole)).withColumn("rank", F.row_number().over(whole.orderBy("hashed"))).checkpoint()
    # All items of a size class, from one power of two to the next, have sketches of one size.
    largest = F.pow(F.lit(2.0), F.floor(F.log2("n")) + 1) - 1
    sketched = F.floor(F.lit(1 - threshold + 1e-9) * largest) + 1
    sketches = items.where(F.col("rank") <= F.greatest(sketched, F.lit(1))).select("hashed").distinct().checkpoint()

    keyed = docs.select(F.col("doc_id"), F.xxhash64("doc_id", "text").alias("doc"), F.col("text"))
    places = _shingles(keyed.select("doc", _words("text").alias("words")), n).select("doc", F.xxhash64("shingle").alias("hashed"))
    candidates = places.join(_small(sketches), "hashed").select("doc").distinct().checkpoint()

    held = join_results(keyed, candidates, ["doc"], "left_semi").select("doc_id", "doc", _words("text").alias("words"))
    found = _shingles(held, n).select("doc_id", "doc", "shingle").join(_small(items.select("item_id", "item", "shingle", "n")), "shingle")
    return (
        found.groupBy("doc_id", "doc", "item_id", "item", "n")
        .agg(F.count_distinct("shingle").alias("shared"))
        .where(F.col("shared") >= F.col("n") * threshold - 1e-9)
        .groupBy("doc_id", "item_id")
        .agg(F.max(F.col("shared") / F.col("n")).alias("containment"))
    )
