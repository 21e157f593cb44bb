"""Group near copies of documents by the similarity of their word shingles.

Signatures come from circulant MinHash: one permutation scatters the shingles
over a ring, a second one ranks the places of the ring, and shifting it by one
place gives the next coordinate, so two permutations yield them all. Documents
that agree in a band of coordinates fall into one cluster of candidates. Inside
a cluster full shingle sets decide, block against block, and only enough links
to hold each group together leave the task.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basket.llm.components import connected_components
from basket.llm.joining import join_results, rows_by_key
from basket.llm.rolling import groups_of_texts, mix, powers, run_hashes, text_buffers, words
from basket.session import shared_dir

RING = 1 << 21
#: Coordinates in a band. With bands_for() links are missed with a probability of MISSED at most.
BAND_ROWS, MISSED = 6, 1e-7
#: A task compares two blocks of a cluster, each with about so many shingles and documents at most.
BLOCK_SHINGLES, BLOCK_SETS = 4_000_000, 1000


def bands_for(percent: int) -> int:
    """Bands needed to find two sets of this similarity."""
    return math.ceil(math.log(MISSED) / math.log(1 - (percent / 100) ** BAND_ROWS))


def ring_ranks(coordinates: int) -> np.ndarray:
    """The second permutation; row p of the result holds the ranks of the places p, p + 1, ... on the ring."""
    ranks = np.random.default_rng(6).permutation(RING).astype(np.uint32)
    return np.lib.stride_tricks.sliding_window_view(np.concatenate([ranks, ranks[: coordinates - 1]]), coordinates)


def signature(shingles: np.ndarray, ranks: np.ndarray) -> np.ndarray:
    """All MinHash coordinates of a set of hashed shingles."""
    places = (mix(shingles) >> np.uint64(64 - RING.bit_length() + 1)).astype(np.int64)
    least = np.full(ranks.shape[1], RING, np.uint32)
    for start in range(0, len(places), 4096):
        least = np.minimum(least, ranks[places[start : start + 4096]].min(axis=0))
    return least


def shingle_sets(texts: pa.Array, n: int) -> Iterator[np.ndarray]:
    """Sorted distinct hashes of the n-word shingles of every text; all words as one if there are fewer than n."""
    data, offsets = text_buffers(texts)
    for first, last in groups_of_texts(offsets):
        hashes, _, starts = words(data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first], lower=True)
        runs = run_hashes(hashes, n)
        for a, b in zip(starts[:-1], starts[1:], strict=True):
            if b - a >= n:
                yield np.unique(runs[a : b - n + 1])
            else:
                yield run_hashes(hashes[a:b], b - a) if b > a else np.empty(0, np.uint64)


def linked_pairs(sets: list[np.ndarray], percent: int) -> Iterator[tuple[int, int]]:
    """Links that connect the same sets as all pairs with at least `percent` % similarity."""
    sizes = np.array([len(s) for s in sets], np.int64)
    _, places, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = counts > 1  # the others are in no intersection
    columns, kept = np.cumsum(shared) - 1, shared[places]
    owner, places = np.repeat(np.arange(len(sets)), sizes)[kept], columns[places[kept]]
    order = np.argsort(places, kind="stable")
    owner, places = owner[order], places[order]
    common, total = np.zeros((len(sets), len(sets)), np.float32), int(shared.sum())
    step = min(total, max(64, 4_000_000 // len(sets)))
    for start in range(0, total, step or 1):
        some = slice(*np.searchsorted(places, [start, start + step]))
        part = np.zeros((len(sets), step), np.float32)
        part[owner[some], places[some] - start] = 1
        common += part @ part.T
    # From every set that no earlier one has reached, to all that links lead to.
    waiting = np.ones(len(sets), bool)
    for root in range(len(sets)):
        frontier = [root] if waiting[root] else []
        waiting[root] = False
        while frontier:
            node = frontier.pop()
            joint = common[node].astype(np.int64)
            found = np.flatnonzero(waiting & (100 * joint >= percent * (sizes[node] + sizes - joint)))
            waiting[found] = False
            frontier.extend(found.tolist())
            yield from ((node, other) for other in found.tolist())


def group_near_duplicates(docs: DataFrame, percent: int = 80, n: int = 5) -> DataFrame:
    """Groups of documents linked by a Jaccard similarity of at least `percent` %: doc_id, n_shingles, component_id.

    A document's set holds its distinct runs of n words (split at ASCII white
    space, A to Z as a to z), or all its words as one run if there are fewer.
    `component_id` is the smallest doc_id that links lead to. Null, empty and
    blank texts have no shingles and no links. Every row gives one row, also if
    it repeats another. Rows without doc_id are left out. Other columns are ignored.
    """
    shared_dir(docs.sparkSession)
    docs = docs.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    bands = bands_for(percent)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ranks = ring_ranks(bands * BAND_ROWS)
        seeds = mix(np.arange(1, bands + 1, dtype=np.uint64))
        factors = powers(BAND_ROWS + 1)[0][1:]
        for batch in batches:
            sizes, sets, keys = [], [], []
            for own in shingle_sets(batch.column(1), n):
                sizes.append(len(own))
                sets.append(mix(np.array([own.sum(), mix(own).sum()], np.uint64)).view(np.int64))
                bound = (signature(own, ranks).astype(np.uint64).reshape(bands, BAND_ROWS) * factors).sum(axis=1, dtype=np.uint64)
                keys.append(mix(bound ^ seeds).view(np.int64))
            sets = np.array(sets, np.int64).reshape(-1, 2)
            offsets = np.arange(0, len(keys) * bands + 1, bands, dtype=np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(sets[:, 0]), pa.array(sets[:, 1]), pa.ListArray.from_arrays(offsets, np.concatenate([np.empty(0, np.int64), *keys]))],
                names=["doc_id", "n_shingles", "set1", "set2", "bands"],
            )

    signed = docs.mapInArrow(sign, "doc_id long, n_shingles long, set1 long, set2 long, bands array<long>").checkpoint()
    # Documents with the same set are one class; its smallest doc_id stands for it from here on.
    equal = ["n_shingles", "set1", "set2"]
    classes = signed.where("n_shingles > 0").groupBy(*equal).agg(F.min_by("bands", "doc_id").alias("bands"), F.min("doc_id").alias("class")).checkpoint()
    banded = classes.select("class", F.explode("bands").alias("band"))
    hubs = banded.groupBy("band").agg(F.min("class").alias("hub"), F.count("*").alias("n")).where("n > 1")
    clusters = connected_components(banded.join(hubs, "band").select(F.col("class").alias("a"), F.col("hub").alias("b")))

    # A large cluster is cut into blocks, and every pair of blocks is a task's work.
    sized = clusters.join(classes.select(F.col("class").alias("node"), "n_shingles"), "node")
    blocks = F.ceil(F.greatest(F.sum("n_shingles") / BLOCK_SHINGLES, F.count("*") / BLOCK_SETS)).cast("int")
    block = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    members = (
        sized.join(sized.groupBy("component").agg(blocks.alias("blocks")), "component")
        .select(F.col("node").alias("doc_id"), F.col("component").alias("cluster"), "blocks", block.alias("block"))
        .checkpoint()
    )

    def collect_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                some = batch.slice(start, 500)
                sets = pa.array([own.tobytes() for own in shingle_sets(some.column(1), n)], pa.binary())
                yield pa.RecordBatch.from_arrays([some.column(0), *some.columns[2:], sets], names=["doc_id", "cluster", "blocks", "block", "shingles"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in rows_by_key(batches, "task"):
            ids = group["doc_id"].to_numpy()
            pairs = linked_pairs([np.frombuffer(s, np.uint64) for s in group["shingles"].to_pylist()], percent)
            a, b = np.array(list(pairs), np.int64).reshape(-1, 2).T
            yield pa.RecordBatch.from_arrays([pa.array(ids[a]), pa.array(ids[b])], names=["a", "b"])

    sets = join_results(docs, members, ["doc_id"]).mapInArrow(collect_sets, "doc_id long, cluster long, blocks int, block int, shingles binary")
    partners = F.expr("IF(blocks = 1, array(0), filter(sequence(0, blocks - 1), b -> b != block))")
    task = F.xxhash64("cluster", F.least("block", "partner"), F.greatest("block", "partner"))
    tasks = sets.withColumn("partner", F.explode(partners)).select(task.alias("task"), "doc_id", "shingles")
    links = tasks.repartition("task").sortWithinPartitions("task").mapInArrow(compare, "a long, b long")
    groups = connected_components(links).withColumnRenamed("node", "class")

    classes = join_results(classes.select(*equal, "class"), groups, ["class"], "left")
    component = F.coalesce("component", "class")
    found = signed.drop("bands").join(classes.select(*equal, component.alias("component")), equal, "left")
    return found.select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))
