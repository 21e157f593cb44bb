"""Exact search for the vectors with the largest inner products.

Candidates lie in vertical layout, one array per dimension. Scores are summed
up block of dimensions by block of dimensions; after each block a candidate is
dropped if even the largest product of what is left of both vectors (their
remaining norms) can't lift it to the k best found so far, and the survivors
are moved together. The result is the same as that of a full comparison.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basket.session import shared_dir

DIMENSIONS_AT_ONCE = 16
CANDIDATES_AT_ONCE = 8192
#: A task compares about so many queries with about so many candidates.
QUERIES_IN_TASK, CANDIDATES_IN_TASK = 512, 250_000


class Best:
    """The k best candidates of one query so far."""

    def __init__(self, k: int):
        self.k, self.ids, self.scores, self.least = k, np.empty(0, np.int64), np.empty(0), -np.inf

    def add(self, ids: np.ndarray, scores: np.ndarray) -> None:
        ids, scores = np.concatenate([self.ids, ids]), np.concatenate([self.scores, scores])
        order = np.lexsort((ids, -scores))[: self.k]
        self.ids, self.scores = ids[order], scores[order]
        if len(order) == self.k:
            self.least = self.scores[-1]


def search_block(queries: np.ndarray, query_ids: np.ndarray, columns: np.ndarray, ids: np.ndarray, best: list[Best]) -> None:
    """Offer a block of candidates (dimensions x candidates) to every query (a row of `queries`)."""
    size = DIMENSIONS_AT_ONCE
    starts = range(0, len(columns), size)
    # Norms of what is left after each block of dimensions, rounded up.
    rest = [np.sqrt((columns[s + size :] ** 2).sum(axis=0)) * (1 + 1e-9) for s in starts]
    query_rest = [np.sqrt((queries[:, s + size :] ** 2).sum(axis=1)) * (1 + 1e-9) for s in starts]
    first = queries[:, :size] @ columns[:size]
    for q, found in enumerate(best):
        alive = np.flatnonzero(ids != query_ids[q])
        partial = first[q, alive]
        if found.least == -np.inf and len(alive) > found.k:  # full scores of promising candidates give a first bound
            likely = alive[np.argpartition(-partial, found.k - 1)[: found.k]]
            least = (queries[q] @ columns[:, likely]).min()
        else:
            least = found.least
        for k, start in enumerate(starts):
            if k:
                partial = partial + queries[q, start : start + size] @ columns[start : start + size, alive]
            keep = partial + query_rest[k][q] * rest[k][alive] >= least
            alive, partial = alive[keep], partial[keep]
            if not len(alive):
                break
        if len(alive):
            found.add(ids[alive], partial)


def _matrix(vectors: pa.Array, scale: float) -> tuple[np.ndarray, np.ndarray]:
    """(rows with usable vectors, their scaled and floored components; short vectors are filled up with zeros)."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    lengths = np.asarray(vectors.value_lengths().fill_null(0))
    flat = np.floor(scale * np.asarray(vectors.flatten().cast(pa.float64()).fill_null(np.nan)))
    owner = np.repeat(np.arange(len(lengths)), lengths)
    place = np.arange(len(flat)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    matrix = np.zeros((len(lengths), int(lengths.max(initial=0))))
    matrix[owner, place] = flat
    usable = np.asarray(vectors.is_valid()) & np.isfinite(matrix).all(axis=1)
    return np.flatnonzero(usable), matrix[usable]


def _padded(matrix: np.ndarray, width: int) -> np.ndarray:
    return np.pad(matrix, ((0, 0), (0, width - matrix.shape[1])))


def search(queries: DataFrame, vectors: DataFrame, k: int, scale: float = 1.0) -> DataFrame:
    """The k largest inner products of every query with all other vectors: query_id, rank, vec_id, score.

    Both tables have columns vec_id and embedding; components count as
    floor(scale * x). Equal scores go to the smaller vec_id. A vector isn't
    compared with one of its own vec_id. Rows without vec_id or vector, and
    vectors with null, infinite or undefined components, take no part; shorter
    vectors count as if they ended in zeros. Repeated rows are separate candidates;
    of queries that share a vec_id, one counts. Scores are exact up to 2**53.
    """
    shared_dir(vectors.sparkSession)
    usable = "vec_id IS NOT NULL AND embedding IS NOT NULL"
    vectors = vectors.where(usable).select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>"))
    queries = queries.where(usable).select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>")).groupBy("vec_id").agg(F.min("embedding").alias("embedding"))
    parts = max(1, math.ceil(queries.count() / QUERIES_IN_TASK))
    groups = max(1, math.ceil(vectors.count() / CANDIDATES_IN_TASK))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, matrix = _matrix(batch.column(1), scale)
            if len(rows):
                small = np.abs(matrix).max(initial=0) < 2**15
                ids = np.asarray(batch.column(0))[rows]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([int(ids[0])]), pa.array([ids.tobytes()]), pa.array(["<i2" if small else "<f8"]), pa.array([matrix.T.astype("<i2" if small else "<f8").tobytes()])],
                    names=["first", "ids", "kind", "columns"],
                )

    def compare(left: pa.Table, right: pa.Table) -> pa.Table:
        rows, wanted = _matrix(left.column("embedding"), scale)
        query_ids = np.asarray(left.column("vec_id"))[rows]
        best = [Best(k) for _ in rows]
        for block in right.select(["ids", "kind", "columns"]).to_pylist() if len(rows) else []:
            ids = np.frombuffer(block["ids"], np.int64)
            columns = np.frombuffer(block["columns"], block["kind"]).reshape(-1, len(ids))
            width = max(len(columns), wanted.shape[1])
            wide, columns = _padded(wanted, width), np.pad(columns, ((0, width - len(columns)), (0, 0)))
            for start in range(0, len(ids), CANDIDATES_AT_ONCE):
                some = slice(start, start + CANDIDATES_AT_ONCE)
                search_block(wide, query_ids, columns[:, some].astype(np.float64), ids[some], best)
        return pa.table({
            "query_id": np.repeat(query_ids, [len(b.ids) for b in best]),
            "vec_id": np.concatenate([np.empty(0, np.int64), *[b.ids for b in best]]),
            "score": np.concatenate([np.empty(0), *[b.scores for b in best]]).astype(np.int64),
        })

    asked = queries.withColumn("part", F.pmod(F.xxhash64("vec_id"), F.lit(parts))).withColumn("group", F.explode(F.sequence(F.lit(0), F.lit(groups - 1))))
    blocks = (
        vectors.mapInArrow(pack, "first long, ids binary, kind string, columns binary")
        .withColumn("group", F.pmod(F.xxhash64("first"), F.lit(groups)).cast("int"))
        .withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(parts - 1).cast("long"))))
    )
    found = asked.groupBy("part", "group").cogroup(blocks.groupBy("part", "group")).applyInArrow(
        compare, "query_id long, vec_id long, score long"
    )
    ranked = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
