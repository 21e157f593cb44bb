"""Joins of documents with per-document results, and groups of rows within a task."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basket.session import job_dir

#: A side of up to so many rows of a few numbers (about 50 MB) is sent to every executor; array elements count as rows.
BROADCAST_ROWS = 1_000_000
#: Size of the filter that spares texts without results the shuffle (8 MB). When it fills up, more texts move.
FILTER_BITS = 1 << 26


def written(table: DataFrame, name: str) -> DataFrame:
    """The table as written to, and read from, the folder that the cluster shares."""
    path = job_dir(table.sparkSession, name)
    table.write.parquet(path)
    return table.sparkSession.read.schema(table.schema).parquet(path)


def join_results(docs: DataFrame, results: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Join documents with a materialised table of narrow rows; null keys match null keys.

    The texts stay where they are if the table is small enough to be sent to
    every executor. Else both sides are shuffled. The result has the columns of
    `docs` and the other columns of `results`, which replace those of the same name.
    """
    elements = [F.size(F.col(c)) for c, kind in results.dtypes if kind.startswith("array")]
    if (results.agg(F.sum(sum(elements, F.lit(1)))).first()[0] or 0) <= BROADCAST_ROWS:
        results = F.broadcast(results)
    added = [] if how in ("left_semi", "left_anti") else [c for c in results.columns if c not in keys]
    renamed = results.select(*[F.col(c).alias(f"__right_{c}") for c in [*keys, *added]])
    kept = docs.drop(*added)
    same = [F.col(f"`{k}`").eqNullSafe(F.col(f"__right_{k}")) for k in keys]
    return kept.join(renamed, same, how).select(*[F.col(f"`{c}`") for c in kept.columns], *[F.col(f"__right_{c}").alias(c) for c in added])


def join_shuffled(docs: DataFrame, results: DataFrame, key: str) -> DataFrame:
    """Inner join with a materialised table that grows with the texts, of which only those with results are shuffled.

    A bitmap of hashed keys, of fixed size, goes to every executor and tells the
    texts without results. Key columns have the same type; null keys don't match.
    """
    place = F.pmod(F.xxhash64(key), F.lit(FILTER_BITS)) + 1
    marks = results.groupBy(F.bitmap_bucket_number(place).alias("__bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("__bits"))
    bit = F.bitmap_bit_position(place)
    byte = F.conv(F.hex(F.substring(F.col("__bits"), (bit / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    marked = (F.bitmap_bucket_number(place) == F.col("__bucket")) & (F.floor(byte / F.pow(F.lit(2), bit % 8)) % 2 == 1)
    return docs.join(F.broadcast(marks), marked, "left_semi").join(results.hint("merge"), key)


def whole_groups(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.RecordBatch]:
    """Batches cut anew so that none parts rows of one key, from batches in which equal keys follow each other."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = np.asarray(batch.column(key))
        last = len(keys) - 1
        changes = np.flatnonzero(keys[1:] != keys[:-1])
        if held and held[-1].column(key)[0].as_py() != keys[0]:
            yield pa.concat_batches(held)
            held = []
        if len(changes):
            last = int(changes[-1])
            yield pa.concat_batches([*held, batch.slice(0, last + 1)])
            held = [batch.slice(last + 1)]
        else:
            held.append(batch)
    if held:
        yield pa.concat_batches(held)


def rows_by_key(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.RecordBatch]:
    """The rows of each key on their own, from batches in which equal keys follow each other."""
    for batch in whole_groups(batches, key):
        keys = np.asarray(batch.column(key))
        bounds = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1).tolist(), len(keys)]
        for start, end in zip(bounds[:-1], bounds[1:], strict=True):
            yield batch.slice(start, end - start)
