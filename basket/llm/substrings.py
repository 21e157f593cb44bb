"""Remove byte strings that a corpus holds more than once, with suffix arrays.

Text around shared anchors is gathered by anchor, and each task sorts the
suffixes of what it gets: equal strings become neighbours with a common prefix
of full length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basket.llm.joining import join_results
from basket.llm.repeats import Windows, covered_units, find_repeats, runs_of
from basket.llm.rolling import text_buffers
from basket.llm.suffixes import eights, equal_neighbours, suffix_array

_RESULT = "doc_id long, n_bytes long, spans array<struct<start:long,end:long>>, kept binary"
_SPANS = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))


def repeated_strings(length: int, doc: np.ndarray, start: np.ndarray, counts: np.ndarray, pieces: list[bytes]) -> np.ndarray:
    """Flags of the `length`-byte strings of all pieces that also start in an earlier document or place."""
    text = np.frombuffer(b"".join(pieces), np.uint8)
    offsets = np.cumsum([0, *map(len, pieces)])[:-1]
    piece = np.repeat(np.arange(len(pieces)), counts)
    within = np.arange(len(piece)) - np.repeat(np.cumsum(counts) - counts, counts)
    window_at = np.full(len(text), -1)
    window_at[offsets[piece] + within] = np.arange(len(piece))
    keys = eights(text, length)
    order = suffix_array(text, length, keys)
    order = order[window_at[order] >= 0]
    equal = equal_neighbours(order, keys, length)
    group, windows = np.cumsum(~equal), window_at[order]
    shared = equal | np.concatenate([equal[1:], [False]])
    group, windows = group[shared], windows[shared]
    places, docs = start[piece[windows]] + within[windows], doc[piece[windows]]
    sorting = np.lexsort((places, docs, group))
    group, windows, places, docs = group[sorting], windows[sorting], places[sorting], docs[sorting]
    first = np.flatnonzero(np.concatenate([[True], group[1:] != group[:-1]])[: len(group)])
    first = np.repeat(first, np.diff([*first, len(group)]))
    repeated = np.zeros(len(piece), bool)
    repeated[windows[(docs != docs[first]) | (places != places[first])]] = True
    return repeated


def remove_repeated_strings(docs: DataFrame, length: int = 100) -> DataFrame:
    """Texts without the bytes of any `length`-byte string that starts earlier too: doc_id, n_bytes, spans, kept.

    Earlier is a smaller doc_id or, in the same text, a smaller start. Texts are
    UTF-8 bytes; null counts as empty. `spans` are the maximal removed byte
    ranges, `kept` the remaining bytes, which may break characters. Every row
    gives one row. Rows without doc_id are kept whole; rows that share a doc_id
    are versions of one text, and what goes from one goes from all. Other
    columns are ignored.
    """

    def piece(data: np.ndarray, codes: np.ndarray, start: int, windows: int) -> bytes:
        return data[start : start + windows + length - 1].tobytes()

    def match(*stretches) -> np.ndarray:
        return repeated_strings(length, *stretches)

    kind = Windows(length, max(1, length // 3), by_word=False, within=True, piece=piece, match=match)

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, 1000):
                some = batch.slice(first, 1000)
                data, offsets = text_buffers(some.column(1))
                spans, kept = [], []
                for a, b, repeats in zip(offsets[:-1], offsets[1:], some.column(2).to_pylist(), strict=True):
                    gone = covered_units(repeats, length, b - a)
                    starts, lengths = runs_of(gone, np.zeros(len(gone), bool)) if repeats else ((), ())
                    spans.append([{"start": s, "end": s + n} for s, n in zip(starts, lengths, strict=True)])
                    kept.append((data[a:b][~gone] if repeats else data[a:b]).tobytes())
                columns = [some.column(0), pa.array(np.diff(offsets)), pa.array(spans, _SPANS), pa.array(kept, pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "n_bytes", "spans", "kept"])

    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return join_results(texts, find_repeats(docs, kind), ["doc_id"], "left").mapInArrow(remove, _RESULT)
