"""Remove passages that repeat those of earlier documents, by seed and extension.

Seeds are winnowed anchors of a few words that several documents share. From a
seed, matches are extended to both sides word by word, for all texts around it
at once: texts stay together as long as their next words agree, and a text that
agrees with no other ends there. Matches of full length join up to maximal passages.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basket.llm.joining import join_results
from basket.llm.repeats import Windows, covered_units, find_repeats, runs_of
from basket.llm.rolling import run_hashes, window_minima

_RESULT = "doc_id long, n_words long, passages array<struct<start:long,end:long>>, kept string"
_PASSAGES = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))


def _extend(classes: np.ndarray, words: np.ndarray, places: np.ndarray, most: np.ndarray, step: int, reach: int) -> list[np.ndarray]:
    """Classes of texts that agree in 0, 1, ... up to `reach` words from their places on, in steps of 1 or -1.

    A text takes part up to its own `most` words; -1 marks one that agrees with no other.
    """
    found = [classes]
    for taken in range(1, reach + 1):
        together = np.flatnonzero((found[-1] >= 0) & (most >= taken))
        keys = found[-1][together] * (words.max(initial=0) + 1) + words[places[together] + step * (taken - 1)]
        _, inverse, sizes = np.unique(keys, return_inverse=True, return_counts=True)
        classes = np.full(len(places), -1, np.int64)
        classes[together] = np.where(sizes[inverse] > 1, inverse, -1)
        found.append(classes)
    return found


def extended_matches(length: int, seed: int, doc: np.ndarray, start: np.ndarray, counts: np.ndarray, pieces: list[bytes]) -> np.ndarray:
    """Flags of the windows around shared seeds that also start in a document with a smaller doc_id.

    A piece holds the place of its seed of `seed` words, the seed's hash, and the hashes of its words.
    """
    data = np.frombuffer(b"".join(pieces), np.uint64)
    begins = np.cumsum([0, *[len(p) // 8 for p in pieces]])[:-1]
    before = data[begins].astype(np.int64)
    _, seeds = np.unique(data[begins + 1], return_inverse=True)
    _, words = np.unique(data, return_inverse=True)
    places, rest = begins + 2 + before, length - seed
    # Window j of a stretch has before - j words in front of its seed, and the rest behind it.
    least = before - counts + 1
    left = _extend(seeds, words, places - 1, before, -1, rest)
    right = _extend(seeds, words, places + seed, rest - least, 1, rest)
    repeated, windows = np.zeros(int(counts.sum()), bool), np.cumsum(counts) - counts
    for front in range(rest + 1):
        a, b = left[front], right[rest - front]
        some = np.flatnonzero((least <= front) & (front <= before) & (a >= 0) & (b >= 0))
        keys = a[some] * len(pieces) + b[some]
        order = np.lexsort((doc[some], keys))
        some, keys = some[order], keys[order]
        first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])[: len(keys)])
        earliest = np.repeat(doc[some[first]], np.diff([*first, len(keys)]))
        later = some[doc[some] != earliest]
        repeated[windows[later] + before[later] - front] = True
    return repeated


def remove_repeated_passages(docs: DataFrame, length: int = 50) -> DataFrame:
    """Texts without the words of any run of `length` words that a smaller doc_id has too: doc_id, n_words, passages, kept.

    Words are runs of characters other than ASCII white space, and their case
    counts. `passages` are the maximal removed word ranges, `kept` the other
    words joined by single spaces. Every row gives one row; null and blank texts
    have no words. Rows without doc_id lose nothing; rows that share a doc_id are
    versions of one text, and what goes from one goes from all. Other columns
    are ignored.
    """

    seed = max(1, 2 * length // 5)

    def piece(data: np.ndarray, codes: np.ndarray, start: int, windows: int) -> bytes:
        runs = run_hashes(codes[start : start + length], seed)
        place = int(window_minima(runs, len(runs))[0])
        return np.array([place, runs[place]], np.uint64).tobytes() + codes[start : start + windows + length - 1].tobytes()

    def match(*stretches) -> np.ndarray:
        return extended_matches(length, seed, *stretches)

    kind = Windows(length, seed, by_word=True, within=False, piece=piece, match=match)

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, 1000):
                some = batch.slice(first, 1000)
                counts, passages, kept = [], [], []
                for text, repeats in zip(some.column(1).cast(pa.binary()).to_pylist(), some.column(2).to_pylist(), strict=True):
                    words = (text or b"").split()
                    counts.append(len(words))
                    gone = covered_units(repeats, length, len(words)) if repeats else np.zeros(0, bool)
                    starts, lengths = runs_of(gone, np.zeros(len(gone), bool))
                    passages.append([{"start": s, "end": s + n} for s, n in zip(starts, lengths, strict=True)])
                    kept.append(b" ".join([w for w, g in zip(words, gone.tolist(), strict=True) if not g] if repeats else words))
                columns = [some.column(0), pa.array(counts, pa.int64()), pa.array(passages, _PASSAGES), pa.array(kept, pa.binary()).cast(pa.string())]
                yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "n_words", "passages", "kept"])

    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return join_results(texts, find_repeats(docs, kind), ["doc_id"], "left").mapInArrow(remove, _RESULT)
