"""Find runs of bytes or words that occur more than once in a corpus, without comparing all pairs of texts.

Each window of a fixed length chooses an anchor, the smallest hash among its
short runs (winnowing). Equal windows choose equal anchors, so only windows
with the same anchor have to meet. Neighbouring windows mostly share their
anchor and travel as one stretch. Stretches that are equal as a whole are settled
by their hash; where stretches with one anchor differ, their text is fetched and
a matcher finds the windows that are equal none the less. An anchor that stands
in a great many differing stretches, such as a common line, would gather them all
in one task: its windows travel one by one instead, and only equal ones meet.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basket.llm.joining import join_shuffled, whole_groups, written
from basket.llm.rolling import byte_codes, groups_of_texts, mix, range_hashes, run_hashes, text_buffers, window_minima, words
from basket.session import shared_dir

_STRETCH = "anchor long, content long, doc_id long, start long, windows long"
_FOUND = "doc_id long, start long, windows long, anchor long"

#: Windows of an anchor with more differing stretches than this travel one by one.
MOST_DIFFERING = 5000
#: One document in so many is looked at to find these anchors; the results don't depend on it.
SAMPLED = 32


@dataclass(frozen=True)
class Windows:
    """What counts as a repeat.

    length, anchor_length: units in a window and in an anchor. by_word: units are
    words, else bytes. within: whether an earlier place in the same text counts,
    or only those in texts with a smaller doc_id. piece: what the matcher gets of
    a stretch, from the text's bytes and codes, the first window and the number of
    windows. match: from the doc_id, start, number of windows and piece of
    stretches that hold all windows of their anchors, a flag for each window that
    occurs earlier, stretch after stretch.
    """

    length: int
    anchor_length: int
    by_word: bool
    within: bool
    piece: Callable[[np.ndarray, np.ndarray, int, int], bytes]
    match: Callable[[np.ndarray, np.ndarray, np.ndarray, list[bytes]], np.ndarray]

    def units(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(codes of all units, offsets of each text's first unit)."""
        if not self.by_word:
            return byte_codes(data), offsets
        hashes, _, starts = words(data, offsets)
        return hashes, starts


def runs_of(flags: np.ndarray, breaks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(starts, lengths) of the runs of true flags; a run also ends before each true break."""
    begins = flags & np.concatenate([[True], ~flags[:-1] | breaks[1:]])[: len(flags)]
    starts = np.flatnonzero(begins)
    ends = np.flatnonzero(flags & np.concatenate([~flags[1:] | breaks[1:], [True]])[: len(flags)]) + 1
    return starts, ends - starts


def stretches(kind: Windows, codes: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """Runs of windows with the same anchor: (text, first window, windows, anchor hash, content hash)."""
    short = run_hashes(codes, kind.anchor_length)
    anchor = window_minima(short, kind.length - kind.anchor_length + 1)
    inside = np.zeros(len(anchor) + 1, np.int64)
    # A window is complete if it ends in the text in which it starts.
    lengths = np.maximum(np.diff(offsets) - kind.length + 1, 0)
    full = offsets[:-1][lengths > 0]
    np.add.at(inside, full, 1)
    np.add.at(inside, full + lengths[lengths > 0], -1)
    complete = np.cumsum(inside[:-1]) > 0
    changes = np.concatenate([[True], anchor[1:] != anchor[:-1]])[: len(anchor)]
    changes[full] = True
    starts, counts = runs_of(complete, changes)
    text = np.searchsorted(offsets, starts, "right") - 1
    content = range_hashes(codes, starts, starts + counts + kind.length - 1)
    return text, starts - offsets[text], counts, short[anchor[starts]], content


def _part_windows(kind: Windows, codes: np.ndarray, offsets: np.ndarray, found: tuple[np.ndarray, ...], crowded: np.ndarray) -> tuple[np.ndarray, ...]:
    """The result of stretches() with those of crowded anchors cut into single windows, whose own hash is their anchor."""
    text, start, counts, anchor, content = found
    single = np.isin(anchor, crowded)
    if not single.any():
        return found
    times = np.where(single, counts, 1)
    text, start, counts, anchor, content, single = (np.repeat(c, times) for c in (text, start, counts, anchor, content, single))
    start = start + np.arange(len(start)) - np.repeat(np.cumsum(times) - times, times)
    places = (offsets[text] + start)[single]
    counts[single] = 1
    anchor[single] = content[single] = range_hashes(codes, places, places + kind.length)
    return text, start, counts, anchor, content


def _crowded_anchors(docs: DataFrame, kind: Windows) -> np.ndarray:
    """Anchors with more than about MOST_DIFFERING differing stretches, estimated from a sample of the documents."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_buffers(batch.column(0))
            for a, b in groups_of_texts(offsets):
                codes, starts = kind.units(data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a])
                if len(codes) >= kind.length:
                    *_, anchor, content = stretches(kind, codes, starts)
                    pairs = np.unique(np.stack([anchor, content]), axis=1).view(np.int64)
                    yield pa.RecordBatch.from_arrays([pa.array(pairs[0]), pa.array(pairs[1])], names=["anchor", "content"])

    sample = docs.where(F.pmod(F.xxhash64("doc_id"), F.lit(SAMPLED)) == 0).select("text")
    counted = sample.mapInArrow(cut, "anchor long, content long").distinct().groupBy("anchor").count()
    # Every anchor found stands for thousands of stretches, so they are few.
    found = counted.where(F.col("count") > MOST_DIFFERING / SAMPLED).select("anchor").collect()
    return np.array([r.anchor for r in found], np.int64).view(np.uint64)


def _settle(kind: Windows, anchor: np.ndarray, content: np.ndarray, doc: np.ndarray, start: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Order of the stretches by anchor and content, and which of them (in that order) occur earlier as a whole.

    The same place of the same document, met again in a repeated row, is not earlier.
    """
    order = np.lexsort((start, doc, content, anchor))
    anchor, content, doc, start = anchor[order], content[order], doc[order], start[order]
    new = np.concatenate([[True], (anchor[1:] != anchor[:-1]) | (content[1:] != content[:-1])])[: len(order)]
    first = np.flatnonzero(new)[np.cumsum(new) - 1] if len(order) else order
    return order, ~new & ((doc != doc[first]) | (kind.within & (start != start[first])))


def find_repeats(docs: DataFrame, kind: Windows) -> DataFrame:
    """Windows of each text that repeat earlier ones: doc_id, repeats (array of structs start, windows).

    Every struct stands for so many windows, one unit apart, from `start` on.
    Documents without repeats have no row. Rows that share a doc_id count as
    versions of one text, whose repeats are joined; rows without doc_id take no part.
    """
    shared_dir(docs.sparkSession)
    docs = docs.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    crowded = _crowded_anchors(docs, kind)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, (data, offsets) = np.asarray(batch.column(0)), text_buffers(batch.column(1))
            parts = []
            for a, b in groups_of_texts(offsets):
                codes, starts = kind.units(data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a])
                if len(codes) >= kind.length:
                    text, start, counts, anchor, content = _part_windows(kind, codes, starts, stretches(kind, codes, starts), crowded)
                    parts.append((anchor.view(np.int64), content.view(np.int64), ids[a + text], start, counts))
            if not parts:
                continue
            anchor, content, doc, start, counts = map(np.concatenate, zip(*parts, strict=True))
            # Repeats within the batch are settled here; content 0 marks them. They have no one to meet and are dealt out by document.
            order, repeated = _settle(kind, anchor, content, doc, start)
            settled = np.zeros(len(order), bool)
            settled[order] = repeated
            begins, lengths = runs_of(settled, np.concatenate([[True], (doc[1:] != doc[:-1]) | (start[1:] != start[:-1] + counts[:-1])]))
            total = np.concatenate([[0], np.cumsum(counts)])
            rest = ~settled
            columns = (
                np.concatenate([anchor[rest], mix(doc[begins].view(np.uint64)).view(np.int64)]),
                np.concatenate([content[rest], np.zeros(len(begins), np.int64)]),
                np.concatenate([doc[rest], doc[begins]]),
                np.concatenate([start[rest], start[begins]]),
                np.concatenate([counts[rest], total[begins + lengths] - total[begins]]),
            )
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["anchor", "content", "doc_id", "start", "windows"])

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in whole_groups(batches, "anchor"):
            anchor, content, doc, start, counts = (np.asarray(c) for c in batch.columns)
            known = content == 0
            sure = [c[known] for c in (doc, start, counts)]
            anchor, content, doc, start, counts = (c[~known] for c in (anchor, content, doc, start, counts))
            order, repeated = _settle(kind, anchor, content, doc, start)
            anchor, content, doc, start, counts = (c[order] for c in (anchor, content, doc, start, counts))
            # Anchors with several contents: windows of what is left may still be equal.
            new = np.concatenate([[True], anchor[1:] != anchor[:-1]])[: len(anchor)]
            group = np.cumsum(new) - 1
            several = np.zeros(int(new.sum()), bool)
            several[group[1:][(group[1:] == group[:-1]) & (content[1:] != content[:-1])]] = True
            differing = ~repeated & several[group]
            kept = repeated | differing
            anchors = pa.array(np.concatenate([anchor[kept], np.zeros(len(sure[0]), np.int64)]), mask=np.concatenate([repeated[kept], np.ones(len(sure[0]), bool)]))
            columns = [pa.array(np.concatenate([c[kept], s])) for c, s in zip((doc, start, counts), sure, strict=True)]
            yield pa.RecordBatch.from_arrays([*columns, anchors], names=["doc_id", "start", "windows", "anchor"])

    found = docs.mapInArrow(cut, _STRETCH).repartition("anchor").sortWithinPartitions("anchor").mapInArrow(meet, _FOUND)
    found = written(found, "repeats")

    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, (data, offsets) = batch.column(0).to_pylist(), text_buffers(batch.column(1))
            rows = []
            for doc_id, a, b, parts in zip(ids, offsets[:-1], offsets[1:], batch.column(2).to_pylist(), strict=True):
                codes, _ = kind.units(data[a:b], np.array([0, b - a])) if kind.by_word else (data[a:b], None)
                for part in parts:
                    if part["start"] + part["windows"] + kind.length - 1 <= len(codes):
                        rows.append((part["anchor"], doc_id, part["start"], part["windows"], kind.piece(data[a:b], codes, part["start"], part["windows"])))
            for k in range(0, len(rows), 20_000):
                columns = list(zip(*rows[k : k + 20_000], strict=True))
                yield pa.RecordBatch.from_arrays([*[pa.array(c, pa.int64()) for c in columns[:4]], pa.array(columns[4], pa.binary())], names=["anchor", "doc_id", "start", "windows", "piece"])

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in whole_groups(batches, "anchor"):
            doc, start, counts = (np.asarray(batch.column(c)) for c in ("doc_id", "start", "windows"))
            repeated = kind.match(doc, start, counts, batch.column("piece").to_pylist())
            offsets = np.cumsum(counts) - counts
            breaks = np.zeros(len(repeated), bool)
            breaks[offsets] = True
            first, lengths = runs_of(repeated, breaks)
            stretch = np.searchsorted(offsets, first, "right") - 1
            yield pa.RecordBatch.from_arrays(
                [pa.array(doc[stretch]), pa.array(start[stretch] + first - offsets[stretch]), pa.array(lengths)], names=["doc_id", "start", "windows"]
            )

    parts = F.collect_list(F.struct("anchor", "start", "windows")).alias("parts")
    differing = written(found.where("anchor IS NOT NULL").groupBy("doc_id").agg(parts), "differing")
    matched = (
        join_shuffled(docs, differing, "doc_id")
        .mapInArrow(fetch, "anchor long, doc_id long, start long, windows long, piece binary")
        .repartition("anchor").sortWithinPartitions("anchor")
        .mapInArrow(match, "doc_id long, start long, windows long")
    )
    def join_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            joined = []
            for repeats in batch.column(1).to_pylist():
                joined.append([])
                for part in sorted(repeats, key=lambda r: r["start"]):
                    last = joined[-1][-1] if joined[-1] else None
                    if last and part["start"] <= last["start"] + last["windows"]:
                        last["windows"] = max(last["windows"], part["start"] + part["windows"] - last["start"])
                    else:
                        joined[-1].append(part)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(joined, batch.column(1).type)], names=["doc_id", "repeats"])

    repeats = found.where("anchor IS NULL").drop("anchor").union(matched).groupBy("doc_id").agg(F.collect_list(F.struct("start", "windows")))
    return written(repeats.mapInArrow(join_up, "doc_id long, repeats array<struct<start:long,windows:long>>"), "repeats-by-document")


def covered_units(repeats: list[dict] | None, length: int, units: int) -> np.ndarray:
    """Which of a text's units lie in a repeated window."""
    change = np.zeros(units + 1, np.int64)
    for part in repeats or ():
        change[min(part["start"], units)] += 1
        change[min(part["start"] + part["windows"] + length - 1, units)] -= 1
    return np.cumsum(change[:-1]) > 0
