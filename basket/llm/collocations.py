"""Phrases whose words stand together far more often than chance would have it.

Every word opens a window: itself and up to four followers in its piece of
text, padded with nulls. Only these longest windows are counted. ROLLUP then
sums them over ever shorter prefixes, which gives the count of every shorter
phrase, of every word and of all words at once.

A window ends early where the next two neighbours are rarer, as a pair, than
any phrase in demand: no such phrase can hold that pair. Words are never left
out, so the counts of all phrases that matter stay exact, and natural text has
few long windows left. Pairs are recognised by a bit each in a map that grows
with the number of frequent pairs up to `MOST_BITS`; beyond it, more windows
stay long, with the same result.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basket.llm.joining import join_results, written
from basket.llm.rolling import byte_codes, groups_of_texts, mix, range_hashes, text_buffers

MOST_WORDS = 5
#: Size of the map of frequent pairs: so many bits a pair, but no more than 128 MB in all.
BITS_A_PAIR, LEAST_BITS, MOST_BITS = 32, 1 << 20, 1 << 30
#: Bytes of text whose words are counted together before Spark sums the counts.
GROUP_BYTES = 8 << 20
_BUCKET = 4096 * 8  # bits in one bitmap of Spark's

_WORD, _SPACE, _END = 0, 1, 2
_KINDS = np.full(256, _WORD, np.uint8)
_KINDS[list(b" \t")] = _SPACE
_KINDS[list(b".,;:!?\n\x0b\x0c\r")] = _END
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32


class Words(NamedTuple):
    """The words of some texts in order, lower-cased: each as a code into `vocabulary`, with its language as one into `languages`."""

    codes: np.ndarray
    vocabulary: pa.Array
    langs: np.ndarray
    languages: pa.Array
    followed: np.ndarray  # whether the next word stands in the same piece

    def pairs(self) -> np.ndarray:
        """A 64-bit hash of every word with the next one and their language."""
        words, langs = _hashes(self.vocabulary)[self.codes], _hashes(self.languages)[self.langs]
        return mix(words[:-1] * np.uint64(0x9E3779B97F4A7C15) + words[1:] + mix(langs[:-1]))


def _hashes(strings: pa.Array) -> np.ndarray:
    data, offsets = text_buffers(strings)
    return range_hashes(byte_codes(data), offsets[:-1], offsets[1:]) if len(data) else np.zeros(len(strings), np.uint64)


def _read_words(batches: Iterator[pa.RecordBatch]) -> Iterator[Words]:
    for batch in batches:
        data, offsets = text_buffers(batch.column("text"))
        langs = batch.column("lang").dictionary_encode()
        for first, last in groups_of_texts(offsets, GROUP_BYTES):
            found = _split(data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first], langs.slice(first, last - first))
            if len(found.codes):
                yield found


def _split(data: np.ndarray, offsets: np.ndarray, langs: pa.DictionaryArray) -> Words:
    kinds = _KINDS[data]
    solid = kinds == _WORD
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    begins, ends = solid.copy(), solid.copy()
    begins[1:] &= ~solid[:-1] | edge[1:-1]
    ends[:-1] &= ~solid[1:] | edge[1:-1]
    starts, stops = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    bounds = np.concatenate([[0], np.cumsum(stops - starts)]).astype(np.int64)
    letters = _LOWER[data[solid]]
    words = pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(bounds), pa.py_buffer(letters)).dictionary_encode()
    text = np.searchsorted(offsets, starts, "right") - 1
    piece = np.cumsum(kinds == _END)[starts] if len(starts) else starts
    followed = np.zeros(len(starts), bool)
    followed[:-1] = (text[1:] == text[:-1]) & (piece[1:] == piece[:-1])
    return Words(np.asarray(words.indices).astype(np.int64), words.dictionary, np.asarray(langs.indices)[text], langs.dictionary, followed)


def _count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for words in _read_words(batches):
        pairs, counts = np.unique(words.pairs()[words.followed[:-1]], return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(pairs.view(np.int64)), pa.array(counts.astype(np.int64))], ["pair", "n"])


def _frequent_pairs(texts: DataFrame, least: int) -> np.ndarray:
    """A map of bits, of bounded size, with the bits of all pairs of neighbours set that occur `least` times or more."""
    counts = texts.mapInArrow(_count_pairs, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n"))
    frequent = written(counts.where(F.col("n") >= least).select("pair"), "frequent-pairs")
    size = min(max(LEAST_BITS, 1 << (BITS_A_PAIR * frequent.count()).bit_length()), MOST_BITS)
    place = F.col("pair").bitwiseAND(F.lit(size - 1)) + 1
    buckets = frequent.groupBy(F.bitmap_bucket_number(place).alias("bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits"))
    found = np.zeros(size // 8, np.uint8)
    for row in buckets.toLocalIterator():  # up to MOST_BITS in all
        found[(row.bucket - 1) * _BUCKET // 8 :][: _BUCKET // 8] = np.frombuffer(row.bits, np.uint8)
    return found


def _window_counter(frequent: Callable[[], np.ndarray]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Counts of the distinct windows of some texts at a time."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = frequent()
        for words in _read_words(batches):
            place = words.pairs() & np.uint64(len(bits) * 8 - 1)
            linked = words.followed.copy()
            linked[:-1] &= bits[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8) & 1 == 1
            yield from (_distinct_windows(words, linked, np.flatnonzero(rows)) for rows in (linked, ~linked) if rows.any())

    return count


def _distinct_windows(words: Words, linked: np.ndarray, starts: np.ndarray) -> pa.RecordBatch:
    """Windows that begin at `starts` and go on while words are linked, each with its count."""
    size = len(words.vocabulary) + 1
    window = words.langs[starts] * np.int64(size) + words.codes[starts]
    columns, inside = [words.codes[starts]], np.ones(len(starts), bool)
    for ahead in range(1, MOST_WORDS):
        inside = inside & linked[np.minimum(starts + ahead - 1, len(linked) - 1)]
        columns.append(np.where(inside, words.codes[np.minimum(starts + ahead, len(linked) - 1)], -1))
        if inside.any():
            _, window = np.unique(window, return_inverse=True)
            window = window * size + columns[-1] + 1
    _, first, counts = np.unique(window, return_index=True, return_counts=True)
    parts = [words.vocabulary.take(pa.array(c[first], mask=c[first] < 0)).cast(pa.string()) for c in columns]
    langs = words.languages.take(pa.array(words.langs[starts[first]])).cast(pa.string())
    return pa.RecordBatch.from_arrays([langs, *parts, pa.array(counts.astype(np.int64))], ["lang", *WINDOW, "n"])


WINDOW = [f"w{i}" for i in range(1, MOST_WORDS + 1)]


def count_phrases(docs: DataFrame, least: int = 100) -> DataFrame:
    """Counts of all phrases of one to five words that occur `least` times in a language: lang, n_words, phrase, n.

    The row with n_words = 0 counts all words of the language, however rare.
    """
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    frequent = docs.sparkSession.sparkContext.broadcast(_frequent_pairs(texts, least))
    windows = texts.mapInArrow(_window_counter(lambda: frequent.value), ", ".join(f"{c} string" for c in ["lang", *WINDOW]) + ", n long")
    summed = windows.rollup("lang", *WINDOW).agg(F.sum("n").alias("n"), F.grouping_id().alias("left_out"))
    phrase = F.array_compact(F.array(*WINDOW))
    prefix = MOST_WORDS - F.bit_count("left_out")
    # A prefix that reaches into the padding repeats a shorter one.
    counts = summed.where((prefix >= 0) & (F.size(phrase) == prefix) & ((prefix == 0) | (F.col("n") >= least)))
    return counts.select("lang", prefix.cast("int").alias("n_words"), F.array_join(phrase, " ").alias("phrase"), "n")


def find_collocations(docs: DataFrame, least: int = 100, absorbed_percent: int = 100, most: int = 2000) -> DataFrame:
    """The `most` strongest phrases of two to five words of each language: lang, rank, phrase, a, l, r, n, score.

    Texts (null: empty) are lower-cased (A-Z) and cut into pieces at . , ; : ! ?
    and line breaks; words are parted by spaces and tabs. A phrase occurs `a`
    times, at least `least`. Cut in two, its parts occur l and r times, and
    score = floor(1000 * a * n / (l * r)) with the n words of the language (null:
    "und"); the cut with the lowest score counts, of equal ones the first.
    A phrase goes if a longer one holds it and occurs at least `absorbed_percent`
    of its times. Ties in score go to the more frequent phrase, then by bytes.
    Repeated documents count each; without frequent phrases there are no rows.
    """
    counts = written(count_phrases(docs, least), "phrase-counts")
    totals = counts.where("n_words = 0").select("lang", F.col("n").alias("total"))
    parts = written(counts.where("n_words > 0").select("lang", "phrase", "n"), "phrase-parts")
    phrases = counts.where("n_words > 1").select("lang", "n_words", "phrase", F.col("n").alias("a"), F.split("phrase", " ").alias("words"))

    def piece(first: str, length: str) -> str:
        return f"array_join(slice(words, {first}, {length}), ' ')"

    cuts = phrases.select("lang", "phrase", "a", "words", F.explode(F.expr("sequence(1, n_words - 1)")).alias("k"))
    cuts = cuts.select("lang", "phrase", "a", "k", F.expr(piece("1", "k")).alias("left"), F.expr(piece("k + 1", "size(words)")).alias("right"))
    for side, name in (("left", "l"), ("right", "r")):
        cuts = join_results(cuts, parts.select("lang", F.col("phrase").alias(side), F.col("n").alias(name)), ["lang", side])
    cuts = join_results(cuts, totals, ["lang"])
    scored = cuts.withColumn("score", F.expr("(1000BD * a * total) div (CAST(l AS DECIMAL(19, 0)) * r)"))
    weakest = scored.groupBy("lang", "phrase").agg(F.min(F.struct("score", "k", "l", "r", "a", F.col("total").alias("n"))).alias("cut"))

    lengths = F.explode(F.expr("sequence(2, n_words - 1)")).alias("length")
    longer = phrases.where("n_words > 2").select("lang", "a", "words", lengths)
    longer = longer.select("lang", "a", "words", "length", F.explode(F.expr("sequence(1, size(words) - length + 1)")).alias("first"))
    longer = longer.groupBy("lang", F.expr(piece("first", "length")).alias("phrase")).agg(F.max("a").alias("longer"))
    found = weakest.join(longer, ["lang", "phrase"], "left").where(f"longer IS NULL OR 100 * longer < {absorbed_percent} * cut.a")
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("cut.a"), "phrase")
    ranked = found.withColumn("rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= most)
    return ranked.select("lang", "rank", "phrase", "cut.a", "cut.l", "cut.r", "cut.n", "cut.score")
