"""Write tokenised corpora as compressed planes of token ids, and read them back.

Ids are cut into blocks of a fixed size. Each block is transposed into its four
byte planes (all lowest bytes first, then the next ones), and every plane is
compressed on its own with zstandard: the upper planes are nearly constant and
all but vanish. A row of the table holds a segment of whole documents: their
ids' planes, the chunk index with the end of each compressed plane, and the
documents' lengths. Segments follow each other in the order of doc_id.
"""

from __future__ import annotations

import functools
import itertools
import json
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basket.llm.rolling import groups_of_texts, text_buffers

BLOCK_IDS = 1 << 16
SEGMENT_IDS = 1 << 20
#: Pieces of text whose ids a worker remembers before it starts afresh.
MOST_PIECES, LONGEST_PIECE = 1_000_000, 64
#: Bytes of text that are encoded together.
GROUP_BYTES = 8 << 20
_WHITE = np.isin(np.arange(256), list(b" \t\n\x0b\x0c\r"))
_POINTS = np.isin(np.arange(256), list(b".,;:!?"))
_LETTERS = np.isin(np.arange(256), [*range(65, 91), *range(97, 123)])
_CONTROL = np.isin(np.arange(256), range(0x1C, 0x20))

_SEGMENT = "part int, segment int, first_id long, n_ids long, planes binary, plane_ends array<long>, doc_ids array<long>, lengths array<long>"
_SEGMENT_ARROW = pa.schema([
    ("part", pa.int32()), ("segment", pa.int32()), ("first_id", pa.int64()), ("n_ids", pa.int64()), ("planes", pa.binary()),
    ("plane_ends", pa.list_(pa.int64())), ("doc_ids", pa.list_(pa.int64())), ("lengths", pa.list_(pa.int64())),
])


class Encoder:
    """Token ids of whole texts, as little-endian 32-bit integers.

    A byte-level tokenizer never joins a word with the space or the punctuation
    after it, so a text can be cut there, and every distinct piece is encoded
    once. Texts with longer white space at a cut, and all texts of
    other kinds of tokenizers, are pieces of their own.
    """

    def __init__(self, tokenizer_json: str):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        settings = json.loads(tokenizer_json)
        split = settings.get("pre_tokenizer") or {}
        self.cuts = (
            split.get("type") == "ByteLevel" and split.get("use_regex", True) and not split.get("add_prefix_space")
            and not any(settings.get(k) for k in ("normalizer", "truncation", "padding"))
            and not any(set(" .,;:!?") & set(t["content"]) or t["lstrip"] or t["rstrip"] or t["single_word"] for t in settings.get("added_tokens", []))
        )
        self.known: dict[str, bytes] = {}

    def _ids(self, pieces: list[str]) -> list[bytes]:
        """Ids of distinct pieces; short ones are remembered."""
        known = self.known
        fresh = [p for p in pieces if p not in known]
        coded = [e.ids for e in self.tokenizer.encode_batch_fast(fresh, add_special_tokens=False)]
        ids = np.fromiter(itertools.chain.from_iterable(coded), "<u4").tobytes()
        ends = (4 * np.cumsum(np.fromiter(map(len, coded), np.int64, len(coded)))).tolist()
        known.update(zip(fresh, map(ids.__getitem__, map(slice, [0, *ends], ends)), strict=False))
        found = list(map(known.__getitem__, pieces))
        if len(known) > MOST_PIECES:
            known.clear()
        else:
            for piece in [p for p in fresh if len(p) > LONGEST_PIECE]:
                del known[piece]
        return found

    def encode(self, texts: pa.Array) -> list[bytes]:
        """Ids of every text; a null text counts as empty."""
        data, offsets = text_buffers(texts)
        edge = np.zeros(len(data) + 1, bool)
        if self.cuts:
            edge[_cuts(data, offsets)] = True
        edge[offsets] = True
        bounds = np.flatnonzero(edge)
        pieces = pa.LargeStringArray.from_buffers(len(bounds) - 1, pa.py_buffer(bounds), pa.py_buffer(data)).dictionary_encode()
        distinct = self._ids(pieces.dictionary.to_pylist())
        lengths = np.fromiter(map(len, distinct), np.int64, len(distinct)) // 4
        ids = np.frombuffer(b"".join(distinct), "<u4")
        # Put together every piece's ids, one after the other.
        codes = np.asarray(pieces.indices)
        ends = np.concatenate([[0], np.cumsum(lengths[codes])])
        shifts = (np.cumsum(lengths) - lengths)[codes] - ends[:-1]
        joined = ids[np.repeat(shifts, lengths[codes]) + np.arange(ends[-1])].tobytes()
        edges = (4 * ends[np.searchsorted(bounds, offsets)]).tolist()
        return [joined[start:end] for start, end in zip(edges[:-1], edges[1:], strict=True)]


def _cuts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where texts can be cut: before spaces, and before punctuation after an ASCII letter.

    Texts with a space between white space, or with rare kinds of it, have no cuts.
    """
    if len(data) < 2:
        return np.empty(0, np.int64)
    white = _WHITE[data]
    begins = np.zeros(len(data) + 1, bool)
    begins[offsets] = True
    spaces = np.flatnonzero(data == 32)
    last = np.minimum(spaces + 1, len(data) - 1)
    after = begins[spaces + 1] | white[last]
    inside = ~begins[spaces]
    risky = [spaces[inside & white[spaces - 1] & after], np.flatnonzero(_CONTROL[data])]
    for lead in (0xC2, 0xE1, 0xE2, 0xE3):  # white space outside ASCII
        at = np.flatnonzero(data == lead)
        risky += [at[[bytes(data[i : i + 3]).decode(errors="ignore")[:1].isspace() for i in at]]] if len(at) else []
    uncut = np.zeros(len(offsets), bool)
    uncut[np.searchsorted(offsets, np.concatenate(risky), "right") - 1] = True
    points = np.flatnonzero(_POINTS[data[1:]] & _LETTERS[data[:-1]]) + 1
    cuts = np.concatenate([spaces, points])
    return cuts[~uncut[np.searchsorted(offsets, cuts, "right") - 1]]


@functools.lru_cache(1)
def encoder(tokenizer_json: str) -> Encoder:
    """The encoder of this worker; the next task finds the pieces that it knows."""
    return Encoder(tokenizer_json)


def pack(ids: np.ndarray) -> tuple[bytes, list[int]]:
    """(compressed byte planes of every block, end of each plane)."""
    compressor, planes, ends = zstandard.ZstdCompressor(level=1), [], [0]
    for first in range(0, len(ids), BLOCK_IDS):
        for plane in np.ascontiguousarray(ids[first : first + BLOCK_IDS].view(np.uint8).reshape(-1, 4).T):
            planes.append(compressor.compress(plane.tobytes()))
            ends.append(ends[-1] + len(planes[-1]))
    return b"".join(planes), ends[1:]


def unpack(planes: bytes, ends: list[int]) -> np.ndarray:
    """The ids that pack() was given."""
    decompressor, view, blocks = zstandard.ZstdDecompressor(), memoryview(planes), []
    starts = [0, *ends]
    for k in range(0, len(ends), 4):
        block = [np.frombuffer(decompressor.decompress(view[starts[k + i] : ends[k + i]]), np.uint8) for i in range(4)]
        blocks.append(np.ascontiguousarray(np.stack(block, axis=1)).view("<u4").ravel())
    return np.concatenate(blocks) if blocks else np.empty(0, "<u4")


def write_token_files(docs: DataFrame, path: str, tokenizer_json: str, end_id: int = 0) -> None:
    """Encode every whole text, append `end_id` to each, and write the ids to `path` in the order of doc_id.

    A null text counts as empty and gives the end id alone; a null doc_id comes
    first; rows that repeat a doc_id are all written, next to each other. An
    empty table gives an empty one. Other columns are ignored.
    """
    end = np.array([end_id], "<u4").tobytes()

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, segment, first = TaskContext.get().partitionId(), 0, 0
        doc_ids, coded, held = [], [], 0

        def row() -> pa.RecordBatch:
            ids = np.frombuffer(b"".join(coded), "<u4")
            planes, ends = pack(ids)
            values = (part, segment, first, len(ids), planes, ends, doc_ids, [len(c) // 4 for c in coded])
            return pa.RecordBatch.from_arrays([pa.array([v], f.type) for v, f in zip(values, _SEGMENT_ARROW, strict=True)], schema=_SEGMENT_ARROW)

        for batch in batches:
            for start, stop in groups_of_texts(text_buffers(batch.column(1))[1], GROUP_BYTES):
                some = batch.slice(start, stop - start)
                for doc_id, ids in zip(some.column(0).to_pylist(), encoder(tokenizer_json).encode(some.column(1)), strict=True):
                    doc_ids.append(doc_id)
                    coded.append(ids + end)
                    held += len(coded[-1]) // 4
                    if held >= SEGMENT_IDS:
                        yield row()
                        segment, first = segment + 1, first + held
                        doc_ids, coded, held = [], [], 0
        if coded:
            yield row()

    (
        docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id")
        .mapInArrow(segments, _SEGMENT)
        .write.option("compression", "uncompressed")
        .parquet(path)
    )


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """One row per document of the files at `path`: doc_id, start, n_tokens, ids.

    `start` is the number of ids of all documents before it, `ids` are its own
    as little-endian 32-bit integers, the end id included.
    """

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids = unpack(row["planes"], row["plane_ends"]).tobytes()
                ends = np.cumsum(row["lengths"])
                starts = ends - row["lengths"]
                for k in range(0, len(ends), 1000):
                    some = slice(k, k + 1000)
                    yield pa.RecordBatch.from_arrays([
                        pa.array(row["doc_ids"][some], pa.int64()),
                        pa.array(starts[some] + row["start"], pa.int64()),
                        pa.array(row["lengths"][some], pa.int64()),
                        pa.array([ids[4 * a : 4 * b] for a, b in zip(starts[some], ends[some], strict=True)], pa.binary()),
                    ], names=["doc_id", "start", "n_tokens", "ids"])

    files = spark.read.schema(_SEGMENT).parquet(path)
    # One row per write task: few, whatever the size of the corpus.
    sums = files.groupBy("part").agg(F.sum("n_ids").alias("ids"))
    before = sums.selectExpr("part", "coalesce(sum(ids) OVER (ORDER BY part ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS before")
    return (
        files.join(F.broadcast(before), "part")
        .select((F.col("before") + F.col("first_id")).alias("start"), "planes", "plane_ends", "doc_ids", "lengths")
        .mapInArrow(documents, "doc_id long, start long, n_tokens long, ids binary")
    )
