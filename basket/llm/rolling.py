"""Vectorised hashing of words, word runs and byte runs over whole Arrow text columns.

Every function works on the concatenated UTF-8 bytes of a batch of texts plus
the offsets at which the texts begin, so the cost is a few numpy passes over
the bytes whatever the number of texts. All hashes are 64-bit polynomials
modulo 2**64, finished with an avalanche step.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

#: Odd multiplier of the polynomial, and its inverse modulo 2**64.
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 2**64)
#: The bytes that separate words: space, tab, line feed, vertical tab, form feed, carriage return.
SPACES = b" \t\n\x0b\x0c\r"

_BYTE_CODES = np.random.default_rng(20).integers(1, 2**63, 256, dtype=np.uint64)
_IS_SPACE = np.isin(np.arange(256), list(SPACES))
_powers = np.ones(1, np.uint64), np.ones(1, np.uint64)


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first n powers of BASE and of INVERSE; kept and grown on demand."""
    global _powers
    if len(_powers[0]) < n:
        size = max(1 << 16, 1 << (n - 1).bit_length())
        with np.errstate(over="ignore"):
            _powers = tuple(
                np.concatenate([[np.uint64(1)], np.full(size - 1, base, np.uint64)]).cumprod(dtype=np.uint64)
                for base in (BASE, INVERSE)
            )
    return _powers[0][:n], _powers[1][:n]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit result."""
    h = h ^ (h >> np.uint64(32))
    h *= np.uint64(0xD6E8FEB86659FD93)
    h ^= h >> np.uint64(32)
    h *= np.uint64(0xD6E8FEB86659FD93)
    h ^= h >> np.uint64(32)
    return h


def text_buffers(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """(bytes of all texts, n + 1 offsets); a null text counts as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.fill_null("").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if not len(texts) or texts.buffers()[2] is None:
        return np.empty(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    data = np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0] : offsets[-1]]
    return data, offsets - offsets[0]


def groups_of_texts(offsets: np.ndarray, most_bytes: int = 1 << 20):
    """Ranges (first, last) of texts that hold about most_bytes together; a longer text stands alone."""
    first = 0
    while first < len(offsets) - 1:
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + most_bytes, "right")) - 1)
        yield first, last
        first = last


def run_hashes(codes: np.ndarray, length: int) -> np.ndarray:
    """Hash of every run of `length` consecutive codes; run i starts at code i."""
    n = len(codes) - length + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    sums = _prefix_sums(codes)
    return mix((sums[length:] - sums[:n]) * powers(n)[1])


def range_hashes(codes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of the codes of every range [start, end)."""
    sums = _prefix_sums(codes)
    return mix((sums[ends] - sums[starts]) * powers(len(sums))[1][starts])


def _prefix_sums(codes: np.ndarray) -> np.ndarray:
    sums = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum(codes * powers(len(codes))[0], out=sums[1:])
    return sums


def byte_codes(data: np.ndarray) -> np.ndarray:
    """A random 64-bit code for each byte."""
    return _BYTE_CODES[data]


def words(data: np.ndarray, offsets: np.ndarray, lower: bool = False) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words of all texts: their hashes, byte positions, and the n + 1 offsets of each text's first word.

    A word is a maximal run of bytes outside SPACES within one text; with
    `lower`, A to Z count as a to z.
    """
    if not len(data):
        return np.empty(0, np.uint64), np.empty(0, np.int64), np.zeros(len(offsets), np.int64)
    solid = ~_IS_SPACE[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    begins, ends = solid.copy(), solid.copy()
    begins[1:] &= ~solid[:-1] | edge[1:-1]
    ends[:-1] &= ~solid[1:] | edge[1:-1]
    starts, stops = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    if lower:
        table = _BYTE_CODES.copy()
        table[65:91] = table[97:123]
        codes = table[data]
    else:
        codes = _BYTE_CODES[data]
    return range_hashes(codes, starts, stops), starts, np.searchsorted(starts, offsets)


def window_minima(hashes: np.ndarray, width: int) -> np.ndarray:
    """For every window of `width` consecutive hashes, the position of its smallest one.

    Only the upper 32 bits count; of equal ones the last wins. So two windows
    with equal hashes choose the same place within the window.
    """
    n = len(hashes) - width + 1
    if n <= 0:
        return np.empty(0, np.int64)
    low = np.uint64(0xFFFFFFFF)
    best = (hashes & ~low) | (low - np.arange(len(hashes), dtype=np.uint64))
    span = 1
    while span * 2 <= width:
        best = np.minimum(best[:-span], best[span:])
        span *= 2
    if span < width:
        best = np.minimum(best[: n], best[width - span : width - span + n])
    return (low - (best[:n] & low)).astype(np.int64)
