"""Suffix arrays by two-stage sorting."""

from __future__ import annotations

import numpy as np


def eights(text: np.ndarray, padding: int) -> np.ndarray:
    """For every place the next eight bytes as one number that sorts like them; zeros follow the text."""
    padded = np.concatenate([text, np.zeros(padding + 8, np.uint8)]).astype(np.uint64)
    for width in (1, 2, 4):
        padded = (padded[:-width] << np.uint64(8 * width)) | padded[width:]
    return padded


def _sort_directly(places: np.ndarray, keys: np.ndarray, depth: int) -> np.ndarray:
    """Places ordered by the `depth` bytes from there on."""
    order = places[np.argsort(keys[places], kind="stable")]
    value = keys[order]
    tied = np.arange(len(order))
    group = np.concatenate([[0], np.cumsum(value[1:] != value[:-1])]) if len(order) else tied
    for start in range(8, depth, 8):
        # Only places that still share their bytes with a neighbour are looked at again.
        same = group[1:] == group[:-1]
        shared = np.concatenate([same, [False]]) | np.concatenate([[False], same]) if len(group) else np.zeros(0, bool)
        tied, group = tied[shared], group[shared]
        if not len(tied):
            break
        value = keys[order[tied] + start]
        sorting = np.lexsort((value, group))
        order[tied] = order[tied[sorting]]
        value, group = value[sorting], group[sorting]
        group = np.concatenate([[0], np.cumsum((value[1:] != value[:-1]) | (group[1:] != group[:-1]))])
    return order


def suffix_array(text: np.ndarray, depth: int, keys: np.ndarray | None = None) -> np.ndarray:
    """All places of a text ordered by at least the `depth` bytes from there on; the text's end sorts first.

    Only suffixes smaller than their successor are sorted. Every other suffix
    is its first byte before a smaller suffix: buckets of equal first bytes are
    scanned in ascending order, and each puts the suffixes that begin one byte
    earlier, with a larger byte, at the next free places of their buckets.
    """
    if not len(text):
        return np.empty(0, np.int64)
    keys = eights(text, depth) if keys is None else keys
    heads = np.flatnonzero(np.concatenate([[True], text[1:] != text[:-1]]))
    rising = np.concatenate([text[heads[1:]] > text[heads[:-1]], [False]])
    smaller = np.repeat(rising, np.diff([*heads, len(text)]))
    direct = _sort_directly(np.flatnonzero(smaller), keys, depth)
    ends = np.searchsorted(text[direct], np.arange(257))
    waiting: list[list[np.ndarray]] = [[] for _ in range(256)]
    waiting[text[-1]].append(np.array([len(text) - 1]))
    buckets = []
    for byte in range(256):
        induced = waiting[byte]
        newest = np.concatenate(induced) if induced else np.empty(0, np.int64)
        while len(newest):  # runs of this byte, one longer each time
            newest = newest[newest > 0] - 1
            newest = newest[text[newest] == byte]
            induced.append(newest)
        bucket = np.concatenate([*induced, direct[ends[byte] : ends[byte + 1]]]) if induced else direct[ends[byte] : ends[byte + 1]]
        if len(bucket):
            buckets.append(bucket)
            before = bucket[bucket > 0] - 1
            first = text[before]
            before, first = before[first > byte], first[first > byte]
            order = np.argsort(first, kind="stable")
            before, first = before[order], first[order]
            found, starts = np.unique(first, return_index=True)
            for other, some in zip(found, np.split(before, starts[1:]), strict=False):
                waiting[other].append(some)
    return np.concatenate(buckets)


def equal_neighbours(order: np.ndarray, keys: np.ndarray, length: int) -> np.ndarray:
    """Whether each place's common prefix with the one before it in `order` has at least `length` bytes."""
    equal = np.zeros(len(order), bool)
    left = np.arange(1, len(order))
    for start in [*range(0, length - 7, 8), *([length - 8] if length % 8 else [])]:
        left = left[keys[order[left] + start] == keys[order[left - 1] + start]]
    equal[left] = True
    return equal
