"""Suffix sorting in two stages, up to a fixed depth, on whole arrays of text pieces.

Only suffixes smaller than their successor are sorted directly. The order of the
others follows by scanning the buckets of first bytes from small to large: each
suffix found puts its predecessor at the next free place of that one's bucket.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

WORD = 8


class Pieces(NamedTuple):
    """Byte strings laid end to end, each followed by a zero byte."""

    data: np.ndarray
    starts: np.ndarray
    counts: np.ndarray  # strings of the wanted length that start in each piece

    @classmethod
    def joined(cls, pieces: list[bytes], length: int) -> Pieces:
        sizes = np.fromiter(map(len, pieces), dtype=np.int64, count=len(pieces))
        data = np.frombuffer(b"\0".join(pieces) + b"\0\xff" + bytes(length + WORD), dtype=np.uint8)
        return cls(data, np.concatenate([[0], np.cumsum(sizes + 1)[:-1]]).astype(np.int64), sizes - length + 1)


def spread(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """All numbers from each start on, as many as its count says, in one array."""
    ends = np.cumsum(counts)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + counts, counts)


def _ascending(data: np.ndarray) -> np.ndarray:
    """Which suffixes are smaller than the one that starts a byte later (the last is left out)."""
    differs = np.flatnonzero(data[:-1] != data[1:])
    rises = data[differs] < data[differs + 1]
    return np.repeat(rises, np.diff(differs, prepend=-1))


def _words(data: np.ndarray) -> np.ndarray:
    """Big-endian number held by the 8 bytes at every position."""
    return np.ndarray((len(data) - WORD + 1,), dtype=">u8", buffer=data, strides=(1,))


def _sorted_directly(data: np.ndarray, found: np.ndarray, length: int) -> np.ndarray:
    """Positions in the order of the bytes that start there, eight bytes at a time."""
    words = _words(data)
    found = found[np.argsort(words[found].astype(np.uint64))]
    fresh = np.ones(len(found), dtype=bool)  # differs from the one before, in the bytes compared so far
    for at in range(0, length, WORD):
        key = words[found + at].astype(np.uint64)
        differs = key[1:] != key[:-1]
        torn = np.flatnonzero(~fresh[1:] & differs)
        if at and len(torn):
            group = np.cumsum(fresh) - 1
            mixed = np.zeros(group[-1] + 1, dtype=bool)
            mixed[group[torn]] = True
            part = np.flatnonzero(mixed[group])
            part_order = np.lexsort((key[part], group[part]))
            found[part], key[part] = found[part][part_order], key[part][part_order]
            differs = key[1:] != key[:-1]
        fresh[1:] = differs if at == 0 else fresh[1:] | differs
    return found


def sorted_suffixes(pieces: Pieces, length: int) -> np.ndarray:
    """Positions of all strings of the wanted length, in the order of their first ``length`` bytes."""
    data, starts, counts = pieces
    ascending = _ascending(data)
    rising = np.flatnonzero(ascending)
    # A suffix that is not sorted directly needs its successor, and so on up to the next one that is.
    last = rising[np.searchsorted(rising, starts + counts)]
    edge = np.zeros(len(data) + 1, dtype=np.int32)
    np.add.at(edge, starts, 1)
    np.add.at(edge, last + 1, -1)
    needed = np.cumsum(edge[:-1], dtype=np.int32) > 0

    direct = rising[needed[rising]]
    direct = _sorted_directly(data, direct, length)

    induced = needed[:len(ascending)] & ~ascending
    heads = data[direct]
    bounds = np.searchsorted(heads, np.arange(257))
    waiting: list[list[np.ndarray]] = [[] for _ in range(256)]
    order = []

    def place(found: np.ndarray) -> None:
        order.append(found)
        before = found[found > 0] - 1
        before = before[induced[before]]
        first = data[before]
        before = before[np.argsort(first, kind="stable")]
        sizes = np.bincount(first, minlength=256)
        ends = np.cumsum(sizes)
        for byte in np.flatnonzero(sizes):
            waiting[byte].append(before[ends[byte] - sizes[byte]:ends[byte]])

    for byte in range(256):
        while waiting[byte]:
            found = np.concatenate(waiting[byte])
            waiting[byte] = []
            place(found)
        if bounds[byte] < bounds[byte + 1]:
            place(direct[bounds[byte]:bounds[byte + 1]])
    order = np.concatenate(order) if order else np.zeros(0, dtype=np.int64)
    wanted = np.zeros(len(data), dtype=bool)
    wanted[spread(starts, counts)] = True
    return order[wanted[order]]


def shared_with_previous(data: np.ndarray, order: np.ndarray, length: int) -> np.ndarray:
    """Whether each suffix has a common prefix of ``length`` bytes or more with the one before it in the order."""
    words = _words(data)
    same = np.zeros(len(order), dtype=bool)
    left = np.arange(1, len(order))
    for at in [*range(0, length - WORD, WORD), length - WORD]:
        left = left[words[order[left] + at] == words[order[left - 1] + at]]
    same[left] = True
    return same
