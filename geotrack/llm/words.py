"""Words of many texts at once, as arrays of 64-bit hashes.

A word is a run of digits, letters a-z (A-Z count as a-z) and characters
outside ASCII. Hashing works on the UTF-8 bytes of a whole Arrow column, so no
Python code runs per word.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

PIECE_BYTES = 1 << 20  # text bytes hashed at once; a longer text forms its own piece

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_IS_WORD = np.zeros(256, dtype=bool)
_IS_WORD[48:58] = _IS_WORD[65:91] = _IS_WORD[97:123] = _IS_WORD[128:] = True
_BYTE_VALUE = np.random.default_rng(20).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_CHAR_BASE = np.uint64(0x9E3779B97F4A7C15)
_WORD_BASE = np.uint64(0xD6E8FEB86659FD93)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xCA9B0A7E6F1F3A2D)
    return x ^ (x >> np.uint64(32))


def powers(base: np.uint64, n: int) -> np.ndarray:
    """base**0 .. base**(n-1), modulo 2**64."""
    out = np.full(max(n, 1), base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def pieces(batches: Iterable[pa.RecordBatch], text: str) -> Iterator[pa.RecordBatch]:
    """Cut record batches into runs of rows holding about PIECE_BYTES of text."""
    for batch in batches:
        if batch.num_rows == 0:
            continue
        _, offsets = text_bytes(batch.column(text))
        start = 0
        while start < batch.num_rows:
            end = int(np.searchsorted(offsets, offsets[start] + PIECE_BYTES, side="right")) - 1
            end = min(max(end, start + 1), batch.num_rows)
            yield batch.slice(start, end - start)
            start = end


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a string column and the offset of each text (null: empty)."""
    if texts.null_count:
        texts = texts.fill_null("")
    buffers = texts.buffers()
    kind = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    offsets = np.frombuffer(buffers[1], dtype=kind)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    if buffers[2] is None or offsets[-1] == offsets[0]:
        return np.zeros(0, dtype=np.uint8), offsets - offsets[0]
    data = np.frombuffer(buffers[2], dtype=np.uint8)[offsets[0]:offsets[-1]]
    return data, offsets - offsets[0]


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word, and the position of each text's first word.

    The second array has one entry more than there are texts: text i owns the
    words ``starts[i]:starts[i + 1]``.
    """
    data, offsets = text_bytes(texts)
    inside = _IS_WORD[data]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    edges = offsets[:-1][offsets[:-1] < len(data)]
    first[edges] = inside[edges]  # a word ends where its text ends
    begin = np.flatnonzero(first)
    starts = np.searchsorted(begin, offsets)
    if not len(begin):
        return np.zeros(0, dtype=np.uint64), starts
    at = np.flatnonzero(first[inside])
    chars = _BYTE_VALUE[_LOWER[data[inside]]]
    lengths = np.diff(np.append(at, len(chars)))
    place = np.arange(len(chars)) - np.repeat(at, lengths)
    hashes = np.add.reduceat(chars * powers(_CHAR_BASE, int(lengths.max()))[place], at)
    return mix(hashes), starts


def gram_hashes(words: np.ndarray, k: int) -> np.ndarray:
    """Hash of the k words beginning at each word (the last k - 1 are left out)."""
    n = len(words) - k + 1
    if n <= 0:
        return np.zeros(0, dtype=np.uint64)
    scale = powers(_WORD_BASE, k)
    total = words[:n] * scale[0]
    for j in range(1, k):
        total += words[j:n + j] * scale[j]
    return mix(total + np.uint64(k))


def shingles(words: np.ndarray, starts: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of k words inside each text, and each text's first one.

    A text of fewer than k words, but not none, has one shingle: all its words.
    """
    counts = np.diff(starts)
    padded = np.concatenate([words, np.zeros(k, dtype=np.uint64)])
    grams = gram_hashes(padded, k)
    short = np.flatnonzero((counts > 0) & (counts < k))
    if len(short):
        scale, total = powers(_WORD_BASE, k), np.zeros(len(short), dtype=np.uint64)
        for j in range(k - 1):
            total += np.where(j < counts[short], padded[starts[short] + j] * scale[j], np.uint64(0))
        grams[starts[short]] = mix(total + counts[short].astype(np.uint64))
    own = np.where(counts >= k, counts - k + 1, np.minimum(counts, 1))
    firsts = np.concatenate([[0], np.cumsum(own)])
    keep = np.repeat(starts[:-1] - firsts[:-1], own) + np.arange(firsts[-1])
    return grams[keep], firsts


def sequence_keys(words: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Two 64-bit hashes of each text's whole word sequence (n x 2; no words: zeros)."""
    counts = np.diff(starts)
    out = np.zeros((len(counts), 2), dtype=np.uint64)
    full = np.flatnonzero(counts)
    if len(full):
        place = np.arange(len(words)) - np.repeat(starts[:-1], counts)
        for i, base in enumerate((_WORD_BASE, _CHAR_BASE)):
            scale = powers(base, int(counts.max()))
            out[full, i] = mix(np.add.reduceat(words * scale[place], starts[:-1][full]) + counts[full].astype(np.uint64))
    return out
