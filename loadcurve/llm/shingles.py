"""Sets of word shingles as 64-bit hashes, computed over whole Arrow columns.

Words are runs of characters other than ASCII white space, with A-Z lower-cased.
A text's set holds one hash per distinct run of ``size`` consecutive words; a text
with fewer words has one hash for its whole word sequence, and a null or blank
text has none. Hashes depend on the words alone, so every task agrees on them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SHINGLE_WORDS = 5
# Bytes of text handled at once; bounds a task's temporary arrays to about 40 times this.
CHUNK_BYTES = 1 << 20
# Sets need no more at once, and the powers they are made with take up to 32 times this.
SET_BYTES = 1 << 18

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_WORD_BASE = 0x9E3779B97F4A7C15 | 5
_SHINGLE_BASE = 0xC2B2AE3D27D4EB4F
_MASK = (1 << 64) - 1


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _byte_codes() -> np.ndarray:
    codes = mix(np.arange(1, 257, dtype=np.uint64))
    codes[65:91] = codes[97:123]
    return codes


_CODES = _byte_codes()
_powers: dict[str, np.ndarray] = {}


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the word base and of its inverse, for positions below ``n``."""
    if len(_powers.get("up", ())) < n:
        size = 1 << max(16, int(n - 1).bit_length())
        for name, base in (("up", _WORD_BASE), ("down", pow(_WORD_BASE, -1, 1 << 64))):
            table = np.full(size, base & _MASK, dtype=np.uint64)
            table[0] = 1
            _powers[name] = np.multiply.accumulate(table)
    return _powers["up"], _powers["down"]


def text_column(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(bytes, start, end) of each value of a string column; nulls are empty."""
    column = column.fill_null("").cast(pa.large_string())
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    data = column.buffers()[2]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data, offsets[:-1], offsets[1:]


def chunks(start: np.ndarray, end: np.ndarray, limit: int = CHUNK_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of rows holding about ``limit`` bytes each; a longer text stands alone."""
    first = 0
    while first < len(start):
        last = int(np.searchsorted(end, start[first] + limit, side="right"))
        last = max(first + 1, min(last, len(start)))
        yield first, last
        first = last


def word_hashes(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash and start position of every word in a run of bytes."""
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    inside = np.concatenate(([False], ~_SPACE[data], [False]))
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    begin, stop = edges[::2], edges[1::2]
    up, down = _power_tables(len(data) + 1)
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_CODES[data] * up[:len(data)], out=sums[1:])
    return mix((sums[stop] - sums[begin]) * down[begin]), begin


def shingle_sets(column: pa.Array, size: int = SHINGLE_WORDS) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each value of a string column."""
    data, start, end = text_column(column)
    weights = np.array([pow(_SHINGLE_BASE, k, 1 << 64) for k in range(size)], dtype=np.uint64)
    for first, last in chunks(start, end, SET_BYTES):
        base = start[first]
        # A separator between texts keeps the last word of one apart from the first of the next.
        lengths = end[first:last] - start[first:last]
        padded = np.full(int(lengths.sum()) + len(lengths), 32, dtype=np.uint8)
        shift = np.repeat(np.arange(len(lengths)), lengths)
        padded[np.arange(len(shift)) + shift] = data[base:end[last - 1]]
        words, begin = word_hashes(padded)
        bounds = np.searchsorted(begin, np.concatenate(([0], np.cumsum(lengths + 1))))
        grams = np.zeros(max(0, len(words) - size + 1), dtype=np.uint64)
        for k in range(size):
            grams += words[k:k + len(grams)] * weights[k]
        grams = mix(grams)
        for a, b in zip(bounds[:-1], bounds[1:]):
            if b - a >= size:
                yield np.unique(grams[a:b - size + 1])
            elif b > a:
                whole = np.sum(words[a:b] * weights[:b - a], keepdims=True)
                yield mix(whole ^ np.uint64(b - a))
            else:
                yield np.zeros(0, np.uint64)
