"""Texts of an Arrow column as flat numpy arrays: bytes, words and word hashes.

Operators that look at every word of every document work on whole batches:
the UTF-8 bytes of all texts lie in one array, words are index ranges into
it, and each word has a 64-bit hash.  Nothing loops over words in Python.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa

#: White space between words: blank, tab, line feed, vertical tab, form feed, return.
WHITESPACE = b" \t\n\v\f\r"
CHUNK_BYTES = 4 << 20
_BASE = 0x9E3779B97F4A7C15

IS_SPACE = np.isin(np.arange(256), list(WHITESPACE))
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


class Texts(NamedTuple):
    """UTF-8 bytes of several texts and the ``len + 1`` offsets between them."""

    data: np.ndarray
    offsets: np.ndarray

    def slice(self, i: int) -> bytes:
        return self.data[self.offsets[i] : self.offsets[i + 1]].tobytes()


class Words(NamedTuple):
    """Byte ranges of all words; ``first[d]:first[d + 1]`` are the words of text ``d``."""

    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray


def texts_of(column: pa.Array) -> Texts:
    """Zero-copy view of a string column; NULL counts as the empty text."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = column.fill_null("")
    wide = pa.types.is_large_string(column.type)
    _, offsets, data = column.buffers()
    if not len(column) or offsets is None:
        return Texts(np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64))
    at = np.frombuffer(offsets, np.int64 if wide else np.int32)[column.offset : column.offset + len(column) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return Texts(raw[at[0] : at[-1]], at.astype(np.int64) - int(at[0]))


def chunks(batches: Iterator[pa.RecordBatch], column: str, size: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that the texts of each piece hold about ``size`` bytes.

    A longer text forms a piece of its own, so memory follows the longest text.
    """
    for batch in batches:
        ends = texts_of(batch.column(column)).offsets[1:]
        low, n = 0, batch.num_rows
        while low < n:
            begin = int(ends[low - 1]) if low else 0
            high = max(low + 1, int(np.searchsorted(ends, begin + size, side="right")))
            yield batch.slice(low, high - low)
            low = high


def words_of(texts: Texts, between: np.ndarray = IS_SPACE) -> Words:
    """Maximal runs of bytes that are not ``between`` words, never across texts."""
    data, offsets = texts
    inside = ~between[data]
    begin, end = inside.copy(), inside.copy()
    if len(data):
        begin[1:] &= ~inside[:-1]
        end[:-1] &= ~inside[1:]
        filled = offsets[:-1] < offsets[1:]
        low, high = offsets[:-1][filled], offsets[1:][filled] - 1
        begin[low] = inside[low]
        end[high] = inside[high]
    starts = np.flatnonzero(begin)
    return Words(starts, np.flatnonzero(end) + 1, np.searchsorted(starts, offsets))


@lru_cache(maxsize=1)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of the hash base and of its inverse modulo 2**64."""
    out = []
    for base in (_BASE, pow(_BASE, -1, 1 << 64)):
        powers = np.full(n, base, np.uint64)
        powers[0] = 1
        out.append(np.multiply.accumulate(powers))
    return out[0], out[1]


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every bit depends on all bits."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


class RangeHasher:
    """64-bit hashes of byte ranges; equal bytes give equal hashes anywhere."""

    def __init__(self, data: np.ndarray):
        power, self.inverse = _powers(1 << max(16, int(len(data)).bit_length()))
        self.total = np.zeros(len(data) + 1, np.uint64)
        np.cumsum((data.astype(np.uint64) + np.uint64(1)) * power[: len(data)], out=self.total[1:])

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.total[ends] - self.total[starts]) * self.inverse[starts] + (ends - starts).astype(np.uint64))


def hash_ranges(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    return RangeHasher(data)(starts, ends)


def hash_words(words: list[str]) -> np.ndarray:
    """The hashes that ``hash_ranges`` gives to these words, each taken whole."""
    texts = texts_of(pa.array(words, pa.string()))
    return hash_ranges(texts.data, texts.offsets[:-1], texts.offsets[1:])


def characters_before(texts: Texts, document: int, position: int) -> int:
    """Code points of a text before a byte position of the flat array."""
    part = texts.data[texts.offsets[document] : position]
    return int(np.count_nonzero((part & 0xC0) != 0x80))
