"""Vectorised text kernels for Arrow batches: words, word hashes, n-grams, sliding minima.

All functions work on the raw UTF-8 bytes of many texts at once. Words never
span two texts. Hashes are unsigned 64-bit and depend only on the bytes.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

PIECE_BYTES = 4 << 20

_BASE = np.uint64(0x9E3779B97F4A7C15)
_BYTE_VALUES = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64)

ALNUM = np.ones(256, bool)
"""Bytes of words made of ASCII digits and letters and any non-ASCII character."""
ALNUM[:128] = [chr(b).isalnum() for b in range(128)]

VISIBLE = np.ones(256, bool)
"""Bytes of words separated by ASCII white space only."""
VISIBLE[[0x20, *range(0x09, 0x0E)]] = False

LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"):ord("Z") + 1] += 32


def pieces(batches: Iterable[pa.RecordBatch], column: str = "text",
           most: int = PIECE_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in smaller batches of about `most` text bytes, a long text alone."""
    for batch in batches:
        if not batch.num_rows:
            continue
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False))
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + most, side="right")))
            yield batch.slice(start, stop - start)
            start = stop


def bytes_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes in one array, and each text's offset in it with the total last; null is empty."""
    texts = pc.fill_null(texts.cast(pa.binary()), b"")
    offsets = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    data = texts.buffers()[2]
    raw = np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]] if data is not None else np.empty(0, np.uint8)
    return raw, offsets - offsets[0]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def powers(n: int) -> np.ndarray:
    out = np.full(n, _BASE, np.uint64)
    out[:1] = 1
    return np.cumprod(out, dtype=np.uint64)


@dataclass
class Words:
    """Words of several texts: byte start and end, hash, and first word of each text (total last)."""

    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    first: np.ndarray

    @property
    def text(self) -> np.ndarray:
        """Index of each word's text."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)


def words(raw: np.ndarray, offsets: np.ndarray, kind: np.ndarray, lower: bool = True) -> Words:
    """Maximal runs of bytes of a kind within each text, hashed with A-Z in lower case."""
    inside = kind[raw]
    fresh = np.zeros(len(raw) + 1, bool)
    fresh[offsets] = True
    starts, ends = inside.copy(), inside.copy()
    starts[1:] &= ~inside[:-1] | fresh[1:-1]
    ends[:-1] &= ~inside[1:] | fresh[1:-1]
    start, end = np.flatnonzero(starts), np.flatnonzero(ends) + 1
    size = end - start
    letters = raw[inside]
    begin = np.cumsum(size) - size
    place = np.arange(len(letters)) - np.repeat(begin, size)
    values = _BYTE_VALUES[LOWER] if lower else _BYTE_VALUES
    terms = values[letters] * powers(int(size.max(initial=0)))[place]
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(terms, dtype=np.uint64)])
    return Words(start, end, mix(total[begin + size] - total[begin]), np.searchsorted(start, offsets))


def ngrams(values: np.ndarray, n: int) -> np.ndarray:
    """Hash of each run of n values; the last n - 1 places have none."""
    count = max(0, len(values) - n + 1)
    out = np.zeros(count, np.uint64)
    for j in range(n):
        out = out * _BASE + values[j:j + count]
    return mix(out)


def whole(first: np.ndarray, n: int) -> np.ndarray:
    """For each place with a run of n values, whether the run lies within one text."""
    total = int(first[-1])
    left = np.repeat(first[1:], np.diff(first)) - np.arange(total)
    return left[:max(0, total - n + 1)] >= n


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of each run of width values."""
    reach, out = 1, values
    while reach * 2 <= width:
        out = np.minimum(out[:-reach], out[reach:]) if len(out) > reach else out[:0]
        reach *= 2
    rest = width - reach
    return np.minimum(out[:len(out) - rest], out[rest:]) if rest else out


def joined(raw: np.ndarray, start: np.ndarray, end: np.ndarray, text: np.ndarray, texts: int) -> pa.Array:
    """The words between the given bytes, joined by one space within each text; texts ascend."""
    later = np.zeros(len(start), np.int64)
    later[1:] = text[1:] == text[:-1]
    size = end - start + later
    begin = np.cumsum(size) - size
    out = raw[np.arange(size.sum()) + np.repeat(start - later - begin, size)]
    out[begin[later > 0]] = 0x20
    total = np.concatenate([[0], np.cumsum(np.bincount(text, weights=size, minlength=texts).astype(np.int64))])
    return pa.Array.from_buffers(pa.string(), texts, [None, pa.py_buffer(total.astype(np.int32)), pa.py_buffer(out)])
