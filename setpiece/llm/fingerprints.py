"""Short fingerprints of texts whose bits overlap as far as the texts do.

A text's features are its least probable windows of bytes. How probable a
window is follows from its entropy: the fewer windows of the corpus have that
entropy, the rarer it is. The rarest window of every few neighbours is chosen,
so an edit changes only the choices close to it. Features are put into Bloom
filters, and a full filter is followed by the next.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from setpiece.llm.texts import bytes_of, mix, pieces, powers, sliding_min

WINDOW = 16
NEIGHBOURS = 24
"""Successive windows of which the rarest is chosen."""
FILTER_BITS = 1024
FILTER_FEATURES = 128
FEATURE_BITS = 3
LEVELS = 1024
"""Steps of entropy that are told apart."""

PIECE_BYTES = 1 << 17
"""Text bytes worked on at once, few enough for a processor's cache."""

_VALUES = np.random.default_rng(11).integers(1, 2**63, 256, dtype=np.uint64)


def _levels(raw: np.ndarray) -> np.ndarray:
    """Entropy, from 0 to LEVELS - 1, of the window that begins at each byte; windows may span texts."""
    if len(raw) < WINDOW:
        return np.zeros(0, np.int64)
    ahead, behind = np.ones(len(raw), np.uint8), np.ones(len(raw), np.uint8)
    for step in range(1, WINDOW):
        same = (raw[:-step] == raw[step:]).view(np.uint8)
        ahead[:-step] += same
        behind[step:] += same
    counts = np.arange(WINDOW + 1)
    weight = np.round(counts * np.log2(np.maximum(counts, 1)) * (1 << 20)).astype(np.int64)
    step = np.diff(weight, prepend=0)
    first = int(weight[np.bincount(raw[:WINDOW])].sum())
    # A window loses its first byte and gains the next one.
    moves = step[behind[WINDOW:]] - step[ahead[:-WINDOW]]
    held = np.cumsum(np.concatenate([[first], moves]))
    return (weight[-1] - held) * (LEVELS - 1) // weight[-1]


def _inside(offsets: np.ndarray) -> np.ndarray:
    """Whether the window at each byte but the last ones lies within one text."""
    left = np.repeat(offsets[1:], np.diff(offsets)) - np.arange(offsets[-1])
    return left[:max(0, int(offsets[-1]) - WINDOW + 1)] >= WINDOW


def entropy_ranks(docs: DataFrame, text: str = "text") -> np.ndarray:
    """Rank of each level of entropy, the rarest among all windows of all texts first.

    Spark adds up one count per level, so what arrives here is of fixed size.
    """

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(LEVELS, np.int64)
        for piece in pieces(batches, most=PIECE_BYTES):
            raw, offsets = bytes_of(piece.column("text"))
            total += np.bincount(_levels(raw)[_inside(offsets)], minlength=LEVELS)
        yield pa.RecordBatch.from_pydict({"level": np.flatnonzero(total), "windows": total[total > 0]})

    found = (docs.select(F.col(text).cast("string").alias("text")).mapInArrow(rows, "level long, windows long")
             .groupBy("level").agg(F.sum("windows").alias("windows"))).toArrow()
    windows = np.zeros(LEVELS, np.int64)
    windows[found.column("level").to_numpy()] = found.column("windows").to_numpy()
    ranks = np.empty(LEVELS, np.int64)
    ranks[np.argsort(windows, kind="stable")] = np.arange(LEVELS)
    return ranks


def _chosen(raw: np.ndarray, offsets: np.ndarray, ranks: np.ndarray) -> np.ndarray:
    """Start of the rarest of every NEIGHBOURS successive windows, or of all windows of a text with fewer; ties go to the first."""
    inside = _inside(offsets)
    order = (ranks[_levels(raw)] << 40) | np.arange(len(inside))
    order[~inside] = np.iinfo(np.int64).max
    size = np.diff(offsets)
    last = np.repeat(offsets[1:], size)[:len(order)] - np.arange(len(order)) - WINDOW + 1
    least = sliding_min(order, NEIGHBOURS)
    picks = [least[last[:len(least)] >= NEIGHBOURS]]
    few = np.flatnonzero((size >= WINDOW) & (size < WINDOW + NEIGHBOURS - 1))
    if len(few):
        edges = np.stack([offsets[few], offsets[few] + size[few] - WINDOW + 1], 1).ravel()
        picks.append(np.minimum.reduceat(np.append(order, np.iinfo(np.int64).max), edges)[::2])
    picked = np.concatenate(picks) & ((1 << 40) - 1)
    return np.sort(picked[np.diff(picked, prepend=-1) != 0])


def digests(texts: pa.Array, ranks: np.ndarray) -> list[str]:
    """Fingerprints of an Arrow array of texts; see `fingerprint`."""
    batch = pa.RecordBatch.from_arrays([texts], ["text"])
    return [d for piece in pieces([batch], most=PIECE_BYTES) for d in _digests(piece.column("text"), ranks)]


def _digests(texts: pa.Array, ranks: np.ndarray) -> list[str]:
    raw, offsets = bytes_of(texts)
    at = _chosen(raw, offsets, ranks)
    owner = np.searchsorted(offsets, at, side="right") - 1
    feature, power = np.zeros(len(at), np.uint64), powers(WINDOW)
    for k in range(WINDOW):
        feature += _VALUES[raw[at + k]] * power[k]
    feature = mix(feature)
    short = np.flatnonzero((np.diff(offsets) > 0) & (np.diff(offsets) < WINDOW))
    whole = [mix((_VALUES[own] * powers(len(own))).sum(keepdims=True, dtype=np.uint64) + np.uint64(len(own)))
             for own in (raw[offsets[i]:offsets[i + 1]] for i in short)]
    owner, feature = np.concatenate([owner, short]), np.concatenate([feature, *whole])
    # Each feature counts once in a text, where it first occurs.
    own = feature + owner.astype(np.uint64) * _VALUES[0]
    order = np.argsort(own, kind="stable")
    kept = np.sort(order[np.diff(own[order], prepend=~own[order[:1]]) != 0])
    kept = kept[np.argsort(owner[kept], kind="stable")]
    owner, feature = owner[kept], feature[kept]
    first = np.searchsorted(owner, np.arange(len(texts) + 1))
    place = (np.arange(len(owner)) - first[owner]) // FILTER_FEATURES
    filters = np.concatenate([[0], np.cumsum(-(-np.diff(first) // FILTER_FEATURES))])
    bits = np.zeros((filters[-1], FILTER_BITS), bool)
    for k in range(FEATURE_BITS):
        bits[filters[owner] + place, ((feature >> np.uint64(11 * k)) % np.uint64(FILTER_BITS)).astype(np.int64)] = True
    packed = np.packbits(bits, axis=1)
    return [base64.b64encode(packed[a:b].tobytes()).decode() for a, b in zip(filters[:-1], filters[1:])]


def fingerprint(text: Column, ranks: np.ndarray) -> Column:
    """A text's fingerprint under the ranks of `entropy_ranks`: base64 of its chained filters.

    Equal texts have equal fingerprints. A text shorter than a window is one
    feature; an empty or null one has none, and an empty fingerprint.
    """

    @F.arrow_udf("string")
    def of(texts: pa.Array) -> pa.Array:
        return pa.array(digests(texts, ranks), pa.string())

    return of(text.cast("string"))


def _overlap(one: np.ndarray, two: np.ndarray) -> float:
    """Likeness of two chains of filters, given as 0 or 1 for each bit.

    Each filter of the lighter chain is held against all of the other one. Of
    its bits that the other filter has too, as many as chance gives are taken
    off, and the rest is divided by what were left if the other had them all. The mean over
    filters, by their bits, is scaled by how light the chain is.
    """
    mine, others = one.sum(1), two.sum(1)
    best = np.zeros(len(one), np.float32)
    for start in range(0, len(two), 1024):
        size = others[start:start + 1024]
        chance = mine[:, None] * size / FILTER_BITS
        most = mine[:, None] - chance
        shared = one @ two[start:start + 1024].T - chance
        best = np.maximum(best, (shared / np.maximum(most, 1e-9)).max(1))
    return float(np.clip((best * mine).sum() / max(mine.sum(), others.sum()), 0, 1))


def _filters(digest: str) -> np.ndarray:
    return np.unpackbits(np.frombuffer(base64.b64decode(digest), np.uint8)).reshape(-1, FILTER_BITS).astype(np.float32)


def alike(one: str, two: str) -> float:
    """Likeness of two fingerprints; see `likeness`."""
    if one == two or not one or not two:
        return float(one == two)
    return _overlap(*sorted((_filters(one), _filters(two)), key=lambda f: (f.sum(), f.tobytes())))


def likeness(one: Column, two: Column) -> Column:
    """From 0 (no more in common than chance) to 1 (equal) for two fingerprints, in either order.

    Two empty fingerprints are equal; an empty one is unlike any other.
    """

    @F.arrow_udf("double")
    def of(a: pa.Array, b: pa.Array) -> pa.Array:
        return pa.array([alike(*pair) for pair in zip(pc.fill_null(a, "").to_pylist(), pc.fill_null(b, "").to_pylist())], pa.float64())

    return of(one, two)
