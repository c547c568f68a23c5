"""Find secrets in texts with patterns and a linear-chain conditional random field.

Three patterns find assigned passwords, access keys and long hex strings. The
random field tags every token as the beginning, the inside or the outside of a
secret, by the token's shape, its neighbours' shapes and words, and what else
the text holds. It
learns from the patterns' own spans in a bounded sample, and so also tags
tokens that look and stand like secrets but match no pattern.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from setpiece.llm.tables import column, documents, saved
from setpiece.llm.texts import VISIBLE, bytes_of, pieces, words

# kind: pattern, group that must have the given length
PATTERNS = {
    "assign": (re.compile(r"""(?ai:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""), 1, 6),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 0, 20),
    "hex": (re.compile(r"[0-9a-f]+"), 0, 24),
}
_HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{24,}")
_HINT = re.compile(rb"(?i)password|passwd|secret|token|api_?key|AKIA|[0-9a-f]{24}")

TRAIN_TEXTS = 1000
"""Texts with and without secrets that the field learns from, at most, of each."""
STEPS = 150
STATES = 3  # outside, begin, inside
_LENGTHS = (1, 4, 8, 12, 16, 20, 24, 32, 48)
_SHAPES = 8
FEATURES = 1 + len(_LENGTHS) + 3 * _SHAPES + 2
NEAR_WORDS = 4096
"""Words before and after a token are told apart by a hash of so many values; 0 is none."""


def base_spans(text: str) -> list[tuple[int, int, str]]:
    """(start, end, kind) of all pattern matches, by start, then kind as listed."""
    found = []
    for order, (kind, (pattern, group, least)) in enumerate(PATTERNS.items()):
        for match in (_HEX if kind == "hex" else pattern).finditer(text):
            if len(match.group(group)) >= least:
                found.append((match.start(), order, match.end(), kind))
    return [(start, end, kind) for start, _, end, kind in sorted(found)]


def token_features(raw: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """(byte start, byte end, first token of each text, features, numbers of the words before and after) of all tokens.

    Features: a constant, length steps, the shape of the token and of both
    neighbours, and whether the text names a secret or assigns values at all.
    """
    found = words(raw, offsets, VISIBLE)
    start, end, first = found.start, found.end, found.first

    def count(kind: np.ndarray) -> np.ndarray:
        total = np.concatenate([[0], np.cumsum(kind[raw], dtype=np.int32)])
        return total[end] - total[start]

    kinds = np.zeros((4, 256), bool)
    kinds[0, ord("0"):ord("9") + 1] = kinds[1, ord("A"):ord("Z") + 1] = kinds[2, ord("a"):ord("z") + 1] = True
    kinds[3, [ord(c) for c in ":="]] = True
    digits, upper, lower, sets = (count(k) for k in kinds)
    size = end - start
    shape = np.stack([digits > 0, digits * 4 >= size, upper > 1, (upper > 0) & (lower > 0) & (digits > 0),
                      digits + upper + lower == size, sets > 0, (sets > 0) & (size > 12), digits >= 6], 1).astype(np.float32)
    before, after = np.zeros_like(shape), np.zeros_like(shape)
    before[1:], after[:-1] = shape[:-1], shape[1:]
    number = (found.hash % np.uint64(NEAR_WORDS - 1)).astype(np.int32) + 1
    near = np.zeros((len(size), 2), np.int32)
    near[1:, 0], near[:-1, 1] = number[:-1], number[1:]
    filled = np.diff(first) > 0
    for side, edge in ((0, first[:-1][filled]), (1, first[1:][filled] - 1)):
        (before, after)[side][edge] = 0
        near[edge, side] = 0
    text = np.repeat(np.arange(len(first) - 1), np.diff(first))
    many = np.maximum(1, np.diff(first))
    of_text = [np.bincount(text, weights=x, minlength=len(many)) for x in (sets > 0, digits >= 6)]
    file = np.stack([of_text[0] > 0, of_text[1] * 20 > many], 1).astype(np.float32)[text]
    lengths = (size[:, None] >= np.array(_LENGTHS)).astype(np.float32)
    return start, end, first, np.concatenate([np.ones((len(size), 1), np.float32), lengths, shape, before, after, file], 1), near


class SecretField:
    """Weights of a linear-chain random field over tokens; inside may only follow begin or inside."""

    def __init__(self) -> None:
        self.emit = np.zeros((FEATURES, STATES))
        self.near = np.zeros((2, NEAR_WORDS, STATES))
        self.step = np.zeros((STATES, STATES))
        self.step[0, 2] = -1e4

    def odds(self, x: np.ndarray, near: np.ndarray) -> np.ndarray:
        """How well each tag suits each token by itself."""
        return x @ self.emit.astype(x.dtype) + self.near[0][near[..., 0]] + self.near[1][near[..., 1]]

    def fit(self, chains: list[tuple[np.ndarray, np.ndarray, np.ndarray]]) -> SecretField:
        """Maximise the likelihood of (features, neighbouring words, tags) chains of equal length by gradient ascent."""
        if not chains:
            self.emit[0, 0] = 10.0
            return self
        x, near, tags = (np.stack(c) for c in zip(*chains))
        x = x.astype(np.float64)
        truth = np.eye(STATES)[tags]
        steps = np.einsum("nti,ntj->ij", truth[:, :-1], truth[:, 1:])
        seen_emit, seen_near, seen_step = (np.full_like(w, 1e-8) for w in (self.emit, self.near, self.step))
        for _ in range(STEPS):
            odds = self.odds(x, near)
            ahead, back = odds.copy(), np.zeros_like(odds)
            for t in range(1, odds.shape[1]):
                ahead[:, t] += np.logaddexp.reduce(ahead[:, t - 1, :, None] + self.step, axis=1)
            for t in range(odds.shape[1] - 2, -1, -1):
                back[:, t] = np.logaddexp.reduce(self.step + (odds[:, t + 1] + back[:, t + 1])[:, None, :], axis=2)
            total = np.logaddexp.reduce(ahead[:, -1], axis=1)[:, None, None]
            chance = np.exp(ahead + back - total)
            pairs = np.exp(ahead[:, :-1, :, None] + self.step + (odds + back)[:, 1:, None, :] - total[..., None]).sum((0, 1))
            emit = np.einsum("ntf,nts->fs", x, truth - chance) / len(x) - 1e-3 * self.emit
            words_near = -1e-2 * self.near
            for side in (0, 1):
                for tag in range(STATES):
                    words_near[side, :, tag] += np.bincount(near[..., side].ravel(), (truth - chance)[..., tag].ravel(), NEAR_WORDS) / len(x)
            step = (steps - pairs) / len(x) - 1e-3 * np.maximum(self.step, -100)
            step[0, 2] = 0
            seen_emit += emit ** 2
            seen_step += step ** 2
            seen_near += words_near ** 2
            self.emit += 0.5 * emit / np.sqrt(seen_emit)
            self.near += 0.05 * words_near / np.sqrt(seen_near)
            self.step += 0.5 * step / np.sqrt(seen_step)
        return self

    def tags(self, odds: np.ndarray) -> np.ndarray:
        """The likeliest tags of one chain, by Viterbi."""
        best, back = odds[0] + np.array([0, 0, -1e4]), np.zeros(odds.shape, np.int8)
        for t in range(1, len(odds)):
            ways = best[:, None] + self.step
            back[t] = ways.argmax(0)
            best = ways.max(0) + odds[t]
        out = np.zeros(len(odds), np.int8)
        out[-1] = best.argmax()
        for t in range(len(odds) - 1, 0, -1):
            out[t - 1] = back[t, out[t]]
        return out

    def spans(self, odds: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First and last token of each tagged secret, as in the likeliest tags of whole texts.

        A token is left out, and its text decoded in parts, only if tagging it
        as outside never makes the tags of a text less likely. The most that
        another tag can win through the steps to its neighbours is taken off,
        and also what it costs that a secret which goes on must then begin.
        """
        s, tags = self.step, range(STATES)
        ends = max(s[p, x] + s[x, y] - s[p, 0] - s[0, y] for p in tags for x in (1, 2) for y in (0, 1))
        goes_on = max(s[p, x] + s[x, 2] + s[2, z] - s[p, 0] - s[0, 1] - s[1, z] for p in tags for x in (1, 2) for z in tags)
        later = np.full(len(odds), -np.inf)
        later[:-1] = odds[1:, 2] - odds[1:, 1]
        later[first[1:][np.diff(first) > 0] - 1] = -np.inf
        worth = odds[:, 1:].max(1) + np.maximum(ends, goes_on + later) >= odds[:, 0]
        edge = np.flatnonzero(np.diff(np.concatenate([[0], worth.astype(np.int8), [0]])))
        begins, ends = [], []
        for a, b in zip(edge[::2], edge[1::2]):
            inner = first[np.searchsorted(first, a, side="right"):np.searchsorted(first, b)]
            for x, y in zip([a, *inner], [*inner, b]):
                if x == y:
                    continue
                padded = np.concatenate([[[0, -1e4, -1e4]], odds[x:y], [[0, -1e4, -1e4]]])
                tags = self.tags(padded)[1:-1]
                for t in np.flatnonzero(tags == 1):
                    last = t
                    while last + 1 < len(tags) and tags[last + 1] == 2:
                        last += 1
                    begins.append(x + t)
                    ends.append(x + last)
        return np.array(begins, np.int64), np.array(ends, np.int64)


def _chains(texts: list[str], width: int = 24) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Windows of tokens, around each pattern span and at the start of texts without any."""
    out = []
    for text in texts:
        raw, offsets = bytes_of(pa.array([text]))
        start, end, _, x, near = token_features(raw, offsets)
        if len(start) < width:
            continue
        tags = np.zeros(len(start), np.int64)
        spans = base_spans(text)
        for a, b, _ in spans:
            a, b = len(text[:a].encode()), len(text[:b].encode())
            inside = np.flatnonzero((end > a) & (start < b))
            tags[inside] = 2
            tags[inside[:1]] = 1
        for at in np.flatnonzero(tags == 1)[:8] if spans else [len(tags) // 2]:
            a = max(0, min(at - width // 2, len(tags) - width))
            chain = tags[a:a + width].copy()
            if chain[0] == 2:
                chain[0] = 1
            out.append((x[a:a + width], near[a:a + width], chain))
    return out


def train_field(docs: DataFrame, most: int = TRAIN_TEXTS) -> SecretField:
    """A field learned from up to `most` different texts with pattern spans and as many without, chosen by hash.

    Hashes are chosen first, so only the chosen texts leave the scan.
    """
    texts = docs.select(F.col("text").cast("string").alias("text")).where("length(text) between 1 and 20000")
    hint = F.col("text").rlike(r"(?i)(password|passwd|secret|token|api_?key)[\"']? *[:=]|AKIA[A-Z0-9]{16}|[0-9a-f]{24}")
    places = saved(texts.select(F.xxhash64("text").alias("place"), hint.alias("hint")).distinct())
    chosen = places.where("hint").orderBy("place").limit(most).union(places.where("not hint").orderBy("place").limit(most))
    rows = (texts.withColumn("place", F.xxhash64("text")).join(F.broadcast(chosen.select("place")), "place")
            .groupBy("place").agg(F.first("text").alias("text")).orderBy("place"))
    return SecretField().fit(_chains([r.text for r in rows.collect()]))


def find_secrets(docs: DataFrame, field: SecretField) -> DataFrame:
    """doc_id and spans (start, end, kind) of every text, in code points, by start.

    Pattern spans always stay. Tokens that the field tags and no pattern span
    touches are added with kind `tagged`. Null texts are empty.
    """
    schema = "doc_id long, spans array<struct<start:int,end:int,kind:string>>"
    kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("kind", pa.string())]))

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches, most=1 << 20):
            raw, offsets = bytes_of(piece.column("text"))
            start, end, first, x, near = token_features(raw, offsets)
            begins, ends = field.spans(field.odds(x, near), first) if len(start) else (first[:0], first[:0])
            body, at, out = raw.tobytes(), np.searchsorted(begins, first), []
            for i in range(piece.num_rows):
                own = body[offsets[i]:offsets[i + 1]]
                text = own.decode() if at[i + 1] > at[i] or _HINT.search(own) else ""
                spans = base_spans(text)
                fixed = list(spans)
                for b, e in zip(begins[at[i]:at[i + 1]], ends[at[i]:at[i + 1]]):
                    a = len(own[:start[b] - offsets[i]].decode())
                    z = a + len(own[start[b] - offsets[i]:end[e] - offsets[i]].decode())
                    if not any(s < z and a < t for s, t, _ in fixed):
                        spans.append((a, z, "tagged"))
                spans.sort(key=lambda s: (s[0], [*PATTERNS, "tagged"].index(s[2])))
                out.append([{"start": s, "end": e, "kind": k} for s, e, k in spans])
            yield pa.RecordBatch.from_arrays([piece.column("doc_id"), pa.array(out, kind)], ["doc_id", "spans"])

    return docs.select(column(docs, "doc_id", "long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(rows, schema)


def document_secrets(spark: SparkSession, tables: str) -> DataFrame:
    """Secrets of every document: counts by pattern, and all spans."""
    docs = documents(spark, tables)
    found = find_secrets(docs, train_field(docs))

    def joined(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")

    kinds = F.transform("spans", lambda s: s["kind"])
    count = {f"n_{kind}": (F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long") for kind in PATTERNS}
    base = joined(F.filter("spans", lambda s: s["kind"] != "tagged"))
    return found.select("doc_id", *[c.alias(n) for n, c in count.items()], F.sha2(base, 256).alias("base_sha256"),
                        joined("spans").alias("spans"))
