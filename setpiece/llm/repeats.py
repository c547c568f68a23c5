"""Remove long passages that occurred before, exactly and to the byte.

A repeated string of SPAN bytes is a window. Windows are sent to tasks by an
anchor, the least hash among their GRAM-byte strings, so equal windows meet.
Neighbouring windows with the same anchor travel together as one run.

1. Anchors are counted. Windows of anchors that occur once are new.
2. Of runs that are equal as a whole, all but the first are repeats.
3. Where different runs share an anchor, their windows are compared through a
   logarithmic family of suffix arrays: each new batch of runs is sorted,
   merge-scanned against the levels so far, and merged with levels of its size.
4. Runs of an anchor with more of them than a task should hold are dealt to
   many tasks. Each compares its share this way, and the windows new to it are
   then compared by hash with those of the other tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from setpiece.llm.tables import column, documents, membership, passes, saved, small
from setpiece.llm.texts import bytes_of, mix, pieces

SPAN = 100
GRAM = 32
RUNS_PER_TASK = 10_000
_PLACE = np.uint64((1 << 24) - 1)
_BYTES = np.random.default_rng(3).integers(1, 2**63, 256, dtype=np.uint64)
_FILTER_BITS = 1 << 27


def _grams(raw: np.ndarray) -> np.ndarray:
    """Hashes of all GRAM-byte strings."""
    hashes, reach, factor = _BYTES[raw], 1, np.array([0x9E3779B97F4A7C15], np.uint64)
    while reach < GRAM:
        hashes = hashes[:-reach] * factor + hashes[reach:] if len(hashes) > reach else hashes[:0]
        reach, factor = reach * 2, factor * factor
    return mix(hashes)


def _anchored_runs(raw: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all GRAM-byte strings; anchor, first window and windows of every run with one anchor."""
    hashes = _grams(raw)
    least = (hashes & ~_PLACE) | (np.arange(len(hashes), dtype=np.uint64) & _PLACE)
    width, reach = SPAN - GRAM + 1, 1
    while reach * 2 <= width:
        least = np.minimum(least[:-reach], least[reach:]) if len(least) > reach else least[:0]
        reach *= 2
    if width > reach:
        least = np.minimum(least[:reach - width], least[width - reach:]) if len(least) > width - reach else least[:0]
    inside = np.zeros(len(least), bool)
    for a, b in zip(offsets[:-1], offsets[1:]):
        inside[a:max(a, b - SPAN + 1)] = True
    fresh = inside.copy()
    fresh[1:] &= (least[1:] != least[:-1]) | ~inside[:-1]
    fresh[offsets[:-1][np.diff(offsets) >= SPAN]] = True
    first = np.flatnonzero(fresh)
    after = np.append(first[1:], len(least))
    ends = np.minimum(after, offsets[np.searchsorted(offsets, first, side="right")] - SPAN + 1)
    place = first + ((least[first] - first.astype(np.uint64)) & _PLACE).astype(np.int64)
    return hashes, place, first, ends - first


def _identified(docs: DataFrame, text: str) -> DataFrame:
    body = F.col(text).cast("string")
    return docs.select(column(docs, "doc_id", "long").alias("doc_id"), body.alias("text"), _identity(docs, text).alias("identity"))


def _identity(docs: DataFrame, text: str) -> Column:
    return F.xxhash64(column(docs, "doc_id", "long"), F.col(text).cast("string"))


def _repeated_anchors(rows: DataFrame) -> DataFrame:
    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches):
            hashes, place, _, _ = _anchored_runs(*bytes_of(piece.column("text")))
            yield pa.RecordBatch.from_arrays([pa.array(hashes[place].view(np.int64))], ["anchor"])

    return rows.select("text").mapInArrow(anchors, "anchor long").groupBy("anchor").count().where("count > 1")


def _contents(hashes: np.ndarray, place: np.ndarray, first: np.ndarray, many: np.ndarray) -> np.ndarray:
    """Hash of each run's bytes and its anchor's place in them, from the hashes of the strings that cover it."""
    last = many + SPAN - 1 - GRAM
    out = mix((place - first + (many << 10)).astype(np.uint64))
    for step in range(0, 2 * SPAN, GRAM):
        out = mix(out + hashes[first + np.minimum(step, last)])
    return out


def _runs(rows: DataFrame, marks: np.ndarray, chosen: np.ndarray | None = None) -> DataFrame:
    """Runs whose anchor is marked; with `chosen`, only the chosen ones, and their bytes."""

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches):
            raw, offsets = bytes_of(piece.column("text"))
            hashes, place, first, many = _anchored_runs(raw, offsets)
            known = passes(marks, hashes[place])
            place, first, many = place[known], first[known], many[known]
            content = _contents(hashes, place, first, many)
            text = np.searchsorted(offsets, first, side="right") - 1
            identity = piece.column("identity").to_numpy()[text]
            columns = {"doc": piece.column("doc").to_numpy()[text], "identity": identity,
                       "start": (first - offsets[text]).astype(np.int32), "windows": many.astype(np.int32),
                       "anchor": hashes[place].view(np.int64), "content": content.view(np.int64)}
            if chosen is not None:
                kept = passes(chosen, columns["content"] ^ identity)
                columns, first, size = {n: c[kept] for n, c in columns.items()}, first[kept], many[kept] + SPAN - 1
                begin = np.concatenate([[0], np.cumsum(size)])
                taken = raw[np.arange(begin[-1]) + np.repeat(first - begin[:-1], size)]
                columns["run"] = pa.Array.from_buffers(
                    pa.binary(), len(first), [None, pa.py_buffer(begin.astype(np.int32)), pa.py_buffer(taken)])
            yield pa.RecordBatch.from_pydict(columns)

    schema = "doc long, identity long, start int, windows int, anchor long, content long"
    return rows.mapInArrow(runs, schema if chosen is None else f"{schema}, run binary")


class SuffixLevels:
    """Sorted windows of all batches so far, in levels that double in size."""

    def __init__(self) -> None:
        self.levels: list[np.ndarray] = []

    def add(self, windows: np.ndarray) -> np.ndarray:
        """File a batch of windows in text order; which of them occurred before, in it or an earlier batch."""
        order = np.argsort(windows, kind="stable")
        level = windows[order]
        seen = np.zeros(len(windows), bool)
        again = np.zeros(len(windows), bool)
        again[1:] = level[1:] == level[:-1]
        seen[order] = again
        level = level[~again]
        for known in self.levels:
            place = np.minimum(np.searchsorted(known, windows), len(known) - 1)
            seen |= known[place] == windows
        while self.levels and len(self.levels[-1]) <= 2 * len(level):
            level = np.unique(np.concatenate([self.levels.pop(), level]))
        if len(level):
            self.levels.append(level)
        return seen


def _compare(batches: Iterator[pa.RecordBatch], dealt: bool = False) -> Iterator[pa.RecordBatch]:
    """Repeated windows among different runs, which come in text order.

    Of runs dealt to many tasks also the new windows, which alone have a hash in `window`.
    """
    index = SuffixLevels()
    for batch in batches:
        if not batch.num_rows:
            continue
        raw, offsets = bytes_of(batch.column("run"))
        many = np.diff(offsets) - SPAN + 1
        owner = np.repeat(np.arange(batch.num_rows), many)
        within = np.arange(len(owner)) - np.repeat(np.cumsum(many) - many, many)
        windows = np.ascontiguousarray(np.lib.stride_tricks.sliding_window_view(raw, SPAN)[offsets[owner] + within])
        # Numpy ignores zero bytes at the end of a fixed string, so each ends with a one.
        marked = np.concatenate([windows, np.ones((len(windows), 1), np.uint8)], 1).view(f"S{SPAN + 1}").ravel()
        again = index.add(marked)
        hit = np.flatnonzero(again | dealt)
        row = pa.array(owner[hit])
        start = batch.column("start").to_numpy()[owner[hit]] + within[hit]
        columns = {"identity": batch.column("identity").take(row), "start": pa.array(start.astype(np.int32)),
                   "windows": pa.array(np.ones(len(hit), np.int32))}
        if dealt:
            first = offsets[owner] + within
            content = _contents(_grams(raw), first, first, np.ones_like(first))
            columns |= {"doc": batch.column("doc").take(row), "anchor": batch.column("anchor").take(row),
                        "window": pa.array(content.view(np.int64), mask=again)}
        yield pa.RecordBatch.from_pydict(columns)


def _compare_dealt(runs: DataFrame, tasks: int) -> DataFrame:
    """Repeated windows among runs that are dealt to tasks whatever their anchor.

    A task passes on each window once, so even one that all runs share meets
    itself only as often as there are tasks.
    """
    found = saved(runs.repartition(tasks, "identity", "start").sortWithinPartitions("doc", "identity", "start")
                  .mapInArrow(lambda batches: _compare(batches, True),
                              "identity long, start int, windows int, doc long, anchor long, window long"))
    place = F.struct("doc", "identity", "start")
    across = (found.where("window is not null").withColumn("least", F.min(place).over(Window.partitionBy("anchor", "window")))
              .where(place > F.col("least")))
    return found.where("window is null").select("identity", "start", "windows").union(across.select("identity", "start", "windows"))


def repeated_windows(docs: DataFrame, text: str = "text") -> DataFrame:
    """(identity, start, windows): stretches of window starts that occurred before.

    Earlier is a smaller doc_id, null last, or an earlier start in the same
    text. Rows equal in id and text count as one document.
    """
    rows = _identified(docs, text).withColumn("doc", F.coalesce("doc_id", F.lit(2**63 - 1)))
    marks = membership(_repeated_anchors(rows), "anchor", _FILTER_BITS)
    runs = saved(_runs(rows, marks))
    firsts = saved(runs.groupBy("content").agg(F.min(F.struct("doc", "identity", "start")).alias("least"),
                                               F.first("anchor").alias("anchor")))
    later = (runs.select("content", "doc", "identity", "start", "windows").join(firsts.select("content", "least"), "content")
             .where(F.struct("doc", "identity", "start") > F.col("least")).select("identity", "start", "windows"))
    mixed = firsts.groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1").select("anchor")
    chosen = saved(firsts.join(mixed, "anchor").select("content", "least.identity", "least.start"))
    picked = membership(chosen.select(F.col("content").bitwiseXOR(F.col("identity")).alias("mark")), "mark", _FILTER_BITS)
    unclear = saved(_runs(rows, marks, picked).join(chosen, ["content", "identity", "start"])
                    .dropDuplicates(["content"]).select("anchor", "doc", "identity", "start", "run"))
    tasks = 1 + unclear.count() // RUNS_PER_TASK
    crowded = small(unclear.groupBy("anchor").count().where(F.col("count") > RUNS_PER_TASK).select("anchor"))
    compared = (unclear.join(crowded, "anchor", "left_anti").repartition(tasks, "anchor").sortWithinPartitions("doc", "identity", "start")
                .select("identity", "start", "run").mapInArrow(_compare, "identity long, start int, windows int"))
    if not crowded.isEmpty():
        compared = compared.union(_compare_dealt(unclear.join(crowded, "anchor", "left_semi"), tasks))
    return later.union(compared)


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each text without the bytes that repeated windows cover."""
    for piece in pieces(batches):
        kept, removed, spans = [], [], []
        texts = piece.column("text").cast(pa.binary())
        for body, found in zip(texts, piece.column("found")):
            body, stretches = body.as_py() or b"", found.as_py() or []
            parts, at, n = [], 0, 0
            for one in stretches:
                end = one["start"] + one["windows"] + SPAN - 1
                if one["start"] > at or not n:
                    parts.append(body[at:one["start"]])
                    n += 1
                at = max(at, end)
            parts.append(body[at:])
            kept.append(b"".join(parts))
            removed.append(len(body) - len(kept[-1]))
            spans.append(n)
        yield pa.RecordBatch.from_arrays(
            [piece.column("doc_id"), pa.array(kept, pa.binary()), pa.array(removed, pa.int64()), pa.array(spans, pa.int64())],
            ["doc_id", "kept", "n_removed", "n_spans"])


def remove_repeats(docs: DataFrame, text: str = "text") -> DataFrame:
    """doc_id, kept (remaining bytes), n_removed and n_spans of every document.

    Every byte inside a SPAN-byte string that occurred before goes. What
    remains may cut a character, so it is binary. Null texts are empty.
    """
    found = repeated_windows(docs, text).groupBy("identity").agg(F.array_sort(F.collect_list(F.struct("start", "windows"))).alias("found"))
    return (_identified(docs, text).join(found, "identity", "left").select("doc_id", "text", "found")
            .mapInArrow(_cut, "doc_id long, kept binary, n_removed long, n_spans long"))


def document_repeats(spark: SparkSession, tables: str) -> DataFrame:
    """Bytes of every document that occurred before, and a digest of the rest."""
    return remove_repeats(documents(spark, tables)).select(
        "doc_id", (F.octet_length("kept") + F.col("n_removed")).cast("long").alias("n_bytes"), "n_removed", "n_spans",
        F.sha2("kept", 256).alias("kept_sha256"))
