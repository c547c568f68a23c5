"""Find stretches of text that repeat a short sequence of words over and over.

A run is a stretch of at least LEAST words, and at least TIMES times its
smallest period, in which words a period apart are identical, and which no
neighbouring word extends. Every word of a run occurs TIMES times or more
within it. So words that are rarer than that within their segment belong to no
run and split it; the parts are split again by their own counts until nothing
changes. Little but real runs survives, and only that is scanned for lags.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from setpiece.llm.tables import column
from setpiece.llm.texts import VISIBLE, bytes_of, joined, mix, ngrams, pieces, words

LEAST = 24
TIMES = 3
GRAM = 8
"""Words that are first compared at once; LEAST must be at least twice as many."""


def _segments(at: np.ndarray, segment: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Successive places of one segment, numbered anew, without those in stretches shorter than LEAST."""
    fresh = np.ones(len(at), bool)
    fresh[1:] = (np.diff(at) != 1) | (np.diff(segment) != 0)
    segment = np.cumsum(fresh) - 1
    long = np.bincount(segment, minlength=1)[segment] >= LEAST
    return at[long], segment[long]


def surviving(word: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of the words that splitting leaves, and the segment of each, both ascending.

    Takes a number for each word and for its text. Segments that a pass
    leaves whole are final and take no part in the next.
    """
    at, segment = _segments(np.arange(len(word)), text)
    done = []
    while len(at):
        _, group, count = np.unique(segment * (int(word.max()) + 1) + word[at], return_inverse=True, return_counts=True)
        rare = count[group] < TIMES
        split = np.bincount(segment[rare], minlength=segment[-1] + 1)[segment] > 0
        done.append(at[~split])
        at, segment = _segments(at[split & ~rare], segment[split & ~rare])
    at = np.sort(np.concatenate([*done, np.zeros(0, np.int64)]))
    return _segments(at, text[at])


def lag_runs(value: np.ndarray, segment: np.ndarray) -> np.ndarray:
    """Start, length and period (rows of the result) of all runs within segments of 64-bit word hashes.

    A place's lag is the distance to where the next k words occur again. In a
    run whose period is at most k, that is the period, at every place whose k
    words recur within the run. So each k, doubled from GRAM on, shows the
    runs with periods from k / 2 to k as stretches of equal lag.
    """
    if not len(value):
        return np.zeros((3, 0), np.int64)
    end = np.searchsorted(segment, segment, side="right")
    longest = int(np.bincount(segment).max())
    size, gram, found = GRAM, ngrams(value, GRAM), []
    while True:
        at = np.flatnonzero(np.arange(len(gram)) + size <= end[:len(gram)])
        order = at[np.argsort(gram[at], kind="stable")]
        lag = np.zeros(len(gram), np.int64)
        same = (gram[order[1:]] == gram[order[:-1]]) & (segment[order[1:]] == segment[order[:-1]])
        lag[order[:-1][same]] = np.diff(order)[same]
        lag[(lag > size) | ((lag <= size // 2) & (size > GRAM))] = 0
        edge = np.flatnonzero(np.diff(lag, prepend=0, append=0))
        start, stop = edge[:-1], edge[1:]
        period = lag[start]
        length = stop - start + period + size - 1
        real = (period > 0) & (length >= np.maximum(LEAST, TIMES * period))
        found.append(np.stack([start[real], length[real], period[real]]))
        if longest < TIMES * (size + 1):
            return np.concatenate(found, axis=1)
        gram = mix(gram[:-size] * np.uint64(0x9E3779B97F4A7C15) + gram[size:]) if len(gram) > size else gram[:0]
        size *= 2


def find_runs(docs: DataFrame) -> DataFrame:
    """doc_id, n_words, runs (start, length, period; by start, then period) and collapsed of every text.

    Words are what stands between ASCII white space, numbered from 0.
    Collapsed is the text with its words joined by one space and without those
    that any run holds after its first period. Texts are independent, so a
    row's result does not depend on other rows; null is an empty text.
    """

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches):
            raw, offsets = bytes_of(piece.column("text"))
            found = words(raw, offsets, VISIBLE, lower=False)
            text = found.text
            at, segment = surviving(np.unique(found.hash, return_inverse=True)[1], text)
            start, length, period = lag_runs(found.hash[at], segment)
            start = at[start]
            order = np.lexsort((period, start))
            start, length, period = start[order], length[order], period[order]
            again = np.zeros(len(text) + 1, np.int64)
            np.add.at(again, start + period, 1)
            np.add.at(again, start + length, -1)
            kept = np.cumsum(again)[:-1] == 0
            bounds = np.searchsorted(start, found.first).astype(np.int32)
            spans = pa.StructArray.from_arrays(
                [pa.array(x) for x in (start - np.repeat(found.first[:-1], np.diff(bounds)), length, period)],
                ["start", "length", "period"])
            yield pa.RecordBatch.from_arrays(
                [piece.column("doc_id"), pa.array(found.counts.astype(np.int64)), pa.ListArray.from_arrays(pa.array(bounds), spans),
                 joined(raw, found.start[kept], found.end[kept], text[kept], piece.num_rows)],
                ["doc_id", "n_words", "runs", "collapsed"])

    return docs.select(column(docs, "doc_id", "long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(
        rows, "doc_id long, n_words long, runs array<struct<start:long,length:long,period:long>>, collapsed string")


def strongest(runs: Column) -> Column:
    """The run with the greatest exact length / period; ties go to the least start, then period; null without runs."""

    def better(best: Column, run: Column) -> Column:
        return F.when(best.isNull() | (run["length"] * best["period"] > best["length"] * run["period"]), run).otherwise(best)

    return F.aggregate(runs, F.lit(None).cast("struct<start:long,length:long,period:long>"), better)


def run_digests(docs: DataFrame) -> DataFrame:
    """Per document: the number of runs, the strongest one, and digests of all runs and of the collapsed text."""
    lines = F.transform("runs", lambda r: F.concat_ws(",", *[r[c].cast("string") for c in ("start", "length", "period")]))
    best = find_runs(docs).withColumn("best", strongest(F.col("runs")))
    return best.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "best.start", "best.length", "best.period",
        F.expr("best.length * 1000 div best.period").alias("exponent_milli"),
        F.sha2(F.array_join(F.transform(lines, lambda line: F.concat(line, F.lit("\n"))), ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"))
