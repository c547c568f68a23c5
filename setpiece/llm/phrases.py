"""Find phrases whose words stand together more often than their parts let expect.

Phrases of up to four words are counted over the whole corpus, size by size:
one can only be frequent if the two phrases that it extends are. The counts
are then laid out twice, in the order of their words and in the order of
their words reversed. In the first order each phrase follows those that it
begins with, in the second those that it ends with, so one pass along each
stream meets the counts of all its parts, and of what it extends.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from setpiece.llm.tables import column, documents, membership, passes, saved, small
from setpiece.llm.texts import LOWER, Words, bytes_of, joined, ngrams, pieces, whole, words

LONGEST = 4
LEAST = 30
ABSORBED = 80
"""A phrase is dropped if a longer one has at least this share of its occurrences, in percent."""
TOP = 2000
SCALE = 2_000_000
ROWS_PER_TASK = 200_000
PIECE_BYTES = 1 << 18

_BREAK = np.zeros(256, bool)
_BREAK[[*b".,;:!?", *range(0x0A, 0x0E)]] = True
_WORD = ~_BREAK
_WORD[[0x20, 0x09]] = False


def _codes(hashes: np.ndarray, salt: np.ndarray, size: int) -> np.ndarray:
    return ngrams(hashes, size) ^ salt[:max(0, len(hashes) - size + 1)]


def _found(piece: pa.RecordBatch) -> tuple[np.ndarray, Words, np.ndarray, np.ndarray]:
    """Raw bytes, words, and each word's part (between breaks) and language salt."""
    raw, offsets = bytes_of(piece.column("text"))
    found = words(raw, offsets, _WORD)
    part = np.cumsum(_BREAK[raw], dtype=np.int32)[found.start]
    return raw, found, part, piece.column("salt").to_numpy().view(np.uint64)[found.text]


def _places(found: Words, part: np.ndarray, size: int) -> np.ndarray:
    """Whether `size` words from each word on lie in one part of one text."""
    inside = whole(found.first, size)
    return inside & (part[:len(inside)] == part[size - 1:])


def _texts(docs: DataFrame) -> DataFrame:
    lang = F.coalesce(column(docs, "lang", "string"), F.lit("und"))
    return docs.select(lang.alias("lang"), F.xxhash64(lang).alias("salt"), F.col("text").cast("string").alias("text"))


def frequent_codes(docs: DataFrame, size: int, shorter: np.ndarray, least: int) -> np.ndarray:
    """Marks of the codes of all phrases of `size` words that may occur `least` times.

    Phrases that begin or end with a phrase one word shorter whose code is
    not in `shorter` cannot, and are not counted.
    """

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches, most=PIECE_BYTES):
            _, found, part, salt = _found(piece)
            known = passes(shorter, _codes(found.hash, salt, size - 1))
            inside = _places(found, part, size)
            inside &= known[:len(inside)] & known[1:len(inside) + 1]
            code, count = np.unique(_codes(found.hash, salt, size)[inside], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(code.view(np.int64)), pa.array(count)], ["code", "a"])

    counted = _texts(docs).mapInArrow(rows, "code long, a long").groupBy("code").agg(F.sum("a").alias("a"))
    return membership(counted.where(F.col("a") >= least), "code")


def phrase_counts(docs: DataFrame, marks: dict[int, np.ndarray | None]) -> DataFrame:
    """lang, phrase (words joined by a space), size, code and a (occurrences) of phrases by their number of words.

    For each size only phrases whose code is marked are counted; None marks all.
    """

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches, most=PIECE_BYTES):
            raw, found, part, salt = _found(piece)
            for size, marked in marks.items():
                code, inside = _codes(found.hash, salt, size), _places(found, part, size)
                at = np.flatnonzero(inside if marked is None else inside & passes(marked, code))
                code, first, count = np.unique(code[at], return_index=True, return_counts=True)
                at = at[first]
                word = (at[:, None] + np.arange(size)).ravel()
                phrase = joined(LOWER[raw], found.start[word], found.end[word], np.repeat(np.arange(len(at)), size), len(at))
                yield pa.RecordBatch.from_arrays(
                    [piece.column("lang").take(pa.array(found.text[at])), phrase, pa.array(np.full(len(at), size, np.int32)),
                     pa.array(code.view(np.int64)), pa.array(count)], ["lang", "phrase", "size", "code", "a"])

    return (_texts(docs).mapInArrow(rows, "lang string, phrase string, size int, code long, a long")
            .groupBy("lang", "phrase").agg(F.first("size").alias("size"), F.first("code").alias("code"), F.sum("a").alias("a")))


def _stream(counts: DataFrame, ordered: Column, rows_per_task: int) -> DataFrame:
    """Each phrase with `parts`: the counts of its first 1, 2, ... words, in the given order of its words.

    The stream is cut before every phrase that a hash picks, about every
    `rows_per_task` rows. A phrase whose extensions lie on both sides of a cut
    is carried over it, so each task meets all it needs.
    """
    rows = counts.withColumn("key", F.concat(F.hex("lang"), F.lit(" "), F.array_join(ordered, " "), F.lit(" ")))
    picked = rows.where(F.pmod(F.xxhash64("key"), F.lit(rows_per_task)) == 0).select("key")
    cuts = sorted(r.key for r in picked.toLocalIterator())

    @F.arrow_udf("struct<first:int,last:int>")
    def tasks(keys: pa.Array) -> pa.Array:
        keys = keys.to_pylist()
        return pa.StructArray.from_arrays(
            [pa.array([bisect_right(cuts, k) for k in keys], pa.int32()),
             # All extensions of a phrase come before it with its last space made greater by one.
             pa.array([bisect_left(cuts, f"{k[:-1]}!") for k in keys], pa.int32())], ["first", "last"])

    rows = rows.withColumn("tasks", tasks("key")).withColumn("task", F.explode(F.sequence("tasks.first", "tasks.last")))
    so_far = Window.partitionBy("task").orderBy("key").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    parts = F.array(*[F.last(F.when(F.col("size") == k, F.col("a")), ignorenulls=True).over(so_far) for k in range(1, LONGEST)])
    return (rows.withColumn("parts", parts).where(F.col("task") == F.col("tasks.first"))
            .select("lang", "phrase", "size", "a", "parts"))


def frequent_phrases(docs: DataFrame, least: int = LEAST) -> tuple[DataFrame, DataFrame]:
    """(lang, phrase, size, a) of phrases of 1 to LONGEST words that occur `least` times, and (lang, n) with all words.

    Longer phrases are first counted by a short code; only those whose code
    is frequent enough are then counted by their words.
    """
    single = saved(phrase_counts(docs, {1: None}))
    marks = {1: membership(single.where(F.col("a") >= least), "code")}
    for size in range(2, LONGEST + 1):
        marks[size] = frequent_codes(docs, size, marks[size - 1], least)
    longer = phrase_counts(docs, {size: marks[size] for size in range(2, LONGEST + 1)})
    counts = single.union(longer).where(F.col("a") >= least).select("lang", "phrase", "size", "a")
    return saved(counts), single.groupBy("lang").agg(F.sum("a").alias("n"))


def collocations(docs: DataFrame, least: int = LEAST, rows_per_task: int = ROWS_PER_TASK) -> DataFrame:
    """lang, phrase, a, l, r, n and score of phrases of 2 to LONGEST words that are more than part of a longer one.

    a, l and r are the occurrences of the phrase and of the two parts it is
    cut into, at the cut with the least score 2000000 * a / (l + r). Counts
    are per language, null being `und`. Null and empty texts have no words.
    """
    counts, totals = frequent_phrases(docs, least)
    order = F.split("phrase", " ")
    starts = _stream(counts, order, rows_per_task).where("size > 1").withColumnRenamed("parts", "starts")
    ends = _stream(counts, F.reverse(order), rows_per_task).where("size > 1").select("lang", "phrase", F.col("parts").alias("ends"))
    both = saved(starts.hint("merge").join(ends, ["lang", "phrase"]))

    exact = lambda c: c.cast("decimal(20,0)")
    size = F.col("size")
    longer = both.where("size > 2")
    absorbed = None
    for parts, kept in (("starts", F.slice(order, F.lit(1), size - 1)), ("ends", F.slice(order, F.lit(2), size - 1))):
        rows = longer.where(exact(F.col("a")) * 100 >= exact(F.get(parts, size - 2)) * ABSORBED).select("lang", F.array_join(kept, " ").alias("phrase"))
        absorbed = rows if absorbed is None else absorbed.union(rows)

    def cut(k: Column) -> Column:
        left, right = F.get("starts", k - 1), F.get("ends", size - k - 1)
        score = F.call_function("div", exact(F.col("a")) * SCALE, exact(left) + exact(right))
        return F.struct(score.alias("score"), k.alias("k"), left.alias("l"), right.alias("r"))

    scored = both.withColumn("cut", F.array_min(F.transform(F.sequence(F.lit(1), size - 1), cut)))
    return (scored.join(absorbed.hint("merge"), ["lang", "phrase"], "left_anti").join(small(totals), "lang")
            .select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score"))


def top_collocations(docs: DataFrame, top: int = TOP) -> DataFrame:
    """The first `top` collocations of each language by score, then occurrences, then phrase, with their rank."""
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), F.asc("phrase"))
    return (collocations(docs).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
            .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score"))


def document_phrases(spark: SparkSession, tables: str) -> DataFrame:
    """Collocations of all documents, by language."""
    return top_collocations(documents(spark, tables))
