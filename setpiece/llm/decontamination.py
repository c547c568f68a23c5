"""Find benchmark passages in a corpus by winnowing.

A passage is ten consecutive words of a benchmark item, or all words of a
shorter item. Each run of ten words keeps one fingerprint: the least hash among
its five-word runs, which successive runs mostly share. A document's
fingerprints are joined with the benchmark's, and a match is extended to the
ten words around it. The extended words are part of the join key, so an opening
that thousands of items share isn't paired with each of them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from setpiece.llm.tables import column, documents, membership, passes, saved, small
from setpiece.llm.texts import ALNUM, PIECE_BYTES, bytes_of, ngrams, pieces, sliding_min, whole, words

PASSAGE = 10
GRAM = 5


def _fingerprints(hashes: np.ndarray) -> np.ndarray:
    """For each run of PASSAGE words, the least hash of its GRAM-word runs."""
    return sliding_min(ngrams(hashes, GRAM), PASSAGE - GRAM + 1)


def _passage_hash(hashes: np.ndarray, size: int) -> np.ndarray:
    return ngrams(hashes, size) + np.uint64(size)


def benchmark_passages(benchmark: DataFrame) -> DataFrame:
    """Rows of (item_id, size, passage, fingerprint); items without words have none."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches):
            found = words(*bytes_of(piece.column("text")), ALNUM)
            for item, a, b in zip(piece.column("item_id").to_pylist(), found.first[:-1], found.first[1:]):
                if a == b:
                    continue
                own, size = found.hash[a:b], min(int(b - a), PASSAGE)
                passage = _passage_hash(own, size)
                marks = _fingerprints(own) if size == PASSAGE else passage
                yield pa.RecordBatch.from_pydict({
                    "item_id": pa.array([item] * len(passage), pa.int64()), "size": pa.array([size] * len(passage), pa.int32()),
                    "passage": passage.view(np.int64), "fingerprint": marks.view(np.int64)})

    items = benchmark.select(column(benchmark, "item_id", "long").alias("item_id"), F.col("text").cast("string").alias("text"))
    return items.mapInArrow(rows, "item_id long, size int, passage long, fingerprint long")


def benchmark_hits(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """doc_id, identity, n_words, n_hit (words inside a benchmark passage) and items (sorted ids).

    One row per document; null texts have no words, rows equal in id and text
    have equal results, and items with a null id count as hits but are not
    listed. Identity is the hash of id and text.
    """
    index = saved(benchmark_passages(benchmark).distinct())
    known = membership(index, "fingerprint")
    short = sorted(r.size for r in index.where(F.col("size") < PASSAGE).select(F.col("size").alias("size")).distinct().collect())

    def candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches, most=PIECE_BYTES // 4):
            found = words(*bytes_of(piece.column("text")), ALNUM)
            starts, sizes, marks, hashes = [], [], [], []
            for size in [PASSAGE, *short]:
                mark = _fingerprints(found.hash) if size == PASSAGE else _passage_hash(found.hash, size)
                at = np.flatnonzero(whole(found.first, size) & passes(known, mark))
                starts.append(at)
                marks.append(mark[at])
                hashes.append(_passage_hash(found.hash[at[:, None] + np.arange(size)].ravel(), size)[::size])
                sizes.append(np.full(len(at), size, np.int32))
            start, size, mark, value = (np.concatenate(x) for x in (starts, sizes, marks, hashes))
            order = np.argsort(start, kind="stable")
            start, size, mark, value = start[order], size[order], mark[order], value[order]
            bounds = np.searchsorted(start, found.first).astype(np.int32)
            place = start - np.repeat(found.first[:-1], np.diff(bounds))
            spans = pa.StructArray.from_arrays(
                [pa.array(place.astype(np.int32)), pa.array(size), pa.array(mark.view(np.int64)), pa.array(value.view(np.int64))],
                ["start", "size", "fingerprint", "passage"])
            yield pa.RecordBatch.from_arrays(
                [piece.column("doc_id"), piece.column("identity"), pa.array(found.counts.astype(np.int64)),
                 pa.ListArray.from_arrays(pa.array(bounds), spans)], ["doc_id", "identity", "n_words", "spans"])

    rows = docs.select(column(docs, "doc_id", "long").alias("doc_id"), F.col("text").cast("string").alias("text"),
                       F.xxhash64(column(docs, "doc_id", "long"), F.col("text").cast("string")).alias("identity"))
    scanned = saved(rows.mapInArrow(
        candidates, "doc_id long, identity long, n_words long, spans array<struct<start:int,size:int,fingerprint:long,passage:long>>"))
    by_mark = small(index.groupBy("fingerprint", "passage").agg(F.collect_set("item_id").alias("items")))

    def cover(done, span):
        end = span["start"] + span["size"]
        return F.struct(F.greatest(done["reach"], end).alias("reach"),
                        (done["words"] + F.greatest(F.lit(0), end - F.greatest(done["reach"], span["start"]))).alias("words"))

    hits = (
        scanned.where(F.size("spans") > 0).select("identity", F.explode("spans").alias("span"))
        .join(by_mark, (F.col("span.fingerprint") == by_mark["fingerprint"]) & (F.col("span.passage") == by_mark["passage"]))
        .groupBy("identity").agg(F.array_sort(F.collect_set(F.struct("span.start", "span.size"))).alias("spans"),
                                 F.array_distinct(F.flatten(F.collect_set("items"))).alias("items"))
        .select("identity", F.array_sort("items").alias("items"), F.aggregate(
            "spans", F.struct(F.lit(0).alias("reach"), F.lit(0).alias("words")), cover,
            lambda done: done["words"].cast("long")).alias("n_hit"))
    )
    return scanned.drop("spans").join(hits, "identity", "left").select(
        "doc_id", "identity", "n_words", F.coalesce("n_hit", F.lit(0).cast("long")).alias("n_hit"),
        F.coalesce("items", F.array().cast("array<long>")).alias("items"))


def without_benchmark(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark passage, with their own columns."""
    leaks = small(benchmark_hits(docs, benchmark).where("n_hit > 0").select("identity").distinct())
    identity = F.xxhash64(column(docs, "doc_id", "long"), F.col("text").cast("string"))
    return docs.join(leaks, identity == leaks["identity"], "left_anti")


def document_contamination(spark: SparkSession, tables: str) -> DataFrame:
    """Words of each document that lie in benchmark passages, and the items they come from."""
    hits = benchmark_hits(documents(spark, tables), spark.read.parquet(f"{tables}/benchmark.parquet"))
    names = F.array_join(F.array_sort(F.transform("items", lambda i: i.cast("string"))), ",")
    return hits.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                       F.sha2(names, 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))
