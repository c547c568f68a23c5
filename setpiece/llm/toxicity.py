"""Score texts for toxicity with averaged subword embeddings and a linear softmax.

A word is the bag of its character n-grams and itself, so a misspelling
shares most vectors with the word it hides. A text is the mean over all its
words' features; embeddings and softmax are trained together.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from setpiece.llm.tables import column, documents, small
from setpiece.llm.texts import ALNUM, LOWER, bytes_of, mix, ngrams, pieces, words

BUCKETS = 1 << 17
GRAMS = (3, 5, 7)
"""Lengths in bytes, with a mark at each end of the word."""
DIMENSIONS = 8
TRAIN_ROWS = 1500
"""Toxic documents used for training, at most; of the others, up to three times as many."""
EPOCHS = 8
SCALE = 30.0
DECAY = 1e-4
THRESHOLD = 0.7
PIECE_BYTES = 1 << 20
"""Text handled at a time; its arrays take some forty times as much memory."""


def word_features(raw: np.ndarray, start: np.ndarray, end: np.ndarray, value: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of all features of the given words, and each word's first feature with the total last."""
    size = end - start + 2
    begin = np.concatenate([[0], np.cumsum(size)])
    owner = np.repeat(np.arange(len(start)), size)
    place = np.arange(begin[-1]) - begin[owner]
    letters = np.where(place == 0, ord("<"), ord(">")).astype(np.uint8)
    inner = (place > 0) & (place < size[owner] - 1)
    letters[inner] = LOWER[raw[start[owner[inner]] + place[inner] - 1]]
    owners, features = [np.arange(len(start))], [value]
    for n in GRAMS:
        inside = np.flatnonzero(place <= size[owner] - n)
        features.append(ngrams(letters.astype(np.uint64), n)[inside] + np.uint64(n))
        owners.append(owner[inside])
    owner = np.concatenate(owners)
    order = np.argsort(owner, kind="stable")
    bucket = (mix(np.concatenate(features)[order]) % np.uint64(BUCKETS)).astype(np.int32)
    return bucket, np.concatenate([[0], np.cumsum(np.bincount(owner, minlength=len(start)))])


@dataclass
class Scorer:
    """The trained model: what each bucket adds to the log odds, and the constant."""

    weight: np.ndarray
    bias: float

    def score(self, texts: pa.Array) -> np.ndarray:
        """Probability that each text is toxic."""
        raw, offsets = bytes_of(texts)
        found = words(raw, offsets, ALNUM)
        _, index, of = np.unique(found.hash, return_index=True, return_inverse=True)
        bucket, first = word_features(raw, found.start[index], found.end[index], found.hash[index])
        total = np.concatenate([[0.0], np.cumsum(self.weight[bucket].astype(np.float64))])
        sums = np.concatenate([[0.0], np.cumsum((total[first[1:]] - total[first[:-1]])[of])])
        counts = np.concatenate([[0], np.cumsum(np.diff(first)[of])])
        many = np.maximum(1, counts[found.first[1:]] - counts[found.first[:-1]])
        odds = self.bias + (sums[found.first[1:]] - sums[found.first[:-1]]) / many
        return 1 / (1 + np.exp(-np.clip(odds, -40, 40)))


def _bags(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each labelled text as its buckets and their shares of all its features."""
    for piece in pieces(batches, most=PIECE_BYTES):
        raw, offsets = bytes_of(piece.column("text"))
        found = words(raw, offsets, ALNUM)
        bags = []
        for a, b in zip(found.first[:-1], found.first[1:]):
            bucket, _ = word_features(raw, found.start[a:b], found.end[a:b], found.hash[a:b])
            own, count = np.unique(bucket, return_counts=True)
            bags.append((own, (count / max(1, len(bucket))).astype(np.float32)))
        yield pa.RecordBatch.from_pydict({
            "toxic": piece.column("toxic"), "bucket": pa.array([x for x, _ in bags], pa.list_(pa.int32())),
            "share": pa.array([x for _, x in bags], pa.list_(pa.float32()))})


def training_sample(labels: DataFrame, rows: int = TRAIN_ROWS) -> DataFrame:
    """Up to `rows` toxic doc_ids and three times as many others, with their label.

    Held-out ids and ids with two different labels are left out. The choice
    goes by a hash of the id, so reruns agree.
    """
    known = labels.where(~held_out(F.col("doc_id"))).groupBy("doc_id").agg(
        F.min("toxic").alias("toxic"), F.max("toxic").alias("other")).where("toxic = other").drop("other")
    order = F.xxhash64("doc_id")
    return known.where("toxic = 1").orderBy(order).limit(rows).union(
        known.where("toxic = 0").orderBy(order).limit(3 * rows)).withColumn("toxic", F.col("toxic").cast("int"))


def train(chosen: DataFrame) -> Scorer:
    """A scorer learned from (text, toxic) rows, which must be few enough for one machine.

    If all rows have one label, every text scores 1 or 0 alike; without rows, 0.
    """
    parts = chosen.repartition(16).mapInArrow(_bags, "toxic int, bucket array<int>, share array<float>").toArrow().to_batches()
    toxic = np.concatenate([np.zeros(0, np.int32), *[p.column("toxic").to_numpy() for p in parts]])
    if len(set(toxic)) < 2:
        return Scorer(np.zeros(BUCKETS, np.float32), 40.0 if toxic.any() else -40.0)
    first = np.concatenate([[0], *[p.column("bucket").value_lengths().to_numpy() for p in parts]]).cumsum()
    bucket, share, end = np.empty(first[-1], np.int32), np.empty(first[-1], np.float32), first[-1]
    while parts:  # each part is freed once copied, so that the features are never held twice
        part = parts.pop()
        begin = end - len(part.column("bucket").flatten())
        bucket[begin:end], share[begin:end] = part.column("bucket").flatten(), part.column("share").flatten()
        end = begin
    del part
    share *= SCALE
    return _fit(toxic, bucket, share, first)


def _fit(toxic: np.ndarray, bucket: np.ndarray, share: np.ndarray, first: np.ndarray) -> Scorer:
    """Embeddings and softmax trained together by AdaGrad over small batches."""
    random = np.random.default_rng(5)
    vectors = random.normal(0, 0.1, (BUCKETS, DIMENSIONS)).astype(np.float32)
    soft = random.normal(0, 0.3, (DIMENSIONS, 2)).astype(np.float32)
    bias = np.zeros(2, np.float32)
    seen, seen_soft, seen_bias = np.full(BUCKETS, 1e-6, np.float32), np.full_like(soft, 1e-6), np.full_like(bias, 1e-6)
    truth = np.eye(2, dtype=np.float32)[toxic]
    for epoch in range(EPOCHS):
        rate = 0.1 * (1 - epoch / EPOCHS)
        for batch in np.array_split(random.permutation(len(toxic)), -(-len(toxic) // 32)):
            places = np.concatenate([np.arange(first[i], first[i + 1]) for i in batch])
            row = np.repeat(np.arange(len(batch)), first[batch + 1] - first[batch])
            used, of = np.unique(bucket[places], return_inverse=True)
            shares = np.zeros((len(batch), len(used)), np.float32)
            shares[row, of] = share[places]
            mean = shares @ vectors[used]
            odds = mean @ soft + bias
            chance = np.exp(odds - odds.max(1, keepdims=True))
            error = (chance / chance.sum(1, keepdims=True) - truth[batch]) / len(batch)
            step = shares.T @ (error @ soft.T) + DECAY * vectors[used]
            step_soft, step_bias = mean.T @ error, error.sum(0)
            seen[used] += (step ** 2).mean(1)
            seen_soft += step_soft ** 2
            seen_bias += step_bias ** 2
            vectors[used] -= rate * step / np.sqrt(seen[used])[:, None]
            soft -= rate * step_soft / np.sqrt(seen_soft)
            bias -= rate * step_bias / np.sqrt(seen_bias)
    return Scorer((vectors @ (soft[:, 1] - soft[:, 0]) * SCALE).astype(np.float32), float(bias[1] - bias[0]))


def score_texts(docs: DataFrame, scorer: Scorer) -> DataFrame:
    """doc_id and score of every row; null and empty texts get the score of no words."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches, most=PIECE_BYTES):
            yield pa.RecordBatch.from_arrays(
                [piece.column("doc_id"), pa.array(scorer.score(piece.column("text")))], ["doc_id", "score"])

    return docs.select(column(docs, "doc_id", "long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(
        rows, "doc_id long, score double")


def held_out(doc_id: Column) -> Column:
    """A third of the ids, by checksum, whose labels are never learned from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1, F.lit(False))


def scorer_for(docs: DataFrame, labels: DataFrame) -> Scorer:
    """Trained on a bounded sample of the labelled documents that are not held out."""
    sample = small(training_sample(labels))
    return train(docs.select(column(docs, "doc_id", "long").alias("doc_id"), F.col("text").cast("string").alias("text"))
                 .join(sample, "doc_id").select("text", "toxic"))


def without_toxic(docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """The documents that score below the threshold, with their own columns."""
    scorer = scorer_for(docs, labels)
    names = docs.columns

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches, most=PIECE_BYTES):
            yield piece.filter(pa.array(scorer.score(piece.column("text")) < threshold)).select(names)

    return docs.mapInArrow(rows, docs.schema)


def document_toxicity(spark: SparkSession, tables: str) -> DataFrame:
    """Toxicity score of every document by a model learned from the labelled ones."""
    docs = documents(spark, tables)
    scorer = scorer_for(docs, spark.read.parquet(f"{tables}/labels.parquet"))
    return score_texts(docs, scorer).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
