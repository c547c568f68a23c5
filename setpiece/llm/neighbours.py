"""Approximate nearest neighbours by a forest of random-projection trees.

Each tree halves a bounded sample again and again, across the line between two
random vectors. Every vector is then filed in one leaf of each tree. A search
visits the leaves of all trees in one shared order, nearest first, and scores
all vectors it finds there exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from setpiece.llm.tables import column, saved, small

TREES = 4
DEPTH = 5
VISITS = 40
"""Leaves visited per search, of TREES * 2 ** DEPTH; sets recall."""
SAMPLE = 20_000
"""Vectors the trees are fitted on, at most; all vectors are filed."""
NEAREST = 20
BLOCK = 20_000
"""Vectors of one leaf that are scored in one task, about."""


class Forest:
    """Splitting planes of all trees, level by level."""

    def __init__(self, sample: np.ndarray, trees: int = TREES, depth: int = DEPTH):
        random = np.random.default_rng(11)
        self.depth = max(0, min(depth, int(np.log2(max(1, len(sample) / 8)))))
        self.trees = [self._grow(sample, random) for _ in range(trees)]
        self.leaves = 2 ** self.depth

    def _grow(self, sample: np.ndarray, random: np.random.Generator) -> list[tuple[np.ndarray, np.ndarray]]:
        levels, groups = [], [np.arange(len(sample))]
        for _ in range(self.depth):
            planes, middles, parts = [], [], []
            for group in groups:
                one, two = sample[random.choice(group, 2)] if len(group) else np.zeros((2, sample.shape[1]))
                plane = one - two
                plane = plane / (np.linalg.norm(plane) or 1.0)
                side = sample[group] @ plane
                middle = float(np.median(side)) if len(group) else 0.0
                planes.append(plane)
                middles.append(middle)
                parts += [group[side <= middle], group[side > middle]]
            levels.append((np.array(planes), np.array(middles)))
            groups = parts
        return levels

    def distances(self, vectors: np.ndarray) -> np.ndarray:
        """For each vector, the squared distance past the planes that part it from each leaf of each tree."""
        out = []
        for levels in self.trees:
            past = np.zeros((len(vectors), 1))
            for planes, middles in levels:
                side = vectors @ planes.T - middles
                past = np.stack([past + np.maximum(side, 0) ** 2, past + np.maximum(-side, 0) ** 2], 2).reshape(len(vectors), -1)
            out.append(past)
        return np.concatenate(out, 1)

    def own(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf of each vector in each tree."""
        past = self.distances(vectors).reshape(len(vectors), len(self.trees), self.leaves)
        return past.argmin(2) + np.arange(len(self.trees)) * self.leaves

    def visited(self, vectors: np.ndarray, visits: int) -> np.ndarray:
        """The first leaves that leave a queue shared by all trees, nearest first."""
        return np.argsort(self.distances(vectors), axis=1, kind="stable")[:, :visits]


def _matrix(lists: pa.Array) -> np.ndarray:
    return lists.flatten().to_numpy(zero_copy_only=False).reshape(len(lists), -1).astype(np.float64)


def _best(group: pa.Table) -> pa.Table:
    """The nearest members of a leaf for each search that visits it."""
    group = group.combine_chunks()
    asks = group.column("asks").to_numpy()
    names, vectors = group.column("place").to_numpy(), _matrix(group.column("vector").combine_chunks())
    found_by, found = [], []
    members, values = names[~asks], vectors[~asks]
    for at in range(0, int(asks.sum()), 1024):
        scores = vectors[asks][at:at + 1024] @ values.T
        many = min(NEAREST + 1, len(members))
        top = np.argpartition(-scores, many - 1, axis=1)[:, :many] if many else np.zeros((len(scores), 0), int)
        found_by += names[asks][at:at + 1024].tolist()
        found += [[{"score": s, "place": p} for s, p in zip(row[t].tolist(), members[t].tolist())] for row, t in zip(scores, top)]
    return pa.table({"place": pa.array(found_by, pa.int64()), "found": pa.array(
        found, pa.list_(pa.struct([("score", pa.float64()), ("place", pa.int64())])))})


def nearest_neighbours(vectors: DataFrame, asked, visits: int = VISITS) -> DataFrame:
    """(query_id, rank, vec_id, score) of the NEAREST largest inner products found for each asked vec_id.

    Vectors that are null, zero, of another length than most, or hold a null
    or non-finite component take no part, nor do null ids. Equal vectors are
    filed once with their least ids, which are all that a result can hold.
    Repeated rows count once; ties go to the lesser id. `asked` is a condition
    on vec_id.
    """
    rows = vectors.select(column(vectors, "vec_id", "long").alias("vec_id"),
                          F.col("embedding").cast("array<double>").alias("vector")).where("vec_id is not null and size(vector) > 0")
    bad = F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    rows = rows.where(~bad & F.exists("vector", lambda x: x != 0)).withColumn("place", F.xxhash64("vector"))
    rows = saved(rows)
    common = rows.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    rows = rows.where(F.size("vector") == (common.n if common else 0))
    order = Window.partitionBy("place").orderBy("vec_id")
    least = rows.select("place", "vec_id").distinct().withColumn("n", F.row_number().over(order)).where(F.col("n") <= NEAREST + 1)
    ids = saved(least.groupBy("place").agg(F.array_sort(F.collect_list("vec_id")).alias("ids")))
    asks = saved(rows.where(asked).select("vec_id", "place").distinct())
    distinct = saved(rows.groupBy("place").agg(F.first("vector").alias("vector")))
    sample = distinct.orderBy("place").limit(SAMPLE).toArrow().column("vector").combine_chunks()
    forest = Forest(_matrix(sample) if len(sample) else np.zeros((0, 1)))
    blocks = 1 + distinct.count() // (forest.leaves * BLOCK)

    def file(asking: bool):
        def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                if batch.num_rows:
                    values = _matrix(batch.column("vector"))
                    leaves = forest.visited(values, visits) if asking else forest.own(values)
                    yield pa.RecordBatch.from_arrays(
                        [batch.column("place"), batch.column("vector"), pa.array(leaves.tolist(), pa.list_(pa.int32())),
                         pa.array([asking] * batch.num_rows)], ["place", "vector", "leaves", "asks"])
        return rows

    schema = "place long, vector array<double>, leaves array<int>, asks boolean"
    every, block = F.sequence(F.lit(0), F.lit(blocks - 1)), F.pmod(F.hash("place"), F.lit(blocks)).cast("int")
    filed = distinct.mapInArrow(file(False), schema).withColumn("i", block).withColumn("j", F.explode(every))
    sought = (distinct.join(asks.select("place").distinct(), "place").mapInArrow(file(True), schema)
              .withColumn("j", block).withColumn("i", F.explode(every)))
    found = (filed.unionByName(sought).withColumn("leaf", F.explode("leaves")).select("leaf", "i", "j", "place", "vector", "asks")
             .groupBy("leaf", "i", "j").applyInArrow(_best, "place long, found array<struct<score:double,place:long>>"))
    near = (found.groupBy("place").agg(F.flatten(F.collect_list("found")).alias("found"))
            .select(F.col("place").alias("asker"), F.explode("found").alias("one"))
            .groupBy("asker", "one.place").agg(F.max("one.score").alias("score")))
    best = Window.partitionBy("asker").orderBy(F.desc("score"), "vec_id")
    lists = (near.join(ids, "place").select("asker", "score", F.explode("ids").alias("vec_id"))
             .withColumn("n", F.row_number().over(best)).where(F.col("n") <= NEAREST + 1)
             .groupBy("asker").agg(F.array_sort(F.collect_list(F.struct("n", "vec_id", "score"))).alias("near")))
    others = F.slice(F.filter("near", lambda x: x["vec_id"] != F.col("query_id")), 1, NEAREST)
    return (asks.withColumnRenamed("vec_id", "query_id").join(small(lists), F.col("place") == F.col("asker"))
            .select("query_id", F.posexplode(others).alias("rank", "one"))
            .select("query_id", (F.col("rank") + 1).cast("int").alias("rank"), "one.vec_id", "one.score"))


def embedding_neighbours(spark: SparkSession, tables: str) -> DataFrame:
    """Nearest neighbours of every twentieth vector among all others."""
    return nearest_neighbours(spark.read.parquet(f"{tables}/embeddings.parquet"), F.col("vec_id") % 20 == 0)
