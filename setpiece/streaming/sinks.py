"""Sinks for streaming outputs with keys.

All sinks keep one folder per micro-batch, written once (see
sources.generations): a micro-batch replayed after a restart is not written
a second time, and an attempt that stopped half-way is ignored by readers,
so nothing is ever overwritten or deleted. Every compact_every batches the
combined table is also written to _compacted/upto=<batch>, visible once
Spark's _SUCCESS marker is there; readers start from the newest complete compaction and read only the
batches after it, so reading costs the number of keys plus the recent
batches, not the whole history. Rows are combined with aggregates whose
partial step runs before the shuffle, so a key written in many batches
reaches a reducer once per task.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from setpiece.sources import generations, snapshots

_UPTO = re.compile(r"^upto=(\d+)$")


class _BatchLog:
    def __init__(self, path: str, keys: list[str], compact_every: int = 20):
        self.path = path.rstrip("/")
        self.keys = keys
        self.compact_every = compact_every

    @property
    def compacted_dir(self) -> str:
        return f"{self.path}/_compacted"

    def _combine(self, rows: DataFrame) -> DataFrame:
        raise NotImplementedError

    def write_batch(self, df: DataFrame, batch_id: int) -> None:
        generations.write_batch_once(df, self.path, f"{batch_id:012d}")
        if self.compact_every and (batch_id + 1) % self.compact_every == 0:
            self.compact(df.sparkSession, batch_id)

    def compact(self, spark: SparkSession, upto: int) -> None:
        """Write the combined table as of batch upto, unless that compaction already exists."""
        target = f"{self.compacted_dir}/upto={upto:012d}"
        if snapshots.exists(spark, f"{target}/_SUCCESS"):
            return
        if snapshots.exists(spark, target):
            # An earlier attempt stopped half-way; write the compaction under a fresh name.
            n = 1
            while snapshots.exists(spark, f"{target}.retry{n}"):
                n += 1
            target = f"{target}.retry{n}"
        rows = self._rows(spark, upto)
        out = self._combine(rows)
        if "batch" not in out.columns:
            out = out.withColumn("batch", F.lit(upto))
        out.write.mode("errorifexists").parquet(target)

    def _compaction(self, spark: SparkSession, upto: int | None) -> tuple[int, str] | None:
        """The newest complete compaction covering at most batch upto, as (batch, path)."""
        best = None
        for name in snapshots.complete_subfolders(spark, self.compacted_dir):
            m = _UPTO.match(name.split(".retry")[0])
            if not m:
                continue
            b = int(m.group(1))
            if (upto is None or b <= upto) and (best is None or b > best[0]):
                best = (b, f"{self.compacted_dir}/{name}")
        return best

    def _rows(self, spark: SparkSession, upto: int | None = None) -> DataFrame:
        base = self._compaction(spark, upto)
        after = base[0] if base is not None else -1

        def keep(batch: str) -> bool:
            return int(batch) > after and (upto is None or int(batch) <= upto)

        rows = generations.read_batches(spark, self.path, keep=keep)
        if base is None:
            if rows is None:
                raise LookupError(f"no batch of {self.path} has been written yet")
            return rows
        compacted = spark.read.parquet(base[1])
        return compacted if rows is None else compacted.unionByName(rows)

    def current(self, spark: SparkSession) -> DataFrame:
        out = self._combine(self._rows(spark))
        return out.drop("batch") if "batch" in out.columns else out


class UpsertLog(_BatchLog):
    """A keyed table where the latest row of a key replaces the earlier ones.

    Latest means from the latest batch, or with the greatest order column
    when one is given (then the batch breaks ties), which makes the result
    independent of how the input was split into batches.
    """

    def __init__(self, path: str, keys: list[str], order_by: str | None = None, compact_every: int = 20):
        super().__init__(path, keys, compact_every)
        self.order_by = order_by

    def _combine(self, rows: DataFrame) -> DataFrame:
        fields = list(rows.columns)
        rank = F.struct(F.col(self.order_by), F.col("batch")) if self.order_by else F.col("batch")
        picked = rows.groupBy(*self.keys).agg(F.max_by(F.struct(*fields), rank).alias("_row"))
        return picked.select(*[F.col(f"_row.{c}").alias(c) for c in fields])


class MergeLog(_BatchLog):
    """A keyed table of measures that fold across batches: sum, max or min per column.

    Each micro-batch writes its own partial aggregate per key; the table is
    the fold of all of them. The stream itself keeps no aggregation state,
    so nothing grows with the number of keys ever seen except the output.
    """

    FOLDS = {"sum": F.sum, "max": F.max, "min": F.min}

    def __init__(self, path: str, keys: list[str], folds: dict[str, str], compact_every: int = 20):
        super().__init__(path, keys, compact_every)
        self.folds = folds

    def _combine(self, rows: DataFrame) -> DataFrame:
        measures = [self.FOLDS[how](F.col(c)).alias(c) for c, how in self.folds.items()]
        return rows.groupBy(*self.keys).agg(*measures)


class OnceLog(_BatchLog):
    """A feed to which the row of each key is added once, by the first batch that brings it.

    A batch is held against the keys of earlier batches only, so a replay
    adds what its first attempt would have added. Nothing depends on how late
    a repeated row arrives.
    """

    def write_batch(self, df: DataFrame, batch_id: int) -> None:
        fresh = df.dropDuplicates(self.keys)
        if generations.finished_batches(df.sparkSession, self.path, lambda batch: int(batch) < batch_id):
            earlier = self._rows(df.sparkSession, batch_id - 1).select(*self.keys)
            fresh = fresh.join(earlier, self.keys, "left_anti")
        super().write_batch(fresh, batch_id)

    def _combine(self, rows: DataFrame) -> DataFrame:
        return rows
