"""Sequences of event types that often come before a shot."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from setpiece.operators.dedupe import distinct_events
from setpiece.session import shared_dir
from setpiece.sources.tables import read_events

LONGEST = 4
MIN_SHARE = 0.2


def build_ups(events: DataFrame) -> DataFrame:
    """types, shot and n: how many possessions have these event types in order, before their first shot if any.

    A possession is bounded by the game, so its events fit one row. Equal
    sequences are then counted once.
    """
    rows = distinct_events(events.select("id", "match_id", "possession", "event_index", "type_name"))
    order = F.sort_array(F.collect_list(F.struct("event_index", "id", "type_name")))
    types = rows.groupBy("match_id", "possession").agg(F.transform(order, lambda e: e["type_name"]).alias("types"))
    first = F.array_position("types", "Shot")
    return types.select(F.when(first > 0, F.slice("types", F.lit(1), (first - 1).cast("int"))).otherwise(F.col("types")).alias("types"),
                        (first > 0).alias("shot")).groupBy("types", "shot").agg(F.count(F.lit(1)).alias("n"))


def _grown(types: list[str], shorter: set[tuple[str, ...]]) -> Iterator[tuple[str, ...]]:
    """Patterns in a sequence, other events between allowed, whose first and last parts are both in `shorter`."""
    last = {kind: i for i, kind in enumerate(types)}
    size = len(next(iter(shorter)))
    starts = {pattern[:k] for pattern in shorter for k in range(size + 1)}

    def walk(pattern: tuple[str, ...], since: int) -> Iterator[tuple[str, ...]]:
        for kind, end in last.items():
            longer = (*pattern, kind)
            if end < since:
                continue
            if len(pattern) == size:
                if longer[1:] in shorter:
                    yield longer
            elif longer in starts:
                yield from walk(longer, types.index(kind, since) + 1)

    return walk((), 0)


def frequent_patterns(sequences: DataFrame, min_share: float = MIN_SHARE) -> DataFrame:
    """pattern, before_shot and without_shot for patterns of 2 to LONGEST types in at least min_share of shot possessions.

    A pattern can only be frequent if it is so without its first and without
    its last type, so patterns grow by one type a pass. What comes back to the
    caller after a pass are frequent patterns, whose number depends on the
    kinds of events, not on the possessions.
    """
    spark = sequences.sparkSession
    least = math.ceil(min_share * (sequences.where("shot").agg(F.sum("n")).first()[0] or 0) - 1e-9)
    found: list[tuple[list[str], int, int]] = []
    kinds = sequences.where("shot").select(F.explode(F.array_distinct("types")).alias("kind"), "n").groupBy("kind").agg(F.sum("n").alias("n"))
    shorter = {(r.kind,) for r in kinds.where(F.col("n") >= least).collect()} if least else set()
    while shorter and len(next(iter(shorter))) < LONGEST:

        def count(batches: Iterator[pa.RecordBatch], shorter: set[tuple[str, ...]] = shorter) -> Iterator[pa.RecordBatch]:
            totals = Counter(), Counter()
            for batch in batches:
                for types, shot, n in zip(*(batch.column(c).to_pylist() for c in ("types", "shot", "n"))):
                    for pattern in _grown(types, shorter):
                        totals[shot][pattern] += n
            every = list(totals[True].keys() | totals[False].keys())
            yield pa.RecordBatch.from_arrays(
                [pa.array([list(p) for p in every], pa.list_(pa.string())), pa.array([totals[True][p] for p in every], pa.int64()),
                 pa.array([totals[False][p] for p in every], pa.int64())], ["pattern", "before_shot", "without_shot"])

        rows = (sequences.mapInArrow(count, "pattern array<string>, before_shot long, without_shot long").groupBy("pattern")
                .agg(F.sum("before_shot").alias("before_shot"), F.sum("without_shot").alias("without_shot"))
                .where(F.col("before_shot") >= least).collect())
        found += [tuple(r) for r in rows]
        shorter = {tuple(r.pattern) for r in rows}
    return spark.createDataFrame(found, "pattern array<string>, before_shot long, without_shot long")


def possession_patterns(spark: SparkSession, tables_dir: str, min_share: float = MIN_SHARE) -> DataFrame:
    """Event sequences that often precede a shot, and how often they occur in possessions without one."""
    shared_dir(spark)
    return frequent_patterns(build_ups(read_events(spark, tables_dir)).checkpoint(), min_share)
