"""Shared-folder tables, size-checked broadcasts and fixed-size membership filters."""

from __future__ import annotations

import uuid

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from setpiece.session import shared_dir

BROADCAST_ROWS = 100_000
FILTER_BITS = 1 << 26


def saved(df: DataFrame) -> DataFrame:
    """The rows written once to the shared folder and read back.

    Later steps then neither recompute them nor depend on executors that are
    gone. The folder is new for each call and stays for the returned frame.
    """
    path = f"{shared_dir(df.sparkSession)}/llm-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def small(df: DataFrame, most: int = BROADCAST_ROWS) -> DataFrame:
    """The rows saved, and marked for broadcast only if they are at most `most`."""
    table = saved(df)
    return F.broadcast(table) if table.count() <= most else table


def column(df: DataFrame, name: str, kind: str) -> Column:
    """A column as a type; null where the table lacks it."""
    return F.col(f"`{name}`").cast(kind) if name in df.columns else F.lit(None).cast(kind)


def replaced(df: DataFrame, **new: Column) -> DataFrame:
    """The frame with columns added; same-named ones, in any case, give way."""
    names = {n.lower() for n in new}
    return df.select(*[F.col(f"`{c}`") for c in df.columns if c.lower() not in names],
                     *[c.alias(n) for n, c in new.items()])


def membership(df: DataFrame, name: str, bits: int = FILTER_BITS) -> np.ndarray:
    """A bitmap of fixed size that marks every value of a 64-bit column.

    It is built by a grouped OR in Spark, so what reaches the caller never
    exceeds `bits`, however many values there are. More values only let more
    others pass `passes`; none that is marked is ever missed.
    """
    place = F.col(name).bitwiseAND(F.lit(bits - 1))
    rows = (
        df.select(F.shiftright(place, 6).alias("word"), F.expr(f"shiftleft(1L, int({name} & 63))").alias("bit"))
        .groupBy("word").agg(F.bit_or("bit").alias("bit"))
    ).toArrow()
    marks = np.zeros(bits // 64, np.uint64)
    marks[rows.column("word").to_numpy()] = rows.column("bit").to_numpy().view(np.uint64)
    return marks


def passes(marks: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Which 64-bit values may be marked in a bitmap of `membership`."""
    values = values.view(np.uint64)
    place = values & np.uint64(len(marks) * 64 - 1)
    return (marks[place >> np.uint64(6)] >> (place & np.uint64(63))) & np.uint64(1) == 1


def documents(spark: SparkSession, tables: str) -> DataFrame:
    return spark.read.parquet(f"{tables}/documents.parquet")
