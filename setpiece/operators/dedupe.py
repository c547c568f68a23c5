"""Removing redelivered copies."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Copies of one row up to this number may meet in its match's task.
FEW_COPIES = 1000


def distinct_rows(df: DataFrame) -> DataFrame:
    """Exact repeats once, comparing every column of df.

    Planned as a hash aggregate with a partial (map-side) step: copies are
    collapsed inside each task before anything is shuffled, so even one row
    redelivered millions of times reaches a reducer at most once per task.
    Project to the needed columns first; distinct keeps every column it sees.
    """
    return df.distinct()


def distinct_events(df: DataFrame) -> DataFrame:
    """Distinct events. Redeliveries are exact copies sharing their id, so
    whole-row distinct over any projection that keeps id is one row per id."""
    return distinct_rows(df)


def distinct_by_key(df: DataFrame, key: list[str]) -> DataFrame:
    """One row per key, for tables whose rows equal in key are exact copies."""
    return df.dropDuplicates(key)


def distinct_in_matches(df: DataFrame, key: list[str]) -> DataFrame:
    """Exact repeats once, with all rows of a match in one partition; copies are equal in key.

    Rows are shuffled once, by match_id, and compared there. Rows with more
    than FEW_COPIES copies are found by a hash of their key and collapsed
    before, so that no match's task receives them all.
    """
    rows = df.withColumn("_key", F.xxhash64(*key))
    counts = rows.groupBy("_key").agg(F.count(F.lit(1)).alias("n"))
    # At most one hash for every FEW_COPIES rows.
    often = F.broadcast(counts.where(F.col("n") > FEW_COPIES).select("_key"))
    many = distinct_rows(rows.join(often, "_key", "left_semi").select(*df.columns))
    few = rows.join(often, "_key", "left_anti").select(*df.columns)
    return distinct_rows(few.unionByName(many).repartition("match_id"))
