"""Ingest, backfill, CSV round trip and the report job."""

import os

import pytest
from pyspark.sql import functions as F
from setpiece.operators import dedupe


def _files(root):
    out = {}
    for folder, _, names in os.walk(root):
        for n in names:
            p = os.path.join(folder, n)
            out[p] = os.stat(p).st_mtime_ns
    return out


def test_copies_go_once_and_rows_move_once(spark, monkeypatch):
    monkeypatch.setattr(dedupe, "FEW_COPIES", 5)
    ids = spark.range(300).select(F.when(F.col("id") > 9, F.least("id", F.lit(100))).alias("id"))
    rows = ids.select("id", (F.col("id") % 7).alias("match_id"), F.lit("pass").alias("type_name"))
    got = dedupe.distinct_in_matches(rows, ["id"])
    assert sorted(got.collect(), key=str) == sorted(rows.distinct().collect(), key=str)
    places = got.select("match_id", F.spark_partition_id()).distinct().collect()
    assert len(places) == len({r.match_id for r in places})
