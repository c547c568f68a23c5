"""Prepare a document corpus for training, stage by stage.

Toxic documents go first, then all but one of each near-duplicate group, then
documents with benchmark passages. What remains is mixed by source and cut
into shards. Each stage reads what the one before it wrote.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from setpiece.llm.decontamination import without_benchmark
from setpiece.llm.mixing import mix_documents
from setpiece.llm.near_duplicates import without_near_duplicates
from setpiece.llm.sharding import shard_documents
from setpiece.llm.tables import documents, saved
from setpiece.llm.toxicity import without_toxic


def drop_toxic(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents that a scorer learned from the labels table does not reject."""
    return without_toxic(docs, spark.read.parquet(f"{tables}/labels.parquet"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """One document of each group whose five-word shingles overlap by 0.8 or more."""
    return without_near_duplicates(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents without a passage of the benchmark table."""
    return without_benchmark(docs, spark.read.parquet(f"{tables}/benchmark.parquet"))


def mix_sources(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents as often as their source's target asks for, up to twice."""
    return mix_documents(docs)


def cut_shards(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """All documents with the shard they belong to."""
    return shard_documents(docs)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("mixing", mix_sources),
    ("sharding", cut_shards),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """The documents table after all stages."""
    docs = documents(spark, tables)
    for _, stage in STAGES:
        docs = saved(stage(spark, docs, tables))
    return docs
