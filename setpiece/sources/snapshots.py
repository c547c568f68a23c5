"""Versioned tables in a shared folder.

A table is a folder of numbered snapshots v000001, v000002, ... Each commit
writes a complete new snapshot; Spark's _SUCCESS marker makes it visible, so
a failed write never replaces the current version and readers always see a
whole table. Nothing is ever deleted here.
"""

from __future__ import annotations

import hashlib
import re

from pyspark.sql import DataFrame, SparkSession

from setpiece.session import shared_dir

_VERSION = re.compile(r"^v(\d{6})$")


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath, jvm


def exists(spark: SparkSession, path: str) -> bool:
    fs, hpath, _ = _fs(spark, path)
    return fs.exists(hpath)


def subfolders(spark: SparkSession, path: str) -> list[str]:
    """Names of the subfolders of path; none if it does not exist."""
    fs, hpath, _ = _fs(spark, path)
    if not fs.exists(hpath):
        return []
    return [st.getPath().getName() for st in fs.listStatus(hpath) if st.isDirectory()]


def complete_subfolders(spark: SparkSession, path: str) -> list[str]:
    """Names of the subfolders of path whose write finished (they hold _SUCCESS)."""
    fs, hpath, jvm = _fs(spark, path)
    if not fs.exists(hpath):
        return []
    return [
        st.getPath().getName()
        for st in fs.listStatus(hpath)
        if st.isDirectory() and fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS"))
    ]


def _committed_versions(spark: SparkSession, table_dir: str) -> list[int]:
    fs, hpath, jvm = _fs(spark, table_dir)
    if not fs.exists(hpath):
        return []
    out = []
    for st in fs.listStatus(hpath):
        m = _VERSION.match(st.getPath().getName())
        if m and fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")):
            out.append(int(m.group(1)))
    return sorted(out)


def current_path(spark: SparkSession, table_dir: str) -> str | None:
    versions = _committed_versions(spark, table_dir)
    return f"{table_dir}/v{versions[-1]:06d}" if versions else None


def read_current(spark: SparkSession, table_dir: str) -> DataFrame | None:
    path = current_path(spark, table_dir)
    return spark.read.parquet(path) if path else None


def next_path(spark: SparkSession, table_dir: str) -> str:
    """Folder for the next snapshot of table_dir, after all that were begun."""
    fs, hpath, _ = _fs(spark, table_dir)
    taken = []
    if fs.exists(hpath):
        taken = [int(m.group(1)) for st in fs.listStatus(hpath) if (m := _VERSION.match(st.getPath().getName()))]
    return f"{table_dir}/v{(max(taken) + 1 if taken else 1):06d}"


def commit(df: DataFrame, table_dir: str, partition_by: list[str] | None = None) -> str:
    """Write df as the next snapshot of table_dir and return its path."""
    path = next_path(df.sparkSession, table_dir)
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def table_dir(spark: SparkSession, name: str, source: str) -> str:
    """Folder of a maintained table derived from the tables at source."""
    digest = hashlib.sha1(source.rstrip("/").encode()).hexdigest()[:12]
    return f"{shared_dir(spark)}/setpiece-tables/{digest}/{name}"
