"""Ordered event sequences: positions within a group and positional picks.

All picks are aggregate expressions, so any number of them run in one
groupBy over the same keys and reuse one exchange.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def sequence_order(time_col: str = "timestamp", tie_breaker: str = "event_index") -> list[Column]:
    """Time text ascending with nulls last, then the provider's index."""
    return [F.col(time_col).asc_nulls_last(), F.col(tie_breaker).asc()]


def with_position(df: DataFrame, keys: list[str], order: list[Column], name: str = "pos") -> DataFrame:
    """Add the 1-based place of each row within its group."""
    return df.withColumn(name, F.row_number().over(Window.partitionBy(*keys).orderBy(*order)))


def value_at(pos: Column, n: int, value: Column) -> Column:
    """Value at place n of the group, null past the end (aggregate)."""
    return F.max(F.when(pos == n, value))


def row_at(pos: Column, n: int, fields: list[str]) -> Column:
    """Struct of the row at place n, null past the end (aggregate)."""
    return F.first(F.when(pos == n, F.struct(*fields)), ignorenulls=True)


def first_row(pos: Column, value: Column) -> Column:
    """Value of the first row of the group, null values included (aggregate)."""
    return F.min_by(value, pos)


def last_where(pos: Column, condition: Column, fields: list[str]) -> Column:
    """Struct of the last row meeting condition, null if none (aggregate)."""
    return F.max_by(F.struct(*fields), F.when(condition, pos))


def first_where(pos: Column, condition: Column, fields: list[str]) -> Column:
    """Struct of the first row meeting condition, null if none (aggregate)."""
    return F.min_by(F.struct(*fields), F.when(condition, pos))


def running_position(
    df: DataFrame,
    key: str,
    bucket: Column,
    order: list[Column],
    value: Column | None = None,
    name: str = "k",
    running: str = "running",
) -> DataFrame:
    """1-based place of each row in its key's order, and the running sum of value up to it.

    Computed in two levels so that no key's whole history meets in one task:
    rows are numbered inside (key, bucket) groups, each group's row count and
    value total are prefix-summed over the key's buckets (one row per bucket),
    and the offsets are added back. bucket must never decrease along order,
    for example the month of the date that leads the order. The bucket totals
    come from the same partitioning as the numbering, so the input is
    shuffled once.
    """
    value = value if value is not None else F.lit(0)
    rows = df.withColumn("_bucket", bucket).withColumn("_value", value)
    inner = Window.partitionBy(key, "_bucket").orderBy(*order)
    whole = Window.partitionBy(key, "_bucket")
    upto = inner.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    numbered = rows.select(
        "*",
        F.row_number().over(inner).alias("_in"),
        F.coalesce(F.sum("_value").over(upto), F.lit(0)).alias("_run"),
        F.count(F.lit(1)).over(whole).alias("_n"),
        F.coalesce(F.sum("_value").over(whole), F.lit(0)).alias("_total"),
    )
    earlier = Window.partitionBy("_okey").orderBy("_obucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = numbered.where(F.col("_in") == 1).select(
        F.col(key).alias("_okey"), F.col("_bucket").alias("_obucket"), "_n", "_total"
    ).select(
        "_okey",
        "_obucket",
        F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_rows_before"),
        F.coalesce(F.sum("_total").over(earlier), F.lit(0)).alias("_sum_before"),
    )
    # Null keys and buckets form groups of their own, as in the windows above.
    same = F.col(key).eqNullSafe(F.col("_okey")) & F.col("_bucket").eqNullSafe(F.col("_obucket"))
    out = numbered.join(offsets, same, "inner")
    return out.withColumn(name, F.col("_rows_before") + F.col("_in")).withColumn(
        running, F.col("_sum_before") + F.col("_run")
    ).drop(
        "_bucket", "_value", "_in", "_run", "_n", "_total", "_okey", "_obucket", "_rows_before", "_sum_before"
    )
