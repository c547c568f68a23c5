"""Top-k per group with ties kept."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k_with_ties(df: DataFrame, group: list[str], order: list[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """Rows whose rank (1 + rows of the group strictly ahead) is at most k.

    Input is expected to be aggregated already, so each group is small;
    Spark plans the filter as a per-partition group limit before the window.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_col, F.rank().over(w)).where(F.col(rank_col) <= k)
