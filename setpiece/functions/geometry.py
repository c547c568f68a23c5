"""Pitch geometry on x/y coordinate columns."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def edges_at_or_below(value: Column, edges: list[float]) -> Column:
    """Number of edges <= value (left-closed bins); null for a null value."""
    return reduce(lambda a, b: a + b, [(value >= F.lit(float(e))).cast("int") for e in edges])


def in_box(x: Column, y: Column, min_x: float, y_range: tuple[float, float]) -> Column:
    """Inside the penalty box: x strictly beyond min_x, y inclusive within the range."""
    return (x > min_x) & (y >= y_range[0]) & (y <= y_range[1])


def cell(value: Column, size: float, max_cell: int) -> Column:
    """floor(value / size) clamped to [0, max_cell]."""
    return F.least(F.greatest(F.floor(value / size), F.lit(0)), F.lit(max_cell)).cast("int")


def distance(x1: Column, y1: Column, x2: Column, y2: Column) -> Column:
    return F.sqrt((x1 - x2) * (x1 - x2) + (y1 - y2) * (y1 - y2))
