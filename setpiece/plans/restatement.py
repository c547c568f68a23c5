"""Which published corner facts late events have changed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from setpiece.config import CornerConfig, config_for
from setpiece.plans.corners import FACT_COLUMNS, CornerAnalysis
from setpiece.sources.tables import read_events, read_frames

PUBLISHING_DELAY_HOURS = 3


def received_in_time(events: DataFrame, hours: int) -> DataFrame:
    """Events received at most `hours` after the first one of their match."""
    first = events.groupBy("match_id").agg(F.min("received_at").alias("_first"))
    limit = F.col("_first") + F.make_dt_interval(hours=F.lit(hours))
    return events.join(first, "match_id").where(F.col("received_at") <= limit).select(*events.columns)


def restated_corners(events: DataFrame, frames: DataFrame, cfg: CornerConfig, delay_hours: int) -> DataFrame:
    """Corners whose facts differ between the edition published after delay_hours and one from all events.

    Each edition is computed as a whole, so a late corner can also change who
    counts as a regular taker in other matches. Two nulls are equal.
    """
    current = CornerAnalysis(events, frames, cfg).corner_facts
    published = CornerAnalysis(received_in_time(events, delay_hours), frames, cfg).corner_facts.select(
        "corner_id", F.struct(*FACT_COLUMNS).alias("published"))
    old = F.col("published")
    differing = F.array_compact(F.array(*[
        F.when(~F.col(name).eqNullSafe(old[name]), F.lit(name)) for name in sorted(FACT_COLUMNS)]))
    return current.join(published, "corner_id", "left").select(
        "corner_id", "match_id",
        F.when(old.isNull(), "New").otherwise("Changed").alias("change"),
        F.when(old.isNull(), F.array().cast("array<string>")).otherwise(differing).alias("changed_columns"),
    ).where((F.col("change") == "New") | (F.size("changed_columns") > 0))


def corner_facts_restatement(spark: SparkSession, tables_dir: str, focal: str | None = None,
                             delay_hours: int = PUBLISHING_DELAY_HOURS) -> DataFrame:
    """Per corner to correct: whether it is new or changed, and the names of the changed facts."""
    return restated_corners(read_events(spark, tables_dir), read_frames(spark, tables_dir), config_for(spark, focal), delay_hours)
