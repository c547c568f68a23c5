"""Freeze frames: keeper position, team centroids, marking distance, coverage.

Frame rows are de-duplicated inside a hash partitioning by event, so grouping
per frame reuses the exchange. A frame holds at most the 22 players on the
pitch; nearest-opponent distances are computed against each frame's
opponent list as an array, never by emitting player pairs as rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from setpiece.config import config_for
from setpiece.functions import geometry as G
from setpiece.operators.dedupe import distinct_rows
from setpiece.plans.corners import analysis_for
from setpiece.sources.tables import FRAME_SCHEMA, read_frames

FRAME_COLUMNS = [f.name for f in FRAME_SCHEMA.fields]


def distinct_frames(frames: DataFrame) -> DataFrame:
    return distinct_rows(frames.select(*FRAME_COLUMNS))


def corner_frame_rows(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    """Distinct frame rows recorded at corner kicks, and the corner rows."""
    a = analysis_for(spark, tables_dir)
    corners = a.corner_rows.select("corner_id", F.col("match_id").alias("corner_match_id"))
    rows = distinct_frames(a.frames).join(corners, F.col("event_uuid") == F.col("corner_id"), "inner")
    return rows, corners


def corner_keeper_position(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where the defending goalkeeper stands at each corner kick with a freeze frame."""
    rows, _ = corner_frame_rows(spark, tables_dir)
    defending_keeper = F.col("keeper") & ~F.col("teammate")
    return rows.groupBy("corner_id").agg(
        F.count(F.lit(1)).alias("players"),
        F.count(F.when(defending_keeper, 1)).alias("keepers"),
        F.avg(F.when(defending_keeper, F.col("location_x"))).alias("keeper_x"),
        F.avg(F.when(defending_keeper, F.col("location_y"))).alias("keeper_y"),
    )


def frame_team_centroids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Average position of each side in every freeze frame."""
    rows = distinct_frames(read_frames(spark, tables_dir).where(F.col("teammate").isNotNull()))
    return rows.groupBy("event_uuid", "teammate").agg(
        F.count(F.lit(1)).alias("players"),
        F.avg("location_x").alias("mean_x"),
        F.avg("location_y").alias("mean_y"),
    )


def corner_marking_distance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each outfield player in the box at a corner, the distance to the nearest opponent.

    Every frame's players are collected once and measured against each other.
    """
    rows, _ = corner_frame_rows(spark, tables_dir)
    cfg = config_for(spark)
    frames = rows.where(F.col("teammate").isNotNull()).groupBy("corner_id").agg(
        F.collect_list(F.struct("teammate", "keeper", F.col("location_x").alias("x"), F.col("location_y").alias("y"))).alias("players")
    )
    subject = F.col("subject")
    opponents = F.filter("players", lambda o: o["teammate"] != subject["teammate"])
    nearest = F.array_min(F.transform(opponents, lambda o: G.distance(subject["x"], subject["y"], o["x"], o["y"])))
    return (
        frames.select("corner_id", "players", F.explode("players").alias("subject"))
        .where(G.in_box(subject["x"], subject["y"], cfg.box_min_x, cfg.box_y_range) & ~subject["keeper"])
        .select("corner_id", "subject.teammate", "subject.x", "subject.y", nearest.alias("nearest_m"))
    )


def frame_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per match: corner kicks, how many have a freeze frame, and how many players they show."""
    a = analysis_for(spark, tables_dir)
    per_frame = distinct_frames(a.frames).groupBy("event_uuid").agg(F.count(F.lit(1)).alias("rows"))
    corners = a.corner_rows.select("corner_id", "match_id")
    joined = corners.join(per_frame, F.col("corner_id") == F.col("event_uuid"), "left")
    agg = joined.groupBy("match_id").agg(
        F.count(F.lit(1)).alias("corners"),
        F.count("rows").alias("framed"),
        F.coalesce(F.sum("rows"), F.lit(0)).cast("long").alias("frame_rows"),
    )
    return agg.withColumn("framed_share", F.col("framed") / F.col("corners"))
