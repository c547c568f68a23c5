"""Intermediate steps of the corner analysis, as outputs of their own.

Useful for inspecting how a corner fact came about: taker counts before the
top-two cut, positions in each possession's sequence, the values at given
places, box counts in long form, the first contact's end point, and a CSV
round trip of the ratings sheet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from setpiece.plans.corners import POSSESSION_KEYS, analysis_for
from setpiece.plans.matches import load_ratings
from setpiece.sources import snapshots
from setpiece.sources.csv import read_csv_table, write_csv_atomically
from setpiece.sources.tables import RATING_SCHEMA, read_ratings
from setpiece.config import config_for
from setpiece.functions.text import sequence_key


def taker_counts(spark: SparkSession, tables_dir: str, focal: str | None = None) -> DataFrame:
    """Corners per (side, taker) of the focal team, before keeping the top two."""
    rows = analysis_for(spark, tables_dir, focal, with_frames=False).corner_rows
    return rows.where(F.col("taker_team") == config_for(spark, focal).focal_team).groupBy("side", "taker").agg(
        F.count(F.lit(1)).alias("corner_count")
    )


def sequence_positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each corner-possession event with its 1-based place in the possession's sequence."""
    seq = analysis_for(spark, tables_dir, with_frames=False).positioned
    return seq.select(
        sequence_key(F.col("match_id"), F.col("possession")).alias("possession_id"),
        "id", "timestamp", "event_index", F.col("pos").cast("int").alias("pos"), "type_name",
    )


def sequence_first_event(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first event of every corner possession, whether or not it is the corner."""
    seq = analysis_for(spark, tables_dir, with_frames=False).positioned
    return seq.where(F.col("pos") == 1).select(
        sequence_key(F.col("match_id"), F.col("possession")).alias("possession_id"),
        "id", "type_name", "pass_type_name", "pass_outcome_name",
    )


def sequence_min_length(spark: SparkSession, tables_dir: str, min_events: int = 2) -> DataFrame:
    """All events of corner possessions holding at least min_events events."""
    ev = analysis_for(spark, tables_dir, with_frames=False).corner_events
    whole = Window.partitionBy(*POSSESSION_KEYS)
    sized = ev.withColumn("_n", F.count(F.lit(1)).over(whole))
    return sized.where(F.col("_n") >= min_events).select(
        sequence_key(F.col("match_id"), F.col("possession")).alias("possession_id"), "id", "type_name",
        F.col("_n").alias("events"),
    )


def sequence_nth_value(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Types at places 2 and 3 of every corner possession, null past its end."""
    picks = analysis_for(spark, tables_dir, with_frames=False).possession_picks
    return picks.select("possession_id", F.col("t2").alias("second_type"), F.col("t3").alias("third_type"))


def region_counts(spark: SparkSession, tables_dir: str, focal: str | None = None) -> DataFrame:
    """In-box outfield players per corner and side, in long form (one row per side present)."""
    box = analysis_for(spark, tables_dir, focal).corner_box_balance.where(F.col("box_balance").isNotNull())
    long = box.select(
        "corner_id",
        F.explode(F.array(
            F.struct(F.lit("FOCAL").alias("player_side"), F.col("focal_in_box").alias("players")),
            F.struct(F.lit("OPP").alias("player_side"), F.col("opponents_in_box").alias("players")),
        )).alias("s"),
    ).select("corner_id", "s.player_side", "s.players")
    return long.where(F.col("players") > 0)


def contact_end_location(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where the first contact ended: the carry's end, else the pass's end, per axis."""
    fc = analysis_for(spark, tables_dir, with_frames=False).possession_first_contact
    return fc.where(F.col("contact_id").isNotNull()).select(
        "possession_id", "contact_id",
        F.coalesce("contact_carry_end_x", "contact_pass_end_x").alias("end_x"),
        F.coalesce("contact_carry_end_y", "contact_pass_end_y").alias("end_y"),
    )


def rating_csv_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The loaded ratings written as headed CSV and read back by column name."""
    ratings = load_ratings(read_ratings(spark, tables_dir), config_for(spark))
    folder = snapshots.table_dir(spark, "ratings_csv", tables_dir)
    path = write_csv_atomically(ratings.drop("opponent_tier"), folder, "ratings")
    return read_csv_table(spark, path, RATING_SCHEMA)
